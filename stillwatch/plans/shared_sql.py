"""Common table expressions shared by the jobs' SQL statements."""

VALID_IMAGE_PREDICATE = """coalesce(
    frame_dtype = '|u1' AND len(frame_shape) = 3 AND frame_shape[3] = 3
    AND frame_shape[1] > 0 AND frame_shape[2] > 0
    AND octet_length(frame) = frame_shape[1]::HUGEINT * frame_shape[2] * 3, false)"""

VALID_FRAMES_CTE = f"""usable_frames AS (
    SELECT DISTINCT ON (camera_id, frame_no) * FROM frames
    WHERE frame_no >= 0 AND {VALID_IMAGE_PREDICATE} ORDER BY delivery_id
)"""

VALID_CAPTURES_CTE = f"""usable_captures AS (
    SELECT DISTINCT * FROM captures WHERE ts IS NOT NULL AND {VALID_IMAGE_PREDICATE}
)"""

GRAY_PIXELS_CTE = f"""{VALID_FRAMES_CTE}, colour_pixels AS (
    SELECT camera_id, frame_no, frame_shape[1] AS height, frame_shape[2] AS width,
           ('0x' || unnest(triples))::INTEGER AS bgr, generate_subscripts(triples, 1) AS pixel
    FROM (SELECT * EXCLUDE frame, regexp_extract_all(hex(frame), '.{{6}}') AS triples
          FROM usable_frames)
), gray_pixels AS (
    SELECT * EXCLUDE bgr,
           (114 * (bgr >> 16) + 587 * ((bgr >> 8) & 255) + 299 * (bgr & 255) + 500) // 1000 AS gray
    FROM colour_pixels
)"""

VISIBLE_FILES_CTE = """named_files AS (
    SELECT *, split_part(path, '/', -1) AS name, regexp_extract(path, '^(.*)/', 1) AS folder,
           try_cast(regexp_extract(name, '^([0-9]{1,18})(_|$)', 1) AS BIGINT) AS name_no
    FROM spool_files
), visible_files AS (
    SELECT * FROM named_files WHERE octet_length(content) > 0 AND name[1] NOT IN ('.', '_')
)"""

CONTOURS_CTE = """outlined_rows AS (
    SELECT *, [abs(list_sum([
        c[i].x::BIGINT * c[i % len(c) + 1].y - c[i % len(c) + 1].x::BIGINT * c[i].y
        FOR i IN range(1, len(c) + 1)
    ]))::DOUBLE / 2 FOR c IN contours] AS areas
    FROM edge_contours
    WHERE frame_no >= 0
      AND len([c FOR c IN contours IF c IS NULL OR len(c) = 0]) = 0
      AND len([p FOR p IN flatten(contours) IF p.x IS NULL OR p.y IS NULL]) = 0
), outlined_frames AS (
    SELECT DISTINCT ON (camera_id, frame_no) * FROM outlined_rows ORDER BY delivery_id
), outlines AS (
    SELECT camera_id, frame_no, (generate_subscripts(contours, 1) - 1)::INTEGER AS contour_no,
           unnest(contours) AS points, unnest(areas) AS area
    FROM outlined_frames
), all_boxes AS (
    SELECT camera_id, frame_no, contour_no, area,
           list_min([p.x FOR p IN points]) AS x, list_min([p.y FOR p IN points]) AS y,
           list_max([p.x FOR p IN points]) - x + 1 AS w,
           list_max([p.y FOR p IN points]) - y + 1 AS h
    FROM outlines
), boxes AS (
    SELECT *, floor((x + w / 2) / 32)::INTEGER AS cell_x, floor((y + h / 2) / 32)::INTEGER AS cell_y
    FROM all_boxes WHERE area >= 2000
), flags AS (
    SELECT camera_id, frame_no, delivery_id, ts, received_at,
           coalesce(ts, received_at) AS frame_time, len(areas)::INTEGER AS contours_seen,
           [area FOR area IN areas IF area >= 2000] AS kept,
           len(kept)::INTEGER AS contours_len, len(kept) > 0 AS is_movement_present,
           list_max(kept) AS largest_area
    FROM outlined_frames
)"""


def build_encode_subquery(source_table: str) -> str:
    """Build a subquery that encodes each frame, adding its header, envelope, length and hash."""
    return f"""(
    SELECT *, concat('{{"camera_id":', camera_id, ',"frame_no":', frame_no,
                     ',"ts":' || epoch_us(ts), ',"shape":[', array_to_string(frame_shape, ','),
                     '],"dtype":"|u1"}}') AS header,
           'FRM1'::BLOB || unhex(printf('%08x', strlen(header))) || encode(header) || frame
               AS content,
           octet_length(content) AS length, sha256(content) AS content_sha256
    FROM {source_table}
)"""


def build_decode_subquery(source_table: str) -> str:
    """Build a subquery that decodes the envelope in ``content`` to frame fields or an ``error``."""
    return f"""(
    WITH cut AS (
        SELECT *, try(('0x' || hex(content[5:8]))::BIGINT) AS header_bytes,
               try(decode(content[9:8 + header_bytes]::BLOB)::JSON) AS header,
               content[9 + header_bytes:] AS pixels
        FROM {source_table}
    ), typed AS (
        SELECT *, try_cast(header->'shape' AS BIGINT[]) AS shape,
               list_has_all(['BIGINT', 'UBIGINT', 'NULL'],
                            json_type(header, ['$.camera_id', '$.frame_no', '$.ts']))
               AND list_has_all(['BIGINT', 'UBIGINT'], json_type(header, '$.shape[*]'))
               AND coalesce(json_type(header, '$.shape'), 'NULL') IN ('ARRAY', 'NULL')
               AND coalesce(json_type(header, '$.dtype'), 'NULL') IN ('VARCHAR', 'NULL')
               AND try_cast(header->>'frame_no' AS BIGINT) >= 0
               AND octet_length(content) >= 8 + header_bytes AS has_header
        FROM cut
    ), judged AS (
        SELECT *, CASE
            WHEN content[:4] IS DISTINCT FROM 'FRM1'::BLOB THEN 'tag'
            WHEN has_header IS NOT TRUE THEN 'header'
            WHEN (header->>'dtype') IS DISTINCT FROM '|u1' THEN 'dtype'
            WHEN (len(shape) = 3 AND list_min(shape) > 0 AND shape[3] = 3) IS NOT TRUE THEN 'shape'
            WHEN octet_length(pixels) <> list_product(shape) THEN 'length' END AS error
        FROM typed
    )
    SELECT *, unnest(CASE WHEN error IS NULL THEN {{
        camera_id: coalesce(try_cast(header->>'camera_id' AS BIGINT), 0),
        frame_no: try_cast(header->>'frame_no' AS BIGINT),
        ts: make_timestamptz(try_cast(header->>'ts' AS BIGINT)),
        frame_shape: array_to_string(shape, ','),
        frame_dtype: header->>'dtype',
        frame_sha256: sha256(pixels)
    }} END)
    FROM judged
)"""
