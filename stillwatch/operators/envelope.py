"""Encoding and decoding of envelopes, the self-describing wire format for frames.

An envelope consists of the magic bytes ``FRM1``, the header length as four big-endian bytes, a
UTF-8 JSON header with ``camera_id``, ``frame_no``, ``ts`` (epoch microseconds), ``shape`` and
``dtype``, and then the pixel data. It is plain data, read and written with built-in Spark
expressions, so a payload cannot execute code or fail a job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.validity import is_false_or_null, image_validation_error
from stillwatch.operators.columns import with_column_once

MAGIC_BYTES = b"FRM1"
FRAME_COLUMNS = ["camera_id", "frame_no", "ts", "frame", "frame_shape", "frame_dtype"]

_PREFIX_BYTES = len(MAGIC_BYTES) + 4
_WRAPPED_HEADER_SCHEMA = (
    "found array<struct<camera_id: bigint, frame_no: bigint, ts: bigint, shape: array<bigint>,"
    " dtype: variant>>, checksum bigint, corrupt string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def encode(frames: DataFrame) -> DataFrame:
    """Add the JSON ``header`` and the serialized envelope, ``content``, to valid frames."""
    header_fields = F.struct(
        "camera_id",
        "frame_no",
        F.unix_micros("ts").alias("ts"),
        F.col("frame_shape").alias("shape"),
        F.col("frame_dtype").alias("dtype"),
    )
    header = F.col("header").cast("binary")
    length_prefix = F.unhex(F.lpad(F.hex(F.length(header)), 8, "0"))
    return frames.withColumn(
        "header", F.to_json(header_fields, {"ignoreNullFields": "true"})
    ).withColumn(
        "content", F.concat(F.lit(MAGIC_BYTES), length_prefix, header, "frame")
    )


def decode(payloads: DataFrame) -> DataFrame:
    """Decode the envelope in ``content``, adding ``error`` and the frame columns.

    ``error`` names the first failed check: ``tag``, ``header``, ``dtype``, ``shape`` or
    ``length``. If it is set, the frame columns are null. A missing ``camera_id`` defaults to 0.
    """
    content = F.col("content")
    header = F.col("_header")
    error = F.col("error")
    header_bytes = F.conv(
        F.hex(F.substring(content, len(MAGIC_BYTES) + 1, 4)), 16, 10
    ).try_cast("bigint")
    pixel_bytes = F.length(content) - _PREFIX_BYTES - header_bytes
    has_full_header = has_magic_bytes(content) & (pixel_bytes >= 0)
    raw_header = F.when(
        has_full_header,
        F.substring(content, _PREFIX_BYTES + 1, header_bytes.try_cast("int")),
    )

    dtype = header["dtype"].try_cast("string")
    validation_error = (
        F.when(is_false_or_null(has_magic_bytes(content)), "tag")
        .when(header.isNull(), "header")
        .otherwise(image_validation_error(pixel_bytes, header["shape"], dtype))
    )
    pixel_start = (header_bytes + _PREFIX_BYTES + 1).try_cast("int")
    frame_columns = {
        "camera_id": F.coalesce(header["camera_id"], F.lit(0)),
        "frame_no": header["frame_no"],
        "ts": F.timestamp_micros(header["ts"]),
        "frame": F.substring(content, pixel_start, F.length(content)),
        "frame_shape": header["shape"].try_cast("array<int>"),
        "frame_dtype": dtype,
    }
    return (
        payloads.withColumn("_text", F.try_validate_utf8(raw_header.cast("string")))
        .transform(with_column_once, "_parsed", _parse_header(F.col("_text")))
        .withColumn("_header", _validate_header(F.col("_parsed"), F.col("_text")))
        .transform(with_column_once, "error", validation_error)
        .withColumns(
            {
                name: F.when(error.isNull(), value)
                for name, value in frame_columns.items()
            }
        )
        .drop("_text", "_parsed", "_header")
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """Like :func:`decode`, but for one Base64-encoded envelope per line in ``value``.

    Leading and trailing whitespace is ignored. Any other deviation from padded standard Base64
    sets ``error`` to ``base64``.
    """
    line, decoded = F.col("_line"), F.col("_decoded")
    padding = line.endswith("=").cast("int") + line.endswith("==").cast("int")
    # Spark's decoder accepts embedded whitespace and missing padding; the length check catches both.
    has_expected_length = F.length(decoded) == F.octet_length(line) / 4 * 3 - padding
    return (
        lines.withColumn("_line", F.btrim("value", F.lit(" \t\r\n")))
        .transform(with_column_once, "_decoded", F.try_to_binary(line, F.lit("base64")))
        .withColumn("content", F.when(has_expected_length & (line != ""), decoded))
        .transform(decode)
        .withColumn(
            "error",
            F.when(F.col("content").isNull(), "base64").otherwise(F.col("error")),
        )
        .drop("_line", "_decoded", "content")
    )


def encode_lines(frames: DataFrame) -> DataFrame:
    """Add ``value``, each frame's envelope encoded as a single line of Base64."""
    line = F.replace(F.base64("content"), F.lit("\r\n"))
    return encode(frames).withColumn("value", line).drop("header", "content")


def filter_decoded_frames(decoded: DataFrame) -> DataFrame:
    """Keep the successfully decoded rows and drop the error and raw payload columns."""
    return decoded.filter(F.col("error").isNull()).drop("error", "content", "value")


def has_magic_bytes(content: Column | str) -> Column:
    """Return whether a payload starts with the envelope magic bytes."""
    return F.substring(content, 1, len(MAGIC_BYTES)) == F.lit(MAGIC_BYTES)


def _parse_header(header_json: Column) -> Column:
    """Parse the header inside a wrapper object, as Spark ignores data after a top-level value."""
    wrapped = F.concat(
        F.lit('{"found":['),
        header_json,
        F.lit('],"checksum":'),
        F.crc32(header_json),
        F.lit("}"),
    )
    return F.from_json(wrapped, _WRAPPED_HEADER_SCHEMA, _STRICT_JSON_OPTIONS)


def _validate_header(parsed: Column, header_json: Column) -> Column:
    header = F.get(parsed["found"], 0)
    is_single_object = (F.size(parsed["found"]) == 1) & (
        parsed["checksum"] == F.crc32(header_json)
    )
    has_valid_types = (
        parsed["corrupt"].isNull()
        & is_false_or_null(~F.schema_of_variant(header["dtype"]).isin("STRING", "VOID"))
        & is_false_or_null(F.exists(header["shape"], F.isnull))
    )
    return F.when(
        is_single_object & has_valid_types & (header["frame_no"] >= 0), header
    )
