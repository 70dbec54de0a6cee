"""Check query plan properties that determine whether jobs scale to large, skewed camera fleets."""

import io
import re
from contextlib import redirect_stdout

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stillwatch import Background, DetectionSettings
from stillwatch.operators import (
    activity,
    detection,
    health,
    outlines,
    pixel_maps,
    tracking,
)
from stillwatch.operators.detection import detect_motion
from stillwatch.operators.ordering import FRAMES_PER_BLOCK
from stillwatch.plans import discover_jobs
from stillwatch.runtime import cores, defaults, rebalance_scan
from stillwatch.sources.tables import read_table
from tests import fleet

SINGLE_PASS_JOBS = [
    "area_threshold_sweep",
    "box_links",
    "box_merge",
    "busy_cells_estimate",
    "daily_motion_estimates",
    "frame_gaps",
    "frames_by_motion",
    "lighting_jumps",
    "mask_contours",
    "motion_episodes",
    "motion_heatmap",
    "motion_hotspots",
    "object_tracks",
    "unusual_motion_scores",
]


def get_final_plan(df):
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    lines, skipped_depth = [], None
    for line in explain_output.getvalue().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skipped_depth is None or depth < skipped_depth:
            skipped_depth = depth if "== Initial Plan ==" in line else None
            lines.append(line)
    return "\n".join(lines)


@pytest.mark.parametrize("name", SINGLE_PASS_JOBS)
def test_plan_has_single_scan_and_no_cross_joins_or_row_udfs(
    spark, sample_tables, name
):
    plan = get_final_plan(discover_jobs()[name](spark, sample_tables))
    assert plan.count("FileScan") == 1
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)


@pytest.mark.parametrize(
    "name",
    [
        "frame_blur",
        "frame_preprocess",
        "lighting_jumps",
        "mask_contours",
        "mask_motion_detect",
    ],
)
def test_image_udfs_share_one_arrow_eval_node(spark, sample_tables, name):
    assert (
        get_final_plan(discover_jobs()[name](spark, sample_tables)).count(
            "ArrowEvalPython"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name, work", [("motion_events", "abs"), ("frame_decode", "from_json")]
)
def test_expensive_expressions_are_evaluated_once(spark, sample_tables, name, work):
    assert (
        get_final_plan(discover_jobs()[name](spark, sample_tables)).count(f"{work}(")
        == 1
    )


def test_detection_shuffles_pixels_once(spark, sample_tables):
    plan = get_final_plan(detect_motion(read_table(spark, sample_tables, "frames")))
    plan_above_scan = plan[: plan.index("FileScan")]
    assert plan_above_scan.count("Exchange") == 1


@pytest.mark.parametrize("kind", list(Background))
def test_chunk_overlap_is_bounded_at_high_parallelism(spark, monkeypatch, kind):
    original_route_to_chunks = detection._route_to_chunks
    routed_counts = []

    def spy_route_to_chunks(*args):
        routed_counts.append(original_route_to_chunks(*args).count())
        return original_route_to_chunks(*args)

    monkeypatch.setattr(detection, "cores", lambda _: 1000)
    monkeypatch.setattr(detection, "_route_to_chunks", spy_route_to_chunks)
    frame = fleet.table(spark, "frames", fleet.make_recording([np.zeros((1, 1))]))
    frames = frame.withColumn(
        "frame_no", F.explode(F.sequence(F.lit(1), F.lit(30_000)))
    )
    detect_motion(frames, DetectionSettings(background=kind))
    assert 30_000 < routed_counts[0] <= 40_000


def test_predicate_pushdown_and_column_pruning(spark, sample_tables, capsys):
    discover_jobs()["frame_cap"](spark, sample_tables).explain("formatted")
    assert "LessThanOrEqual(frame_no,100)" in capsys.readouterr().out
    discover_jobs()["delivery_delay_quantiles"](spark, sample_tables).explain(
        "formatted"
    )
    assert "contours:" not in capsys.readouterr().out


@pytest.mark.parametrize("rows_per_group, is_shuffled", [(4000, True), (10, False)])
def test_scan_is_repartitioned_only_when_cores_would_be_idle(
    spark, tmp_path, rows_per_group, is_shuffled
):
    rng = np.random.default_rng(1)
    path = str(tmp_path / "table.parquet")
    table = pa.table({"content": [rng.bytes(1000) for _ in range(4000)]})
    pq.write_table(table, path, row_group_size=rows_per_group, write_statistics=False)
    with defaults(spark, {"spark.sql.files.openCostInBytes": 1}):
        scan = spark.read.parquet(path)
        assert (rebalance_scan(scan) is not scan) == (is_shuffled and cores(spark) > 1)


def test_episodes_and_tracks_span_multiple_blocks(spark):
    count = 3 * FRAMES_PER_BLOCK + 10
    rows = [
        fleet.make_delivery(
            n,
            1,
            n + 5,
            contours=[fleet.make_rectangle(3 * (n % 2), 4 * (n % 2), 51, 41)],
        )
        for n in range(count)
    ]
    deliveries = fleet.table(spark, "edge_contours", rows)
    (episode,) = activity.episodes(outlines.flag_frame_motion(deliveries)).collect()
    (track,) = tracking.track_objects(
        outlines.compute_frame_boxes(deliveries)
    ).collect()
    assert (episode.frame_count, episode.peak_frame_no) == (count, 5)
    assert (track.box_count, track.dx, track.dy) == (count, 3, 4)
    assert track.path_length == 5 * (count - 1)


def test_median_is_exact_across_blocks_and_stripes(spark):
    stack = np.random.default_rng(1).integers(256, size=(300, 90, 100), dtype=np.uint8)
    frames = fleet.table(spark, "frames", fleet.make_recording(stack))
    sparse_frames = frames.withColumn("frame_no", F.col("frame_no") * 99)
    (row,) = pixel_maps.compute_median_backgrounds(sparse_frames).collect()
    assert row.background == np.sort(stack, axis=0)[149].tobytes()


def test_rejected_deliveries_include_payload_and_reason(spark):
    original, conflicting = (
        fleet.make_image_fields(np.full((1, 1), value)) for value in (1, 2)
    )
    rows = [
        fleet.make_delivery(0, 1, 0, **original),
        fleet.make_delivery(1, 1, 0, **original),
    ]
    rows += [fleet.make_delivery(2, 1, 0, **conflicting)] * 2 + [
        fleet.make_delivery(3, 1, None, **original)
    ]
    deliveries = fleet.table(spark, "frames", rows)
    rejected = health.get_rejected_deliveries(
        deliveries, health.classify_deliveries(deliveries)
    )
    assert sorted(rejected.select("delivery_id", "reason", "frame").collect()) == [
        (2, "conflicting", conflicting["frame"]),
        (3, "broken: frame_no", original["frame"]),
    ]


def test_arrow_batch_size_is_bounded_for_images(spark, tmp_path):
    def get_batch_sizes(batches):
        return (pa.record_batch([[batch.nbytes]], ["size"]) for batch in batches)

    tables = fleet.write_tables(
        tmp_path, frames=fleet.make_recording([np.zeros((200, 200))] * 200)
    )
    frames = read_table(spark, tables, "frames").select("frame").coalesce(1)
    batch_sizes = [
        row.size for row in frames.mapInArrow(get_batch_sizes, "size bigint").collect()
    ]
    assert sum(batch_sizes) >= 200 * 120_000
    assert max(batch_sizes) < 3 * 2**20
