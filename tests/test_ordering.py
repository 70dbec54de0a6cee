import itertools
import random

import pytest
from pyspark.sql import functions as F

from stillwatch.operators import ordering
from stillwatch.operators.ordering import FRAMES_PER_BLOCK
from stillwatch.runtime import defaults


@pytest.mark.parametrize("sampled", [False, True])
def test_running_aggregates_span_block_boundaries(spark, sampled):
    rng = random.Random(1)
    frame_nos = {
        key: sorted(rng.sample(range(-9000, 30_000), 300 * key + 1)) for key in range(3)
    }
    rows = [
        (key, n, rng.choice([None, n % 97]))
        for key in frame_nos
        for n in frame_nos[key]
    ]
    value = F.col("value")
    result = ordering.with_running_aggregates(
        spark.createDataFrame(
            rng.sample(rows, len(rows)), "key int, frame_no long, value long"
        ),
        ["key"],
        ["frame_no"],
        None if sampled else ordering.frame_block(),
        total=ordering.running_sum(value),
        low=ordering.running_min(value),
        high=ordering.running_max(value),
    )

    def expected_row(row):
        preceding = [
            v for key, n, v in rows if key == row[0] and n < row[1] and v is not None
        ]
        return (
            *row,
            sum(preceding),
            min(preceding, default=None),
            max(preceding, default=None),
        )

    assert sorted(map(tuple, result.collect())) == list(map(expected_row, rows))


def test_sampled_blocks_split_ties_on_first_sort_column(spark):
    constant_ts_df = spark.range(800_000).select(
        F.lit(1).alias("camera"), F.lit(0).alias("ts"), "id"
    )
    blocks = ordering.with_sampled_blocks(constant_ts_df, ["camera"], ["ts", "id"])
    with defaults(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        sizes = [size for _, size in blocks.groupBy("_block").count().collect()]
    assert sizes == pytest.approx([100_000] * 8, rel=0.4)


@pytest.mark.parametrize("gap", [1, 8])
def test_intervals_merge_across_multiple_blocks(spark, gap):
    rng = random.Random(gap)
    block_span = FRAMES_PER_BLOCK * gap
    intervals = []
    for key, _ in itertools.product(range(30), range(25)):
        first = rng.randrange(-3, 9) * block_span // 2 + rng.randrange(
            -3 * gap, 3 * gap
        )
        intervals.append(
            (key, first, first + rng.choice([0] * 20 + [gap, 3 * block_span // 2]), 1)
        )

    expected = []
    for key, first, last, count in sorted(intervals):
        if expected and expected[-1][0] == key and first - expected[-1][2] <= gap:
            _, first, prev_last, prev_count = expected.pop()
            last, count = max(last, prev_last), prev_count + 1
        expected.append((key, first, last, count))

    intervals_df = spark.createDataFrame(
        intervals, "key int, first long, last long, pieces long"
    )
    merged_df = ordering.merge_intervals(intervals_df, ["key"], gap, {"pieces": F.sum})
    assert sorted(map(tuple, merged_df.collect())) == expected
