"""Per-pixel statistics over a camera's whole recording.

Both jobs reduce images to sparse counts that can be summed in any order, so no task needs to hold
all images of a camera.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.functions import images
from stillwatch.kernels import outlines
from stillwatch.operators.deliveries import (
    FRAME_KEY,
    deduplicate_deliveries,
    filter_valid_frames,
    filter_valid_masks,
)
from stillwatch.operators.masks import mask_image
from stillwatch.operators.ordering import frame_block

VIEW_KEY = ["camera_id", "height", "width"]

_STRIPE_PIXELS = 8192
_STRIPE_KEY = [*VIEW_KEY, "stripe"]
_STRIPE_FIELDS = (
    "camera_id bigint, height int, width int, stripe int, frame_count bigint"
)
_GRAY_LEVELS = 256
_PIXEL_MAP_TYPE = (
    "struct<counts: array<bigint>, count_sum: bigint, active_pixels: bigint,"
    " restless_pixels: bigint, peak_count: bigint, peak_x: int, peak_y: int>"
)


def compute_median_backgrounds(deliveries: DataFrame) -> DataFrame:
    """Compute each pixel's lower median gray value as ``background``, per camera and frame size.

    Frames are split into stripes, a partial histogram is computed per stripe and block of frames,
    and each stripe's histograms are merged incrementally. The median is exact.
    """
    gray = images.grayscale(images.image_struct())
    frames = filter_valid_frames(deliveries).select(
        *FRAME_KEY,
        "delivery_id",
        *images.image_dimensions("frame_shape"),
        images.stripes(gray, _STRIPE_PIXELS).alias("stripes"),
    )
    stripes = deduplicate_deliveries(frames).select(
        *VIEW_KEY,
        frame_block().alias("block"),
        F.posexplode("stripes").alias("stripe", "pixels"),
    )
    return (
        stripes.groupBy(*_STRIPE_KEY, "block")
        .applyInArrow(
            _compute_stripe_histogram, f"{_STRIPE_FIELDS}, bins binary, counts binary"
        )
        .groupBy(*_STRIPE_KEY)
        .applyInArrow(_compute_stripe_medians, f"{_STRIPE_FIELDS}, pixels binary")
        .groupBy(*VIEW_KEY)
        .agg(
            F.max("frame_count").alias("frame_count"),
            F.expr("listagg(pixels) WITHIN GROUP (ORDER BY stripe)").alias(
                "background"
            ),
        )
    )


def activity_maps(deliveries: DataFrame) -> DataFrame:
    """Count the masks in which each pixel is set, per camera and mask size.

    Each mask is encoded as a difference array: +1 where a run starts and -1 where it ends. Spark
    sums the deltas by position, and their prefix sum gives the row-major ``counts``.
    ``restless_pixels`` counts the pixels that are set in more than half of the masks.
    """
    edges = images.apply_image_kernel(
        "run_edges", mask_image(), outlines.run_edges, "array<int>", pa.array
    )
    masks = filter_valid_masks(deliveries).select(
        *FRAME_KEY,
        "delivery_id",
        *images.image_dimensions("mask_shape"),
        edges.alias("edges"),
    )
    delta = F.when(F.col("index") % 2 == 0, 1).otherwise(-1)
    deltas = (
        deduplicate_deliveries(masks)
        .select(*VIEW_KEY, F.posexplode_outer("edges").alias("index", "at"))
        .groupBy(*VIEW_KEY, "at")
        .agg(
            F.sum(delta).alias("step"),
            F.count_if(F.zeroifnull("index") == 0).alias("masks"),
        )
        .groupBy(*VIEW_KEY)
        .agg(
            F.sum("masks").alias("mask_count"),
            F.collect_list(
                F.when(F.col("at").isNotNull(), F.array("at", "step"))
            ).alias("steps"),
        )
    )
    accumulate_udf = F.arrow_udf(_accumulate_pixel_counts, _PIXEL_MAP_TYPE)
    view = F.struct("height", "width", "mask_count", F.flatten("steps").alias("steps"))
    return deltas.withColumn("_map", accumulate_udf(view)).select(
        *VIEW_KEY, "mask_count", "_map.*"
    )


def _compute_stripe_histogram(block: pa.Table) -> pa.Table:
    """Build a stripe's sparse histogram over a block of frames, binned by (pixel, gray level)."""
    values = np.stack(
        [np.frombuffer(row.as_buffer(), np.uint8) for row in block["pixels"]], axis=1
    )
    values.sort(axis=1, kind="stable")
    is_bin_start = np.ones(values.shape, dtype=bool)
    is_bin_start[:, 1:] = values[:, 1:] != values[:, :-1]
    starts = np.flatnonzero(is_bin_start)
    bins = starts // len(block) * _GRAY_LEVELS + values.ravel()[starts]
    counts = np.diff(starts, append=values.size)
    histogram = {
        "bins": bins.astype(np.int32).tobytes(),
        "counts": counts.astype(np.uint16).tobytes(),
    }
    return pa.Table.from_batches([_build_stripe_row(block, len(block), histogram)])


def _compute_stripe_medians(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bins = np.empty(0, np.int32)
    counts = np.empty(0, np.int64)
    frame_count = 0
    for batch in batches:
        for row in batch.to_pylist():
            all_bins = np.append(bins, np.frombuffer(row["bins"], np.int32))
            order = np.argsort(all_bins, kind="stable")
            starts = np.flatnonzero(np.diff(all_bins[order], prepend=-1))
            all_counts = np.append(counts, np.frombuffer(row["counts"], np.uint16))
            bins = all_bins[order][starts]
            counts = np.add.reduceat(all_counts[order], starts)
            frame_count += row["frame_count"]
    median_ranks = (
        np.arange(bins[-1] // _GRAY_LEVELS + 1) * frame_count + (frame_count + 1) // 2
    )
    medians = bins[np.searchsorted(np.cumsum(counts), median_ranks)] % _GRAY_LEVELS
    yield _build_stripe_row(
        batch, frame_count, {"pixels": medians.astype(np.uint8).tobytes()}
    )


def _build_stripe_row(
    group: pa.Table | pa.RecordBatch, frame_count: int, values: dict
) -> pa.RecordBatch:
    key_columns = {name: pa.array([group[name][0]]) for name in _STRIPE_KEY}
    value_columns = {
        name: [value] for name, value in {"frame_count": frame_count, **values}.items()
    }
    return pa.record_batch(key_columns | value_columns)


def _accumulate_pixel_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for view in (view for batch in batches for view in batch):
        height, width, mask_count = (view[field].as_py() for field in range(3))
        positions, deltas = view["steps"].values.to_numpy().reshape(-1, 2).T
        dense_deltas = np.zeros(height * width + 1, dtype=np.int64)
        dense_deltas[positions] = deltas
        counts = np.cumsum(dense_deltas[:-1])
        peak_y, peak_x = divmod(counts.argmax(), width)
        summary = {
            "counts": counts,
            "count_sum": counts.sum(),
            "active_pixels": np.count_nonzero(counts),
            "restless_pixels": np.count_nonzero(2 * counts > mask_count),
            "peak_count": counts.max(),
            "peak_x": peak_x,
            "peak_y": peak_y,
        }
        yield pa.array([summary])
