"""Exact streaming deduplication of repeated and resent frames, with no limit on lateness.

``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch and store a state row for
every frame ever seen. This module keeps the lowest ``delivery_id`` and uses one bit of state per
frame. State is keyed by camera and block of frame numbers, which also spreads a high-volume camera
across tasks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stillwatch.operators.ordering import FRAMES_PER_BLOCK, frame_block
from stillwatch.operators.outlines import flag_delivery_motion
from stillwatch.runtime import ship_package
from stillwatch.settings import MIN_AREA

_NULL_TIMESTAMP = -(2**63)


def flag_new_frames(deliveries_df: DataFrame, min_area: float = MIN_AREA) -> DataFrame:
    """Return one row per frame of a contour stream, with its timestamps and motion columns."""
    flagged_df = flag_delivery_motion(deliveries_df, min_area)
    return deduplicate_delivery_stream(flagged_df.drop("contours_seen", "moving_area"))


def deduplicate_delivery_stream(valid_df: DataFrame) -> DataFrame:
    """Keep each frame's first delivery. Rows must be narrow and arrive in ``delivery_id`` order."""
    ship_package(valid_df.sparkSession)
    # pandas would convert timestamps to the session time zone, where some are ambiguous.
    timestamp_cols = [name for name, dtype in valid_df.dtypes if dtype == "timestamp"]
    to_micros = {
        name: F.coalesce(F.unix_micros(name), F.lit(_NULL_TIMESTAMP))
        for name in timestamp_cols
    }
    to_timestamps = {
        name: F.timestamp_micros(F.nullif(name, F.lit(_NULL_TIMESTAMP)))
        for name in timestamp_cols
    }
    keyed_df = valid_df.withColumns({**to_micros, "_block": frame_block()})
    deduplicated_df = keyed_df.groupBy("camera_id", "_block").applyInPandasWithState(
        _emit_unseen_frames,
        keyed_df.schema,
        "seen binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deduplicated_df.withColumns(to_timestamps).drop("_block")


def _emit_unseen_frames(
    _: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    bitmap = state.get[0] if state.exists else bytes(FRAMES_PER_BLOCK // 8)
    seen = np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
    first_deliveries = None
    for chunk in chunks:
        candidates = (
            chunk if first_deliveries is None else pd.concat([first_deliveries, chunk])
        )
        arrival_order = np.argsort(candidates["delivery_id"].to_numpy())
        offsets = candidates["frame_no"].to_numpy()[arrival_order] % FRAMES_PER_BLOCK
        offsets, first_indices = np.unique(offsets, return_index=True)
        first_deliveries = candidates.take(arrival_order[first_indices[~seen[offsets]]])
    seen[offsets] = True
    state.update((np.packbits(seen).tobytes(),))
    yield first_deliveries
