"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a lookup table (accounts, rates) that is broadcast
# explicitly. Larger tables are left to the planner and adaptive execution,
# which measure the real size at run time and fall back to a shuffle join.
BROADCAST_ROW_LIMIT = 1_000_000


def row_counts(*frames: DataFrame, cap: int = BROADCAST_ROW_LIMIT) -> list[int]:
    """Row counts of the frames, each counted only up to ``cap + 1``, in one job."""
    probes = [df.limit(cap + 1).agg(F.count(F.lit(1)).alias("n"))
              .select(F.lit(i).alias("i"), "n") for i, df in enumerate(frames)]
    union = probes[0]
    for p in probes[1:]:
        union = union.unionByName(p)
    sizes = {r["i"]: r["n"] for r in union.collect()}
    return [sizes[i] for i in range(len(frames))]


def broadcast_if_small(*frames: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT):
    """Mark each frame for broadcast when it holds at most ``max_rows`` rows.

    The sizes of all frames are checked in one job that stops counting at
    ``max_rows + 1``; a frame beyond the limit is returned unchanged and its
    join shuffles instead. Returns one frame, or a list for several.
    """
    sizes = row_counts(*frames, cap=max_rows)
    checked = [F.broadcast(df) if n <= max_rows else df for df, n in zip(frames, sizes)]
    return checked[0] if len(checked) == 1 else checked
