"""SQL over named frames, for steps a team prefers to keep as SQL text."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def sql_over_frames(spark: SparkSession, query: str, frames: Mapping[str, DataFrame],
                    args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run a SELECT whose ``{name}`` placeholders refer to the given frames.

    The frames are bound for this statement only (no session views are
    left behind), ``args`` fills ``:name`` parameters, and the result is a
    lazy DataFrame that later steps can use as a frame again.
    """
    return spark.sql(query, args=dict(args) if args else None, **frames)
