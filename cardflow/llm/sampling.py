"""Bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_each(rows: DataFrame, group: str, size: int, id_column: str = "id") -> DataFrame:
    """About ``size`` rows of each group, all of smaller ones: those whose ids have the lowest hashes.

    The groups' counts say how low a hash has to be, so no task has to see all
    rows of a group, and a larger ``size`` only adds rows.
    """
    counts = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_ROWS"))
    lowest = F.xxhash64(id_column) / F.lit(2.0**64) + 0.5  # from 0 to 1
    return rows.join(counts, group).where(lowest * F.col("_ROWS") <= size).drop("_ROWS")
