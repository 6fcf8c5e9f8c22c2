"""Splitting hot keys of a many-to-one join.

``split_hot_join`` joins a large ``left`` side to a ``right`` side with one
row per key.  Keys with at least ``hot_rows`` rows on the left are *hot*:
there can be at most ``left rows / hot_rows`` of them, so that set is small
by construction and is broadcast.  Left rows of a hot key are spread over
``buckets`` salt values (by a hash of ``spread_by``); the right row of a hot
key is repeated once per salt with ``explode(sequence(...))``.  Every other
key keeps salt 0 and is joined as usual, so only the hot keys pay for the
repetition and no task receives all rows of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Left rows from which a key counts as hot, and the buckets its rows are spread over.
HOT_ROWS = 100_000
BUCKETS = 32


def split_hot_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: str,
    hot_rows: int = HOT_ROWS,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Inner join of ``left`` to ``right`` (one row per ``key``) with hot keys split over buckets."""
    hot = left.groupBy(key).agg(F.count(F.lit(1)).alias("_ROWS")).where(F.col("_ROWS") >= hot_rows).select(
        key, F.lit(True).alias("_HOT")
    )
    salted_left = left.join(hot, key, "left").withColumn(
        "_SALT", F.when(F.col("_HOT"), F.pmod(F.xxhash64(spread_by), F.lit(buckets))).otherwise(F.lit(0)).cast("long")
    )
    salted_right = (
        right.join(hot, key, "left")
        .withColumn("_SALT", F.explode(F.sequence(F.lit(0), F.when(F.col("_HOT"), F.lit(buckets - 1)).otherwise(0)).cast("array<long>")))
        .drop("_HOT")
    )
    return salted_left.drop("_HOT").join(salted_right, [key, "_SALT"], "inner").drop("_SALT")
