"""Splitting hot keys gives the same join as the plain one."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardflow.plans.skew import split_hot_join
from tests.compare import normalise


def test_split_join_equals_plain_join(spark):
    # Made-up links: key "hot" holds most rows, a few keys are ordinary, one has no partner.
    left = spark.range(5000).select(
        F.when(F.col("id") < 4000, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("KEY"),
        F.col("id").alias("SSN"),
    )
    right = spark.createDataFrame([("hot", 1)] + [(f"k{i}", i) for i in range(49)], "KEY string, KEY_LABEL long")
    plain = left.join(right, "KEY")
    split = split_hot_join(left, right, "KEY", spread_by="SSN", hot_rows=1000, buckets=8)
    assert sorted(split.columns) == sorted(plain.columns)
    cols = plain.columns
    assert normalise([tuple(r) for r in split.select(*cols).collect()]) == normalise([tuple(r) for r in plain.collect()])
