"""The network of branches that share customers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.plans.storage import written_once

FOLLOW = 0.85
# The walk has settled once a step moves less than this share.
PRECISION = 1e-11
# The branches are a fixed dimension; their vector of influences is kept on the driver.
MOST_BRANCHES = 1_000_000


def branch_influence(branches: DataFrame, card_txns: DataFrame) -> DataFrame:
    """Long-run share of visits of a random walk over branches, and their shared customers.

    The walk goes from a branch to another one that shares customers with it, in
    proportion to their number, and at times to any branch.

    The links are never listed: a customer of many branches would link each with
    all others.  Instead customers with the same branches are one row with their
    number, and a step sums what their branches give and hands each of them the
    sum less its own part.  That equals following the links.  Every step is one
    pass over those rows and brings back a number per branch.
    """
    spark = branches.sparkSession
    codes = [row[0] for row in branches.select("BRANCH_CODE").distinct().orderBy("BRANCH_CODE").limit(MOST_BRANCHES + 1).collect()]
    if len(codes) > MOST_BRANCHES:
        raise ValueError(f"more than {MOST_BRANCHES} branches")
    place = spark.createDataFrame(list(enumerate(codes)), "PLACE int, BRANCH_CODE long")
    visits = card_txns.select("CUST_SSN", "BRANCH_CODE").where(F.col("CUST_SSN").isNotNull()).join(place, "BRANCH_CODE").select("CUST_SSN", "PLACE").distinct()
    together = visits.groupBy("CUST_SSN").agg(F.array_sort(F.collect_list("PLACE")).alias("PLACES")).where(F.size("PLACES") > 1)
    together = written_once(together.groupBy("PLACES").agg(F.count(F.lit(1)).alias("CUSTOMERS")), "shared_customers")

    def received(gives: np.ndarray | None) -> np.ndarray:
        """Per branch, the sum over its customers of what their other branches give; with None their number of other branches."""

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(codes))
            for batch in batches:
                for places, customers in zip(batch["PLACES"], batch["CUSTOMERS"]):
                    given = np.ones(len(places)) if gives is None else gives[places]
                    total[places] += customers * (given.sum() - given)
            at = np.flatnonzero(total)
            yield pd.DataFrame({"PLACE": at, "RECEIVED": total[at]})

        rows = together.mapInPandas(add, "PLACE int, RECEIVED double").groupBy("PLACE").agg(F.sum("RECEIVED")).collect()
        result = np.zeros(len(codes))
        result[[p for p, _ in rows]] = [x for _, x in rows]
        return result

    weight = received(None)
    linked = weight > 0
    influence = np.full(len(codes), 1 / len(codes)) if codes else np.zeros(0)
    while codes:
        anywhere = (1 - FOLLOW) * influence[linked].sum() + influence[~linked].sum()
        after = FOLLOW * received(np.divide(influence, weight, out=np.zeros_like(weight), where=linked)) + anywhere / len(codes)
        change, influence = np.abs(after - influence).sum(), after / after.sum()
        if change < PRECISION:
            break
    shared = together.select(F.explode("PLACES").alias("PLACE"), "CUSTOMERS").groupBy("PLACE").agg(F.sum("CUSTOMERS").alias("SHARED_CUSTOMERS"))
    ranked = spark.createDataFrame([(i, c, float(x)) for i, (c, x) in enumerate(zip(codes, influence))], "PLACE int, BRANCH_CODE long, INFLUENCE double")
    return ranked.join(shared, "PLACE", "left").select("BRANCH_CODE", "INFLUENCE", F.coalesce("SHARED_CUSTOMERS", F.lit(0)).alias("SHARED_CUSTOMERS"))
