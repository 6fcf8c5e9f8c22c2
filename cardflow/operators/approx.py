"""Approximate aggregates and sampling.

Each one is a built-in Spark aggregate whose partial state is a small sketch
(HyperLogLog++ registers, a quantile summary) merged across partitions, so
the work is one pass and the shuffle carries sketches, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions import year_month_of

# Relative standard deviation asked of the HyperLogLog++ estimates; well inside
# a 5% error budget for every group.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_cards_by_state(credit: DataFrame, branch: DataFrame) -> DataFrame:
    """Estimated distinct cards used at the branches of each state."""
    pairs = credit.select("BRANCH_CODE", "CREDIT_CARD_NO").join(
        branch.select("BRANCH_CODE", "BRANCH_STATE"), "BRANCH_CODE", "inner"
    )
    return pairs.groupBy("BRANCH_STATE").agg(
        F.approx_count_distinct("CREDIT_CARD_NO", DISTINCT_RSD).cast("double").alias("APPROX_CARDS")
    )


def approx_distinct_customers_by_month(credit: DataFrame) -> DataFrame:
    """Estimated distinct SSNs active in each year and month."""
    return (
        credit.where(F.col("TIMEID").isNotNull())
        .groupBy(year_month_of("TIMEID").alias("YEAR_MONTH"))
        .agg(F.approx_count_distinct("CUST_SSN", DISTINCT_RSD).cast("double").alias("APPROX_CUSTOMERS"))
    )


def approx_value_quantiles_by_type(credit: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the value per type."""
    q = F.percentile_approx("TRANSACTION_VALUE", list(quantiles), QUANTILE_ACCURACY)
    out = credit.where(F.col("TRANSACTION_VALUE").isNotNull()).groupBy("TRANSACTION_TYPE").agg(q.alias("_Q"))
    names = [f"P{int(round(x * 100))}" for x in quantiles]
    return out.select("TRANSACTION_TYPE", *[F.col("_Q")[i].alias(n) for i, n in enumerate(names)])


def approx_top_cards(credit: DataFrame, share: float = 0.01) -> DataFrame:
    """Cards with at least ``share`` of all transactions and their counts.

    Counts per card are an aggregate with map-side partial counts (the
    counts are exact, which is within any error budget); the total is a
    scalar subquery, so no row ever meets all others.
    """
    total = credit.select(F.count(F.lit(1))).scalar()
    counts = credit.groupBy("CREDIT_CARD_NO").agg(F.count(F.lit(1)).alias("_N"))
    return counts.where(F.col("_N") >= total * F.lit(share)).select(
        "CREDIT_CARD_NO", F.col("_N").cast("double").alias("APPROX_COUNT")
    )


def sample_transactions_by_type(card_txns: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``.

    A Bernoulli sample with one rate for every stratum is a stratified
    sample of every TRANSACTION_TYPE at once; the seed makes it repeatable
    for the same input files.
    """
    return card_txns.sample(withReplacement=False, fraction=fraction, seed=seed)


# Entries of a month's sketch as a power of two: a relative standard error of about 0.8 %.
PERIOD_SKETCH_BITS = 14


def monthly_customer_sketches(credit: DataFrame) -> DataFrame:
    """A theta sketch of the customers (CUST_SSN) active in each month, small enough to keep."""
    return (
        credit.where(F.col("TIMEID").isNotNull() & F.col("CUST_SSN").isNotNull())
        .groupBy(year_month_of("TIMEID").alias("YEAR_MONTH"))
        .agg(F.theta_sketch_agg("CUST_SSN", PERIOD_SKETCH_BITS).alias("CUSTOMERS"))
    )


def approx_customers_for_periods(sketches: DataFrame) -> DataFrame:
    """Estimated customers of every period of months, and of those active in both its first and last month.

    Answers come from the stored sketches of :func:`monthly_customer_sketches`
    alone.  There is a row per month, so pairing them stays small, and a
    period's union adds one month to that of the period before.
    """
    first = sketches.select(F.col("YEAR_MONTH").alias("FROM_MONTH"), F.col("CUSTOMERS").alias("_FROM"))
    last = sketches.select(F.col("YEAR_MONTH").alias("TO_MONTH"), F.col("CUSTOMERS").alias("_TO"))
    pairs = first.join(last, F.col("FROM_MONTH") <= F.col("TO_MONTH"))
    so_far = Window.partitionBy("FROM_MONTH").orderBy("TO_MONTH").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return pairs.withColumn("_ALL", F.theta_union_agg("_TO", PERIOD_SKETCH_BITS).over(so_far)).select(
        "FROM_MONTH",
        "TO_MONTH",
        estimate("_ALL").alias("CUSTOMERS_IN_PERIOD"),
        estimate(F.theta_intersection("_FROM", "_TO")).alias("CUSTOMERS_IN_BOTH"),
    )
