"""Spending segments of customers, and a monthly forecast per type and state.

Segments: every SSN on the transactions gets features from one aggregation
(volume, spend and the share of its purchases in each transaction type), and
Spark ML's k-means groups them.  Training is distributed; the feature table is
checkpointed first so k-means' repeated passes read it, not the whole plan.

Forecast: a seasonally adjusted linear trend per type and branch state.  The
seasonal index of each calendar month comes from all groups together (robust
where a single group is thin), the trend from ``regr_slope`` and
``regr_intercept`` aggregates over the adjusted history.  Both are plain
aggregates and joins.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions import delay_days, ticks, ticks_to_money
from cardflow.plans.storage import written_once
from cardflow.session import work_root

# The business's transaction types; other spellings are matched to these
# after trimming and ignoring case, anything else counts as OTHER.
TRANSACTION_TYPES = ["Bills", "Dining", "Education", "Fuel", "Healthcare", "Retail", "Travel"]


def canonical_type(c: str = "TRANSACTION_TYPE") -> Column:
    """A type spelled the standard way (``' bills '`` gives ``Bills``); unknown types give ``Other``."""
    t = F.initcap(F.lower(F.trim(F.col(c))))
    return F.when(t.isin(*TRANSACTION_TYPES), t).otherwise(F.lit("Other"))


def spend_features(credit: DataFrame) -> DataFrame:
    """Per non-NULL CUST_SSN: TXN_COUNT, TOTAL_VALUE and the share of purchases in each type."""
    value = ticks("TRANSACTION_VALUE")
    purchase = F.when(value > 0, value)
    per_type = [
        F.sum(F.when(canonical_type() == t, purchase)).alias(f"_P_{t}") for t in TRANSACTION_TYPES + ["Other"]
    ]
    agg = (
        credit.where(F.col("CUST_SSN").isNotNull())
        .groupBy("CUST_SSN")
        .agg(
            F.count(F.lit(1)).alias("TXN_COUNT"),
            ticks_to_money(F.sum(value)).alias("TOTAL_VALUE"),
            F.sum(purchase).alias("_P_ALL"),
            *per_type,
        )
    )
    shares = {
        f"SHARE_{t.upper()}": F.coalesce(F.col(f"_P_{t}") / F.col("_P_ALL"), F.lit(0)).cast("double")
        for t in TRANSACTION_TYPES + ["Other"]
    }
    return agg.withColumns(shares).select("CUST_SSN", "TXN_COUNT", "TOTAL_VALUE", *shares)


def customer_spend_segments(credit: DataFrame, cardholders: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Each customer's spending segment (0 to k-1) with the features it was placed by.

    Customers are the SSNs of the customer file; those without transactions
    have no spend in any type.
    """
    work_root(credit.sparkSession)
    customers = cardholders.select(F.col("SSN").alias("CUST_SSN")).where(F.col("CUST_SSN").isNotNull()).distinct()
    features = customers.join(spend_features(credit), "CUST_SSN", "left").fillna(0).checkpoint()
    share_columns = [c for c in features.columns if c.startswith("SHARE_")]
    prepared = features.withColumn("_LOG_COUNT", F.log1p("TXN_COUNT")).withColumn(
        "_LOG_SPEND", F.log1p(F.greatest(F.col("TOTAL_VALUE"), F.lit(0.0)))
    )
    vectors = VectorAssembler(inputCols=["_LOG_COUNT", "_LOG_SPEND", *share_columns], outputCol="_RAW").transform(
        prepared
    )
    scaled = StandardScaler(inputCol="_RAW", outputCol="_X", withMean=True, withStd=True).fit(vectors).transform(vectors)
    model = KMeans(k=k, seed=seed, featuresCol="_X", predictionCol="SEGMENT", maxIter=30).fit(scaled)
    return model.transform(scaled).select(
        "CUST_SSN", F.col("SEGMENT").cast("int").alias("SEGMENT"), "TXN_COUNT", "TOTAL_VALUE", *share_columns
    )


def _month_index(ym: Column) -> Column:
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 5, 2).cast("int") - 1


def monthly_history(credit: DataFrame, branch: DataFrame, until: str | None = None) -> DataFrame:
    """Transactions and value per canonical type, branch state and year-month (months up to ``until``).

    A branch listed twice counts once, spellings of a state are one state,
    and a month in which a type had no transactions in a state has a row of
    zeros, from the first to the last month of all.  Rows dated after they were
    received, or more than a year before, have a mistyped date and are left out.
    """
    state = F.upper(F.trim("BRANCH_STATE")).alias("BRANCH_STATE")
    branch = branch.select("BRANCH_CODE", state).groupBy("BRANCH_CODE").agg(F.min("BRANCH_STATE").alias("BRANCH_STATE"))
    day = F.try_to_date("TIMEID", "yyyyMMdd")
    plausible = day.isNotNull()
    if "RECEIVED_AT" in credit.columns:
        plausible &= F.coalesce(delay_days("RECEIVED_AT", day).between(-1, 366), F.lit(True))
    dated = credit.where(plausible).withColumn("YEAR_MONTH", F.substring("TIMEID", 1, 6))
    if until is not None:
        dated = dated.where(F.col("YEAR_MONTH") <= until)
    pairs = dated.join(branch.select("BRANCH_CODE", "BRANCH_STATE"), "BRANCH_CODE", "inner")
    counts = pairs.groupBy(canonical_type().alias("TRANSACTION_TYPE"), "BRANCH_STATE", "YEAR_MONTH").agg(
        F.count(F.lit(1)).cast("double").alias("TXN_COUNT"),
        ticks_to_money(F.coalesce(F.sum(ticks("TRANSACTION_VALUE")), F.lit(0))).alias("VALUE"),
    )
    counts = written_once(counts, "monthly_history")
    first, last = counts.agg(F.min(_month_index(F.col("YEAR_MONTH"))), F.max(_month_index(F.col("YEAR_MONTH")))).first()
    if first is None:
        return counts
    month = lambda t: F.format_string("%04d%02d", F.floor(t / 12), t % 12 + 1)
    months = F.explode(F.transform(F.sequence(F.lit(first), F.lit(last)), month))
    zeros = counts.select("TRANSACTION_TYPE", "BRANCH_STATE").distinct().select(
        "*", months.alias("YEAR_MONTH"), F.lit(0.0).alias("TXN_COUNT"), F.lit(0.0).alias("VALUE")
    )
    return counts.unionByName(zeros).groupBy("TRANSACTION_TYPE", "BRANCH_STATE", "YEAR_MONTH").agg(
        F.sum("TXN_COUNT").alias("TXN_COUNT"), F.sum("VALUE").alias("VALUE")
    )


def monthly_spend_forecast(credit: DataFrame, branch: DataFrame, until: str | None = None) -> DataFrame:
    """Next month's transaction count and value per type and branch state.

    The forecast month is the one after the latest month of the history
    (after ``until`` if given).  Count and value are each deseasonalised by
    the calendar month's index, fitted with a least-squares line over the
    month number, extended one month and seasonalised again; never below 0.
    """
    history = monthly_history(credit, branch, until).withColumn("_T", _month_index(F.col("YEAR_MONTH"))).withColumn(
        "_M", F.substring("YEAR_MONTH", 5, 2)
    )
    per_month = history.groupBy("_M", "YEAR_MONTH").agg(F.sum("TXN_COUNT").alias("_N"), F.sum("VALUE").alias("_V"))
    by_calendar = per_month.groupBy("_M").agg(F.avg("_N").alias("_CN"), F.avg("_V").alias("_CV"))
    # The overall monthly averages are single values: scalar subqueries, not a join.
    avg_n = per_month.select(F.avg("_N")).scalar()
    avg_v = per_month.select(F.avg("_V")).scalar()
    season = by_calendar.select(
        "_M", (F.col("_CN") / avg_n).alias("_SN"), (F.col("_CV") / avg_v).alias("_SV")
    )
    adjusted = history.join(season, "_M").withColumn("_AN", F.col("TXN_COUNT") / F.col("_SN")).withColumn(
        "_AV", F.col("VALUE") / F.col("_SV")
    )
    fits = adjusted.groupBy("TRANSACTION_TYPE", "BRANCH_STATE").agg(
        F.regr_slope("_AN", "_T").alias("_BN"),
        F.regr_intercept("_AN", "_T").alias("_IN"),
        F.regr_slope("_AV", "_T").alias("_BV"),
        F.regr_intercept("_AV", "_T").alias("_IV"),
        F.avg("_AN").alias("_MEAN_N"),
        F.avg("_AV").alias("_MEAN_V"),
        F.count(F.lit(1)).alias("HISTORY_MONTHS"),
    )
    last = history.select(F.max("_T")).first()[0]
    target = (last if last is not None else 0) + 1
    target_month = f"{target // 12:04d}{target % 12 + 1:02d}"
    fits = fits.withColumn("_M", F.lit(target_month[4:6])).join(season, "_M", "left")

    def extend(slope: str, intercept: str, mean: str, index: str) -> Column:
        line = F.col(intercept) + F.col(slope) * F.lit(target)
        level = F.coalesce(line, F.col(mean))  # one month of history: no line, use its level
        return F.greatest(level * F.coalesce(F.col(index), F.lit(1.0)), F.lit(0.0))

    return fits.select(
        "TRANSACTION_TYPE",
        "BRANCH_STATE",
        F.lit(target_month).alias("FORECAST_MONTH"),
        extend("_BN", "_IN", "_MEAN_N", "_SN").alias("FORECAST_TXN_COUNT"),
        extend("_BV", "_IV", "_MEAN_V", "_SV").alias("FORECAST_VALUE"),
        "HISTORY_MONTHS",
    )
