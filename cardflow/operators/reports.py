"""Standard reports over the curated star schema.

Inputs are the curated tables: ``credit`` (transactions with TIMEID),
``branch`` and ``customer``.  Conventions shared by all reports:

* Money is the exact decimal sum of the non-NULL values, rounded half away
  from zero to cents (``cardflow.functions.money``).
* ``MONTH`` is characters 5-6 of TIMEID, so the years are pooled.
* Joining transactions to branches keeps every pair of a transaction and a
  branch row with its code: transactions of unknown branches drop out and a
  branch code listed twice counts twice.
* Types and names given as parameters match ignoring case and trailing spaces;
  grouping keys compare exactly, with NULL a group of its own.

Plans: the branch table is a small dimension, so Spark's size check
broadcasts it and the join runs map-side before the partial aggregation;
each report then shuffles only aggregated rows.  Per-group winners use an
aggregate of a struct (``max(struct(count, -code))``) rather than a sorted
window wherever one winner is needed, and a window over already aggregated
rows where ties must be kept.

The totals, rankings and shares (all but ``top_customers``) also accept the
daily totals of :func:`daily_totals` in place of ``credit``, with the same
result, so several reports can share one pass over the transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions import half_up_ratio, money, month_of, name_key, ticks, ticks_to_money

# Name under which the monthly type-share report is readable from SQL.
TYPE_SHARE_VIEW = "GetTransactionTypePercentageByMonth"


# What daily totals add up: transactions, those with a value, and the value in ticks.
MEASURES = ["TRANSACTIONS", "VALUED", "TICKS"]


def _measured(credit: DataFrame) -> DataFrame:
    """``credit`` with the :data:`MEASURES` of each row; daily totals have them already."""
    if set(MEASURES) <= set(credit.columns):
        return credit
    return credit.withColumns(
        {
            "TRANSACTIONS": F.lit(1),
            "VALUED": F.col("TRANSACTION_VALUE").isNotNull().cast("int"),
            "TICKS": ticks("TRANSACTION_VALUE"),
        }
    )


def daily_totals(credit: DataFrame) -> DataFrame:
    """One row per branch, day and type with the sums of the :data:`MEASURES`."""
    sums = [F.sum(x).alias(x) for x in MEASURES]
    return _measured(credit).groupBy("BRANCH_CODE", "TIMEID", "TRANSACTION_TYPE").agg(*sums)


def _transactions() -> Column:
    return F.sum("TRANSACTIONS")


def _typed_transactions() -> Column:
    return F.sum(F.when(F.col("TRANSACTION_TYPE").isNotNull(), F.col("TRANSACTIONS")).otherwise(0))


def _value() -> Column:
    return ticks_to_money(F.sum("TICKS"))


def _with_branch(credit: DataFrame, branch: DataFrame, *branch_columns: str) -> DataFrame:
    """Transactions paired with every branch row of the same code."""
    return _measured(credit).join(branch.select("BRANCH_CODE", *branch_columns), "BRANCH_CODE", "inner")


def _type_matches(txn_type: str, exact: bool = False) -> Column:
    if exact:
        return F.col("TRANSACTION_TYPE") == F.lit(txn_type)
    return name_key("TRANSACTION_TYPE") == name_key(F.lit(txn_type))


# ---------------------------------------------------------------------------
# Listings
# ---------------------------------------------------------------------------


def transactions_by_zip_month(
    credit: DataFrame, customer: DataFrame, zip_code: str, year: int, month: int
) -> DataFrame:
    """Transactions of the residents of one ZIP in one month, latest day first.

    Both filters run before the join.  The ZIP filter shrinks the customer
    side to a handful of rows, which adaptive execution broadcasts, so the
    transactions are not shuffled by card.
    """
    prefix = f"{int(year):04d}{int(month):02d}"
    residents = customer.where(F.col("CUST_ZIP") == F.lit(zip_code)).select("CREDIT_CARD_NO", "CUST_ZIP")
    in_month = credit.where(F.col("TIMEID").startswith(prefix))
    joined = in_month.join(residents, "CREDIT_CARD_NO", "inner")
    return joined.select("CUST_ZIP", *credit.columns).orderBy(F.desc("TIMEID"), F.asc("TRANSACTION_ID"))


def card_transactions_between(
    credit: DataFrame, customer: DataFrame, card_no: str, start: str, end: str
) -> DataFrame:
    """One card's transactions between two text dates (inclusive), newest first.

    The card filter reaches both scans, and the card's holders are a row or two.
    """
    txns = credit.where((F.col("CREDIT_CARD_NO") == F.lit(card_no)) & F.col("TIMEID").between(start, end))
    holders = customer.where(F.col("CREDIT_CARD_NO") == F.lit(card_no)).select("CREDIT_CARD_NO", "FIRST_NAME", "LAST_NAME")
    joined = txns.join(holders, "CREDIT_CARD_NO", "inner")
    return joined.select("FIRST_NAME", "LAST_NAME", *credit.columns).orderBy(
        F.desc("TIMEID"), F.asc("TRANSACTION_ID")
    )


def transactions_of_type(credit: DataFrame, txn_type: str = "Bills", exact: bool = False) -> DataFrame:
    """Every transaction of one type, matched ignoring case and trailing spaces.

    ``exact=True`` compares the text as it is, which lets the filter reach the
    Parquet scan.
    """
    return credit.where(_type_matches(txn_type, exact))


# ---------------------------------------------------------------------------
# Totals and rankings
# ---------------------------------------------------------------------------


def totals_by_type(credit: DataFrame) -> DataFrame:
    """Count of non-NULL types and total value per exact transaction type."""
    return _measured(credit).groupBy("TRANSACTION_TYPE").agg(
        _typed_transactions().alias("Transaction_count"),
        _value().alias("Transaction_Sum"),
    )


def totals_by_branch_state(credit: DataFrame, branch: DataFrame) -> DataFrame:
    """Count of non-NULL types and total value per branch state."""
    return _with_branch(credit, branch, "BRANCH_STATE").groupBy("BRANCH_STATE").agg(
        _typed_transactions().alias("Total_Transactions"),
        _value().alias("Total_Values"),
    )


def type_frequency(credit: DataFrame) -> DataFrame:
    """Types ranked by how many of their transactions carry a value."""
    return (
        _measured(credit)
        .groupBy("TRANSACTION_TYPE")
        .agg(F.sum("VALUED").alias("TRANSACTION_COUNT"))
        .orderBy(F.desc("TRANSACTION_COUNT"), F.asc_nulls_first("TRANSACTION_TYPE"))
    )


def customers_by_state(customer: DataFrame) -> DataFrame:
    """Customer states ranked by number of card records (not distinct)."""
    return (
        customer.groupBy("CUST_STATE")
        .agg(F.count("CREDIT_CARD_NO").alias("CUSTOMER_COUNT"))
        .orderBy(F.desc("CUSTOMER_COUNT"), F.asc_nulls_first("CUST_STATE"))
    )


def top_customers(credit: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` SSNs with the largest total value; ties go to the lower SSN.

    ``orderBy`` followed by ``limit`` plans as a top-k: each partition keeps
    its best ``n`` rows and only those reach the final task.
    """
    return (
        credit.groupBy("CUST_SSN")
        .agg(money("TRANSACTION_VALUE").alias("Transaction_Amount"))
        .orderBy(F.desc_nulls_last("Transaction_Amount"), F.asc_nulls_first("CUST_SSN"))
        .limit(n)
    )


def months_by_value(credit: DataFrame, n: int | None = None) -> DataFrame:
    """Calendar months (years pooled) by total value; the first ``n`` if given."""
    ranked = (
        _measured(credit)
        .groupBy(month_of("TIMEID").alias("MONTH"))
        .agg(_value().alias("Transaction_Amount"))
        .orderBy(F.desc_nulls_last("Transaction_Amount"), F.asc_nulls_first("MONTH"))
    )
    return ranked if n is None else ranked.limit(n)


def branches_by_type_value(
    credit: DataFrame, branch: DataFrame, txn_type: str = "Healthcare", n: int | None = None, exact: bool = False
) -> DataFrame:
    """Branches ranked by total value of one transaction type."""
    ranked = (
        _with_branch(credit.where(_type_matches(txn_type, exact)), branch)
        .groupBy(F.col("BRANCH_CODE").alias("Branch_Code"))
        .agg(_value().alias("Transaction_Amount"))
        .orderBy(F.desc_nulls_last("Transaction_Amount"), F.asc("Branch_Code"))
    )
    return ranked if n is None else ranked.limit(n)


def busiest_branch_per_day(credit: DataFrame, branch: DataFrame) -> DataFrame:
    """Per day, the branch with the most transactions; the lowest code wins a tie.

    Counts per (day, branch) are aggregated first; the winner per day is then
    ``max(struct(count, -code))``, a hash aggregate with map-side partial
    results instead of a sort of every day's rows.
    """
    pairs = _with_branch(credit.where(F.col("TIMEID").isNotNull()), branch)
    counts = pairs.groupBy("TIMEID", "BRANCH_CODE").agg(_transactions().alias("N"))
    best = counts.groupBy("TIMEID").agg(F.max(F.struct(F.col("N"), (-F.col("BRANCH_CODE")).alias("NEG_CODE"))).alias("B"))
    return best.select(
        (-F.col("B.NEG_CODE")).alias("BRANCH_CODE"),
        F.col("TIMEID").alias("TRANSACTION_DATE"),
        F.col("B.N").alias("NUM_TRANSACTIONS"),
    )


def transactions_per_branch(credit: DataFrame, branch: DataFrame) -> DataFrame:
    """Transactions per known branch, fewest first, then by code."""
    return (
        _with_branch(credit, branch)
        .groupBy(F.col("BRANCH_CODE").alias("BRANCH"))
        .agg(_transactions().alias("TRANSACTION_COUNT"))
        .orderBy(F.asc("TRANSACTION_COUNT"), F.asc("BRANCH"))
    )


def type_popularity(credit: DataFrame, branch: DataFrame, distinct_branches: bool = False) -> DataFrame:
    """Types by number of transactions at known branches.

    The legacy query counts joined rows although the column is named
    NUMBER_OF_BRANCHES; ``distinct_branches=True`` counts distinct branch
    codes instead, as its comment intends.
    """
    pairs = _with_branch(credit, branch)
    if distinct_branches:
        # Distinct (type, code) pairs first: a small aggregate, then a count.
        measure = pairs.select("TRANSACTION_TYPE", "BRANCH_CODE").distinct().groupBy("TRANSACTION_TYPE").agg(
            F.count(F.lit(1)).alias("NUMBER_OF_BRANCHES")
        )
    else:
        measure = pairs.groupBy("TRANSACTION_TYPE").agg(_transactions().alias("NUMBER_OF_BRANCHES"))
    return measure.orderBy(F.desc("NUMBER_OF_BRANCHES"), F.asc_nulls_first("TRANSACTION_TYPE"))


def months_for_type(
    credit: DataFrame, branch: DataFrame, txn_type: str = "Bills", by: str = "count", exact: bool = False
) -> DataFrame:
    """Calendar months ranked by the transactions of one type at known branches.

    ``by="count"`` (the legacy query) counts them; ``by="value"`` (its
    comment's intent) ranks by their total value.
    """
    matching = credit.where(_type_matches(txn_type, exact))
    grouped = _with_branch(matching, branch).groupBy(month_of("TIMEID").alias("MONTH"))
    if by == "count":
        return grouped.agg(_transactions().alias("TRANSACTION_COUNT")).orderBy(
            F.desc("TRANSACTION_COUNT"), F.asc_nulls_first("MONTH")
        )
    if by == "value":
        return grouped.agg(_value().alias("Transaction_Amount")).orderBy(
            F.desc_nulls_last("Transaction_Amount"), F.asc_nulls_first("MONTH")
        )
    raise ValueError(f"by must be 'count' or 'value', not {by!r}")


# ---------------------------------------------------------------------------
# Shares and per-group extremes
# ---------------------------------------------------------------------------


def _share_percentage(count: str, total: Column) -> Column:
    return half_up_ratio(F.col(count) * F.lit(100), total, 4)


def type_share_by_month(credit: DataFrame) -> DataFrame:
    """Each type's percentage of its calendar month's transaction count.

    Rows without a TIMEID are left out.  The month total is a window sum
    over the already aggregated (month, type) counts.
    """
    counts = (
        _measured(credit)
        .where(F.col("TIMEID").isNotNull())
        .groupBy(month_of("TIMEID").alias("MONTH"), "TRANSACTION_TYPE")
        .agg(_transactions().alias("TOTAL_COUNT"))
    )
    month_total = F.sum("TOTAL_COUNT").over(Window.partitionBy("MONTH"))
    return counts.select(
        "MONTH", "TRANSACTION_TYPE", "TOTAL_COUNT", _share_percentage("TOTAL_COUNT", month_total).alias("TRANSACTION_PERCENTAGE")
    )


def type_share_by_month_view(credit: DataFrame, name: str = TYPE_SHARE_VIEW) -> DataFrame:
    """The monthly type-share report, also registered as a view for SQL users.

    The view is session-scoped and reads the same plan, so
    ``SELECT * FROM GetTransactionTypePercentageByMonth`` returns these rows.
    """
    report = type_share_by_month(credit)
    report.createOrReplaceTempView(name)
    return credit.sparkSession.table(name)


def _type_counts_by(credit: DataFrame, branch: DataFrame, group: str, group_expr: Column) -> DataFrame:
    pairs = _with_branch(credit, branch, "BRANCH_STATE")
    return pairs.groupBy(group_expr.alias(group), "TRANSACTION_TYPE").agg(_transactions().alias("N"))


def _extreme_types_by_state(credit: DataFrame, branch: DataFrame, largest: bool) -> DataFrame:
    counts = _type_counts_by(credit, branch, "BRANCH_STATE", F.col("BRANCH_STATE")).where(
        F.col("BRANCH_STATE").isNotNull()
    )
    w = Window.partitionBy("BRANCH_STATE")
    extreme = F.max("N").over(w) if largest else F.min("N").over(w)
    return counts.withColumn("EXTREME", extreme).where(F.col("N") == F.col("EXTREME")).select(
        "BRANCH_STATE", F.col("N").alias("TRANSACTION_COUNT"), "TRANSACTION_TYPE"
    )


def top_type_by_state(credit: DataFrame, branch: DataFrame) -> DataFrame:
    """Per branch state, the most frequent type(s); ties are all kept."""
    return _extreme_types_by_state(credit, branch, largest=True)


def bottom_type_by_state(credit: DataFrame, branch: DataFrame) -> DataFrame:
    """Per branch state, the least frequent type(s) among those occurring there."""
    return _extreme_types_by_state(credit, branch, largest=False)


def top_type_by_month(credit: DataFrame, branch: DataFrame, match_month: bool = True) -> DataFrame:
    """Per calendar month, the most frequent type(s) at known branches; ties kept.

    ``match_month=False`` reproduces the legacy query as written: each
    (month, type) count is matched against every month's maximum without
    comparing the months, so a count equal to two months' maxima appears
    twice and a type can appear for a month where it is not the top.
    """
    counts = _type_counts_by(credit, branch, "MONTH", month_of("TIMEID"))
    if match_month:
        top = F.max("N").over(Window.partitionBy("MONTH"))
        return counts.withColumn("TOP", top).where(F.col("N") == F.col("TOP")).select("MONTH", "TRANSACTION_TYPE", F.col("N").alias("MAX_COUNT"))
    maxima = counts.groupBy(F.col("MONTH").alias("M2")).agg(F.max("N").alias("MAX_N"))
    return counts.join(maxima, counts["N"] == maxima["MAX_N"], "inner").select(
        "MONTH", "TRANSACTION_TYPE", F.col("N").alias("MAX_COUNT")
    )
