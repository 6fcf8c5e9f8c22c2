"""Data-quality checks on the raw tables.

Known branches and cards come from the raw branch and customer files (so a
customer set aside by curation still counts as known).  Each lookup is a
distinct key set joined with a found flag; a NULL key never matches and so
counts as unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions import arrived_days_after, event_date
from cardflow.plans.storage import written_once

# Number of days after the event date from which a record counts as late.
LATE_AFTER_DAYS = 3

CHECKS = [
    "repeated_row",
    "conflicting_id",
    "missing_type",
    "untrimmed_type",
    "missing_value",
    "negative_value",
    "invalid_date",
    "unknown_branch",
    "unknown_card",
    "late_arrival",
]


def _known(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def with_orphan_flags(txns: DataFrame, branches: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Transactions with ``_UNKNOWN_BRANCH`` and ``_UNKNOWN_CARD`` flags.

    Branches are a small dimension and join directly.  Cards are decided per
    distinct card first (an aggregate, in which a card with a huge share of
    the rows is one row), and only the unknown cards, a small fraction, are
    joined back to the transactions.  That set is written once, and Spark
    broadcasts it if its size allows; a larger one is joined by a shuffle,
    whose skewed partitions adaptive execution splits.
    """
    used_cards = txns.select("CREDIT_CARD_NO").where(F.col("CREDIT_CARD_NO").isNotNull()).distinct()
    unknown_cards = used_cards.join(
        cardholders.select("CREDIT_CARD_NO").where(F.col("CREDIT_CARD_NO").isNotNull()), "CREDIT_CARD_NO", "left_anti"
    ).withColumn("_UC", F.lit(True))
    flagged = txns.join(_known(branches, "BRANCH_CODE", "_KB"), "BRANCH_CODE", "left").join(
        written_once(unknown_cards, "unknown_cards"), "CREDIT_CARD_NO", "left"
    )
    return flagged.withColumn("_UNKNOWN_BRANCH", F.col("_KB").isNull()).withColumn(
        "_UNKNOWN_CARD", F.col("_UC").isNotNull() | F.col("CREDIT_CARD_NO").isNull()
    )


def orphan_transactions(credit: DataFrame, branches: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Transactions naming a branch or a card that the raw files do not know."""
    flagged = with_orphan_flags(credit, branches, cardholders)
    reason = (
        F.when(F.col("_UNKNOWN_BRANCH") & F.col("_UNKNOWN_CARD"), F.lit("unknown branch and card"))
        .when(F.col("_UNKNOWN_BRANCH"), F.lit("unknown branch"))
        .when(F.col("_UNKNOWN_CARD"), F.lit("unknown card"))
    )
    return flagged.withColumn("REASON", reason).where(F.col("REASON").isNotNull()).select(*credit.columns, "REASON")


def date_problem(year: str = "YEAR", month: str = "MONTH", day: str = "DAY") -> Column:
    """'missing part', 'not a calendar date', or NULL for a real date."""
    missing = F.col(year).isNull() | F.col(month).isNull() | F.col(day).isNull()
    return F.when(missing, F.lit("missing part")).when(
        event_date(year, month, day).isNull(), F.lit("not a calendar date")
    )


def invalid_date_transactions(card_txns: DataFrame) -> DataFrame:
    """Raw transactions whose year, month and day are missing or no real date."""
    return (
        card_txns.withColumn("REASON", date_problem())
        .where(F.col("REASON").isNotNull())
        .select("TRANSACTION_ID", "YEAR", "MONTH", "DAY", "REASON")
    )


def duplicate_ssn_customers(cardholders: DataFrame) -> DataFrame:
    """SSNs held by two or more raw customer rows, with row, distinct-row and card counts.

    Distinct rows compare every column, NULLs equal to each other: a struct
    of the whole row is one grouping value.
    """
    whole_row = F.struct(*[F.col(c) for c in cardholders.columns])
    return (
        cardholders.groupBy("SSN")
        .agg(
            F.count(F.lit(1)).alias("ROW_COUNT"),
            F.count_distinct(whole_row).alias("DISTINCT_ROWS"),
            F.count_distinct("CREDIT_CARD_NO").alias("CARD_COUNT"),
        )
        .where(F.col("ROW_COUNT") >= 2)
    )


def data_quality_summary(card_txns: DataFrame, branches: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Number of raw transactions failing each check, with the table's row count.

    One pass counts every check that a row fails by itself.  Only ids that occur
    more than once can have repeated or conflicting rows: these few are written
    once, and their rows alone are grouped and compared whole.  ``stack`` turns the
    counts into one row per check.
    """
    flagged = with_orphan_flags(card_txns, branches, cardholders)
    when_ok = event_date()
    row_checks = {
        "missing_type": F.col("TRANSACTION_TYPE").isNull(),
        "untrimmed_type": F.col("TRANSACTION_TYPE").rlike(r"^\s|\s$"),
        "missing_value": F.col("TRANSACTION_VALUE").isNull(),
        "negative_value": F.col("TRANSACTION_VALUE") < 0,
        "invalid_date": date_problem().isNotNull(),
        "unknown_branch": F.col("_UNKNOWN_BRANCH"),
        "unknown_card": F.col("_UNKNOWN_CARD"),
        "late_arrival": when_ok.isNotNull() & arrived_days_after("RECEIVED_AT", when_ok, LATE_AFTER_DAYS),
    }
    totals = flagged.agg(F.count(F.lit(1)).alias("_TOTAL"), *[F.count_if(cond).alias(name) for name, cond in row_checks.items()])
    several = card_txns.groupBy(F.col("TRANSACTION_ID").alias("_ID")).agg(F.count(F.lit(1)).alias("_N")).where("_N > 1").select("_ID")
    same_id = F.col("TRANSACTION_ID").eqNullSafe(F.col("_ID"))
    versions = (
        card_txns.join(written_once(several, "repeated_ids"), same_id, "left_semi")
        .groupBy(*card_txns.columns).agg(F.count(F.lit(1)).alias("_N"))
        .withColumn("_VERSIONS", F.count(F.lit(1)).over(Window.partitionBy("TRANSACTION_ID")))
    )
    repeats = versions.agg(
        F.sum(F.col("_N") - 1).alias("repeated_row"), F.sum(F.when(F.col("_VERSIONS") >= 2, F.col("_N"))).alias("conflicting_id")
    )
    stacked = ", ".join(f"'{name}', CAST(COALESCE({name}, 0) AS BIGINT)" for name in CHECKS)
    return totals.crossJoin(repeats).selectExpr(
        f"stack({len(CHECKS)}, {stacked}) AS (CHECK_NAME, FAILING_ROWS)", "CAST(COALESCE(_TOTAL, 0) AS BIGINT) AS TOTAL_ROWS"
    )
