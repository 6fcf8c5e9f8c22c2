"""Dated history of the customers' card records.

Reports can join it on the period that holds a transaction's day, and so use
the details that were valid at the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions import DAY_MICROS, event_date, now_text
from cardflow.operators.table_ops import add_column

KEY = ["SSN", "CREDIT_CARD_NO"]
DETAILS = [
    "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "APT_NO", "STREET_NAME", "CUST_CITY", "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP",
    "CUST_PHONE", "CUST_EMAIL",
]


def customer_history(cardholders: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per SSN, card and version, with the time it starts and the time the next one does.

    Records hold from their LAST_UPDATED; those without a key or a readable
    time are left out.  Of several records for one time a delivered one counts
    (the last line of the last file), else the first by its columns.  A record
    that changes nothing starts no version.

    One aggregate leaves a record per key and time, and both windows share its
    partitioning by key.
    """
    files = [F.col(x) for x in ("FILE_NAME", "LINE_NO")]
    no_file = [F.lit(None).cast("string").alias("FILE_NAME"), F.lit(None).cast("long").alias("LINE_NO")]
    details = [x for x in cardholders.columns if x in DETAILS]
    records = delivered.select(*KEY, "LAST_UPDATED", *files, F.struct(*details).alias("DETAILS")).unionByName(
        cardholders.select(*KEY, "LAST_UPDATED", *no_file, F.struct(*details).alias("DETAILS"))
    )
    is_delivered = F.col("FILE_NAME").isNotNull()
    at_one_time = (
        records.withColumn("VALID_FROM", F.col("LAST_UPDATED").try_cast("timestamp"))
        .dropna(subset=[*KEY, "VALID_FROM"])
        .groupBy(*KEY, "VALID_FROM")
        .agg(
            F.max(F.when(is_delivered, F.struct(*files, "DETAILS"))).alias("NEW"),
            F.min(F.when(~is_delivered, F.col("DETAILS"))).alias("OLD"),
        )
        .select(*KEY, "VALID_FROM", F.coalesce("NEW.DETAILS", "OLD").alias("DETAILS"))
    )
    in_time = Window.partitionBy(*KEY).orderBy("VALID_FROM")
    return (
        at_one_time.withColumn("BEFORE", F.lag("DETAILS").over(in_time))
        .where(~F.col("DETAILS").eqNullSafe(F.col("BEFORE")))
        .withColumn("VALID_TO", F.lead("VALID_FROM").over(in_time))
        .select(*KEY, *[F.col(f"DETAILS.{x}").alias(x) for x in DETAILS], "VALID_FROM", "VALID_TO")
    )


def transactions_with_card_details(card_txns: DataFrame, history: DataFrame) -> DataFrame:
    """Every transaction with the card holder's details as they were on its day.

    Of the versions in ``history`` with the transaction's card, the one that
    started last before the end of the day (UTC) counts; if several SSNs tie, the
    smallest.  Without a version or a real date the details are NULL.

    The version is looked up once for each card and day on which it was used, by
    a window over both kinds of row.  Transactions then join on card and day, so
    a card with many of them is spread over its days.
    """
    txns = card_txns.select("TRANSACTION_ID", "CREDIT_CARD_NO", "BRANCH_CODE", "TRANSACTION_VALUE", event_date().alias("EVENT_DATE"))
    shown = ["SSN", "FIRST_NAME", "LAST_NAME", "CUST_CITY", "CUST_STATE", "CUST_ZIP", "VALID_FROM"]
    days = txns.select("CREDIT_CARD_NO", "EVENT_DATE").dropna().distinct()
    day_end = (F.unix_date("EVENT_DATE").cast("long") + 1) * DAY_MICROS
    moments = days.select("CREDIT_CARD_NO", "EVENT_DATE", day_end.alias("MOMENT"), F.lit(None).alias("DETAILS")).unionByName(
        history.select("CREDIT_CARD_NO", F.lit(None).cast("date").alias("EVENT_DATE"), F.unix_micros("VALID_FROM").alias("MOMENT"), F.struct(*shown).alias("DETAILS"))
    )
    # At one moment days come first, as a version has to start before the day's end; the smallest SSN comes last.
    so_far = Window.partitionBy("CREDIT_CARD_NO").orderBy("MOMENT", F.desc_nulls_first("DETAILS.SSN"))
    found = (
        moments.withColumn("DETAILS", F.last("DETAILS", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where(F.col("EVENT_DATE").isNotNull() & F.col("DETAILS").isNotNull())
    )
    return txns.join(found.drop("MOMENT"), ["CREDIT_CARD_NO", "EVENT_DATE"], "left").select(
        "TRANSACTION_ID", "CREDIT_CARD_NO", "BRANCH_CODE", "TRANSACTION_VALUE", "EVENT_DATE", *[F.col(f"DETAILS.{x}").alias(x) for x in shown]
    )


def customer_master(cardholders: DataFrame, delivered: DataFrame, now: str | None = None) -> DataFrame:
    """One record per customer, put together from all card records and deliveries.

    Records count in order of LAST_UPDATED, latest first (unreadable times last);
    of those with one time delivered ones come first, by the last file and line,
    then the others by their columns.  The address comes whole from the first
    record with a street, the other details are each the first that is filled.
    LAST_UPDATED is the time of the run as text, or ``now``.
    """
    fields = [x for x in cardholders.columns if x not in ("SSN", "LAST_UPDATED")]
    no_file = [F.lit(None).cast("string").alias("FILE_NAME"), F.lit(None).cast("long").alias("LINE_NO")]
    columns = ["SSN", *fields, "LAST_UPDATED", "FILE_NAME", "LINE_NO"]
    records = (
        delivered.select(*columns).unionByName(cardholders.select("SSN", *fields, "LAST_UPDATED", *no_file))
        .where(F.col("SSN").isNotNull()).distinct()
    )
    # cardholders has its columns in table order, the order in which its rows tie.
    latest_first = Window.partitionBy("SSN").orderBy(
        F.desc_nulls_last(F.col("LAST_UPDATED").try_cast("timestamp")), F.desc_nulls_last("FILE_NAME"), F.desc_nulls_last("LINE_NO"),
        *[x for x in cardholders.columns if x != "SSN"],
    )
    filled = lambda x: F.length(F.regexp_replace(F.col(x).cast("string"), r"\s", "")) > 0
    first = lambda x: F.min_by(x, F.when(filled(x), F.col("PLACE"))).alias(x)
    address = ["APT_NO", "STREET_NAME", "CUST_CITY", "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP"]
    merged = records.withColumn("PLACE", F.row_number().over(latest_first)).groupBy("SSN").agg(
        F.array_sort(F.collect_set("CREDIT_CARD_NO")).alias("CREDIT_CARD_NOS"),
        *[first(x) for x in ("FIRST_NAME", "MIDDLE_NAME", "LAST_NAME")],
        F.min_by(F.struct(*address), F.when(filled("STREET_NAME"), F.col("PLACE"))).alias("ADDRESS"),
        *[first(x) for x in ("CUST_PHONE", "CUST_EMAIL")],
    )
    return add_column(merged, "LAST_UPDATED", now_text() if now is None else now).select(
        "SSN", "CREDIT_CARD_NOS", "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "ADDRESS.*", "CUST_PHONE", "CUST_EMAIL", "LAST_UPDATED"
    )
