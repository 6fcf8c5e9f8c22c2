"""Structured Streaming versions of ingestion, running totals and late-data handling.

Every job takes a streaming DataFrame and an output folder that holds both
its results and its checkpoint, runs until it has caught up with the input
(``availableNow``) and returns the current result as a batch DataFrame.
Started again with the same folder, a job resumes from its checkpoint:
nothing is lost and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions import arrived_days_after, ticks_to_money, delay_days, event_date, exact_sum
from cardflow.operators import patterns
from cardflow.sources import landing
from cardflow.streaming.sinks import append_files, read_update_log, write_closing, write_parts, write_update_log

# Column order of parsed transaction records.
INGEST_CREDIT_COLUMNS = ["FILE_NAME", "LINE_NO", "BRANCH_CODE", "CREDIT_CARD_NO", "CUST_SSN", "DAY", "MONTH",
                         "TRANSACTION_ID", "TRANSACTION_TYPE", "TRANSACTION_VALUE", "YEAR"]
# Days after the event date from which a record is flagged late, and from which it is no longer counted.
LATE_AFTER_DAYS = 3
TOO_LATE_AFTER_DAYS = 7


def _current(spark: SparkSession, path: str, keys: list[str], values: list[str], schema: str) -> DataFrame:
    """Latest value per key of an update log; empty before the first update."""
    current = read_update_log(spark, path, keys, values)
    return current if current is not None else spark.createDataFrame([], schema)


def stream_ingest_credit_json(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse transaction JSON lines as files arrive; good rows and quarantined lines, exactly once."""
    good, bad = landing.parse_kind(lines, "credit")
    append_files(good.select(*INGEST_CREDIT_COLUMNS), f"{out_dir}/raw_credit", f"{out_dir}/_checkpoints/raw_credit")
    append_files(bad, f"{out_dir}/quarantine", f"{out_dir}/_checkpoints/quarantine")
    return lines.sparkSession.read.parquet(f"{out_dir}/raw_credit")


def stream_totals_by_type(txns: DataFrame, out_dir: str) -> DataFrame:
    """Running count of non-NULL types and exact total value per type."""
    totals = txns.groupBy("TRANSACTION_TYPE").agg(
        F.count("TRANSACTION_TYPE").alias("Transaction_count"), exact_sum("TRANSACTION_VALUE").alias("_S")
    )
    write_update_log(totals, f"{out_dir}/updates", f"{out_dir}/_checkpoint")
    current = _current(
        txns.sparkSession, f"{out_dir}/updates", ["TRANSACTION_TYPE"], ["Transaction_count", "_S"],
        "TRANSACTION_TYPE string, Transaction_count bigint, _S bigint",
    )
    return current.select("TRANSACTION_TYPE", "Transaction_count", ticks_to_money("_S").alias("Transaction_Sum"))


def stream_totals_by_branch_state(txns: DataFrame, branch: DataFrame, out_dir: str) -> DataFrame:
    """Running count and value per branch state; the static branch table is joined to each batch."""
    pairs = txns.join(branch.select("BRANCH_CODE", "BRANCH_STATE"), "BRANCH_CODE", "inner")
    totals = pairs.groupBy("BRANCH_STATE").agg(
        F.count("TRANSACTION_TYPE").alias("Total_Transactions"), exact_sum("TRANSACTION_VALUE").alias("_S")
    )
    write_update_log(totals, f"{out_dir}/updates", f"{out_dir}/_checkpoint")
    current = _current(
        txns.sparkSession, f"{out_dir}/updates", ["BRANCH_STATE"], ["Total_Transactions", "_S"],
        "BRANCH_STATE string, Total_Transactions bigint, _S bigint",
    )
    return current.select("BRANCH_STATE", "Total_Transactions", ticks_to_money("_S").alias("Total_Values"))


def stream_dedupe_transactions(txns: DataFrame, out_dir: str) -> DataFrame:
    """Each TRANSACTION_ID once: its earliest received version, later versions dropped.

    The first version of an id is a streaming ``min(struct(RECEIVED_AT,
    ...))`` per id, kept in Spark's keyed state store (one entry per id, in
    the checkpoint), so no batch has to look at the ids written before.  A
    later version never displaces the first; where versions arrive together,
    the earliest received (then the smallest row) wins.  The current table is
    the latest entry per id of the update log, so every id appears once,
    also after a restart.
    """
    columns = txns.columns
    others = [c for c in columns if c not in ("TRANSACTION_ID", "RECEIVED_AT")]
    first = txns.groupBy("TRANSACTION_ID").agg(F.min(F.struct("RECEIVED_AT", *others)).alias("_F"))
    write_update_log(first, f"{out_dir}/updates", f"{out_dir}/_checkpoint")
    spark = txns.sparkSession
    current = read_update_log(spark, f"{out_dir}/updates", ["TRANSACTION_ID"], ["_F"])
    if current is None:
        return spark.createDataFrame([], txns.schema)
    return current.select("TRANSACTION_ID", *[F.col(f"_F.{c}").alias(c) for c in others + ["RECEIVED_AT"]]).select(
        *columns
    )


def stream_late_transactions(txns: DataFrame, out_dir: str) -> DataFrame:
    """Transactions arriving three or more days after their (valid) event date."""
    dated = txns.withColumn("EVENT_DATE", event_date())
    late = dated.where(F.col("EVENT_DATE").isNotNull() & arrived_days_after("RECEIVED_AT", "EVENT_DATE", LATE_AFTER_DAYS))
    out = late.select(
        "TRANSACTION_ID", "EVENT_DATE", "RECEIVED_AT", delay_days("RECEIVED_AT", "EVENT_DATE").cast("int").alias("DELAY_DAYS")
    )
    append_files(out, f"{out_dir}/late", f"{out_dir}/_checkpoint")
    return txns.sparkSession.read.parquet(f"{out_dir}/late")


def stream_daily_branch_counts(txns: DataFrame, out_dir: str) -> DataFrame:
    """Per event day and branch, counts and values that ignore records arriving seven or more days late.

    Whether a record is too late depends on its own two dates alone, so no
    order of arrival and no wrongly dated record can drop another one.
    Too-late records go to a side output.  Each batch writes its counts per
    day and branch, and these are added up on reading.
    """
    dated = txns.withColumn("EVENT_DATE", event_date()).where(F.col("EVENT_DATE").isNotNull())
    too_late = arrived_days_after("RECEIVED_AT", "EVENT_DATE", TOO_LATE_AFTER_DAYS)
    append_files(dated.where(too_late), f"{out_dir}/too_late", f"{out_dir}/_checkpoints/too_late")

    def counts(batch: DataFrame) -> DataFrame:
        return batch.groupBy("EVENT_DATE", "BRANCH_CODE").agg(
            F.count(F.lit(1)).alias("TXN_COUNT"), exact_sum("TRANSACTION_VALUE").alias("_S")
        )

    write_parts(dated.where(F.coalesce(~too_late, F.lit(True))), f"{out_dir}/counts", f"{out_dir}/_checkpoints/counts", counts)
    parts = txns.sparkSession.read.schema("EVENT_DATE date, BRANCH_CODE bigint, TXN_COUNT bigint, _S bigint").parquet(f"{out_dir}/counts")
    return parts.groupBy("EVENT_DATE", "BRANCH_CODE").agg(
        F.sum("TXN_COUNT").alias("TXN_COUNT"), ticks_to_money(F.sum("_S")).alias("TOTAL_VALUE")
    )


def _in_time(txns: DataFrame) -> DataFrame:
    """Transactions with a real EVENT_DATE that did not arrive too late to count."""
    dated = txns.withColumn("EVENT_DATE", event_date()).where(F.col("EVENT_DATE").isNotNull())
    return dated.where(F.coalesce(~arrived_days_after("RECEIVED_AT", "EVENT_DATE", TOO_LATE_AFTER_DAYS), F.lit(True)))


def stream_card_bursts(txns: DataFrame, out_dir: str, min_txns: int = 5) -> DataFrame:
    """Unbroken runs of days on which a card was used, with at least ``min_txns`` transactions.

    Transactions arrive in order of RECEIVED_AT, and later ones than
    ``TOO_LATE_AFTER_DAYS`` do not count.  So a run is complete, and its
    transactions are let go, that many days after the day that could extend it.
    """
    uses = _in_time(txns).select(*patterns.BURST_COLUMNS, "RECEIVED_AT")

    def with_over(rows: DataFrame, received: DataFrame) -> DataFrame:
        over = arrived_days_after(received.scalar(), F.date_add("LAST_DATE", 1), TOO_LATE_AFTER_DAYS)
        return patterns.with_run_of_days(rows).withColumn("OVER", F.coalesce(over, F.lit(False)))

    finish = lambda runs: patterns.card_bursts(runs, min_txns)
    done, still_open = write_closing(uses, out_dir, f"{out_dir}/_checkpoint", ["CREDIT_CARD_NO", "EVENT_DATE"], with_over, finish)
    columns = ["CREDIT_CARD_NO", "FIRST_DATE", "LAST_DATE", "TXN_COUNT", "BRANCHES"]
    return done.select(*columns).unionByName(patterns.card_bursts(patterns.with_run_of_days(still_open), min_txns).select(*columns))


def stream_cards_in_two_states(txns: DataFrame, branches: DataFrame, out_dir: str) -> DataFrame:
    """Cards used at branches of different states on one day.

    A day is complete, and its transactions are let go, once later ones would be
    too late to count.
    """
    uses = _in_time(txns).join(patterns.branch_states(branches), "BRANCH_CODE").select("CREDIT_CARD_NO", "EVENT_DATE", "STATE", "TRANSACTION_ID", "RECEIVED_AT")

    def with_over(rows: DataFrame, received: DataFrame) -> DataFrame:
        return rows.withColumn("OVER", F.coalesce(arrived_days_after(received.scalar(), "EVENT_DATE", TOO_LATE_AFTER_DAYS), F.lit(False)))

    done, still_open = write_closing(uses, out_dir, f"{out_dir}/_checkpoint", ["CREDIT_CARD_NO", "EVENT_DATE"], with_over, patterns.cards_in_two_states)
    return done.unionByName(patterns.cards_in_two_states(still_open))
