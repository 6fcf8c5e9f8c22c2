"""Merging newly delivered transactions into the curated table, and keeping
per-month totals current without recounting every month.

The merge is an upsert by TRANSACTION_ID: one aggregate picks the winning
new record per id (``max(struct(FILE_NAME, LINE_NO, ...))``), the existing
table is reduced to one row per id, and the old ids that have a new record
are dropped with an anti join.  No step sorts or collects an id's versions.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions import money, timeid, year_month_of
from cardflow.operators.analytics import dedupe_transactions
from cardflow.operators.cleaning import CREDIT_COLUMNS
from cardflow.plans.storage import write_version, written_once

TOTALS_COLUMNS = ["YEAR_MONTH", "TRANSACTION_TYPE", "TXN_COUNT", "TOTAL_VALUE"]


def new_credit_records(parsed: DataFrame) -> DataFrame:
    """Parsed credit lines as curated rows (TIMEID built, RECEIVED_AT unknown), keeping FILE_NAME and LINE_NO."""
    return parsed.select(
        "TRANSACTION_ID",
        "CREDIT_CARD_NO",
        "CUST_SSN",
        "BRANCH_CODE",
        "TRANSACTION_TYPE",
        "TRANSACTION_VALUE",
        timeid("YEAR", "MONTH", "DAY").alias("TIMEID"),
        F.lit(None).cast("timestamp").alias("RECEIVED_AT"),
        "FILE_NAME",
        "LINE_NO",
    )


def merge_new_transactions(credit: DataFrame, new_records: DataFrame, merged_files: DataFrame | None = None) -> DataFrame:
    """Upsert new records into the curated transactions by TRANSACTION_ID.

    Per id, the new record from the greatest (FILE_NAME, LINE_NO) wins;
    without one, the latest received old version wins (ties: smallest row).
    Rows whose id is NULL, on either side, are kept as they are, but for
    those of ``merged_files``, which ``credit`` already has.
    """
    others = [c for c in CREDIT_COLUMNS if c != "TRANSACTION_ID"]
    keyed_new = new_records.where(F.col("TRANSACTION_ID").isNotNull())
    best_new = (
        keyed_new.groupBy("TRANSACTION_ID")
        .agg(F.max(F.struct("FILE_NAME", "LINE_NO", *others)).alias("_B"))
        .select("TRANSACTION_ID", *[F.col(f"_B.{c}").alias(c) for c in others])
    )
    best_old = dedupe_transactions(credit.where(F.col("TRANSACTION_ID").isNotNull()))
    kept_old = best_old.join(best_new.select("TRANSACTION_ID"), "TRANSACTION_ID", "left_anti")
    null_old = credit.where(F.col("TRANSACTION_ID").isNull()).select(*CREDIT_COLUMNS)
    null_new = new_records.where(F.col("TRANSACTION_ID").isNull())
    if merged_files is not None:
        null_new = null_new.join(merged_files, "FILE_NAME", "left_anti")
    null_new = null_new.select(*CREDIT_COLUMNS)
    return (
        kept_old.select(*CREDIT_COLUMNS)
        .unionByName(best_new.select(*CREDIT_COLUMNS))
        .unionByName(null_old)
        .unionByName(null_new)
    )


def merge_version(new_records: DataFrame, folder: str, credit: DataFrame | None = None, previous: str | None = None) -> DataFrame:
    """Merge ``new_records`` into a new version of the transactions in ``folder``.

    The old rows are ``credit``, or the version in the folder ``previous``.  A
    version keeps the names of the files merged into it, so merging the same
    files into it again changes nothing.
    """
    spark = new_records.sparkSession
    known = spark.read.parquet(f"{previous}/merged_files") if previous else None
    old = spark.read.parquet(f"{previous}/credit") if previous else credit
    files = new_records.select("FILE_NAME").distinct()
    write_version(files if known is None else files.union(known).distinct(), f"{folder}/merged_files")
    return write_version(merge_new_transactions(old, new_records, known), f"{folder}/credit")


def monthly_type_totals(credit: DataFrame) -> DataFrame:
    """Count and exact total value per year-month and exact type; rows without TIMEID are left out."""
    return (
        credit.where(F.col("TIMEID").isNotNull())
        .groupBy(year_month_of("TIMEID").alias("YEAR_MONTH"), "TRANSACTION_TYPE")
        .agg(F.count(F.lit(1)).alias("TXN_COUNT"), money("TRANSACTION_VALUE").alias("TOTAL_VALUE"))
    )


def source_months(credit: DataFrame, new_records: DataFrame) -> DataFrame:
    """Per month, number and checksum of the rows that a merge takes in, old and delivered ones.

    One pass without moving rows, to tell which months have changed since.
    """
    columns = [*CREDIT_COLUMNS, "FILE_NAME", "LINE_NO"]
    rows = new_records.select(*columns).unionByName(credit.select(*CREDIT_COLUMNS), allowMissingColumns=True)
    return rows.groupBy(_month()).agg(F.count(F.lit(1)).alias("ROWS"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("CHECKSUM"))


def _month() -> Column:
    """The month of a row's TIMEID; empty text if it has none."""
    return F.coalesce(year_month_of("TIMEID"), F.lit("")).alias("YEAR_MONTH")


def recounted_totals(credit: DataFrame, new_records: DataFrame, changed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Months whose totals may differ once rows were added in ``changed`` months, and their totals after the merge.

    A correction can move its id out of another month, so the months of all
    versions of the ids in changed months count.  Only ids with a row in those
    months are merged again.
    """
    versions = credit.select("TRANSACTION_ID", _month()).unionByName(new_records.select("TRANSACTION_ID", _month()))
    ids_in = lambda months: versions.join(months, "YEAR_MONTH", "left_semi").select(F.col("TRANSACTION_ID").alias("_ID")).distinct()
    of_ids = lambda rows, ids: rows.join(ids, F.col("TRANSACTION_ID").eqNullSafe(F.col("_ID")), "left_semi")
    touched = written_once(of_ids(versions, ids_in(changed)).select("YEAR_MONTH").unionByName(changed).distinct(), "touched_months")
    ids = ids_in(touched)
    totals = monthly_type_totals(merge_new_transactions(of_ids(credit, ids), of_ids(new_records, ids)))
    return touched, totals.join(touched, "YEAR_MONTH", "left_semi")


def keep_monthly_type_totals(credit: DataFrame, new_records: DataFrame, root: str) -> DataFrame:
    """Totals of ``credit`` with ``new_records`` merged in, kept below ``root`` and brought up to date.

    The first run counts every month.  Later ones find the months with new rows,
    delivered or corrected, and recount those alone; without any the kept
    totals stay as they are.  Rows are added to both tables, but never taken out.
    """
    spark = credit.sparkSession
    months = source_months(credit, new_records)
    version = time.time_ns()
    try:
        last = spark.read.parquet(f"{root}/totals").agg(F.max("VERSION")).first()[0]
    except AnalysisException:  # nothing is kept yet
        write_version(months, f"{root}/sources/VERSION={version}")
        return write_version(monthly_type_totals(merge_new_transactions(credit, new_records)), f"{root}/totals/VERSION={version}")
    months = write_version(months, f"{root}/sources/VERSION={version}")
    known = spark.read.parquet(f"{root}/sources/VERSION={last}")
    kept = spark.read.parquet(f"{root}/totals/VERSION={last}")
    changed = months.exceptAll(known).select("YEAR_MONTH")
    if changed.isEmpty():
        return kept
    touched, recounted = recounted_totals(credit, new_records, written_once(changed, "changed_months"))
    untouched = kept.join(touched, "YEAR_MONTH", "left_anti")
    return write_version(untouched.select(*TOTALS_COLUMNS).unionByName(recounted.select(*TOTALS_COLUMNS)), f"{root}/totals/VERSION={version}")
