"""The stored transaction table: daily files, a log of value changes, and tidying both up.

Layout under the table's root::

    data/<name>/              one write of the table, in files that are never changed
    log/<name>/               value changes (TRANSACTION_ID, INCREMENT) not yet in the data
    versions/VERSION=<n>/     one small file that names the data and the log entries of a version

A version is visible once its file is there, whole or not at all, and readers
take the latest.  So they see the same rows before, during and after
compaction, and a run that stops half way leaves only a folder that no version
names.  The next run starts anew from the latest version.

Folders that only earlier versions name are retired: readers that started before
the last commit may still need them, so they are listed for the storage's own
clean-up and never removed here.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions import utc_date
from cardflow.operators.maintenance import adjust_transaction_values

ROWS_PER_FILE = 5_000_000


def _versions(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/versions")
    except AnalysisException:
        return None


def _latest(spark: SparkSession, root: str) -> tuple[int, list[str], list[str]] | None:
    """Number, data folders and log folders of the version in use."""
    versions = _versions(spark, root)
    row = versions.orderBy(F.desc("VERSION")).first() if versions is not None else None
    return (row.VERSION, row.DATA, row.LOG) if row else None


def _commit(spark: SparkSession, root: str, number: int, data: list[str], log: list[str]) -> None:
    # Fails if another run has made this version in the meantime.
    record = spark.createDataFrame([(data, log)], "DATA array<string>, LOG array<string>").coalesce(1)
    record.write.mode("errorifexists").parquet(f"{root}/versions/VERSION={number}")


def is_stored(spark: SparkSession, root: str) -> bool:
    return _latest(spark, root) is not None


def create_table(credit: DataFrame, root: str, adjustments: DataFrame | None = None) -> None:
    """Store ``credit`` as daily loads leave it, a file for each UTC day of RECEIVED_AT, with changes logged beside it."""
    name, log = uuid.uuid4().hex, []
    daily = credit.withColumn("DAY", utc_date("RECEIVED_AT"))
    # With the number given, adaptive execution leaves many tasks to write the many small files.
    tasks = int(credit.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    daily.repartition(tasks, "DAY").write.mode("errorifexists").partitionBy("DAY").parquet(f"{root}/data/{name}")
    if adjustments is not None:
        log = [uuid.uuid4().hex]
        adjustments.write.mode("errorifexists").parquet(f"{root}/log/{log[0]}")
    _commit(credit.sparkSession, root, 0, [name], log)


def log_changes(adjustments: DataFrame, root: str) -> None:
    """Log value changes; readers see them from now on."""
    spark, name = adjustments.sparkSession, uuid.uuid4().hex
    number, data, log = _latest(spark, root)
    adjustments.write.mode("errorifexists").parquet(f"{root}/log/{name}")
    _commit(spark, root, number + 1, data, [*log, name])


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The table as it is now, with all logged changes."""
    _, data, log = _latest(spark, root)
    stored = spark.read.parquet(*[f"{root}/data/{x}" for x in data]).drop("DAY")
    return adjust_transaction_values(stored, spark.read.parquet(*[f"{root}/log/{x}" for x in log])) if log else stored


def compact_table(spark: SparkSession, root: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write logged changes into the table and merge its files into few large ones; nothing to do changes nothing."""
    number, data, log = _latest(spark, root)
    stored = spark.read.parquet(*[f"{root}/data/{x}" for x in data])
    files = -(-stored.count() // rows_per_file) or 1  # counted from the files' footers
    if not log and len(stored.inputFiles()) <= files:
        return
    name = uuid.uuid4().hex
    # Ranges of arrival keep days together, so that reports on some days read few files.
    read_table(spark, root).repartitionByRange(files, "RECEIVED_AT", "TRANSACTION_ID").write.mode("errorifexists").parquet(f"{root}/data/{name}")
    _commit(spark, root, number + 1, [name], [])


def retired_folders(spark: SparkSession, root: str) -> DataFrame:
    """Folders that the version in use no longer needs."""
    folder = lambda kind: F.explode(F.transform(kind, lambda x: F.concat(F.lit(f"{root}/{kind.lower()}/"), x))).alias("FOLDER")
    named = _versions(spark, root).select("VERSION", folder("DATA")).unionByName(_versions(spark, root).select("VERSION", folder("LOG")))
    last = _latest(spark, root)[0]
    return named.groupBy("FOLDER").agg(F.max("VERSION").alias("VERSION")).where(F.col("VERSION") < last).select("FOLDER")
