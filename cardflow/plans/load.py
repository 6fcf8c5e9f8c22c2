"""Loading delivered JSON files into the raw tables exactly once.

Layout under a warehouse folder::

    landing/<kind>/LOAD_ID=<id>/STATUS=good|bad/   parsed lines of one load
    loaded_files/LOAD_ID=<id>/                     the commit record of one load

A load parses the lines of the files not yet committed, writes them in one
pass per kind (typed columns for good lines, raw text and reason for bad
ones), counts what it wrote and finally writes its commit record, one file
naming every file of the load.  Readers only see the files a commit record
names, so a load that stopped half way is invisible and its files are simply loaded again (under a new id) by the next
run; nothing is ever deleted or overwritten.  A rerun finds every file
committed and writes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.sources.landing import KIND_FIELDS, KIND_MARKERS, bad_lines, good_rows, parse_lines

SUMMARY_COLUMNS = ["FILE_NAME", "FILE_KIND", "LINES", "LOADED", "REJECTED"]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def committed_loads(spark: SparkSession, warehouse: str) -> DataFrame | None:
    """Commit records of all finished loads, or None before the first one."""
    return _read_or_none(spark, f"{warehouse}/loaded_files")


def read_raw(spark: SparkSession, warehouse: str, kind: str) -> DataFrame:
    """Good records of one kind from committed loads, with FILE_NAME and LINE_NO."""
    loads = committed_loads(spark, warehouse)
    data = _read_or_none(spark, f"{warehouse}/landing/{kind}")
    if loads is None or data is None:
        schema = T.StructType(
            [T.StructField("FILE_NAME", T.StringType()), T.StructField("LINE_NO", T.LongType())]
            + [T.StructField(n, t) for n, t in KIND_FIELDS[kind]]
        )
        return spark.createDataFrame([], schema)
    done = loads.select("LOAD_ID", "FILE_NAME")
    return good_rows(data.join(done, ["LOAD_ID", "FILE_NAME"], "left_semi"), kind)


def read_quarantine(spark: SparkSession, warehouse: str, kind: str) -> DataFrame:
    """Bad lines of one kind from committed loads: file, line number, raw text and reason."""
    loads = committed_loads(spark, warehouse)
    data = _read_or_none(spark, f"{warehouse}/landing/{kind}")
    if loads is None or data is None:
        return spark.createDataFrame([], "FILE_NAME string, LINE_NO bigint, LINE string, REASON string")
    done = loads.select("LOAD_ID", "FILE_NAME")
    return bad_lines(data.join(done, ["LOAD_ID", "FILE_NAME"], "left_semi"))


def load_landing_files(lines: DataFrame, warehouse: str, kinds: Iterable[str] = tuple(KIND_MARKERS)) -> DataFrame:
    """Load every not yet committed file of these ``kinds``; return the summary of all committed files.

    The summary has one row per file: FILE_KIND, LINES, LOADED (good lines)
    and REJECTED (bad lines).  Running again, or after a stop, yields the same
    summary and the same raw tables as one complete run.
    """
    spark = lines.sparkSession
    loads = committed_loads(spark, warehouse)
    known = lines.where(F.col("FILE_NAME").rlike("|".join(KIND_MARKERS[x] for x in kinds)))
    pending = known if loads is None else known.join(loads.select("FILE_NAME"), "FILE_NAME", "left_anti")
    if not pending.select("FILE_NAME").isEmpty():
        load_id = "L" + uuid.uuid4().hex
        written = []
        for kind in kinds:
            own = pending.where(F.col("FILE_NAME").contains(KIND_MARKERS[kind]))
            if own.isEmpty():
                continue
            path = f"{warehouse}/landing/{kind}/LOAD_ID={load_id}"
            parse_lines(own, kind).write.mode("errorifexists").partitionBy("STATUS").parquet(path)
            counts = (
                spark.read.parquet(path)
                .groupBy("FILE_NAME")
                .agg(
                    F.count(F.lit(1)).alias("LINES"),
                    F.count(F.when(F.col("STATUS") == "good", 1)).alias("LOADED"),
                    F.count(F.when(F.col("STATUS") == "bad", 1)).alias("REJECTED"),
                )
                .withColumn("FILE_KIND", F.lit(kind))
            )
            written.append(counts)
        record = reduce(DataFrame.unionByName, written)
        # One file, so the record appears whole or not at all.
        record.select(*SUMMARY_COLUMNS).coalesce(1).write.mode("errorifexists").parquet(
            f"{warehouse}/loaded_files/LOAD_ID={load_id}"
        )
        loads = committed_loads(spark, warehouse)
    if loads is None:
        return spark.createDataFrame([], "FILE_NAME string, FILE_KIND string, LINES bigint, LOADED bigint, REJECTED bigint")
    return loads.select(*SUMMARY_COLUMNS)


def ingest_kind(lines: DataFrame, kind: str, out_dir: str) -> DataFrame:
    """Parse one kind's lines in one pass, write good and bad lines, return the good rows.

    Good rows land in ``out_dir/STATUS=good`` with FILE_NAME, LINE_NO and the
    kind's typed columns; bad lines in ``out_dir/STATUS=bad`` with their raw
    text and reason.  Nothing is deduplicated.
    """
    parse_lines(lines, kind).write.mode("errorifexists").partitionBy("STATUS").parquet(out_dir)
    return good_rows(lines.sparkSession.read.parquet(out_dir), kind)
