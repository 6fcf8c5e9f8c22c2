"""Jobs that write survive a stop: a restart or rerun gives the result of one complete run.

Streams are fed in two deliveries of files; stopping after the first and
restarting from the checkpoint must give the same final result as reading
everything at once, with nothing written twice.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cardflow.operators import reports
from cardflow.plans import load
from cardflow.sources import tables
from cardflow.streaming import jobs
from tests.compare import normalise


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def _two_deliveries(spark, df, folder):
    """Write ``df`` as two Parquet files into ``folder`` one after the other, split by arrival; yield after each."""
    cutoff = F.lit("2018-01-01 00:00:00").cast("timestamp")
    first, second = df.where(F.col("RECEIVED_AT") < cutoff), df.where(F.col("RECEIVED_AT") >= cutoff)
    first.coalesce(1).write.parquet(f"{folder}/part1")
    yield f"{folder}/part1"
    second.coalesce(1).write.parquet(f"{folder}/part2")
    yield f"{folder}/part2"


def test_streaming_totals_resume_from_checkpoint(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    txns = tables.card_txns(spark, small_dir)
    out = f"{work}/out"
    for _ in _two_deliveries(spark, txns, f"{work}/in"):
        stream = spark.readStream.schema(tables.CREDIT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{work}/in")
        result = jobs.stream_totals_by_type(stream, out)
    assert _rows(result) == _rows(reports.totals_by_type(txns))


def test_streaming_dedupe_resume_emits_each_id_once(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    txns = tables.card_txns(spark, small_dir)
    out = f"{work}/out"
    for _ in _two_deliveries(spark, txns, f"{work}/in"):
        stream = spark.readStream.schema(tables.CREDIT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{work}/in")
        result = jobs.stream_dedupe_transactions(stream, out)
    assert result.count() == result.select("TRANSACTION_ID").distinct().count() == txns.select("TRANSACTION_ID").distinct().count()
    again = jobs.stream_dedupe_transactions(
        spark.readStream.schema(tables.CREDIT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{work}/in"), out
    )
    assert again.count() == result.count()


def test_streaming_ingest_rerun_writes_nothing_twice(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    lines = spark.readStream.schema(tables.LANDING_SCHEMA).option("pathGlobFilter", "landing_lines.parquet").parquet(small_dir)
    first = jobs.stream_ingest_credit_json(lines, f"{work}/out")
    n = first.count()
    lines = spark.readStream.schema(tables.LANDING_SCHEMA).option("pathGlobFilter", "landing_lines.parquet").parquet(small_dir)
    second = jobs.stream_ingest_credit_json(lines, f"{work}/out")
    assert second.count() == n and second.select("FILE_NAME", "LINE_NO").distinct().count() == n
