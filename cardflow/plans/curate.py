"""The whole cleaning job: raw tables in, one curated snapshot out.

Layout under a snapshot root::

    snapshot=<id>/customer, branch, credit, customer_quarantine
    _snapshots/commit=<id>/          the commit record, written last

A snapshot becomes visible only with its commit record, so a run that stops
half way leaves no partial snapshot behind for readers; a rerun writes a new,
identical snapshot.  The job never writes where it reads.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators import cleaning

TABLES = ("customer", "branch", "credit")


def curate_snapshot(
    cardholders: DataFrame, branches: DataFrame, card_txns: DataFrame, root: str
) -> tuple[str, DataFrame]:
    """Write one committed snapshot; return its folder and the per-table summary."""
    outputs = {
        "customer": cleaning.clean_customers(cardholders),
        "branch": cleaning.clean_branches(branches),
        "credit": cleaning.clean_credit(card_txns),
        "customer_quarantine": cleaning.rejected_customers(cardholders),
    }
    return write_snapshot(outputs, root)


def write_snapshot(outputs: dict[str, DataFrame], root: str, source: str = "") -> tuple[str, DataFrame]:
    """Commit the curated tables and their ``<table>_quarantine`` as one snapshot; ``source`` says what it was made from."""
    spark = outputs["credit"].sparkSession
    snapshot = f"s{uuid.uuid4().hex}"
    base = f"{root}/snapshot={snapshot}"

    def write(name: str) -> tuple[str, int]:
        outputs[name].write.mode("errorifexists").parquet(f"{base}/{name}")
        # The count of written Parquet files comes from their footers, not a scan.
        return name, spark.read.parquet(f"{base}/{name}").count()

    # The writes are independent jobs and run side by side.
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        counts = dict(pool.map(write, outputs))
    rows = [(name, counts[name], counts.get(f"{name}_quarantine", 0)) for name in TABLES]
    summary = spark.createDataFrame(rows, "TABLE_NAME string, ROWS bigint, QUARANTINED bigint")
    record = summary.withColumns(
        {"SNAPSHOT": F.lit(snapshot), "SOURCE": F.lit(source), "COMMITTED_AT": F.current_timestamp()}
    )
    # One file, so the commit record appears whole or not at all.
    record.coalesce(1).write.mode(
        "errorifexists"
    ).parquet(f"{root}/_snapshots/commit={snapshot}")
    return base, summary


def curate_star_schema(cardholders: DataFrame, branches: DataFrame, card_txns: DataFrame, root: str) -> DataFrame:
    """Write the curated customer, branch and credit tables as one new snapshot.

    Returns TABLE_NAME, ROWS (rows written) and QUARANTINED (raw rows set
    aside for breaking a length limit), counted from the written files.
    """
    return curate_snapshot(cardholders, branches, card_txns, root)[1]


def latest_snapshot(spark: SparkSession, root: str, source: str = "") -> str | None:
    """Folder of the most recently committed snapshot made from ``source``, or None."""
    try:
        log = spark.read.parquet(f"{root}/_snapshots")
    except AnalysisException:
        return None
    row = log.where(F.col("SOURCE") == source).orderBy(F.desc("COMMITTED_AT")).select("SNAPSHOT").first()
    return None if row is None else f"{root}/snapshot={row['SNAPSHOT']}"


def read_curated(spark: SparkSession, snapshot_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{snapshot_dir}/{table}")
