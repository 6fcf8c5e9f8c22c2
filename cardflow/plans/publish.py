"""Publishing the standard reports for consumers.

The job curates the raw tables into a new snapshot, runs every standard
report with its default parameters on that snapshot and writes each report
to its own folder of one run::

    daily_totals/run=<id>/    totals by branch, day and type, which most reports read
    run=<id>/<REPORT_NAME>/
    _runs/commit=<id>/        the commit record, written last

Consumers read the latest committed run, so a rerun replaces the previous
results as a whole, and a run that stopped half way is never seen.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators import reports
from cardflow.plans.curate import curate_snapshot, read_curated
from cardflow.plans.storage import write_version

Report = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]

# Reports written at the same time.
CONCURRENT_JOBS = 4

# Reports that need the transactions themselves, not their daily totals.
FROM_TRANSACTIONS = {"top_customers"}

# The standard reports with their default parameters, as (credit, branch, customer) -> DataFrame.
STANDARD_REPORTS: dict[str, Report] = {
    "totals_by_type": lambda credit, branch, customer: reports.totals_by_type(credit),
    "totals_by_branch_state": lambda credit, branch, customer: reports.totals_by_branch_state(credit, branch),
    "type_frequency": lambda credit, branch, customer: reports.type_frequency(credit),
    "customers_by_state": lambda credit, branch, customer: reports.customers_by_state(customer),
    "top_customers": lambda credit, branch, customer: reports.top_customers(credit),
    "months_by_value": lambda credit, branch, customer: reports.months_by_value(credit),
    "branches_by_type_value": lambda credit, branch, customer: reports.branches_by_type_value(credit, branch),
    "busiest_branch_per_day": lambda credit, branch, customer: reports.busiest_branch_per_day(credit, branch),
    "transactions_per_branch": lambda credit, branch, customer: reports.transactions_per_branch(credit, branch),
    "type_popularity": lambda credit, branch, customer: reports.type_popularity(credit, branch),
    "months_for_type": lambda credit, branch, customer: reports.months_for_type(credit, branch),
    "type_share_by_month": lambda credit, branch, customer: reports.type_share_by_month(credit),
    "top_type_by_state": lambda credit, branch, customer: reports.top_type_by_state(credit, branch),
    "bottom_type_by_state": lambda credit, branch, customer: reports.bottom_type_by_state(credit, branch),
    "top_type_by_month": lambda credit, branch, customer: reports.top_type_by_month(credit, branch),
}


def publish_reports(cardholders: DataFrame, branches: DataFrame, card_txns: DataFrame, root: str) -> DataFrame:
    """Curate, run every standard report, write each to its folder; REPORT_NAME and ROWS per report."""
    spark = cardholders.sparkSession
    snapshot_dir, _ = curate_snapshot(cardholders, branches, card_txns, f"{root}/curated")
    credit = read_curated(spark, snapshot_dir, "credit")
    branch = read_curated(spark, snapshot_dir, "branch")
    customer = read_curated(spark, snapshot_dir, "customer")
    run = f"r{uuid.uuid4().hex}"
    daily = write_version(reports.daily_totals(credit), f"{root}/daily_totals/run={run}")

    def write(name: str) -> tuple[str, int]:
        path = f"{root}/run={run}/{name}"
        source = credit if name in FROM_TRANSACTIONS else daily
        STANDARD_REPORTS[name](source, branch, customer).write.mode("errorifexists").parquet(path)
        return name, spark.read.parquet(path).count()

    # The reports are independent jobs; submitting them together lets the
    # scheduler fill the cluster instead of running one small job at a time.
    with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
        rows = list(pool.map(write, STANDARD_REPORTS))
    summary = spark.createDataFrame(rows, "REPORT_NAME string, ROWS bigint")
    record = summary.withColumn("RUN", F.lit(run)).withColumn("COMMITTED_AT", F.current_timestamp())
    # One file, so the commit record appears whole or not at all.
    record.coalesce(1).write.mode(
        "errorifexists"
    ).parquet(f"{root}/_runs/commit={run}")
    return summary


def latest_report(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The named report of the latest committed run, or None before the first run."""
    try:
        log = spark.read.parquet(f"{root}/_runs")
    except AnalysisException:
        return None
    row = log.orderBy(F.desc("COMMITTED_AT")).select("RUN").first()
    return None if row is None else spark.read.parquet(f"{root}/run={row['RUN']}/{name}")
