"""The daily run: delivered JSON files in, updated curated tables out.

New files are loaded exactly once.  The three curated tables with all loaded
records are then committed as one snapshot, which names the loads it holds:
a rerun with the same files finds it and writes nothing, and a run that was
stopped goes on with what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators import cleaning
from cardflow.plans import load, merge
from cardflow.plans.curate import latest_snapshot, write_snapshot
from cardflow.sources.json_files import numbered_lines

CUSTOMER_KEY = ["SSN", "CREDIT_CARD_NO"]
BRANCH_KEY = ["BRANCH_CODE"]


def last_records(records: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the record of the greatest FILE_NAME and LINE_NO."""
    others = [x for x in records.columns if x not in (*key, "FILE_NAME", "LINE_NO")]
    last = records.groupBy(*key).agg(F.max(F.struct("FILE_NAME", "LINE_NO", *others)).alias("LAST"))
    return last.select(*key, "LAST.*")


def replace_rows(table: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """``table`` with the rows of ``new`` in place of all its rows with their keys."""
    return table.join(new.select(*key), key, "left_anti").select(*table.columns).unionByName(new)


def _without_key(records: DataFrame, key: list[str]) -> DataFrame:
    missing = F.greatest(*[F.col(x).isNull() for x in key], F.lit(False))
    return records.where(missing).withColumn("REJECT_REASON", F.lit("no " + " or ".join(key)))


def refresh_from_json_files(
    spark: SparkSession, folder: str, cardholders: DataFrame, branches: DataFrame, card_txns: DataFrame, root: str
) -> str:
    """Load the new files of ``folder``; return the folder of the snapshot with all deliveries.

    Delivered customers over a length limit and records without a key are
    refused and kept in the snapshot with the reason; lines that do not parse
    stay in the warehouse's quarantine.
    """
    warehouse = f"{root}/warehouse"
    load.load_landing_files(numbered_lines(spark, folder, load.committed_loads(spark, warehouse)), warehouse)
    loads = load.committed_loads(spark, warehouse)
    ids = [] if loads is None else [x[0] for x in loads.select("LOAD_ID").distinct().orderBy("LOAD_ID").collect()]
    source = ",".join(ids)
    if found := latest_snapshot(spark, root, source):
        return found
    records = {kind: load.read_raw(spark, warehouse, kind) for kind in ("customer", "branch", "credit")}
    customers = records["customer"].dropna(subset=CUSTOMER_KEY)
    new_customers = last_records(cleaning.fitting_customers(customers), CUSTOMER_KEY)
    new_branches = last_records(records["branch"].dropna(subset=BRANCH_KEY), BRANCH_KEY)
    new_credit = merge.new_credit_records(records["credit"])
    outputs = {
        "customer": replace_rows(cleaning.clean_customers(cardholders), cleaning.clean_customers(new_customers), CUSTOMER_KEY),
        "branch": replace_rows(cleaning.clean_branches(branches), cleaning.clean_branches(new_branches), BRANCH_KEY),
        "credit": merge.merge_new_transactions(cleaning.clean_credit(card_txns), new_credit),
        "customer_quarantine": cleaning.rejected_customers(customers)
        .unionByName(_without_key(records["customer"], CUSTOMER_KEY))
        .unionByName(cleaning.rejected_customers(cardholders), allowMissingColumns=True),
        "branch_quarantine": _without_key(records["branch"], BRANCH_KEY),
    }
    return write_snapshot(outputs, root, source)[0]
