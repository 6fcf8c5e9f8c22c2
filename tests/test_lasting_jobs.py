"""Registered jobs on tables of several files, called again after more files arrive."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from cardflow import entrypoints
from cardflow.operators import cleaning, reports
from cardflow.plans import merge, publish
from cardflow.session import job_dir
from cardflow.sources import tables
from tests.compare import normalise

STREAMS = ["stream_totals_by_type", "stream_totals_by_branch_state", "stream_dedupe_transactions",
           "stream_late_transactions", "stream_daily_branch_counts"]


def test_a_second_load_loads_nothing_twice(spark, tiny_dir):
    first = normalise(map(tuple, entrypoints.load_landing_files(spark, tiny_dir).collect()))
    records = entrypoints.ingest_credit_json(spark, tiny_dir).count()
    assert normalise(map(tuple, entrypoints.load_landing_files(spark, tiny_dir).collect())) == first
    assert entrypoints.ingest_credit_json(spark, tiny_dir).count() == records


def test_published_reports_are_replaced(spark, tiny_dir):
    entrypoints.publish_reports(spark, tiny_dir)
    root = job_dir(spark, "published", tiny_dir)
    before = publish.latest_report(spark, root, "totals_by_type").inputFiles()
    entrypoints.publish_reports(spark, tiny_dir)
    latest = publish.latest_report(spark, root, "totals_by_type")
    assert latest.count() > 0 and latest.inputFiles() != before


def test_reports_from_daily_totals_equal_those_from_transactions(spark, odd_dir):
    credit, branch = entrypoints._credit(spark, odd_dir), entrypoints._branch(spark, odd_dir)
    daily = reports.daily_totals(credit)
    for name in set(publish.STANDARD_REPORTS) - publish.FROM_TRANSACTIONS - {"customers_by_state"}:
        expected, got = (publish.STANDARD_REPORTS[name](x, branch, None).collect() for x in (credit, daily))
        assert normalise(map(tuple, got)) == normalise(map(tuple, expected)), name


def test_totals_equal_a_recount_when_one_month_has_new_records(spark, small_dir):
    credit, new = entrypoints._merge_inputs(spark, small_dir)
    new = new.where(F.col("TIMEID").startswith("201803"))
    root = f"{job_dir(spark, 'tests', small_dir)}/{tempfile.mkdtemp(prefix='totals-')[-8:]}"
    recount = normalise(map(tuple, merge.monthly_type_totals(merge.merge_new_transactions(credit, new)).collect()))
    for _ in range(2):
        assert normalise(map(tuple, merge.keep_monthly_type_totals(credit, new, root).collect())) == recount


def test_totals_follow_a_correction_in_a_month_without_new_records(spark, tiny_dir):
    credit, new = entrypoints._merge_inputs(spark, tiny_dir)
    new = new.where(F.col("TIMEID").startswith("201803"))
    root = f"{job_dir(spark, 'tests', tiny_dir)}/{tempfile.mkdtemp(prefix='totals-')[-8:]}"
    merge.keep_monthly_type_totals(credit, new, root)
    old = credit.where(F.col("TIMEID").startswith("201807") & F.col("TRANSACTION_VALUE").isNotNull())
    old = old.join(new, "TRANSACTION_ID", "left_anti").orderBy("TRANSACTION_ID").limit(2)
    # Made-up corrections: one of the value, one of the type.
    first = F.col("TRANSACTION_ID") == old.agg(F.min("TRANSACTION_ID")).first()[0]
    corrected = old.withColumns(
        {
            "TRANSACTION_VALUE": F.col("TRANSACTION_VALUE") + F.when(first, 5).otherwise(0),
            "TRANSACTION_TYPE": F.when(first, F.col("TRANSACTION_TYPE")).otherwise("Corrected"),
            "RECEIVED_AT": F.lit("2090-01-01").cast("timestamp"),
        }
    )
    credit = credit.unionByName(corrected.select(credit.columns))
    recount = normalise(map(tuple, merge.monthly_type_totals(merge.merge_new_transactions(credit, new)).collect()))
    assert normalise(map(tuple, merge.keep_monthly_type_totals(credit, new, root).collect())) == recount


def test_only_months_with_new_rows_are_recounted(spark, small_dir):
    credit = cleaning.clean_credit(tables.card_txns(spark, small_dir)).where("TRANSACTION_ID IS NOT NULL")
    moved = credit.where("TIMEID LIKE '201703%'").orderBy("TRANSACTION_ID").limit(1)
    old = moved.first().TRANSACTION_ID
    corrected = moved.withColumns({"TIMEID": F.lit("20180704"), "RECEIVED_AT": F.lit("2019-06-01").cast("timestamp")})
    none = merge.new_credit_records(entrypoints.ingest_credit_json(spark, small_dir)).limit(0)
    changed = spark.createDataFrame([("201807",)], "YEAR_MONTH string")
    touched, totals = merge.recounted_totals(credit.union(corrected), none, changed)
    months = {r[0] for r in touched.collect()}
    assert {"201703", "201807"} <= months and len(months) < 24 and old
    whole = merge.monthly_type_totals(merge.merge_new_transactions(credit.union(corrected), none)).join(touched, "YEAR_MONTH", "left_semi")
    assert normalise(map(tuple, totals.collect())) == normalise(map(tuple, whole.collect()))
