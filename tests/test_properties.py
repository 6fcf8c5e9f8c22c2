"""Laws the jobs must obey on the delivered tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardflow import entrypoints
from cardflow.operators import analytics, cleaning, maintenance, reports
from cardflow.sources import tables
from tests.compare import normalise


def _bag(df):
    return normalise([tuple(r) for r in df.collect()])


def test_monthly_shares_add_up_to_100(spark, small_dir):
    shares = entrypoints.type_share_by_month(spark, small_dir)
    for row in shares.groupBy("MONTH").agg(F.sum("TRANSACTION_PERCENTAGE").alias("S")).collect():
        assert abs(row.S - 100) < 0.01, row


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    names = ["totals_by_branch_state", "busiest_branch_per_day", "top_type_by_state", "card_cumulative_spend",
             "dedupe_transactions", "data_quality_summary"]
    before = {n: _bag(getattr(entrypoints, n)(spark, small_dir)) for n in names}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        after = {n: _bag(getattr(entrypoints, n)(spark, small_dir)) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert before == after


def test_repeating_an_upsert_batch_changes_nothing_but_null_ssn_inserts(spark, small_dir):
    customer = cleaning.clean_customers(tables.cardholders(spark, small_dir))
    requests = tables.read_table(spark, small_dir, "customer_requests")
    once = maintenance.upsert_customers(customer, requests)
    twice = maintenance.upsert_customers(once, requests)
    assert _bag(twice.where(F.col("SSN").isNotNull())) == _bag(once.where(F.col("SSN").isNotNull()))
    null_requests = requests.where(F.col("SSN").isNull()).count()
    assert twice.where(F.col("SSN").isNull()).count() == once.where(F.col("SSN").isNull()).count() + null_requests


def test_rollup_levels_sum_to_the_same_total(spark, small_dir):
    rollup = entrypoints.state_month_type_rollup(spark, small_dir)
    totals = {r.LEVEL: r.N for r in rollup.groupBy("LEVEL").agg(F.sum("TXN_COUNT").alias("N")).collect()}
    assert set(totals) == {0, 1, 2, 3} and len(set(totals.values())) == 1


def test_statement_net_is_purchases_plus_credits(spark, small_dir):
    statement = entrypoints.card_monthly_statement(spark, small_dir)
    bad = statement.where(F.abs(F.col("NET") - (F.col("PURCHASES") + F.col("CREDITS"))) > 0.001).count()
    assert bad == 0


def test_zip_listing_rows_are_the_pairs_counted_by_zip_activity(spark, small_dir):
    credit = cleaning.clean_credit(tables.card_txns(spark, small_dir))
    customer = cleaning.clean_customers(tables.cardholders(spark, small_dir))
    zip_code, year, month = entrypoints.busiest_zip_month(spark, small_dir)
    listing = reports.transactions_by_zip_month(credit, customer, zip_code, year, month)
    activity = analytics.zip_month_activity(credit, customer).where(
        (F.col("CUST_ZIP") == zip_code) & (F.col("YEAR_MONTH") == f"{year:04d}{month:02d}")
    )
    assert listing.count() == activity.first().TXN_COUNT


def test_idle_branches_are_missing_from_per_branch_counts(spark, small_dir):
    idle = {r.BRANCH_CODE for r in entrypoints.idle_branches(spark, small_dir).collect()}
    counted = {r.BRANCH for r in entrypoints.transactions_per_branch(spark, small_dir).collect()}
    known = {r.BRANCH_CODE for r in tables.branches(spark, small_dir).where(F.col("BRANCH_CODE").isNotNull()).collect()}
    assert idle == known - counted
