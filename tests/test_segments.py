"""Segments and forecasts, which have no single right answer, checked by their properties.

Segments: every SSN gets exactly one segment, runs repeat with the same seed,
and the segments explain the features better than one group does.
Forecast: trained on all but the last month, it predicts that held-out month
better than repeating the previous month.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from cardflow.operators import cleaning, segments
from cardflow.sources import tables


def test_every_ssn_gets_one_repeatable_segment(spark, small_dir):
    credit = cleaning.clean_credit(tables.card_txns(spark, small_dir))
    people = tables.cardholders(spark, small_dir)
    first = segments.customer_spend_segments(credit, people, k=4)
    ssns = people.where(F.col("SSN").isNotNull()).select("SSN").distinct().count()
    assert first.count() == ssns == first.select("CUST_SSN").distinct().count()
    assert {r.SEGMENT for r in first.select("SEGMENT").distinct().collect()} <= set(range(4))
    second = segments.customer_spend_segments(credit, people, k=4)
    a = {r.CUST_SSN: r.SEGMENT for r in first.collect()}
    b = {r.CUST_SSN: r.SEGMENT for r in second.collect()}
    assert a == b
    # Within a segment, spend mixes differ less than over all customers; random segments would leave all of the variance.
    rows = first.toPandas()
    shares = rows[[c for c in rows if c.startswith("SHARE_")]]
    within = (shares - shares.groupby(rows["SEGMENT"]).transform("mean")).var(ddof=0) / shares.var(ddof=0)
    assert within.mean() < 0.95


def test_history_has_absent_months_and_one_spelling_per_state(spark):
    credit = spark.createDataFrame(
        [(1, "Fuel", 2.0, "20170103"), (1, "Fuel", 3.0, "20170403"), (2, "Fuel", 4.0, "20170203")],
        "BRANCH_CODE bigint, TRANSACTION_TYPE string, TRANSACTION_VALUE double, TIMEID string",
    )
    branch = spark.createDataFrame([(1, "ny"), (1, "NY"), (2, "NJ ")], "BRANCH_CODE bigint, BRANCH_STATE string")
    found = {(r.BRANCH_STATE, r.YEAR_MONTH): r.VALUE for r in segments.monthly_history(credit, branch).collect()}
    assert found == {("NY", "201701"): 2, ("NY", "201702"): 0, ("NY", "201703"): 0, ("NY", "201704"): 3,
                     ("NJ", "201701"): 0, ("NJ", "201702"): 4, ("NJ", "201703"): 0, ("NJ", "201704"): 0}


def test_forecast_beats_repeating_last_month(spark, small_dir):
    credit = cleaning.clean_credit(tables.card_txns(spark, small_dir))
    branch = cleaning.clean_branches(tables.branches(spark, small_dir))
    history = segments.monthly_history(credit, branch)
    last = history.agg(F.max("YEAR_MONTH")).first()[0]
    before = history.where(F.col("YEAR_MONTH") < last).agg(F.max("YEAR_MONTH")).first()[0]
    forecast = segments.monthly_spend_forecast(credit, branch, until=before)
    assert forecast.select("FORECAST_MONTH").distinct().first()[0] == last
    actual = history.where(F.col("YEAR_MONTH") == last).select(
        "TRANSACTION_TYPE", "BRANCH_STATE", F.col("TXN_COUNT").alias("ACTUAL")
    )
    naive = history.where(F.col("YEAR_MONTH") == before).select(
        "TRANSACTION_TYPE", "BRANCH_STATE", F.col("TXN_COUNT").alias("NAIVE")
    )
    joined = actual.join(forecast, ["TRANSACTION_TYPE", "BRANCH_STATE"]).join(naive, ["TRANSACTION_TYPE", "BRANCH_STATE"])
    errors = joined.agg(
        F.sum(F.abs(F.col("FORECAST_TXN_COUNT") - F.col("ACTUAL"))).alias("model"),
        F.sum(F.abs(F.col("NAIVE") - F.col("ACTUAL"))).alias("naive"),
    ).first()
    assert errors.model < errors.naive, errors
