"""Jobs with parameters of their own, as the command line passes them."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardflow import entrypoints
from cardflow.__main__ import job_names


def test_any_type_zip_and_card_can_be_asked_for(spark, tiny_dir):
    fuel = entrypoints.transactions_of_type(spark, tiny_dir, txn_type="fuel")
    assert {r[0].strip().lower() for r in fuel.select("TRANSACTION_TYPE").distinct().collect()} == {"fuel"}
    known = entrypoints.transactions_by_zip_month(spark, tiny_dir).first()
    year, month = known["TIMEID"][:4], known["TIMEID"][4:6]
    asked = entrypoints.transactions_by_zip_month(spark, tiny_dir, zip_code=known["CUST_ZIP"], year=year, month=month)
    assert asked.where(F.col("TRANSACTION_ID") == known["TRANSACTION_ID"]).count() > 0
    card = entrypoints.card_transactions_between(spark, tiny_dir, card_no=known["CREDIT_CARD_NO"], start="20170101")
    assert {r[0] for r in card.select("CREDIT_CARD_NO").distinct().collect()} == {known["CREDIT_CARD_NO"]}
    assert "transactions_of_type" in job_names()
