"""Cleaning rules and generic table edits on small made-up rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.functions import event_date, half_up_ratio, money, timeid
from cardflow.operators import cleaning, table_ops
from cardflow.sources import tables


def test_customer_phone_address_and_limits(spark):
    raw = spark.createDataFrame(
        [(1, 5550123, "12", "Elm St"), (2, None, None, "Elm St"), (3, 2025550123, "1", "Oak"), (4, 5550124, "9", "x" * 60)],
        "SSN bigint, CUST_PHONE bigint, APT_NO string, STREET_NAME string",
    )
    for c in ["CREDIT_CARD_NO", "CUST_CITY", "CUST_COUNTRY", "CUST_EMAIL", "CUST_STATE", "CUST_ZIP", "FIRST_NAME",
              "LAST_NAME", "LAST_UPDATED", "MIDDLE_NAME"]:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    got = {r.SSN: (r.CUST_PHONE, r.FULL_STREET_ADDRESS) for r in cleaning.clean_customers(raw).collect()}
    assert got == {1: ("(516)555-0123", "12 , Elm St"), 2: (None, None)}
    rejected = {r.SSN: r.REJECT_REASON for r in cleaning.rejected_customers(raw).collect()}
    assert set(rejected) == {3, 4} and "CUST_PHONE" in rejected[3] and "ADDRESS" in rejected[4]


def test_branch_phone_and_zip(spark):
    raw = spark.createDataFrame(
        [(1, "2025550123", None), (2, "20255501239", 2134), (3, "202555", 501), (4, None, 7)],
        "BRANCH_CODE bigint, BRANCH_PHONE string, BRANCH_ZIP bigint",
    )
    for c in ["BRANCH_NAME", "BRANCH_STREET", "BRANCH_CITY", "BRANCH_STATE", "LAST_UPDATED"]:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    got = {r.BRANCH_CODE: (r.BRANCH_PHONE, r.BRANCH_ZIP) for r in cleaning.clean_branches(raw).collect()}
    assert got == {1: ("(202)555-0123", 99999), 2: ("(202)555-0123", 2134), 3: ("(202)555-", 501), 4: (None, 7)}
    as_written = cleaning.branch_zip_as_written(raw)
    assert as_written.count() == 5 and as_written.where(F.col("BRANCH_ZIP").isNull()).count() == 1


def test_timeid_and_calendar_check(spark):
    df = spark.createDataFrame(
        [(2018, 2, 3), (2018, 12, 25), (2018, 2, 30), (2018, 2, None), (2016, 2, 29), (2017, 2, 29), (2017, 4, 31),
         (2017, 13, 1)],
        "YEAR bigint, MONTH bigint, DAY bigint",
    )
    got = [(r[0], r[1]) for r in df.select(timeid(), event_date().cast("string")).collect()]
    assert got == [("20180203", "2018-02-03"), ("20181225", "2018-12-25"), ("20180230", None), (None, None),
                   ("20160229", "2016-02-29"), ("20170229", None), ("20170431", None), ("20171301", None)]


def test_money_and_ratios_round_half_away_from_zero(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("b", None), ("c", -1.005), ("c", -1.005)], "K string, V double")
    got = dict(df.groupBy("K").agg(money("V")).collect())
    # 0.1 + 0.2 is exactly 0.30; the sum is rounded once, not each value.
    assert got == {"a": 0.3, "b": None, "c": -2.01}
    ratios = spark.createDataFrame([(1, 8), (1, 3), (-1, 8), (5, 0)], "N long, D long").select(half_up_ratio("N", "D", 2))
    assert [r[0] for r in ratios.collect()] == [0.13, 0.33, -0.13, None]


def test_table_edits(spark):
    df = spark.createDataFrame([(1, "7", "a"), (2, "8", None)], "ID int, Z string, S string")
    retyped = table_ops.retype_column(df, "Z", "int")
    assert retyped.schema["Z"].dataType == T.IntegerType()
    bounded = table_ops.retype_column(df, "S", "string", max_length=1)
    assert bounded.count() == 2
    with pytest.raises(PySparkException):
        table_ops.retype_column(df.withColumn("S", F.lit("toolong")), "S", "string", max_length=3).collect()
    added = table_ops.add_column(df, "N", F.col("ID") * 10)
    assert added.columns[-1] == "N" and [r.N for r in added.collect()] == [10, 20]
    assert table_ops.drop_columns(df, "Z", "S", "absent").columns == ["ID"]
    swapped = table_ops.update_where(df, {"Z": F.col("S"), "S": F.col("Z")}, F.col("ID") == 1)
    assert [tuple(r) for r in swapped.orderBy("ID").collect()] == [(1, "a", "7"), (2, "8", None)]
    appended = table_ops.append_with_defaults(df, spark.createDataFrame([(3,)], "ID int"), {"Z": "99999"})
    assert [tuple(r) for r in appended.orderBy("ID").collect()][-1] == (3, "99999", None)
