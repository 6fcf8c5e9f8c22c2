"""Reports on small hand-made tables with ties, NULLs and unknown branches.

Branch codes, dates and amounts below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardflow.operators import reports

BRANCHES = [(1, "AA"), (2, "AA"), (3, "BB"), (4, "CC"), (5, None)]
TXNS = [
    (1, 2, "Bills", 10.10, "20180105"),
    (2, 1, "Bills", 20.20, "20180105"),
    (3, 1, "Healthcare", 5.00, "20180106"),
    (4, 3, "Healthcare", 100.00, "20180201"),
    (5, 99, "Bills", 7.00, "20180201"),
    (6, 3, "Bills", 500.00, "20190301"),
    (7, 5, None, 1.00, "20190301"),
    (8, 1, "Bills", 0.70, "20190107"),
]


@pytest.fixture(scope="module")
def tables(spark):
    branch = spark.createDataFrame(BRANCHES, "BRANCH_CODE bigint, BRANCH_STATE string")
    credit = spark.createDataFrame(
        TXNS, "TRANSACTION_ID bigint, BRANCH_CODE bigint, TRANSACTION_TYPE string, TRANSACTION_VALUE double, TIMEID string"
    )
    return credit, branch


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_totals(tables):
    credit, branch = tables
    assert sorted(rows(reports.totals_by_type(credit)), key=str) == sorted(
        [("Bills", 5, 538.0), ("Healthcare", 2, 105.0), (None, 0, 1.0)], key=str
    )
    assert sorted(rows(reports.totals_by_branch_state(credit, branch)), key=str) == sorted(
        [("AA", 4, 36.0), ("BB", 2, 600.0), (None, 0, 1.0)], key=str
    )


def test_rankings_in_order(tables):
    credit, branch = tables
    assert rows(reports.months_by_value(credit)) == [("03", 501.0), ("02", 107.0), ("01", 36.0)]
    assert rows(reports.transactions_per_branch(credit, branch)) == [(2, 1), (5, 1), (3, 2), (1, 3)]
    assert rows(reports.type_popularity(credit, branch)) == [("Bills", 4), ("Healthcare", 2), (None, 1)]
    assert dict(rows(reports.type_popularity(credit, branch, distinct_branches=True)))["Bills"] == 3
    assert rows(reports.months_for_type(credit, branch, "bills ")) == [("01", 3), ("03", 1)]
    assert rows(reports.months_for_type(credit, branch, "Bills", by="value")) == [("03", 500.0), ("01", 31.0)]


def test_busiest_branch_lowest_code_wins(tables):
    credit, branch = tables
    assert sorted(rows(reports.busiest_branch_per_day(credit, branch)), key=lambda r: r[1]) == [
        (1, "20180105", 1),
        (1, "20180106", 1),
        (3, "20180201", 1),
        (1, "20190107", 1),
        (3, "20190301", 1),
    ]


def test_shares_and_extremes(tables):
    credit, branch = tables
    assert sorted(rows(reports.type_share_by_month(credit)), key=str) == sorted(
        [("01", "Bills", 3, 75.0), ("01", "Healthcare", 1, 25.0), ("02", "Bills", 1, 50.0),
         ("02", "Healthcare", 1, 50.0), ("03", "Bills", 1, 50.0), ("03", None, 1, 50.0)],
        key=str,
    )
    assert sorted(rows(reports.top_type_by_state(credit, branch)), key=str) == sorted(
        [("AA", 3, "Bills"), ("BB", 1, "Bills"), ("BB", 1, "Healthcare")], key=str
    )
    assert sorted(rows(reports.bottom_type_by_state(credit, branch)), key=str) == sorted(
        [("AA", 1, "Healthcare"), ("BB", 1, "Bills"), ("BB", 1, "Healthcare")], key=str
    )
    assert sorted(rows(reports.top_type_by_month(credit, branch)), key=str) == sorted(
        [("01", "Bills", 3), ("02", "Healthcare", 1), ("03", "Bills", 1), ("03", None, 1)], key=str
    )
    assert reports.top_type_by_month(credit, branch, match_month=False).count() == 9


def test_view_is_readable_from_sql(spark, tables):
    credit, _ = tables
    reports.type_share_by_month_view(credit)
    got = spark.sql(f"SELECT sum(TOTAL_COUNT) FROM {reports.TYPE_SHARE_VIEW}").first()[0]
    assert got == credit.where(F.col("TIMEID").isNotNull()).count()


def test_type_match_ignores_case_and_trailing_spaces(spark):
    credit = spark.createDataFrame(
        [(1, "Bills"), (2, "bills "), (3, " Bills"), (4, "BILLS"), (5, None), (6, "Bïlls")],
        "TRANSACTION_ID bigint, TRANSACTION_TYPE string",
    )
    assert sorted(r[0] for r in reports.transactions_of_type(credit, "Bills").collect()) == [1, 2, 4]
    assert [r[0] for r in reports.transactions_of_type(credit, "Bills", exact=True).collect()] == [1]
