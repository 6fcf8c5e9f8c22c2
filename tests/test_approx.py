"""Sketch-based estimates stay inside their error budgets.

Exact answers come from DuckDB over the same Parquet files; the estimates
must fall within the stated relative error, rank error or sample-size band.
"""

from __future__ import annotations

import math

from cardflow import entrypoints
from tests.compare import duckdb_rows

CREDIT_SQL_TIMEID = (
    "CAST(YEAR AS VARCHAR) || (CASE WHEN length(CAST(MONTH AS VARCHAR)) = 1 THEN '0' ELSE '' END) || CAST(MONTH AS VARCHAR)"
    " || (CASE WHEN length(CAST(DAY AS VARCHAR)) = 1 THEN '0' ELSE '' END) || CAST(DAY AS VARCHAR)"
)


def test_distinct_cards_by_state_within_five_percent(spark, small_dir):
    got = {r[0]: r[1] for r in entrypoints.approx_distinct_cards_by_state(spark, small_dir).collect()}
    _, exact = duckdb_rows(
        "SELECT b.BRANCH_STATE, count(DISTINCT c.CREDIT_CARD_NO) FROM card_txns c JOIN branches b "
        "ON c.BRANCH_CODE = b.BRANCH_CODE GROUP BY b.BRANCH_STATE",
        small_dir,
    )
    assert set(got) == {r[0] for r in exact}
    for state, n in exact:
        assert abs(got[state] - n) <= 0.05 * n, (state, got[state], n)


def test_distinct_customers_by_month_within_five_percent(spark, small_dir):
    got = {r[0]: r[1] for r in entrypoints.approx_distinct_customers_by_month(spark, small_dir).collect()}
    _, exact = duckdb_rows(
        f"SELECT substr({CREDIT_SQL_TIMEID}, 1, 6) AS ym, count(DISTINCT CUST_SSN) FROM card_txns "
        "WHERE YEAR IS NOT NULL AND MONTH IS NOT NULL AND DAY IS NOT NULL GROUP BY ym",
        small_dir,
    )
    assert set(got) == {r[0] for r in exact}
    for ym, n in exact:
        assert abs(got[ym] - n) <= 0.05 * n, (ym, got[ym], n)


def test_quantiles_within_rank_error(spark, small_dir):
    got = {r[0]: r[1:] for r in entrypoints.approx_value_quantiles_by_type(spark, small_dir).collect()}
    _, rows = duckdb_rows(
        "SELECT TRANSACTION_TYPE, TRANSACTION_VALUE FROM card_txns WHERE TRANSACTION_VALUE IS NOT NULL", small_dir
    )
    groups: dict = {}
    for t, v in rows:
        groups.setdefault(t, []).append(v)
    assert set(got) == set(groups)
    for t, values in groups.items():
        n = len(values)
        for q, reported in zip((0.5, 0.9, 0.99), got[t]):
            below = sum(1 for v in values if v < reported)
            at_or_below = sum(1 for v in values if v <= reported)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n, (t, q, reported)


def test_top_cards_cover_heavy_hitters(spark, small_dir):
    got = {r[0]: r[1] for r in entrypoints.approx_top_cards(spark, small_dir).collect()}
    _, counts = duckdb_rows("SELECT CREDIT_CARD_NO, count(*) FROM card_txns GROUP BY 1", small_dir)
    total = sum(c for _, c in counts)
    for card, c in counts:
        if c >= 0.01 * total:
            assert card in got and abs(got[card] - c) <= 0.001 * total
        if c < 0.005 * total:
            assert card not in got


def test_sample_size_per_stratum(spark, small_dir):
    sample = entrypoints.sample_transactions_by_type(spark, small_dir)
    got = {r[0]: r[1] for r in sample.groupBy("TRANSACTION_TYPE").count().collect()}
    _, strata = duckdb_rows("SELECT TRANSACTION_TYPE, count(*) FROM card_txns GROUP BY 1", small_dir)
    for t, n in strata:
        k = got.get(t, 0)
        slack = 4 * math.sqrt(0.0099 * n) + 1
        assert 0.01 * n - slack <= k <= 0.01 * n + slack, (t, k, n)
    again = entrypoints.sample_transactions_by_type(spark, small_dir)
    assert sorted(map(tuple, sample.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
