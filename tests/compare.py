"""Comparing a Spark result with rows computed independently.

Results are compared as bags (multisets) of rows: repeats count, and order
only where the statement's result is ordered.  Doubles compare with a small relative tolerance, timestamps as UTC
instants.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter
from pathlib import Path

import duckdb

RAW_TABLES = [
    "card_txns",
    "card_issues",
    "cardholders",
    "branches",
    "landing_lines",
    "customer_requests",
    "phone_updates",
    "account_edits",
    "value_adjustments",
    "account_lookups",
    "closure_requests",
]


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, list):
        return tuple(map(_norm, value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "as_integer_ratio") and not isinstance(value, int):
        return round(float(value), 6)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in RAW_TABLES:
        path = Path(data_dir, f"{name}.parquet")  # one file or a folder of part files
        if path.exists():
            files = f"{path}/*.parquet" if path.is_dir() else path
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_bag(actual_df, sql: str, data_dir: str) -> None:
    a_cols, a_rows = spark_rows(actual_df)
    e_cols, e_rows = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in a_cols] == [c.lower() for c in e_cols], (a_cols, e_cols)
    a, e = normalise(a_rows), normalise(e_rows)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(f"rows differ: {sum(a.values())} vs {sum(e.values())}; missing {missing}; extra {extra}")
    if clause := re.findall(r"^ORDER BY.*(?:\n.*)*", sql, re.M):
        # Rows that tie in the columns of the clause may stand in any order.
        named = {x.lower() for x in re.findall(r"\w+", clause[-1])}
        keys = [i for i, c in enumerate(e_cols) if c.lower() in named]
        assert keys, "the statement orders by no column of its result"
        in_order = lambda rows: [[_norm(r[i]) for i in keys] for r in rows]
        assert in_order(a_rows) == in_order(e_rows), "rows in another order"
