"""Batch maintenance equals applying the requests one at a time.

A plain Python replay of the procedures, one request after another, is the
brute-force model; the Spark operators must leave the same bag of rows.
Names, SSNs and addresses below are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.operators import cleaning, maintenance
from cardflow.operators.cleaning import CUSTOMER_COLUMNS
from cardflow.operators.maintenance import UPSERT_COLUMNS
from cardflow.sources import tables
from tests.compare import normalise

CUSTOMER_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c == "SSN" else T.StringType()) for c in CUSTOMER_COLUMNS]
)
UPSERT_SCHEMA = T.StructType(
    [T.StructField("REQUEST_ID", T.LongType())]
    + [T.StructField(c, T.LongType() if c == "SSN" else T.StringType()) for c in CUSTOMER_COLUMNS]
)
PHONE_SCHEMA = "REQUEST_ID bigint, SSN bigint, CUST_PHONE string"
EDIT_SCHEMA = "REQUEST_ID bigint, SSN bigint, CUST_EMAIL string, CUST_PHONE string"
CLOSURE_SCHEMA = "REQUEST_ID bigint, FIRST_NAME string"


def _key(name):
    return None if name is None else name.rstrip(" ").lower()


def replay(customers, upserts, phones, edits, closures):
    """Apply every request alone, in REQUEST_ID order, to a list of row dicts."""
    return replay_with_status(customers, upserts, phones, edits, closures)[0]


def replay_with_status(customers, upserts, phones, edits, closures):
    """The replayed table and each request's (REQUEST_ID, kind, message, rows removed)."""
    statuses = []
    rows = [dict(r) for r in customers]
    events = (
        [(r["REQUEST_ID"], "U", r) for r in upserts]
        + [(r["REQUEST_ID"], "P", r) for r in phones]
        + [(r["REQUEST_ID"], "E", r) for r in edits]
        + [(r["REQUEST_ID"], "C", r) for r in closures]
    )
    for _, kind, req in sorted(events, key=lambda e: e[0]):
        ssn = req.get("SSN")
        if kind == "U":
            hits = [r for r in rows if ssn is not None and r["SSN"] == ssn]
            statuses.append((req["REQUEST_ID"], "upsert", "ROW UPDATED" if hits else "ROW INSERTED", None))
            for r in hits:
                r.update({c: req[c] for c in UPSERT_COLUMNS})
            if not hits:
                new = {c: req[c] for c in UPSERT_COLUMNS}
                new.update(SSN=ssn, CUST_STATE=None)
                rows.append(new)
        elif kind in "PE":
            found = any(ssn is not None and r["SSN"] == ssn for r in rows)
            message = "Account details updated successfully" if found else "Customer does not exist"
            statuses.append((req["REQUEST_ID"], "phone" if kind == "P" else "edit", message, None))
            for r in rows:
                if ssn is not None and r["SSN"] == ssn:
                    r["CUST_PHONE"] = req["CUST_PHONE"]
                    if kind == "E":
                        r["CUST_EMAIL"] = req["CUST_EMAIL"]
        else:
            k = _key(req["FIRST_NAME"])
            before = len(rows)
            if k is not None:
                rows = [r for r in rows if _key(r["FIRST_NAME"]) != k]
            statuses.append((req["REQUEST_ID"], "closure", "rows removed", before - len(rows)))
    return [tuple(r[c] for c in CUSTOMER_COLUMNS) for r in rows], statuses


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def _customer_row(ssn, first, state="NY", **extra):
    row = {c: None for c in CUSTOMER_COLUMNS}
    row.update(SSN=ssn, FIRST_NAME=first, LAST_NAME="Test", CUST_STATE=state, CUST_PHONE="(516)555-0100",
               CUST_EMAIL=f"{first}@example.com" if first else None, CREDIT_CARD_NO=f"4000{ssn or 0:012d}")
    row.update(extra)
    return row


def _upsert_row(rid, ssn, first, **extra):
    row = {c: None for c in CUSTOMER_COLUMNS}
    row.update(REQUEST_ID=rid, SSN=ssn, FIRST_NAME=first, LAST_NAME="New", CUST_STATE="ZZ",
               CUST_PHONE=f"(516)555-{rid:04d}", CUST_EMAIL=f"u{rid}@example.com", LAST_UPDATED="2019-01-02 00:00:00")
    row.update(extra)
    return row


def _frames(spark, customers, upserts, phones, edits, closures):
    return (
        spark.createDataFrame(customers, CUSTOMER_SCHEMA),
        spark.createDataFrame(upserts, UPSERT_SCHEMA),
        spark.createDataFrame(phones, PHONE_SCHEMA),
        spark.createDataFrame(edits, EDIT_SCHEMA),
        spark.createDataFrame(closures, CLOSURE_SCHEMA),
    )


def _check_mixed(spark, customers, upserts, phones, edits, closures):
    frames = _frames(spark, customers, upserts, phones, edits, closures)
    got = maintenance.apply_account_maintenance(*frames)
    assert got.columns == CUSTOMER_COLUMNS
    expected, statuses = replay_with_status(customers, upserts, phones, edits, closures)
    assert normalise([tuple(r) for r in got.collect()]) == normalise(expected)
    got_status = maintenance.apply_account_maintenance_status(*frames)
    assert sorted(tuple(r) for r in got_status.collect()) == sorted(statuses)


def test_mixed_requests_hand_made(spark):
    customers = [
        _customer_row(1, "Ann"),
        _customer_row(2, "Ann", state="CA"),
        _customer_row(2, "Dee", state="TX"),
        _customer_row(3, "Zed"),
        _customer_row(4, None),
        _customer_row(5, "ann "),
        _customer_row(6, " Ann"),
    ]
    upserts = [
        _upsert_row(10, 1, "Bob"),
        _upsert_row(30, 1, "Cy"),
        _upsert_row(15, 2, "Eve"),
        _upsert_row(3, 3, "Zoe"),
        _upsert_row(1, None, "Ann"),
        _upsert_row(50, None, "Fay"),
        _upsert_row(60, 7, "Gus"),
        _upsert_row(61, 7, "Hal"),
    ]
    phones = [
        {"REQUEST_ID": 40, "SSN": 1, "CUST_PHONE": "(516)555-4040"},
        {"REQUEST_ID": 16, "SSN": 2, "CUST_PHONE": None},
        {"REQUEST_ID": 1_000, "SSN": 3, "CUST_PHONE": "late"},
        {"REQUEST_ID": 25, "SSN": 1, "CUST_PHONE": "while closed"},
        {"REQUEST_ID": 26, "SSN": None, "CUST_PHONE": "nobody"},
    ]
    edits = [
        {"REQUEST_ID": 17, "SSN": 2, "CUST_EMAIL": "dee@example.com", "CUST_PHONE": "(516)555-1717"},
        {"REQUEST_ID": 2, "SSN": 3, "CUST_EMAIL": "early@example.com", "CUST_PHONE": "early"},
    ]
    closures = [
        {"REQUEST_ID": 5, "FIRST_NAME": "ANN"},
        {"REQUEST_ID": 20, "FIRST_NAME": "bob"},
        {"REQUEST_ID": 4, "FIRST_NAME": "zoe  "},
        {"REQUEST_ID": 62, "FIRST_NAME": "Hal"},
        {"REQUEST_ID": 63, "FIRST_NAME": None},
    ]
    _check_mixed(spark, customers, upserts, phones, edits, closures)


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5, 6])
def test_mixed_requests_random(spark, seed):
    rnd = random.Random(seed)
    names = ["Ann", "ann", "Bo", "BO ", "Cy", None]
    customers = [_customer_row(rnd.randint(1, 6), rnd.choice(names), state=rnd.choice(["NY", None])) for _ in range(8)]
    ids = rnd.sample(range(1, 200), 40)
    upserts, phones, edits, closures = [], [], [], []
    for rid in ids:
        ssn = rnd.choice([1, 2, 3, 4, 5, 6, 7, 8, None])
        kind = rnd.random()
        if kind < 0.35:
            upserts.append(_upsert_row(rid, ssn, rnd.choice(names)))
        elif kind < 0.6:
            phones.append({"REQUEST_ID": rid, "SSN": ssn, "CUST_PHONE": rnd.choice([f"p{rid}", None])})
        elif kind < 0.8:
            edits.append({"REQUEST_ID": rid, "SSN": ssn, "CUST_EMAIL": f"e{rid}", "CUST_PHONE": f"q{rid}"})
        else:
            closures.append({"REQUEST_ID": rid, "FIRST_NAME": rnd.choice(names)})
    _check_mixed(spark, customers, upserts, phones, edits, closures)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_mixed_requests_on_delivered_tables(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    customer = cleaning.clean_customers(tables.cardholders(spark, data_dir))
    reqs = {n: tables.read_table(spark, data_dir, n) for n in
            ("customer_requests", "phone_updates", "account_edits", "closure_requests")}
    got = maintenance.apply_account_maintenance(
        customer, reqs["customer_requests"], reqs["phone_updates"], reqs["account_edits"], reqs["closure_requests"]
    )
    expected, statuses = replay_with_status(
        _dicts(customer),
        _dicts(reqs["customer_requests"]),
        _dicts(reqs["phone_updates"]),
        _dicts(reqs["account_edits"]),
        _dicts(reqs["closure_requests"]),
    )
    assert normalise([tuple(r) for r in got.collect()]) == normalise(expected)
    got_status = maintenance.apply_account_maintenance_status(
        customer, reqs["customer_requests"], reqs["phone_updates"], reqs["account_edits"], reqs["closure_requests"]
    )
    assert sorted(tuple(r) for r in got_status.collect()) == sorted(statuses)


def test_single_kind_batches_equal_replay(spark, odd_dir):
    customer = cleaning.clean_customers(tables.cardholders(spark, odd_dir))
    base = _dicts(customer)
    upserts = _dicts(tables.read_table(spark, odd_dir, "customer_requests"))
    phones = _dicts(tables.read_table(spark, odd_dir, "phone_updates"))
    edits = _dicts(tables.read_table(spark, odd_dir, "account_edits"))
    closures = _dicts(tables.read_table(spark, odd_dir, "closure_requests"))

    def rows(df):
        return normalise([tuple(r) for r in df.collect()])

    assert rows(maintenance.upsert_customers(customer, spark.createDataFrame(upserts, UPSERT_SCHEMA))) == normalise(
        replay(base, upserts, [], [], [])
    )
    assert rows(maintenance.update_phones(customer, spark.createDataFrame(phones, PHONE_SCHEMA))) == normalise(
        replay(base, [], phones, [], [])
    )
    assert rows(maintenance.modify_accounts(customer, spark.createDataFrame(edits, EDIT_SCHEMA))) == normalise(
        replay(base, [], [], edits, [])
    )
    assert rows(maintenance.delete_customers(customer, spark.createDataFrame(closures, CLOSURE_SCHEMA))) == normalise(
        replay(base, [], [], [], closures)
    )


def test_adjustments_add_up_and_null_poisons(spark):
    credit = spark.createDataFrame(
        [(1, 10.10), (1, 10.10), (2, 5.0), (3, 7.25), (4, None)], "TRANSACTION_ID bigint, TRANSACTION_VALUE double"
    )
    reqs = spark.createDataFrame(
        [(1, 1, 10), (2, 1, -3), (3, 2, None), (4, 2, 4), (5, None, 9), (6, 99, 1), (7, 4, 1)],
        "REQUEST_ID bigint, TRANSACTION_ID bigint, INCREMENT int",
    )
    got = sorted(tuple(r) for r in maintenance.adjust_transaction_values(credit, reqs).collect())
    assert got == [(1, 17.1), (1, 17.1), (2, None), (3, 7.25), (4, None)]


def test_account_details_messages(spark):
    customers = [
        _customer_row(1, "Ann", LAST_NAME="Lee", MIDDLE_NAME=None, FULL_STREET_ADDRESS="1 , Elm", CUST_CITY="X",
                      CUST_ZIP="00001"),
        _customer_row(2, "Bo", LAST_NAME="Ray", MIDDLE_NAME="Q", FULL_STREET_ADDRESS="2 , Oak", CUST_CITY="Y",
                      CUST_ZIP="00002"),
        _customer_row(3, "Cy", LAST_NAME="Twin"),
        _customer_row(4, "Cy", LAST_NAME="Twin"),
    ]
    customer = spark.createDataFrame(customers, CUSTOMER_SCHEMA)
    reqs = spark.createDataFrame(
        [(1, None, "ann", "LEE "), (2, None, "bo", "ray"), (3, None, "cy", "twin"), (4, None, "Nobody", "X"),
         (5, None, None, "Lee")],
        "REQUEST_ID bigint, SSN bigint, FIRST_NAME string, LAST_NAME string",
    )
    got = {(r.REQUEST_ID, r.LINE_NO): r.ACCOUNT_DETAILS for r in maintenance.account_details(customer, reqs).collect()}
    assert got[(1, 1)] is None  # NULL middle name makes the whole line NULL
    assert got[(2, 1)] == "Customer Name is: Bo Q Ray"
    assert got[(2, 2)] == "Customer Address is: 2 , Oak Y , NY 00002"
    assert got[(2, 5)] == "Customer Credit Card Number is: 4000000000000002"
    assert got[(3, 1)] == "MULTIPLE USERS MATCH"
    assert got[(4, 1)] == "USER DOES NOT EXIST"
    assert got[(5, 1)] == "USER DOES NOT EXIST"
    assert sum(1 for k in got if k[0] == 2) == 5 and sum(1 for k in got if k[0] == 3) == 1


def test_upsert_status_first_insert_then_updates(spark):
    customer = spark.createDataFrame([_customer_row(1, "Ann")], CUSTOMER_SCHEMA)
    upserts = spark.createDataFrame(
        [_upsert_row(5, 9, "Neo"), _upsert_row(3, 9, "Neo"), _upsert_row(4, 1, "Ann"), _upsert_row(6, None, "X"),
         _upsert_row(7, None, "X")],
        UPSERT_SCHEMA,
    )
    got = dict((r.REQUEST_ID, r.MESSAGE) for r in maintenance.upsert_customers_status(customer, upserts).collect())
    assert got == {3: "ROW INSERTED", 5: "ROW UPDATED", 4: "ROW UPDATED", 6: "ROW INSERTED", 7: "ROW INSERTED"}
    rows = maintenance.upsert_customers(customer, upserts).where(F.col("SSN") == 9).collect()
    assert len(rows) == 1 and rows[0].CUST_PHONE == "(516)555-0005" and rows[0].CUST_STATE is None


def test_upsert_without_writing_email(spark):
    customer = spark.createDataFrame([_customer_row(1, "Ann")], CUSTOMER_SCHEMA)
    upserts = spark.createDataFrame([_upsert_row(5, 1, "Ann"), _upsert_row(6, 9, "Neo")], UPSERT_SCHEMA)
    got = {r.SSN: r for r in maintenance.upsert_customers(customer, upserts, write_email=False).collect()}
    assert got[1].CUST_EMAIL == "Ann@example.com" and got[1].CUST_PHONE == "(516)555-0005"
    assert got[9].CUST_EMAIL is None and got[9].CUST_STATE is None


def test_exact_name_matching(spark):
    customer = spark.createDataFrame([_customer_row(1, "Ann"), _customer_row(2, "ANN")], CUSTOMER_SCHEMA)
    closures = spark.createDataFrame([(1, "ann")], CLOSURE_SCHEMA)
    assert maintenance.delete_customers(customer, closures).count() == 0
    assert maintenance.delete_customers(customer, closures, exact=True).count() == 2
    lookups = spark.createDataFrame([(1, None, "Ann", "Test")], "REQUEST_ID bigint, SSN bigint, FIRST_NAME string, LAST_NAME string")
    assert maintenance.account_details(customer, lookups).first().ACCOUNT_DETAILS == "MULTIPLE USERS MATCH"
    assert maintenance.account_details(customer, lookups, exact=True).count() == 5


def test_next_closure_of_a_common_name(spark, monkeypatch):
    """Thousands of upserts and closures of one name, over many ranges of ids, give one row per upsert."""
    monkeypatch.setattr(maintenance, "IDS_PER_RANGE", 500)
    rng = random.Random(5)
    kinds = {i: rng.random() < 0.001 for i in range(6000)}
    upserts = spark.createDataFrame([(i, "Ann ") for i, closes in kinds.items() if not closes], "REQUEST_ID long, FIRST_NAME string")
    closing = [i for i, closes in kinds.items() if closes]
    closures = spark.createDataFrame([(i, "ann") for i in closing], "_CID long, _K string")
    got = [tuple(r) for r in maintenance._kill_times(upserts, closures).collect()]
    expected = [(i, min(c for c in closing if c > i)) for i, closes in kinds.items() if not closes and i < closing[-1]]
    assert len(closing) > 2 and sorted(got) == expected
