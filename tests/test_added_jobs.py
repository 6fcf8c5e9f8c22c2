"""Jobs whose results no single SQL statement gives, against brute force on small data made up for the tests."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardflow import entrypoints
from cardflow.operators import approx, changes, cleaning, duplicates, maintenance, masking, network, patterns, quality, segments
from cardflow.plans import compact, merge
from cardflow.reference_sql import reference_sql
from cardflow.sources import tables
from cardflow.streaming import jobs
from tests.compare import assert_same_bag, normalise


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_customer_master_matches_its_statement(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    now = "2020-02-03 04:05:06"
    assert_same_bag(entrypoints.customer_master(spark, data_dir, now), reference_sql("customer_master").replace("{now}", f"'{now}'"), data_dir)


def test_table_changes_lead_from_old_to_new(spark):
    rng = random.Random(1)
    make = lambda n: [(rng.choice([None, 1, 2, 3, 4, 5]), rng.choice(["a", "b", None])) for _ in range(n)]
    old, new = make(40), make(30) + [(9, "new")]
    before, after = (spark.createDataFrame(x, "SSN long, NAME string") for x in (old, new))
    found = changes.table_changes(before, after, "SSN")
    kinds = {}
    for ssn, name, kind, n_before, n_after in found.collect():
        assert (n_before, n_after) == (old.count((ssn, name)), new.count((ssn, name))) and n_before != n_after
        kinds[ssn, name] = kind
    assert kinds.keys() == {x for x in {*old, *new} if old.count(x) != new.count(x)}
    held = lambda table, ssn: any(x[0] == ssn for x in table)
    assert all(kind == ("INSERTED" if not held(old, s) else "DELETED" if not held(new, s) else "CHANGED") for (s, _), kind in kinds.items())
    assert rows(changes.apply_changes(before, found)) == normalise(new)
    assert changes.table_changes(before, before, "SSN").isEmpty()


def test_masked_tables_share_tokens_and_hide_values(spark, tiny_dir):
    credit, customer = entrypoints._credit(spark, tiny_dir), entrypoints._customer(spark, tiny_dir)
    cards = lambda secret: {
        (r[0], r[1]) for r in credit.select("CREDIT_CARD_NO", masking.tokens(secret, "card")("CREDIT_CARD_NO")).distinct().collect()
    }
    first, again, other = cards(b"one"), cards(b"one"), cards(b"two")
    assert first == again and not {t for _, t in first} & {t for _, t in other}
    assert len({c for c, _ in first}) == len({t for _, t in first}) == len(first)
    assert {len(t) for _, t in first if t} == {22}
    masked = masking.masked_transactions(credit, b"one")
    assert masked.count() == credit.count() and not {"CREDIT_CARD_NO", "CUST_SSN"} & set(masked.columns)
    assert "one" not in masked._jdf.queryExecution().toString().lower().replace("none", "")
    known = masking.masked_customers(customer, b"one").select("CARD_TOKEN", "CUSTOMER_TOKEN")
    pairs = credit.join(customer, (credit.CREDIT_CARD_NO == customer.CREDIT_CARD_NO) & (credit.CUST_SSN == customer.SSN), "left_semi").count()
    assert masked.join(known, ["CARD_TOKEN", "CUSTOMER_TOKEN"], "left_semi").count() == pairs > 0


def test_customer_estimates_of_periods_are_close(spark, small_dir):
    credit = entrypoints._credit(spark, small_dir)
    active = {}
    for month, ssn in credit.dropna(subset=["TIMEID", "CUST_SSN"]).select(F.substring("TIMEID", 1, 6), "CUST_SSN").distinct().collect():
        active.setdefault(month, set()).add(ssn)
    found = approx.approx_customers_for_periods(approx.monthly_customer_sketches(credit)).collect()
    assert len(found) == len(active) * (len(active) + 1) // 2
    for first, last, in_period, in_both in found:
        exact = len(set.union(*[s for m, s in active.items() if first <= m <= last]))
        assert abs(in_period - exact) <= 0.05 * exact
        assert abs(in_both - len(active[first] & active[last])) <= 0.05 * len(active[first] | active[last])


def test_branch_influence_equals_the_dense_solution(spark):
    rng = random.Random(2)
    visits = [(rng.randint(1, 40), rng.randint(1, 9)) for _ in range(90)] + [(50, b) for b in range(1, 9)] + [(None, 1), (60, 99)]
    branches = spark.createDataFrame([(b,) for b in [*range(1, 12), 3]], "BRANCH_CODE long")
    found = {r.BRANCH_CODE: r for r in network.branch_influence(branches, spark.createDataFrame(visits * 2, "CUST_SSN long, BRANCH_CODE long")).collect()}
    held = np.zeros((61, 11))
    for ssn, branch in visits:
        if ssn and branch < 12:
            held[ssn, branch - 1] = 1
    links = held.T @ held
    np.fill_diagonal(links, 0)
    out = links.sum(axis=1, keepdims=True)
    steps = np.where(out > 0, 0.85 * links / np.where(out > 0, out, 1) + 0.15 / 11, 1 / 11)
    share = np.full(11, 1 / 11)
    for _ in range(500):
        share = share @ steps
    shared = (held * (held.sum(axis=1, keepdims=True) > 1)).sum(axis=0)
    assert found.keys() == set(range(1, 12))
    for branch, r in found.items():
        assert r.INFLUENCE == pytest.approx(share[branch - 1], rel=1e-8) and r.SHARED_CUSTOMERS == shared[branch - 1]


def cost_of(levels, cuts, price):
    ends = [0, *cuts, len(levels)]
    return sum(((levels[a:b] - levels[a:b].mean()) ** 2).sum() for a, b in zip(ends, ends[1:])) + price * len(cuts)


def test_level_changes_are_the_cheapest_cuts():
    rng = np.random.default_rng(3)
    for shift in (0.0, 0.5, 3.0):
        for _ in range(15):
            levels = rng.normal(0, 0.3, 9) + np.where(np.arange(9) >= rng.integers(2, 7), shift, 0)
            price = 6 * np.log(9) * np.mean(np.diff(levels) ** 2) / 2
            every = [[i + 1 for i in range(8) if bits >> i & 1] for bits in range(256)]
            best = min(every, key=lambda cuts: cost_of(levels, cuts, price))
            assert [at for at, _, _ in patterns.level_changes(levels)] == best
    assert patterns.level_changes(np.full(20, 0.1)) == patterns.level_changes(np.array([0.3])) == []


def test_branch_level_changes_find_a_planted_shift(spark):
    months = [f"{2017 + m // 12}{m % 12 + 1:02d}" for m in range(24)]
    txns = [(b, f"{month}05") for i, month in enumerate(months) for b, n in ((1, 30 if i < 10 else 60), (2, 60), (3, 60 if i < 10 else 30)) for _ in range(n + i % 2)]
    latest = spark.createDataFrame([*txns, (1, None), (1, "20179905"), (77, "20170105")], "BRANCH_CODE long, TIMEID string")
    branches = spark.createDataFrame([(1,), (2,), (3,), (3,), (4,)], "BRANCH_CODE long")
    found = {(r.BRANCH_CODE, r.YEAR_MONTH): r for r in patterns.branch_level_changes(latest, branches).collect()}
    assert found.keys() == {(1, months[10]), (3, months[10])}
    assert found[1, months[10]].LEVEL_BEFORE == pytest.approx(0.2, abs=0.01) and found[1, months[10]].LEVEL_AFTER == pytest.approx(0.4, abs=0.01)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_probable_duplicates_equal_comparing_everyone(spark):
    rng = random.Random(4)
    people = [[rng.choice(["Ada", "Zoë", "Max"]), rng.choice(["Moor", "Lind"]), str(rng.randint(1, 99)), rng.choice(["Oak Street", "Elm Road"]), "Lakefield"] for _ in range(40)]
    for person in people[:30]:
        text = list(" | ".join(person))
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(text))
            if text[at] not in "| ":
                text[at : at + 1] = rng.choice(["", "x", text[at] + "y"])
        people.append("".join(text).split(" | "))
    people += [["ADA ", " Moor", "1", "Oak  Street", "Lakefield"], ["ada", "moor", "1", "oak street", "lakefield"], ["Ada", None, "1", "Oak Street", "Lakefield"]]
    held = [(100 + i % 65, *p) for i, p in enumerate(people)]
    found = duplicates.probable_duplicate_customers(spark.createDataFrame(held * 2, "SSN long, " + ", ".join(f"{x} string" for x in duplicates.TEXT_COLUMNS)))
    texts = [(p[0], " ".join(" ".join(p[1:]).lower().split())) for p in held if None not in p]
    expected = {}
    for a, x in texts:
        for b, y in texts:
            if a < b and (d := distance(x, y)) <= 2:
                expected[a, b] = min(d, expected.get((a, b), 9))
    assert {(r.SSN_A, r.SSN_B): r.CHANGES for r in found.collect()} == expected and len(expected) > 20


def test_keys_of_customers_stay_off_the_driver(spark):
    """However small Spark takes the tables to be, as it does not see how many keys a text has."""
    people = [(1, "Ada", "Moor", "1", "Oak Street", "Lakefield"), (2, "Ada", "More", "1", "Oak Street", "Lakefield")]
    found = duplicates.probable_duplicate_customers(spark.createDataFrame(people, "SSN long, " + ", ".join(f"{x} string" for x in duplicates.TEXT_COLUMNS)))
    assert [tuple(r) for r in found.collect()] == [(1, 2, 2)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["card_bursts", "cards_in_two_states"])
def test_streams_in_deliveries_equal_the_table_at_rest(spark, small_dir, job):
    """Stopped and started again after each of four deliveries, finished results and carried rows add up."""
    folder, txns, branches = tempfile.mkdtemp(prefix="stream-"), tables.card_txns(spark, small_dir), tables.branches(spark, small_dir)
    cuts = ["2000-01-01", "2017-03-01", "2017-11-11", "2018-06-05", "2100-01-01"]
    for part, (start, end) in enumerate(zip(cuts, cuts[1:])):
        txns.where(f"RECEIVED_AT >= '{start}' AND RECEIVED_AT < '{end}'").coalesce(1).write.parquet(f"{folder}/in/part{part}")
        stream = spark.readStream.schema(tables.CREDIT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{folder}/in")
        result = jobs.stream_card_bursts(stream, f"{folder}/out") if job == "card_bursts" else jobs.stream_cards_in_two_states(stream, branches, f"{folder}/out")
    assert_same_bag(result, reference_sql(f"stream_{job}"), small_dir)
    assert spark.read.parquet(f"{folder}/out/open_1").count() < txns.count() / 10


def test_merging_the_same_files_again_changes_nothing(spark):
    """Rows without an id come from each file once."""
    credit = spark.createDataFrame([(1, "20180101"), (None, "20180102")], "TRANSACTION_ID long, TIMEID string")
    for name, kind in entrypoints.tables.CREDIT_FIELDS:
        if name not in (*credit.columns, "YEAR", "MONTH", "DAY"):
            credit = credit.withColumn(name, F.lit(None).cast(kind))
    credit = credit.withColumn("RECEIVED_AT", F.lit(None).cast("timestamp")).select(*cleaning.CREDIT_COLUMNS)
    new = credit.withColumns({"FILE_NAME": F.lit("a"), "LINE_NO": F.lit(1).cast("long")})
    folder = tempfile.mkdtemp(prefix="merge-")
    once = merge.merge_version(new, f"{folder}/1", credit)
    twice = merge.merge_version(new, f"{folder}/2", previous=f"{folder}/1")
    more = merge.merge_version(new.withColumn("FILE_NAME", F.lit("b")), f"{folder}/3", previous=f"{folder}/2")
    assert once.count() == 3 and rows(once) == rows(twice) and more.count() == 4


def test_compaction_keeps_what_readers_see(spark, small_dir):
    root = tempfile.mkdtemp(prefix="compact-") + "/t"
    credit = entrypoints._credit(spark, small_dir)
    adjustments = tables.read_table(spark, small_dir, "value_adjustments")
    expected = rows(maintenance.adjust_transaction_values(credit, adjustments))
    compact.create_table(credit, root)
    compact.log_changes(adjustments, root)
    reader = compact.read_table(spark, root)  # starts before compaction
    assert rows(reader) == expected
    credit.limit(5).write.parquet(f"{root}/data/stopped")  # as a run leaves it that stops before its commit
    assert rows(compact.read_table(spark, root)) == expected
    compact.compact_table(spark, root)
    files = compact.read_table(spark, root).inputFiles()
    assert rows(reader) == expected == rows(compact.read_table(spark, root)) and len(files) == 1
    compact.compact_table(spark, root)
    assert compact.read_table(spark, root).inputFiles() == files
    assert compact.retired_folders(spark, root).count() == 2


def test_requests_without_a_time_get_the_current_one(spark, tiny_dir):
    customer = entrypoints._customer(spark, tiny_dir)
    requests = tables.read_table(spark, tiny_dir, "customer_requests").where("SSN IS NOT NULL").limit(3).drop("LAST_UPDATED")
    for edit in (maintenance.insert_customers, maintenance.upsert_customers):
        assert edit(customer, requests, now="2020-01-02 03:04:05").where("LAST_UPDATED = '2020-01-02 03:04:05'").count() >= 1
        assert edit(customer, requests).where(r"LAST_UPDATED RLIKE '^\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d$' AND LAST_UPDATED > '2026'").count() >= 1


def test_a_mistyped_year_leaves_the_forecast_alone(spark, tiny_dir):
    credit, branch = entrypoints._credit(spark, tiny_dir), entrypoints._branch(spark, tiny_dir)
    odd = credit.where("TIMEID LIKE '2018%'").limit(1)
    odd = odd.withColumn("TIMEID", F.lit("20810704")).union(odd.withColumn("TIMEID", F.lit("10180704"))).union(odd.withColumn("TIMEID", F.lit("20180230")))
    assert rows(segments.monthly_spend_forecast(credit.union(odd), branch)) == rows(segments.monthly_spend_forecast(credit, branch))


def test_sequences_need_later_days(spark):
    txns = [("c", t, 2018, 1, d) for t, d in (("Fuel", 1), (" fuel ", 1), ("BILLS", 1), ("Fuel", 8), ("Dining", 9), (None, 2), (" ", 2), ("Bills", 31))]
    table = spark.createDataFrame([*txns, ("d", "Fuel", 2018, 2, 30)], "CREDIT_CARD_NO string, TRANSACTION_TYPE string, YEAR long, MONTH long, DAY long")
    found = {tuple(r.SEQUENCE): r.CARDS for r in patterns.frequent_type_sequences(table).collect()}
    assert found == {("fuel", "fuel"): 1, ("bills", "fuel"): 1, ("fuel", "dining"): 1}


def test_sequences_grow_without_joining_uses(spark):
    txns = [(card, kind, 2018, 1, day) for card in "ab" for kind, day in (("Fuel", 1), ("Bills", 3), ("Fuel", 4), ("Bills", 9))]
    table = spark.createDataFrame(txns, "CREDIT_CARD_NO string, TRANSACTION_TYPE string, YEAR long, MONTH long, DAY long")
    found = patterns.frequent_type_sequences(table, max_length=4)
    pair, triple = {("fuel", "bills"), ("fuel", "fuel"), ("bills", "fuel"), ("bills", "bills")}, {("fuel", "bills", "fuel"), ("bills", "fuel", "bills")}
    assert {tuple(r.SEQUENCE): r.CARDS for r in found.collect()} == dict.fromkeys(pair | triple, 2)
    assert "Join Inner" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_only_rows_of_repeated_ids_are_compared_whole(spark):
    row = lambda i, value: (i, "c", 1, 1, "Fuel", value, 2018, 1, 1, None)
    txns = spark.createDataFrame([row(1, 1.0), row(2, 1.0), row(2, 1.0), row(3, 1.0), row(3, 2.0), row(3, 2.0), row(None, 1.0), row(None, None)], tables.CREDIT_SCHEMA)
    known = spark.createDataFrame([(1, "c")], "BRANCH_CODE long, CREDIT_CARD_NO string")
    summary = quality.data_quality_summary(txns, known, known)
    found = {r.CHECK_NAME: r.FAILING_ROWS for r in summary.collect() if r.FAILING_ROWS}
    assert found == {"repeated_row": 2, "conflicting_id": 5, "missing_value": 1} and summary.first().TOTAL_ROWS == 8
    assert "Join LeftSemi" in summary._jdf.queryExecution().optimizedPlan().toString()


def test_a_stream_works_out_runs_once(spark):
    """Both what is finished and what is carried on come from the same pass over the deliveries."""
    folder, passes = tempfile.mkdtemp(prefix="runs-"), spark.sparkContext.accumulator(0)
    row = lambda i, day: (i, "c", 1, 1, "Fuel", 1.0, 2018, 1, day, datetime(2018, 1, day, 12))
    spark.createDataFrame([row(i, 1 + i // 3) for i in range(9)] + [row(20, 30)], tables.CREDIT_SCHEMA).coalesce(1).write.parquet(f"{folder}/in")

    @F.udf("long")
    def seen(branch):
        passes.add(1)
        return branch

    stream = spark.readStream.schema(tables.CREDIT_SCHEMA).parquet(f"{folder}/in").withColumn("BRANCH_CODE", seen("BRANCH_CODE"))
    found = jobs.stream_card_bursts(stream, f"{folder}/out").collect()
    assert [(str(r.FIRST_DATE), str(r.LAST_DATE), r.TXN_COUNT, r.BRANCHES) for r in found] == [("2018-01-01", "2018-01-03", 9, 1)]
    assert passes.value == 20  # once for the latest arrival and once for the runs
