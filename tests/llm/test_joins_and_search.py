"""The Jaccard join, the ranked search and the repair of conversations, against brute-force versions.

The texts are made up for the tests, chat turns included.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from cardflow.llm import conversations, jaccard, lexical

WORDS = [f"{a}{b}" for a in ("lor", "ips", "dol", "sit", "am", "con") for b in ("em", "um", "or", "et", "is", "a")]
SCHEMA = "doc_id long, text string, id string, set string, n string, score string, rank string"


def ascii_lower(text: str | None) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def rows_of(texts: list[str | None]) -> list[tuple]:
    return [(i, t, "a", "b", None, "c", "d") for i, t in enumerate(texts)]


def edited(text: str, edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    base = [" ".join(rng.choices(WORDS, k=rng.randint(40, 300))) for _ in range(12)]
    near = [edited(rng.choice(base[:4]), rng.randint(0, 6), rng) for _ in range(60)]
    short = ["one", "ONE", "one two", "one  two", "one two three", "One two three", "", None, " \n", "é É", "É é"]
    return [*base, *near, *short, " ".join(base), " ".join(base) + " x"]


def brute_components(texts: list[str | None], similarity: int = 90) -> dict[int, tuple[int, int]]:
    sets = []
    for text in texts:
        words = ascii_lower(text).encode().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    least = list(range(len(texts)))
    for a, b in product(range(len(texts)), repeat=2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) and least[a] != least[b]:
            low, high = sorted((least[a], least[b]))
            least = [low if x == high else x for x in least]
    return {i: (len(s), least[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block_shingles", [jaccard.BLOCK_SHINGLES, 1_000])
def test_jaccard_groups_equal_all_pairs(spark, texts, block_shingles):
    docs = spark.createDataFrame(rows_of(texts), SCHEMA).repartition(3)
    found = jaccard.similar_documents(docs, block_shingles=block_shingles)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_components(texts)


def test_sets_just_similar_enough_share_a_key():
    """Whatever the places in which two sets at the limit differ."""
    rng = random.Random(5)
    for _ in range(2_000):
        union = rng.randint(1, 400)
        common = -(-union * 90 // 100)
        hashes = np.array([rng.getrandbits(64) for _ in range(union)], np.uint64)
        extra = rng.randint(common, union)
        a = np.sort(hashes[:extra])
        b = np.sort(np.concatenate([hashes[:common], hashes[extra:]]))
        assert set(jaccard.part_keys(a)) & set(jaccard.part_keys(b))


def test_jaccard_of_repeated_rows_and_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert jaccard.similar_documents(none).collect() == []
    twice = spark.createDataFrame(rows_of(["a b c d"]) * 2 + [(None, "a b c d", None, None, None, None, None)], SCHEMA)
    assert sorted((str(r.doc_id), r.component_id) for r in jaccard.similar_documents(twice).collect()) == [("0", 0), ("0", 0), ("None", 0)]


TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute_search(texts: list[str | None], items: list[str | None], k: int) -> dict[tuple[int, int], tuple[int, int]]:
    counts = [Counter(TERMS.findall(ascii_lower(t))) for t in texts]
    total, length = sum(1 for c in counts if c), sum(sum(c.values()) for c in counts)
    frequency = Counter(t for c in counts for t in c)
    best = {}
    for item, text in enumerate(items):
        scored = []
        for doc, c in enumerate(counts):
            measure = 50 + (50 * sum(c.values()) * total) // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * frequency[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * measure))
                for t in set(TERMS.findall(ascii_lower(text))) if c[t]
            )
            if score > 0:
                scored.append((-score, doc))
        best |= {(item, rank): (doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return best


@pytest.mark.parametrize("block_documents, group_items", [(lexical.BLOCK_DOCUMENTS, lexical.GROUP_ITEMS), (40, 3)])
def test_search_equals_scoring_everything(spark, texts, block_documents, group_items):
    rng = random.Random(4)
    texts = [*texts, *(" ".join(rng.choices(WORDS, weights=range(1, len(WORDS) + 1), k=rng.randint(1, 30))) for _ in range(300))]
    items = ["lorem, IPSUM ipsum!", "one", "nowhere-seen", "", None, "é", *(" ".join(rng.choices(WORDS, k=5)) for _ in range(6))]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA).repartition(2)
    asked = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = lexical.search(docs, asked, 7, block_documents=block_documents, group_items=group_items).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found} == brute_search(texts, items, 7)
    assert len(found) == len({(r.item_id, r["rank"]) for r in found})


def test_search_in_nothing(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.search(none, items).collect() == []
    assert lexical.search(none, items.limit(0)).collect() == []


def faults_of(turns: list[tuple]) -> list[str]:
    """First fault of each turn: b(lank), d(uplicate), t(runcated) or none."""
    found, seen = [], set()
    for _, role, text in turns:
        body = text.strip(" \t\n\x0b\f\r")
        found.append("b" if not body else "d" if (role, text) in seen else "t" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def brute_repair(turns: list[tuple]) -> tuple[int, str, str]:
    """Cost, edits and checksum, from all ways to edit with up to two inserts between turns."""
    faults, best = faults_of(turns), None
    for inserts in product(range(3), repeat=len(turns) + 1):
        for edits in product("DKR", repeat=len(turns)):
            cost, audit, roles, result = 5 * sum(inserts), "I" * inserts[0], [None] * inserts[0], [""] * inserts[0]
            for (_, role, text), fault, edit, extra in zip(turns, faults, edits, inserts[1:]):
                if edit == "D":
                    cost += 2
                elif fault in ("b", "d"):
                    break
                else:
                    cost += (edit == "R") + 5 * (fault == "t")
                    roles.append(role if edit == "K" else None)
                    result.append(text)
                audit += edit + "I" * extra
                roles += [None] * extra
                result += [""] * extra
            else:
                start = 1 if roles and roles[0] and roles[0][:1] == "s" else 0
                due = [*["s"] * start, *"ua" * len(roles)][: len(roles)]
                fits = (len(roles) - start) % 2 == 0 and len(roles) != start * 1 if start else len(roles) % 2 == 0
                if fits and all(r is None or r[:1] == d for r, d in zip(roles, due)) and (best is None or (cost, audit) < best[:2]):
                    named = [r or {"u": "user", "a": "assistant"}[d] for r, d in zip(roles, due)]
                    lines = "\n".join(f"{r}:{t}" for r, t in zip(named, result))
                    best = cost, audit, hashlib.sha256(lines.encode()).hexdigest()
    return best


def test_repair_equals_trying_all_edits(spark):
    rng = random.Random(6)
    chats = {}
    for chat in range(60):
        chats[chat] = [
            (turn, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", " "]), rng.choice(["Hi.", "Why?", "No", " ", "Ja ü!", f"{turn}."]))
            for turn in range(rng.randint(1, 4))
        ]
    rows = [(chat, *turn, "x") for chat, turns in chats.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id string").repartition(3)
    known = spark.createDataFrame([(i,) for i in [*chats, 99]], "conv_id long")
    found = {r.conv_id: r for r in conversations.audit_conversations(turns, known).collect()}
    assert found.keys() == {*chats, 99}
    assert tuple(found[99])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    repaired = conversations.repaired_turns(turns).collect()
    for chat, turns in chats.items():
        row, faults = found[chat], faults_of(turns)
        assert (row.cost, row.audit, row.repaired_sha256) == brute_repair(turns), turns
        assert (row.blank, row.duplicate, row.truncated) == tuple(faults.count(x) for x in "bdt")
        assert row.illegal == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        lines = "\n".join(f"{r.role}:{r.text}" for r in sorted(repaired, key=lambda r: r.turn) if r.conv_id == chat)
        assert hashlib.sha256(lines.encode()).hexdigest() == row.repaired_sha256


def test_repair_of_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 5, "user", "A."), (1, 5, "user", "A."), (1, 9, "assistant", "B."), (None, None, None, None), (2, None, "user", "A."), (2, 3, "assistant", "B.")]
    found = {r.conv_id: r for r in conversations.audit_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert (found[1].gaps, found[1].duplicate, found[1].audit) == (3, 1, "KDK")
    assert (found[None].gaps, found[None].blank, found[None].audit) == (0, 1, "D")
    assert (found[2].gaps, found[2].audit) == (0, "KK")
    assert conversations.audit_conversations(spark.createDataFrame([], schema)).collect() == []


def test_edits_of_a_long_conversation_match_plain_strings():
    """Cheapest edits kept as linked nodes equal those kept as whole strings, also once beginnings are put aside."""
    rng = random.Random(7)
    for length in (3_000, 20_000):
        linked, plain = conversations.CheapestEdits(), {0: (0, "")}
        plain = with_plain_inserts(plain)
        for i in range(length):
            initial, fault = rng.choice("suaat "), rng.choice([0, 0, 0, 1, 2, 3])
            linked.turn(initial, fault)
            if length > 3_000:
                continue
            after: dict[int, tuple[int, str]] = {}
            for state, (cost, text) in plain.items():
                offers = [(state, cost + 2, "D")]
                if fault not in (1, 2):
                    cost += 5 * (fault == 3)
                    offers += [(conversations.NEXT[state, initial], cost, "K")] if (state, initial) in conversations.NEXT else []
                    offers.append((3 if state == 2 else 2, cost + 1, "R"))
                for new, price, letter in offers:
                    after[new] = min(after.get(new, (1 << 60, "")), (price, text + letter))
            plain = with_plain_inserts(after)
        cost, audit = linked.result()
        assert len(audit.replace("I", "")) == length
        if length == 3_000:
            assert (cost, audit) == min(plain[s] for s in (0, 3) if s in plain)
        else:
            assert len(linked.strings.letter) < 20_000 and linked.settled


def with_plain_inserts(best: dict) -> dict:
    for _ in range(3):
        for state, (cost, text) in list(best.items()):
            after = 3 if state == 2 else 2
            best[after] = min(best.get(after, (1 << 60, "")), (cost + 5, text + "I"))
    return best
