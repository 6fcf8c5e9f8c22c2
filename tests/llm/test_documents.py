"""Corpus operators on documents, against brute-force versions on small made-up rows.

The rows hold null and empty texts, repeated rows, ties and extra columns whose
names the operators use themselves.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from cardflow.llm import language, mixing, packing, quality, sharding, simhash, toxicity
from cardflow.llm.sampling import sample_each

WORDS = [f"{a}{b}" for a in ("lor", "ips", "dol", "sit", "am", "con") for b in ("em", "um", "or", "et", "is", "a")]
SCHEMA = "doc_id long, text string, lang string, source string, id string, row string, size string"


def invented(n: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randint(60, 200))) + "." for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    texts = invented(40)
    near = [texts[0] + " x", texts[0].replace("lorem", "LOREM"), texts[1]]
    odd = [None, "", " \n\t", "one", "two words", "über #1 %% | <b>"]
    long = " ".join(invented(60, 1))
    return [(i, t, "xx" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "a", None, "b") for i, t in enumerate([*texts, *near, *odd, long])] + [
        (0, texts[0], None, None, "a", None, "b")
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs, none, rows):
    found = simhash.near_duplicates(docs).collect()
    prints = [(i, brute_fingerprint(text)) for i, text, *_ in rows]
    assert Counter((r.doc_id, r.fingerprint) for r in found) == Counter((i, f"{p:016x}") for i, p in prints)
    root = {i: i for i, _ in prints}
    for _ in rows:
        for i, p in prints:
            for j, q in prints:
                if (p ^ q).bit_count() <= 2:
                    root[i] = root[j] = min(root[i], root[j])
    assert {r.doc_id: r.component_id for r in found} == root
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))
    assert simhash.near_duplicates(none).count() == simhash.drop_near_duplicates(none).count() == 0


def test_close_fingerprints_are_linked_in_small_blocks(spark):
    """Chains of one changed bit end up in one component, whatever the size of the blocks."""
    rng = np.random.default_rng(3)
    starts = rng.integers(0, 1 << 63, 30, dtype=np.int64)
    prints = {int(s) ^ (1 << b) for s in starts for b in (0, 5, 17, 40)} | {int(s) ^ 0b111 << 50 for s in starts}
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    links = simhash.fingerprint_links(table, 2, block_rows=2).collect()
    root = {p: p for p in prints}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        root[top(a)] = top(b)
    expected = {p: p for p in prints}
    for _ in range(6):
        for p in prints:
            for q in prints:
                if (p ^ q).bit_count() <= 2:
                    expected[p] = expected[q] = min(expected[p], expected[q])
    groups = lambda of: {frozenset(p for p in prints if of(p) == r) for r in map(of, prints)}
    assert groups(top) == groups(expected.get)


@pytest.mark.parametrize("headroom", [0.0, 0.2])
def test_shards_are_even_and_slots_gapless(docs, none, headroom):
    found = sharding.assign_shards(docs, "doc_id", 7, headroom).collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == docs.count() and set(sizes) <= set(range(7))
    assert headroom or max(sizes.values()) - min(sizes.values()) <= 1
    assert max(sizes.values()) <= -(-len(found) * (1 + headroom) // 7)
    for shard, size in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(size))
    assert sharding.assign_shards(none, "doc_id", 7).count() == 0


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before = {r.doc_id: r.shard for r in sharding.assign_shards(rows, "doc_id", 10, 0.3).collect()}
    after = {r.doc_id: r.shard for r in sharding.assign_shards(rows, "doc_id", 11, 0.3).collect()}
    assert sum(before[i] != after[i] for i in before) < 0.25 * len(before)


def test_seats_equal_one_at_a_time(spark):
    votes = {1: 530.0, 2: 240.0, 3: 130.0, 4: 70.0, 5: 30.0, 6: 30.0, 7: 0.0}
    table = spark.createDataFrame(list(votes.items()), "party int, votes double")
    from pyspark.sql import functions as F

    for seats in (0, 1, 3, 10, 101):
        won = Counter()
        for _ in range(seats):
            won[max((p for p in votes if votes[p]), key=lambda p: (votes[p] / (won[p] + 0.5), -p))] += 1
        found = mixing.apportion(table, [], "party", "votes", F.lit(seats)).collect()
        assert {r.party: r.seats for r in found} == {p: won[p] for p in votes}, seats


def test_mix_comes_near_its_targets(docs, none, rows):
    mixed = mixing.mix_sources(docs, block_words=8).collect()
    assert Counter((r.doc_id, r["size"]) for r in mixed) == Counter((i, len((t or "").encode().split())) for i, t, *_ in rows)
    assert all(0 <= r.taken <= 3 * r["size"] for r in mixed)
    by_target: dict = {}
    for r in mixed:
        by_target.setdefault((r.source_size, r.target), []).append(r)
    for (size, target), some in by_target.items():
        assert sum(r["size"] for r in some) == size and abs(sum(r.taken for r in some) - target) <= 16
        assert target <= 3 * size
    assert abs(sum(t for _, t in by_target) - sum(r["size"] for r in mixed)) < 1e-6
    assert sorted(map(tuple, mixed)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(5), block_words=8).collect()))
    whole = mixing.mix_documents(docs)
    assert whole.columns == docs.columns and {r.doc_id for r in whole.collect()} <= {i for i, *_ in rows}
    assert mixing.mix_sources(none).count() == mixing.mix_documents(none).count() == 0


def test_quality_measures_equal_brute_force(spark, none):
    line = " ".join(WORDS[:20])
    texts = [*invented(12), None, "", "a b c a b c", "x x x x", f"{line}\n{line}\n \n{line}\nend", "w%%% " * 80, "\n".join(invented(1) * 4)]
    docs = spark.createDataFrame([(i, t, "xx", None, "a", None, "b") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered)), text
        assert (r.n_dup_lines, r.n_symbols) == (len(lines) - len(set(lines)), sum(c in "#*$%&|<>" for c in text or "")), text
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert all(found[i].kept for i in range(12) if not found[i].base_failed)
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}
    assert quality.judge_documents(none).count() == 0


@pytest.mark.parametrize("size", [3, 40, 199, 200])
def test_small_sources_of_tables_keep_their_documents(spark, size):
    """A source whose clean texts hold many symbols, beside a large one of prose; two made-up junk texts in a small source."""
    prose = [(i, t, "xx", "prose") for i, t in enumerate(invented(600))]
    tables = [(1000 + i, re.sub(r"(\w+ \w+) ", r"\1 | ", t), "xx", "tables") for i, t in enumerate(invented(size, 3))]
    mixed = [(2000 + i, t if i < 4 else t.replace(" ", "## "), "xx", "mixed") for i, t in enumerate(invented(6, 4))]
    docs = spark.createDataFrame(prose + tables + mixed, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in quality.judge_documents(docs).where("not base_failed").collect()}
    assert all(r.n_symbols > 0.06 * r.word_chars for i, r in found.items() if 1000 <= i < 2000)
    assert {i for i, r in found.items() if not r.kept} == {2004, 2005}


def test_pieces_hold_every_token_once(spark, docs, none, rows):
    named = [(90 + i, t, *"abcde") for i, t in enumerate(["<|endoftext|>", "ends with <|endoftext|>\n<|endoftext|> or <|endoftext |>."])]
    docs, rows = docs.union(spark.createDataFrame(named, SCHEMA)), rows + named
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter(tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for _, t, *_ in rows)
    pieces = packing.pack_documents(docs, sequence_tokens=256, with_ids=True).collect()
    by_sequence: dict = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append(p)
    whole, open_ids = Counter(), []
    for _, some in sorted(by_sequence.items()):
        some.sort(key=lambda p: p.offset)
        assert [p.offset for p in some] == [sum(q.length for q in some[:i]) for i in range(len(some))]
        assert sum(p.length for p in some) <= 256
        for p in some:
            assert p.start == len(open_ids) and p.length == len(p.ids)
            open_ids += p.ids
            if len(open_ids) == p.doc_tokens:
                whole[tuple(open_ids)] += 1
                open_ids = []
    assert whole == expected
    assert packing.pack_documents(none).count() == 0


def test_cuts_are_the_cheapest():
    rng = random.Random(5)
    for _ in range(50):
        places = sorted(rng.sample(range(1, 60), 20))
        places = [p for i, p in enumerate(places) if p - (places[i - 1] if i else 0) <= 12]
        if max(b - a for a, b in zip([0, *places], places)) > 12:
            continue
        penalties = [rng.randint(0, 6) for _ in places]
        cost = {0: 0}
        for p, c in zip(places, penalties):
            cost[p] = min(cost[q] + 12 - (p - q) + c for q in cost if p - q <= 12)
        cuts = packing.window_cuts(places, penalties, 12)
        assert sum(12 - (b - a) + penalties[places.index(b)] for a, b in zip([0, *cuts], cuts)) == cost[places[-1]]


def test_long_texts_are_tokenized_in_parts(monkeypatch):
    text = " ".join(invented(30)) + "  \n x"
    known = packing.vocabulary(os.environ["TOKENIZER_DIR"])
    whole = known.ids(text)
    monkeypatch.setattr(packing, "TEXT_PART", 100)
    assert len(list(packing.text_parts(text))) > 10 and (known.ids(text) == whole).all()


def test_languages_of_unseen_words(spark, none):
    known = [(i, t, lang, None, None, None, None) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("die Katze und der Hund", "de")] * 4)]
    model = language.fit_languages(spark.createDataFrame(known, SCHEMA))
    texts = ["the dogs", "Hunde und Katzen", None, "12 %", "", "THE CAT"]
    asked = spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in language.identify_languages(asked, model).collect()}
    assert [found[i].lang_pred for i in range(6)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language.identify_languages(asked, language.fit_languages(none)).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_language_of_held_out_documents(spark, small_dir):
    from cardflow.llm import jobs

    truth = {r.doc_id: r.lang for r in jobs.table(spark, small_dir, "documents").collect()}
    held = [r for r in jobs.document_languages(spark, small_dir).collect() if r.held_out]
    assert sum(truth[r.doc_id] == r.lang_pred for r in held) > 0.97 * len(held)


def test_toxic_words_are_found_in_texts_kept_from_training(spark, none):
    """The insults are made up for this test."""
    rng = random.Random(2)
    texts = invented(400, 7)
    labels = [i % 4 == 0 for i in range(400)]
    texts = [t.replace(" ", f" grumpf{rng.choice(['el', 'en', 'ix'])} ", 2) if bad else t for t, bad in zip(texts, labels)]
    docs = spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    known = spark.createDataFrame([(i, int(x)) for i, x in enumerate(labels) if i < 300] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, known)
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert sum(found[i].predicted == labels[i] for i in range(300, 400)) >= 98
    odd = spark.createDataFrame([(1, None, *"abcde"), (2, "", *"abcde"), (3, "one", *"abcde")], SCHEMA)
    assert all(r.predicted == 0 and 0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, model).collect())
    assert toxicity.drop_toxic(odd, model).columns == odd.columns
    assert toxicity.fit_toxicity(none, known) is None


def brute_limit(values: list[float], least: float) -> float:
    """The median and eight times the distance to the upper quartile, which is read its standard error lower."""
    values, n = sorted(values), len(values)
    at = lambda percent: values[max(0, -(-percent * n // 100) - 1)]
    step = max(0, int(25 - 100 * (0.75 * 0.25 / n) ** 0.5))
    return at(50) + 8 * max(at(50 + step) - at(50), least)


def test_verdicts_follow_the_limits_of_each_source(spark):
    """A source of tables keeps its texts, the same symbols make a text of a prose source odd, and so on."""
    rng, docs = random.Random(8), []
    for source, symbols in (("prose", [0] * 9 + [40]), ("tables", [18, 22, 25, 30]), ("mixed", [0, 5, 90])):
        for i in range(300 if source == "prose" else 60):
            lines = [" ".join(rng.choices(WORDS, k=8)) for _ in range(10)]
            lines += lines[:1] * rng.choice([0, 0, 0, 1, 2, 7])
            docs.append((len(docs), "\n".join(lines) + " #" * symbols[i % len(symbols)], "xx", source))
    found = {r.doc_id: r for r in quality.judge_documents(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")).collect()}
    passed = [d for d in docs if not found[d[0]].base_failed]
    shares = {
        d[0]: {"symbol_share": (r := found[d[0]]).n_symbols / r.word_chars, "word_length": r.word_chars / r.n_words,
               "dup_line_share": r.n_dup_lines / len([x for x in d[1].split("\n") if x.strip()])} for d in passed
    }
    verdicts = set()
    for source in {d[3] for d in docs}:
        own = [d[0] for d in passed if d[3] == source]
        kept = dict.fromkeys(own, True)
        for share, least in quality.LEAST_SPREADS.items():
            limit, whole = brute_limit([shares[i][share] for i in own], least), brute_limit([x[share] for x in shares.values()], least)
            limit += max(0, whole - limit) * 200 / (200 + len(own))
            for i in own:
                assert abs(shares[i][share] - limit) > 1e-6
                kept[i] &= shares[i][share] <= limit
        assert {i: found[i].kept for i in own} == kept
        verdicts |= {(source, x) for x in kept.values()}
    assert {("prose", False), ("tables", True)} <= verdicts and not any(found[d[0]].kept for d in docs if found[d[0]].base_failed)


def test_words_have_letters_only():
    assert language.words_of("½ ² ① 12 _") == []
    assert language.words_of("5 M² Über-x½") == ["m", "über", "x"]


def test_samples_take_some_rows_of_each_group(spark):
    rows = spark.range(20_000).selectExpr("id", "if(id < 50, 'rare', 'hot') AS kind")
    taken = {r.kind: r["count"] for r in sample_each(rows, "kind", 1_000).groupBy("kind").count().collect()}
    assert taken["rare"] == 50 and 850 < taken["hot"] < 1_150


def test_many_shards_all_get_rows(spark):
    rows = spark.range(3_000).withColumnRenamed("id", "doc_id")
    counts = sharding.assign_shards(rows, "doc_id", 500).groupBy("shard").count().collect()
    assert len(counts) == 500 and {r["count"] for r in counts} == {6}
