"""Customers under several SSNs, found by almost equal names and addresses.

A customer's text is cut into twice as many pieces as there may be changes, and
one more.  A change touches one piece, so more than half stay whole.  The pieces
are dealt to as many groups as there may be changes, so two whole pieces are in
one group.  Every pair of pieces in a group is a key: texts with few
changes share one, at places that differ by no more than the changes allow.
Texts that share a key are then compared exactly.

Two pieces cover more of a text than one, and the first group joins its beginning
with its end, so that common streets or towns alone bring nobody together.

Each text has many keys, which Spark's estimates of size leave out.  So the joins
are told to sort and merge: they would otherwise send all keys to the driver.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_COLUMNS = ["FIRST_NAME", "LAST_NAME", "APT_NO", "STREET_NAME", "CUST_CITY"]


def person_text() -> Column:
    """Name and address in lower case with single spaces; NULL if a part is missing."""
    joined = F.concat(*[x for name in TEXT_COLUMNS for x in (F.lit(" "), F.col(name))])
    return F.trim(F.regexp_replace(F.lower(joined), r"(?U)\s+", " "))


def _piece_pairs(max_changes: int) -> tuple[int, list[tuple[int, int]]]:
    """Number of pieces, and the pairs of pieces that are keys."""
    pieces = 2 * max_changes + 1
    groups = [[0, pieces - 1], *[[2 * g - 1, 2 * g] for g in range(1, max_changes)]]
    groups[-1].append(pieces - 2)
    return pieces, [pair for group in groups for pair in combinations(sorted(set(group)), 2)]


def text_keys(text: Column, max_changes: int, as_longer: bool) -> Column:
    """Keys of a text: its own pieces, or, ``as_longer``, where those of a text as long or shorter may be in it."""
    pieces, pairs = _piece_pairs(max_changes)
    moves = range(-max_changes, max_changes + 1) if as_longer else [0]
    places = [
        F.struct(*[F.lit(x).alias(name) for name, x in zip(("extra", "i", "j", "a", "b"), (extra, i, j, a, b))])
        for extra in range(max_changes + 1 if as_longer else 1)
        for i, j in pairs
        for a in moves
        for b in moves
        # Characters added or lost before, between and after the two pieces.
        if abs(a) + abs(b - a) + abs(extra - b) <= max_changes
    ]

    def key(place: Column) -> Column:
        length = F.length(text) - place["extra"]
        start = lambda i: F.floor(length * i / pieces).cast("int")
        piece = lambda i, moved: F.substr(text, F.greatest(start(i) + 1 + moved, F.lit(1)), start(i + 1) - start(i))
        return F.xxhash64(length, place["i"], place["j"], piece(place["i"], place["a"]), piece(place["j"], place["b"]))

    return F.array_distinct(F.transform(F.array(*places), key))


def probable_duplicate_customers(cardholders: DataFrame, max_changes: int = 2) -> DataFrame:
    """Pairs of SSNs with rows whose texts differ by at most ``max_changes`` added, lost or replaced characters."""
    people = cardholders.select("SSN", person_text().alias("TEXT")).dropna().distinct()
    texts = people.select("TEXT").distinct()
    alike = texts.select(F.col("TEXT").alias("TEXT_A"), F.col("TEXT").alias("TEXT_B"), F.lit(0).alias("CHANGES"))
    if max_changes:
        shorter = texts.select(F.col("TEXT").alias("TEXT_A"), F.explode(text_keys(F.col("TEXT"), max_changes, False)).alias("KEY"))
        longer = texts.select(F.col("TEXT").alias("TEXT_B"), F.explode(text_keys(F.col("TEXT"), max_changes, True)).alias("KEY"))
        near = shorter.join(longer.hint("merge"), "KEY").where("TEXT_A <> TEXT_B").select("TEXT_A", "TEXT_B", F.levenshtein("TEXT_A", "TEXT_B", max_changes).alias("CHANGES"))
        alike = alike.unionByName(near.where("CHANGES >= 0").distinct())
    holders = lambda side: people.select(F.col("SSN").alias(f"SSN_{side}"), F.col("TEXT").alias(f"TEXT_{side}"))
    pairs = alike.join(holders("A").hint("merge"), "TEXT_A").join(holders("B").hint("merge"), "TEXT_B").where("SSN_A <> SSN_B")
    return pairs.groupBy(F.least("SSN_A", "SSN_B").alias("SSN_A"), F.greatest("SSN_A", "SSN_B").alias("SSN_B")).agg(F.min("CHANGES").alias("CHANGES"))
