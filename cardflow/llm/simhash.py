"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; each is the majority vote of that bit
over the hashes of the document's word shingles, so texts that share most of
their shingles differ in few bits.  Every two fingerprints within the given
distance are found, without candidates that could be missed:

1. Equal fingerprints are reduced to one row first.
2. A fingerprint's *tile* is the number of set bits in each of its four
   16-bit parts.  Those counts change by at most one per differing bit, so
   only tiles whose counts differ by no more than the distance are compared.
3. Within a pair of tiles numpy compares all fingerprints by exclusive or and
   bit counts, a bounded block of one tile at a time against a stream of the
   other.  Each comparison yields a spanning forest of what it found, so a
   dense group of near copies gives no more links than it has members.
4. The components of those links are the groups.

The number of comparisons grows with the square of the distinct fingerprints
(about one in 125 pairs is compared); rows moved grow linearly.

Results for unusual input: a null text, or one without a word, has the
fingerprint zero and is linked like any other; a text shorter than a shingle
is one shingle; repeated rows and ids are separate members of one group; an
empty table gives an empty result; columns other than the id and the text may
have any name but those that are added.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, product, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.components import components
from cardflow.llm.stored import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
PARTS = 4
# Fingerprints of one tile held by a task at a time, and comparisons made at once.
BLOCK_ROWS = 65_536
COMPARED_AT_ONCE = 1 << 22


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text as an unsigned number.

    Letters A to Z count as lower case and words are separated by ASCII white
    space.  A bit is set if it is set in over half of the shingle hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(islice(words, i, None) for i in range(min(shingle_words, len(words)))))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    votes, total = np.zeros(64, np.int64), 0
    while len(some := np.fromiter(islice(hashes, 1 << 16), np.uint64)):
        bits = np.unpackbits(some.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
        total += len(some)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a long with the same 64 bits."""

    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            prints = np.fromiter((text_fingerprint(x, shingle_words) for x in texts), np.uint64, len(texts))
            yield pd.Series(prints.view(np.int64))

    return F.pandas_udf(of_texts, "long")(F.col(text).cast("binary"))


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Every document's id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id among the documents that a chain of
    links reaches, the document itself included.
    """
    rows = stored(
        docs.select(F.col(id_column).alias("id"), fingerprint(text_column, shingle_words).alias("print")), "simhash"
    )
    groups = _groups(rows.groupBy("print").agg(F.min("id").alias("first")), max_distance)
    return rows.join(groups, "print").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """``docs`` with one row of each group: that with the smallest id (null ids last)."""
    rows = stored(
        docs.select(
            F.struct("*").alias("doc"),
            F.monotonically_increasing_id().alias("row"),
            fingerprint(text_column, shingle_words).alias("print"),
        ),
        "simhash",
    )
    order = F.struct(F.col(f"doc.{id_column}").isNull().alias("no_id"), F.col(f"doc.{id_column}").alias("id"), "row")
    groups = _groups(rows.groupBy("print").agg(F.min(order).alias("first")), max_distance)
    kept = groups.select(F.col("first.row").alias("row")).distinct()
    return rows.join(kept, "row", "left_semi").select("doc.*")


def _groups(prints: DataFrame, max_distance: int) -> DataFrame:
    """The least ``first`` of the group that each ``print`` is in."""
    prints = stored(prints, "simhash")
    roots = components(fingerprint_links(prints.select("print"), max_distance)).withColumnRenamed("node", "print")
    rooted = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return rooted.drop("first").join(firsts, "root").select("print", "first")


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints within ``max_distance`` bits of each other.

    The links are a subset of the close pairs or chains of them: whoever is
    close is connected, and nobody else is.
    """
    width = 64 // PARTS
    base = width + 2 * max_distance + 1  # counts with room for the steps below and above them
    weights = [base**i for i in range(PARTS)]
    tile = sum(
        (F.bit_count(F.shiftrightunsigned("print", width * i).bitwiseAND(F.lit((1 << width) - 1))) + max_distance) * w
        for i, w in enumerate(weights)
    )
    prints = prints.select("print", tile.cast("long").alias("tile"))
    steps = [s for s in product(range(-max_distance, max_distance + 1), repeat=PARTS) if sum(map(abs, s)) <= max_distance]
    steps = [sum(x * w for x, w in zip(s, weights)) for s in steps]

    # One row per tile, of which there can be no more than 17 ** 4.
    tiles = F.broadcast(prints.groupBy("tile").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    held = prints.join(tiles, "tile").select("tile", block.alias("block"), F.lit(0).alias("passing"), "print")
    own = (
        prints.join(tiles, "tile")
        .where(block + 1 < F.col("blocks"))
        .select("tile", F.explode(F.sequence(block + 1, F.col("blocks") - 1)).alias("block"), F.lit(1).alias("passing"), "print")
    )
    others = (
        prints.select("print", F.explode(F.array(*[F.col("tile") + s for s in steps if s > 0])).alias("tile"))
        .join(tiles, "tile")
        .select("tile", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("passing"), "print")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, mine = None, np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            keys = batch[["tile", "block", "passing"]].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            values = batch["print"].to_numpy().view(np.uint64)
            for start, end in zip([0, *cuts], [*cuts, len(values)]):
                if start == end:
                    continue
                key, some = tuple(keys[start, :2]), values[start:end]
                if key != at:
                    at, mine = key, np.zeros(0, np.uint64)
                found += close_pairs(mine, some, max_distance)
                if not keys[start, 2]:
                    found += close_pairs(some, some, max_distance)
                    mine = np.concatenate([mine, some])
            a, b = spanning_forest(found)
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (
        held.unionByName(own)
        .unionByName(others)
        .repartition("tile", "block")
        .sortWithinPartitions("tile", "block", "passing")
        .mapInPandas(compare, "a long, b long")
    )


def close_pairs(left: np.ndarray, right: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """All pairs of different fingerprints within ``max_distance`` bits, as arrays of left and right sides."""
    found = []
    rows = max(1, COMPARED_AT_ONCE // max(1, len(right)))
    for i in range(0, len(left) if len(right) else 0, rows):
        some = left[i : i + rows]
        a, b = np.nonzero(np.bitwise_count(some[:, None] ^ right[None, :]) <= max_distance)
        if len(a):
            a, b = some[a], right[b]
            found.append((a[a != b], b[a != b]))
    return found


def spanning_forest(pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per fingerprint, to the least of its component, in place of all ``pairs``."""
    if not pairs:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    a, b = (np.concatenate(x) for x in zip(*pairs))
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, least = at[: len(a)], at[len(a) :], np.arange(len(nodes))
    while True:
        before = least.copy()
        lower = np.minimum(least[a], least[b])
        np.minimum.at(least, a, lower)
        np.minimum.at(least, b, lower)
        least = least[least]
        if (least == before).all():
            break
    linked = least != np.arange(len(nodes))
    return nodes[linked], nodes[least[linked]]
