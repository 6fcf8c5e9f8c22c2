"""Documents whose sets of word shingles overlap, by signature trees.

Two documents are linked if their shared shingles are at least a given share of
all that either has.  Every such pair is found:

1. Equal sets are one set from here on.  Shingles are dealt to so many parts by
   their hash that the few in which linked sets can differ leave at least one
   part alike.  A set thus has a key per part, and linked sets share a key.
   Sizes count as well: a key holds for a range of sizes and the next larger one.
2. Sets that share keys, directly or in a chain, are a cluster of candidates.
   Unlike single shingles, whole parts are hardly ever shared by chance or for
   a common passage, so clusters are groups of near copies.
3. Each cluster is joined by signature trees.  A leaf has the bitmap of a set's
   shingles, a node the combined (OR) bitmaps and the range of sizes below it.
   Pairs of nodes are followed down only while the bits they share allow enough
   common shingles, and while they are not all connected already.  What is left
   is counted exactly.
4. The components of the links are the groups.

Clusters over a task's size are cut into blocks, and every two blocks meet in
one task.  Rows and keys grow with the input; a cluster of many blocks costs a
copy of its texts per block.

Results for unusual input: a text shorter than a shingle is one shingle; null
texts and those without words have no shingles and no links; repeated rows and
ids are members of one group; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.components import components
from cardflow.llm.stored import stored

SHINGLE_WORDS = 3
# Least share of common shingles in percent.
SIMILARITY = 90
SEED = 7
FANOUT = 16
# Shingles of one cluster that a task holds at a time.
BLOCK_SHINGLES = 1 << 22
# Rows of 64 bits that tell which ids may be needed; they are sent to all tasks.
FILTER_ROWS = 1 << 18
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the different word shingles of a UTF-8 text; A to Z count as lower case."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    return np.unique(np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64))


@lru_cache
def size_range(size: int, similarity: int) -> tuple[int, int]:
    """Number and upper end of the range of sizes that ``size`` is in; a linked set is in the same one or a neighbour."""
    number, end = 0, 0
    while end < size:
        number, end = number + 1, (end + 1) * 100 // similarity
    return number, end


def part_keys(hashes: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """Keys of a set of which any set similar enough shares at least one."""
    number, end = size_range(len(hashes), similarity)
    keys = []
    for number, end in ((number, end), (number + 1, (end + 1) * 100 // similarity)):
        most_different = 2 * end * (100 - similarity) // (100 + similarity)
        parts = np.zeros(most_different + 1, np.uint64)
        np.add.at(parts, (hashes % np.uint64(len(parts))).astype(np.int64), hashes)
        place = np.arange(len(parts), dtype=np.uint64) + np.uint64(number << 32)
        mixed = (parts ^ (place * _MIX)) * _MIX
        keys.append(mixed ^ (mixed >> np.uint64(29)))
    return np.concatenate(keys).view(np.int64)


def similar_documents(
    docs: DataFrame, similarity: int = SIMILARITY, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id",
    text_column: str = "text", block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Every document's id, ``n_shingles`` and ``component_id``, the smallest id that a chain of links reaches."""

    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                hashes = shingle_set(text, shingle_words)
                keys = part_keys(hashes, similarity) if len(hashes) else []
                rows.append((_name(hashes), len(hashes), keys))
            yield pd.DataFrame(rows, columns=["set", "n", "keys"])

    described = F.pandas_udf(describe, "set long, n long, keys array<long>")(F.col("text"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    rows = stored(texts.select("id", described.alias("d")).select("id", "d.*"), "jaccard")
    sets = rows.where("n > 0").groupBy("set", "n").agg(F.min("id").alias("first"))
    links = _links(texts, sets, _clusters(rows), similarity, shingle_words, block_shingles)
    sets = stored(sets, "jaccard")
    rooted = sets.join(components(links).withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component"))
    groups = rooted.join(firsts, "root").select("set", "component")
    linked = rows.where("n > 0").join(groups, "set").select("id", "n", "component")
    alone = rows.where("n = 0").select("id", "n", F.col("id").alias("component"))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.col("component").alias("component_id")
    )


def _name(hashes: np.ndarray) -> int:
    """A signed 64-bit number for a set."""
    return int(np.uint64(xxhash.xxh64_intdigest(hashes.tobytes(), SEED)).view(np.int64))


def _clusters(rows: DataFrame) -> DataFrame:
    """``set`` and ``cluster`` of all sets that share a key with another one."""
    once = rows.where("n > 0").groupBy("set").agg(F.any_value("keys").alias("keys"))
    least = F.min("set").over(Window.partitionBy("key"))
    meet = once.select("set", F.explode("keys").alias("key")).select(F.col("set").alias("a"), least.alias("b")).where("a <> b")
    found = components(meet.distinct())
    return found.select(F.col("node").alias("set"), F.col("root").alias("cluster")).unionByName(
        found.select(F.col("root").alias("set"), F.col("root").alias("cluster")).distinct()
    )


def _links(
    texts: DataFrame, sets: DataFrame, clusters: DataFrame, similarity: int, shingle_words: int, block_shingles: int
) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar sets, from one text of each set."""
    members = stored(sets.join(clusters, "set").select("set", "n", "first", "cluster"), "jaccard")
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n") / block_shingles).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int").alias("block")
    # Each set is held by the task of its block, and passes through those of the blocks before.
    placed = members.join(blocks, "cluster").select("set", "first", "cluster", block)
    dealt = (
        _may_have_id(texts, members.select(F.col("first").alias("id")))
        .join(placed, F.col("id").eqNullSafe(F.col("first")))
        .select("cluster", "set", "text", "block", F.explode(F.sequence(F.lit(0), "block")).alias("task"))
        .select("cluster", "task", (F.col("task") < F.col("block")).alias("passing"), "set", "text")
        .repartition("cluster", "task")
        .sortWithinPartitions("cluster", "task", "passing")
    )

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, held, some, size = None, None, [], 0

        def compare() -> pd.DataFrame:
            """Join the sets at hand with each other, if they are the task's own, else with those."""
            nonlocal held, some, size
            tree = SignatureTree(some)
            if at[2]:
                labels = np.arange(len(held.names) + len(tree.names)) if held else None
                found = similar_pairs(held, tree, labels, len(held.names), similarity) if held else []
            else:
                found, held = similar_pairs(tree, tree, np.arange(len(tree.names)), 0, similarity), tree
            some, size = [], 0
            return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

        for batch in batches:
            for cluster, task, passing, name, text in zip(*(batch[x] for x in batch.columns)):
                if at != (cluster, task, passing) or (passing and size > block_shingles):
                    if some:
                        yield compare()
                    if at is None or at[:2] != (cluster, task):
                        held = None
                    at = (cluster, task, passing)
                hashes = shingle_set(text, shingle_words)
                if _name(hashes) == name:  # another text may have the same id
                    some.append((name, hashes))
                    size += len(hashes)
        if some:
            yield compare()

    return dealt.mapInPandas(join, "a long, b long")


def _may_have_id(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` with one of the ids and a few others, so that most texts need not be moved for a join.

    The ids mark bits by their hash.  The table of bits has a fixed greatest
    size; the more ids there are beyond it, the more other rows come along.
    """
    row, bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_ROWS)), F.expr("shiftleft(1L, CAST(pmod(hash(id), 64) AS INT))")
    marks = ids.groupBy(row.alias("row")).agg(F.bit_or(bit).alias("bits"))
    return texts.join(F.broadcast(marks), row == F.col("row")).where(F.col("bits").bitwiseAND(bit) != 0).drop("row", "bits")


class SignatureTree:
    """Sets in order of size under nodes of up to sixteen, level by level."""

    def __init__(self, sets: list[tuple[int, np.ndarray]]) -> None:
        sets = sorted(sets, key=lambda x: len(x[1]))
        self.names, self.sets = [x for x, _ in sets], [x for _, x in sets]
        sizes = np.array([len(x) for x in self.sets])
        # A bitmap of 1,024 bits suits most texts; in a fuller one the bound is higher, but never wrong.
        bits = np.zeros((len(sets), 1024), np.uint8)
        for row, hashes in zip(bits, self.sets):
            row[hashes & np.uint64(1023)] = 1
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        # Shingles beyond the set bits: so many more than common bits can be shared.
        beyond = sizes - bits.sum(axis=1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, sizes, beyond)]
        while len(self.levels[-1][0]) > 1:
            bitmaps, least, most, beyond = self.levels[-1]
            starts = np.arange(0, len(least), FANOUT)
            self.levels.append((
                np.bitwise_or.reduceat(bitmaps, starts), np.minimum.reduceat(least, starts),
                np.maximum.reduceat(most, starts), np.maximum.reduceat(beyond, starts),
            ))


def similar_pairs(a: SignatureTree, b: SignatureTree, labels: np.ndarray, shift: int, similarity: int) -> list[tuple[int, int]]:
    """Names of pairs that connect all similar sets of two trees, or of one with itself.

    ``labels`` tells the component of each set, those of ``b`` from ``shift`` on.
    """
    found = []
    waiting = [(len(a.levels) - 1, 0, len(b.levels) - 1, 0)]
    while waiting:
        level_a, i, level_b, j = waiting.pop()
        span_a, span_b = FANOUT**level_a, FANOUT**level_b
        below = np.concatenate([labels[i * span_a : min((i + 1) * span_a, len(a.names))], labels[shift + j * span_b : min(shift + (j + 1) * span_b, shift + len(b.names))]])
        if len(below) > 2 and (below == below[0]).all():
            continue  # all connected
        rows, level_a = (np.arange(i * FANOUT, min((i + 1) * FANOUT, len(a.levels[level_a - 1][1]))), level_a - 1) if level_a else (np.array([i]), 0)
        columns, level_b = (np.arange(j * FANOUT, min((j + 1) * FANOUT, len(b.levels[level_b - 1][1]))), level_b - 1) if level_b else (np.array([j]), 0)
        bits_a, least_a, most_a, beyond_a = (x[rows] for x in a.levels[level_a])
        bits_b, least_b, most_b, beyond_b = (x[columns] for x in b.levels[level_b])
        common = np.bitwise_count(bits_a[:, None] & bits_b[None]).sum(axis=2, dtype=np.int64) + np.minimum(beyond_a[:, None], beyond_b[None])
        may = common * (100 + similarity) >= similarity * (least_a[:, None] + least_b[None])
        may &= (100 * most_a[:, None] >= similarity * least_b[None]) & (100 * most_b[None] >= similarity * least_a[:, None])
        if a is b:
            may &= rows[:, None] <= columns[None] if level_a else rows[:, None] < columns[None]
        pairs = [(rows[x], columns[y]) for x, y in zip(*np.nonzero(may))]
        if level_a or level_b:
            # Neighbours first: they are the most alike, and what they connect need not be compared again.
            waiting += [(level_a, x, level_b, y) for x, y in sorted(pairs, key=lambda p: -abs(p[0] - p[1]))]
            continue
        for x, y in pairs:
            if labels[x] == labels[shift + y]:
                continue
            shared = len(np.intersect1d(a.sets[x], b.sets[y], assume_unique=True))
            if 100 * shared >= similarity * (len(a.sets[x]) + len(b.sets[y]) - shared):
                labels[labels == labels[shift + y]] = labels[x]
                found.append((a.names[x], b.names[y]))
    return found
