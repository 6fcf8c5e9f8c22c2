"""Ranked lexical search: the best documents for every item of a query table.

Only terms of the items matter, so each document is restricted to those, with
its length and how often it has each.  Documents then go through tasks block by
block.  The documents of a block form a tree: their terms, from the most
frequent one down, are paths, and documents whose paths begin alike share them,
so they lie together.  Branches are divided until few documents are left.  Every
node knows the highest count of each term and the lowest length measure below
it, which bound the score of any document there.  An item's search goes down the
branches from the highest bound, scores what it reaches and leaves out branches
that cannot beat the results so far, those of earlier blocks included.

Scores are whole numbers, so results are exact and ties are real; they go to
the smaller id.

A task holds one block of documents and the best results of each item, and
returns the latter only.  Items are taken in groups of bounded size, each with
one pass over the restricted documents.

Results for unusual input: null texts have no terms and are never found; an item
without terms, or with terms that no document has, has no results; repeated rows
and ids are documents of their own; empty tables give an empty result; other
columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.stored import stored

LENGTH_WEIGHT = 50
BLOCK_DOCUMENTS = 16_384
GROUP_ITEMS = 1_024
LEAF_DOCUMENTS = 64
# Bytes of terms: ASCII letters (capitals become small) and digits, and all of other characters.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return (text or b"").translate(_TERM_BYTES).split()


def search(
    docs: DataFrame, items: DataFrame, k: int = 50, id_column: str = "doc_id", item_column: str = "item_id", text_column: str = "text",
    group_items: int = GROUP_ITEMS, block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """For every item the ``k`` documents with the highest scores above 0: item id, rank (from 1), document id, score.

    A document's score sums, over the item's terms, a weight for rare terms
    times a measure that grows with the term's count and falls with the
    document's length.
    """
    asked = items.where(F.col(item_column).isNotNull()).select(F.col(item_column).alias("item"), F.col(text_column).cast("binary").alias("text"))
    groups = -(-asked.count() // group_items) or 1
    asked = asked.withColumn("part", F.pmod(F.xxhash64("item"), F.lit(groups)))
    found = None
    for part in range(groups):
        some = _search_group(docs, asked.where(F.col("part") == part).collect(), k, id_column, text_column, block_documents)
        found = some if found is None else found.unionByName(some)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")


def _search_group(docs: DataFrame, items: list, k: int, id_column: str, text_column: str, block_documents: int) -> DataFrame:
    """Results of every task for some items; their terms and weights go to all tasks."""
    asked = [(row.item, sorted(set(terms(row.text)))) for row in items]
    number = {term: i for i, term in enumerate(sorted({t for _, of_item in asked for t in of_item}))}

    def restrict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = terms(text)
                known = [(number[t], n) for t, n in Counter(found).items() if t in number]
                rows.append((len(found), [t for t, _ in known], [n for _, n in known]))
            yield pd.DataFrame(rows, columns=["n", "terms", "counts"]).assign(id=batch["id"].to_numpy())

    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    vectors = stored(texts.mapInPandas(restrict, "id long, n long, terms array<int>, counts array<int>"), "lexical")
    total, length = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(number), np.int64)
    for term, documents in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # terms of the items only
        frequency[term] = documents
    weight = np.floor(1000 * np.log((2 * total + 2) / (2 * frequency + 1))).astype(np.int64)
    rank = np.empty(len(number), np.int64)
    rank[np.argsort(-frequency, kind="stable")] = np.arange(len(number))
    # From here on a term is its place in order of frequency.
    by_rank = np.empty_like(weight)
    by_rank[rank] = weight
    asked = [(item, np.sort(rank[[number[t] for t in of_item]])) for item, of_item in asked if of_item]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        waiting, rows = [], 0
        def search_waiting() -> None:
            block = DocumentTree(pd.concat(waiting, ignore_index=True), rank, total, length)
            for i, (_, of_item) in enumerate(asked):
                best[i] = block.search(of_item, by_rank[of_item], k, *best[i])
        for batch in batches:
            for start in range(0, len(batch), block_documents):
                waiting.append(batch[start : start + block_documents])
                rows += len(waiting[-1])
                if rows >= block_documents:
                    search_waiting()
                    waiting, rows = [], 0
        if waiting:
            search_waiting()
        for (item, _), (ids, scores) in zip(asked, best):
            if len(ids):
                yield pd.DataFrame({"item": item, "id": ids, "score": scores})

    return vectors.where(F.size("terms") > 0).select("id", "n", "terms", "counts").mapInPandas(find, "item long, id long, score long")


class DocumentTree:
    """A block of documents as a tree over their terms in order of frequency.

    Documents are sorted by their paths, so a node is a range of them, and
    ``most`` has the highest count of every term in it.
    """

    def __init__(self, docs: pd.DataFrame, rank: np.ndarray, total: int, length: int) -> None:
        sizes = docs["terms"].map(len).to_numpy()
        found = rank[np.concatenate(docs["terms"].to_numpy())]
        counts = np.concatenate(docs["counts"].to_numpy()).astype(np.int64)
        owner = np.repeat(np.arange(len(docs)), sizes)
        order = np.lexsort((found, owner))
        ends = np.cumsum(sizes)
        paths = [tuple(found[order[end - size : end]].tolist()) for end, size in zip(ends, sizes)]
        place = np.array(sorted(range(len(docs)), key=paths.__getitem__))
        self.ids = docs["id"].to_numpy()[place]
        self.measure = (100 - LENGTH_WEIGHT + (LENGTH_WEIGHT * docs["n"].to_numpy() * total) // length)[place]
        row = np.empty(len(docs), np.int64)
        row[place] = np.arange(len(docs))
        order = np.argsort(row[owner], kind="stable")
        self.row, self.term, self.count = row[owner][order], found[order], counts[order]
        self.starts = np.searchsorted(self.row, np.arange(len(docs) + 1))
        self._grow([paths[i] for i in place])
        self.least = np.array([self.measure[a:b].min() for a, b in self.ranges])
        self.most = np.zeros((len(self.ranges), len(rank)), np.int32)
        for node in range(len(self.ranges) - 1, -1, -1):  # children come after their parent
            if self.children[node]:
                self.most[node] = self.most[self.children[node]].max(axis=0)
            else:
                here = slice(*self.starts[list(self.ranges[node])])
                np.maximum.at(self.most[node], self.term[here], self.count[here])

    def _grow(self, paths: list[tuple[int, ...]]) -> None:
        """Divide branches where paths part, until few documents are left; small neighbours stay together."""
        self.ranges: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        branches = [(0, len(paths), 0, None)]
        while branches:
            start, end, depth, parent = branches.pop()
            if parent is not None:
                self.children[parent].append(len(self.ranges))
            node = len(self.ranges)
            self.ranges.append((start, end))
            self.children.append([])
            if end - start <= LEAF_DOCUMENTS or paths[start] == paths[end - 1]:
                continue
            at = lambda i: paths[i][depth : depth + 1]
            while at(start) == at(end - 1):
                depth += 1
            first, a = start, start
            for b in range(start + 1, end + 1):
                if b == end or at(b) != at(b - 1):
                    if b - first > LEAF_DOCUMENTS and a > first:
                        branches.append((first, a, depth, node))
                        first = a
                    a = b
            branches.append((first, end, depth, node))

    def search(self, item: np.ndarray, weights: np.ndarray, k: int, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of this block's documents and the given results."""
        bounds = score(self.most[:, item].astype(np.int64), self.least, weights)
        column = np.full(self.most.shape[1], -1)
        column[item] = np.arange(len(item))
        branches = [0]
        while branches:
            node = branches.pop()
            if bounds[node] == 0 or (len(ids) == k and bounds[node] < scores[-1]):
                continue
            if self.children[node]:
                branches += sorted(self.children[node], key=bounds.__getitem__)  # the highest bound comes next
                continue
            start, end = self.ranges[node]
            here = slice(self.starts[start], self.starts[end])
            at = column[self.term[here]]
            asked = at >= 0
            counts = np.zeros((end - start, len(item)), np.int64)
            counts[self.row[here][asked] - start, at[asked]] = self.count[here][asked]
            new = score(counts, self.measure[start:end], weights)
            some = (new > 0) & (new >= (scores[-1] if len(ids) == k else 0))
            if some.any():
                ids, scores = np.concatenate([ids, self.ids[start:end][some]]), np.concatenate([scores, new[some]])
                first = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[first], scores[first]
        return ids, scores


def score(counts: np.ndarray, measure: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores from rows of term counts and the rows' length measures, in whole numbers."""
    return ((1_000_000_000 * counts) // (1000 * counts + 20 * measure[:, None])) @ weights
