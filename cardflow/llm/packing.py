"""Packing documents into token sequences of a fixed length.

Documents keep their order: their tokens form one stream, which is cut into
windows.  Dynamic programming chooses the cuts so that padding plus the
penalties for cut documents are least.  Cuts may lie at the end of a document
(free) or of a sentence (a small penalty), and at regular steps elsewhere (a
larger one).  The best cost up to a cut is its penalty plus the least cost
among the cuts that a window can start from, and a monotone queue keeps that
minimum at hand.

Each partition of the input is a stream of its own, read and cut in batches,
so nothing is shuffled and memory does not grow with the partition.  Its last
tokens go to windows whose lengths are powers of two, which need no padding.

Results for unusual input: null and empty texts are documents of one end
token; repeated rows are packed one by one; an empty table gives an empty
result; the name of a special token in a text becomes that token; columns
other than the id and the text are not read.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Names the tokens that are not merged from bytes.
TOKENIZER_FILE = "byte_bpe_50k.json"
# How texts are split before bytes are merged, as published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Penalties of a cut, in tokens of padding, and the steps at which cuts inside sentences are offered.
SENTENCE_CUT = 8
WORD_CUT = 24
WORD_STEP = 64
# Tokens cut at a time, and characters tokenized at a time.
STREAM_TOKENS = 1 << 19
TEXT_PART = 1 << 20
BETWEEN_WORDS = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")


class Vocabulary:
    """Token ids of texts, and which ids end a sentence."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, RANKS_FILE), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as file:
            special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.ends = np.zeros(self.encoding.max_token_value + 1, bool)
        self.ends[[rank for token, rank in ranks.items() if re.search(rb"[.!?\n]$", token)]] = True

    def ids(self, text: str) -> np.ndarray:
        """The text's token ids and the end token."""
        parts = [self.encoding.encode_to_numpy(x, allowed_special="all") for x in text_parts(text)]
        return np.concatenate([*parts, [END_TOKEN]]).astype("<u4")


@cache
def vocabulary(folder: str) -> Vocabulary:
    return Vocabulary(folder)


def text_parts(text: str) -> Iterator[str]:
    """Parts of a long text, cut before a space between letters, which no token spans."""
    start = 0
    while len(text) - start > TEXT_PART and (cut := BETWEEN_WORDS.search(text, start + TEXT_PART)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def window_cuts(places: list[int], penalties: list[int], limit: int) -> list[int]:
    """The cuts that end each window, of those in ``places``; the last place is always one.

    Places ascend from above 0 in steps of at most ``limit``.
    """
    # In the queue: place, index and (least cost up to there + place), both ascending.
    queue = deque([(0, -1, 0)])
    origin = []
    for i, (place, penalty) in enumerate(zip(places, penalties)):
        while queue[0][0] < place - limit:
            queue.popleft()
        origin.append(queue[0][1])
        value = queue[0][2] + penalty + limit
        while queue and queue[-1][2] >= value:
            queue.pop()
        queue.append((place, i, value))
    cuts, i = [], len(places) - 1
    while i >= 0:
        cuts.append(places[i])
        i = origin[i]
    return cuts[::-1]


class Stream:
    """Documents that wait to be cut into windows."""

    def __init__(self, ends: np.ndarray, limit: int):
        self.ends, self.limit = ends, limit
        self.docs: deque[tuple[object, np.ndarray]] = deque()
        self.begun = 0  # tokens of the first document that are in earlier windows
        self.size = 0

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        self.docs.append((doc_id, ids))
        self.size += len(ids)

    def windows(self, last: bool) -> Iterator[list[tuple]]:
        """Pieces (id, start, ids, tokens of the document, offset) of each window; the last one waits for more."""
        if not self.docs:
            return
        tokens = np.concatenate([ids for _, ids in self.docs])[self.begun :]
        penalty = np.full(len(tokens) + 1, -1)
        penalty[WORD_STEP::WORD_STEP] = WORD_CUT
        penalty[np.flatnonzero(self.ends[tokens]) + 1] = SENTENCE_CUT
        penalty[np.cumsum([len(ids) for _, ids in self.docs]) - self.begun] = 0
        places = np.flatnonzero(penalty >= 0)
        cuts = window_cuts(places.tolist(), penalty[places].tolist(), self.limit)
        at = cuts[-2] if len(cuts) > 1 else 0
        if last:
            rest = cuts.pop() - at
            while rest:
                at += 1 << rest.bit_length() - 1
                cuts.append(at)
                rest -= 1 << rest.bit_length() - 1
        else:
            cuts.pop()
        before = 0
        for cut in cuts:
            yield self._take(cut - before)
            before = cut

    def _take(self, length: int) -> list[tuple]:
        pieces, offset = [], 0
        while offset < length:
            doc_id, ids = self.docs[0]
            part = ids[self.begun : self.begun + length - offset]
            pieces.append((doc_id, self.begun, part, len(ids), offset))
            offset += len(part)
            self.begun += len(part)
            if self.begun == len(ids):
                self.docs.popleft()
                self.begun = 0
        self.size -= length
        return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """The pieces of all documents; every token is in one piece, and a piece in one sequence.

    Per piece: the document's id, ``start`` and ``length`` in its tokens,
    ``ids_crc32`` (of little-endian 32-bit ids), ``doc_tokens`` (with the end
    token), ``sequence_id`` and ``offset`` in the sequence; with ``with_ids``
    also the token ``ids``.  ``tokenizer_dir`` defaults to TOKENIZER_DIR.
    """
    if sequence_tokens < 64:
        raise ValueError("a sequence needs 64 tokens at least, the distance of cuts inside a sentence")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    numbers = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = ", ".join([f"id {docs.schema[id_column].dataType.simpleString()}", *(f"{x} long" for x in numbers)])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = vocabulary(folder)
        stream = Stream(known.ends, sequence_tokens)
        sequence = TaskContext.get().partitionId() << 33

        def table(last: bool) -> pd.DataFrame:
            nonlocal sequence
            rows = []
            for window in stream.windows(last):
                for doc_id, start, ids, total, offset in window:
                    row = (doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, sequence, offset)
                    rows.append((*row, ids.tolist()) if with_ids else row)
                sequence += 1
            return pd.DataFrame(rows, columns=["id", *numbers, *["ids"] * with_ids])

        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"]):
                stream.add(doc_id, known.ids(text or ""))
                if stream.size >= STREAM_TOKENS:
                    yield table(False)
        yield table(True)

    packed = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInPandas(
        pack, schema + ", ids array<int>" * with_ids
    )
    return packed.withColumnRenamed("id", id_column)
