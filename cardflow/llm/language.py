"""Language identification by known words, with character n-grams for the others.

Each language has log frequencies of its words.  A text's score is their sum;
a word that no language knows is scored by its character n-grams, of the
greatest length of which one is known.  The frequencies come from a bounded
number of labelled texts per language.

Results for unusual input: a text that is null or has no letter is ``und``,
with score 0; the same holds for every text if nothing is labelled; ties go to
the language that sorts first; repeated rows are scored one by one; an empty
table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.sampling import sample_each

UNKNOWN = "und"
# Bounds of the model: labelled texts per language, and the longest n-gram.
TEXTS_PER_LANGUAGE = 500
LONGEST_GRAM = 4
CACHED_WORDS = 300_000
CHARACTERS_AT_ONCE = 2_000_000
LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """The words of a text in lower case; characters such as ² and ½ stand in words, but are no letters."""
    found = LETTERS.findall(text.lower())
    if not "".join(found).isalpha():
        found = [word for x in found if (word := "".join(filter(str.isalpha, x)))]
    return found


class LanguageModel:
    """Scores words for every language; ``words`` has (language, word, count)."""

    def __init__(self, words: list[tuple[str, str, int]]):
        self.languages = sorted({language for language, _, _ in words})
        place = {language: i for i, language in enumerate(self.languages)}
        counts: list[dict[str, Counter]] = [defaultdict(Counter) for _ in range(LONGEST_GRAM + 1)]
        for language, word, count in words:
            counts[0][word][place[language]] += count
            for size in range(1, LONGEST_GRAM + 1):
                for gram in _grams(word, size):
                    counts[size][gram][place[language]] += count
        # places[0] has the rows of words in log_shares, places[n] those of n-grams; row 0 is for words without any.
        self.places: list[dict[str, int]] = []
        shares = [np.zeros((1, len(self.languages)))]
        first = 1
        for known in counts:
            self.places.append({key: first + i for i, key in enumerate(known)})
            shares.append(self._log_shares(known))
            first += len(known)
        self.log_shares = np.concatenate(shares)

    def _log_shares(self, counts: dict[str, Counter]) -> np.ndarray:
        """Log frequencies, a row for each key; what a language lacks counts as half an occurrence."""
        languages = range(len(self.languages))
        found = np.array([[x[i] for i in languages] for x in counts.values()], dtype=float)
        found = found.reshape(len(counts), len(self.languages))
        return np.log(np.where(found == 0, 0.5, found) / (found.sum(axis=0) + 1))

    def rows_of(self, word: str) -> list[int]:
        """Rows of ``log_shares`` whose mean scores the word: its own, or else those of its longest known n-grams."""
        if (own := self.places[0].get(word)) is not None:
            return [own]
        for size in range(LONGEST_GRAM, 0, -1):
            places = self.places[size]
            if known := [places[x] for x in _grams(word, size) if x in places]:
                return known
        return [0]


def _grams(word: str, size: int) -> list[str]:
    marked = f" {word} " if size > 1 else word
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def fit_languages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", texts: int = TEXTS_PER_LANGUAGE
) -> LanguageModel:
    """A model of the languages in ``docs``, from about ``texts`` labelled rows of each, chosen by a hash of their ids."""
    labelled = docs.where(F.col(lang_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"))
    chosen = sample_each(labelled, "lang", texts).select("id").distinct()
    texts_read = docs.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
    words = (
        texts_read.join(F.broadcast(chosen), "id", "left_semi")
        .where("lang is not null")
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count("*").alias("count"))
    )
    return LanguageModel([tuple(x) for x in words.orderBy("lang", "word").collect()])


class TextScorer:
    """Sums word scores over texts; the rows of words seen before are looked up."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.rows: dict[str, list[int]] = {}

    def word_scores(self, words: Iterable[str]) -> np.ndarray:
        """Log frequency of each word in each language."""
        if len(self.rows) > CACHED_WORDS:
            self.rows = {}
        seen, rows = self.rows, []
        for word in words:
            if (found := seen.get(word)) is None:
                found = seen[word] = self.model.rows_of(word)
            rows.append(found)
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        scores = self.model.log_shares[np.fromiter(chain.from_iterable(rows), np.int64, sizes.sum())]
        return np.add.reduceat(scores, np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]

    def identify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text; the words of all texts are scored together."""
        found = [(UNKNOWN, 0.0)] * len(texts)
        words, lettered, starts = [], [], []
        for i, text in enumerate(texts):
            start = len(words)
            words += words_of(text) if text else []
            if len(words) > start:
                lettered.append(i)
                starts.append(start)
        if not words or not self.model.languages:
            return found
        codes, distinct = pd.factorize(np.array(words, dtype=object))
        totals = np.add.reduceat(self.word_scores(distinct)[codes], starts, axis=0)
        best = totals.argmax(axis=1)
        shares = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        for i, language, share in zip(lettered, best, shares):
            found[i] = (self.model.languages[language], float(share))
        return found


def _by_length(texts: pd.Series) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``CHARACTERS_AT_ONCE`` characters or one longer text."""
    group, length = [], 0
    for text in texts:
        size = len(text) if text else 0
        if group and length + size > CHARACTERS_AT_ONCE:
            yield group
            group, length = [], 0
        group.append(text)
        length += size
    if group:
        yield group


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's share of the probability."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = TextScorer(shared.value)
        for texts in batches:
            rows = [row for group in _by_length(texts) for row in scorer.identify(group)]
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    found = docs.withColumn("_found", identify(F.col(text_column)))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
