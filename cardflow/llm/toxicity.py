"""A convolutional text classifier for toxic documents.

Words become vectors: the sum of hashed embeddings of the word and of its
beginnings, so inflected forms share what they have in common.  Filters of
several widths run over them, each keeps its highest value in the text (max
pooling), and a weighted sum of those is the text's logit.  The network is
trained in numpy on a bounded number of labelled texts.

Scores are calibrated by language: on texts kept from training, each language
gets the threshold that separates its labels best, and a score of 0.5 means
that threshold.  The language is told from function words in the text.

A filter's value is a sum of one term per word, so a worker computes a word's
terms once, and scoring a text is looking up, adding and taking maxima.

Results for unusual input: null texts and those without a word are scored as
texts in which no filter finds anything; without labels of both kinds every
score is 0; repeated rows are scored one by one; an empty table gives an
empty result; columns ``score`` and ``predicted`` are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.sampling import sample_each

# Bound of the training sample: texts per label.
TEXTS_PER_LABEL = 1500
BUCKETS = 1 << 16
BEGINNINGS = (4, 5, 6)
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
EPOCHS = 3
RATE = 0.1
CACHED_WORDS = 400_000
WORDS = re.compile(r"[^\W\d_]+")
# Frequent function words that tell the language of a text.
FUNCTION_WORDS = {
    "de": "der die das und ist nicht mit den von ein eine auf für im dem sich des als auch es an werden aus er hat dass sie nach bei",
    "en": "the of and to in is that it was for on are with as be at this have from or had by not but what all were when we there",
    "es": "el la de que y en los se del las un por con no una su para es al lo como más pero sus le ya este sí porque esta",
    "fr": "le la les des et en un une du est que dans qui pour pas au sur se plus par je avec tout faire son ce il mais nous",
    "it": "il di che è la per un in non sono una con si da come le dei nel alla più anche del della gli ha ma i lo questo",
    "pt": "o de que e do da em um para com não uma os no se na por mais as dos como mas ao ele das seu sua ou quando muito",
    "nl": "de het een en van ik te dat die in je is niet zijn op aan met als voor had er maar om hem dan zou of wat mijn",
}
LANGUAGES = sorted(FUNCTION_WORDS)
TELLING = {word: [word in FUNCTION_WORDS[x].split() for x in LANGUAGES] for x in FUNCTION_WORDS.values() for word in x.split()}


def word_buckets(word: str) -> list[int]:
    """The hashed places of a word: itself and its beginnings."""
    return [crc32(x.encode()) % BUCKETS for x in (word, *(f"{word[:n]}-{n}" for n in BEGINNINGS))]


@dataclass
class ToxicityModel:
    embeddings: np.ndarray
    filters: dict[int, np.ndarray]  # per width: place in the window, embedding, filter
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def word_terms(self, words: list[str]) -> np.ndarray:
        """What each word adds to each filter at each place of its window, then which languages it tells of."""
        vectors = self.embeddings[np.array([word_buckets(x) for x in words])].sum(axis=1)
        kernels = np.concatenate([k.transpose(1, 0, 2).reshape(SIZE, -1) for k in self.filters.values()], axis=1)
        telling = np.array([TELLING.get(x, [False] * len(LANGUAGES)) for x in words], np.float32)
        return np.concatenate([vectors @ kernels, telling], axis=1, dtype=np.float32)

    def logit(self, terms: np.ndarray) -> float:
        return float(self.pooled(terms) @ self.weights + self.bias)

    def pooled(self, terms: np.ndarray) -> np.ndarray:
        """The highest value of each filter, at least 0."""
        best, at = [], 0
        for width in self.filters:
            value = 0
            for i in range(width):
                part = terms[i : len(terms) - width + 1 + i, at : at + FILTERS] if len(terms) >= width else terms[:0, :FILTERS]
                value, at = value + part, at + FILTERS
            best.append(value.max(axis=0, initial=0))
        return np.concatenate(best)

    def language(self, terms: np.ndarray) -> str:
        told = terms[:, -len(LANGUAGES) :].sum(axis=0)
        return LANGUAGES[int(told.argmax())] if told.any() else ""

    def score(self, terms: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.logit(terms) - self.thresholds.get(self.language(terms), self.thresholds[""]), -30, 30))))


def first_embeddings(texts: list[np.ndarray], labels: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Small random vectors whose first component is how much more often toxic texts have the bucket.

    Buckets that no training text has stay zero, so words never seen are neutral.
    """
    found = np.zeros((2, BUCKETS))
    for text, label in zip(texts, labels):
        found[label, np.unique(text)] += 1
    known = found.sum(axis=0)
    odds = np.log((found[1] + 0.5) / (labels.sum() + 1)) - np.log((found[0] + 0.5) / ((1 - labels).sum() + 1))
    embeddings = random.normal(0, 0.01, (BUCKETS, SIZE)) * (known > 0)[:, None]
    embeddings[:, 0] = odds * known / (known + 5) / 4
    return embeddings


def train(texts: list[str], labels: list[int], seed: int = 1) -> ToxicityModel:
    """Fit the network by stochastic gradient descent, then its thresholds on every fourth text."""
    random = np.random.default_rng(seed)
    words = [WORDS.findall(x.lower()) for x in texts]
    places = [np.array([word_buckets(x) for x in w] or np.zeros((0, 1 + len(BEGINNINGS))), np.int64) for w in words]
    y = np.array(labels)
    fitted = [i for i in range(len(texts)) if i % 4]
    embeddings = first_embeddings([places[i] for i in fitted], y[fitted], random)
    filters = {w: random.normal(0, 0.1, (w, SIZE, FILTERS)) for w in WIDTHS}
    for kernel in filters.values():
        kernel[:, 0] += 0.5
    model = ToxicityModel(embeddings, filters, np.full(FILTERS * len(WIDTHS), 0.3), -2.0)
    for epoch in range(EPOCHS):
        rate = RATE / (1 + epoch)
        for i in random.permutation(fitted):
            _step(model, places[i], y[i], rate)
    kept = [i for i in range(len(texts)) if i % 4 == 0] or fitted
    terms = [model.word_terms(words[i]) if words[i] else np.zeros((0, _columns()), np.float32) for i in kept]
    logits = np.array([model.logit(x) for x in terms])
    told = np.array([model.language(x) for x in terms], object)
    model.thresholds[""] = best_threshold(logits, y[kept], 0.0)
    for language in set(told) - {""}:
        own = told == language
        model.thresholds[language] = best_threshold(logits[own], y[kept][own], model.thresholds[""])
    return model


def _columns() -> int:
    return sum(WIDTHS) * FILTERS + len(LANGUAGES)


def _step(model: ToxicityModel, places: np.ndarray, label: int, rate: float) -> None:
    """One text: forward, then back through the windows that gave the maxima."""
    vectors = model.embeddings[places].sum(axis=1)
    pooled, best = [], []
    for width, kernel in model.filters.items():
        windows = len(vectors) - width + 1
        if windows < 1:
            pooled.append(np.zeros(FILTERS))
            best.append(None)
            continue
        values = sum(vectors[i : i + windows] @ kernel[i] for i in range(width))
        best.append(values.argmax(axis=0))
        pooled.append(np.maximum(values.max(axis=0), 0))
    pooled = np.concatenate(pooled)
    error = 1 / (1 + np.exp(-np.clip(pooled @ model.weights + model.bias, -30, 30))) - label
    slopes = error * model.weights * (pooled > 0)
    model.weights -= rate * error * pooled
    model.bias -= rate * error
    for n, (width, kernel) in enumerate(model.filters.items()):
        if best[n] is None:
            continue
        slope = slopes[n * FILTERS : (n + 1) * FILTERS]
        for i in range(width):
            at = best[n] + i
            change = kernel[i].T * slope[:, None]
            kernel[i] -= rate * vectors[at].T * slope
            np.subtract.at(model.embeddings, places[at], rate / places.shape[1] * change[:, None, :])


def best_threshold(logits: np.ndarray, labels: np.ndarray, otherwise: float) -> float:
    """The middle of the gap between logits that leaves the fewest errors; needs five texts of each label."""
    if min(labels.sum(), (1 - labels).sum()) < 5:
        return otherwise
    order = np.argsort(logits, kind="stable")
    ordered, toxic = logits[order], labels[order]
    errors = np.cumsum(toxic)[:-1] + (1 - toxic).sum() - np.cumsum(1 - toxic)[:-1]
    least = np.flatnonzero(errors == errors.min())
    widest = least[np.argmax(ordered[least + 1] - ordered[least])]
    return float((ordered[widest] + ordered[widest + 1]) / 2)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", texts: int = TEXTS_PER_LABEL
) -> ToxicityModel | None:
    """A model from ``texts`` labelled rows of each label, chosen by a hash of their ids; None without both labels."""
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    chosen = sample_each(known, "label", texts + texts // 4)
    read = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")
    rows = read.select("text", "label").orderBy(F.xxhash64("id"), "id", "text").toPandas().groupby("label", sort=False).head(texts)
    if rows["label"].nunique() < 2:
        return None
    return train(rows["text"].fillna("").tolist(), rows["label"].tolist())


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not predicted to be toxic."""
    whole = docs.select(F.struct("*").alias("doc"), F.col(text_column).alias("text"))
    return score_toxicity(whole, model).where("predicted = 0").select("doc.*")


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5)."""
    if model is None:
        return docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        places: dict[str, int] = {}
        terms = np.zeros((0, _columns()), np.float32)
        for batch in batches:
            scores = []
            for text in batch:
                words = WORDS.findall(text.lower()) if text else []
                if len(places) > CACHED_WORDS:
                    places, terms = {}, terms[:0]
                if fresh := list({x for x in words if x not in places}):
                    if len(places) + len(fresh) > len(terms):
                        terms = np.concatenate([terms, np.zeros((len(fresh) + len(terms) + 1024, _columns()), np.float32)])
                    terms[len(places) : len(places) + len(fresh)] = known.word_terms(fresh)
                    places.update(zip(fresh, range(len(places), len(places) + len(fresh))))
                scores.append(known.score(terms[[places[x] for x in words]] if words else terms[:0]))
            yield pd.Series(scores, dtype=float)

    return docs.withColumn("score", score(text_column)).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
