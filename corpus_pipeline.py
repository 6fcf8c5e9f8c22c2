"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all documents that the
one before it kept:

1. toxic documents go,
2. documents that fail the quality rules go,
3. one document of each group of near copies stays,
4. sources are mixed to their target weights, repeating documents if need be,
5. the documents' tokens are packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.llm import mixing, packing, quality, simhash, toxicity
from cardflow.llm.jobs import table
from cardflow.llm.stored import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, table(spark, data_dir, "labels")))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each written before the next one reads it."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return STAGES[-1][1](spark, docs, data_dir)
