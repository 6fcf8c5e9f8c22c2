"""Mixing sources to target weights with Sainte-Lague apportionment.

1. Every source gets a target number of words: its weight's share of all
   words, but no more than a given multiple of its own; what is cut off goes
   to the others by weight until nobody is above.
2. The mix consists of blocks of equal size.  Sainte-Lague apportionment
   gives each source an integer number of blocks (those with the highest
   quotients target / (k - 1/2)), and each of the source's shards again an
   integer part of them.  Shards hold about a thousand documents, so neither
   a large source nor a large corpus makes a large task.
3. Within a shard the documents form one stream in a seeded order.  If the
   quota exceeds the stream, all of it is taken as often as it fits; the rest
   are evenly spaced blocks of the stream from a seeded start.

A document's part follows from its place in the stream, so blocks are never
built as rows, and reruns with the same seed agree.

Results for unusual input: a null source is a source of its own and comes
last; null and empty texts have size 0 and give nothing; rows with equal ids
count one by one; an empty table gives an empty result; extra columns may
have any name in :func:`mix_documents`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.stored import stored
from cardflow.llm.words import count_words

BLOCK_WORDS = 64
SHARD_DOCS = 1000
MAX_REPEATS = 3
WEIGHTS = (5.0, 2.0, 1.0)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 7,
) -> DataFrame:
    """Every document's id with ``size``, ``source_size``, ``target`` (its source's) and ``taken``, in words.

    ``weights`` are given to the sources in their order and start anew when
    they end.  ``taken`` counts repeats and is at most ``max_repeats`` times
    the size.
    """
    sized = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), count_words(F.col(text_column)).alias("size")
    )
    mixed = _mix(stored(sized, "mixing"), weights, max_repeats, block_words, seed)
    return mixed.select(F.col("id").alias(id_column), "size", "source_size", "target", "taken")


def mix_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 7,
) -> DataFrame:
    """The mix as whole documents, each as often as its taken words fill it.

    The part that is left over gives one more copy with the same probability,
    decided by a seeded hash, so sources stay near their targets.
    """
    rows = stored(
        docs.select(
            F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("id"), count_words(F.col(text_column)).alias("size")
        ),
        "mixing",
    )
    mixed = _mix(rows.select("id", F.col(f"doc.{source_column}").alias("source"), "size"), weights, max_repeats, block_words, seed)
    chance = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    copies = mixed.where("taken > 0").select("id", F.floor(F.col("taken") / F.col("size") + chance).cast("int").alias("copies"))
    return (
        rows.join(copies.where("copies > 0"), "id")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc.*")
    )


def _mix(sized: DataFrame, weights: tuple[float, ...], max_repeats: int, block_words: int, seed: int) -> DataFrame:
    """``sized`` (id, source, size) with source_size, target and taken."""
    sources = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")), weights, max_repeats
    )
    part = F.pmod(F.xxhash64("id", F.lit(seed)), F.ceil(F.col("docs") / SHARD_DOCS))
    known = sources.withColumnRenamed("source", "name")
    cut = sized.join(known, F.col("source").eqNullSafe(F.col("name"))).withColumn("part", part).drop("name", "docs")

    seats = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    quotas = apportion(sources.select("rank", "target"), [], "rank", "target", seats).select("rank", "seats")
    shards = cut.groupBy("rank", "part").agg(F.sum("size").alias("words")).join(quotas, "rank")
    shards = apportion(shards, ["rank"], "part", "words", F.col("seats"))

    # Of each shard: how often all of it is taken, and how many of its blocks once more.
    wanted = F.least(F.col("seats") * block_words, F.col("words") * max_repeats)
    blocks = F.ceil(F.col("words") / block_words)
    shards = (
        shards.where("words > 0")
        .withColumn("whole", F.floor(wanted / F.col("words")))
        .withColumn("some", F.least(F.round((wanted - F.col("whole") * F.col("words")) / block_words), blocks))
        .select("rank", "part", "whole", "some", blocks.alias("blocks"))
    )

    stream = Window.partitionBy("rank", "part").orderBy(F.xxhash64("id", F.lit(seed + 1)), "id", "size")
    placed = cut.withColumn("end", F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, 0)))
    start = F.pmod(F.xxhash64("rank", "part", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)

    def chosen(block: Column) -> Column:
        """How many of the stream's blocks before this one are chosen."""
        return F.floor(block * F.col("some") / F.col("blocks") + start)

    def chosen_words(place: Column) -> Column:
        block = F.floor(place / block_words)
        return chosen(block) * block_words + (chosen(block + 1) - chosen(block)) * (place - block * block_words)

    taken = F.col("whole") * F.col("size") + chosen_words(F.col("end")) - chosen_words(F.col("end") - F.col("size"))
    return placed.join(shards, ["rank", "part"], "left").select(
        "id", "source", "size", "source_size", "target", F.when(F.col("size") > 0, taken).otherwise(0).cast("long").alias("taken")
    )


def source_targets(sources: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """``sources`` (source, source_size) with ``rank`` and ``target``.

    All words are shared by weight up to a level at which the sources that
    reach their limit are full.  Sorted by the level that fills them, the
    first source that its share doesn't fill tells the level.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy("full_at", "rank")
    limit = F.col("source_size") * float(max_repeats)
    full = F.coalesce(F.sum("limit").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) + F.col("weight") - F.sum("weight").over(by_need.rowsBetween(Window.unboundedPreceding, 0))
    return (
        sources.withColumn("rank", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("rank") % len(weights)))
        .withColumn("limit", limit)
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("share", (F.sum("source_size").over(everything) - full) / open_weight)
        .withColumn("level", F.min_by(F.when(F.col("share") <= F.col("full_at"), F.col("share")), F.when(F.col("share") <= F.col("full_at"), F.struct("full_at", "rank"))).over(everything))
        .withColumn("target", F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
        .drop("weight", "limit", "full_at", "share", "level")
    )


def apportion(parties: DataFrame, within: list[str], party: str, votes: str, seats: Column) -> DataFrame:
    """``parties`` with the number of ``seats`` that Sainte-Lague gives each of a group's parties.

    A party's k-th seat has the quotient votes / (k - 1/2), and the highest
    quotients win; equal ones go to the smaller ``party``.  Seats that are
    won whatever the others do are counted at once, so no more than about two
    rows per party compete for the rest.
    """
    group = Window.partitionBy(*within)
    half = F.count("*").over(group) / 2
    share = F.when(F.col("_votes") > 0, F.col(votes) / F.col("_votes")).otherwise(0.0)
    bounded = (
        parties.withColumns({"_seats": seats, "_votes": F.sum(votes).over(group), "_half": half})
        .withColumn("_sure", F.floor(share * F.greatest(F.col("_seats") - F.col("_half"), F.lit(0.0)) + 0.5))
        .withColumn("_sure", F.when(F.col("_seats") > F.col("_half"), F.col("_sure")).otherwise(0))
        .withColumn("_most", F.floor(share * (F.col("_seats") + F.col("_half")) + 0.5) + 1)
        .withColumn("_open", F.col("_seats") - F.sum("_sure").over(group))
    )
    quotient = F.col(votes) / (F.col("_seat") - 0.5)
    rivals = (
        bounded.where(F.col(votes) > 0)
        .select(*within, party, votes, "_open", F.explode(F.sequence(F.col("_sure") + 1, F.col("_most"))).alias("_seat"))
        .withColumn("_place", F.row_number().over(group.orderBy(quotient.desc(), party, "_seat")))
        .where("_place <= _open")
    )
    won = rivals.groupBy(*within, party).agg(F.count("*").alias("_won"))
    return (
        bounded.drop("seats")
        .join(won, [*within, party], "left")
        .withColumn("seats", F.col("_sure") + F.coalesce("_won", F.lit(0)))
        .drop("_seats", "_votes", "_half", "_sure", "_most", "_open", "_won")
    )
