"""Quality rules with thresholds that adapt to each language and source.

Every document is measured: words, their characters, symbols, repeated lines
and repeated word windows.  Fixed rules reject what is too short or mostly
repeats.  The other measures are taken as shares, and each language and
source has its own upper limits:

* a quantile sketch per language and source gives the group's median and upper
  quartile, the latter read lower the fewer documents there are, so that a few
  odd ones do not widen the limit;
* the limit lies several quartile distances above the median; a distance counts
  as no less than clean texts vary by chance, so a uniform group loses nothing;
* the sketches merged per language give a limit in the same way.  Where it is
  higher it raises the group's own one, by less the more documents the group
  has, so a source is judged alike at every size.

The limits, one row per language and source, are joined to the measured
documents, which are then filtered.

Results for unusual input: a null or empty text has no words and is rejected;
null languages and sources form groups of their own; repeated rows are judged
one by one; an empty table gives an empty result; extra columns may have any
name in :func:`keep_good_documents`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.stored import stored
from cardflow.llm.words import bound, words

MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5
# With so many measured documents, a source's limit rises half way to a higher one of its language.
HALF_WAY = 200
SPREADS = 8
# Per share, the least distance that counts as a spread.  One repeated line is a large share of a short text.
LEAST_SPREADS = {"symbol_share": 0.005, "dup_line_share": 0.05, "word_length": 1.0}
SYMBOLS = "[#*$%&|<>]"


def repeated_words(text_words: Column) -> Column:
    """How many words lie in a three-word window that occurs more than once in the text."""
    size = F.size(text_words)
    hashes = F.transform(
        F.sequence(F.lit(0), size - 3),
        lambda i: F.xxhash64(F.get(text_words, i), F.get(text_words, i + 1), F.get(text_words, i + 2)),
    )

    def repeats(windows: Column) -> Column:
        """Places of the windows that equal another, found side by side once sorted."""
        ordered = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))
        alike = lambda s: F.filter(
            s, lambda x, i: x["hash"].eqNullSafe(F.get(s, i - 1)["hash"]) | x["hash"].eqNullSafe(F.get(s, i + 1)["hash"])
        )
        return bound(ordered, lambda s: F.sort_array(F.transform(alike(s), lambda x: x["place"])))

    def covered(places: Column) -> Column:
        """Each window adds the words up to the next one, three at most."""
        steps = F.transform(places, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    counted = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(bound(repeats(h), covered))
    return F.when(size >= 3, bound(hashes, counted)).otherwise(0).cast("long")


def measures(text: Column) -> Column:
    """A struct of n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_lines of a text."""

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        )

    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\f\r"))) > 0)
    of_lines = lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"))
    line_counts = bound(lines, of_lines)
    symbols = F.size(F.split(text, SYMBOLS)) - 1
    counts = bound(words(text), of_words)
    return F.struct(
        counts["n_words"].alias("n_words"),
        counts["word_chars"].alias("word_chars"),
        F.when(text.isNull(), 0).otherwise(symbols).cast("long").alias("n_symbols"),
        F.when(text.isNull(), 0).otherwise(line_counts["repeated"]).cast("long").alias("n_dup_lines"),
        counts["n_repeat_words"].alias("n_repeat_words"),
        F.when(text.isNull(), 0).otherwise(line_counts["all"]).cast("long").alias("n_lines"),
    )


def judge_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", source_column: str = "source"
) -> DataFrame:
    """Every document's id with its measures, ``base_failed`` and ``kept``."""
    measured = docs.select(
        F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), F.col(source_column).alias("source"), measures(F.col(text_column)).alias("m")
    )
    return _judged(stored(measured, "quality")).select(F.col("id").alias(id_column), "m.*", "base_failed", "kept")


def keep_good_documents(
    docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source"
) -> DataFrame:
    """The rows of ``docs`` that pass the fixed rules and their group's limits."""
    measured = docs.select(
        F.struct("*").alias("doc"), F.col(lang_column).alias("lang"), F.col(source_column).alias("source"), measures(F.col(text_column)).alias("m")
    )
    return _judged(stored(measured, "quality")).where("kept").select("doc.*")


def _judged(measured: DataFrame) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to rows of lang, source and measures ``m``."""
    per = lambda count, of: F.col(f"m.{count}") / of
    shares = {
        "symbol_share": per("n_symbols", F.col("m.word_chars")),
        "dup_line_share": per("n_dup_lines", F.col("m.n_lines")),
        "word_length": per("word_chars", F.col("m.n_words")),
    }
    failed = (F.col("m.n_words") < MIN_WORDS) | (F.col("m.n_repeat_words") > MAX_REPEAT_SHARE * F.col("m.n_words"))
    judged = measured.withColumn("base_failed", failed)
    passed = judged.where(~failed).withColumns(shares)
    sketches = passed.groupBy("lang", "source").agg(F.count("*").alias("docs"), *[F.kll_sketch_agg_double(x).alias(x) for x in LEAST_SPREADS])
    merged = sketches.groupBy("lang").agg(F.sum("docs").alias("all_docs"), *[F.kll_merge_agg_double(x).alias(f"all_{x}") for x in LEAST_SPREADS])

    def own_limit(sketch: str, docs: str, least: float) -> Column:
        # From the median to the upper quartile in steps of a hundredth; the quartile is read its standard error lower.
        quantiles = F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit(x / 100) for x in range(50, 76)]))
        step = F.floor(25 - 100 * F.sqrt(0.75 * 0.25 / F.col(docs))).cast("int")
        median, upper = quantiles[0], F.get(quantiles, F.greatest(F.lit(0), step))
        return median + SPREADS * F.greatest(upper - median, F.lit(least))

    def limit(share: str) -> Column:
        least = LEAST_SPREADS[share]
        own, whole = own_limit(share, "docs", least), own_limit(f"all_{share}", "all_docs", least)
        return own + F.greatest(F.lit(0.0), whole - own) * HALF_WAY / (HALF_WAY + F.col("docs"))

    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    limits = (
        sketches.withColumnRenamed("lang", "l")
        .join(merged.withColumnRenamed("lang", "of_lang"), same("l", "of_lang"))
        .select("l", F.col("source").alias("s"), F.struct(*[limit(x).alias(x) for x in LEAST_SPREADS]).alias("limit"))
    )
    within = [shares[x] <= F.col(f"limit.{x}") for x in LEAST_SPREADS]
    kept = ~F.col("base_failed") & within[0] & within[1] & within[2]
    return (
        judged.join(limits, same("lang", "l") & same("source", "s"), "left")
        .withColumn("kept", F.coalesce(kept, F.lit(False)))
        .drop("l", "s", "limit")
    )
