"""What differs between two versions of a table, and applying it to the old one.

Tables are bags: a row may have several copies, and a change in their number is
a change.  Both versions are reduced to rows and their numbers of copies by one
aggregate, so repeated rows cost nothing more.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTS = ["COPIES_BEFORE", "COPIES_AFTER"]


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row per distinct row whose number of copies differs, with both numbers and CHANGE_KIND.

    A row is INSERTED if ``before`` has none with its key, DELETED if ``after``
    has none, else CHANGED: then the old and the new row are both listed.  NULL
    keys count as one key.
    """
    columns = before.columns
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    both = before.select(*columns, one.alias(COUNTS[0]), zero.alias(COUNTS[1])).unionByName(
        after.select(*columns, zero.alias(COUNTS[0]), one.alias(COUNTS[1]))
    )
    rows = both.groupBy(*columns).agg(*[F.sum(x).alias(x) for x in COUNTS])
    changed = rows.where(F.col(COUNTS[0]) != F.col(COUNTS[1]))
    # Only a key without rows on one side needs to be known: all rows of such a key are changes.
    held = both.groupBy(F.col(key).alias("_KEY")).agg(*[F.sum(x).alias(f"_{x}") for x in COUNTS]).where(f"_{COUNTS[0]} = 0 OR _{COUNTS[1]} = 0")
    kind = F.when(F.col(f"_{COUNTS[0]}") == 0, "INSERTED").when(F.col(f"_{COUNTS[1]}") == 0, "DELETED").otherwise("CHANGED")
    return changed.join(held, F.col(key).eqNullSafe(F.col("_KEY")), "left").select(*columns, kind.alias("CHANGE_KIND"), *COUNTS)


def apply_changes(before: DataFrame, changes: DataFrame) -> DataFrame:
    """The new version of a table from the old one and its changes."""
    columns = before.columns
    listed = changes.select(*[F.col(x).alias(f"_{x}") for x in columns])
    kept = before.join(listed, reduce(and_, [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in columns]), "left_anti")
    added = changes.where(F.col(COUNTS[1]) > 0).select(*columns, F.explode(F.sequence(F.lit(1), F.col(COUNTS[1]))).alias("_COPY"))
    return kept.unionByName(added.drop("_COPY"))
