"""Writing tables as new versions.

A table is never overwritten in place: every write goes to a folder no
earlier run used (``mode("errorifexists")``), and the caller reads the result
back from there.  Reading back also cuts the lineage, so later stages plan
against the written files instead of recomputing the whole history, and a
lost executor only costs the tasks of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardflow.session import new_run_dir


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the written table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` from a new folder of the work root, for a small table that is expensive to derive.

    Its file size is known to the plans that join it, so Spark broadcasts it
    where it is under the session's threshold.
    """
    return write_version(df, new_run_dir(df.sparkSession, f"derived/{name}"))
