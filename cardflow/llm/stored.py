"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardflow.plans.storage import write_version
from cardflow.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder below the session's checkpoint folder and read it back.

    What follows plans against the files: it neither repeats the work before
    it nor loses it with an executor.
    """
    return write_version(df, new_run_dir(df.sparkSession, job))
