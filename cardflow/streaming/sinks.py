"""Streaming sources and sinks.

* ``table_stream``: the Parquet files of a table as they arrive.
* Append-only results go to Spark's file sink, which records committed files
  in its metadata log: a batch reader of the sink folder sees each row once,
  even after a restart from the checkpoint.
* Counts that add up are kept as *parts*: each micro-batch writes its own
  sums into a folder named by its batch id, replaced if the batch is replayed,
  and reading adds them up.  Nothing is kept in memory between batches.
* Other running aggregates use ``update`` mode and an *update log*: each
  micro-batch appends the new values of the changed keys tagged with the
  batch id.  The current table is the latest value per key; a batch replayed
  after a stop writes the same values again, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter


# Files taken into one micro-batch when a backlog is waiting: bounds the
# size of a batch (and of its state update) however far behind the job is.
MAX_FILES_PER_TRIGGER = 1000


def table_stream(
    spark: SparkSession, data_dir: str, table: str, schema: T.StructType, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """The rows of a table as a stream, whether it is one file or a folder of part files.

    The pattern in the path matches the table alone.  It lets Spark take a
    single file, which it refuses to stream by its plain path.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet(f"{data_dir}/{table}.parque[t]")
    )


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def append_files(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append a stream to Parquet files, exactly once across restarts."""
    run_until_caught_up(stream.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint)


def update_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's changed keys with its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("BATCH_ID", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def write_update_log(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Run a streaming aggregate in update mode into an update log."""
    writer = stream.writeStream.outputMode("update").foreachBatch(update_log_writer(path))
    run_until_caught_up(writer, checkpoint)


def read_update_log(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame | None:
    """The latest value of every key in an update log (NULL keys are keys too)."""
    try:
        log = spark.read.parquet(path)
    except AnalysisException:
        return None
    latest = log.groupBy(*keys).agg(F.max(F.struct("BATCH_ID", *values)).alias("_L"))
    return latest.select(*keys, *[F.col(f"_L.{v}").alias(v) for v in values])


def write_parts(stream: DataFrame, path: str, checkpoint: str, summarise: Callable[[DataFrame], DataFrame]) -> None:
    """Write ``summarise(batch)`` of every micro-batch into the batch's own folder below ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(f"{path}/BATCH_ID={batch_id}")

    run_until_caught_up(stream.writeStream.foreachBatch(write), checkpoint)


def write_closing(
    stream: DataFrame, folder: str, checkpoint: str, keys: list[str],
    with_over: Callable[[DataFrame, DataFrame], DataFrame], finish: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Carry rows from batch to batch until they are complete; return what is finished and what is still open.

    ``with_over(rows, received)`` gets the distinct rows of the batch and those
    carried so far, dealt out by ``keys``, and the batch's latest RECEIVED_AT as a
    table of one row.  It adds a column OVER, true for rows that no later row can
    change.  ``finish`` turns these into results, which are kept; the others are
    carried on.  They go to one of two folders in turn, so a batch replayed after
    a stop starts from the same rows, and old ones take up no space.
    """
    spark = stream.sparkSession
    carried = lambda batch_id: f"{folder}/open_{batch_id % 2}"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.drop("RECEIVED_AT")
        if batch_id:
            rows = rows.unionByName(spark.read.parquet(carried(batch_id - 1)))
        received = batch.agg(F.max("RECEIVED_AT").alias("RECEIVED_AT"))
        # Kept until both folders are written, so that nothing is read, dealt out or worked out twice.
        rows = rows.repartition(*keys).distinct().persist()
        told = with_over(rows, received).persist()
        finish(told.where("OVER")).write.mode("overwrite").parquet(f"{folder}/done/BATCH_ID={batch_id}")
        told.where("NOT OVER").select(*rows.columns).write.mode("overwrite").parquet(carried(batch_id))
        told.unpersist()
        rows.unpersist()
        spark.range(1).write.mode("overwrite").parquet(f"{folder}/batches/BATCH_ID={batch_id}")

    run_until_caught_up(stream.writeStream.foreachBatch(write), checkpoint)
    last = spark.read.parquet(f"{folder}/batches").agg(F.max("BATCH_ID")).first()[0]
    return spark.read.parquet(f"{folder}/done").drop("BATCH_ID"), spark.read.parquet(carried(last))
