"""File stream sources and exactly-once micro-batch processing.

Each job accepts ``every``, a trigger interval such as '1 minute'. If omitted, the job processes all
available data and stops, which suits scheduled runs. Either way, it returns the running query.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rowloom.sources.lines import locate_lines
from rowloom.sources.scratch import scratch_scope
from rowloom.sources.versioned import VersionedTable

# Table properties that mark a batch as committed.
BatchMarker = Mapping[str, int]

# Readers must finish within this many batches, after which their snapshot may be vacuumed.
KEPT_VERSIONS = 20
# Each batch adds a few files, so compact small files at this interval.
BATCHES_PER_COMPACTION = 50


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files in ``folder`` and its subfolders."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files in ``folder`` and its subfolders."""
    return locate_lines(_create_stream_reader(spark, files_per_batch).text(folder))


def create_checkpointed_writer(
    stream: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Create a stream writer that resumes from the ``checkpoint`` location."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def for_each_batch(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, batch_id)`` for each micro-batch.

    The last batch may be replayed after a restart.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            process_batch(batch_df, batch_id)

    return (
        create_checkpointed_writer(stream, checkpoint, every)
        .foreachBatch(run_batch)
        .start()
    )


def start_idempotent_updates(
    stream: DataFrame,
    table: VersionedTable,
    process_batch: Callable[[DataFrame, BatchMarker], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to ``table`` exactly once.

    ``process_batch(batch_df, batch_marker)`` must end with a single commit to ``table`` that passes
    ``**batch_marker``. The marker is committed atomically with the data, so replayed batches are
    detected and skipped.
    """

    def process_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.properties.get("last_batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{table.path} is at batch {last_batch_id}, its checkpoint at {batch_id}"
            )
        if batch_id > last_batch_id:
            process_batch(batch_df, {"last_batch": batch_id})
            if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                table.compact()
            table.vacuum(KEPT_VERSIONS)

    return for_each_batch(stream, f"{table.path}/_checkpoint", process_once, every)
