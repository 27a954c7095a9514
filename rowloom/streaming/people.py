"""Clean a stream of people CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowloom.plans.people import PEOPLE_COLUMNS, clean_people
from rowloom.sources.lines import (
    QUARANTINE_COLUMNS,
    number_lines,
    split_records,
    store_with_quarantine,
    without_headers,
)
from rowloom.streaming.runner import for_each_batch

_COLUMNS = ("file_name", "line_no", "age", "gender", "full_name")
_DATASET_SCHEMA = (
    "file_name string, line_no bigint, age int, gender string, full_name string, "
    "line string, reason string, batch bigint, accepted boolean"
)


def start_people_cleaning(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append cleaned records to the Parquet dataset in ``folder`` and quarantine malformed lines.

    Each batch overwrites its own partition, so replays are idempotent.
    """

    def clean_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = number_lines(
            batch_df, partial(split_records, columns=PEOPLE_COLUMNS)
        )
        cleaned_df = clean_people(without_headers(parsed_df))
        store_with_quarantine(cleaned_df, f"{folder}/batch={batch_id}", _COLUMNS)

    return for_each_batch(lines, f"{folder}/_checkpoint", clean_batch, every)


def read_cleaned_people(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records cleaned so far, each with its source file name and line number."""
    return (
        spark.read.schema(_DATASET_SCHEMA)
        .parquet(folder)
        .filter("accepted")
        .select(*_COLUMNS)
    )


def read_rejected_people(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines quarantined so far, each with its ``reason``."""
    df = spark.read.schema(_DATASET_SCHEMA).parquet(folder)
    return df.filter("NOT accepted").select(*QUARANTINE_COLUMNS)
