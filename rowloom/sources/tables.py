"""Plain Parquet datasets."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowloom.session import get_parallelism
from rowloom.sources.files import SharedPath

log = logging.getLogger(__name__)

# Approximate size at which writers flush a Parquet row group. Each group is read by one task.
ROW_GROUP_BYTES = 128 << 20
# Minimum input size that justifies the overhead of a separate task.
MIN_TASK_BYTES = 128 << 10


def load_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Set ``spread`` to repartition a small input before expensive per-row work.
    """
    table = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return repartition_small_input(table) if spread else table


def repartition_small_input(
    frame: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Repartition an input with too few row groups to use all cores. Large tables are unchanged.

    If ``frame`` reads several tables, pass the ``source`` of its rows for the size estimate.
    """
    spark = frame.sparkSession
    files = (source or frame).inputFiles()
    n_cores = get_parallelism(spark)
    if len(files) >= n_cores:
        return frame
    total_bytes = sum(SharedPath(spark, unquote(file)).size() for file in files)
    n_partitions = min(n_cores, total_bytes // MIN_TASK_BYTES)
    n_row_groups = max(1, len(files), total_bytes // ROW_GROUP_BYTES)
    return (
        frame.repartition(n_partitions) if n_partitions >= 2 * n_row_groups else frame
    )


def literal_table(spark: SparkSession, columns: Mapping[str, Sequence]) -> DataFrame:
    """Build a small lookup table from lists of values, inlined in the query plan."""
    return spark.createDataFrame(pa.table(dict(columns)))


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def replace_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the dataset at ``path`` with ``frame`` and return a scan of the written data."""
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def describe_columns(frame: DataFrame) -> DataFrame:
    """Return ``(position, name, type, n_filled)`` per column, counting non-nulls in one scan."""
    columns = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("name"),
            F.lit(dtype).alias("type"),
            F.count(frame[position]).alias("n_filled"),
        )
        for position, (name, dtype) in enumerate(frame.dtypes)
    ]
    return frame.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def preview(frame: DataFrame, n_rows: int = 20) -> str:
    """Format the schema and first rows as text. Pass materialized data to avoid recomputation."""
    rows = (" | ".join(map(str, row)) for row in frame.take(n_rows))
    return "\n".join([frame.schema.treeString(), " | ".join(frame.columns), *rows])


def log_preview(title: str, frame: DataFrame, n_rows: int = 20) -> None:
    """Log a ``preview`` of a job's output."""
    log.info("%s\n%s", title, preview(frame, n_rows))
