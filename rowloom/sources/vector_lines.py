"""The JSON-lines exchange format for vectors: ``{"id": "17", "embedding": ["0.03", "-1e-03"]}``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.functions.json_values import parse_object, parse_record, string_at
from rowloom.functions.reuse import evaluate_once
from rowloom.functions.text import matches
from rowloom.functions.vectors import has_invalid_components
from rowloom.operators.ordering import latest_per_key
from rowloom.sources.lines import (
    OK,
    PLACE_IN_SCAN,
    is_ok,
    read_lines,
    rejected_lines,
    scan_lines,
    with_line_numbers,
    with_positions,
)
from rowloom.sources.scratch import materialize

RECORD_SCHEMA = "id string, embedding array<string>"
# Status of a well-formed line with a value that overflows a 32-bit float.
OUT_OF_RANGE = "out_of_range"


def record_columns(id_col: str, vector_col: str = "vector") -> list[Column]:
    """Return the ``id`` and ``embedding`` columns, formatting components to round-trip exactly."""

    def format_component(value: Column) -> Column:
        # Sparse vectors are mostly zeros, which the JVM formats slowly. -0.0 keeps its sign.
        is_positive_zero = (value == 0) & (F.pow(value, -1) > 0)
        return F.when(is_positive_zero, "0.0").otherwise(value.cast("string"))

    return [
        F.col(id_col).cast("string").alias("id"),
        F.transform(vector_col, format_component).alias("embedding"),
    ]


def write_vector_folder(
    frame: DataFrame, folder: str, id_col: str, vector_col: str = "vector"
) -> None:
    """Overwrite ``folder`` with one JSON line per row."""
    frame.select(*record_columns(id_col, vector_col)).write.mode("overwrite").json(
        folder
    )


def read_vector_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(id, embedding)`` from trusted input such as an export. Fails on a malformed line."""
    records = spark.read.json(
        folder, RECORD_SCHEMA, mode="FAILFAST", recursiveFileLookup=True
    )
    return records.withColumn("embedding", F.col("embedding").cast("array<float>"))


def check_vector_folder(spark: SparkSession, folder: str, width: int) -> DataFrame:
    """Validate every line in ``folder`` with ``check_vector_lines`` and materialize the result."""
    return read_lines(spark, folder, partial(check_vector_lines, width=width))


def read_latest_vectors(
    spark: SparkSession, folder: str, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return the latest valid ``(id, embedding)`` per id, and quarantine rows for invalid lines.

    The vectors are parsed and materialized once. Line numbers are computed only for invalid lines.
    """
    lines = with_positions(scan_lines(spark, folder))
    checked_lines = check_vector_lines(lines, width)
    deduplicated = materialize(
        drop_superseded_lines(checked_lines, PLACE_IN_SCAN), "lines"
    )
    invalid_lines = with_line_numbers(deduplicated.filter(~is_ok()), lines)
    return deduplicated.filter(is_ok()).select("id", "embedding"), rejected_lines(
        invalid_lines
    )


def check_vector_lines(lines: DataFrame, width: int) -> DataFrame:
    """Parse each ``line`` into ``status``, ``id``, ``width`` and ``embedding``.

    The status is the first of 'blank', 'bad_json', 'no_id', 'no_embedding', 'wrong_width',
    'bad_component', 'out_of_range' and 'ok' that applies. Valid lines keep their vector, and
    invalid lines keep their raw text.
    """
    line = F.col("line")
    components = F.col("_record.embedding")
    vector = F.col("embedding")
    # Only lines that do not match the schema are reparsed without it, to diagnose the failure.
    fallback_record = F.when(components.isNull(), parse_object(line))
    record_id = F.coalesce(
        string_at(F.col("_record.id"), "$"), string_at(F.col("_misfit"), "$.id")
    )
    # The cast alone would accept '1f', '0x1p3' and padding. The digits are listed explicitly
    # because Java's regex engine matches a character list faster than a range.
    only_decimals = matches(F.array_join(components, ""), "[0123456789.eE+-]*")
    status = (
        F.when(components.isNull() & matches(line, r"\s*+"), "blank")
        .when(components.isNull() & F.isnull("_misfit"), "bad_json")
        .when(F.isnull("id"), "no_id")
        .when(components.isNull(), "no_embedding")
        .when(F.array_size(components) != width, "wrong_width")
        .when(~only_decimals, "bad_component")
        .when(~has_invalid_components(vector), OK)
        .when(
            has_invalid_components(components.try_cast("array<double>")),
            "bad_component",
        )
        .otherwise(OUT_OF_RANGE)
    )
    record = parse_record(line, "id: variant, embedding: array<string>")
    is_object = components.isNotNull() | F.isnotnull("_misfit")
    return (
        lines.withColumn("_record", evaluate_once(record))
        .withColumn("_misfit", evaluate_once(fallback_record))
        .withColumn("id", F.when(is_object, F.nullif(record_id, F.lit(""))))
        .withColumn("embedding", evaluate_once(components.try_cast("array<float>")))
        .withColumn("status", evaluate_once(status))
        .withColumns(
            {
                "width": F.when(F.isnotnull("id"), F.array_size(components)),
                "embedding": F.when(is_ok(), vector),
                "line": F.when(~is_ok(), line),
            }
        )
        .drop("_record", "_misfit")
    )


def get_latest_vectors(checked_lines: DataFrame) -> DataFrame:
    """Return the latest valid line per id by file name and line number, ignoring invalid lines."""
    valid_lines = checked_lines.filter(is_ok()).select(
        "id", "embedding", "file_name", "line_no"
    )
    return latest_per_key(valid_lines, ["id"], ["file_name", "line_no"])


def drop_superseded_lines(
    checked_lines: DataFrame, position_cols: Sequence[str] = ("file_name", "line_no")
) -> DataFrame:
    """Deduplicate like ``get_latest_vectors``, but keep all columns and all invalid lines."""
    # Give each invalid line a unique key so that it survives deduplication.
    keyed_lines = checked_lines.withColumn(
        "_place", F.when(~is_ok(), F.struct(*position_cols))
    )
    return latest_per_key(keyed_lines, ["id", "_place"], position_cols).drop("_place")
