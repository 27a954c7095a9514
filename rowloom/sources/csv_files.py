"""Read and write UTF-8 CSV files with a header row and RFC 4180 quoting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Corrupt record column, where ``read_records`` puts the raw text of a malformed record.
MALFORMED = "_malformed"

# Spark's defaults escape with a backslash and trim on writing; both would alter values.
DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any line has an unclosed quote, using a splittable plain text scan."""
    line = F.col("value")
    n_quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return spark.read.text(path).filter(n_quotes % 2 == 1).count() > 0


def _build_read_options(spark: SparkSession, path: str, multiline: bool | None) -> dict:
    return DIALECT | {
        "multiLine": (
            has_quoted_line_breaks(spark, path) if multiline is None else multiline
        )
    }


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    infer_types: bool = False,
    multiline: bool | None = None,
) -> DataFrame:
    """Read CSV with a schema applied by position, with inferred types or, by default, as strings.

    Empty fields are null. Inference costs a second pass and strips leading zeros from ids.
    ``multiline`` allows line breaks inside quotes, but limits parallelism to one task per file.
    If omitted, it is detected with an extra scan.
    """
    reader = spark.read.options(
        **_build_read_options(spark, path, multiline), inferSchema=infer_types
    )
    return reader.csv(path, schema=schema)


def read_records(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    aliases: Mapping[str, str] | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read CSV like ``read_csv``, but apply ``schema`` by header name instead of by position.

    ``aliases`` maps alternative header names to schema names. Extra columns are read as strings.
    The read fails if a required column is missing or if headers differ between files. A record with
    the wrong number of fields or an unparseable value has its raw text in the ``MALFORMED`` column.
    """
    options, aliases = _build_read_options(spark, path, multiline), aliases or {}
    header = spark.read.options(**options).csv(path).columns
    names = [aliases.get(name, name) for name in header]
    types = {column.name: column.dataType for column in StructType.fromDDL(schema)}
    if any(names.count(name) != 1 for name in types):
        raise ValueError(
            f"{path} has the header {header}, but needs each of {list(types)} once"
        )
    fields = [
        StructField(raw_name, types.get(name, StringType()))
        for raw_name, name in zip(header, names)
    ]
    validation_options = {
        "enforceSchema": False,
        "columnPruning": False,
        "columnNameOfCorruptRecord": MALFORMED,
    }
    file_schema = StructType(fields).add(MALFORMED, "string")
    return (
        spark.read.options(**options, **validation_options)
        .csv(path, file_schema)
        .toDF(*names, MALFORMED)
    )


def get_well_formed_records(records: DataFrame) -> DataFrame:
    """Return the rows from ``read_records`` that match the header and column types."""
    return records.filter(F.isnull(MALFORMED)).drop(MALFORMED)


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return the malformed rows, with their raw text in ``record`` and any fields that parsed."""
    return records.filter(F.isnotnull(MALFORMED)).withColumnRenamed(MALFORMED, "record")


def write_csv(frame: DataFrame, path: str) -> None:
    """Overwrite the dataset at ``path`` with CSV, preserving values exactly."""
    frame.write.mode("overwrite").options(**DIALECT).csv(path)
