"""CSV feed ingestion: typed loads, quarantine, schema inference and upserts.

The jobs take ``(file_name, line_no, line)`` rows, which ``read_lines`` reads from a directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.functions.csv_records import VALUE_TYPES, narrowest_type, parse_csv_fields
from rowloom.functions.reuse import evaluate_once
from rowloom.functions.text import matches
from rowloom.functions.times import from_epoch_seconds
from rowloom.operators.merging import MergeRule
from rowloom.plans.inputs import load_feed_lines
from rowloom.plans.people import PEOPLE_COLUMNS
from rowloom.session import run_concurrently
from rowloom.sources.lines import (
    OK,
    is_ok,
    rejected_lines,
    split_records,
    store_with_quarantine,
)
from rowloom.sources.scratch import scratch_path
from rowloom.sources.tables import load_table, replace_parquet
from rowloom.sources.versioned import VersionedTable

# Integers of up to 18 digits always fit in a 64-bit bigint.
_ID_PATTERN = "[0-9]{1,18}"
_RATING_LINE_PATTERN = (
    rf"{_ID_PATTERN},{_ID_PATTERN},[0-9]++(?:\.[0-9]++)?,{_ID_PATTERN}"
)
_RATING_KEY = ["user_id", "movie_id"]
# Keep the latest row per user and movie. Ties go to delivered rows, then to the highest rating.
_RATING_MERGE_RULE = MergeRule(
    _RATING_KEY, ["rated_at", "delivered", "rating"], {"was_stored": "max"}
)


def load_people_lines(lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid people records as string columns, quarantine the rest, and return both."""
    validated = split_records(lines, PEOPLE_COLUMNS)
    return store_with_quarantine(
        validated, output_dir, ["file_name", "line_no", *PEOPLE_COLUMNS]
    )


def load_tag_lines(lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write tag records that match the declared schema, quarantine the rest, and return both."""
    status = (
        F.when(~is_ok(), F.col("status"))
        .when(
            F.isnull(F.concat("user_id", "movie_id", "tag", "seconds")), "empty_field"
        )
        .when(
            ~matches(F.col("user_id"), _ID_PATTERN)
            | ~matches(F.col("movie_id"), _ID_PATTERN),
            "bad_id",
        )
        .when(~matches(F.col("seconds"), "[0-9]{1,10}"), "bad_time")
        .otherwise(OK)
    )
    typed_cols = {
        "user_id": F.col("user_id").try_cast("bigint"),
        "movie_id": F.col("movie_id").try_cast("bigint"),
        "tag": F.col("tag"),
        "tagged_at": F.when(
            is_ok(), from_epoch_seconds(F.col("seconds").try_cast("bigint"))
        ),
    }
    parsed = split_records(lines, ["user_id", "movie_id", "tag", "seconds"])
    validated = parsed.withColumn("status", evaluate_once(status)).withColumns(
        typed_cols
    )
    return store_with_quarantine(
        validated, output_dir, ["file_name", "line_no", *typed_cols]
    )


def infer_feed_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type of each feed's columns from all valid lines, without sampling.

    ``n_leading_zero`` counts values that would lose leading zeros in a numeric cast. Lines are
    aggregated per field count first, so only the aggregates need to be joined to the header.
    """
    is_header = F.col("line_no") == 1
    first_header = (
        lines.filter(is_header).groupBy("feed").agg(F.min_by("line", "file_name"))
    )
    columns = _explode_fields(first_header.toDF("feed", "line"), "column_name")
    value = F.col("value")
    profile = (
        _explode_fields(lines.filter(~is_header), "value")
        .filter(value != "")
        .groupBy("feed", "n_fields", "column_no")
        .agg(
            F.max(narrowest_type(value)).alias("type_no"),
            F.count("*").alias("n_values"),
            F.count_if(value.startswith("0") & matches(value, "0[0-9]++")).alias(
                "n_leading_zero"
            ),
        )
    )
    data_type = F.coalesce(F.get(F.lit(list(VALUE_TYPES)), "type_no"), F.lit("string"))
    return (
        columns.join(profile, ["feed", "n_fields", "column_no"], "left")
        .withColumn("data_type", data_type)
        .select(
            "feed",
            "column_no",
            "column_name",
            "data_type",
            "n_values",
            "n_leading_zero",
        )
        .fillna(0, ["n_values", "n_leading_zero"])
    )


def _explode_fields(lines: DataFrame, output_col: str) -> DataFrame:
    parsed = lines.select(
        "feed", evaluate_once(parse_csv_fields(F.col("line"))).alias("fields")
    )
    with_counts = parsed.withColumn("n_fields", F.array_size("fields"))
    return with_counts.select(
        "feed", "n_fields", F.posexplode("fields").alias("column_no", output_col)
    )


def parse_rating_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse lines with four plain numeric fields into typed ratings and quarantine the rest."""
    is_valid = matches(F.col("line"), _RATING_LINE_PATTERN)
    validated = lines.withColumn(
        "status", F.when(is_valid, OK).otherwise("not_a_rating")
    )
    replace_parquet(rejected_lines(validated), quarantine_path)
    fields = F.split("line", ",")
    dtypes = {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "rated_at": "bigint",
    }
    typed_cols = [
        F.get(fields, position).try_cast(dtype).alias(name)
        for position, (name, dtype) in enumerate(dtypes.items())
    ]
    return lines.filter(is_valid).select(
        *typed_cols, F.col("file_name").alias("origin")
    )


def create_current_ratings_table(ratings: DataFrame, table: VersionedTable) -> None:
    """Initialize the table with the latest rating per user and movie."""
    flagged = ratings.withColumns(
        {"delivered": F.lit(False), "was_stored": F.lit(True)}
    )
    table.overwrite(_RATING_MERGE_RULE.resolve(flagged))


def upsert_ratings(incoming: DataFrame, table: VersionedTable) -> None:
    """Upsert valid ratings into the table. The merge is idempotent and order-independent."""
    flagged = incoming.withColumns(
        {"delivered": F.lit(True), "was_stored": F.lit(False)}
    )
    table.merge(flagged.drop("origin"), _RATING_MERGE_RULE)


def _load_delivered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_rating_lines(
        load_feed_lines(spark, data_dir, "ratings"), scratch_path(spark, "quarantine")
    )


def csv_scan_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the people feed and return each line's parsed fields or quarantine reason."""
    lines = load_feed_lines(spark, data_dir, "people")
    stored, quarantined = load_people_lines(lines, scratch_path(spark, "people"))
    accepted = stored.select(
        "file_name", "line_no", F.lit(OK).alias("status"), *PEOPLE_COLUMNS
    )
    rejected = quarantined.select(
        "file_name", "line_no", F.col("reason").alias("status")
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def csv_schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of every CSV feed."""
    return infer_feed_schemas(load_table(spark, data_dir, "csv_lines"))


def tag_csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tags feed with its declared schema and return the stored rows."""
    stored, _ = load_tag_lines(
        load_feed_lines(spark, data_dir, "tags"), scratch_path(spark, "tags")
    )
    return stored


def rating_deliveries_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming ratings to a copy of the existing ones, keeping every row and its origin."""
    table = VersionedTable(spark, scratch_path(spark, "all-ratings"))
    existing = load_table(spark, data_dir, "ratings").withColumn(
        "origin", F.lit("stored")
    )
    incoming, _ = run_concurrently(
        spark,
        lambda: _load_delivered_ratings(spark, data_dir),
        lambda: table.overwrite(existing),
    )
    table.append(incoming)
    return table.read()


def rating_deliveries_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming ratings and return the latest rating and merge outcome per user and movie."""
    table = VersionedTable(spark, scratch_path(spark, "current-ratings"))
    incoming, _ = run_concurrently(
        spark,
        lambda: _load_delivered_ratings(spark, data_dir),
        lambda: create_current_ratings_table(
            load_table(spark, data_dir, "ratings"), table
        ),
    )
    upsert_ratings(incoming, table)
    outcome = F.when(~F.col("was_stored"), "inserted").when(
        F.col("delivered"), "updated"
    )
    return table.read().select(
        *_RATING_KEY, "rating", "rated_at", outcome.otherwise("kept").alias("outcome")
    )
