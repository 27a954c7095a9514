"""Clean and summarise people records whose input columns are all strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowloom.functions.text import join_text, parse_int, recode
from rowloom.sources.csv_files import (
    MALFORMED,
    get_malformed_records,
    read_records,
    get_well_formed_records,
)
from rowloom.sources.quarantine import quarantine_rows
from rowloom.sources.tables import load_table, log_preview, replace_parquet

PEOPLE_COLUMNS = ("first_name", "last_name", "age", "gender")
# Labels for the input gender codes, and the default for any other value.
GENDER_LABELS = {"M": "Male", "F": "Female"}
UNKNOWN_GENDER = "Unknown"


def clean_people(people: DataFrame) -> DataFrame:
    """Parse age as an integer, map gender codes to labels and combine names into ``full_name``."""
    cleaned_columns = {
        "age": parse_int(F.col("age")),
        "gender": recode(F.col("gender"), GENDER_LABELS, UNKNOWN_GENDER),
        "full_name": join_text(F.col("first_name"), " ", F.col("last_name")),
    }
    return people.withColumns(cleaned_columns).drop("first_name", "last_name")


def run_people_etl(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    multiline: bool | None = None,
) -> DataFrame:
    """Clean a people CSV, write it to Parquet without a shuffle and return the written rows.

    The CSV must have a header. Records with the wrong number of fields are quarantined.
    """
    schema = ", ".join(f"{name} string" for name in PEOPLE_COLUMNS)
    observation = Observation()
    people = read_records(spark, input_path, schema, multiline=multiline)
    observed = people.observe(observation, F.count(MALFORMED).alias("n_malformed"))
    written = replace_parquet(
        clean_people(get_well_formed_records(observed)), output_path
    )
    if observation.get["n_malformed"]:
        quarantine_rows(get_malformed_records(people), "malformed-people")
    log_preview("Cleaned people", written, 20)
    return written


def filter_older_than(people: DataFrame, age: int) -> DataFrame:
    """Return people older than ``age``, with the mean of all non-null ages as ``mean_age_all``."""
    parsed = people.select(
        "first_name", "last_name", parse_int(F.col("age")).alias("age")
    )
    mean_age = parsed.agg(F.avg("age")).scalar()
    return parsed.filter(F.col("age") > age).withColumn("mean_age_all", mean_age)


def people_over_thirty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people older than 30, with the overall mean age."""
    return filter_older_than(load_table(spark, data_dir, "people"), 30)
