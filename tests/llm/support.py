"""Helpers that build small synthetic corpora for the operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "id key row count size draw stratum host rank ordinal position dropped template node root "
    "original digest payload vector words _fields _position _salt".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def random_sentence(
    n_words: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a sentence of ``n_words`` random words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )
    return " ".join(words) + "."


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def texts_table(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that test for name collisions, each with its own name as its value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)}
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert [
        list(row) for row in df.select(*INTERNAL_COLUMN_NAMES).distinct().collect()
    ] == [INTERNAL_COLUMN_NAMES]
