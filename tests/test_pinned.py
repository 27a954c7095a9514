"""Tests for materialized tables, which are kept in memory only when small enough."""

import pytest
from pyspark.sql import functions as F

from rowloom.operators.pinned import MaterializedTable
from rowloom.session import BROADCAST_BUDGET_KEY
from rowloom.similarity.exact import fetch_payload
from tests.support import configured, collect_sorted_rows


@pytest.mark.parametrize("n_rows", [0, 3])
def test_small_table_preserves_schema_and_rows(spark, n_rows):
    rows = [("a", ("x", 1), [0.5]), (None, None, None), ("", (None, 2), [])][:n_rows]
    df = spark.createDataFrame(
        rows, "id string, key struct<a:string,b:int>, v array<float>"
    )
    materialized = MaterializedTable(df, row_bytes=64)
    assert materialized.is_small and materialized.frame.dtypes == df.dtypes
    assert collect_sorted_rows(materialized.frame) == collect_sorted_rows(df)


@pytest.mark.parametrize("max_rows", [None, 20])
def test_oversized_rows_are_materialized_without_collecting_to_driver(
    spark, monkeypatch, max_rows
):
    df = spark.range(20).select(F.repeat(F.col("id").cast("string"), 5000).alias("id"))
    collected_tables = []
    original_to_arrow = type(df).toArrow

    def spy_to_arrow(self):
        collected_tables.append(original_to_arrow(self))
        return collected_tables[-1]

    monkeypatch.setattr(type(df), "toArrow", spy_to_arrow)
    with configured(spark, {BROADCAST_BUDGET_KEY: 10_000}):
        materialized = MaterializedTable(df, row_bytes=64, max_rows=max_rows)
    assert (
        not materialized.is_small
        and sum(table.nbytes for table in collected_tables) < 10_000
    )
    assert collect_sorted_rows(materialized.frame) == collect_sorted_rows(df)


@pytest.mark.parametrize("budget", [1_000, 1_000_000])
def test_hits_are_computed_once_regardless_of_broadcast_budget(spark, budget):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    hits_df = spark.range(100).mapInArrow(count_rows, "id bigint")
    records_df = spark.range(500).withColumn("twice", F.col("id") * 2)
    with configured(spark, {BROADCAST_BUDGET_KEY: budget}):
        actual = collect_sorted_rows(
            fetch_payload(hits_df, records_df, "id", max_hits=100)
        )
    assert actual == [(n, 2 * n) for n in range(100)] and n_computed.value == 100
