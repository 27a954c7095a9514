"""Tests for numbering, ranking and joins on skewed data where one key has a third of the rows."""

import pytest
from pyspark.sql import functions as F

from rowloom.operators.batching import assign_batches, select_chunks
from rowloom.operators.joins import join_dimension, filter_new_records
from rowloom.operators.ordering import (
    number_rows,
    sort_evenly,
    top_per_group,
    with_ordinal,
)
from rowloom.operators.sampling import sample_by_key
from rowloom.session import BROADCAST_BUDGET_KEY
from tests.support import configured, physical_plan, collect_sorted_rows

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture
def skewed(spark):
    key = F.expr("CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 != 1 THEN id % 200 END")
    return spark.range(6000, numPartitions=24).withColumn("key", key)


def expected_positions_by_key(df):
    ids_by_key = {}
    for row_id, key in sorted(df.collect(), reverse=True):
        ids_by_key.setdefault(key, []).append(row_id)
    return sorted(
        (n, key, position)
        for key, ids in ids_by_key.items()
        for position, n in enumerate(ids)
    )


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_group_rows_are_numbered_across_tasks(spark, skewed):
    with configured(spark, NO_AQE_OR_BROADCAST_CONF):
        numbered_rows = collect_sorted_rows(
            with_ordinal(skewed, [F.desc("id")], group=["key"])
        )
    assert numbered_rows == expected_positions_by_key(skewed)


@pytest.mark.parametrize("size", [1, 16, 5000])
def test_hot_key_is_batched_by_multiple_tasks_in_one_shuffle(spark, skewed, size):
    with configured(spark, NO_AQE_OR_BROADCAST_CONF):
        batched_df = assign_batches(
            skewed.withColumn("id", -F.col("id")), "id", size, group=["key"]
        )
        actual = collect_sorted_rows(batched_df.select(-F.col("id"), "key", "batch_no"))
        assert size == 5000 or largest_partition_fraction(batched_df) < 0.25
        plan = physical_plan(batched_df)
    assert plan.count("Exchange") == 1 and "from_json" not in plan
    assert actual == [
        (n, key, position // size)
        for n, key, position in expected_positions_by_key(skewed)
    ]


def test_batching_orders_timestamps_with_microsecond_precision(spark):
    events_df = spark.range(200).withColumn("at", F.timestamp_micros("id"))
    batched_df = assign_batches(events_df, "at", 3).select("id", "batch_no")
    assert collect_sorted_rows(batched_df) == [(n, n // 3) for n in range(200)]


def test_any_range_of_ordinals_can_be_read(spark, skewed):
    with configured(spark, NO_AQE_OR_BROADCAST_CONF):
        numbering = number_rows(skewed, [F.desc("id")], ["id"])
    for start, stop in [(0, None), (700, 3100), (5990, 7000), (6000, None), (4, 4)]:
        expected = [
            (5999 - position, position)
            for position in reversed(range(6000)[start:stop])
        ]
        assert collect_sorted_rows(numbering.rows(start, stop)) == expected
    assert "Exchange" not in physical_plan(numbering.rows())


def test_select_chunks_respects_start_chunk_and_max_rows(spark):
    chunks_df = select_chunks(
        number_rows(spark.range(10), ["id"]), 3, start_chunk=1, max_rows=7
    )
    assert collect_sorted_rows(chunks_df.select("ordinal", "chunk_id")) == [
        (3, 1),
        (4, 1),
        (5, 1),
        (6, 2),
    ]


@pytest.mark.parametrize("limit", [1, 25, 1500])
def test_top_rows_per_group(skewed, limit):
    top_df = top_per_group(skewed, ["key"], [F.desc("id")], limit)
    assert collect_sorted_rows(top_df) == [
        row for row in expected_positions_by_key(skewed) if row[2] < limit
    ]


def test_partial_group_limit_is_applied_before_shuffle(skewed):
    plan = physical_plan(top_per_group(skewed, ["key"], ["id"], 3))
    assert plan.index("Exchange") < plan.index("Partial")


def test_sort_evenly_splits_duplicate_keys_across_partitions(spark, skewed):
    with configured(spark, NO_AQE_OR_BROADCAST_CONF):
        sorted_df = sort_evenly(skewed.select("key").dropna(), ["key"])
        keys = [row.key for row in sorted_df.collect()]
        assert keys == sorted(keys) and largest_partition_fraction(sorted_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_dimension_join_matches_builtin_join(spark, skewed, either_strategy, how):
    rows = [(-1, "hot"), (-1, "again"), (None, "null"), (5, None), (999, "unused")]
    dimension_df = spark.createDataFrame(rows, "key bigint, label string")
    expected = collect_sorted_rows(skewed.join(dimension_df, "key", how))
    assert (
        collect_sorted_rows(join_dimension(skewed, dimension_df, "key", how))
        == expected
    )


def test_hot_key_is_salted_when_dimension_is_too_large_to_broadcast(spark, skewed):
    with configured(spark, NO_AQE_OR_BROADCAST_CONF | {BROADCAST_BUDGET_KEY: 0}):
        joined_df = join_dimension(skewed, spark.range(-1, 200).toDF("key"), "key")
        assert (
            "Broadcast" not in physical_plan(joined_df)
            and largest_partition_fraction(joined_df) < 0.25
        )


def test_filter_new_records_excludes_existing_keys(spark):
    assert collect_sorted_rows(
        filter_new_records(spark.range(98, 102), spark.range(100), "id")
    ) == [(100,), (101,)]


def test_sampling_is_independent_of_partitioning(skewed):
    sample = collect_sorted_rows(sample_by_key(skewed, "id", 0.1, seed=1))
    assert sample == collect_sorted_rows(
        sample_by_key(skewed.repartition(5), "id", 0.1, seed=1)
    )
    assert 500 < len(sample) < 700
