"""Tests for sharding with proportional stratified interleaving."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowloom.llm.queries import stratified_shards
from rowloom.llm.sharding import assign_shards, write_shards
from rowloom.operators import ordering
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    table,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, configured, collect_sorted_rows

SIZES = {"hot": 3000, "warm": 701, "small": 53, "single": 1, None: 246}


@pytest.fixture
def docs(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    return table(spark, enumerate(sources), "doc_id bigint, source string")


def validate_and_group_shards(rows, n_shards):
    """Group rows by shard, asserting contiguous slots, valid shard IDs and balanced sizes."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard]) and 0 <= row.shard < n_shards
        shards[row.shard].append(row)
    shard_sizes = [len(shards[shard]) for shard in range(n_shards)]
    assert max(shard_sizes) - min(shard_sizes) <= 1
    return [shards[shard] for shard in range(n_shards)]


def test_shards_are_range_partitioned_by_fractional_rank(spark, docs, either_strategy):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        shards = validate_and_group_shards(
            assign_shards(docs, 24, seed=5).collect(), 24
        )
    ranks, fractional_ranks = Counter(), {}
    for doc_id, source in docs.orderBy(F.xxhash64(F.lit(5), "doc_id")).collect():
        fractional_ranks[doc_id] = (ranks[source] + 0.5) / SIZES[source]
        ranks[source] += 1
    assert [fractional_ranks[row.doc_id] for rows in shards for row in rows] == sorted(
        fractional_ranks.values()
    )
    for rows in shards:
        source_counts = Counter(row.source for row in rows)
        assert all(
            abs(source_counts[source] - size / 24) < 2 for source, size in SIZES.items()
        )


def test_shard_assignment_depends_on_seed_not_input_partitioning(spark, docs):
    baseline = collect_sorted_rows(assign_shards(docs, 7))
    assert collect_sorted_rows(assign_shards(docs.repartition(5), 7)) == baseline
    assert collect_sorted_rows(assign_shards(docs, 7, seed=1)) != baseline


def test_written_shards_are_in_slot_order(spark, docs, tmp_path):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_shards(assign_shards(docs, 3), str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/part-*"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(1334))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, None, None),
        (None, None, ""),
        (1, "a", "x" * 3_000_000),
        *[(2, "a", "y")] * 2,
    ]
    docs_df = add_conflicting_columns(
        table(spark, rows, "doc_id bigint, source string, text string"), "Shard"
    )
    sharded_df = assign_shards(docs_df, 8)
    assert sum(map(len, validate_and_group_shards(sharded_df.collect(), 8))) == 5
    assert collect_sorted_rows(sharded_df.select("doc_id", "source", "text")) == rows
    assert_conflicting_columns_preserved(sharded_df)
    assert assign_shards(docs_df.limit(0), 8).collect() == []
    with pytest.raises(ValueError):
        assign_shards(docs_df, 0)


def test_stratified_shards_assigns_every_document(spark, sample_dir):
    sharded_df = stratified_shards(spark, sample_dir)
    validate_and_group_shards(sharded_df.collect(), 24)
    expected_sql = "SELECT doc_id, strlen(coalesce(text, '')) + 8 AS size, 'rows' AS law FROM documents"
    assert_matches_sql(
        sharded_df.select("doc_id", "size", "law"), expected_sql, sample_dir
    )


def test_preserves_rows_and_excludes_text_column_from_sorts(spark, monkeypatch):
    sorted_schemas = []
    original_materialize = ordering.materialize

    def materialize_spy(df, label):
        sorted_schemas.append(df.schema.simpleString())
        return original_materialize(df, label)

    monkeypatch.setattr(ordering, "materialize", materialize_spy)
    rows = [(n // 2, f"source {n % 3}", f"text {n}") for n in range(60)]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    assert sorted(row[:3] for row in assign_shards(docs_df, 4).collect()) == sorted(
        rows
    )
    assert len(sorted_schemas) == 2 and not any(
        "text" in schema for schema in sorted_schemas
    )
