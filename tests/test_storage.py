"""Tests for versioned tables, vector tables, JSON Lines vector files and scratch storage."""

import os
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowloom.operators.merging import MergeRule
from rowloom.plans.vectors import export_vectors
from rowloom.sources.files import SharedPath
from rowloom.sources.scratch import (
    materialize,
    materialize_steps,
    scratch_path,
    scratch_scope,
    get_checkpoint_dir,
)
from rowloom.sources.vector_lines import read_vector_folder, write_vector_folder
from rowloom.sources.vector_store import VectorStore
from rowloom.sources.versioned import Catalog, VersionedTable
from tests.support import collect_sorted_rows
from tests.vector_support import make_corpus

ADD_COUNTS = MergeRule(["key"], totals={"n": "sum"})


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "a table"))


def counts(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, n bigint").coalesce(1)


def test_merge_does_not_rewrite_existing_files(spark, table, either_strategy):
    table.append(counts(spark, ("a", 1)))
    table.append(counts(spark, ("b", 1), ("c", 1)), note="kept")
    snapshot = table.read()
    table.merge(counts(spark, ("b", 2), ("d", 1), ("d", 1)), ADD_COUNTS)
    table.merge(counts(spark, ("b", 4)), ADD_COUNTS)

    reopened = VersionedTable(spark, table.path)
    assert collect_sorted_rows(reopened.read()) == [
        ("a", 1),
        ("b", 7),
        ("c", 1),
        ("d", 2),
    ]
    assert set(snapshot.inputFiles()) < set(reopened.read().inputFiles())
    assert snapshot.count() == 3 and reopened.properties == {"note": "kept"}
    with pytest.raises(ValueError, match="is merged by"):
        table.merge(counts(spark), MergeRule(["key"], ["n"]))


def test_merge_write_size_is_independent_of_table_size(spark, tmp_path):
    def measure_bytes_written(n_rows):
        table = VersionedTable(spark, str(tmp_path / str(n_rows)))
        table.overwrite(
            spark.range(n_rows).selectExpr("md5(string(id)) AS key", "id AS n")
        )
        size_before = SharedPath(spark, table.path).size()
        table.merge(
            spark.range(0, 5000, 50).selectExpr("md5(string(id)) AS key", "1L AS n"),
            ADD_COUNTS,
        )
        return SharedPath(spark, table.path).size() - size_before

    assert measure_bytes_written(50_000) == pytest.approx(
        measure_bytes_written(5000), rel=0.05
    )


def test_small_deltas_are_combined_and_large_deltas_are_compacted_into_base(
    spark, table, monkeypatch
):
    monkeypatch.setattr("rowloom.sources.versioned.MAX_DELTAS", 1)
    large_df = spark.range(5000).selectExpr("md5(string(id)) AS key", "1L AS n")
    table.merge(large_df, ADD_COUNTS)
    for _ in range(2):
        table.merge(counts(spark, ("a", 1)), ADD_COUNTS)
    assert (len(table.version().delta_paths), table.received().count()) == (1, 5002)
    table.merge(large_df, ADD_COUNTS)
    assert table.version().delta_paths == []
    assert collect_sorted_rows(table.read().groupBy("n").count()) == [(2, 5001)]


def test_compaction_skips_large_folders(spark, table, monkeypatch):
    monkeypatch.setattr("rowloom.sources.versioned.SMALL_FOLDER_BYTES", 5000)
    table.append(spark.range(9000, numPartitions=1))
    (large_file,) = table.read().inputFiles()
    for start in (9000, 9003):
        table.append(spark.range(start, start + 3, numPartitions=3), note="kept")
    table.compact()
    files = table.read().inputFiles()
    assert (
        len(files) == 2 and large_file in files and table.properties == {"note": "kept"}
    )
    assert collect_sorted_rows(table.read()) == [(n,) for n in range(9006)]


def test_vacuum_retains_latest_versions(spark, table):
    snapshots = []
    for n in range(3):
        table.overwrite(counts(spark, ("a", n)))
        snapshots.append(table.read())
    table.vacuum(keep_versions=2)
    assert len(table.unused_folders()) == 1 and collect_sorted_rows(snapshots[1]) == [
        ("a", 1)
    ]


def test_newer_rows_replace_all_older_rows_with_same_key(spark, table):
    keep_latest_rule = MergeRule(["key"], ["n"], keep_ties=True)
    table.merge(counts(spark, ("a", 1), ("a", 1), ("b", 2), ("b", 2)), keep_latest_rule)
    table.merge(counts(spark, ("a", 3), ("b", 1), ("c", 1)), keep_latest_rule)
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 2), ("b", 2), ("c", 1)]


def test_failed_merge_leaves_table_unchanged(spark, table):
    table.overwrite(counts(spark, ("a", 1)))
    with pytest.raises(Exception, match="lost"):
        failing_expr = F.raise_error("lost").cast("bigint")
        table.merge(counts(spark, ("a", 5)).withColumn("n", failing_expr), ADD_COUNTS)
    assert collect_sorted_rows(VersionedTable(spark, table.path).read()) == [("a", 1)]


def test_table_handle_reads_commits_from_other_handles(spark, table):
    table.overwrite(counts(spark, ("a", 1)))
    assert table.read().count() == 1
    for _ in range(2):
        VersionedTable(spark, table.path).append(counts(spark, ("b", 1)))
    assert table.read().count() == 3


def test_merge_fails_on_concurrent_write_conflict(spark, table, monkeypatch):
    def resolve_with_concurrent_write(rule, rows):
        VersionedTable(spark, table.path).append(counts(spark, ("b", 1)))
        return rows

    table.overwrite(counts(spark, ("a", 1)))
    monkeypatch.setattr(MergeRule, "resolve", resolve_with_concurrent_write)
    with pytest.raises(FileExistsError):
        table.merge(counts(spark, ("a", 5)), ADD_COUNTS)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1)]


def test_table_handle_deletes_only_folders_it_created(spark, table):
    VersionedTable(spark, table.path).append(counts(spark, ("a", 1)))
    table.append(counts(spark, ("b", 1)))
    table.compact()
    assert len(table.read().inputFiles()) == 1 and len(table.unused_folders()) == 2
    table.vacuum()
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1)]
    (unowned_folder,) = table.drop()
    assert os.listdir(unowned_folder) and not table.exists()


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden"])
def test_catalog_rejects_unsafe_table_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        Catalog(spark, str(tmp_path)).table(name)


def test_vector_table_rejects_invalid_vectors_and_schema_mismatches(spark, tmp_path):
    store = VectorStore(spark, str(tmp_path))
    store.create("notes", make_corpus(spark, [[9.0]]), width=1)
    rows = [
        (1, [0.0, 0.0]),
        (2, None),
        (3, [1.0]),
        (4, [1.0, None]),
        (5, [float("inf"), 1.0]),
    ]
    records = spark.createDataFrame(rows, "id bigint, vector array<float>")
    store.create("notes", records, width=2)

    table = VectorStore(spark, str(tmp_path)).open("notes")
    table.append(make_corpus(spark, [[1.0, 2.0]], first_id=6))
    assert table.width == 2 and collect_sorted_rows(table.read()) == [
        (1, [0, 0]),
        (6, [1, 2]),
    ]
    reasons = [
        reason
        for _, reason in collect_sorted_rows(table.rejected().select("id", "reason"))
    ]
    assert reasons == ["no_vector", "wrong_width", "bad_component", "bad_component"]
    incompatible_dfs = (
        records.drop("id"),
        records.withColumn("id", F.lit("text")),
        records.drop("vector"),
    )
    for df in incompatible_dfs:
        with pytest.raises(ValueError):
            table.append(df)
    with pytest.raises(ValueError, match="width 2"):
        store.open_or_begin("notes", width=3)


def test_finite_floats_round_trip_through_vector_files(spark, tmp_path):
    floats = (
        np.random.default_rng(0)
        .integers(2**32, size=4000, dtype=np.uint32)
        .view(np.float32)
    )
    vector = np.append(
        floats[np.isfinite(floats)], np.float32([0.0, -0.0, 1e-45, 3.4028235e38])
    )
    for _ in range(2):
        write_vector_folder(make_corpus(spark, [vector]), str(tmp_path), "id")
    ((key, embedding),) = read_vector_folder(spark, str(tmp_path)).collect()
    assert key == "0" and np.float32(embedding).tobytes() == vector.tobytes()


def test_export_returns_skipped_record_count(spark, tmp_path):
    rows = [(1, [1.0]), (2, None), (3, [float("nan")]), (4, [1.0, 2.0])]
    records = spark.createDataFrame(rows, "id bigint, vector array<float>")
    assert export_vectors(records, "id", 1, str(tmp_path)) == 3
    assert collect_sorted_rows(read_vector_folder(spark, str(tmp_path))) == [
        ("1", [1.0])
    ]


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    assert scratch_path(spark, "x").startswith(get_checkpoint_dir(spark))
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        path = materialize(spark.range(3)).inputFiles()[0]
    assert not SharedPath(spark, path).exists() and outer_df.count() == 3


def test_materialize_steps_deletes_intermediate_results(spark):
    intermediate_dfs = []

    def run_steps():
        intermediate_dfs.append(materialize(spark.range(9).selectExpr("id % 3 AS key")))
        return intermediate_dfs[0].groupBy("key").count()

    assert collect_sorted_rows(materialize_steps(spark, run_steps)) == [
        (0, 3),
        (1, 3),
        (2, 3),
    ]
    assert not SharedPath(spark, intermediate_dfs[0].inputFiles()[0]).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
