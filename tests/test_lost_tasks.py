"""Tests that jobs produce complete results when tasks fail partway through and are retried."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from rowloom.inference.models import EmbeddingModel, hashing_model
from rowloom.operators.joins import join_dimension
from rowloom.operators.merging import MergeRule
from rowloom.operators.ordering import with_ordinal
from rowloom.plans.question_export import QuestionExport
from rowloom.similarity.index import IndexStore, train_layout
from rowloom.sources.tables import load_table
from rowloom.sources.versioned import VersionedTable
from tests.support import collect_sorted_rows, inject_task_failures
from tests.vector_support import make_clustered_vectors, make_corpus


def test_row_numbering_has_no_gaps_or_duplicates(spark):
    numbered_df = with_ordinal(
        inject_task_failures(spark.range(500, numPartitions=3)), [F.desc("id")]
    )
    assert collect_sorted_rows(numbered_df) == [(n, 499 - n) for n in range(500)]


def test_salted_join_preserves_all_rows(spark, either_strategy):
    facts_df = spark.range(600, numPartitions=3).withColumn(
        "key", F.least("id", F.lit(50))
    )
    joined_df = join_dimension(
        inject_task_failures(facts_df), spark.range(51).toDF("key"), "key"
    )
    assert collect_sorted_rows(joined_df.select("id", "key")) == collect_sorted_rows(
        facts_df
    )


def test_merge_counts_each_row_exactly_once(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for n_rows in (40, 20):
        increments_df = spark.range(n_rows, numPartitions=2).withColumn(
            "n", F.lit(1).cast("bigint")
        )
        table.merge(
            inject_task_failures(increments_df), MergeRule(["id"], totals={"n": "sum"})
        )
    assert collect_sorted_rows(table.read()) == [
        (n, 2 if n < 20 else 1) for n in range(40)
    ]


def test_export_writes_each_line_exactly_once(spark, small_dir, tmp_path):
    def flaky_connect():
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor was lost")
        return hashing_model(8).connect()

    def run_export(name, model):
        export = QuestionExport(spark, str(tmp_path / name), model, chunk_size=20)
        export.run(load_table(spark, small_dir, "questions"))
        return collect_sorted_rows(export.lines())

    assert (
        run_export("lossy", EmbeddingModel(flaky_connect, 8))
        == run_export("calm", hashing_model(8))
        != []
    )


def test_index_stores_each_record_exactly_once(spark, tmp_path):
    corpus_df = inject_task_failures(
        make_corpus(spark, make_clustered_vectors(300, 8)).coalesce(2)
    )
    layout = train_layout(corpus_df, 8, leaf_size=50)
    index = IndexStore(spark, str(tmp_path)).build("main", corpus_df, layout)
    assert collect_sorted_rows(index.read().select("id")) == [(n,) for n in range(300)]
