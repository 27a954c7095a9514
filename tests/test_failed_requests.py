"""Tests that jobs persist every row affected by a failed request. All texts are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rowloom.cli import main
from rowloom.inference.embedding import WrongWidth
from rowloom.inference.models import EmbeddingModel, hashing_model
from rowloom.plans.pages import add_pages, search_vector_table, create_page_table
from rowloom.plans.questions import search_questions, spot_check_titles
from rowloom.plans.vectors import switch_model
from rowloom.sources.vector_store import VectorStore
from tests.support import collect_sorted_rows

LENGTH_LIMITED_MODEL = hashing_model(16, max_chars=20)
UNDECLARED_MODEL = replace(hashing_model(24), width=None)
TOO_LONG_TEXT = "this text is too long for the model"


@pytest.fixture
def questions(spark):
    title = (
        F.when(F.col("id") == 7, TOO_LONG_TEXT)
        .otherwise(F.concat(F.lit("t"), "id"))
        .alias("title")
    )
    count_cols = F.lit(1).alias("score"), F.col("id").alias("view_count")
    return spark.range(11).select("id", title, F.lit("body").alias("body"), *count_cols)


@pytest.fixture
def store(spark, tmp_path):
    return VectorStore(spark, str(tmp_path / "store"))


def searches(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "query_id bigint, text string")


def pages(spark, *rows):
    return spark.createDataFrame(list(rows), "fetch_id bigint, url string, html string")


def test_every_question_is_searched_or_quarantined(
    spark, questions, quarantined, caplog
):
    hits_df = search_questions(
        questions, searches(spark, "t1"), model=LENGTH_LIMITED_MODEL, n_matches=20
    )
    failed_rows = collect_sorted_rows(quarantined("failed-questions"))
    searched_ids = [row.id for row in hits_df.collect()]
    assert sorted([*searched_ids, *dict(failed_rows)]) == list(range(11))
    assert "over 20 characters" in dict(failed_rows)[7]
    assert f"Set aside {len(failed_rows)} failed questions" in caplog.text


def test_every_title_is_compared_or_quarantined(questions, quarantined):
    matches_df = spot_check_titles(questions, model=LENGTH_LIMITED_MODEL).select("id")
    failed_df = quarantined("failed-titles").select("id.id")
    assert collect_sorted_rows(matches_df.union(failed_df)) == [(n,) for n in range(11)]


def test_search_raises_on_dimension_mismatch(spark, questions):
    with pytest.raises(WrongWidth, match="width 15"):
        search_questions(
            questions,
            searches(spark, "t1"),
            model=replace(LENGTH_LIMITED_MODEL, width=15),
        )


def test_vector_table_appends_and_searches_without_reembedding_pages(
    spark, store, quarantined
):
    create_page_table(store, "pets", model=LENGTH_LIMITED_MODEL)
    assert (
        add_pages(
            pages(spark, (1, "one", "cats purr")),
            store,
            "pets",
            model=LENGTH_LIMITED_MODEL,
        )
        == 0
    )
    files = set(store.open("pets").read().inputFiles())
    assert (
        add_pages(
            pages(spark, (2, "two", TOO_LONG_TEXT)),
            store,
            "pets",
            model=LENGTH_LIMITED_MODEL,
        )
        == 1
    )
    table = store.open("pets")
    (failure,) = table.rejected().collect()
    assert (failure.id, failure.text) == (
        "2:0",
        TOO_LONG_TEXT,
    ) and "over 20" in failure.reason

    version = table.table.version()
    query_only_model = hashing_model(16, max_chars=4)
    results_df = search_vector_table(
        searches(spark, "CATS", None), store, "pets", model=query_only_model
    )
    assert collect_sorted_rows(results_df.select("rank", "id", "url")) == [
        (0, "1:0", "one"),
        (1, "1", None),
    ]
    assert collect_sorted_rows(quarantined("unsearchable-queries")) == [
        (1, "no_vector", None)
    ]
    assert table.table.version() == version and set(table.read().inputFiles()) == files


def test_switch_model_infers_dimension_and_rejects_mismatched_models(
    spark, store, quarantined
):
    def failing_connect():
        raise ConnectionError("the model is down")

    create_page_table(store, "pets", model=hashing_model(4))
    add_pages(
        pages(spark, (1, "one", TOO_LONG_TEXT)), store, "pets", model=hashing_model(4)
    )
    rows_before = collect_sorted_rows(store.open("pets").read())
    with pytest.raises(Exception, match="is down"):
        switch_model(store, "pets", EmbeddingModel(failing_connect))
    assert collect_sorted_rows(store.open("pets").read()) == rows_before

    migrated_table = switch_model(
        store, "pets", EmbeddingModel(LENGTH_LIMITED_MODEL.connect)
    )
    assert (
        migrated_table.width,
        migrated_table.table.properties["previous_width"],
    ) == (16, 4)
    assert collect_sorted_rows(
        migrated_table.read().select("id", F.array_size("vector"))
    ) == [("1", 16), ("1:0", None)]
    assert collect_sorted_rows(quarantined("failed-records").select("id", "text")) == [
        ("1:0", TOO_LONG_TEXT)
    ]
    with pytest.raises(ValueError, match="width 16, not 24"):
        search_vector_table(
            searches(spark, "cats"), store, "pets", model=UNDECLARED_MODEL
        )
    with pytest.raises(ValueError, match="width 16, not 4"):
        add_pages(pages(spark), store, "pets", model=hashing_model(4))


def test_cli_accepts_model_without_declared_dimension(spark, tmp_path, capsys):
    pages_path, queries_path, store_path, results_path = (
        str(tmp_path / name) for name in "abcd"
    )
    pages(spark, (1, "one", "dogs bark")).write.parquet(pages_path)
    searches(spark, "bark dogs").write.parquet(queries_path)
    model_args = ["--rate", "0", "--model", f"{__name__}:UNDECLARED_MODEL"]
    main(["add-pages", pages_path, store_path, "pets", "--rate", "0"])
    main(["switch-model", store_path, "pets", *model_args])
    main(["ask", store_path, "pets", queries_path, results_path, *model_args])
    assert capsys.readouterr().out == "24\n"
    assert collect_sorted_rows(spark.read.parquet(results_path))[0] == (
        0,
        0,
        "1:0",
        "one",
        "dogs bark",
        0.0,
    )
