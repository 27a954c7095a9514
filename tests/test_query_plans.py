"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest

from rowloom.operators.documents import embed_passages
from rowloom.plans import chat, movies, numeric, people, questions, ratings
from rowloom.plans.documents import batch_requests
from rowloom.recipes import tabular
from rowloom.session import get_parallelism
from rowloom.sources.tables import load_table, replace_parquet, repartition_small_input
from tests.support import physical_plan


def scanned_columns(df):
    """Return the columns read by each Parquet scan in the physical plan."""
    scans = re.findall(r"FileScan parquet \[(.*?)\]", physical_plan(df))
    return sorted(re.sub(r"#\w+", "", scan) for scan in scans)


def test_clean_people_runs_in_one_stage_without_python_udfs(spark, small_dir):
    plan = physical_plan(people.clean_people(load_table(spark, small_dir, "people")))
    assert "Exchange" not in plan and "Python" not in plan and plan.startswith("*(1)")


def test_ratings_are_aggregated_per_movie_before_any_join(spark, small_dir):
    result_df = movies.genre_combination_ratings(spark, small_dir)
    aggregate_subplan = physical_plan(result_df).rpartition("partial_count(rating")[2]
    assert not re.search("Join|Exchange", aggregate_subplan.partition("FileScan")[0])
    assert scanned_columns(result_df) == [
        "movie_id",
        "movie_id,rating",
        "movie_id,title,genres",
    ]


def test_validation_scans_each_table_once(spark, small_dir):
    result_df = movies.movie_data_validation(spark, small_dir)
    assert len(scanned_columns(result_df)) == 3 and "Join" not in physical_plan(
        result_df
    )


def test_batch_requests_uses_one_shuffle(spark, small_dir):
    requests_df = batch_requests(load_table(spark, small_dir, "documents"))
    assert physical_plan(requests_df).count("Exchange") == 1


@pytest.mark.parametrize(
    "report",
    [
        questions.question_title_spot_check,
        tabular.sample_query_row,
        tabular.limit_offset_page,
    ],
)
def test_top_n_queries_avoid_global_sort(spark, small_dir, monkeypatch, report):
    monkeypatch.delattr("rowloom.operators.ordering.sort_with_positions")
    assert "rangepartitioning" not in physical_plan(report(spark, small_dir))


def test_distinct_counts_avoid_expand_operator(spark, small_dir):
    assert "Expand" not in physical_plan(ratings.rating_summary_stats(spark, small_dir))


@pytest.mark.parametrize(
    "report, condition",
    [
        (questions.question_page_query, "GreaterThan(score,0)"),
        (numeric.event_trigger_times, "GreaterThan(ts,2024-01-15T15:35)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_dir, report, condition):
    assert (
        condition
        in physical_plan(report(spark, small_dir)).partition("PushedFilters")[2]
    )


def test_daily_usage_prunes_messages_column_and_parses_json_once(spark, small_dir):
    usage_df = chat.aggregate_daily_usage(load_table(spark, small_dir, "chat_calls"))
    assert scanned_columns(usage_df) == ["call_id,sent_at,engine,response"]
    assert physical_plan(usage_df).count("parseJson") == 1


def test_embed_passages_avoids_shuffle(spark, small_dir):
    passages_df = embed_passages(load_table(spark, small_dir, "web_pages"))
    assert "Exchange" not in physical_plan(passages_df)


def test_input_is_repartitioned_only_when_it_has_too_few_files(
    spark, sample_dir, tmp_path
):
    documents_df = load_table(spark, sample_dir, "documents")
    for n_files, expect_shuffle in (
        (1, get_parallelism(spark) > 1),
        (get_parallelism(spark), False),
    ):
        stored_df = replace_parquet(
            documents_df.repartition(n_files), str(tmp_path / f"{n_files} files")
        )
        assert (
            "Exchange" in physical_plan(repartition_small_input(stored_df))
        ) == expect_shuffle
