"""Compare full-table queries with reference SQL and check their physical plans."""

import re

import pytest

from rowloom.llm import queries, queries_sql
from rowloom.llm.quality import clean_documents
from rowloom.sources.tables import load_table
from tests.support import assert_matches_sql, physical_plan

EXPECTED_SQL_BY_QUERY = {
    queries.warc_round_trip: queries_sql.WARC_ROUND_TRIP,
    queries.line_dedup: queries_sql.LINE_DEDUP,
    queries.jaccard_components: queries_sql.JACCARD_COMPONENTS,
    queries.exact_top_k: queries_sql.EXACT_TOP_K,
}


@pytest.mark.parametrize(
    "query", EXPECTED_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_sql(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    assert_matches_sql(result_df, EXPECTED_SQL_BY_QUERY[query], sample_dir)
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", physical_plan(result_df)
    )


def test_quality_metrics_match_sql(spark, sample_dir):
    result_df = queries.quality_rules(spark, sample_dir)
    assert_matches_sql(
        result_df.select(result_df.columns[:7]),
        queries_sql.QUALITY_MEASURES,
        sample_dir,
    )


def test_quality_rules_agree_with_labels(spark, sample_dir):
    quality_df = queries.quality_rules(spark, sample_dir).where("NOT base_failed")
    labelled_df = quality_df.join(load_table(spark, sample_dir, "labels"), "doc_id")
    pass_rates_df = (
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    pass_rate_by_label = dict(pass_rates_df.collect())
    assert pass_rate_by_label[1] >= 0.99 and pass_rate_by_label[0] <= 0.1


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.line_dedup, queries.quality_rules]
)
def test_query_uses_only_builtin_functions(spark, small_dir, query):
    assert not re.search(
        "Python|Pandas|Arrow|RDD", physical_plan(query(spark, small_dir))
    )


def test_quality_filter_evaluates_once_without_shuffle(spark, small_dir):
    plan = physical_plan(
        clean_documents(load_table(spark, small_dir, "documents")).where("kept")
    )
    assert "Exchange" not in plan and plan.count("split(") == 1
