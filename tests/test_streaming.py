"""Tests for streaming jobs with restarts, replayed batches and late or duplicate rows.

All people, pages, chat messages and malformed lines in this module are synthetic test data.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rowloom.cli import main
from rowloom.inference.chat import with_replies
from rowloom.inference.models import ChatModel, EmbeddingModel, hashing_model
from rowloom.inference.pacing import Quota
from rowloom.plans.movies import LINKS_SCHEMA, MOVIES_SCHEMA, RATINGS_SCHEMA
from rowloom.similarity.scoring import Ranking
from rowloom.sources.tables import load_table
from rowloom.sources.vector_lines import read_vector_folder
from rowloom.sources.versioned import VersionedTable
from rowloom.streaming.chat import CALLS_SCHEMA, start_chat_completion
from rowloom.streaming.documents import (
    DOCUMENTS_SCHEMA,
    read_failed_documents,
    start_document_export,
)
from rowloom.streaming.pages import PAGES_SCHEMA, read_passages, start_page_refresh
from rowloom.streaming.people import (
    read_cleaned_people,
    read_rejected_people,
    start_people_cleaning,
)
from rowloom.streaming.questions import (
    QUESTIONS_SCHEMA,
    open_export_ledger,
    start_question_export,
)
from rowloom.streaming.ratings import read_genre_ratings, start_genre_ratings
from rowloom.streaming.runner import (
    start_idempotent_updates,
    read_line_stream,
    read_parquet_stream,
)
from rowloom.streaming.vectors import (
    read_ingested_vectors,
    start_continuous_search,
    start_vector_ingest,
)
from tests.support import assert_matches_sql, collect_sorted_rows
from tests.vector_support import make_queries


class StreamingHarness:
    """Manage a streaming job's input and output directories and simulate crashes."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.inbox = str(root / "inbox")
        self.output = str(root / "output")
        (root / "inbox").mkdir()

    @property
    def table(self):
        return VersionedTable(self.spark, self.output)

    def deliver(self, schema, *rows):
        batch_df = self.spark.createDataFrame(list(rows), schema).coalesce(1)
        batch_df.write.mode("append").parquet(self.inbox)
        return read_parquet_stream(self.spark, self.inbox, schema, files_per_batch=1)

    def deliver_text(self, file_name, *lines):
        (self.root / "inbox" / file_name).write_text("\n".join(lines))
        return read_line_stream(self.spark, self.inbox, files_per_batch=1)

    def finish_and_crash(self, query):
        """Await the query, then delete its last checkpoint commit so a restart replays the batch."""
        query.awaitTermination()
        commits_dir = next(self.root.rglob("commits"))
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.fixture
def site(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def test_people_cleaning_processes_each_line_exactly_once(spark, site):
    header = "first_name,last_name,age,gender"
    site.deliver_text("a.csv", header, "Ada,Q,30,F", 'bad"quote,Q,1,M')
    lines = site.deliver_text("b.csv", header, "Ada,Q,30,F")
    site.finish_and_crash(start_people_cleaning(lines, site.output))
    lines = site.deliver_text("c.csv", header, "", "Leo,,x,M")
    start_people_cleaning(lines, site.output).awaitTermination()

    cleaned = [
        row[1:] for row in collect_sorted_rows(read_cleaned_people(spark, site.output))
    ]
    assert cleaned == [(2, 30, "Female", "Ada Q")] * 2 + [(3, None, "Male", None)]
    rejected = read_rejected_people(spark, site.output).select(
        "line_no", "line", "reason"
    )
    assert collect_sorted_rows(rejected) == [
        (2, "", "blank"),
        (3, 'bad"quote,Q,1,M', "bad_quoting"),
    ]


def test_genre_ratings_count_each_batch_exactly_once(spark, site):
    movies = spark.createDataFrame(
        [(1, "A (2001)", None), (2, "B (1999)", "War")], MOVIES_SCHEMA
    )
    links = spark.createDataFrame([(1, "1", 1), (1, "2", 2), (2, "3", 3)], LINKS_SCHEMA)
    ratings = site.deliver(RATINGS_SCHEMA, (1, 1, 5.0, 9), (1, 2, 1.0, 9))
    site.finish_and_crash(start_genre_ratings(ratings, movies, links, site.table))
    assert collect_sorted_rows(read_genre_ratings(site.table)) == [(None, 2, 5.0)]
    ratings = site.deliver(RATINGS_SCHEMA, (2, 1, 2.0, 0), (3, 1, None, 0))
    start_genre_ratings(ratings, movies, links, site.table).awaitTermination()
    assert collect_sorted_rows(read_genre_ratings(site.table)) == [(None, 4, 3.5)]


def test_question_export_deduplicates_and_retries_failures(spark, site):
    def start_query(value, *rows):
        model = EmbeddingModel(lambda: lambda texts: [[value]] * len(texts), 1)
        questions = site.deliver(QUESTIONS_SCHEMA, *rows)
        return start_question_export(questions, site.output, model=model)

    original = (1, "t", "b", 1, 5)
    edited = (1, "t", "edited", 1, 5)
    other = (2, "t", "b", 1, 5)
    site.finish_and_crash(
        start_query(1.0, original, original, (3, "t", "b", 0, 5), (4, None, "b", 1, 5))
    )
    site.finish_and_crash(start_query(float("nan"), other))
    start_query(2.0, (1, "t", "b", 7, 70), edited, other).awaitTermination()

    assert collect_sorted_rows(read_vector_folder(spark, site.output)) == [
        ("1", [1]),
        ("1", [2]),
        ("2", [2]),
    ]
    assert collect_sorted_rows(
        open_export_ledger(spark, site.output).rejected().select("id")
    ) == [(2,)]


def test_document_export_is_idempotent_and_counts_failures(spark, site):
    def start_query(*rows):
        documents = site.deliver(DOCUMENTS_SCHEMA, *rows)
        model = hashing_model(1, max_chars=3)
        quota = Quota(per_second=100)
        return start_document_export(documents, site.output, model=model, quota=quota)

    site.finish_and_crash(start_query((1, "a"), (2, None), (3, " ")))
    site.finish_and_crash(start_query((4, "b")))
    (last_query := start_query((5, "too long"))).awaitTermination()
    assert collect_sorted_rows(read_vector_folder(spark, site.output)) == [
        ("1", [1]),
        ("4", [1]),
    ]
    assert last_query.lastProgress.observedMetrics["embedding"].n_failed == 1
    (failure,) = read_failed_documents(spark, site.output).collect()
    assert failure[:2] == (5, "too long") and "over 3 characters" in failure.error


def test_stream_vacuums_old_versions(spark, site, monkeypatch):
    monkeypatch.setattr("rowloom.streaming.runner.KEPT_VERSIONS", 2)
    for n in range(4):
        stream_df = site.deliver("n int", (n,))
    table = site.table
    query = start_idempotent_updates(
        stream_df, table, lambda batch, properties: table.overwrite(batch, **properties)
    )
    query.awaitTermination()
    assert (
        collect_sorted_rows(table.read()) == [(3,)] and len(table.unused_folders()) == 1
    )


def test_stream_compacts_micro_batch_files(spark, site, monkeypatch):
    monkeypatch.setattr("rowloom.streaming.runner.BATCHES_PER_COMPACTION", 3)
    for n in range(4):
        stream_df = site.deliver("n int", (n,))
    table = site.table
    query = start_idempotent_updates(
        stream_df, table, lambda batch, properties: table.append(batch, **properties)
    )
    query.awaitTermination()
    assert (
        collect_sorted_rows(table.read()) == [(n,) for n in range(4)]
        and len(table.read().inputFiles()) == 2
    )


@pytest.mark.parametrize(
    "job, table, n_rows",
    [
        ("watch-chat", "chat_calls", "count(DISTINCT call_id)"),
        ("watch-pages", "web_pages", "count(DISTINCT url) FILTER (html NOTNULL)"),
    ],
)
def test_watch_command_is_idempotent(spark, site, small_dir, job, table, n_rows):
    load_table(spark, small_dir, table).write.parquet(f"{site.inbox}/monday")
    for _ in range(2):
        main([job, site.inbox, site.output, "--rate", "0"])
    output_df = site.table.read()
    count_df = output_df.agg(F.count_distinct(output_df[0]).alias("n"))
    assert_matches_sql(count_df, f"SELECT {n_rows} AS n FROM {table}", small_dir)
    assert site.table.properties == {"last_batch": 0}


def test_completed_chat_call_is_not_resent(site):
    def start_query(reply, *call_ids):
        response = {"choices": [{"message": {"content": reply}}]}
        model = ChatModel(lambda: lambda engine, messages: response)
        calls = [(n, datetime(2024, 1, 1), None, [("user", "hello")]) for n in call_ids]
        return start_chat_completion(
            site.deliver(CALLS_SCHEMA, *calls), site.table, model=model
        )

    site.finish_and_crash(start_query("early", 1, 1))
    start_query("late", 1, 2).awaitTermination()
    replies = with_replies(site.table.read()).select("call_id", "reply")
    assert collect_sorted_rows(replies) == [(1, "early"), (2, "late")]


def test_page_refresh_keeps_only_passages_from_latest_successful_fetch(site):
    def start_query(*fetches):
        rows = [(day, url, datetime(2024, 1, day), html) for day, url, html in fetches]
        pages = site.deliver(PAGES_SCHEMA, *rows)
        return start_page_refresh(pages, site.table, model=hashing_model(4))

    long_text = "word " * 300
    site.finish_and_crash(
        start_query(
            (5, "shrinks", long_text), (6, "empties", long_text), (7, "fails", "kept")
        )
    )
    refetches = (8, "shrinks", "short"), (9, "empties", "<p>"), (10, "fails", None)
    site.finish_and_crash(start_query(*refetches))
    start_query((1, "shrinks", "late"), (2, "empties", "late")).awaitTermination()
    passages = read_passages(site.table).select("url", "fetch_id", "chunk_no", "text")
    assert collect_sorted_rows(passages) == [
        ("fails", 7, 0, "kept"),
        ("shrinks", 8, 0, "short"),
    ]


def test_failed_refresh_keeps_existing_passages_and_can_be_retried(site):
    def run_refresh(day, html, max_chars):
        pages = site.deliver(PAGES_SCHEMA, (day, "url", datetime(2024, 1, day), html))
        start_page_refresh(
            pages, site.table, model=hashing_model(1, max_chars)
        ).awaitTermination()
        return collect_sorted_rows(read_passages(site.table).select("text", "vector"))

    assert run_refresh(1, "old", 3) == run_refresh(2, "newer", 3) == [("old", [1])]
    assert (
        "over 3 characters"
        in site.table.rejected().filter("text = 'newer'").first().reason
    )
    assert run_refresh(2, "newer", 9) == [("newer", [1])]


def test_vector_ingest_keeps_last_valid_line_when_files_arrive_out_of_order(site):
    def start_query(file_name, *values):
        lines = [f'{{"id": "a", "embedding": ["{value}"]}}' for value in values]
        return start_vector_ingest(
            site.deliver_text(file_name, *lines), site.table, width=1
        )

    site.finish_and_crash(start_query("2.json", 3, 4, "nan"))
    start_query("1.json", 1, 1, 2).awaitTermination()
    assert collect_sorted_rows(read_ingested_vectors(site.table).drop("file_name")) == [
        ("a", [4], 2, 5)
    ]
    rejected = site.table.rejected().select("line_no", "line", "reason")
    assert collect_sorted_rows(rejected) == [
        (3, '{"id": "a", "embedding": ["nan"]}', "bad_component")
    ]


def test_continuous_search_updates_top_k_as_records_arrive(spark, site):
    schema = "id bigint, vector array<float>"
    queries = make_queries(spark, [[1.0]])
    corpus = site.deliver(schema, (5, [2.0]), (6, [1.0]), (7, [0.0]))
    site.finish_and_crash(
        start_continuous_search(corpus, queries, Ranking(2), site.table)
    )
    streaming_query = start_continuous_search(
        corpus, queries, Ranking(2), site.table, every="0 seconds"
    )
    try:
        site.deliver(schema, (1, [1.0]), (2, [-1.0]))
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert collect_sorted_rows(site.table.read()) == [(0, 0, 5, 2.0), (0, 1, 1, 1.0)]
