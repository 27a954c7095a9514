"""Tests for jobs that read or write files, mostly run through the CLI.

All people, movies, pages and chat turns are synthetic.
"""

import csv
import json
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowloom.cli import main
from rowloom.inference.models import EmbeddingModel, hashing_model
from rowloom.plans.movie_folder import MovieFolderTables, summarize_loaded_movies
from rowloom.plans.movies import MOVIES_SCHEMA
from rowloom.plans.question_export import QuestionExport
from rowloom.plans.ratings import export_active_users
from rowloom.plans.vectors import mark_superseded
from rowloom.recipes.columns import vector_to_json
from rowloom.recipes.tabular import sort_desc
from rowloom.recipes.tabular_sql import SORT_DESC
from rowloom.sources.series import linspace
from rowloom.sources.tables import load_table
from rowloom.sources.vector_lines import check_vector_folder, read_vector_folder
from rowloom.sources.versioned import VersionedTable
from tests.support import configured, collect_sorted_rows, run_sql
from tests.vector_support import passage_vectors

NARROW_MODEL = hashing_model(32)


def run(*args):
    main([str(arg) for arg in args])


@pytest.fixture
def questions(spark):
    """Return 23 questions with view counts decreasing by id and a null body for id 6."""
    body = F.when(F.col("id") != 6, F.concat(F.lit("word"), F.col("id"))).alias("body")
    views = (100 - F.col("id")).alias("view_count")
    title = F.lit("title").alias("title")
    score = F.lit(1).alias("score")
    return spark.range(23).select("id", title, body, score, views)


def chunk_files(folder):
    return sorted(folder.glob("chunk_id=*/part-*"))


def test_clean_people_is_idempotent(spark, tmp_path, caplog):
    source = tmp_path / "people.csv"
    output = tmp_path / "people"
    source.write_text(
        'first_name,last_name,age,gender\nAda,"Q ""X"", Jr", 30 ,F\nLeo,,30.5,m\n'
    )
    for _ in range(2):
        run("clean-people", source, output)
    expected = [(None, "Unknown", None), (30, "Female", 'Ada Q "X", Jr')]
    assert collect_sorted_rows(spark.read.parquet(str(output))) == expected
    assert "age: integer" in caplog.text and "30 | Female" in caplog.text


def test_clean_people_parses_multiline_fields_and_quarantines_short_records(
    spark, tmp_path, quarantined
):
    source = tmp_path / "people.csv"
    output = tmp_path / "people"
    source.write_text('gender,age,first_name,last_name\nM,31,"A\nB",C\nF,2\n')
    run("clean-people", source, output)
    cleaned_df = spark.read.parquet(str(output)).select("age", "gender", "full_name")
    assert collect_sorted_rows(cleaned_df) == [(31, "Male", "A\nB C")]
    assert collect_sorted_rows(quarantined("malformed-people").select("record")) == [
        ("F,2",)
    ]


def test_genre_ratings_resolves_columns_by_name_and_quarantines_bad_values(
    spark, tmp_path, quarantined
):
    (tmp_path / "movies").write_text(
        "genres,title,movieId\nWar,A (2001),1\nDrama,B (2002),2"
    )
    (tmp_path / "links").write_text("movieId,imdbId,tmdbId\n1,1,1\n2,2,2")
    ratings_dir = create_folder_with_files(
        tmp_path, a=["movieId,userId,rating,timestamp", "1,2,4,9", "1,2,four,9"]
    )
    args = (
        "genre-ratings",
        tmp_path / "movies",
        ratings_dir,
        tmp_path / "links",
        tmp_path / "out",
    )
    run(*args)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("War", 4)
    ]
    assert collect_sorted_rows(quarantined("malformed-ratings").select("record")) == [
        ("1,2,four,9",)
    ]
    create_folder_with_files(tmp_path, b=["userId,movieId,rating,timestamp", "1,2,4,9"])
    with pytest.raises(Exception, match="header"):
        run(*args)
    create_folder_with_files(tmp_path, a=["film,userId,rating,timestamp"], b=[])
    with pytest.raises(ValueError, match="needs each of"):
        run(*args)


def test_load_movies_detects_each_file_schema_from_its_header(spark, tmp_path):
    folder = create_folder_with_files(
        tmp_path,
        a=[
            "rating,note,movieId,userId",
            "4,x,1,07",
            "3.5,,1,7",
            "4.,x,1,7",
            "4,x,2,",
            "5,x,3,8",
        ],
        b=[
            "title,movieId,genres",
            '"Old, The",1,War',
            ",1,Drama",
            'bad"quote,4,War',
            "short,5",
        ],
        c=['"tmdbId",imdbId,movieId', ",007,9", "1,1,x"],
        d=["movieId,movieId,title,genres", "1,1,Twice,War"],
    )
    run("load-movies", folder, tmp_path / "out")
    tables = MovieFolderTables(
        *(
            spark.read.parquet(f"{tmp_path}/out/{name}")
            for name in MovieFolderTables._fields
        )
    )
    movies_df = spark.createDataFrame(
        [(1, "Stored", "Comedy"), (3, "Kept", None)], MOVIES_SCHEMA
    )
    assert collect_sorted_rows(summarize_loaded_movies(tables, movies_df)) == [
        (1, None, "Drama", None, None, 2, 1, 3.75),
        (3, "Kept", None, None, None, 1, 1, 5.0),
        (9, None, None, "007", None, 0, 0, None),
    ]
    reasons = [
        "bad_rating",
        "bad_user_id",
        "bad_quoting",
        "wrong_field_count",
        "bad_movie_id",
    ]
    assert [row[-1] for row in collect_sorted_rows(tables.quarantine)] == reasons
    assert collect_sorted_rows(tables.refused_files.select("header")) == [
        ("movieId,movieId,title,genres",)
    ]


def test_genre_ratings_from_three_files(spark, tmp_path):
    tables = {
        "movies": [
            ("movieId", "title", "genres"),
            (1, "Paper Kite (2004)", "Comedy|Drama"),
            (2, "Café, Le (2010)", "Comedy|Drama"),
            (3, "Threshold (2000)", "Drama"),
            (4, "Harbour (Le Port) (2005)", "Drama"),
            (7, "Orphan Reel (2012)", "Drama"),
            (8, "Late Train (2001)", "Drama"),
        ],
        "ratings": [("userId", "movieId", "rating", "timestamp")]
        + [
            (1, *pair, 9)
            for pair in [(1, 4), (1, 5), (2, 1.5), (3, 5), (4, 5), (7, 5), (8, 2)]
        ],
        "links": [("movieId", "imdbId", "tmdbId")]
        + [(n, "007", "") for n in (1, 2, 3, 4, 8)],
    }
    for name, rows in tables.items():
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(rows)
    run("genre-ratings", *(tmp_path / name for name in tables), tmp_path / "out")
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(output_df) == [("Comedy|Drama", 3.5), ("Drama", 2)]


def create_folder_with_files(parent, **files):
    (folder := parent / "delivered").mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text("\n".join(lines))
    return folder


def test_reloading_tags_overwrites_rows_and_quarantine(spark, tmp_path, capsys):
    header = "userId,movieId,tag,timestamp"
    output = tmp_path / "tags"
    run(
        "load-tags",
        create_folder_with_files(
            tmp_path, a=[header, "1,2,old,5", "1,2,x,99999999999999"]
        ),
        output,
    )
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        run(
            "load-tags",
            create_folder_with_files(tmp_path, a=[header, '1,2,"so, so",60']),
            output,
        )
    assert (
        capsys.readouterr().out
        == "1 lines accepted, 1 rejected\n1 lines accepted, 0 rejected\n"
    )
    stored_df = spark.read.parquet(str(output)).select("line_no", "tag", "tagged_at")
    assert collect_sorted_rows(stored_df) == [(2, "so, so", datetime(1970, 1, 1, 0, 1))]


def test_late_arriving_data_does_not_overwrite_newer_rating(spark, tmp_path):
    table_path = tmp_path / "current"
    quarantine_path = tmp_path / "quarantine"
    for lines in (
        ["1,1,4.0,200", "1,2,1.0,200"],
        ["1,1,0.5,100", "1,2,2.5,300", "1,3,four,1"],
    ):
        run(
            "merge-ratings",
            create_folder_with_files(tmp_path, a=["header", *lines]),
            table_path,
            quarantine_path,
        )
    run("compact", table_path)
    current_df = VersionedTable(spark, str(table_path)).read()
    assert collect_sorted_rows(current_df.select("movie_id", "rating")) == [
        (1, 4.0),
        (2, 2.5),
    ]
    assert [row.line for row in spark.read.parquet(str(quarantine_path)).collect()] == [
        "1,3,four,1"
    ]


def test_load_vectors_quarantines_every_invalid_line(spark, tmp_path):
    def make_line(*components):
        return json.dumps({"id": "a", "embedding": components})

    folder = create_folder_with_files(
        tmp_path,
        a=[make_line("1"), "", make_line(), ""],
        b=[make_line("2"), make_line(), make_line("nan")],
    )
    run("load-vectors", folder, tmp_path / "out", "--width", 1)
    accepted_df = spark.read.parquet(f"{tmp_path}/out/accepted=true")
    assert collect_sorted_rows(accepted_df.select("id", "embedding")) == [("a", [2])]
    reason_counts_df = (
        spark.read.parquet(f"{tmp_path}/out/accepted=false").groupBy("reason").count()
    )
    assert collect_sorted_rows(reason_counts_df) == [
        ("bad_component", 1),
        ("blank", 1),
        ("wrong_width", 2),
    ]


def test_value_outside_float32_range_is_valid_but_not_loadable(spark, tmp_path):
    folder = create_folder_with_files(
        tmp_path, a=[json.dumps({"id": "a", "embedding": [n]}) for n in ("1", "1e39")]
    )
    validated_df = check_vector_folder(spark, str(folder), 1)
    assert collect_sorted_rows(validated_df.select("line_no", "status")) == [
        (1, "ok"),
        (2, "out_of_range"),
    ]
    assert collect_sorted_rows(
        mark_superseded(validated_df).select("line_no", "status")
    ) == [(1, "superseded"), (2, "ok")]


def test_active_users_export_is_sorted_across_files(spark, small_dir, tmp_path):
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        export_active_users(load_table(spark, small_dir, "ratings"), str(tmp_path))
    files = [path.read_text().splitlines() for path in sorted(tmp_path.glob("part-*"))]
    pairs = [
        tuple(map(int, line.split(",")[:2])) for lines in files for line in lines[1:]
    ]
    assert len(files) > 1 and pairs == sorted(pairs)
    assert {lines[0] for lines in files} == {"userId,movieId,rating,timestamp"}


def test_resumed_export_matches_uninterrupted_export(spark, questions, tmp_path):
    def make_export(name):
        return QuestionExport(spark, str(tmp_path / name), NARROW_MODEL, chunk_size=5)

    make_export("whole").run(questions)
    assert make_export("resumed").run(questions, max_chunks=2).n_finished == 2
    finished_mtimes = {
        path: path.stat().st_mtime_ns for path in chunk_files(tmp_path / "resumed")
    }
    # Simulate a crash that leaves the third chunk partially written.
    (tmp_path / "resumed" / "chunk_id=2").mkdir()
    (tmp_path / "resumed" / "chunk_id=2" / "part-0.json").write_text(
        '{"id":"10","embed'
    )
    progress = make_export("resumed").run(questions.filter("false"))

    baseline_files, resumed_files = (
        chunk_files(tmp_path / name) for name in ("whole", "resumed")
    )
    assert (
        progress.n_finished,
        progress.n_chunks,
        progress.width,
        len(resumed_files),
    ) == (5, 5, 32, 5)
    assert [path.read_text() for path in resumed_files] == [
        path.read_text() for path in baseline_files
    ]
    assert {
        path: path.stat().st_mtime_ns for path in resumed_files[:2]
    } == finished_mtimes
    report = collect_sorted_rows(make_export("resumed").chunk_report())
    assert report[1:3] == [(1, 1, 5, 4, 5, 9), (2, 2, 5, 5, 10, 14)]
    with pytest.raises(ValueError, match="began with"):
        QuestionExport(
            spark, str(tmp_path / "resumed"), NARROW_MODEL, chunk_size=6
        ).run(questions)


def test_failed_request_drops_only_its_own_lines(spark, questions, tmp_path):
    def embed(texts):
        return [] if "title\nword4" in texts else [[len(texts)]] * len(texts)

    model = EmbeddingModel(lambda: embed, 1)
    export = QuestionExport(
        spark, str(tmp_path), model, chunk_size=8, request_size=3, max_rows=10
    )
    assert export.run(questions).n_failed == 3
    first_request_rows = [(0, n + 1, str(n), [3]) for n in range(3)]
    later_request_rows = [(0, 4, "7", [1]), (1, 1, "8", [2]), (1, 2, "9", [2])]
    assert (
        collect_sorted_rows(export.lines()) == first_request_rows + later_request_rows
    )


def test_backfill_adds_only_rows_from_failed_requests(spark, questions, tmp_path):
    def embed(texts):
        return [] if "title\nword4" in texts else [[len(texts)]] * len(texts)

    export = QuestionExport(
        spark, str(tmp_path), EmbeddingModel(lambda: embed, 1), chunk_size=20
    )
    export.run(questions, max_chunks=1)
    with pytest.raises(ValueError, match="not finished"):
        export.backfill()
    assert export.run(questions).n_failed == 5
    exported_lines = collect_sorted_rows(export.lines())
    assert [export.backfill() for _ in range(2)] == [1, 1]
    assert collect_sorted_rows(export.failures().drop("error")) == [
        (4, 4, "title\nword4")
    ]

    recovered_rows = [(str(n), [1]) for n in range(4)]
    expected = sorted([line[2:] for line in exported_lines] + recovered_rows)
    assert collect_sorted_rows(read_vector_folder(spark, str(tmp_path))) == expected
    assert collect_sorted_rows(export.lines()) == exported_lines


def test_backfill_recovers_failed_rows_that_share_an_exported_id(
    spark, questions, tmp_path
):
    def embed(texts):
        return (
            []
            if "title\nword2" in texts and len(texts) > 1
            else [[int(t[-1])] for t in texts]
        )

    export = QuestionExport(
        spark, str(tmp_path), EmbeddingModel(lambda: embed, 1), request_size=2
    )
    assert (
        export.run(questions.filter("id < 4").withColumn("id", F.lit(1))).n_failed == 2
    )
    assert export.backfill() == 0
    assert collect_sorted_rows(read_vector_folder(spark, str(tmp_path))) == [
        ("1", [n]) for n in range(4)
    ]


def test_chunk_without_vectors_overwrites_stale_output_with_empty_file(
    spark, questions, tmp_path
):
    # Simulate a crash that leaves stale output for the second chunk.
    (tmp_path / "chunk_id=1").mkdir()
    (tmp_path / "chunk_id=1" / "part-0.json").write_text(
        '{"id":"-1","embedding":["0.5"]}\n'
    )
    export = QuestionExport(spark, str(tmp_path), NARROW_MODEL, chunk_size=6)
    export.run(questions.filter("id <= 6"))
    assert [len(path.read_text().splitlines()) for path in chunk_files(tmp_path)] == [
        6,
        0,
    ]
    assert collect_sorted_rows(export.chunk_report())[1] == (1, 1, 1, 0, None, None)


def test_export_completes_when_no_question_has_text(spark, questions, tmp_path):
    export = QuestionExport(spark, str(tmp_path), NARROW_MODEL)
    progress = export.run(questions.filter("body IS NULL"))
    assert (progress.n_finished, progress.n_failed) == (
        1,
        0,
    ) and export.lines().isEmpty()


def test_question_export_and_index_commands_end_to_end(
    spark, questions, tmp_path, capsys
):
    source, export_path, store_path, queries_path, hits_path = (
        tmp_path / name for name in "abcde"
    )
    questions.write.parquet(str(source))
    queries_df = spark.createDataFrame(
        [(1, "WORD0 title")], "query_id int, text string"
    )
    queries_df.write.parquet(str(queries_path))
    model_args = ("--model", f"{__name__}:NARROW_MODEL")
    run(
        "export-questions",
        source,
        export_path,
        "--rate",
        100,
        "--chunk-size",
        10,
        *model_args,
    )
    run(
        "build-index",
        export_path,
        store_path,
        "forum",
        tmp_path / "quarantine",
        "--width",
        32,
    )
    run(
        "search-index",
        store_path,
        "forum",
        queries_path,
        hits_path,
        "--neighbors",
        1,
        *model_args,
    )
    assert collect_sorted_rows(spark.read.parquet(str(hits_path))) == [(1, 0, "0", 1.0)]

    run("list-indexes", store_path)
    assert capsys.readouterr().out == "forum\t32\t22\n"
    run("drop-index", store_path, "forum")
    assert f"{store_path}/forum/data/" in capsys.readouterr().out
    run("list-indexes", store_path)
    assert capsys.readouterr().out == ""


def test_retrieve_returns_matching_passage(spark, tmp_path):
    pages_path, queries_path, results_path = (tmp_path / name for name in "abc")
    spark.sql("""
        SELECT *, TIMESTAMP_NTZ '2024-01-01' AS fetched_at
        FROM VALUES (1, 'one', '<p>cats purr'), (2, 'two', '<p>dogs bark') t(fetch_id, url, html)
    """).write.parquet(str(pages_path))
    spark.createDataFrame(
        [(1, "bark dogs")], "query_id int, text string"
    ).write.parquet(str(queries_path))
    run(
        "retrieve",
        pages_path,
        queries_path,
        tmp_path / "store",
        "pets",
        results_path,
        "--rate",
        0,
    )
    assert collect_sorted_rows(spark.read.parquet(str(results_path)))[0] == (
        1,
        0,
        2,
        0,
        "two",
        "dogs bark",
        0.0,
    )


def test_chat_download_embed_and_report_commands(spark, small_dir, tmp_path, capsys):
    run("chat", f"{small_dir}/chat_calls.parquet", tmp_path / "responses", "--rate", 0)
    assert (
        spark.read.parquet(str(tmp_path / "responses"))
        .filter("response IS NOT NULL")
        .count()
    )
    spark.createDataFrame([("no scheme",)], "url string").write.parquet(
        str(tmp_path / "urls")
    )
    run("download-pages", tmp_path / "urls", tmp_path / "pages", "--rate", 50)
    assert "scheme" in spark.read.parquet(str(tmp_path / "pages")).first().error
    run("embed", f"{small_dir}/documents.parquet", tmp_path / "vectors", "--rate", 500)
    assert spark.read.parquet(str(tmp_path / "vectors")).filter("status = 'ok'").count()
    run("report", "plans.movies:movie_data_validation", small_dir)
    assert "rating_off_scale" in capsys.readouterr().out


@pytest.mark.parametrize("n_points", [0, 1, 2, 100])
def test_linspace_includes_exact_endpoints(spark, n_points):
    actual = [x for _, x in collect_sorted_rows(linspace(spark, 0.1, 0.7, n_points))]
    expected = np.linspace(0.1, 0.7, n_points).tolist()
    assert actual == pytest.approx(expected)
    assert actual[:1] + actual[-1:] == expected[:1] + expected[-1:]


def test_sort_desc_matches_sql_row_order(spark, awkward_dir):
    actual = sort_desc(spark, awkward_dir).toArrow()
    assert actual.to_pylist() == run_sql(SORT_DESC, awkward_dir).to_pylist()


def test_vector_to_json_serializes_values_as_strings(spark, awkward_dir):
    records = {
        key: json.loads(line)
        for key, line in vector_to_json(spark, awkward_dir).collect()
    }
    vectors = passage_vectors(awkward_dir)
    assert set(records) == set(vectors)
    for key, record in records.items():
        assert list(record) == ["id", "embedding"] and record["id"] == str(key)
        assert set(map(type, record["embedding"])) == {str}
        assert np.float32(record["embedding"]).tolist() == vectors[key].tolist()
