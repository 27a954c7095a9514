"""Test nearest-centroid language identification. The languages defined here are synthetic."""

import numpy as np
import pytest

from rowloom.llm.language import (
    NgramCounter,
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from rowloom.llm.queries import language_id
from rowloom.session import BROADCAST_BUDGET_KEY
from rowloom.sources.tables import load_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    random_sentence,
    table,
    texts_table,
    add_conflicting_columns,
)
from tests.support import configured, collect_sorted_rows

# The second language is written in two scripts.
ALPHABETS = [("first", "abcdefg"), ("second", "ehijklm"), ("second", "абвгдеж")]
SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, random_sentence(40, n, alphabet))
        for lang, alphabet in ALPHABETS
        for n in range(40)
    ]
    invalid_rows = [
        (None, random_sentence(40, 1, "xyz")),
        ("blank", None),
        ("digits", "123 456"),
    ]
    return add_conflicting_columns(
        table(spark, rows + invalid_rows + rows[:1] * 50, SCHEMA)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def predict(spark, model, texts):
    predictions = identify_languages(texts_table(spark, enumerate(texts)), model)
    return predictions.orderBy("doc_id").drop("doc_id", "text").collect()


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    predictions = language_id(spark, sample_dir)
    rows = predictions.join(
        load_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    held_out = [row for row in rows if row.held_out]
    assert 0.2 < len(held_out) / len(rows) < 0.3 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.97
    assert np.mean([row.rejected for row in held_out]) <= 0.05


def test_fits_separate_centroids_per_script(spark, labelled, model):
    assert (
        set(model.languages) == {"first", "second"}
        and model.languages.count("second") > 1
    )
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)
    texts = [random_sentence(400, 99, alphabet).upper() for _, alphabet in ALPHABETS]
    multi_centroid = predict(spark, model, texts)
    single_centroid = predict(
        spark,
        fit_language_model(labelled, TrainingConfig(centroids_per_language=1)),
        texts,
    )
    assert [row.lang_pred for row in multi_centroid] == [lang for lang, _ in ALPHABETS]
    assert all(
        multi.score > single.score
        for multi, single in zip(multi_centroid[1:], single_centroid[1:])
    )


def test_rejects_unknown_language_by_centroid_distance(spark, model):
    for row in predict(
        spark,
        model,
        [random_sentence(40, 1, "αβγδεζη"), random_sentence(40, 1, "aqrstuvw")],
    ):
        assert (row.lang_pred, row.rejected) == ("und", True)
        assert row.nearest_lang in model.languages


def test_model_is_independent_of_partitioning_and_duplicates(labelled):
    config = TrainingConfig(max_texts_per_language=10)
    models = [fit_language_model(df, config) for df in (labelled, labelled.distinct())]
    assert np.array_equal(models[0].centroids, models[1].centroids)


def test_chunking_preserves_ngram_counts(monkeypatch):
    text = random_sentence(500, 1)
    expected = NgramCounter(1 << 12)(text)
    monkeypatch.setattr("rowloom.llm.language._PIECE_CHARS", 7)
    assert all(map(np.array_equal, NgramCounter(1 << 12)(text), expected))


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit_language_model(
        table(spark, [("b", "same text"), ("a", "same text")], SCHEMA)
    )
    assert predict(spark, tied_model, ["same text"])[0].lang_pred == "a"


def test_raises_when_model_exceeds_broadcast_budget(spark, labelled):
    with configured(spark, {BROADCAST_BUDGET_KEY: 1000}), pytest.raises(
        ValueError, match="budget"
    ):
        fit_language_model(labelled)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    long_text = random_sentence(1000, 1, "abcdefg") + random_sentence(
        300_000, 2, "абвгдеж"
    )
    rows = [
        (None, random_sentence(40, 77, "abcdefg")),
        (1, None),
        (2, ""),
        *[(3, "12 _ 🌰 ́")] * 2,
        (4, long_text),
    ]
    docs = add_conflicting_columns(texts_table(spark, rows), "score", "lang")
    predictions = identify_languages(docs, model)
    assert collect_sorted_rows(
        predictions.selectExpr("doc_id", "nearest_lang", "score = 0")
    ) == [
        (None, "first", False),
        *[(n, "und", True) for n in (1, 2, 3, 3)],
        (4, "second", False),
    ]
    assert_conflicting_columns_preserved(predictions)
    assert identify_languages(docs.limit(0), model).collect() == []
    empty_model = fit_language_model(docs.limit(0))
    assert tuple(predict(spark, empty_model, ["abc"])[0]) == ("und", 0, True, "und")
