"""Tests for line-level quality filtering. All spam and boilerplate samples are synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

from rowloom.llm.quality import (
    LINE_RULES,
    QualityRules,
    clean_documents,
    first_failed_rule,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    random_sentence,
    texts_table,
    add_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def measures(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def clean(spark, texts, *columns, rules=QualityRules()):
    cleaned_df = clean_documents(texts_table(spark, enumerate(texts)), rules)
    return [
        row[1:] for row in collect_sorted_rows(cleaned_df.select("doc_id", *columns))
    ]


def test_quality_metrics_match_python_reference(spark):
    rng = random.Random(0)
    tokens = ["a ", "b ", "A ", "\n", "\x0b", "\r\n", "#🌰", " ", " "]
    texts = [
        "".join(rng.choices(tokens, [9, 9, 1, 2, 1, 1, 1, 1, 1], k=n))
        for n in range(150)
    ]
    texts += [
        None,
        "",
        " \n \n",
        "a a a a a",
        "a a a a a a",
        random_sentence(100_000, 1) + " x y" * 50_000,
    ]
    assert clean(spark, texts, *MEASURES) == list(map(measures, texts))


def test_reports_first_failed_rule_per_line(spark):
    expected = {
        "Home | News | Sport | Weather": "navigation",
        "Shop > Garden > Hoses": "navigation",
        " Read more... ": "navigation",
        "© Acme. All rights reserved.": "boilerplate",
        "This site uses cookies.": "boilerplate",
        "a heading without an end": "punctuation",
        "see example.org for more": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "win### big$$$ today&&& here.": "punctuation",
        f"Their privacy policy was criticised {random_sentence(40, 1)}": None,
        f"{random_sentence(9, 2)} | {random_sentence(9, 3)} | {random_sentence(9, 4)}": None,
        'She said "it costs $5, or 10% less."': None,
        "Call us. +1 555 0100": None,
        "今日は晴れです。": None,
        " \t": None,
    }
    lines_df = texts_table(spark, enumerate(expected)).select(
        "text", first_failed_rule(F.col("text"))
    )
    assert dict(lines_df.collect()) == expected


def test_removes_failing_lines_and_rejects_documents_over_removal_threshold(spark):
    valid_text = random_sentence(30, 1)
    menu = "One | Two | Three"
    invalid_text = "\n".join(f"entry {n}" for n in range(60))
    texts = [
        f"{menu}\n{valid_text}\n\nAll rights reserved.\n{valid_text[::-1]}.",
        f"{valid_text}\n{invalid_text}",
    ]
    columns = "kept", "clean_text", *(f"n_{rule}_lines" for rule in LINE_RULES)
    assert clean(spark, texts, *columns) == [
        (True, f"{valid_text}\n\n{valid_text[::-1]}.", 1, 1, 0),
        (False, valid_text, 0, 0, 60),
    ]
    lenient_rules = QualityRules(require_sentence_end=False)
    assert clean(spark, texts[1:], "kept", rules=lenient_rules) == [(True,)]


def test_quality_thresholds_are_inclusive(spark):
    valid_text = random_sentence(20, 1)
    repeated_ngram = "a b c d e a b c d e "
    texts = [
        random_sentence(10, 1),
        random_sentence(9, 1),
        repeated_ngram + random_sentence(40, 2),
        repeated_ngram + random_sentence(39, 2),
    ]
    texts += [
        f"{valid_text}\n{'x' * (len(valid_text) - 1)}",
        f"{valid_text}\n{'x' * len(valid_text)}",
    ]
    assert clean(spark, texts, "kept") == [(True,), (False,)] * 3


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_text = random_sentence(12, 1)
    docs_df = texts_table(
        spark,
        [(None, valid_text), (1, None), (2, ""), (3, valid_text), (3, valid_text)],
    )
    cleaned_df = clean_documents(add_conflicting_columns(docs_df, "KEPT", "n_words"))
    assert collect_sorted_rows(
        cleaned_df.select("doc_id", "kept", "n_words", "clean_text")
    ) == [
        (None, True, 12, valid_text),
        (1, False, 0, ""),
        (2, False, 0, ""),
        *[(3, True, 12, valid_text)] * 2,
    ]
    assert_conflicting_columns_preserved(cleaned_df)
    assert clean_documents(docs_df.limit(0)).collect() == []
