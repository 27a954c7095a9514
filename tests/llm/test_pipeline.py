"""Test the corpus pipeline per stage and end to end. The low-quality texts are synthetic."""

from collections import Counter

import corpus_pipeline
from rowloom.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    random_sentence,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

FOOTER = "This sentence closes many of the documents."
LONG = "\n".join(random_sentence(200, 100 + n) for n in range(100))
TEXTS = [
    (None, random_sentence(30, 0)),
    (1, None),
    (2, ""),
    (3, "buy### now$$$ " * 20),
    (4, f"Home | News | Sport\n{random_sentence(50, 4)}\n{FOOTER}"),
    (5, f"{random_sentence(50, 5)}\n{FOOTER}"),
    (6, f"{random_sentence(50, 6)}\n{FOOTER}"),
    (7, f"{random_sentence(50, 5)} Again."),
    (8, random_sentence(40, 8)),
    (8, random_sentence(40, 8)),
    (9, LONG),
]


def documents(spark, texts):
    rows = [
        (doc_id, text, None, "long" if doc_id == 9 else None, None)
        for doc_id, text in texts
    ]
    return table(spark, rows, DOCUMENT_SCHEMA)


def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = add_conflicting_columns(documents(spark, TEXTS), "kept", "n_lines", "copies")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1] if results else docs, "")))
    filtered, cleaned, deduplicated, mixed = (
        collect_sorted_rows(r.select("doc_id", "text")) for r in results[:-1]
    )

    assert filtered == [
        TEXTS[0],
        (4, f"{random_sentence(50, 4)}\n{FOOTER}"),
        *TEXTS[5:],
    ]
    assert cleaned == [
        TEXTS[0],
        (4, random_sentence(50, 4)),
        (5, random_sentence(50, 5)),
        *TEXTS[6:],
    ]
    assert deduplicated == [*cleaned[:4], *TEXTS[-2:]]
    assert Counter(mixed) == {row: 1 if row[0] == 9 else 2 for row in deduplicated}
    assert collect_sorted_rows(results[-1].filter("n_tokens > 0").select("doc_id")) == [
        row[:1] for row in mixed
    ]
    for result in results[:-1]:
        assert result.dtypes == docs.dtypes
        assert result.filter("NOT n_chars <=> length(text)").isEmpty()
        assert_conflicting_columns_preserved(result)


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.collect() == [] and "token_ids" in tokens.columns
