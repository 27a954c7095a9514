"""Test line deduplication across documents."""

import random
from collections import defaultdict

from rowloom.llm.line_dedup import drop_common_lines
from tests.llm.support import (
    ascii_lower,
    assert_conflicting_columns_preserved,
    texts_table,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

COMMON_LINE = "this line is on many pages"


def brute_force(rows):
    def normalise(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)
    max_id_by_line = {
        k: max(ids)
        for k, ids in doc_ids_by_line.items()
        if len(k) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_id_by_line.get(normalise(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def dedup(spark, rows):
    return collect_sorted_rows(drop_common_lines(texts_table(spark, rows)))


def test_matches_brute_force_on_random_documents(spark, either_strategy):
    rng = random.Random(0)
    lines = [
        COMMON_LINE,
        f"\t{COMMON_LINE.upper()}\r",
        f" {COMMON_LINE}",
        "",
        "🌰" * 19,
        "🌰" * 20,
    ]
    lines += [
        f"{case} number {n} of the rare ones"
        for n in range(150)
        for case in ("É", "é", "éA")
    ]
    weights = [30] * 6 + [1] * 450
    rows = [(n, "\n".join(rng.choices(lines, weights, k=n % 12))) for n in range(200)]
    assert dedup(spark, rows) == list(brute_force(rows))


def test_uses_document_frequency_and_keeps_all_occurrences_in_last_document(spark):
    repeated = "\n".join([COMMON_LINE] * 3)
    assert dedup(spark, [(1, repeated), (2, repeated)]) == [
        (1, repeated, 3, 0),
        (2, repeated, 3, 0),
    ]
    rows = [(1, repeated), (2, f"a\n{COMMON_LINE}\n\nb\n"), (3, repeated)]
    assert dedup(spark, rows) == [
        (1, "", 3, 3),
        (2, "a\n\nb\n", 5, 1),
        (3, repeated, 3, 0),
    ]


def test_preserves_line_order_in_long_text(spark):
    long_text = "\n".join(
        COMMON_LINE if n % 2 else f"own line {n}" for n in range(200_000)
    )
    rows = [(1, long_text), (2, COMMON_LINE), (3, COMMON_LINE)]
    assert dedup(spark, rows) == list(brute_force(rows))


def test_duplicate_rows_count_as_one_document(spark):
    assert [
        row[3]
        for row in dedup(spark, [(1, COMMON_LINE), (1, COMMON_LINE), (2, COMMON_LINE)])
    ] == [0, 0, 0]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, COMMON_LINE),
        (None, "x"),
        (1, None),
        (2, ""),
        (3, f"a\n{COMMON_LINE}"),
        (3, f"a\n{COMMON_LINE}"),
    ]
    docs = texts_table(spark, [*rows, (3, "b\nc"), (4, COMMON_LINE)])
    cleaned = drop_common_lines(add_conflicting_columns(docs, "N_LINES"))
    assert collect_sorted_rows(
        cleaned.select("doc_id", "text", "n_lines", "n_dropped")
    ) == [
        (None, "", 1, 1),
        (None, "x", 1, 0),
        (1, "", 1, 0),
        (2, "", 1, 0),
        *[(3, "a", 2, 1)] * 2,
        (3, "b\nc", 2, 0),
        (4, COMMON_LINE, 1, 0),
    ]
    assert_conflicting_columns_preserved(cleaned)
    assert dedup(spark, []) == []
