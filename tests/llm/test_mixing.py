"""Test mixing sources to target weights."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rowloom.llm.mixing import Mixer
from rowloom.llm.queries import plan_training_mix, source_mix
from rowloom.sources.tables import load_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows

SCHEMA = "doc_id bigint, source string, text string"


def reference_allocation(sizes, weights, budget, max_repeats):
    targets, remaining = {}, set(sizes)
    while True:
        scale = (budget - sum(targets.values())) / (
            sum(weights[s] for s in remaining) or 1
        )
        capped = {s for s in remaining if scale * weights[s] > max_repeats * sizes[s]}
        if not capped:
            return targets | {s: scale * weights[s] for s in remaining}
        targets |= {s: max_repeats * sizes[s] for s in capped}
        remaining -= capped


def weights_table(spark, weights):
    return table(spark, weights.items(), "source string, weight int")


def test_thresholds_match_hash_sort_and_mixes_are_nested(spark, either_strategy):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "warm", "tiny", None, "unwanted"], [70, 20, 1, 5, 4], k=20_000
    )
    rows = [(n, source, rng.randrange(50)) for n, source in enumerate(sources)]
    mixer = Mixer(
        table(spark, rows, "doc_id bigint, source string, n int"), F.col("n"), seed=7
    )
    weights = {"hot": 2, "warm": 1, "tiny": 3, None: 1}
    budgets = [0.2 * mixer.total_size, 1.5 * mixer.total_size]
    sizes = dict(mixer.sources.collect())
    previous_copies = Counter()

    for budget, mix in zip(
        budgets, mixer.plan(weights_table(spark, weights), budgets, 2)
    ):
        targets = reference_allocation(sizes, defaultdict(int, weights), budget, 2)
        sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(7), "doc_id"), 4)
        cumulative_sizes = Counter()
        for row in mix.count_copies(mixer.sizes).orderBy(sort_key).collect():
            epochs, remainder = divmod(
                int(targets[row.source] + 0.5), sizes[row.source]
            )
            assert abs(row.target - targets[row.source]) < 1e-6
            if row.size:
                assert row.copies == epochs + (
                    cumulative_sizes[row.source] + row.size / 2 < remainder
                )
            assert row.copies >= previous_copies[row.doc_id]
            cumulative_sizes[row.source] += row.size
            previous_copies[row.doc_id] = row.copies
        assert cumulative_sizes == sizes


def test_training_mix_is_within_tolerance_of_targets(spark, sample_dir):
    docs = {
        row.doc_id: row for row in load_table(spark, sample_dir, "documents").collect()
    }
    by_source = defaultdict(list)
    for row in source_mix(spark, sample_dir).collect():
        assert row.size == len(split_words(docs[row.doc_id].text))
        assert row.taken in (0, row.size, 2 * row.size)
        by_source[docs.pop(row.doc_id).source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(sizes))}
    targets = reference_allocation(sizes, weights, 1.5 * sum(sizes.values()), 2)
    assert not docs
    for source, rows in by_source.items():
        assert (rows[0].source_size, rows[0].target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        abs_error = abs(sum(row.taken for row in rows) - targets[source])
        assert abs_error <= max(row.size for row in rows) / 2 + 0.5


def test_excludes_boundary_document_on_tie(spark):
    docs = table(spark, [(1, "a", "w x y z")], SCHEMA)
    mixes = Mixer(docs).plan(weights_table(spark, {"a": 1}), [0, 2, 3, 6, 7, 100], 2)
    assert [mix.take(docs).count() for mix in mixes] == [0, 0, 1, 1, 2, 2]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (3, "b", "word " * 200_000),
        (None, None, "x y"),
    ]
    docs = add_conflicting_columns(
        table(spark, [*rows, (4, None, "z"), (4, None, "z")], SCHEMA), "copies"
    )
    mix = plan_training_mix(Mixer(docs))
    assert collect_sorted_rows(
        mix.count_copies(docs).select("doc_id", "source_size", "target", "copies")
    ) == [
        (None, 4, 8, 2),
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 200_000, 299_998, 1),
        *[(4, 4, 8, 2)] * 2,
    ]
    sampled = mix.take(docs)
    assert sampled.columns == docs.columns and sampled.count() == 7
    assert_conflicting_columns_preserved(sampled)
    assert plan_training_mix(Mixer(docs.limit(0))).take(docs.limit(0)).collect() == []
