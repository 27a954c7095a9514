"""Test the Jaccard join, T-occurrence search and connected components against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowloom.llm.components import connected_components
from rowloom.llm.divide_skip import InvertedIndex, find_similar_set_pairs, merge_skip
from rowloom.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_components,
    find_similar_pairs,
)
from rowloom.llm.shingles import shingle_sets
from tests.llm.support import (
    ascii_lower,
    assert_conflicting_columns_preserved,
    random_sentence,
    table,
    texts_table,
    add_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows, inject_task_failures

SETS = st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=14)
SMALL_TILES = SimilarityConfig(stripe_sets=6)


def shingles(text):
    words = split_words(ascii_lower(text or ""))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_similar_pairs(sets, threshold_pct=80):
    pairs = combinations(enumerate(sets), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 100 * len(x & y) >= threshold_pct * len(x | y)
    ]


def reference_component_labels(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def flatten_sets(sets):
    return np.array([element for s in sets for element in s]), np.array(
        list(map(len, sets))
    )


def near_duplicate_groups():
    """Generate near duplicates of varying similarity, edit chains and texts sharing only a prefix."""
    rng, texts = random.Random(0), []
    for group_id, length in enumerate((12, 30, 60, 90, 200)):
        original = words = random_sentence(length, group_id).split()
        for step in range(36):
            words = list(words if group_id % 2 else original)
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randrange(3)] = [
                    f"edit{step % 9}"
                ] * rng.randrange(1, 3)
            texts.append(" ".join(words))
    texts += [
        f"{random_sentence(80, 99)} {random_sentence(n, 100 + n)}" for n in range(1, 40)
    ]
    rng.shuffle(texts)
    return texts


@given(sets=SETS, min_count=st.integers(1, 12), excluded=st.sets(st.integers(0, 12)))
def test_merge_skip_matches_brute_force_counts(sets, min_count, excluded):
    weights = [1 + n % 3 for n in range(len(sets))]
    counts = Counter(
        entry for s, weight in zip(sets, weights) for entry in list(s) * weight
    )
    eligible = bytearray(entry not in excluded for entry in range(13))
    expected = sorted(
        (entry, n) for entry, n in counts.items() if n >= min_count and eligible[entry]
    )
    assert (
        list(merge_skip(list(map(sorted, sets)), weights, min_count, eligible))
        == expected
    )


@given(sets=SETS, min_overlap=st.integers(1, 8))
def test_divide_skip_counts_overlaps_exactly(sets, min_overlap):
    actual = InvertedIndex(*flatten_sets(sets)).search(
        0, min_overlap, bytearray([0] + [1] * 13)
    )
    overlaps = [(other, len(sets[0] & sets[other])) for other in range(1, len(sets))]
    assert list(actual) == [pair for pair in overlaps if pair[1] >= min_overlap]


@settings(max_examples=300)
@given(sets=SETS, threshold_pct=st.sampled_from([30, 50, 80, 100]))
def test_tile_yields_all_edges_or_spanning_forest(sets, threshold_pct):
    tile = (*flatten_sets(sets), np.ones(len(sets), bool), threshold_pct)
    edges = brute_force_similar_pairs(sets, threshold_pct)
    assert (
        sorted(tuple(sorted(edge[:2])) for edge in find_similar_set_pairs(*tile))
        == edges
    )
    labels = np.arange(len(sets))
    spanning_edges = find_similar_set_pairs(*tile, labels)
    assert labels.tolist() == reference_component_labels(len(sets), edges)
    assert len(spanning_edges) == len(sets) - len(set(labels))


@given(st.lists(st.text("aAbÉé \n\x0b\x1c ", max_size=30), min_size=2, max_size=4))
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts):
    hashed = [
        set(hashes)
        for hashes in shingle_sets(pa.array(["skipped", *texts]).slice(1), 5)
    ]
    unhashed = list(map(shingles, texts))
    assert list(map(len, hashed)) == list(map(len, unhashed))
    assert len(hashed[0] & hashed[1]) == len(unhashed[0] & unhashed[1])


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((199, n) for n in range(100, 200)), (5, 5)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    roots = enumerate(reference_component_labels(300, edges))
    actual = connected_components(table(spark, edges, "a bigint, b bigint"))
    assert collect_sorted_rows(actual) == [
        (node, root) for node, root in roots if node != root
    ]


def test_components_match_brute_force_across_tiles_and_skewed_posting_lists(
    spark, either_strategy, monkeypatch
):
    monkeypatch.setattr("rowloom.llm.jaccard._SAMPLED_PER_SLICE", 6)
    texts = near_duplicate_groups()
    sets = list(map(shingles, texts))
    expected = zip(
        range(len(sets)),
        map(len, sets),
        reference_component_labels(len(sets), brute_force_similar_pairs(sets)),
    )
    actual = find_components(texts_table(spark, enumerate(texts)), SMALL_TILES)
    assert collect_sorted_rows(actual) == list(expected)


def test_finds_all_pairs_across_tiles_despite_task_failures(spark):
    texts = near_duplicate_groups()
    sets = list(map(shingles, texts))
    is_first = [sets.index(s) == n for n, s in enumerate(sets)]
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in brute_force_similar_pairs(sets)
        if is_first[a] and (is_first[b] or sets[a] == sets[b])
    ]
    docs = inject_task_failures(texts_table(spark, enumerate(texts)))
    assert collect_sorted_rows(find_similar_pairs(docs, SMALL_TILES)) == expected


@pytest.fixture
def odd_docs(spark):
    nine_words = "a b c d e f g h i"
    long_text = random_sentence(150_000, 1)
    rows = [
        (None, nine_words),
        (None, "alone"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two\tWORDS"),
    ]
    rows += [
        (5, "two words"),
        (6, nine_words),
        (7, nine_words[:-2]),
        (8, nine_words[:-4]),
        *[(9, "twice")] * 2,
    ]
    rows += [(9, "same id"), (10, f"{long_text} more"), (11, long_text)]
    return add_conflicting_columns(texts_table(spark, rows), "component_id")


def test_handles_edge_case_rows_and_similarity_at_threshold(odd_docs):
    assert collect_sorted_rows(find_components(odd_docs)) == [
        (None, 1, None),
        (None, 5, 6),
        *[(n, 0, n) for n in (1, 2, 3)],
        (4, 1, 4),
        (5, 1, 4),
        (6, 5, 6),
        (7, 4, 6),
        (8, 3, 8),
        *[(9, 1, 9)] * 3,
        (10, 149_997, 10),
        (11, 149_996, 10),
    ]
    assert find_components(odd_docs.limit(0)).collect() == []


def test_keeps_one_row_per_near_duplicate_group(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs)
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(deduplicated.select("doc_id"))
    ] == [None, 1, 2, 3, 4, 6, 8, 9, 9, 10]
    assert deduplicated.columns == odd_docs.columns
    assert_conflicting_columns_preserved(deduplicated)
