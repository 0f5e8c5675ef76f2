"""Tests for the Jaccard join against a brute-force comparison of all document pairs. The test texts are synthetic."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from pricestrata.llm import jaccard_join
from pricestrata.llm.jaccard_join import JaccardJoin
from pricestrata.llm.jobs import near_duplicate_components
from pricestrata.llm.rtree import CountTree, Points
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def build_shingle_sets(rows: list[tuple], length: int) -> dict[int, frozenset]:
    def extract_shingles(text: str | None) -> frozenset:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        return frozenset(
            " ".join(words[i : i + length])
            for i in range(max(len(words) - length + 1, bool(words)))
        )

    return {doc_id: extract_shingles(text) for doc_id, text in rows}


def brute_force_similar_pairs(
    sets: dict[int, frozenset], threshold: str
) -> list[tuple]:
    pairs = (
        (left, right, len(sets[left] & sets[right]))
        for left, right in combinations(sorted(sets), 2)
    )
    scored = (
        (left, right, Fraction(overlap, len(sets[left] | sets[right])))
        for left, right, overlap in pairs
        if overlap
    )
    return [
        (left, right, float(jaccard))
        for left, right, jaccard in scored
        if jaccard >= Fraction(threshold)
    ]


def brute_force(rows: list[tuple], length: int, threshold: str) -> list[tuple]:
    sets = build_shingle_sets(rows, length)
    component_ids = {doc_id: doc_id for doc_id in sets}
    for left, right, _ in brute_force_similar_pairs(sets, threshold):
        min_root, max_root = sorted([component_ids[left], component_ids[right]])
        if min_root != max_root:
            component_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component_ids.items()
            }
    return [
        (doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sorted(sets)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return clusters of chained near-duplicates, sized around the boundaries where vectors gain more groups."""
    rng = random.Random(8)
    texts = [*EDGE_CASE_TEXTS, "X", "É", "é", "one Two", "ONE\ntwo "]
    for length in [3, 6, 12, 33, 36, 66, 70, 131, 260, 520]:
        cluster = [random_words(rng, length)]
        for _ in range(24):
            cluster.append(
                apply_random_edits(
                    rng, rng.choice(cluster), rng.randrange(2 + length // 20)
                )
            )
        texts += [" ".join(words) for words in cluster]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("length", "threshold", "layout"),
    [
        (3, "0.9", {}),
        (5, "0.8", {"crowded_above": 2, "tile_points": 3}),
        (1, "0.5", {"crowded_above": 6}),
    ],
)
def test_components_match_brute_force(spark, rows, length, threshold, layout):
    join = JaccardJoin(length, float(threshold), rarity_bits=12, **layout)
    assert collect_sorted_rows(join.components(corpus(spark, rows))) == brute_force(
        rows, length, threshold
    )


def test_finds_all_links_between_distinct_shingle_sets(spark, rows, as_if_huge):
    sets = {
        doc_id: shingles
        for doc_id, shingles in build_shingle_sets(rows, 5).items()
        if shingles
    }
    representative_ids = {
        shingles: doc_id for doc_id, shingles in reversed(sets.items())
    }
    links, members = JaccardJoin(rarity_bits=12, tile_points=4).links(
        corpus(spark, rows)
    )
    assert collect_sorted_rows(members) == [
        (doc_id, representative_ids[shingles]) for doc_id, shingles in sets.items()
    ]
    assert_same_rows(
        collect_sorted_rows(links),
        brute_force_similar_pairs(
            {doc_id: shingles for shingles, doc_id in representative_ids.items()}, "0.8"
        ),
    )


def test_count_tree_returns_exactly_the_pairs_within_bound():
    rng = np.random.default_rng(9)
    counts = rng.poisson(3, (400, 16)).astype(np.uint8)
    sizes = counts.sum(axis=1, dtype=np.int64)
    points = Points(
        rng.integers(3, size=400), rng.integers(50, size=400), sizes, sizes, counts
    )
    actual = [
        pair
        for pairs in CountTree(points).search(points, Fraction(2, 3))
        for pair in zip(*pairs)
    ]
    max_overlap = np.minimum(counts[:, None], counts).sum(axis=2)
    candidate_mask = (points.cell[:, None] == points.cell) & (
        points.label[:, None] != points.label
    )
    expected = list(
        zip(
            *np.nonzero(
                candidate_mask & (5 * max_overlap >= 2 * (sizes[:, None] + sizes))
            )
        )
    )
    assert expected and sorted(actual) == expected


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard_join._SearchIndex._verify

    def verify_spy(index, pairs):
        pair_counts.append(pairs.count())
        return original_verify(index, pairs)

    monkeypatch.setattr(jaccard_join._SearchIndex, "_verify", verify_spy)
    rng = random.Random(10)
    base = [f"n{i}" for i in range(150)]
    docs = corpus(
        spark,
        [
            (doc_id, " ".join(apply_random_edits(rng, base, 2)))
            for doc_id in range(1500)
        ],
    )
    assert set(
        collect_sorted_rows(
            JaccardJoin(rarity_bits=16).components(docs), "component_id"
        )
    ) == {(0,)}
    assert sum(pair_counts) < 10 * 1500


def test_drop_duplicates_handles_edge_case_rows(spark):
    long_text = " ".join(f"n{i}" for i in range(60_000))
    rows = [
        (None, long_text),
        (1, long_text),
        (1, long_text),
        (2, f"{long_text} more"),
        (3, None),
        (4, None),
        (5, ""),
        (6, ""),
    ]
    rows += [
        (7, "a b c d e f g h"),
        (8, "a b c d e f g h i"),
        (9, "b c d e f g h"),
    ]  # Jaccard with doc 7: 4/5, 3/4.
    docs = with_conflicting_columns(corpus(spark, rows), "component_id", "cell")
    deduplicated = JaccardJoin(rarity_bits=12).drop_duplicates(docs)
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated, "doc_id")] == [
        None,
        1,
        1,
        3,
        4,
        5,
        6,
        7,
        9,
    ]
    assert deduplicated.dtypes == docs.dtypes


def test_empty_input(spark):
    assert JaccardJoin(rarity_bits=12).components(corpus(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, small_dir):
    expected = brute_force(
        collect_sorted_rows(run_sql(small_dir, "SELECT doc_id, text FROM documents")),
        3,
        "0.9",
    )
    assert collect_sorted_rows(near_duplicate_components(spark, small_dir)) == expected
