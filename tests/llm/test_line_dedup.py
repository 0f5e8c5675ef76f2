"""Tests for line deduplication against a brute-force comparison of all line pairs. The test texts are synthetic."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from pricestrata.llm import line_dedup
from pricestrata.llm.jobs import deduplicated_lines
from pricestrata.llm.line_dedup import dedup_lines
from tests.llm.support import (
    corpus,
    apply_random_edits,
    random_words,
    uses_python_workers,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows, run_sql


def brute_force(rows: list[tuple], threshold: str) -> list[tuple]:
    numerator, denominator = Fraction(threshold).as_integer_ratio()

    def are_similar(left: set, right: set) -> bool:
        return (numerator + denominator) * len(left & right) >= numerator * (
            len(left) + len(right)
        )

    seen_word_sets, result = [], []
    for doc_id, text in sorted(rows):
        kept_lines, removed_indices = [], []
        for i, line in enumerate(text.split("\n")):
            words = set(split_words(line))
            if words and any(
                are_similar(words, seen_words) for seen_words in seen_word_sets
            ):
                removed_indices.append(i)
            else:
                kept_lines.append(line)
            seen_word_sets.append(words)
        result.append((doc_id, "\n".join(kept_lines), removed_indices))
    return result


@pytest.mark.parametrize(
    ("threshold", "common_above"), [("0.8", 512), ("0.8", 2), ("0.55", 16), ("1", 16)]
)
def test_dedup_lines_matches_brute_force(spark, threshold, common_above):
    rng = random.Random(7)
    bases = [
        random_words(rng, length)
        for length in [0, 1, 2, 4, 5, 9, 10, 20, 45, 70, 130, 200, 600, 1500] * 2
    ]
    lines = [
        " ".join(apply_random_edits(rng, base, rng.randrange(2 + len(base) // 4)))
        for base in bases * 25
    ]
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::90])) for doc_id in range(90)]
    cleaned = dedup_lines(
        corpus(spark, rows),
        float(threshold),
        rarity_buckets=1024,
        common_above=common_above,
    )
    assert collect_sorted_rows(
        cleaned, "doc_id", "text", "removed_lines"
    ) == brute_force(rows, threshold)
    assert not uses_python_workers(cleaned)


def test_handles_edge_case_rows_ties_and_chained_matches(spark, either_size):
    long_text = " ".join(f"n{i}" for i in range(30_000))
    rows = [
        (None, "a b c d"),
        (
            1,
            "d c\tb a e\r\n\n \nb c d e",
        ),  # Lines 0 and 3 match at Jaccard 4/5; line 3 only via removed line 0.
        *[(2, "same row\n\nsame row")] * 2,
        (3, None),
        (4, ""),
        (5, long_text),
        (6, f"{long_text} more"),
        (7, "A B C D"),
    ]
    docs = with_conflicting_columns(corpus(spark, rows), "lines", "removed", "n_lines")
    cleaned = dedup_lines(docs, rarity_buckets=64)
    assert collect_sorted_rows(
        cleaned, "doc_id", "text", "n_lines", "removed_lines", "removed"
    ) == [
        (None, "a b c d", 1, [], "extra"),
        (1, "\n ", 4, [0, 3], "extra"),
        *[(2, "same row\n", 3, [2], "extra")] * 2,
        (3, None, 0, [], "extra"),
        (4, "", 1, [], "extra"),
        (5, long_text, 1, [], "extra"),
        (6, "", 1, [0], "extra"),
        (7, "A B C D", 1, [], "extra"),
    ]
    assert cleaned.columns == [*docs.columns, "removed_lines"]


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    pair_counts = []
    original_verify = line_dedup._verify
    monkeypatch.setattr(
        line_dedup,
        "_verify",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_verify(pairs, *args),
    )
    base = " ".join(f"n{i}" for i in range(40))
    cleaned = dedup_lines(
        corpus(spark, [(doc_id, f"{base} own{doc_id}") for doc_id in range(2000)])
    )
    assert collect_sorted_rows(cleaned.filter("text != ''"), "doc_id") == [(0,)]
    assert sum(pair_counts) < 3 * 2000


def test_large_cluster_avoids_quadratic_prefix_join(spark, monkeypatch):
    join_sizes = []
    original_join = line_dedup._join_prefixes

    def join_spy(postings, similarity):
        pairs_per_word = postings.groupBy("word").agg(
            (count_if("in_core") * count("*")).alias("meetings")
        )
        join_sizes.append(pairs_per_word.agg(F.sum("meetings")).first()[0])
        return original_join(postings, similarity)

    monkeypatch.setattr(line_dedup, "_join_prefixes", join_spy)
    base = [f"n{i}" for i in range(40)]
    rows = [(doc_id, " ".join([*base, f"own{doc_id}"])) for doc_id in range(1000)]
    # Two of these lines don't match the cluster's earliest line. They match only a shorter and a longer member,
    # respectively, both already marked as duplicates.
    extra = [f"x{i}" for i in range(12)]
    rows += enumerate(
        map(" ".join, [base[:35], base[:30], base + extra[:6], base + extra]), 1000
    )
    cleaned = dedup_lines(corpus(spark, rows))
    assert collect_sorted_rows(
        cleaned, "doc_id", "text", "removed_lines"
    ) == brute_force(rows, "0.8")
    assert join_sizes[0] < 50 * len(rows)


def test_incidental_shared_words_do_not_affect_cluster_membership(spark, monkeypatch):
    members = []
    original_pairing = line_dedup._pair_with_earliest

    def pairing_spy(clusters, similarity):
        members.extend(
            collect_sorted_rows(clusters.select("place.document.doc_id").distinct())
        )
        return original_pairing(clusters, similarity)

    monkeypatch.setattr(line_dedup, "_pair_with_earliest", pairing_spy)
    base = [f"n{i}" for i in range(10)]
    fillers = [f"filler{i}" for i in range(30)]
    unrelated_lines = [f"{word} {filler}" for word in base for filler in fillers]
    cluster_lines = [" ".join([*base, f"own{i}"]) for i in range(50)]
    rows = list(enumerate([*unrelated_lines, *cluster_lines, " ".join(fillers * 500)]))
    cleaned = dedup_lines(corpus(spark, rows), rarity_buckets=1 << 14, common_above=32)
    assert collect_sorted_rows(
        cleaned, "doc_id", "text", "removed_lines"
    ) == brute_force(rows, "0.8")
    assert members == [(doc_id,) for doc_id, text in rows if text in cluster_lines]


def test_frequent_word_in_unrelated_lines_does_not_form_cluster(spark, monkeypatch):
    cluster_row_counts = []
    original_pairing = line_dedup._pair_with_earliest

    def pairing_spy(clusters, similarity):
        cluster_row_counts.append(clusters.count())
        return original_pairing(clusters, similarity)

    monkeypatch.setattr(line_dedup, "_pair_with_earliest", pairing_spy)
    rows = list(
        enumerate(f"n{i} filler{filler}" for i in range(80) for filler in range(40))
    )
    cleaned = dedup_lines(corpus(spark, rows), rarity_buckets=1 << 14, common_above=32)
    assert collect_sorted_rows(cleaned, "doc_id", "text") == rows
    assert cluster_row_counts == [0]


def test_counting_and_ranking_share_persisted_input(spark, monkeypatch):
    inputs = []

    def make_spy(step):
        return lambda lines, *args: inputs.append(
            (lines, lines.storageLevel.useDisk)
        ) or step(lines, *args)

    for name in ("_rarity_levels", "_sketch_lines"):
        monkeypatch.setattr(line_dedup, name, make_spy(getattr(line_dedup, name)))
    cleaned = dedup_lines(
        corpus(spark, [(1, "a b a\nc"), (2, "b a")]), rarity_buckets=4
    )
    assert collect_sorted_rows(cleaned, "doc_id", "removed_lines") == [
        (1, []),
        (2, [0]),
    ]
    (counting_input, persisted_for_counting), (ranking_input, persisted_for_ranking) = (
        inputs
    )
    assert counting_input is ranking_input and "text" not in counting_input.columns
    assert (
        persisted_for_counting
        and persisted_for_ranking
        and not counting_input.storageLevel.useDisk
    )


def test_empty_input(spark):
    assert dedup_lines(corpus(spark, []), rarity_buckets=64).count() == 0


def test_sample_corpus_matches_brute_force(spark, small_dir):
    expected = brute_force(
        collect_sorted_rows(run_sql(small_dir, "SELECT doc_id, text FROM documents")),
        "0.8",
    )
    assert (
        collect_sorted_rows(
            deduplicated_lines(spark, small_dir), "doc_id", "text", "removed_lines"
        )
        == expected
    )
