"""Tests for exact deduplication against a pure-Python reference. The test texts are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from pricestrata.definitions import read_definition
from pricestrata.llm.columns import without_whitespace
from pricestrata.llm.exact_dedup import find_exact_duplicates, sha256
from pricestrata.llm.jobs import exact_copies
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
)


def brute_force(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (row[2], min(group)[2], len(group), row[2] == min(group)[2])
        for group in groups.values()
        for row in group
    ]


@pytest.mark.parametrize(
    "digest", [sha256, lambda content: length(content) % 2], ids=["sha256", "colliding"]
)
def test_groups_by_content_despite_hash_collisions(spark, configure, digest):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *["hot text"] * 200,
        "hot  text",
        "long " * 100_000,
        "long" * 100_000,
    ]
    texts += ["".join(rng.choices("ab \n", k=5)) for _ in range(300)]
    rows = [
        *enumerate(texts),
        (None, "x"),
        (None, "alone"),
        (900, "twice"),
        (900, "twice"),
        (901, "one"),
        (901, "two"),
    ]
    groups = find_exact_duplicates(
        with_conflicting_columns(corpus(spark, rows), "content", "salt"),
        without_whitespace,
        digest,
        salts=2,
    )
    assert_same_rows(collect_sorted_rows(groups.drop("digest")), brute_force(rows))


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark):
    groups = find_exact_duplicates(
        corpus(spark, [(1, "ab"), (3, "a b"), (2, "ab\n"), (4, "a b")]),
        without_whitespace,
    )
    assert collect_sorted_rows(groups, "doc_id", "keep_id", "group_size") == [
        (1, 2, 3),
        (2, 2, 3),
        (3, 2, 3),
        (4, 4, 1),
    ]


def test_empty_input(spark):
    assert find_exact_duplicates(corpus(spark, [])).count() == 0


def test_sample_corpus_matches_sql_definition(spark, data_dir):
    expected = run_sql(data_dir, read_definition("pricestrata.llm", "exact_copies"))
    assert_same_table(exact_copies(spark, data_dir).toArrow(), expected)
