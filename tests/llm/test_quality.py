"""Tests for quality rules against a pure-Python reference and the labels. Test texts, including junk, are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from pricestrata.definitions import read_definition
from pricestrata.llm.jobs import document_quality
from pricestrata.llm.quality import (
    LikelihoodRatio,
    QualityRules,
    assess_quality,
    filter_by_quality,
)
from pricestrata.llm.tables import in_fold, read_documents, read_labels
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    random_words,
    uses_python_workers,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_table, collect_sorted_rows, run_sql

NEUTRAL_MODEL = LikelihoodRatio((0,))
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def numbered_words(count: int) -> str:
    return " ".join(f"n{i}" for i in range(count))


def test_counts_match_brute_force(spark):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a\na\n\n \n \na\r\n<#>",
        " ".join(random_words(rng, 40_000) * 2),
    ]
    texts += [
        "".join(rng.choices(["a ", "a ", "b\n", "*\t"], k=rng.randrange(90)))
        for _ in range(200)
    ]
    assessed = assess_quality(corpus(spark, enumerate(texts)), NEUTRAL_MODEL)
    assert collect_sorted_rows(assessed, "doc_id", *COUNT_COLUMNS) == [
        (doc_id, *brute_force(text)) for doc_id, text in enumerate(texts)
    ]
    assert not uses_python_workers(assessed)


def test_thresholds_are_inclusive(spark):
    texts = [
        numbered_words(19),
        numbered_words(20),
        "a " * 9 + numbered_words(21),
        "a " * 9 + numbered_words(20),
        None,
    ]
    assessed = assess_quality(
        corpus(spark, enumerate(texts)), NEUTRAL_MODEL, QualityRules(min_log_ratio=0)
    )
    assert [kept for _, kept in collect_sorted_rows(assessed, "doc_id", "kept")] == [
        False,
        True,
        True,
        False,
        False,
    ]


def test_log_ratio_matches_multinomial_likelihood_ratio(spark):
    # Each text has 20,000 unigrams and 19,999 bigrams, and each distinct n-gram hashes to its own bucket.
    docs = corpus(spark, [(1, "good " * 20_000), (2, "bad " * 20_000), (3, None)])
    model = LikelihoodRatio.fit(docs, docs.filter("doc_id = 1"), buckets=101)
    scores = [
        score
        for _, score in collect_sorted_rows(
            assess_quality(docs, model), "doc_id", "log_ratio"
        )
    ]
    assert scores == pytest.approx([math.log(2), math.log(101 / 40_100), 0], abs=1e-3)


def test_weights_are_zero_without_trusted_documents(spark):
    docs = corpus(spark, [(1, numbered_words(30))])
    assert set(LikelihoodRatio.fit(docs, docs.limit(0), buckets=64).weights) == {0}


def test_filter_preserves_schema_and_duplicate_rows(spark):
    docs = with_conflicting_columns(
        corpus(spark, [(None, numbered_words(25))] * 2 + [(2, "")]), "kept", "N_Words"
    )
    filtered = filter_by_quality(docs, NEUTRAL_MODEL)
    assert (filtered.dtypes, collect_sorted_rows(filtered, "doc_id", "kept")) == (
        docs.dtypes,
        [(None, "extra")] * 2,
    )
    assert collect_sorted_rows(
        assess_quality(docs, NEUTRAL_MODEL), "n_words", "kept"
    ) == [(0, False), (25, True), (25, True)]


def test_empty_input(spark):
    docs = corpus(spark, [])
    assert assess_quality(docs, LikelihoodRatio.fit(docs, docs)).count() == 0


def test_separates_high_and_low_quality_held_out_documents(spark, data_dir):
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir)
    model = LikelihoodRatio.fit(
        docs, labels.filter(in_fold(0, 2) & (col("quality") == 1))
    )
    assessed = (
        assess_quality(docs, model)
        .filter("NOT base_failed")
        .join(labels.filter(in_fold(1, 2)), "doc_id")
    )
    pass_rates = dict(
        assessed.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] == 1 and pass_rates[0] < 0.15


def test_sample_corpus_matches_sql_definition(spark, small_dir):
    expected = run_sql(small_dir, read_definition("pricestrata.llm", "text_statistics"))
    assert_same_table(
        document_quality(spark, small_dir).drop("kept", "log_ratio").toArrow(), expected
    )
