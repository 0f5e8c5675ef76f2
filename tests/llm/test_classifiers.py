"""Tests for the language and toxicity models on held-out rows. The short texts, including insults, are synthetic."""

from __future__ import annotations

import random
import zlib
from pathlib import Path

import numpy as np
import pytest

from pricestrata.llm.jobs import document_languages, document_toxicity
from pricestrata.llm.language import LanguageModel
from pricestrata.llm.tables import read_documents, read_labels
from pricestrata.llm.toxicity import ToxicityModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    random_words,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted_rows

LATIN = "aeikmnt"
CYRILLIC = "аеикмнт"
OTHER = "obdgrsu"


def random_text(rng: random.Random, alphabet: str, length: int = 60) -> str:
    return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(length))


@pytest.fixture(scope="module")
def examples(spark):
    """Return training rows for a two-script and a single-script language, plus duplicate and unusable rows."""
    rng = random.Random(11)
    rows = [
        (lang, random_text(rng, alphabet))
        for lang, alphabet in [("two", LATIN), ("two", CYRILLIC), ("one", OTHER)] * 30
    ]
    return make_dataframe(
        spark,
        "lang string, text string",
        [*rows, rows[0], (None, "abc"), ("none", None), ("none", "12")],
    )


def test_fits_centroid_per_script_and_rejects_unknown_languages(spark, examples):
    rng = random.Random(12)
    model = LanguageModel.fit(examples, sample_per_language=40)
    texts = [
        random_text(rng, alphabet)
        for alphabet in (LATIN, CYRILLIC.upper(), OTHER, "αβγδεζη")
    ]
    texts.append("1 " * 200_000 + random_text(rng, OTHER))
    identified = model.identify(
        with_conflicting_columns(corpus(spark, enumerate(texts)), "score", "Language")
    )
    assert [
        row[1] for row in collect_sorted_rows(identified, "doc_id", "language")
    ] == ["two", "two", "one", "und", "one"]
    assert sorted(set(model.languages)) == ["one", "two"]
    two_script_centroids = model.centroids[
        :, [language == "two" for language in model.languages]
    ]
    assert (two_script_centroids.T @ two_script_centroids).min() < 0.2


def test_language_model_is_independent_of_partitioning(examples):
    model_a, model_b = (
        LanguageModel.fit(examples.repartition(n_partitions), sample_per_language=20)
        for n_partitions in (1, 3)
    )
    assert (
        np.array_equal(model_a.centroids, model_b.centroids)
        and model_a.least_scores == model_b.least_scores
    )


def test_handles_texts_without_letters_and_language_ties(spark):
    model = LanguageModel.fit(
        make_dataframe(
            spark, "lang string, text string", [("b", "same"), ("a", "same")]
        )
    )
    docs = corpus(spark, [(None, None), (1, ""), (2, "12 ?"), (3, "same"), (3, "same")])
    actual = collect_sorted_rows(
        model.identify(docs), "doc_id", "nearest_lang", "score"
    )
    assert actual == [
        (None, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
        *[(3, "a", pytest.approx(1))] * 2,
    ]


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    predictions = document_languages(spark, data_dir).join(
        read_documents(spark, data_dir), "doc_id"
    )
    rows = collect_sorted_rows(
        predictions, "doc_id", "held_out", "lang_pred", "lang", "score"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0) and 0 <= score <= 1
        for doc_id, held_out, _, _, score in rows
    )
    assert (
        np.mean(
            [lang_pred == lang for _, held_out, lang_pred, lang, _ in rows if held_out]
        )
        > 0.98
    )


def test_detects_insult_at_end_of_long_text(spark):
    rng = random.Random(13)
    rows = [
        (int(i % 5 == 0), " ".join(random_words(rng, 40) + ["nitwit"] * (i % 5 == 0)))
        for i in range(200)
    ]
    labelled = make_dataframe(
        spark,
        "toxic int, text string",
        [*rows, rows[0], (None, "nitwit"), (7, "x"), (0, None)],
    )
    clean_text = " ".join(random_words(rng, 40) * 2000)
    docs = corpus(
        spark,
        [
            *enumerate([*EDGE_CASE_TEXTS, clean_text]),
            *[(None, f"{clean_text} NITWIT!")] * 2,
        ],
    )
    scored = ToxicityModel.fit(labelled.coalesce(2)).score(
        with_conflicting_columns(docs, "score", "predicted")
    )
    assert collect_sorted_rows(scored.filter("predicted = 1"), "doc_id") == [
        (None,),
        (None,),
    ]
    assert all(0 <= score <= 1 for (score,) in collect_sorted_rows(scored, "score"))


def test_score_equal_to_threshold_is_toxic(spark):
    neutral_model = ToxicityModel(np.full(1 << 21, -1, np.int16), np.zeros(0), 0.0)
    assert collect_sorted_rows(
        neutral_model.score(corpus(spark, [(1, "any")]), threshold=0.5),
        "score",
        "predicted",
    ) == [(0.5, 1)]


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark, data_dir):
    # Use sf0.1: in smaller samples, most insults in low-resource languages never appear in the labelled rows.
    sf_dir = str(Path(data_dir).with_name("sf0.1"))
    scored = document_toxicity(spark, sf_dir).join(read_labels(spark, sf_dir), "doc_id")
    rows = collect_sorted_rows(scored, "doc_id", "held_out", "predicted", "toxic")
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, _, _ in rows
    )
    assert (
        np.mean(
            [predicted for _, held_out, predicted, toxic in rows if held_out and toxic]
        )
        >= 0.85
    )
    assert (
        np.mean(
            [
                predicted
                for _, held_out, predicted, toxic in rows
                if held_out and not toxic
            ]
        )
        <= 0.02
    )


def test_empty_input(spark):
    empty_df = make_dataframe(spark, "lang string, toxic int, text string", [])
    docs = corpus(spark, [(1, "some text")])
    language_model = LanguageModel.fit(empty_df)
    toxicity_model = ToxicityModel.fit(empty_df)
    assert (
        language_model.identify(empty_df).count()
        == toxicity_model.score(empty_df).count()
        == 0
    )
    assert collect_sorted_rows(language_model.identify(docs), "nearest_lang") == [
        ("und",)
    ]
    assert collect_sorted_rows(toxicity_model.score(docs), "score", "predicted") == [
        (pytest.approx(0.1), 0)
    ]
