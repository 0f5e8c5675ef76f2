"""Tests for each stage of the corpus pipeline. The documents, including junk and duplicates, are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pricestrata.llm.tables import DOCUMENTS_SCHEMA, LABELS_SCHEMA
from tests.llm.support import (
    reference_token_ids,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_arrow_table, make_dataframe, collect_sorted_rows

STAGES = dict(corpus_pipeline.STAGES)
FOOTER = "subscribe to our newsletter today"
JUNK, SHORT, COPY, REFLOWED = 100, 101, 102, 103


def document(doc_id: int | None, text: str | None, source: str | None = "web") -> tuple:
    return doc_id, text, "en", source, None if text is None else len(text)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(16)
    path = tmp_path_factory.mktemp("corpus")
    texts = [
        "\n".join(" ".join(random_words(rng, 40)) for _ in range(3)) for _ in range(40)
    ]
    docs = [
        document(doc_id, f"{text}\n{FOOTER}", "web" if doc_id % 4 else "books")
        for doc_id, text in enumerate(texts)
    ]
    docs += [
        document(JUNK, "$$$ ".join(random_words(rng, 4000))),
        document(SHORT, "too short"),
        document(104, None),
    ]
    docs += [document(COPY, texts[1]), document(REFLOWED, texts[2].replace("\n", " "))]
    pq.write_table(make_arrow_table(DOCUMENTS_SCHEMA, docs), path / "documents.parquet")
    pq.write_table(
        make_arrow_table(LABELS_SCHEMA, [(doc_id, 1, 0) for doc_id in range(40)]),
        path / "labels.parquet",
    )
    return str(path)


def test_each_stage_transforms_previous_stage_output(spark, folder, monkeypatch):
    stage_inputs = []

    def make_spy(stage):
        def run(session, docs, sf_dir):
            assert docs.dtypes == make_dataframe(spark, DOCUMENTS_SCHEMA, []).dtypes
            stage_inputs.append(collect_sorted_rows(docs))
            return stage(session, docs, sf_dir)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, make_spy(stage)) for name, stage in STAGES.items()],
    )
    encoded = collect_sorted_rows(corpus_pipeline.run(spark, folder), "doc_id", "ids")
    raw, filtered, cleaned, deduplicated, mixed = stage_inputs

    def get_dropped_ids(before: list[tuple], after: list[tuple]) -> set[int]:
        return {row[0] for row in before} - {row[0] for row in after}

    def count_words(rows: list[tuple], *sources: str) -> int:
        return sum(len(split_words(row[1])) for row in rows if row[3] in sources)

    assert get_dropped_ids(raw, filtered) == {JUNK, SHORT, 104}
    assert get_dropped_ids(filtered, cleaned) == {COPY} and [
        row[0] for row in cleaned if FOOTER in row[1]
    ] == [0]
    assert get_dropped_ids(cleaned, deduplicated) == {REFLOWED}
    total = count_words(deduplicated, "books", "web")
    assert (count_words(mixed, "books"), count_words(mixed, "web")) == (
        round(total / 3),
        round(2 * total / 3),
    )
    assert all(row[4] == len(row[1]) for row in cleaned + mixed)
    assert encoded == sorted(
        (row[0], np.array(reference_token_ids(row[1]), "<u4").tobytes())
        for row in mixed
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 3, 3]),
        ("line_dedup", [None, 1, 2, 3, 3]),
        ("jaccard_join", [None, 1, 2, 3, 3]),
        ("source_mixing", [None, 3, 3]),
        ("bpe_encoding", [None, 1, 2, 3, 3]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, ids):
    rng = random.Random(17)
    duplicate = document(3, " ".join(random_words(rng, 50)), None)
    rows = [
        document(None, " ".join(random_words(rng, 30_000)), None),
        (1, None, None, None, None),
        document(2, "", None),
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, DOCUMENTS_SCHEMA, [*rows, duplicate, duplicate]),
        "kept",
        "stays",
        "removed_lines",
    )
    result = STAGES[name](spark, docs, folder)
    assert [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")] == ids
    assert name == "bpe_encoding" or result.dtypes == docs.dtypes
    assert STAGES[name](spark, docs.limit(0), folder).count() == 0
