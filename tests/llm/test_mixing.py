"""Tests for source mixing, using hand-computed targets and word-level block lineage. The test texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pricestrata.llm.jobs import assign_cyclic_weights, source_mix
from pricestrata.llm.mix_schedule import Schedule, compute_capped_targets, permute
from pricestrata.llm.mixing import mix_sources
from tests.llm.support import with_conflicting_columns, split_words
from tests.support import make_dataframe, collect_sorted_rows

DOCS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS = {"hot": 1, "mid": 2, "tiny": 3, None: 1}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return documents in which each word encodes its document ID and position."""
    rng = random.Random(14)
    sources = ["hot"] * 120 + ["mid"] * 50 + [None] * 30 + ["tiny"] * 2 + ["unweighted"]
    sizes = [3000, *(rng.randrange(40) for _ in sources[1:])]
    texts = (
        "\n".join(f"{doc_id}:{position}" for position in range(size))
        for doc_id, size in enumerate(sizes)
    )
    return [*zip(range(len(sources)), sources, texts), (900, "mid", None)]


def test_redistributes_excess_from_capped_sources():
    # Equal shares of 25 exceed the first source's cap (3 x 2); the new shares of 31.3 exceed the second's (3 x 10).
    assert compute_capped_targets([2, 10, 44, 44], [1, 1, 1, 1], 100, 3) == [
        6,
        30,
        32,
        32,
    ]
    assert compute_capped_targets([0, 5, 5], [1, 1, 0], 100, 3) == [0, 15, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_key_dependent_permutation(size):
    order_a, order_b = (permute(np.arange(size), size, key).tolist() for key in (1, 2))
    assert sorted(order_a) == sorted(order_b) == list(range(size)) and (
        size < 16 or order_a != order_b
    )


def test_shard_composition_is_random_and_totals_are_exact():
    schedule = Schedule(
        np.array([90_001, 0, 7003]), np.array([50_000, 0, 20_002]), 10, 100, seed=0
    )
    slots = pa.Table.from_batches(
        [schedule.slots(shard) for shard in range(schedule.n_shards)]
    ).to_pandas()
    assert slots.groupby("source_no").block_words.sum().to_dict() == {
        0: 50_000,
        2: 20_002,
    }
    assert (
        not slots.duplicated(["source_no", "epoch", "block"]).any()
        and not slots.duplicated(["shard", "slot"]).any()
    )
    full_shard_slots = slots[slots.shard < schedule.n_shards - 1]
    assert set(full_shard_slots.groupby("shard").size()) == {100}
    assert (
        2
        < full_shard_slots[full_shard_slots.source_no == 2]
        .groupby("shard")
        .size()
        .std()
        < 9
    )


def test_usage_blocks_and_documents_are_consistent(spark, rows, either_size):
    docs = with_conflicting_columns(
        make_dataframe(spark, DOCS_SCHEMA, rows).repartition(3),
        "spans",
        "length",
        "taken",
    )
    mix = mix_sources(docs, WEIGHTS, block_words=16, shard_blocks=20)
    usage = mix.usage().toPandas()
    blocks = mix.blocks().collect()
    by_source = usage.groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "first", "source_size": "first"}
    )
    assert (by_source.taken - by_source.target).abs().max() <= 0.5
    assert by_source.target.sum() == pytest.approx(usage["size"].sum())
    assert (by_source.target["tiny"], by_source.target["unweighted"]) == (
        3 * by_source.source_size["tiny"],
        0,
    )
    assert len(usage) == len(rows) and (usage.taken <= 3 * usage["size"]).all()

    word_counts = Counter(word for block in blocks for word in block.words)
    assert Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    ) == +Counter(dict(zip(usage.doc_id, usage.taken)))
    assert max(word_counts.values()) == 3 and sum(
        len(block.words) != 16 for block in blocks
    ) <= 3 * len(WEIGHTS)
    documents = mix.documents()
    assert (
        Counter(
            word
            for (text,) in collect_sorted_rows(documents, "text")
            for word in split_words(text)
        )
        == word_counts
    )
    assert documents.dtypes == docs.dtypes


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, rows):
    def collect_usage(docs, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            mix_sources(docs, WEIGHTS, block_words=16, seed=seed).usage(),
            "doc_id",
            "taken",
        )

    docs = make_dataframe(spark, DOCS_SCHEMA, rows)
    assert (
        collect_usage(docs, 0)
        == collect_usage(
            make_dataframe(spark, DOCS_SCHEMA, rows[::-1]).repartition(5), 0
        )
        != collect_usage(docs, 1)
    )


def test_treats_duplicate_rows_and_null_ids_as_separate_documents(spark):
    rows = [(None, "s", " a b "), (1, "s", "c"), (1, "s", "c"), (1, "s", "d")]
    assert (
        collect_sorted_rows(
            mix_sources(
                make_dataframe(spark, DOCS_SCHEMA, [*rows, (2, "s", "")]),
                {"s": 1},
                block_words=2,
            ).documents()
        )
        == rows
    )


def test_empty_input(spark):
    mix = mix_sources(make_dataframe(spark, DOCS_SCHEMA, []), {})
    assert mix.usage().count() == mix.documents().count() == mix.blocks().count() == 0


def test_assigns_cyclic_weights_in_sorted_source_order(spark):
    docs = make_dataframe(
        spark,
        DOCS_SCHEMA,
        [(0, source, "") for source in (None, "b", "B", "é", "a10", "a2", "b")],
    )
    assert list(assign_cyclic_weights(docs).items()) == [
        ("B", 1),
        ("a10", 2),
        ("a2", 3),
        ("b", 1),
        ("é", 2),
        (None, 3),
    ]


def test_sample_corpus_mix_meets_targets(spark, small_dir):
    usage = source_mix(spark, small_dir).toPandas()
    by_source = usage.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "sum", "source_size": "first"}
    )
    assert (by_source.taken - by_source.target).abs().max() <= 0.5 and by_source[
        "size"
    ].equals(by_source.source_size)
