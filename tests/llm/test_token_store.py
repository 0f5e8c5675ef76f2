"""Round-trip tests for the token store, covering key lookups and sequential reads. The test texts are synthetic."""

from __future__ import annotations

import random
import zlib
from itertools import accumulate

import numpy as np
import pytest

from pricestrata.llm import perfect_hash, token_store
from pricestrata.llm.jobs import stored_token_ids
from pricestrata.llm.token_store import TokenStore, write_token_store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    reference_token_ids,
    random_words,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted_rows, run_sql

RNG = random.Random(4)
TEXTS = {
    **dict(enumerate(EDGE_CASE_TEXTS)),
    **{
        RNG.randrange(-(2**63), 2**63): " ".join(random_words(RNG, RNG.randrange(60)))
        for _ in range(300)
    },
    100: " ".join(random_words(RNG, 50_000)),
    101: "a repeated id",
}
EXPECTED = {
    doc_id: [*reference_token_ids(text), 1] for doc_id, text in sorted(TEXTS.items())
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "a store"
    rows = [
        *TEXTS.items(),
        (101, "a repeated id"),
        (101, "with a greater text"),
        (None, "no key"),
    ]
    docs = with_conflicting_columns(corpus(spark, rows), "offset", "file")
    write_token_store(
        docs, str(path), end_id=1, shard_text_bytes=5000, keys_per_part=40
    )
    return path


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 100, 50_000])
def test_hash_is_minimal_and_perfect(size):
    fingerprints = perfect_hash.compute_fingerprints(np.arange(size) * 1024 - 5)
    pilots = perfect_hash.find_pilots(fingerprints)
    slots = perfect_hash.assign_slots(
        fingerprints, pilots[perfect_hash.assign_buckets(fingerprints, size)], size
    )
    assert sorted(slots.tolist()) == list(range(size))


def test_shards_contain_only_token_ids_in_document_order(spark, folder):
    store = TokenStore.open(spark, str(folder))
    stream = np.concatenate(
        [np.fromfile(folder / name, "<u2") for name, _ in store.shards]
    )
    assert stream.tolist() == [token for ids in EXPECTED.values() for token in ids]
    assert len(store.shards) > 3 and len(store.parts) > 3


def test_get_uses_three_reads_and_returns_none_for_missing_keys(
    spark, folder, monkeypatch
):
    store = TokenStore.open(spark, str(folder))
    reads = []
    original_read = token_store._read
    monkeypatch.setattr(
        token_store, "_read", lambda *args: reads.append(1) or original_read(*args)
    )
    assert {doc_id: store.get(doc_id).tolist() for doc_id in EXPECTED} == EXPECTED
    assert len(reads) == 3 * len(EXPECTED)
    assert all(store.get(doc_id) is None for doc_id in range(200, 700))


def test_fetch_ignores_missing_keys_and_orphaned_files(spark, folder):
    (folder / "shards" / "left-by-a-lost-executor.bin").write_bytes(b"\1\0")
    existing_keys = list(EXPECTED)[::3]
    keys = make_dataframe(
        spark,
        "doc_id bigint",
        [(key,) for key in [*existing_keys, existing_keys[0], None, 555]],
    )
    offsets = dict(zip(EXPECTED, accumulate(map(len, EXPECTED.values()), initial=0)))
    fetched = collect_sorted_rows(
        TokenStore.open(spark, str(folder)).fetch(keys), "doc_id", "start", "ids"
    )
    assert fetched == [
        (key, offsets[key], np.array(EXPECTED[key], "<u4").tobytes())
        for key in existing_keys
    ]


def test_large_end_id_widens_token_dtype(spark, tmp_path):
    store = write_token_store(corpus(spark, [(1, "a")]), str(tmp_path), end_id=70_000)
    assert store.get(1).tolist() == [*reference_token_ids("a"), 70_000]


def test_empty_input(spark, tmp_path):
    store = write_token_store(corpus(spark, []), str(tmp_path), end_id=1)
    assert store.get(0) is None and store.fetch(corpus(spark, [(1, "a")])).count() == 0


def test_sample_corpus_checksums_match_reference(spark, small_dir):
    expected, offset = [], 0
    for doc_id, text in collect_sorted_rows(
        run_sql(small_dir, "SELECT doc_id, text FROM documents")
    ):
        ids = np.array([*reference_token_ids(text), 1], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_sorted_rows(stored_token_ids(spark, small_dir)) == expected
