"""Compare tree-merged chunk encodings with the tokenizers library's output on full texts. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from functools import cache
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricestrata.llm import tokenizer as tokenizer_module
from pricestrata.llm.bpe import (
    EncodedChunk,
    merge_chunks,
    decode_documents,
    encode_documents,
    split_into_leaves,
)
from pricestrata.llm.jobs import bpe_round_trip
from pricestrata.llm.tokenizer import Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    reference_token_ids,
    random_words,
    tokenizer,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, run_sql

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    "<|endoftext|>",
    "<|",
    "'",
    "'ll",
    "s",
    "a",
    "ab",
    " ",
    "\n",
    " ",
    "!",
    "7",
    "́",
    "̣",
    "Σ",
]
FRAGMENTS += ["ᄀ", "ᅡ", "ᆨ", "😀", "the ", "tion"]
RUNS = st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 40, 301]))
EDGE_CASE_TEXT_STRATEGY = st.lists(RUNS, max_size=25).map(
    lambda runs: "".join(fragment * repeats for fragment, repeats in runs)
)


@cache
def encoder(name: str) -> Encoder:
    return Encoder(tokenizer_path(name))


def as_bytes(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=120, deadline=None, derandomize=True, database=None)
@given(text=EDGE_CASE_TEXT_STRATEGY, leaf_chars=st.sampled_from([23, 200, 700]))
def test_merged_chunks_match_full_text_encoding(name, text, leaf_chars):
    leaves = split_into_leaves(text, leaf_chars)
    merged = merge_chunks(
        encoder(name),
        [EncodedChunk(leaf, encoder(name).encode(leaf)) for leaf in leaves],
    )
    assert (merged.text, merged.ids.tolist()) == (text, reference_token_ids(text, name))


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.none() | st.text() | EDGE_CASE_TEXT_STRATEGY, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encoder(TOKENIZERS[0]).is_wordwise and not encoder(TOKENIZERS[1]).is_wordwise
    encoded = encoder(TOKENIZERS[0]).encode_all(
        pa.array(["cut off", *texts], pa.string())[1:]
    )
    assert encoded.to_pylist() == [
        as_bytes(reference_token_ids(text)) for text in texts
    ]


def test_word_cache_eviction_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(tokenizer_module, "REMEMBERED_WORDS", 5)
    small_cache_encoder = Encoder(tokenizer_path())
    text = " ".join(random_words(random.Random(1), 200))
    for _ in range(2):
        assert small_cache_encoder.encode_all(pa.array([text])).to_pylist() == [
            as_bytes(reference_token_ids(text))
        ]


@pytest.mark.parametrize(("words", "letters"), [(40_000, 10), (200, 4000)])
def test_word_cache_memory_is_bounded(words, letters):
    rng = random.Random(4)
    fresh_encoder = Encoder(tokenizer_path())
    text = " ".join("".join(rng.choices("etaoinshr", k=letters)) for _ in range(words))
    texts = pa.array([text])
    expected = [as_bytes(reference_token_ids(text))]
    assert fresh_encoder.encode_all(pa.array([""])).to_pylist() == [b""]
    baseline_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for _ in range(2):
            assert fresh_encoder.encode_all(texts).to_pylist() == expected
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_arrow_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 500_000


def test_long_words_are_tokenized_in_small_batches(monkeypatch):
    rng = random.Random(5)
    spied_encoder = Encoder(tokenizer_path())
    texts = ["".join(rng.choices("日本語の文", k=1000)) for _ in range(100)]
    tokenizer_spy = Mock(wraps=spied_encoder._tokenizer)
    monkeypatch.setattr(spied_encoder, "_tokenizer", tokenizer_spy)
    assert spied_encoder.encode_all(pa.array(texts)).to_pylist() == [
        as_bytes(reference_token_ids(text)) for text in texts
    ]
    assert (
        max(
            len("".join(call.args[0]).encode())
            for call in tokenizer_spy.encode.call_args_list
        )
        < 40_000
    )


def test_merge_reencodes_small_boundary_window_in_text_without_spaces(monkeypatch):
    text = "".join(random.Random(2).choices("etaoinshr", k=40_000))
    spied_encoder = Encoder(tokenizer_path())
    chunks = [
        EncodedChunk(leaf, spied_encoder.encode(leaf))
        for leaf in split_into_leaves(text, 20_000)
    ]
    window_sizes = []
    original_encode = spied_encoder.encode
    monkeypatch.setattr(
        spied_encoder,
        "encode",
        lambda window: window_sizes.append(len(window)) or original_encode(window),
    )
    assert merge_chunks(spied_encoder, chunks).ids.tolist() == reference_token_ids(text)
    assert max(window_sizes) <= 512


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encodes_edge_case_long_and_duplicate_rows(spark, name):
    long_text = " ".join(random_words(random.Random(3), 30_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (20, long_text),
        (20, long_text[1:]),
        (None, "ab" * 5000),
        (21, "x"),
        (21, "x"),
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(corpus(spark, rows), "ids", "leaf"),
        tokenizer_path(name),
        leaf_chars=999,
    )
    expected = [(doc_id, reference_token_ids(text, name)) for doc_id, text in rows]
    decode = tokenizer(name).decode
    expected = [
        (
            doc_id,
            len(token_ids),
            as_bytes(token_ids),
            decode(token_ids, skip_special_tokens=False),
        )
        for doc_id, token_ids in expected
    ]
    assert sorted(collect_sorted_rows(encoded_df), key=repr) == sorted(
        expected, key=repr
    )


def test_byte_level_encoding_round_trips(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    decoded_df = decode_documents(
        encode_documents(corpus(spark, enumerate(EDGE_CASE_TEXTS)), path, leaf_chars=3),
        path,
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == [
        (doc_id, text or "") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_empty_input_returns_no_rows(spark):
    assert encode_documents(corpus(spark, [])).count() == 0


def test_sample_corpus_digests_match_reference(spark, small_dir):
    expected = []
    for doc_id, text in collect_sorted_rows(
        run_sql(small_dir, "SELECT doc_id, text FROM documents")
    ):
        token_ids = reference_token_ids(text)
        payloads = (
            as_bytes(token_ids),
            tokenizer().decode(token_ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_rows(bpe_round_trip(spark, small_dir)) == expected
