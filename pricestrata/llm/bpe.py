"""Distributed BPE encoding using a tree merge, and decoding.

Long texts are split recursively at the midpoint, regardless of token boundaries, and the leaf chunks are encoded in
parallel tasks. Adjacent chunks are then merged bottom-up by re-encoding a window around their boundary. The window
doubles until its tokens match those of both chunks, so the result is the same as encoding the whole text at once.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from pricestrata.llm.columns import or_empty
from pricestrata.llm.tasks import split_batches_by_size
from pricestrata.llm.tokenizer import ID_TYPE, Encoder
from pricestrata.workers import Batches, map_batches

INITIAL_WINDOW_CHARS = 128
MIN_MATCHING_TOKENS = 16
# Approximate output bytes (token ids plus decoded text) per byte of input text, rounded up.
ENCODING_EXPANSION_FACTOR = 4

ENCODED_SCHEMA = "doc_id bigint, ids binary, decoded string"
LEAF_SCHEMA = "doc_id bigint, digest binary, leaf bigint, text string"


class EncodedChunk(NamedTuple):
    """A text chunk and the token ids produced by encoding it in isolation."""

    text: str
    ids: np.ndarray


def encode_documents(
    docs: DataFrame, tokenizer_file: str | None = None, leaf_chars: int = 16_384
) -> DataFrame:
    """Encode and decode every ``text``, returning one row of ``doc_id, n_tokens, ids, decoded`` per input row.

    ``ids`` holds little-endian unsigned 32-bit integers, and ``decoded`` is their decoded text, including special
    tokens. Texts of up to ``leaf_chars`` characters are encoded in their input partition; only the leaf chunks of
    longer texts are shuffled.

    Null or empty text produces no tokens and decodes to the empty string. Null and duplicate ``doc_id`` values are
    passed through, and duplicate rows are preserved. Other columns are dropped. Empty input returns an empty result.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive.")
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_file))

    def encode_short_texts(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, growth=ENCODING_EXPANSION_FACTOR):
            yield _build_decoded_batch(
                encoder.value, batch["doc_id"], encoder.value.encode_all(batch["text"])
            )

    def split_long_texts(batches: Batches) -> Batches:
        schema = pa.schema(
            {
                "doc_id": pa.int64(),
                "digest": pa.binary(),
                "leaf": pa.int64(),
                "text": pa.string(),
            }
        )
        for row in _rows(batches):
            doc_key = {
                "doc_id": row["doc_id"],
                "digest": hashlib.sha256(row["text"].encode()).digest(),
            }
            leaves = enumerate(split_into_leaves(row["text"], leaf_chars))
            yield pa.RecordBatch.from_pylist(
                [doc_key | {"leaf": index, "text": chunk} for index, chunk in leaves],
                schema,
            )

    def encode_leaves(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, growth=ENCODING_EXPANSION_FACTOR):
            yield batch.append_column("ids", encoder.value.encode_all(batch["text"]))

    def merge_leaves(batches: Batches) -> Batches:
        for (doc_id, _, copies), rows in groupby(
            _rows(batches), itemgetter("doc_id", "digest", "copies")
        ):
            merged = merge_chunks(
                encoder.value,
                [
                    EncodedChunk(row["text"], np.frombuffer(row["ids"], ID_TYPE))
                    for row in rows
                ],
            )
            encoded = _build_decoded_batch(
                encoder.value,
                pa.array([doc_id], pa.int64()),
                pa.array([merged.ids.tobytes()]),
            )
            for _ in range(copies):
                yield encoded

    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), or_empty("text").alias("text")
    )
    is_long = F.length("text") > leaf_chars
    # The groupBy that counts duplicate rows also provides the shuffle that distributes a text's leaves across tasks.
    leaves = map_batches(texts.filter(is_long), split_long_texts, LEAF_SCHEMA)
    leaves = leaves.groupBy(*leaves.columns).agg(count("*").alias("copies"))
    leaves = map_batches(
        leaves, encode_leaves, f"{LEAF_SCHEMA}, copies bigint, ids binary"
    )
    sorted_leaves = leaves.repartition("doc_id", "digest").sortWithinPartitions(
        "doc_id", "digest", "leaf"
    )
    encoded = map_batches(
        texts.filter(~is_long), encode_short_texts, ENCODED_SCHEMA
    ).union(map_batches(sorted_leaves, merge_leaves, ENCODED_SCHEMA))
    n_tokens = (octet_length("ids") / ID_TYPE.itemsize).cast("bigint")
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), "ids", "decoded")


def decode_documents(
    encoded: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Decode stored token ``ids``, returning ``doc_id, ids, decoded`` per row. Null ``ids`` are treated as empty."""
    encoder = encoded.sparkSession.sparkContext.broadcast(Encoder(tokenizer_file))

    def decode_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "ids"):
            yield _build_decoded_batch(
                encoder.value, batch["doc_id"], batch["ids"].fill_null(b"")
            )

    return map_batches(
        encoded.select(col("doc_id").cast("bigint").alias("doc_id"), "ids"),
        decode_batches,
        ENCODED_SCHEMA,
    )


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively split a text into leaf chunks.

    A combining mark is never separated from its base character, because it can modify the base from any distance.
    """
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    while middle < len(text) and unicodedata.category(text[middle]).startswith("M"):
        middle += 1
    if middle == len(text):
        return [text]
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def merge_chunks(encoder: Encoder, chunks: Sequence[EncodedChunk]) -> EncodedChunk:
    """Merge consecutive chunks pairwise in a balanced binary tree."""
    if len(chunks) == 1:
        return chunks[0]
    middle = len(chunks) // 2
    return _join(
        encoder,
        merge_chunks(encoder, chunks[:middle]),
        merge_chunks(encoder, chunks[middle:]),
    )


def _join(encoder: Encoder, left: EncodedChunk, right: EncodedChunk) -> EncodedChunk:
    """Merge two adjacent chunks by re-encoding a window around their boundary.

    Comparing the encoded window with its two sides encoded separately shows which tokens change at the boundary. The
    result is accepted once, on each side, those tokens plus a margin of unchanged tokens match the chunk's own tokens
    at the boundary. The margin is longer than any special token. The check is skipped for a chunk that the window
    fully covers, so the loop always terminates.
    """
    margin = max(MIN_MATCHING_TOKENS, encoder.longest_added_token + 1)
    window_chars = INITIAL_WINDOW_CHARS
    while True:
        left_tail = left.text[-window_chars:]
        right_head = right.text[:window_chars]
        tail_ids = encoder.encode(left_tail)
        head_ids = encoder.encode(right_head)
        window_ids = encoder.encode(left_tail + right_head)
        prefix_length = _common_prefix_length(tail_ids, window_ids)
        suffix_length = _common_prefix_length(
            head_ids[::-1], window_ids[prefix_length:][::-1]
        )
        n_changed_left = len(tail_ids) - prefix_length
        n_changed_right = len(head_ids) - suffix_length
        left_matches = (
            window_chars >= len(left.text)
            or _common_prefix_length(tail_ids[::-1], left.ids[::-1])
            >= n_changed_left + margin
        )
        right_matches = (
            window_chars >= len(right.text)
            or _common_prefix_length(head_ids, right.ids) >= n_changed_right + margin
        )
        if left_matches and right_matches:
            boundary_ids = window_ids[prefix_length : len(window_ids) - suffix_length]
            ids = np.concatenate(
                [
                    left.ids[: len(left.ids) - n_changed_left],
                    boundary_ids,
                    right.ids[n_changed_right:],
                ]
            )
            return EncodedChunk(left.text + right.text, ids)
        window_chars *= 2


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _rows(batches: Batches) -> Iterator[dict]:
    return (
        row for batch in split_batches_by_size(batches) for row in batch.to_pylist()
    )


def _build_decoded_batch(
    encoder: Encoder, doc_ids: pa.Array, ids: pa.Array
) -> pa.RecordBatch:
    decoded = [
        encoder.decode(np.frombuffer(value.as_buffer(), ID_TYPE)) for value in ids
    ]
    return pa.record_batch(
        {"doc_id": doc_ids, "ids": ids, "decoded": pa.array(decoded, pa.string())}
    )
