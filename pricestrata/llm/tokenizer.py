"""A broadcastable wrapper around a ``tokenizers`` tokenizer for encoding batches of texts."""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pricestrata.llm.columns import WHITESPACE
from pricestrata.llm.hashing import TokenizedTexts
from pricestrata.llm.tasks import runs
from pricestrata.llm.word_cache import WordCache

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "word_bpe_49k.json"
REMEMBERED_WORDS = 600_000
WORD_CACHE_BYTES = 32 * 1024 * 1024
WORDS_PER_CALL = 1024
BYTES_PER_CALL = 32 * 1024

# Pipeline steps of tokenizers that drop whitespace and use end-of-word markers. No step uses context across
# whitespace, so words can be encoded independently.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class Encoder:
    """Text encoder that matches the output of ``tokenizers`` without added special tokens, truncation or padding.

    If the tokenizer is known to encode words independently, each distinct word is encoded once rather than once per
    occurrence. Otherwise, each text is encoded in full.
    """

    def __init__(self, tokenizer_file: str | None = None):
        """Load a tokenizer JSON file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        path = Path(
            tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._definition = path.read_text(encoding="utf-8")
        config = json.loads(self._definition)
        added_tokens = config["added_tokens"]
        self.greatest_id = max(
            [
                *config["model"]["vocab"].values(),
                *(token["id"] for token in added_tokens),
            ]
        )
        self.longest_added_token = max(
            (len(token["content"].encode()) for token in added_tokens), default=0
        )
        self.is_wordwise = (
            config["normalizer"]
            == {"type": "Sequence", "normalizers": WORDWISE_NORMALIZERS}
            and config["pre_tokenizer"]
            == {"type": "Sequence", "pretokenizers": WORDWISE_PRE_TOKENIZERS}
            and not any(
                space in token["content"]
                for token in added_tokens
                for space in WHITESPACE
            )
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _known(self) -> WordCache:
        return WordCache(REMEMBERED_WORDS, WORD_CACHE_BYTES)

    def encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def decode(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def encode_all(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the serialized token ids of each text. Nulls are treated as empty strings."""
        if not self.is_wordwise:
            return pa.array(
                [self.encode(text or "").tobytes() for text in texts.to_pylist()],
                pa.binary(),
            )
        tokenized = TokenizedTexts.of(texts)
        encoded_words = self._encode_words(tokenized.vocabulary).take(tokenized.codes)
        return pc.binary_join(
            pa.ListArray.from_arrays(tokenized.bounds, encoded_words), b""
        )

    def _encode_words(self, vocabulary: list[str]) -> pa.BinaryArray:
        words = pa.array(vocabulary, pa.binary())
        hashes = np.fromiter(map(hash, vocabulary), np.int64, len(vocabulary)).astype(
            np.uint32
        )
        cached_ids = self._known.get(words, hashes)
        if not cached_ids.null_count:
            return cached_ids
        is_cache_miss = cached_ids.is_null()
        uncached = words.filter(is_cache_miss)
        sizes = pc.binary_length(uncached).to_numpy()
        chunks = runs(
            np.arange(len(uncached)) // WORDS_PER_CALL,
            np.cumsum(sizes, dtype=np.int64) // BYTES_PER_CALL,
        )
        new_ids = pa.concat_arrays(
            [self._encode_anew(uncached[start:end]) for start, end in chunks]
        )
        self._known.add(
            uncached, hashes[is_cache_miss.to_numpy(zero_copy_only=False)], new_ids
        )
        return pc.replace_with_mask(cached_ids, is_cache_miss, new_ids)

    def _encode_anew(self, words: pa.BinaryArray) -> pa.BinaryArray:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * ID_TYPE.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(np.array(encoding.ids, ID_TYPE)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)
