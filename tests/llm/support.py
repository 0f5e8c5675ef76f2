"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from tests.support import make_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "İSTANBUL ΟΔΟΣ ß",
    "日本語 😀 é é",
    "\x00 \x1c\x85 .",
    "12 34",
]


def corpus(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    return make_dataframe(spark, "doc_id bigint, text string", rows).repartition(
        num_partitions
    )


def with_conflicting_columns(docs_df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with internal names, a non-comparable map column, and one whose name needs quoting."""
    conflicting_names = [
        "input",
        "row",
        "size",
        "digest",
        "document",
        "count",
        "_group_0",
        "a.b c",
        *extra_names,
    ]
    return docs_df.withColumns(
        {name: lit("extra") for name in conflicting_names}
        | {"tags": create_map(lit(1), lit(2))}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, length: int, vocab_size: int = 2000) -> list[str]:
    """Generate random words with a heavily skewed frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a near-duplicate of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"new{rng.randrange(10_000)}"
        ] * rng.randrange(2)
    return words


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def uses_python_workers(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|MapInArrow",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )
