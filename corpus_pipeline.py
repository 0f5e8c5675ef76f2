"""From raw documents to token ids: filter, deduplicate, mix and encode.

Run it with ``spark-submit corpus_pipeline.py DATA OUTPUT``, where ``DATA`` holds ``documents`` and ``labels``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, struct

from pricestrata.llm.bpe import encode_documents
from pricestrata.llm.columns import (
    WORD_PATTERN,
    let,
    pack_input_columns,
    unpack_input_columns,
    with_struct_fields,
)
from pricestrata.llm.jaccard_join import JaccardJoin
from pricestrata.llm.jobs import assign_cyclic_weights, fit_quality_model
from pricestrata.llm.line_dedup import dedup_lines
from pricestrata.llm.mixing import mix_sources
from pricestrata.llm.quality import filter_by_quality
from pricestrata.llm.tables import read_documents
from pricestrata.session import ScratchTables, build_session, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, too repetitive or rejected by the quality model."""
    return filter_by_quality(docs, fit_quality_model(spark, docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that lose all their words (e.g. exact copies)."""
    deduped_df = dedup_lines(
        pack_input_columns(docs, doc_id=col("doc_id"), text=col("text"))
    )

    def with_keep_flag(text: Column) -> Column:
        return struct(
            text.alias("text"),
            ((size("removed_lines") == 0) | text.rlike(WORD_PATTERN)).alias("stays"),
        )

    filtered_df = with_struct_fields(
        deduped_df, let(col("text"), with_keep_flag)
    ).filter("stays")
    return _recompute_char_count(unpack_input_columns(filtered_df, text=col("text")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with Jaccard similarity >= 0.8 on five-word shingles, keeping each group's lowest id.

    Documents with no words are always kept.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).drop_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target word share. A document may appear up to three times, in part or not at all."""
    return _recompute_char_count(
        mix_sources(docs, assign_cyclic_weights(docs)).documents()
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including repeats, as token ids and add a SHA-256 hash of the decoded text."""
    return (
        encode_documents(docs)
        .withColumn("decoded_sha256", sha2("decoded", 256))
        .drop("decoded")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written to the shared folder and read by the next."""
    docs = read_documents(spark, sf_dir)
    *preprocessing_stages, (_, final_stage) = STAGES
    with ScratchTables(spark) as scratch:
        for _, stage in preprocessing_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "corpus")


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the encoded corpus")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
