"""Jobs that run the corpus operators on the tables in a data directory, each called as ``job(spark, data_dir)``.

Every job returns one row per document. Large values such as token ids are replaced with digests, so output can be
compared across runs or systems.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, sha2

from pricestrata.llm.bpe import encode_documents
from pricestrata.llm.columns import join_stored_table, without_whitespace
from pricestrata.llm.exact_dedup import find_exact_duplicates
from pricestrata.llm.jaccard_join import JaccardJoin
from pricestrata.llm.language import LanguageModel
from pricestrata.llm.line_dedup import dedup_lines
from pricestrata.llm.mixing import sort_sources, mix_sources
from pricestrata.llm.quality import LikelihoodRatio, assess_quality
from pricestrata.llm.tables import in_fold, read_documents, read_labels
from pricestrata.llm.token_store import TokenStore, write_token_store
from pricestrata.llm.toxicity import ToxicityModel
from pricestrata.session import new_work_folder


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards with end-of-document id 1, then read it all back through the index."""
    path = new_work_folder(spark, "tokens")
    write_token_store(read_documents(spark, data_dir), path, end_id=1)
    store = TokenStore.open(spark, path)
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    digests = sha2("ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encode_documents(read_documents(spark, data_dir)).select(
        "doc_id", "n_tokens", *digests
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the corpus and predict the language of every document.

    ``lang_pred`` is the nearest language even when ``rejected`` flags the prediction as low-confidence.
    """
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    scored = LanguageModel.fit(docs.filter(~held_out)).identify(docs)
    prediction = col("nearest_lang").alias("lang_pred")
    return scored.select(
        "doc_id", held_out.alias("held_out"), prediction, "score", "rejected"
    )


def assign_cyclic_weights(docs: DataFrame) -> dict[str | None, int]:
    """Assign the repeating weights 1, 2, 3, 1, 2, ... to the sources in sorted order."""
    sources = sort_sources(
        source for (source,) in docs.select("source").distinct().collect()
    )
    return dict(zip(sources, cycle([1, 2, 3])))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources using :func:`assign_cyclic_weights` and report the number of words each document contributes.

    The word budget equals the total word count of the corpus.
    """
    docs = read_documents(spark, data_dir)
    return mix_sources(docs, assign_cyclic_weights(docs)).usage()


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> LikelihoodRatio:
    """Fit a likelihood ratio model of the documents labelled high-quality against the full corpus."""
    return LikelihoodRatio.fit(
        docs, read_labels(spark, data_dir).filter(col("quality") == 1)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for every document and flag whether it is suitable for training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return assess_quality(docs, fit_quality_model(spark, docs, data_dir)).drop("text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on 75% of the labels and score every document."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    labels = (
        read_labels(spark, data_dir)
        .filter(~held_out)
        .select("doc_id", "toxic")
        .dropna()
    )
    scored = ToxicityModel.fit(join_stored_table(docs, labels, ["doc_id"])).score(
        docs, threshold=0.3
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document and report which lines were removed."""
    return dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with a Jaccard similarity of at least 0.9 on three-word shingles."""
    return JaccardJoin(shingle_words=3, threshold=0.9).components(
        read_documents(spark, data_dir)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest document in each group as kept."""
    groups = find_exact_duplicates(read_documents(spark, data_dir), without_whitespace)
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")
