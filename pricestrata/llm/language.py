"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Training texts are clustered per
language, so different scripts and styles get separate centroids. A new text is assigned the language of the centroid
with the highest cosine similarity, and is rejected if that score is unusually low for the language's training texts.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    floor,
    pandas_udf,
    xxhash64,
)

from pricestrata.llm.columns import with_struct_fields
from pricestrata.llm.hashing import to_code_points, hash_ngrams
from pricestrata.llm.tasks import count_buckets
from pricestrata.operators.dedup import top_n_per_key
from pricestrata.session import materialize
from pricestrata.workers import ship_library

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3, 4)
FEATURE_BITS = 16
KMEANS_ITERATIONS = 10
OVERSAMPLING_MARGIN = 30
SCORE_BINS = 1000
MAX_MODEL_BYTES = 512 * 1024 * 1024

Vector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Its size scales with the number of languages, not the number of training texts.

    Attributes:
        idf: the inverse document frequency of each feature.
        centroids: a matrix with one unit-norm column per centroid.
        languages: the language of each centroid.
        least_scores: the cosine similarity below which a prediction is rejected, per language.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_scores: dict[str, float]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        n_clusters: int = 4,
        sample_per_language: int = 1000,
        outlier_fraction: float = 0.01,
        threshold_scale: float = 0.8,
    ) -> LanguageModel:
        """Fit on rows with a non-null ``lang`` and a ``text`` containing a letter. Duplicate rows are all counted.

        Document frequencies and rejection thresholds use all of those rows. Only clustering uses a hash-based sample,
        of at most ``sample_per_language`` distinct texts. Each language's rejection threshold is ``threshold_scale``
        times the ``outlier_fraction`` quantile of the scores of its correctly classified training texts.
        """
        examples = labelled.select(col("lang").alias("lang"), col("text").alias("text"))
        examples = examples.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        n_texts, n_languages = examples.agg(count("*"), count_distinct("lang")).first()
        if n_languages * n_clusters * 4 << FEATURE_BITS > MAX_MODEL_BYTES:
            raise ValueError(
                f"{n_clusters} centroids for each of {n_languages} languages are too large to broadcast."
            )

        def extract_features(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            return (_count_ngrams(text)[0] for text in batch["text"].to_pylist())

        doc_frequencies = count_buckets(
            examples.select("text"), extract_features, 1 << FEATURE_BITS
        )
        idf = (1 + np.log((1 + n_texts) / (1 + doc_frequencies))).astype(np.float32)

        def fit_centroids(sample: pd.DataFrame) -> pd.DataFrame:
            centroids = _fit_spherical_kmeans(
                [_to_tfidf_vector(text, idf) for text in sorted(sample["text"])],
                n_clusters,
            )
            return pd.DataFrame(
                {
                    "lang": sample["lang"][0],
                    "centroid": [row.tobytes() for row in centroids],
                }
            )

        samples = _sample_per_language(examples, sample_per_language).groupBy("lang")
        centroid_rows = sorted(
            samples.applyInPandas(
                fit_centroids, "lang string, centroid binary"
            ).collect()
        )
        centroids = np.frombuffer(
            b"".join(row.centroid for row in centroid_rows), np.float32
        ).reshape(-1, len(idf))
        model = cls(
            idf,
            np.ascontiguousarray(centroids.T),
            [row.lang for row in centroid_rows],
            {},
        )
        quantiles = _compute_score_thresholds(
            model.identify(examples), outlier_fraction
        )
        return replace(
            model,
            least_scores={
                language: threshold_scale * score
                for language, score in quantiles.items()
            },
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Classify each row using its full ``text``, adding or replacing these columns:

        - ``nearest_lang`` and its cosine similarity, ``score``. Ties go to the first language in code point order.
        - ``rejected`` and ``language``, which is the nearest language, or ``und`` if rejected.

        Text that is null or has no letters gets ``und`` in both language columns and a score of 0, as does all text
        if the model had no training data. No other column is read. Empty input yields an empty result.
        """
        ship_library(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @pandas_udf(
            "nearest_lang string, score double, rejected boolean, language string"
        )
        def classify(texts: pd.Series) -> pd.DataFrame:
            predictions = [
                broadcast_model.value.classify(text) for text in texts.fillna("")
            ]
            return pd.DataFrame(
                predictions, columns=["nearest_lang", "score", "rejected", "language"]
            )

        return with_struct_fields(docs, classify("text"))

    def classify(self, text: str) -> tuple[str, float, bool, str]:
        """Classify a single text, returning the output fields of :meth:`identify` as a tuple."""
        features, weights = _to_tfidf_vector(text, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True, UNDETERMINED
        similarities = np.einsum(
            "f,fc->c", weights, self.centroids.take(features, axis=0)
        )
        nearest_lang = self.languages[similarities.argmax()]
        score = min(1.0, float(similarities.max()))
        rejected = score < self.least_scores.get(nearest_lang, 0.0)
        return nearest_lang, score, rejected, UNDETERMINED if rejected else nearest_lang


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that preserves Unicode letters and marks and maps all other code points to a space."""
    is_letter_or_mark = [
        unicodedata.category(chr(code_point))[0] in "LM"
        for code_point in range(sys.maxunicode + 1)
    ]
    return np.where(
        is_letter_or_mark, np.arange(len(is_letter_or_mark)), ord(" ")
    ).astype(np.uint32)


def _count_ngrams(text: str) -> Vector:
    """Return hashed n-gram features and counts, after lowercasing and collapsing non-letter runs to a single space."""
    if not any(map(str.isalpha, text)):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    code_points = _build_letter_table().take(to_code_points(f" {text.lower()} "))
    keep_mask = code_points != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[0] = True
    return np.unique(
        hash_ngrams(code_points[keep_mask], NGRAM_LENGTHS, FEATURE_BITS),
        return_counts=True,
    )


def _to_tfidf_vector(text: str, idf: np.ndarray) -> Vector:
    features, counts = _count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, weights / np.sqrt(np.square(weights).sum())


def _sample_per_language(examples: DataFrame, sample_size: int) -> DataFrame:
    """Sample the texts with the lowest hashes per language. Hashes are selected first so only sampled texts shuffle.

    Hashes are uniformly distributed, so their count gives a cutoff that leaves a small multiple of ``sample_size``
    candidates for exact ranking.
    """
    hashed = examples.withColumn("hash", xxhash64("text"))
    hashes = materialize(hashed.select("lang", "hash").distinct(), "hashes")
    is_candidate = (col("hash") / 2.0**64 + 0.5) * col(
        "count"
    ) <= 2 * sample_size + OVERSAMPLING_MARGIN
    candidates = hashes.join(broadcast(hashes.groupBy("lang").count()), "lang").where(
        is_candidate
    )
    sampled_keys = top_n_per_key(
        candidates, ["lang"], ["hash"], sample_size, "rank"
    ).select("lang", "hash")
    return (
        hashed.join(broadcast(sampled_keys), ["lang", "hash"], "semi")
        .drop("hash")
        .distinct()
    )


def _fit_spherical_kmeans(vectors: list[Vector], n_clusters: int) -> np.ndarray:
    """Return unit-norm centroids, initialised from evenly spaced input vectors. Empty clusters are dropped."""

    def compute_centroid(members: list[Vector]) -> np.ndarray:
        total = np.zeros(1 << FEATURE_BITS, np.float32)
        for features, weights in members:
            total[features] += weights
        return total / max(np.sqrt(np.square(total).sum()), np.finfo(np.float32).tiny)

    clusters = [
        [vectors[(2 * i + 1) * len(vectors) // (2 * n_clusters)]]
        for i in range(n_clusters)
    ]
    for _ in range(KMEANS_ITERATIONS):
        centroids = np.stack(
            [compute_centroid(members) for members in clusters if members]
        )
        clusters = [[] for _ in centroids]
        for features, weights in vectors:
            clusters[
                np.einsum("cf,f->c", centroids.take(features, axis=1), weights).argmax()
            ].append((features, weights))
    return np.stack([compute_centroid(members) for members in clusters if members])


def _compute_score_thresholds(
    predictions: DataFrame, quantile: float
) -> dict[str, float]:
    """Estimate the given score quantile of each language's correctly classified texts from a histogram."""
    correct_predictions = predictions.where(col("nearest_lang") == col("lang"))
    histogram = correct_predictions.groupBy(
        "lang", floor(col("score") * SCORE_BINS).alias("bin")
    ).count()
    lang_window = Window.partitionBy("lang")
    cumulative_fraction = F.sum("count").over(lang_window.orderBy("bin")) / F.sum(
        "count"
    ).over(lang_window)
    inlier_bins = histogram.withColumn("so_far", cumulative_fraction).where(
        col("so_far") > quantile
    )
    return dict(inlier_bins.groupBy("lang").agg(F.min("bin") / SCORE_BINS).collect())
