"""Toxicity scoring by logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The features follow Wang and Manning, "Baselines and Bigrams" (2012): each n-gram present in a text is weighted by the
log ratio of its frequency in toxic and non-toxic texts. Features are not length-normalized, so an insult has the same
weight in a long document as in a short one. Counting and training both run on Spark, over all labelled rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, pandas_udf, udf

from pricestrata.llm.columns import with_struct_fields
from pricestrata.llm.hashing import to_code_points, distinct, hash_ngrams
from pricestrata.llm.tasks import count_buckets
from pricestrata.session import ScratchTables
from pricestrata.workers import ship_library

# Long enough to capture the stem of an insult. N-grams do not cross word boundaries, which limits their number.
NGRAM_LENGTHS = range(3, 9)
BUCKET_BITS = 21
TRAINING_STEPS = 60


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. It takes a few megabytes regardless of the training set size.

    Attributes:
        features: the feature index of each hash bucket, or -1 if the bucket is unused.
        weights: each feature's contribution to the log odds, already scaled by its log-count ratio.
    """

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, labelled_docs: DataFrame, max_features: int = 4096, penalty: float = 1.0
    ) -> ToxicityModel:
        """Train on the rows where ``toxic`` is 0 or 1. Null ``text`` is treated as empty; rows are not deduplicated.

        The regression uses the ``max_features`` buckets whose counts differ most significantly between the classes.
        ``penalty`` is the elastic net regularization strength relative to the summed loss. If a class is missing or no
        n-gram is discriminative, the model always predicts the smoothed toxic class prior, which is 0.1 for empty input.
        """
        examples = labelled_docs.select(
            col("toxic").cast("int").alias("label"), col("text").alias("text")
        )
        examples = examples.where(col("label").isin(0, 1))

        def extract_buckets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for label, text in zip(
                batch["label"].to_pylist(), batch["text"].to_pylist()
            ):
                yield distinct(_hash_char_ngrams(text)) + (label << BUCKET_BITS)

        clean_counts, toxic_counts = count_buckets(
            examples, extract_buckets, 2 << BUCKET_BITS
        ).reshape(2, -1)
        top_buckets, ratios = _log_count_ratios(
            toxic_counts, clean_counts, max_features
        )
        bucket_to_feature = np.full(
            1 << BUCKET_BITS, -1, np.min_scalar_type(-max_features)
        )
        bucket_to_feature[top_buckets] = np.arange(len(top_buckets))
        n_rows, n_toxic = examples.agg(count("*"), count_if(col("label") == 1)).first()
        if n_toxic in (0, n_rows) or not ratios.any():
            return cls(
                bucket_to_feature,
                np.zeros(len(top_buckets)),
                math.log((n_toxic + 0.1) / (n_rows - n_toxic + 0.9)),
            )
        broadcast_features = labelled_docs.sparkSession.sparkContext.broadcast(
            bucket_to_feature
        )

        @udf(VectorUDT(), useArrow=False)
        def vectorize(text: str | None) -> SparseVector:
            feature_ids = _extract_feature_ids(broadcast_features.value, text)
            return SparseVector(len(ratios), feature_ids, ratios[feature_ids])

        regression = LogisticRegression(
            regParam=penalty / n_rows,
            elasticNetParam=0.5,
            standardization=False,
            maxIter=TRAINING_STEPS,
        )
        with ScratchTables(labelled_docs.sparkSession) as scratch:
            train_df = examples.select(
                "label", vectorize("text").alias("features")
            ).hint("rebalance")
            model = regression.fit(scratch.table(train_df))
        return cls(
            bucket_to_feature, model.coefficients.toArray() * ratios, model.intercept
        )

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is toxic, and ``predicted``, 1 if ``score >= threshold``.

        Existing columns with those names are overwritten, and only ``text`` is read. A null or empty text scores the
        same as a text with no known n-grams. Duplicate rows get identical scores. Empty input produces an empty result.
        """
        ship_library(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @pandas_udf("score double, predicted int")
        def predict(texts: pd.Series) -> pd.DataFrame:
            scores = np.array(
                [broadcast_model.value.probability(text) for text in texts.fillna("")]
            )
            return pd.DataFrame(
                {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}
            )

        return with_struct_fields(docs, predict("text"))

    def probability(self, text: str | None) -> float:
        log_odds = (
            self.intercept
            + self.weights[_extract_feature_ids(self.features, text)].sum()
        )
        return (1 + math.tanh(log_odds / 2)) / 2


def _hash_char_ngrams(text: str | None) -> np.ndarray:
    code_points = np.maximum(to_code_points(f" {(text or '').lower()} "), ord(" "))
    return hash_ngrams(code_points, NGRAM_LENGTHS, BUCKET_BITS, in_words=True)


def _extract_feature_ids(bucket_to_feature: np.ndarray, text: str | None) -> np.ndarray:
    feature_ids = bucket_to_feature.take(_hash_char_ngrams(text))
    return distinct(feature_ids[feature_ids >= 0])


def _log_count_ratios(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``max_features`` buckets by G statistic, along with their log-count ratios.

    Smoothing splits two pseudo-counts per bucket in proportion to the class sizes. Add-one smoothing would bias every
    rare n-gram toward the minority class.
    """
    nonempty_buckets = np.flatnonzero(toxic_counts + clean_counts)
    counts = np.stack([toxic_counts[nonempty_buckets], clean_counts[nonempty_buckets]])
    class_proportions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    smoothed = counts + 2 * class_proportions
    log_lift = np.log(smoothed / (smoothed.sum(axis=0) * class_proportions))
    top_indices = np.argsort(-(smoothed * log_lift).sum(axis=0), kind="stable")[
        :max_features
    ]
    return (
        nonempty_buckets[top_indices],
        log_lift[0, top_indices] - log_lift[1, top_indices],
    )
