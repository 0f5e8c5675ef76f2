"""Quality filtering: basic text rules, then the likelihood ratio of trusted to raw text over hashed n-grams.

The ratio is the importance weight of Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023). Here its log is divided by the number of n-grams and compared with a threshold, so filtering is deterministic.
Everything is a Spark SQL expression, and scoring a document needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from pricestrata.llm.columns import (
    WORD_PATTERN,
    join_stored_table,
    constant_array,
    let,
    or_empty,
    pack_input_columns,
    unpack_input_columns,
    with_struct_fields,
    words,
)

SYMBOL = r"[#*$%&|<>]"
# Tokens for the likelihood ratio: runs of ASCII punctuation, and runs of other non-whitespace characters.
TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"
REPEAT_WINDOW = 8
# Weights are fixed-point integers in millionths of a nat, so their sums are exact.
WEIGHT_SCALE = 1_000_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Attributes:
        min_words: the minimum word count to pass the base rules.
        max_repeat_percent: the maximum percentage of words in repeated n-grams to pass the base rules.
        min_log_ratio: the minimum mean log ratio per n-gram. Text equally likely under both models scores 0; the
            default keeps text that is at least 0.8 times as likely, per n-gram, under the trusted model.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_log_ratio: float = math.log(0.8)


@dataclass(frozen=True)
class LikelihoodRatio:
    """The log ratio of trusted to raw probability for each hash bucket of unigrams and bigrams."""

    weights: tuple[int, ...]

    @classmethod
    def fit(
        cls, docs: DataFrame, trusted_ids: DataFrame, buckets: int = 4096
    ) -> LikelihoodRatio:
        """Fit the weights by counting, in one pass, the n-grams of all documents and of those with a trusted ``doc_id``.

        Raw counts use add-one smoothing. Trusted counts get the same total pseudocount, distributed in proportion to
        the raw counts, so a small trusted set gives weights near 0 and an empty one rejects nothing. More buckets need
        more trusted text: with sparse counts, sampling noise penalises good documents.
        """
        trusted_ids = (
            trusted_ids.select("doc_id", lit(True).alias("trusted")).dropna().distinct()
        )
        labelled_docs = join_stored_table(
            docs.select("doc_id", "text"), trusted_ids, ["doc_id"], "left"
        )
        ngrams = labelled_docs.select(
            explode(_ngram_bucket_ids(col("text"), buckets)).alias("bucket"), "trusted"
        )
        raw_counts = [1] * buckets
        trusted_counts = [0] * buckets
        for bucket, n_raw, n_trusted in (
            ngrams.groupBy("bucket").agg(F.count("*"), F.count("trusted")).collect()
        ):
            raw_counts[bucket] += n_raw
            trusted_counts[bucket] += n_trusted
        raw_total = sum(raw_counts)
        trusted_total = sum(trusted_counts) + buckets
        ratios = (
            (n_trusted * raw_total / n_raw + buckets) / trusted_total
            for n_raw, n_trusted in zip(raw_counts, trusted_counts)
        )
        return cls(tuple(round(WEIGHT_SCALE * math.log(ratio)) for ratio in ratios))

    def score(self, text: Column) -> Column:
        """Return the mean weight of a text's n-grams in nats, or 0 if it has none."""
        weights = constant_array(self.weights, "int")

        def compute_mean_weight(buckets: Column) -> Column:
            total = aggregate(
                buckets,
                lit(0).cast("bigint"),
                lambda acc, bucket: acc + get(weights, bucket),
            )
            return total / greatest(size(buckets), lit(1)) / WEIGHT_SCALE

        return let(_ngram_bucket_ids(text, len(self.weights)), compute_mean_weight)


def assess_quality(
    docs: DataFrame, ratio: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality of each row's full ``text``, adding or replacing these columns:

    - ``n_words`` and ``word_chars``, the number of words and of code points in them;
    - ``n_symbols``, the number of characters matching ``SYMBOL``;
    - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``, the number of words covered by repeated n-grams of ``REPEAT_WINDOW`` words;
    - ``base_failed``, ``kept`` and ``log_ratio``. A value equal to a threshold passes.

    A null or empty text has all-zero metrics and fails the base rules. No other column is read, so nulls elsewhere
    have no effect and duplicate rows get the same result. Empty input produces an empty result.
    """
    text = or_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(all_words: Column) -> Column:
        counts = {
            "n_words": size(all_words),
            "word_chars": length(concat_ws("", all_words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_words_in_repeated_ngrams(all_words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    def apply_rules(log_ratio: Column) -> Column:
        n_words = col("n_words")
        n_repeat_words = col("n_repeat_words")
        base_failed = (n_words < rules.min_words) | (
            100 * n_repeat_words > rules.max_repeat_percent * n_words
        )
        passes_filter = ~base_failed & (log_ratio >= rules.min_log_ratio)
        return struct(
            base_failed.alias("base_failed"),
            passes_filter.alias("kept"),
            log_ratio.alias("log_ratio"),
        )

    return with_struct_fields(
        with_struct_fields(docs, let(words(text), compute_metrics)),
        let(ratio.score(text), apply_rules),
    )


def filter_by_quality(
    docs: DataFrame, ratio: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with the input columns unchanged."""
    return unpack_input_columns(
        assess_quality(pack_input_columns(docs, text=col("text")), ratio, rules).filter(
            "kept"
        )
    )


def _ngram_bucket_ids(text: Column, buckets: int) -> Column:
    def hash_ngrams(tokens: Column) -> Column:
        unigrams = transform(tokens, lambda token: pmod(F.hash(token), lit(buckets)))
        next_tokens = F.slice(tokens, 2, size(tokens))
        bigrams = transform(
            next_tokens,
            lambda token, i: pmod(F.hash(get(tokens, i), token), lit(buckets)),
        )
        return concat(unigrams, bigrams)

    return let(regexp_extract_all(or_empty(text), lit(TOKEN_PATTERN), 0), hash_ngrams)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_words_in_repeated_ngrams(all_words: Column) -> Column:
    """Count the words covered by repeated n-grams of ``REPEAT_WINDOW`` words.

    Duplicates are found by sorting. Prefiltering on a hash of every other word rules out most texts and n-grams.
    """

    def compute_partial_hash(start: Column) -> Column:
        return F.hash(
            *(get(all_words, start + offset) for offset in range(0, REPEAT_WINDOW, 2))
        )

    def find_candidate_starts(hashes: Column) -> Column:
        packed_entries = transform(
            hashes, lambda value, start: shiftleft(value.cast("bigint"), 32) + start
        )
        hash_matches = _filter_duplicate_keys(
            packed_entries, lambda entry: shiftright(entry, 32)
        )
        return when(
            _count_duplicates(hashes) > 0,
            transform(
                hash_matches, lambda entry: entry.bitwiseAND(2**31 - 1).cast("int")
            ),
        )

    def build_ngram(start: Column) -> Column:
        content = concat_ws(" ", F.slice(all_words, start + 1, REPEAT_WINDOW))
        return struct(content.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, increment: acc + increment)

    hashes = transform(
        sequence(lit(0), size(all_words) - REPEAT_WINDOW), compute_partial_hash
    )
    repeated_ngrams = _filter_duplicate_keys(
        transform(let(hashes, find_candidate_starts), build_ngram),
        lambda entry: entry.words,
    )
    return coalesce(
        when(
            size(all_words) > REPEAT_WINDOW,
            let(sort_array(repeated_ngrams.start), count_covered_words),
        ),
        lit(0),
    )


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by that key first."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate_key(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(get(sorted_entries, i - 1)), key(get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, has_duplicate_key)

    return let(sort_array(entries), keep_duplicates)
