"""Near-duplicate line removal using an exact set-similarity join on each line's words.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Words are sorted by
ascending frequency, and two similar lines must share a word in their *prefixes*, their rarest words. Candidate pairs
are pruned by length and positional filters, then verified against the actual words.

Two more filters reduce false positives without introducing false negatives. Short lines must agree in most bits of a
parity bitmap (Sandes et al., 2017), and long lines must share several words of a slightly extended prefix (Wang, Li
and Feng, 2012). Everything is a Spark SQL expression.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    array_size,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from pricestrata.llm.columns import (
    join_stored_table,
    constant_array,
    to_exact_fraction,
    let,
    with_row_id,
    pack_input_columns,
    unpack_input_columns,
    with_canonical_row,
)
from pricestrata.operators.joins import join_group_aggregates, lookup_join
from pricestrata.session import ScratchTables, kept_on_disk, materialize

RARITY_LEVELS_PER_DOUBLING = 2
COUNTER_BITS = 3
COUNTERS_PER_ROW = 1 << COUNTER_BITS
# A word's sort key packs its frequency level above this many hash bits. The join key needs fewer hash bits.
HASH_BITS, JOIN_HASH_BITS = 56, 40
WORDS_PER_EXTRA_MATCH = 64
# A signature is a hot key if its line count reaches this fraction of the common-word threshold.
HOT_KEY_FRACTION = 0.25
RARE_WHITESPACE = "\t\v\f\r"
SKETCH_COLUMNS = ["row", "size", "rare_bits", "common_bits"]


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    rarity_buckets: int = 1 << 18,
    common_above: int = 512,
) -> DataFrame:
    """Remove every line whose words have a Jaccard similarity of ``threshold`` or more with any earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then by line number. An earlier line counts even if it is
    removed itself. Words are compared exactly, and lines without words are always kept. Every row is returned, with
    ``text`` cleaned and with ``n_lines`` and ``removed_lines`` (zero-based line numbers) added, replacing any existing
    columns with those names.

    A null text stays null and has no lines; a text with all its lines removed becomes empty. Lines are never truncated
    for comparison. Null ids sort first, and different texts with the same id are ordered by their hash. Rows with the
    same id and text are treated as one document and get the same result. Empty input produces an empty result.

    Args:
        rarity_buckets: the number of hash buckets used to estimate word frequencies across all documents, rounded up
            to a power of two.
        common_above: the line count at which a word is considered common and may indicate a near-duplicate cluster.
            If many lines have it in their prefix, with the same next word in frequency order, they are first compared
            with the earliest of them, and those that match are never compared with each other.

    Both parameters affect only performance, not the result.
    """
    similarity = _JaccardBounds(to_exact_fraction(threshold))
    document_key = struct(
        col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash")
    )
    texts = docs.select(document_key.alias("document"), col("text").alias("text"))

    with ScratchTables(docs.sparkSession) as scratch:
        with kept_on_disk(_hash_lines(texts)) as hashed_lines:
            levels = _rarity_levels(hashed_lines, rarity_buckets)
            sketches = scratch.table(
                with_row_id(_sketch_lines(hashed_lines, levels, similarity))
            )
        lines = with_canonical_row(sketches.filter(col("size") > 0), "place", scratch)
        exact_duplicates = lines.filter(col("place") > col("original.place"))
        canonical_lines = lines.filter(col("row") == col("original.row"))

        def verify_candidates(candidates: DataFrame) -> DataFrame:
            return _verify(
                scratch.table(candidates), sketches, texts, similarity, scratch
            )

        hot_key_threshold = HOT_KEY_FRACTION * common_above
        hot_signatures = scratch.table(
            _find_hot_keys(
                _build_pair_signatures(sketches, common_above),
                "mark",
                hot_key_threshold,
            )
        )
        hot_postings = scratch.table(
            join_stored_table(
                _build_pair_signatures(canonical_lines, common_above),
                hot_signatures,
                ["mark"],
                "semi",
            )
        )
        cluster_duplicates = scratch.table(
            verify_candidates(_pair_with_earliest(hot_postings, similarity))
        )
        cluster_words = scratch.table(
            _find_hot_keys(
                hot_postings.join(cluster_duplicates, "row", "semi"),
                "word",
                hot_key_threshold,
            )
        )
        near_duplicates = verify_candidates(
            _join_prefixes(
                _build_postings(
                    canonical_lines, cluster_duplicates, cluster_words, similarity
                ),
                similarity,
            )
        )
        duplicates = (
            exact_duplicates.select("place")
            .union(cluster_duplicates.select("place"))
            .union(near_duplicates.select("place"))
        )
        line_numbers = sort_array(collect_set("place.line_no")).alias("removed")
        removals = materialize(
            duplicates.groupBy("place.document").agg(line_numbers), "removed-lines"
        )

    rows = join_stored_table(
        pack_input_columns(docs, document=document_key, lines=split("text", "\n")),
        removals,
        ["document"],
        "left",
    )
    removed_lines = coalesce("removed", array().cast("array<int>"))
    n_lines = coalesce(array_size("lines"), lit(0)).cast("bigint")
    return unpack_input_columns(
        rows,
        text=_remove_lines(col("lines"), removed_lines),
        n_lines=n_lines,
        removed_lines=removed_lines,
    )


@dataclass(frozen=True)
class _JaccardBounds:
    """Bounds and filters derived from a Jaccard threshold, using integer arithmetic."""

    threshold: Fraction

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (numerator + denominator) * overlap.cast("bigint") >= numerator * (
            size.cast("bigint") + other_size
        )

    def prefix_length(self, size: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        max_mismatches = call_function(
            "div", (denominator - numerator) * size.cast("bigint"), lit(denominator)
        )
        return (max_mismatches + 1 + self.extra_matches(size)).cast("int")

    def extra_matches(self, size: Column) -> Column:
        """Return the prefix extension length, which is also the extra prefix overlap required with any larger match."""
        return (size / max(WORDS_PER_EXTRA_MATCH, math.ceil(2 / self.threshold))).cast(
            "int"
        )

    def largest_partner(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of a set that can match a set of ``size`` with at most ``overlap`` shared words."""
        numerator, denominator = self.threshold.as_integer_ratio()
        max_total_size = call_function(
            "div",
            (numerator + denominator) * least(overlap, size).cast("bigint"),
            lit(numerator),
        )
        return least(max_total_size - size, lit(2**31 - 1)).cast("int")

    def bitmaps_agree(self, one: str, other: str) -> Column:
        """Check whether two sketches pass the bitmap filter. Each differing bit implies a word in only one line."""
        size = col(f"{one}.size")
        other_size = col(f"{other}.size")
        rare_distance, common_distance = (
            bit_count(
                col(f"{one}.{bitmap_col}").bitwiseXOR(col(f"{other}.{bitmap_col}"))
            )
            for bitmap_col in SKETCH_COLUMNS[2:]
        )
        return self.is_met(
            shiftright(size + other_size - rare_distance - common_distance, 1),
            size,
            other_size,
        )

    def is_possible(self, one: str, other: str) -> Column:
        """Check whether two sketches pass the length and bitmap filters."""
        size = col(f"{one}.size")
        other_size = col(f"{other}.size")
        return self.is_met(
            least(size, other_size), size, other_size
        ) & self.bitmaps_agree(one, other)


def _normalise_whitespace(text: Column) -> Column:
    """Replace ``RARE_WHITESPACE`` characters with spaces.

    Splitting on a single character is much faster than matching words, and few texts need the replacement.
    """
    has_rare_whitespace = reduce(or_, map(text.contains, RARE_WHITESPACE))
    return when(
        has_rare_whitespace, regexp_replace(text, f"[{RARE_WHITESPACE}]", " ")
    ).otherwise(text)


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Compute each line's ``digest`` and the ``hashes`` of its distinct words, used both to count and to rank them.

    The line's position stays in top-level columns because Spark's cache compresses those but not structs.
    """
    all_lines = split(_normalise_whitespace(col("text")), "\n")
    hashes = array_distinct(transform(split("line", " "), lambda word: xxhash64(word)))
    return texts.select(
        "document.*", posexplode(all_lines).alias("line_no", "line")
    ).select(
        "doc_id",
        "text_hash",
        "line_no",
        unhex(substring(sha2("line", 256), 1, 32)).alias("digest"),
        array_remove(hashes, xxhash64(lit(""))).alias("hashes"),
    )


def _frequency_level(count: int) -> int:
    return int(RARITY_LEVELS_PER_DOUBLING * math.log2(count))


def _rarity_levels(lines: DataFrame, buckets: int) -> list[int]:
    """Return the log-scaled word count of each hash bucket, counting a word once per line.

    Hash collisions make the frequency order approximate, but any consistent order gives exact results. Adjacent
    buckets are counted in the columns of one row, which keeps a task's hash table in the CPU cache. Group ids are
    contiguous, so they do not collide.
    """
    levels = [0] * (1 << (buckets - 1).bit_length())
    occurrences = lines.select(explode("hashes").alias("hash"))
    bucketed = occurrences.select(
        col("hash").bitwiseAND(len(levels) - 1).alias("bucket")
    )
    group_key = shiftright("bucket", COUNTER_BITS)
    # Select the counter with bit shifts, since comparisons would cause branch mispredictions.
    counter_mask = call_function(
        "shiftleft", lit(1), col("bucket").bitwiseAND(COUNTERS_PER_ROW - 1).cast("int")
    )
    counters = [
        F.sum(shiftright(counter_mask, bit).bitwiseAND(1))
        for bit in range(COUNTERS_PER_ROW)
    ]
    for group_id, *counts in bucketed.groupBy(group_key).agg(*counters).collect():
        for bucket, count in enumerate(counts, group_id * COUNTERS_PER_ROW):
            if count:
                levels[bucket] = _frequency_level(count)
    return levels


def _median_frequency_level(levels: list[int]) -> int:
    """Return the approximate median frequency level, weighted by word occurrences."""
    distinct_levels, bucket_counts = zip(*sorted(Counter(levels).items()))
    cumulative_counts = list(
        accumulate(
            n * 2 ** (level / RARITY_LEVELS_PER_DOUBLING)
            for level, n in zip(distinct_levels, bucket_counts)
        )
    )
    return distinct_levels[bisect_left(cumulative_counts, cumulative_counts[-1] / 2)]


def _sketch_lines(
    lines: DataFrame, levels: list[int], similarity: _JaccardBounds
) -> DataFrame:
    """Build a compact sketch of each line with the fields needed for candidate filtering.

    Spark interprets higher-order array functions, so only two such passes are used: one to rank the word hashes and
    one to toggle a bit for each. Rare and common words have separate bitmaps and are split at a sentinel key that is
    sorted along with the word keys.
    """
    level_lookup = constant_array(levels, "bigint")
    bit_masks = constant_array([*(1 << bit for bit in range(63)), -1 << 63], "bigint")
    sentinel = lit(_median_frequency_level(levels) << HASH_BITS).cast("bigint")

    def sort_key(word_hash: Column) -> Column:
        # Make the elements non-nullable so that Spark sorts the array as primitives.
        level = coalesce(level_lookup[word_hash.bitwiseAND(len(levels) - 1)], lit(0))
        return shiftleft(level, HASH_BITS).bitwiseOR(
            shiftrightunsigned(word_hash, 64 - HASH_BITS)
        )

    def toggle_bit(bitmap: Column, key: Column) -> Column:
        return bitmap.bitwiseXOR(bit_masks[key.bitwiseAND(63)])

    keys = sort_array(concat(transform("hashes", sort_key), array(sentinel)))
    sentinel_pos = array_position("keys", sentinel).cast("int")
    key_slices = {
        "rare": F.slice("keys", 1, sentinel_pos - 1),
        "common": F.slice("keys", sentinel_pos + 1, col("size")),
    }
    with_sorted_keys = lines.withColumns(
        {"size": F.size("hashes"), "keys": keys}
    ).withColumns(key_slices)
    sorted_keys = concat(*key_slices)
    prefix_length = similarity.prefix_length(col("size"))
    return with_sorted_keys.select(
        struct(struct("doc_id", "text_hash").alias("document"), "line_no").alias(
            "place"
        ),
        "digest",
        "size",
        *(
            aggregate(name, lit(0).cast("bigint"), toggle_bit).alias(f"{name}_bits")
            for name in key_slices
        ),
        F.slice(sorted_keys, 1, prefix_length).alias("prefix"),
        get(sorted_keys, prefix_length).alias("after_prefix"),
    )


def _explode_prefix_words(lines: DataFrame) -> DataFrame:
    """Explode each prefix into ``position`` and ``word`` rows. The high bits of ``word`` hold its frequency level."""
    exploded = lines.select("*", posexplode_outer("prefix").alias("position", "word"))
    return exploded.withColumn("word", shiftright("word", HASH_BITS - JOIN_HASH_BITS))


def _build_pair_signatures(lines: DataFrame, common_above: int) -> DataFrame:
    """Build a signature (``mark``) from each common prefix word and the line's next word in frequency order.

    In a large corpus, many unrelated lines share any single word. Near duplicates also share the next word.
    """
    is_common = shiftright("word", JOIN_HASH_BITS) >= _frequency_level(common_above)
    next_word = coalesce(get("prefix", col("position") + 1), "after_prefix")
    signature = xxhash64("word", next_word).alias("mark")
    return (
        _explode_prefix_words(lines)
        .filter(is_common)
        .select("word", signature, "place", *SKETCH_COLUMNS)
    )


def _find_hot_keys(postings: DataFrame, key: str, min_count: float) -> DataFrame:
    return postings.groupBy(key).count().filter(col("count") >= min_count).select(key)


def _pair_with_earliest(crowds: DataFrame, similarity: _JaccardBounds) -> DataFrame:
    """Generate candidates by pairing each line with the earliest line for each of its hot signatures."""
    postings = crowds.select("mark", struct("place", *SKETCH_COLUMNS).alias("line"))
    pairs = join_group_aggregates(
        postings,
        postings.groupBy("mark").agg(F.min("line").alias("earliest")),
        ["mark"],
    )
    pairs = pairs.filter(
        (col("line.row") != col("earliest.row"))
        & similarity.is_possible("line", "earliest")
    )
    return pairs.select(
        col("line.row").alias("one"), col("earliest.row").alias("other")
    ).distinct()


def _build_postings(
    lines: DataFrame,
    cluster_duplicates: DataFrame,
    cluster_words: DataFrame,
    similarity: _JaccardBounds,
) -> DataFrame:
    """Build an inverted index of prefix words. Two postings need to be joined only if at least one is ``in_core``.

    A posting's ``limit`` is the maximum size of a matching line if the overlap starts no earlier than that word. The
    shorter line of a pair can therefore match only on postings whose limit is at least its own size, and these form
    its core. For words in ``cluster_words``, the core is instead the lines not yet marked as duplicates (``open``), so
    a near-duplicate cluster is processed in linear time.
    """
    lines = join_stored_table(
        lines,
        cluster_duplicates.select("row", lit(True).alias("settled")),
        ["row"],
        "left",
    )
    postings = lookup_join(
        _explode_prefix_words(lines),
        cluster_words.withColumn("of_group", lit(True)),
        ["word"],
        "left",
    )
    size = col("size")
    is_unmatched = isnull("settled")
    max_match_size = similarity.largest_partner(
        size - col("position") + similarity.extra_matches(size), size
    )
    in_core = when(isnull("of_group"), max_match_size >= size).otherwise(is_unmatched)
    return postings.select(
        "word",
        is_unmatched.alias("open"),
        max_match_size.alias("limit"),
        in_core.alias("in_core"),
        *SKETCH_COLUMNS,
    )


def _join_prefixes(postings: DataFrame, similarity: _JaccardBounds) -> DataFrame:
    """Return the candidate pairs that pass all filters and include at least one unmatched (``open``) line.

    The two ``limit`` comparisons implement the length and positional filters. Core and non-core postings are joined
    separately so that no posting is shuffled twice.
    """
    conditions = [
        col("one.word") == col("other.word"),
        col("one.size") <= col("other.limit"),
        col("other.size") <= col("one.limit"),
        similarity.bitmaps_agree("one", "other"),
        col("one.open") | col("other.open"),
    ]
    core = postings.filter("in_core")
    non_core = postings.filter(~col("in_core"))
    core_pairs = core.alias("one").join(
        core.alias("other"), [col("one.row") < col("other.row"), *conditions]
    )
    non_core_pairs = non_core.alias("one").join(core.alias("other"), conditions)
    min_size = least("one.size", "other.size").alias("size")
    pair_cols = (
        least("one.row", "other.row").alias("one"),
        greatest("one.row", "other.row").alias("other"),
        min_size,
    )
    overlap_counts = (
        core_pairs.select(*pair_cols)
        .union(non_core_pairs.select(*pair_cols))
        .groupBy("one", "other", "size")
        .count()
    )
    return overlap_counts.filter(
        col("count") > similarity.extra_matches(col("size"))
    ).select("one", "other")


def _verify(
    pairs: DataFrame,
    lines: DataFrame,
    texts: DataFrame,
    similarity: _JaccardBounds,
    scratch: ScratchTables,
) -> DataFrame:
    """Verify pairs by exact Jaccard similarity and return the ``place`` and ``row`` of each match's later line.

    Only lines that appear in a candidate pair are read.
    """
    candidate_ids = scratch.table(
        pairs.select(explode(array("one", "other")).alias("row")).distinct()
    )
    positions = join_stored_table(
        lines.select("row", "place.*"), candidate_ids, ["row"], "semi"
    )
    positions_by_doc = scratch.table(
        positions.groupBy("document").agg(
            collect_list(struct("line_no", "row")).alias("wanted")
        )
    )

    def extract_lines(all_lines: Column) -> Column:
        return transform(
            "wanted", lambda line: line.withField("line", get(all_lines, line.line_no))
        )

    def split_words(line_col: str) -> Column:
        return array_remove(split(line_col, " "), "")

    candidate_lines = join_stored_table(texts, positions_by_doc, ["document"]).select(
        "document", inline(let(split("text", "\n"), extract_lines))
    )
    position = struct("document", "line_no").alias("place")
    normalised_line = _normalise_whitespace(col("line")).alias("line")
    candidate_lines = candidate_lines.select(
        position, "row", normalised_line
    ).distinct()
    candidate_lines = scratch.table(
        candidate_lines.withColumn("size", F.size(array_distinct(split_words("line"))))
    )
    for side in ("one", "other"):
        side_lines = candidate_lines.select(
            "row", struct("place", "row"), "line", "size"
        )
        pairs = join_group_aggregates(
            pairs,
            side_lines.toDF(side, f"{side}_place", f"{side}_line", f"{side}_size"),
            [side],
        )

    overlap = F.size(
        array_intersect(split_words("one_line"), split_words("other_line"))
    )
    matches = pairs.filter(
        similarity.is_met(overlap, col("one_size"), col("other_size"))
    )
    duplicates = matches.select(greatest("one_place", "other_place").alias("later"))
    return duplicates.select("later.*").distinct()


def _remove_lines(lines: Column, removed_lines: Column) -> Column:
    """Rebuild the text from the slices between removed lines, in one pass regardless of how many are removed."""
    lower_bounds = array_prepend(removed_lines, -1)
    upper_bounds = array_append(removed_lines, array_size(lines))
    slices = zip_with(
        lower_bounds,
        upper_bounds,
        lambda lower, upper: F.slice(lines, lower + 2, upper - lower - 1),
    )
    return array_join(flatten(slices), "\n")
