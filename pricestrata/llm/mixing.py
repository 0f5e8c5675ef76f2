"""Weighted mixing of data sources in blocks of a fixed number of words.

Each source's documents are concatenated in a pseudorandom order and split into blocks. Every output shard samples a
slot count for each source, and a permutation per source and epoch selects the blocks for those slots (see
:mod:`pricestrata.llm.mix_schedule`). Slots and blocks are then joined by index. Planning uses only word counts, so
the text is not scanned again until the mix is read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pricestrata.llm.columns import (
    SPACE_PATTERN,
    WORD_PATTERN,
    join_stored_table,
    let,
    with_row_id,
    pack_input_columns,
    unpack_input_columns,
    words,
)
from pricestrata.llm.mix_schedule import SLOT_SCHEMA, Schedule, compute_capped_targets
from pricestrata.session import materialize
from pricestrata.workers import Batches, map_batches

BUCKETS_PER_SOURCE = 4096
SOURCE_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_no": pa.int64(),
        "source_size": pa.int64(),
        "target": pa.float64(),
    }
)


@dataclass(frozen=True)
class Mix:
    """A mix plan that can be read as usage statistics, training blocks or documents.

    Attributes:
        docs: the input rows.
        sizes: the ``document`` key, ``source`` and ``size`` of each input row, keyed by a unique ``row`` id.
        sources: ``source, source_no, source_size, target``.
        spans: the slot contents. Each span is ``length`` words of a ``row`` beginning at word ``start``, placed at
            ``offset`` in the block for ``shard`` and ``slot``, and sampled in ``epoch``. All indexes are zero-based.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` for each input row.

        ``taken`` is the number of words sampled, including repeats across epochs.
        """
        sampled_counts = self.spans.groupBy("row").agg(F.sum("length").alias("taken"))
        rows = join_stored_table(
            self.sizes.join(sampled_counts, "row", "left").fillna(0, "taken"),
            self.sources,
            ["source"],
        )
        return rows.select(
            "document.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks: ``shard, slot, source, words, doc_ids``.

        Only the last block of an epoch or of a source's quota can be partial.
        """

        def attach_span_words(all_words: Column) -> Column:
            return transform(
                "spans",
                lambda span: span.withField("words", _slice_span(all_words, span)),
            )

        spans = self._with_spans([], "shard", "slot", "offset")
        segments = spans.select(
            "document.doc_id",
            "input.source",
            inline(let(words("input.text"), attach_span_words)),
        )
        sorted_segments = sort_array(collect_list(struct("offset", "doc_id", "words")))
        aggregations = flatten(sorted_segments.words).alias(
            "words"
        ), sorted_segments.doc_id.alias("doc_ids")
        return segments.groupBy("shard", "slot", "source").agg(*aggregations)

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, with ``text`` reduced to the sampled words."""

        def concat_spans(spaced_words: Column) -> Column:
            return concat_ws(
                "",
                flatten(
                    transform("spans", lambda span: _slice_span(spaced_words, span))
                ),
            )

        is_fully_sampled = col("length") == col("size")
        sampled_text = let(
            regexp_extract_all("input.text", lit(f"{WORD_PATTERN}{SPACE_PATTERN}*"), 0),
            concat_spans,
        )
        return unpack_input_columns(
            self._with_spans(["epoch"]),
            text=when(is_fully_sampled, col("input.text")).otherwise(sampled_text),
        )

    def _with_spans(self, group_cols: list[str], *extra_span_cols: str) -> DataFrame:
        """Join the packed input rows to their ``spans`` in text order, once for each value of ``group_cols``."""
        spans = sort_array(
            collect_list(struct("start", "length", *extra_span_cols))
        ).alias("spans")
        doc_spans = self.spans.groupBy("row", *group_cols).agg(
            spans, F.sum("length").alias("length")
        )
        doc_spans = materialize(
            doc_spans.join(self.sizes, "row").select(
                "document", "size", "spans", "length"
            ),
            "taken",
        )
        rows = pack_input_columns(self.docs, document=_document_key())
        # Duplicate rows each have their own spans, so keep one copy of the text to avoid join fan-out.
        if (
            not self.sizes.groupBy("document")
            .count()
            .filter(col("count") > 1)
            .isEmpty()
        ):
            rows = rows.dropDuplicates(["document"])
        return join_stored_table(rows, doc_spans, ["document"])


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    total_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``total_share`` times the total word count, allocated across ``source`` values by weight.

    No source, and therefore no document, is sampled more than ``max_epochs`` times; the excess is redistributed to the
    other sources. Each source contributes exactly its target, rounded to whole words. The plan depends on the rows and
    the seed, not on row order or partitioning.

    A null source is treated like any other, and a source without a weight is not sampled. Null and empty texts have
    size 0 and are never sampled, and a long text spans multiple blocks. Rows with null ids and duplicate rows each
    count as separate documents. Other columns are passed through. Empty input produces an empty mix.
    """
    if (
        min(block_words, shard_blocks) < 1
        or min(total_share, max_epochs, seed, *weights.values()) < 0
    ):
        raise ValueError(
            "Blocks and shards need a positive size, and no other number of a mix may be negative."
        )
    spark = docs.sparkSession
    size = F.size(words("text")).cast("bigint").alias("size")
    sizes = materialize(
        with_row_id(docs.select(_document_key().alias("document"), "source", size)),
        "sizes",
    )

    totals = dict(sizes.groupBy("source").agg(F.sum("size")).collect())
    names = sort_sources(totals)
    source_sizes = [totals[name] for name in names]
    source_weights = [weights.get(name, 0) for name in names]
    targets = compute_capped_targets(
        source_sizes, source_weights, total_share * sum(source_sizes), max_epochs
    )
    sources = spark.createDataFrame(
        pa.table(
            [names, range(len(names)), source_sizes, list(map(float, targets))],
            schema=SOURCE_SCHEMA,
        )
    )

    quotas = np.array([round(target) for target in targets], np.int64)
    schedule = Schedule(
        np.array(source_sizes, np.int64), quotas, block_words, shard_blocks, seed
    )

    def generate_slots(batches: Batches) -> Batches:
        return (
            schedule.slots(shard)
            for batch in batches
            for shard in batch["id"].to_pylist()
        )

    slots = map_batches(spark.range(schedule.n_shards), generate_slots, SLOT_SCHEMA)
    non_empty_docs = join_stored_table(
        sizes.filter(col("size") > 0), sources.select("source", "source_no"), ["source"]
    )
    # Force a sort-merge join: the optimiser estimates the slot count from the shard count and would broadcast the slots.
    spans = _pack_into_blocks(non_empty_docs, block_words, seed).join(
        slots.hint("merge"), ["source_no", "block"]
    )
    spans = spans.withColumn(
        "length", least("length", col("block_words") - col("offset"))
    )
    spans = spans.filter(col("length") > 0).select(
        "row", "start", "length", "shard", "slot", "offset", "epoch"
    )
    return Mix(docs, sizes, sources, spans)


def sort_sources(names: Iterable[str | None]) -> list[str | None]:
    """Sort source names by code point, nulls last."""
    return sorted(names, key=lambda name: (name is None, name or ""))


def _document_key() -> Column:
    content_hash = xxhash64(isnull("source"), "source", "text")
    return struct(col("doc_id").alias("doc_id"), content_hash.alias("content_hash"))


def _slice_span(items: Column, span: Column) -> Column:
    return F.slice(items, (span.start + 1).cast("int"), span.length.cast("int"))


def _pack_into_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Pack each source's documents into fixed-size blocks, returning one span per document and block.

    Each source is hash-partitioned into buckets. Running sums within buckets and over the bucket totals give each
    document's word offset, so no single task has to process a whole source.
    """
    bucketed = sizes.withColumn("lot", xxhash64(lit(seed), "document"))
    bucketed = bucketed.withColumn("stretch", pmod("lot", lit(BUCKETS_PER_SOURCE)))
    bucket_cols = ["source_no", "stretch"]

    def compute_word_offset(partition_cols: list[str], *order_cols: str) -> Column:
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(running_window) - col("size")

    bucket_totals = bucketed.groupBy(*bucket_cols).agg(F.sum("size").alias("size"))
    bucket_offsets = bucket_totals.select(
        *bucket_cols,
        compute_word_offset(["source_no"], "stretch").alias("stretch_start"),
    )
    doc_start = col("stretch_start") + compute_word_offset(
        bucket_cols, "lot", "document", "row"
    )
    doc_offsets = bucketed.join(bucket_offsets, bucket_cols).select(
        "row", "source_no", "size", doc_start.alias("begin")
    )

    doc_start, doc_end = col("begin"), col("begin") + col("size")
    first_block, last_block = (
        call_function("div", offset, lit(block_words))
        for offset in (doc_start, doc_end - 1)
    )
    block_start = col("block") * block_words
    span_start = greatest(doc_start, block_start)
    return doc_offsets.withColumn(
        "block", explode(sequence(first_block, last_block))
    ).select(
        "row",
        "source_no",
        "block",
        (span_start - doc_start).alias("start"),
        (span_start - block_start).alias("offset"),
        (least(doc_end, block_start + block_words) - span_start).alias("length"),
    )
