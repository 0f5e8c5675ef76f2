"""Exact Jaccard similarity self-join of documents on word shingles, using R-trees of count vectors.

A single tree over the whole corpus would be too large to build or search, so points are first partitioned into *cells*
by prefix filtering. Similar sets always share one of their rarest shingles; each such shingle maps to a cell, keyed by
the lowest id of a document that indexes it. Tasks index the points of their cells in R-trees (see
:mod:`pricestrata.llm.rtree`) and search them with the overlap bound. Candidate pairs are verified against the texts.

Identical shingle sets are deduplicated up front, and large cells are split into tiles of bounded size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    concat,
    explode,
    inline,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pricestrata.llm.columns import (
    join_stored_table,
    to_exact_fraction,
    with_row_id,
    pack_input_columns,
    unpack_input_columns,
    with_canonical_row,
)
from pricestrata.llm.rtree import CountTree, Points
from pricestrata.llm.shingles import (
    TOKENS_PER_GROUP,
    count_vector,
    fold_count_vector,
    shingle_hashes,
    shingle_set,
)
from pricestrata.llm.tasks import split_batches_by_size, count_buckets
from pricestrata.operators.components import find_component_roots
from pricestrata.operators.joins import join_group_aggregates
from pricestrata.session import ScratchTables, materialize
from pricestrata.workers import Batches, map_batches

# Approximate bytes of words and hashes produced per byte of input text.
SHINGLING_EXPANSION_FACTOR = 4

SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "rarest": pa.list_(pa.int64()),
        "counts": pa.binary(),
    }
)


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle length forms a
    single shingle. Null or blank text has no shingles and no links. Texts are compared in full regardless of length,
    and the threshold is inclusive. Rows with a null id have no links. Rows that share an id are treated as one
    document, linked through any of its texts. Only ``doc_id`` and ``text`` are read. Empty input yields empty results.

    The remaining attributes tune performance and do not affect the results.

    Attributes:
        rarity_bits: shingles are ranked by corpus frequency using ``2**rarity_bits`` hash buckets.
        crowded_above: the cell size above which :meth:`components` first compares members with one representative.
        tile_points: the approximate limit on the points, and on the probes, that a task processes from one cell.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    rarity_bits: int = 22
    crowded_above: int = 16
    tile_points: int = 128

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id`` per row, identifying each connected component by its lowest id.

        Two passes avoid all-pairs comparison in large groups of near-duplicates. The first searches large cells only
        for matches of their representative. The second searches them in full, skipping already connected pairs.
        """
        with ScratchTables(docs.sparkSession) as scratch:
            index = _SearchIndex(self, docs, scratch)
            members = index.members
            is_large_cell = F.col("members") > self.crowded_above
            first_pass = members.withColumn(
                "is_point", ~is_large_cell | (F.col("doc_id") == F.col("typical"))
            )
            links = index.links(
                first_pass.withColumns({"label": F.col("doc_id"), "points": lit(1)})
            )
            roots = find_component_roots(
                links.select("left_id", "right_id").union(index.copies),
                "left_id",
                "right_id",
            )

            labelled = _with_root(
                members.where(is_large_cell), roots, "doc_id", "label"
            )
            labelled = _with_root(labelled, roots, "typical", "typical_label")
            second_pass = scratch.table(
                labelled.withColumn(
                    "is_point", F.col("label") != F.col("typical_label")
                )
            )
            point_counts = (
                second_pass.where("is_point")
                .groupBy("cell")
                .agg(F.count("*").alias("points"))
            )
            new_links = scratch.table(
                index.links(join_group_aggregates(second_pass, point_counts, ["cell"]))
            )
            if not new_links.isEmpty():
                roots = find_component_roots(
                    roots.union(new_links.select("left_id", "right_id")), "node", "root"
                )
            sizes = index.sketches.select("doc_id", F.col("size").alias("n_shingles"))
            return materialize(
                _with_root(sizes, roots, "doc_id", "component_id"), "components"
            )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all links between distinct shingle sets, and the mapping from documents to sets.

        Each set is identified by its lowest document id. Links are ``left_id, right_id, jaccard``, lower id first,
        and the mapping is ``doc_id, set_id``. Unlike components, links can grow quadratically with group size.
        """
        with ScratchTables(docs.sparkSession) as scratch:
            index = _SearchIndex(self, docs, scratch)
            search_cols = {
                "is_point": lit(True),
                "label": F.col("doc_id"),
                "points": F.col("members"),
            }
            links = materialize(
                index.links(index.members.withColumns(search_cols)), "links"
            )
            return links, materialize(
                index.sets.select("doc_id", F.col("original.doc_id").alias("set_id")),
                "sets",
            )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep rows with the lowest id in each component and rows with a null id, preserving all columns."""
        duplicates = (
            self.components(docs)
            .where(F.col("doc_id") != F.col("component_id"))
            .select("doc_id")
        )
        return unpack_input_columns(
            join_stored_table(
                pack_input_columns(docs, doc_id=F.col("doc_id")),
                duplicates,
                ["doc_id"],
                "anti",
            )
        )


class _SearchIndex:
    """Materialized sketches and cell assignments for a corpus.

    Attributes:
        sketches: the set ``size``, set ``digest``, ``rarest`` shingles and ``counts`` of every row.
        sets: the non-empty sketches with a non-null id, each with the canonical row of its set in ``original``.
        copies: links between duplicate documents and their canonical documents.
        members: one row per ``cell`` and canonical ``doc_id``, with the document's ``reach`` (suffix length from its
            first shingle in the cell), the cell size in ``members``, and the cell's representative in ``typical``
            (the member with the fewest rarer shingles).
    """

    def __init__(self, join: JaccardJoin, docs: DataFrame, scratch: ScratchTables):
        if join.shingle_words < 1:
            raise ValueError("A shingle needs at least one word.")
        self._join = join
        self._scratch = scratch
        self._threshold = to_exact_fraction(join.threshold)
        self._texts = docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text")
        )
        self.sketches = scratch.table(
            with_row_id(_build_sketches(self._texts, join, self._threshold))
        )
        linkable = self.sketches.where(
            (F.col("size") > 0) & F.col("doc_id").isNotNull()
        )
        self.sets = with_canonical_row(linkable, "doc_id", scratch)
        self.copies = self.sets.where(F.col("row") != F.col("original.row")).select(
            "original.doc_id", "doc_id"
        )
        self._originals = self.sets.where(F.col("row") == F.col("original.row"))
        self.members = self._deal_into_cells()

    def _deal_into_cells(self) -> DataFrame:
        """Partition the canonical sets into cells by prefix filtering.

        A shingle defines a cell if it is in some set's index prefix: early enough to match an equal or larger set.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        suffix_len = F.col("size") - F.col("position")
        postings = self._originals.select(
            posexplode_outer("rarest").alias("position", "shingle"), "doc_id", "size"
        )
        index_postings = postings.where(
            (numerator + denominator) * suffix_len >= 2 * numerator * F.col("size")
        )
        cells = index_postings.groupBy("shingle").agg(F.min("doc_id").alias("cell"))
        grouped = join_group_aggregates(postings, cells, ["shingle"]).groupBy(
            "cell", "doc_id"
        )
        members = self._scratch.table(
            grouped.agg(
                F.max(suffix_len).alias("reach"), F.min("position").alias("position")
            )
        )
        representative = F.min(struct("position", "doc_id")).doc_id.alias("typical")
        stats = (
            members.groupBy("cell")
            .agg(F.count("*").alias("members"), representative)
            .where(F.col("members") > 1)
        )
        return self._scratch.table(
            join_group_aggregates(members.drop("position"), stats, ["cell"])
        )

    def links(self, members: DataFrame) -> DataFrame:
        """Link each member to the similar indexed points in its cell that have a different ``label``.

        ``is_point`` marks the members to index, and ``points`` is the point count used to size a cell's tile grid.
        """
        vectors = join_group_aggregates(
            members, self._originals.select("doc_id", "size", "counts"), ["doc_id"]
        )
        tiles = vectors.select(
            inline(self._tiles()), "doc_id", "label", "size", "reach", "counts"
        )
        search = partial(_search_tiles, threshold=self._threshold)
        candidate_pairs = map_batches(
            tiles.repartition("tile").sortWithinPartitions("tile"),
            search,
            "left_id bigint, right_id bigint",
        )
        return self._verify(self._scratch.table(candidate_pairs.distinct()))

    def _tiles(self) -> Column:
        """Assign a member to tiles in its cell's grid: one column as a probe and, if indexed, one row as a point."""
        n_rows, n_cols = (
            ceil(F.col(name) / self._join.tile_points) for name in ("points", "members")
        )
        point_row, probe_col = (
            pmod(xxhash64("doc_id"), count) for count in (n_rows, n_cols)
        )

        def build_tile(row: Column, col: Column) -> Column:
            flags = (F.col("is_point") & (row == point_row)).alias("is_point"), (
                col == probe_col
            ).alias("is_probe")
            return struct(xxhash64("cell", row, col).alias("tile"), *flags)

        def build_range(count: Column) -> Column:
            return sequence(lit(0).cast("bigint"), count - 1)

        probe_tiles = transform(
            build_range(n_rows), lambda row: build_tile(row, probe_col)
        )
        point_tiles = transform(
            array_remove(build_range(n_cols), probe_col),
            lambda col: build_tile(point_row, col),
        )
        return when(F.col("is_point"), concat(probe_tiles, point_tiles)).otherwise(
            probe_tiles
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        if pairs.isEmpty():
            return pairs.withColumn("jaccard", lit(None).cast("double"))
        doc_ids = self._scratch.table(
            pairs.select(
                explode(array("left_id", "right_id")).alias("doc_id")
            ).distinct()
        )
        texts = self._scratch.table(
            join_stored_table(self._texts, doc_ids, ["doc_id"], "semi").distinct()
        )
        for side in ("left", "right"):
            columns = F.col("doc_id").alias(f"{side}_id"), F.col("text").cast(
                "binary"
            ).alias(f"{side}_text")
            pairs = join_group_aggregates(pairs, texts.select(*columns), [f"{side}_id"])
        compare = partial(
            _compare_texts, length=self._join.shingle_words, threshold=self._threshold
        )
        return map_batches(
            pairs, compare, "left_id bigint, right_id bigint, jaccard double"
        )


def _with_root(
    df: DataFrame, roots: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    joined = join_group_aggregates(
        df, roots.toDF(node_col, root_col), [node_col], "left"
    )
    return joined.withColumn(root_col, coalesce(root_col, node_col))


def _build_sketches(
    texts: DataFrame, join: JaccardJoin, threshold: Fraction
) -> DataFrame:
    """Build a sketch of each text, ordering its shingles by approximate corpus frequency.

    Shingles are counted in buckets keyed by their top hash bits, which are then replaced with the bucket's rank.
    """
    shift = np.uint64(64 - join.rarity_bits)

    def extract_buckets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            (hashes >> shift).astype(np.int64)
            for hashes in shingle_hashes(batch["text"], join.shingle_words)
        )

    counts = count_buckets(
        texts.select("text"),
        extract_buckets,
        1 << join.rarity_bits,
        SHINGLING_EXPANSION_FACTOR,
    )
    ranks = np.empty(len(counts), np.uint32)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint32)
    broadcast_ranks = texts.sparkSession.sparkContext.broadcast(ranks)

    def build_sketch(hashes: np.ndarray) -> tuple:
        buckets = hashes >> shift
        ranked = (
            hashes
            ^ ((buckets ^ broadcast_ranks.value[buckets.astype(np.int64)]) << shift)
        ) >> np.uint64(1)
        prefix = np.sort(ranked)[: len(hashes) - math.ceil(threshold * len(hashes)) + 1]
        return (
            len(hashes),
            hashlib.sha256(hashes).digest(),
            prefix.astype(np.int64),
            count_vector(hashes).tobytes(),
        )

    def sketch_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, growth=SHINGLING_EXPANSION_FACTOR):
            columns = zip(
                *map(build_sketch, shingle_hashes(batch["text"], join.shingle_words))
            )
            yield pa.record_batch(
                [batch["doc_id"], *map(list, columns)], schema=SKETCH_SCHEMA
            )

    return map_batches(texts, sketch_batches, from_arrow_schema(SKETCH_SCHEMA))


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.Table]:
    """Regroup batches sorted by tile so that no tile spans multiple output tables."""
    buffer = []
    for batch in split_batches_by_size(batches, "counts"):
        tiles = batch["tile"].to_numpy()
        if last_tile_start := int(np.searchsorted(tiles, tiles[-1])):
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_tile_start)])
            buffer = []
        buffer.append(batch.slice(last_tile_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def _search_tiles(batches: Batches, threshold: Fraction) -> Batches:
    """Yield candidate pairs, sharing one tree per count vector width across tiles.

    Each pair is compared at the vector width of its smaller set.
    """
    for table in _rebatch_by_tile(batches):
        columns = {name: table[name].to_numpy() for name in table.column_names}
        vectors = [np.frombuffer(counts, np.uint8) for counts in columns["counts"]]
        widths = np.array([len(vector) for vector in vectors])
        for width in np.unique(widths).tolist():
            max_match_size = math.floor(width * TOKENS_PER_GROUP / threshold)
            row_indices = np.flatnonzero(
                (widths >= width) & (columns["size"] <= max_match_size)
            )
            counts = np.stack(
                [fold_count_vector(vectors[i], width) for i in row_indices]
            )
            sets = Points(
                *(
                    columns[name][row_indices]
                    for name in ("tile", "label", "size", "reach")
                ),
                counts,
            )
            probes, points = (
                np.flatnonzero(columns[flag][row_indices])
                for flag in ("is_probe", "is_point")
            )
            for probe, point in CountTree(sets.take(points)).search(
                sets.take(probes), threshold
            ):
                pairs = np.stack(
                    [row_indices[probes[probe]], row_indices[points[point]]]
                )
                left, right = np.sort(
                    columns["doc_id"][pairs[:, widths[pairs].min(axis=0) == width]],
                    axis=0,
                )
                yield pa.record_batch({"left_id": left, "right_id": right})


def _compare_texts(batches: Batches, length: int, threshold: Fraction) -> Batches:
    get_shingles = lru_cache(maxsize=4)(partial(shingle_set, length=length))
    for batch in batches:
        similarities = []
        for left_text, right_text in zip(batch["left_text"], batch["right_text"]):
            left = get_shingles(left_text.as_py() or b"")
            right = get_shingles(right_text.as_py() or b"")
            overlap = len(left & right)
            similarities.append(
                Fraction(overlap, max(1, len(left) + len(right) - overlap))
            )
        jaccard = pa.array(map(float, similarities), pa.float64())
        is_match = pa.array(
            [similarity >= threshold for similarity in similarities], pa.bool_()
        )
        yield batch.select(["left_id", "right_id"]).append_column(
            "jaccard", jaccard
        ).filter(is_match)
