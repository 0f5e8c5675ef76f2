"""Storage for token ids in raw binary shards, with a minimal perfect hash index for lookup by document id.

::

    shards/NAME.bin    raw little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise
    index/NAME.mph     one index partition: its pilots, followed by one slot per document
    entries/           a Parquet table with one entry per stored document
    manifest.json      the shards in document order and the index partitions

Each task attempt writes uniquely named files. The manifest is written last and references only the files of committed
attempts, so a lost executor can leave orphaned files but cannot corrupt the store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import accumulate, groupby
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from pricestrata.llm import perfect_hash
from pricestrata.llm.perfect_hash import PILOT_TYPE
from pricestrata.llm.tasks import SLICE_BYTES, split_batches_by_size, runs
from pricestrata.llm.tokenizer import ID_TYPE, Encoder
from pricestrata.store.folders import Folder
from pricestrata.workers import Batches, map_batches

SLOT_TYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4"), ("offset", "<u8")]
)
INDEX_ENTRY_SCHEMA = "doc_id bigint, file string, offset bigint, n_tokens bigint"
SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing token store.

    It holds only per-file metadata, so it can be sent to a training process. :meth:`get` does not require Spark.

    Attributes:
        shards: the file name and global token offset of each shard.
        parts: the file name and document count of each index partition.
    """

    uri: str
    id_type: str
    shards: list[tuple[str, int]]
    parts: list[tuple[str | None, int]]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenStore:
        folder = Folder(spark, path)
        return cls(folder.uri, **json.loads((folder / "manifest.json").read_text()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in the store.

        A lookup takes at most three reads regardless of store size: the pilot, the slot and the token ids.
        """
        key = np.array([doc_id], "<i8")
        key_hash = int.from_bytes(
            xxhash.xxh64_digest(key.tobytes(), SPARK_HASH_SEED), signed=True
        )
        name, n_slots = self.parts[key_hash % len(self.parts)]
        if not n_slots:
            return None
        fingerprints = perfect_hash.compute_fingerprints(key)
        with _open_input_file(self.uri, name) as index_file:
            pilot = _read(
                index_file,
                PILOT_TYPE,
                perfect_hash.assign_buckets(fingerprints, n_slots)[0],
                1,
            )
            slot_id = perfect_hash.assign_slots(fingerprints, pilot, n_slots)[0]
            (slot,) = _read(index_file, SLOT_TYPE, slot_id, 1, _pilot_bytes(n_slots))
        if slot["fingerprint"] != fingerprints[0]:
            return None
        with _open_input_file(self.uri, self.shards[slot["shard"]][0]) as shard_file:
            return _read(
                shard_file, np.dtype(self.id_type), slot["offset"], slot["n_tokens"]
            )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return (
            spark.read.schema(INDEX_ENTRY_SCHEMA)
            .parquet(f"{unquote(self.uri)}/entries")
            .select("doc_id")
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up documents by ``doc_id`` in the index and return ``doc_id, shard, start, n_tokens, ids``.

        ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit integers.
        Keys are deduplicated. Null and unmatched keys produce no rows.
        """
        broadcast_store = keys.sparkSession.sparkContext.broadcast(self)
        lookup_keys = (
            keys.select(col("doc_id").cast("bigint").alias("doc_id"))
            .dropna()
            .distinct()
        )
        lookup_keys = lookup_keys.withColumn(
            "part", _index_partition_id(len(self.parts))
        )
        locations = map_batches(
            lookup_keys.repartition("part").sortWithinPartitions("part"),
            lambda batches: broadcast_store.value._locate(batches),
            "doc_id bigint, shard bigint, offset bigint, n_tokens bigint",
        )
        # Set the partition count explicitly: these rows are tiny, but the reads they trigger are large.
        return map_batches(
            locations.repartition(len(self.shards) or 1, "shard").sortWithinPartitions(
                "shard", "offset"
            ),
            lambda batches: broadcast_store.value._load(batches),
            "doc_id bigint, shard bigint, start bigint, n_tokens bigint, ids binary",
        )

    def _locate(self, batches: Batches) -> Batches:
        @lru_cache(maxsize=1)
        def read_partition(name: str, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
            with _open_input_file(self.uri, name) as index_file:
                pilots = _read(
                    index_file, PILOT_TYPE, 0, perfect_hash.bucket_count(n_slots)
                )
                return pilots, _read(
                    index_file, SLOT_TYPE, 0, n_slots, _pilot_bytes(n_slots)
                )

        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            partition_ids = batch["part"].to_numpy()
            for start, end in runs(partition_ids):
                name, n_slots = self.parts[partition_ids[start]]
                if not n_slots:
                    continue
                pilots, slots = read_partition(name, n_slots)
                fingerprints = perfect_hash.compute_fingerprints(doc_ids[start:end])
                candidates = slots[
                    perfect_hash.assign_slots(
                        fingerprints,
                        pilots[perfect_hash.assign_buckets(fingerprints, n_slots)],
                        n_slots,
                    )
                ]
                locations = {
                    field: candidates[field].astype(np.int64)
                    for field in ("shard", "offset", "n_tokens")
                }
                yield pa.record_batch(
                    {"doc_id": doc_ids[start:end], **locations}
                ).filter(candidates["fingerprint"] == fingerprints)

    def _load(self, batches: Batches) -> Batches:
        """Load token ids, coalescing the reads of documents that are contiguous in a shard."""
        for batch in batches:
            shard_ids, offsets, lengths = (
                batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
            )
            skipped_tokens = offsets + lengths - np.cumsum(lengths)
            for start, end in runs(
                shard_ids, skipped_tokens, offsets * ID_TYPE.itemsize // SLICE_BYTES
            ):
                name, base_offset = self.shards[shard_ids[start]]
                with _open_input_file(self.uri, name) as shard_file:
                    ids = _read(
                        shard_file,
                        np.dtype(self.id_type),
                        offsets[start],
                        lengths[start:end].sum(),
                    )
                ids_per_doc = np.split(
                    ids.astype(ID_TYPE), offsets[start + 1 : end] - offsets[start]
                )
                rows = batch.slice(start, end - start).set_column(
                    2, "start", pa.array(base_offset + offsets[start:end])
                )
                yield rows.append_column(
                    "ids", pa.array([ids.tobytes() for ids in ids_per_doc], pa.binary())
                )


def write_token_store(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_file: str | None = None,
    shard_text_bytes: int = 1 << 30,
    keys_per_part: int = 100_000,
) -> TokenStore:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to a new folder in ascending ``doc_id`` order.

    The texts are range-partitioned by ``doc_id`` in a single shuffle. Each partition is streamed into shards covering
    up to roughly ``shard_text_bytes`` of text, and the index partitions are built independently in Spark tasks.
    ``path`` must be on a file system accessible to both Spark and ``pyarrow.fs``.

    A null or empty text is stored as just ``end_id``, and a document is never split across shards. Rows with a null
    ``doc_id`` are dropped. Rows with the same ``doc_id`` are deduplicated by keeping the text that sorts first, with
    nulls first. Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    uri, encoder = folder.uri, Encoder(tokenizer_file)
    id_type = "<u2" if max(encoder.greatest_id, end_id) < 1 << 16 else "<u4"
    terminator = np.array([end_id], ID_TYPE).tobytes()
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_shards(batches: Batches) -> Batches:
        for _, shard in groupby(
            _split_into_shards(_deduplicate_by_doc_id(batches), shard_text_bytes),
            itemgetter(0),
        ):
            name = f"shards/{uuid.uuid4().hex}.bin"
            tokens_written = 0
            with _open_output_stream(uri, name) as file:
                for batch in split_batches_by_size(batch for _, batch in shard):
                    ids = broadcast_encoder.value.encode_all(batch["text"])
                    file.write(
                        np.frombuffer(
                            terminator.join([*ids.to_pylist(), b""]), ID_TYPE
                        ).astype(id_type)
                    )
                    lengths = (
                        pc.binary_length(ids).to_numpy().astype(np.int64)
                        // ID_TYPE.itemsize
                        + 1
                    )
                    locations = {
                        "file": [name] * len(ids),
                        "offset": tokens_written + np.cumsum(lengths) - lengths,
                    }
                    tokens_written += lengths.sum()
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"], **locations, "n_tokens": lengths}
                    )

    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), col("text").alias("text")
    )
    sorted_texts = (
        texts.dropna(subset="doc_id")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    map_batches(sorted_texts, write_shards, INDEX_ENTRY_SCHEMA).write.parquet(
        (folder / "entries").path
    )
    entries = spark.read.schema(INDEX_ENTRY_SCHEMA).parquet((folder / "entries").path)

    agg_exprs = (
        F.min("doc_id").alias("first"),
        F.sum("n_tokens").alias("n_tokens"),
        F.count("*").alias("documents"),
    )
    shard_stats = sorted(
        entries.groupBy("file").agg(*agg_exprs).collect(), key=itemgetter("first")
    )
    shards = list(
        zip(
            (row.file for row in shard_stats),
            accumulate((row.n_tokens for row in shard_stats), initial=0),
        )
    )
    n_partitions = sum(row.documents for row in shard_stats) // keys_per_part + 1
    store = TokenStore(
        uri,
        id_type,
        shards,
        _write_index(entries, uri, [row.file for row in shard_stats], n_partitions),
    )
    manifest = {name: value for name, value in asdict(store).items() if name != "uri"}
    (folder / "manifest.json").create_text(json.dumps(manifest))
    return store


def _write_index(
    entries: DataFrame, uri: str, shard_files: list[str], n_partitions: int
) -> list[tuple[str | None, int]]:
    broadcast_files = entries.sparkSession.sparkContext.broadcast(
        pa.array(shard_files, pa.string())
    )

    def write_partition(rows: pa.Table) -> pa.Table:
        fingerprints = perfect_hash.compute_fingerprints(rows["doc_id"].to_numpy())
        pilots = perfect_hash.find_pilots(fingerprints)
        slot_ids = perfect_hash.assign_slots(
            fingerprints,
            pilots[perfect_hash.assign_buckets(fingerprints, len(rows))],
            len(rows),
        )
        slots = np.empty(len(rows), SLOT_TYPE)
        slots["fingerprint"][slot_ids] = fingerprints
        slots["shard"][slot_ids] = pc.index_in(
            rows["file"], broadcast_files.value
        ).to_numpy()
        slots["n_tokens"][slot_ids] = rows["n_tokens"].to_numpy()
        slots["offset"][slot_ids] = rows["offset"].to_numpy()
        name = f"index/{uuid.uuid4().hex}.mph"
        with _open_output_stream(uri, name) as file:
            file.write(pilots.tobytes() + slots.tobytes())
        return pa.table(
            {"part": rows["part"][:1], "file": [name], "n_slots": [len(rows)]}
        )

    grouped_entries = entries.withColumn(
        "part", _index_partition_id(n_partitions)
    ).groupBy("part")
    write_results = grouped_entries.applyInArrow(
        write_partition, "part bigint, file string, n_slots bigint"
    ).collect()
    partitions_by_id = {row.part: (row.file, row.n_slots) for row in write_results}
    return [
        partitions_by_id.get(partition_id, (None, 0))
        for partition_id in range(n_partitions)
    ]


def _index_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("doc_id"), lit(n_partitions))


def _deduplicate_by_doc_id(batches: Batches) -> Batches:
    prev_doc_id = None
    for batch in filter(len, batches):
        doc_ids = batch["doc_id"].to_numpy()
        is_first = np.concatenate(
            [[doc_ids[0] != prev_doc_id], doc_ids[1:] != doc_ids[:-1]]
        )
        prev_doc_id = doc_ids[-1]
        yield batch if is_first.all() else batch.filter(is_first)


def _split_into_shards(
    batches: Batches, shard_text_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    total_bytes = 0
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        shard_ids = (total_bytes + np.cumsum(sizes)) // shard_text_bytes
        total_bytes += sizes.sum()
        for start, end in runs(shard_ids):
            yield shard_ids[start], batch.slice(start, end - start)


def _pilot_bytes(n_slots: int) -> int:
    return perfect_hash.bucket_count(n_slots) * PILOT_TYPE.itemsize


def _open_output_stream(uri: str, name: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(f"{uri}/{name}")
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path)


def _open_input_file(uri: str, name: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(f"{uri}/{name}")
    return filesystem.open_input_file(path)


def _read(
    file: pa.NativeFile, item: np.dtype, first: int, count: int, skip_bytes: int = 0
) -> np.ndarray:
    """Read ``count`` array items from a file, starting at index ``first``. Raise an error if the file is truncated."""
    content = file.read_at(
        int(count) * item.itemsize, skip_bytes + int(first) * item.itemsize
    )
    return np.frombuffer(content, item, int(count))
