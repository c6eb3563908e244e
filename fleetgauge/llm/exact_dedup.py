"""Exact deduplication using an extendible hash index on shared storage.

A directory maps the leading bits of a text's hash to a bucket, and doubles whenever splitting an
overflowing bucket requires another bit. Each bucket covers a hash range and is written to its own
partition folder by a single task. That task resolves collisions by chaining and comparing bytes, so
correctness never depends on the hash. Duplicates are pre-aggregated before the shuffle.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import lengths_to_offsets
from fleetgauge.llm.frames import (
    MIB,
    split_batches,
    checkpoint_and_release,
    select_texts,
)
from fleetgauge.operators.joins import salted_join, prefilter_by_keys, salt_bitmask_sql
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.sinks.folders import scratch_folder

# Caps the directory at four million slots. A bucket that overflows at this depth is still processed as a stream.
MAX_DEPTH = 22
# Per-entry overhead in bytes, excluding the text.
_ENTRY_BYTES = 32
_INDEX_ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "hash": pa.int64(),
        "text": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "chain_length": pa.int32(),
    }
)
_ENTRY_SCHEMA = "bucket int, hash long, text binary, keep_id long, group_size long"
_INDEX_SCHEMA = f"{_ENTRY_SCHEMA}, chain_length int"


@dataclass(frozen=True)
class Directory:
    """Extendible hash directory that maps the leading ``depth`` bits of a hash to a bucket."""

    depth: int
    slots: np.ndarray

    @classmethod
    def grown(cls, range_bytes: np.ndarray, capacity: int) -> "Directory":
        """Split buckets until none exceeds ``capacity``, given the byte sizes of 2**n equal-width hash ranges."""
        byte_offsets = lengths_to_offsets(range_bytes)
        depth, start_slots = 0, np.zeros(1, np.int64)
        while 2**depth < len(range_bytes):
            bounds = np.append(start_slots, 2**depth) * (len(range_bytes) >> depth)
            overflowing = start_slots[np.diff(byte_offsets[bounds]) > capacity]
            if not len(overflowing):
                break
            # Double the directory. An overflowing bucket's single slot becomes two, and a new bucket takes the second.
            depth = depth + 1
            start_slots = np.sort(np.append(2 * start_slots, 2 * overflowing + 1))
        return cls(
            depth,
            np.repeat(
                np.arange(len(start_slots), dtype=np.int32),
                np.diff(start_slots, append=2**depth),
            ),
        )

    @property
    def buckets(self) -> int:
        return int(self.slots[-1]) + 1


def find_exact_duplicates(
    documents: DataFrame,
    index_path: str | None = None,
    bucket_bytes: int = 32 * MIB,
    hash_bits: int = 63,
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of its normalised text.

    Texts are compared after lower-casing A-Z, with null treated as empty. The largest id in each
    duplicate group is kept. Every row counts towards ``group_size``, and all rows that share the largest
    id are marked ``kept``. A null id is kept only if its group has no non-null id.

    The index is written to ``index_path``, which must not exist, or by default to the session's shared
    folder. It stores each distinct normalised text once. Neither ``bucket_bytes`` nor ``hash_bits``
    changes the result.
    """
    if not 1 <= hash_bits <= 63:
        raise ValueError("hash_bits must be from 1 to 63")
    spark = documents.sparkSession
    texts_df = select_texts(documents)
    keys_df = checkpoint_and_release(_compute_dedup_keys(texts_df, hash_bits))
    hashes_df = checkpoint_and_release(
        summarize(
            keys_df, ["hash"], size="max(size)", shares=salt_bitmask_sql("doc_id")
        )
    )
    index_path = index_path or scratch_folder(spark, "copies-index")
    _write_index(
        texts_df,
        _build_directory(hashes_df, bucket_bytes, hash_bits),
        hash_bits,
        index_path,
    )
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(index_path)

    def join_to_index(
        df: DataFrame, entries_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        groups_df = (
            entries_df.select(*join_keys, "keep_id", "group_size")
            .join(hashes_df.hint("merge"), "hash")
            .drop("size")
        )
        matched_df = salted_join(df, groups_df, join_keys, spread_by="doc_id")
        return matched_df.selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
        )

    # Every text is in the index, so rows without a hash collision can be joined on the hash alone.
    non_colliding_df = join_to_index(
        keys_df, index_df.filter("chain_length = 1"), ["hash"]
    )
    chained_entries_df = index_df.filter("chain_length > 1")
    if chained_entries_df.isEmpty():
        return non_colliding_df
    colliding_df = prefilter_by_keys(
        _compute_dedup_keys(texts_df, hash_bits, with_text=True),
        chained_entries_df,
        ["hash"],
    )
    return non_colliding_df.union(
        join_to_index(colliding_df, chained_entries_df, ["hash", "text"])
    )


def _normalise_texts(batch: pa.RecordBatch) -> pa.BinaryArray:
    return pc.ascii_lower(batch["text"]).cast(pa.binary())


def _hash_texts(texts: pa.BinaryArray, hash_bits: int) -> np.ndarray:
    return np.array(
        [
            xxhash.xxh3_64_intdigest(text) >> (64 - hash_bits)
            for text in texts.to_pylist()
        ],
        np.int64,
    )


def _compute_dedup_keys(
    texts_df: DataFrame, hash_bits: int, with_text: bool = False
) -> DataFrame:
    def compute_batch_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            normalised = _normalise_texts(batch)
            columns = {
                "doc_id": batch["doc_id"],
                "hash": _hash_texts(normalised, hash_bits),
                "size": pc.add(pc.binary_length(normalised), _ENTRY_BYTES),
                "text_sha256": [
                    hashlib.sha256(text).hexdigest() for text in normalised.to_pylist()
                ],
            }
            yield pa.record_batch(columns | ({"text": normalised} if with_text else {}))

    schema = "doc_id long, hash long, size long, text_sha256 string" + (
        ", text binary" if with_text else ""
    )
    return texts_df.mapInArrow(compute_batch_keys, schema)


def _build_directory(
    hashes_df: DataFrame, bucket_bytes: int, hash_bits: int
) -> Directory:
    """Build the directory from a byte histogram of the distinct hashes, with bins an eighth of a typical bucket."""
    total_bytes = hashes_df.selectExpr("coalesce(sum(size), 0)").first()[0]
    depth = min((total_bytes // bucket_bytes).bit_length() + 3, MAX_DEPTH, hash_bits)
    histogram = summarize(
        with_columns(hashes_df, at=f"shiftright(hash, {hash_bits - depth})"),
        ["at"],
        size="sum(size)",
    ).toArrow()
    range_bytes = np.zeros(2**depth, np.int64)
    range_bytes[histogram["at"].to_numpy()] = histogram["size"].to_numpy()
    return Directory.grown(range_bytes, bucket_bytes)


def _write_index(
    texts_df: DataFrame, directory: Directory, hash_bits: int, path: str
) -> None:
    def pre_aggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 16 * MIB):
            rows = pa.table(
                {"text": _normalise_texts(batch), "doc_id": batch["doc_id"]}
            )
            groups = rows.group_by("text", use_threads=False).aggregate(
                [("doc_id", "max"), ([], "count_all")]
            )
            hashes = _hash_texts(groups["text"], hash_bits)
            entries = {
                "bucket": directory.slots[hashes >> (hash_bits - directory.depth)],
                "hash": hashes,
                "text": groups["text"],
                "keep_id": groups["doc_id_max"],
                "group_size": groups["count_all"],
            }
            yield from pa.table(entries).to_batches()

    partitioned_df = texts_df.mapInArrow(pre_aggregate, _ENTRY_SCHEMA).repartitionById(
        directory.buckets, F.col("bucket")
    )
    partitioned_df.sortWithinPartitions("hash").mapInArrow(
        _build_hash_chains, _INDEX_SCHEMA
    ).write.partitionBy("bucket").parquet(path)


def _build_hash_chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a partition's entries, which must be sorted by hash, into one index row per distinct text."""
    entries = (entry for batch in split_batches(batches) for entry in batch.to_pylist())
    buffer, buffered_bytes = [], 0
    for _, hash_group in groupby(entries, itemgetter("hash")):
        chain: list[dict] = []
        for entry in hash_group:
            node = next((node for node in chain if node["text"] == entry["text"]), None)
            if node is None:
                chain.append(entry)
            else:
                node["keep_id"] = max(
                    {node["keep_id"], entry["keep_id"]} - {None}, default=None
                )
                node["group_size"] += entry["group_size"]
        buffer += [node | {"chain_length": len(chain)} for node in chain]
        buffered_bytes += sum(len(node["text"]) + _ENTRY_BYTES for node in chain)
        if buffered_bytes >= MIB:
            yield pa.RecordBatch.from_pylist(buffer, _INDEX_ARROW_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _INDEX_ARROW_SCHEMA)
