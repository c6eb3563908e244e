"""Corpus-wide aggregation of words or shingles without creating a Spark row per occurrence.

Documents are partitioned into blocks of a few megabytes. Each block pre-aggregates its occurrences to
one record per key and emits these partial aggregates as one binary value per shard (key range). Spark
groups and merges them by shard, and each block receives corrections only for keys whose global record
differs from its local one. A key present in every document therefore costs one record per block, and
a unique key needs no correction.

Block assignment depends only on document content, and each block's rows are sorted before use, so a
task retried after executor loss produces the same output.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import run_offsets
from fleetgauge.llm.frames import MIB, checkpoint_and_release

BLOCK_BYTES = 4 * MIB
# Per-row overhead added to the text size, so that large numbers of empty texts are also spread across blocks.
_ROW_OVERHEAD_BYTES = 64
ROW_SIZE_SQL = f"octet_length(text) + {_ROW_OVERHEAD_BYTES}L"

# Reduces records to one per key, sorted by key, and also returns the output index of each input record.
MergeFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def build_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array with a 64-bit hash ``key``, a ``value``, and any other fields of ``dtype``."""
    records = np.empty(len(fields["key"]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def add_values(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge records by summing the values for each key."""
    keys, group_ids = np.unique(records["key"], return_inverse=True)
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, group_ids, records["value"].copy())
    return build_records(records.dtype, key=keys, value=sums), group_ids


def least_value(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge records by keeping the one with the minimum value for each key, or the first on ties."""
    value_order = np.argsort(records["value"], kind="stable")
    keys, group_ids = np.unique(records["key"], return_inverse=True)
    min_ranks = np.full(len(keys), len(records))
    np.minimum.at(min_ranks, group_ids[value_order], np.arange(len(records)))
    return records.take(value_order[min_ranks]), group_ids


KEY_VALUE_DTYPE = np.dtype([("key", np.uint64), ("value", np.int64)])


@dataclass(frozen=True)
class ShardedRecords:
    """Partial aggregates from all blocks, stored as (shard, block, records) rows."""

    offers: DataFrame
    dtype: np.dtype
    merge: MergeFunction
    shards: int

    def totals(self) -> DataFrame:
        """Return the globally merged ``value`` for each ``key``."""
        dtype, merge = self.dtype, self.merge

        def merge_shard(partials: pa.Table) -> pa.Table:
            records, _ = merge(_unpack(partials["records"], dtype))
            return pa.table(
                {"key": records["key"].astype(np.int64), "value": records["value"]}
            )

        return self.offers.groupBy("shard").applyInArrow(
            merge_shard, "key long, value long"
        )

    def corrections(self) -> DataFrame:
        """Return, for each ``block``, the merged ``records`` that differ from its partial aggregates."""
        dtype, merge = self.dtype, self.merge

        def compute_corrections(partials: pa.Table) -> pa.Table:
            partials = partials.sort_by("block")
            local_records = _unpack(partials["records"], dtype)
            lengths = pc.binary_length(partials["records"]).to_numpy() // dtype.itemsize
            merged, group_ids = merge(local_records)
            block_ids = np.repeat(partials["block"].to_numpy(), lengths)
            changed = np.flatnonzero(merged.take(group_ids) != local_records)
            return _pack(merged.take(group_ids[changed]), "block", block_ids[changed])

        return self.offers.groupBy("shard").applyInArrow(
            compute_corrections, "block long, records binary"
        )


@dataclass(frozen=True)
class Answers:
    """Corrections from ``ShardedRecords``, checkpointed for reuse across passes over the same blocks."""

    rows: DataFrame
    dtype: np.dtype
    merge: MergeFunction

    @classmethod
    def of(cls, aggregate: ShardedRecords) -> "Answers":
        return cls(
            checkpoint_and_release(aggregate.corrections()),
            aggregate.dtype,
            aggregate.merge,
        )

    def only(self, block_range: range) -> "Answers":
        return replace(self, rows=self.rows.filter(_in_block_range(block_range)))

    def corrections(self) -> DataFrame:
        return self.rows


class Blocks:
    """Rows of ``doc_id`` and ``text``, partitioned into ``count`` blocks by hash or by the ``block`` expression.

    Per-block functions receive the block's documents as an Arrow table, followed by one lookup function
    per aggregate. Given the records the block emitted for that aggregate, the lookup returns the
    corpus-wide record for each. All passes within a query reuse a single shuffle of the texts.
    """

    def __init__(
        self, texts: DataFrame, count: int, block: Column | None = None
    ) -> None:
        self.count = count
        self._rows = texts.withColumn(
            "block", assign_block(count) if block is None else block
        ).repartition("block")

    @classmethod
    def sized(
        cls, texts: DataFrame, total_bytes: int, block_bytes: int = BLOCK_BYTES
    ) -> "Blocks":
        """Create blocks of about ``block_bytes``, or smaller ones if that would leave cores idle."""
        return cls(
            texts,
            max(
                math.ceil(total_bytes / block_bytes),
                texts.sparkSession.sparkContext.defaultParallelism,
            ),
        )

    def only(self, block_range: range) -> "Blocks":
        """Select the blocks in ``block_range``, preserving their ids."""
        return Blocks(
            self._rows.filter(_in_block_range(block_range)),
            len(block_range),
            F.col("block"),
        )

    def map(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        *aggregates: ShardedRecords | Answers,
    ) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""
        merge_specs = [(aggregate.dtype, aggregate.merge) for aggregate in aggregates]
        sort_keys = [("doc_id", "ascending"), ("text", "ascending")]

        def map_block(documents: pa.Table) -> pa.Table:
            return func(documents.sort_by(sort_keys))

        def map_block_with_lookups(
            documents: pa.Table, corrections: pa.Table
        ) -> pa.Table:
            lookups = [
                partial(
                    _merge_across_blocks,
                    merge,
                    _unpack(
                        corrections["records"].filter(pc.equal(corrections["pool"], i)),
                        dtype,
                    ),
                )
                for i, (dtype, merge) in enumerate(merge_specs)
            ]
            return func(documents.sort_by(sort_keys), *lookups)

        blocks = self._rows.groupBy("block")
        if not aggregates:
            return blocks.applyInArrow(map_block, schema)
        correction_dfs = [
            aggregate.corrections().withColumn("pool", F.lit(i))
            for i, aggregate in enumerate(aggregates)
        ]
        return blocks.cogroup(
            reduce(DataFrame.union, correction_dfs).groupBy("block")
        ).applyInArrow(map_block_with_lookups, schema)

    def pool(
        self,
        emit_records: Callable[..., np.ndarray],
        merge: MergeFunction,
        *aggregates: ShardedRecords,
        dtype: np.dtype = KEY_VALUE_DTYPE,
    ) -> ShardedRecords:
        """Apply ``emit_records`` to each block, pre-aggregate its output and shard it by key range."""
        num_shards = self.count

        def aggregate_block(documents: pa.Table, *lookups: Callable) -> pa.Table:
            records, _ = merge(emit_records(documents, *lookups))
            packed = _pack(records, "shard", (records["key"] >> 32) * num_shards >> 32)
            return packed.append_column(
                "block", pa.repeat(documents["block"][0], len(packed))
            )

        return ShardedRecords(
            self.map(
                aggregate_block, "shard long, records binary, block long", *aggregates
            ),
            dtype,
            merge,
            num_shards,
        )


def assign_block(count: int) -> Column:
    """Hash each document into one of ``count`` blocks of roughly equal size."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(count))


def compute_size_bytes(texts: DataFrame) -> int:
    """Scan ``texts`` and return its total size in bytes, including per-row overhead."""
    return texts.selectExpr(f"coalesce(sum({ROW_SIZE_SQL}), 0)").first()[0]


def short_key_mask(total_bytes: int) -> np.uint64:
    """Return a mask of enough leading hash bits to keep the corpus's shingle collision rate below 0.1%.

    Where rare key collisions only cost extra work, zeroing the other bits more than halves the shuffle size.
    """
    unused_bits = max(64 - total_bytes.bit_length() - 10, 0)
    return np.uint64(2**64 - 2**unused_bits)


def _in_block_range(block_range: range) -> Column:
    return F.col("block").between(block_range.start, block_range.stop - 1)


def _merge_across_blocks(
    merge: MergeFunction, corrections: np.ndarray, offered: np.ndarray
) -> np.ndarray:
    merged, group_ids = merge(offered)
    merged[np.searchsorted(merged["key"], corrections["key"])] = corrections
    return merged.take(group_ids)


def _pack(
    records: np.ndarray, partition_col: str, partition_ids: np.ndarray
) -> pa.Table:
    """Serialize records to one row per run of equal partition ids, byte-transposed for better compression."""
    offsets = run_offsets(partition_ids)
    byte_matrix = records.view(np.uint8).reshape(-1, records.itemsize)
    packed = [byte_matrix[start:end].T.tobytes() for start, end in pairwise(offsets)]
    return pa.table(
        {
            partition_col: partition_ids[offsets[:-1]].astype(np.int64),
            "records": pa.array(packed, pa.binary()),
        }
    )


def _unpack(packed: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    byte_planes = [
        np.frombuffer(value, np.uint8).reshape(dtype.itemsize, -1)
        for value in [b"", *packed.to_pylist()]
    ]
    return np.hstack(byte_planes).T.ravel().view(dtype)
