"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of short shingles, ordered by ascending corpus frequency.
A document that contains the window must contain all of them, so the prefix is just the rarest shingle,
which serves as the join key. Candidate matches are checked to ensure the window fits within the
document, then verified word for word.

Neither table has to be small. Only a fixed-size Bloom filter is shipped to every task, and it discards
nearly all document shingles before they are materialized as rows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from fleetgauge.llm.frames import split_batches, checkpoint_and_release, select_texts
from fleetgauge.llm.words import NOT_PUNCTUATION, Words
from fleetgauge.operators.joins import salted_join, salt_bitmask_sql
from fleetgauge.operators.rows import with_columns, summarize

# 2**20 64-bit cells keep the Bloom filter's false positive rate below 1% for up to three million shingles.
_CELL_BITS = 20


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 4,
) -> DataFrame:
    """Find benchmark passages in each document.

    The result has ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions) and sorted ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of digits, letters and non-ASCII
    characters, with A-Z lowercased. A window is ``window_words`` consecutive words of an item, or the
    whole item if it is shorter. A word is a hit if it falls within a matched window. Null and empty
    texts have no words in either input. Document rows are evaluated independently, even with null or
    duplicate ids. Duplicate items count once, and items with a null id produce hits but are omitted
    from ``item_ids``. ``shingle_words`` does not affect the result.
    """
    if min(window_words, shingle_words) < 1:
        raise ValueError("window_words and shingle_words must be positive")
    width = min(shingle_words, window_words)
    texts = select_texts(documents)
    windows_df = checkpoint_and_release(
        _build_benchmark_windows(benchmark, window_words, width).withColumn(
            "window", F.monotonically_increasing_id()
        )
    )
    prefixes_df = checkpoint_and_release(
        _select_prefix_shingles(windows_df, texts, width)
    )
    doc_probes_df = _build_probes(
        texts, _build_bloom_filter(prefixes_df, width), window_words - width
    )
    indexed_df = checkpoint_and_release(
        doc_probes_df.withColumn("row", F.monotonically_increasing_id())
    )

    probes_df = indexed_df.selectExpr("row", "n_words", "inline(probes)")
    candidates_df = prefixes_df.join(
        summarize(probes_df, ["shingle"], shares=salt_bitmask_sql("row")).hint("merge"),
        "shingle",
    )
    matches_df = (
        with_columns(
            salted_join(probes_df, candidates_df, ["shingle"], spread_by="row"),
            start="position - offset",
        )
        .filter("length <= n_words AND start >= 0 AND start + length <= n_words")
        .filter(
            "array_join(slice(split(context, ' '), greatest(start - context_start, 0) + 1, length), ' ') = words"
        )
    )
    hits_df = summarize(
        matches_df,
        ["row"],
        spans="collect_set(struct(start, length))",
        item_ids="collect_set(item_id)",
    )
    hit_words_sql = "array_distinct(flatten(transform(spans, span -> sequence(span.start, span.start + span.length - 1))))"
    return indexed_df.join(hits_df.hint("merge"), "row", "left").selectExpr(
        "doc_id",
        "n_words",
        f"coalesce(sort_array({hit_words_sql}), array()) AS hit_words",
        "coalesce(sort_array(item_ids), array()) AS item_ids",
    )


@dataclass(frozen=True)
class _ShingleBloomFilter:
    """Blocked Bloom filter that sets two bits in one cell per shingle and tracks the shingle widths."""

    full_width: int
    widths: list[int]
    cells: np.ndarray
    bits: np.ndarray

    def scan(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Words, pa.Table]]:
        """Yield each batch, its words, and its candidate (``word``, ``shingle``, ``width``) rows sorted by word index."""
        bitset = np.zeros(2**_CELL_BITS, np.uint64)
        bitset[self.cells] = self.bits

        def find_candidates(words: Words, width: int) -> pa.Table:
            shingles = words.shingles(width)
            cells = bitset.take((shingles >> (64 - _CELL_BITS)).view(np.int64))
            maybe_present = (
                (cells >> (shingles & 63)) & (cells >> (shingles >> 6 & 63)) & 1
            )
            word_indices = np.flatnonzero(
                maybe_present.astype(bool) & (words.room >= width)
            )
            widths = np.full(len(word_indices), width)
            return pa.table(
                {
                    "word": word_indices,
                    "shingle": shingles[word_indices].view(np.int64),
                    "width": widths,
                }
            )

        for batch in split_batches(batches):
            words = _tokenize(batch)
            yield batch, words, pa.concat_tables(
                [find_candidates(words, width) for width in self.widths]
            ).sort_by("word")


def _build_bloom_filter(shingles: DataFrame, full_width: int) -> _ShingleBloomFilter:
    cells = summarize(
        with_columns(shingles, cell=f"shiftrightunsigned(shingle, {64 - _CELL_BITS})"),
        ["cell"],
        bits="bit_or(shiftleft(1L, int(shingle & 63)) | shiftleft(1L, int(shiftright(shingle, 6) & 63)))",
    ).toArrow()
    widths = shingles.selectExpr(
        f"sort_array(collect_set(least(length, {full_width})))"
    ).first()[0] or [full_width]
    return _ShingleBloomFilter(
        full_width,
        widths,
        cells["cell"].to_numpy(),
        cells["bits"].to_numpy().view(np.uint64),
    )


def _tokenize(batch: pa.RecordBatch) -> Words:
    return Words(batch["text"], NOT_PUNCTUATION, lower=True)


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, width: int
) -> DataFrame:
    """Return the ``item_id``, ``length``, ``words`` and ``shingles`` of each sliding window.

    A window shorter than ``width`` is treated as a single shingle.
    """

    def extract_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = _tokenize(batch)
            starts = np.flatnonzero(
                words.room >= np.minimum(words.counts[words.owners], window_words)
            )
            lengths = np.minimum(words.room[starts], window_words).astype(np.int64)
            shingle_counts = np.maximum(lengths - width + 1, 1)
            shingles = words.shingles(width)[
                concat_ranges(starts, shingle_counts)
            ].view(np.int64)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(words.owners[starts]),
                    "length": lengths.astype(np.int32),
                    "words": words.joined(
                        concat_ranges(starts, lengths), lengths_to_offsets(lengths)
                    ),
                    "shingles": to_list_array(
                        lengths_to_offsets(shingle_counts), shingles
                    ),
                }
            )

    items_df = benchmark.selectExpr("item_id", "coalesce(string(text), '') AS text")
    item_id_type = items_df.schema["item_id"].dataType.simpleString()
    return items_df.mapInArrow(
        extract_windows,
        f"item_id {item_id_type}, length int, words string, shingles array<long>",
    )


def _select_prefix_shingles(
    windows_df: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Return each window with its least frequent ``shingle`` in the corpus and that shingle's ``offset``.

    Windows containing a shingle that is absent from the corpus cannot match and are dropped.
    """
    shingles_df = windows_df.selectExpr(
        "window", "length", "posexplode(shingles) AS (offset, shingle)"
    )
    bloom_filter = _build_bloom_filter(shingles_df, width)

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, candidates in bloom_filter.scan(batches):
            shingles, counts = np.unique(
                candidates["shingle"].to_numpy(), return_counts=True
            )
            yield pa.record_batch({"shingle": shingles, "count": counts})

    counts_df = summarize(
        texts.mapInArrow(count_shingles, "shingle long, count long"),
        ["shingle"],
        count="sum(count)",
    )
    joined_df = shingles_df.join(counts_df.hint("merge"), "shingle", "left")
    rarest_df = summarize(
        joined_df,
        ["window"],
        rarest="min(struct(coalesce(count, 0) AS count, shingle, offset))",
    )
    candidates_df = windows_df.join(
        rarest_df.filter("rarest.count > 0").hint("merge"), "window"
    )
    return candidates_df.select(
        "item_id", "length", "words", "rarest.shingle", "rarest.offset"
    )


def _build_probes(
    texts: DataFrame, prefixes: _ShingleBloomFilter, reach: int
) -> DataFrame:
    """Return each document's ``n_words`` and ``probes``.

    A probe is a candidate prefix shingle with up to ``reach`` words of context on each side.
    """

    def extract_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, candidates in prefixes.scan(batches):
            word_indices, shingles, widths = (
                column.to_numpy() for column in candidates.columns
            )
            positions = word_indices - words.offsets[words.owners[word_indices]]
            # A shingle shorter than the full width is an entire window, so it needs no context.
            context_sizes = np.where(widths == prefixes.full_width, reach, 0)
            left_sizes = np.minimum(positions, context_sizes)
            lengths = left_sizes + np.minimum(
                words.room[word_indices], widths + context_sizes
            )
            probes = {
                "shingle": shingles,
                "position": positions.astype(np.int32),
                "context_start": (positions - left_sizes).astype(np.int32),
                "context": words.joined(
                    concat_ranges(word_indices - left_sizes, lengths),
                    lengths_to_offsets(lengths),
                ),
            }
            probes_by_doc = to_list_array(
                np.searchsorted(word_indices, words.offsets),
                pa.record_batch(probes).to_struct_array(),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "probes": probes_by_doc,
                }
            )

    probe_schema = (
        "struct<shingle: long, position: int, context_start: int, context: string>"
    )
    return texts.mapInArrow(
        extract_probes, f"doc_id long, n_words long, probes array<{probe_schema}>"
    )
