"""Cross-document substring deduplication using seed-and-extend matching.

Winnowing assigns an anchor to every window of the threshold length: its minimum-hash shingle.
Identical windows have identical anchors, so joining documents on anchors misses no duplicates.

1. Anchors that occur more than once in the corpus are seeds.
2. Each occurrence of a seed is joined with that seed's occurrence in the earliest document, and the
   match is extended word by word to the left and right. With one reference per occurrence, a passage
   shared by m documents produces m matches rather than m squared.
3. A window that the extension does not fully cover could still match another occurrence. That
   occurrence's extension falls short too, so these few unresolved windows are matched to each other by hash.

Overlapping or adjacent matches are merged into maximal repeats.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetgauge.llm.arrays import to_list_array, lengths_to_offsets, run_offsets
from fleetgauge.llm.blocks import (
    BLOCK_BYTES,
    KEY_VALUE_DTYPE,
    Blocks,
    add_values,
    least_value,
    build_records,
    short_key_mask,
    compute_size_bytes,
)
from fleetgauge.llm.frames import select_texts
from fleetgauge.llm.words import Words

LookupFunction = Callable[[np.ndarray], np.ndarray]
# Padding value for flanking positions outside the text.
_NO_WORD = 0


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove passages that also occur in an earlier document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (start, length in words) and ``text`` for each row.

    Words are split on ASCII whitespace and compared without normalisation. A word is removed if it is part
    of ``min_words`` consecutive words that also occur in a document with a smaller id; ``text`` is the
    remaining words joined by single spaces. Repetition within a document, or among rows with the same id,
    therefore causes no removal. Null ids sort last, and a null text has no words.

    Anchors and windows are compared by 64-bit hashes, and extension words by 32-bit hashes.
    ``block_bytes`` does not affect the result.
    """
    if not 1 <= min_words <= 256:
        raise ValueError("min_words must be from 1 to 256")
    texts = select_texts(documents)
    total_bytes = compute_size_bytes(texts)
    blocks = Blocks.sized(texts, total_bytes, block_bytes)
    key_mask = short_key_mask(total_bytes)

    def find_anchors(block: pa.Table) -> _Anchors:
        return _Anchors(block, min_words, key_mask)

    anchor_counts = blocks.pool(
        lambda block: find_anchors(block).sightings(), add_values
    )
    earliest_seeds = blocks.pool(
        lambda block, count: _Seeds(find_anchors(block), count).records,
        least_value,
        anchor_counts,
        dtype=_seed_dtype(_max_extension(min_words)),
    )
    unresolved_windows = blocks.pool(
        lambda block, count, lookup_seed: _Matches(
            _Seeds(find_anchors(block), count), lookup_seed
        ).open_records,
        least_value,
        anchor_counts,
        earliest_seeds,
    )

    def deduplicate_block(
        block: pa.Table,
        count: LookupFunction,
        lookup_seed: LookupFunction,
        lookup_window: LookupFunction,
    ) -> pa.Table:
        anchors = find_anchors(block)
        return _remove_covered_words(
            block["doc_id"],
            anchors.words,
            _Matches(_Seeds(anchors, count), lookup_seed).covered(lookup_window),
        )

    schema = "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, length: long>>, text string"
    return blocks.map(
        deduplicate_block, schema, anchor_counts, earliest_seeds, unresolved_windows
    )


def _max_extension(min_words: int) -> int:
    """Return how many words a window can extend beyond its anchor, which spans half the window, rounded up."""
    return min_words // 2


def _seed_dtype(max_extension: int) -> np.dtype:
    """Return the dtype of a seed occurrence: anchor hash, document id, and left and right word hashes, nearest first."""
    return np.dtype([*KEY_VALUE_DTYPE.descr, ("flanks", np.uint32, (2, max_extension))])


class _Anchors:
    """A block's window start positions (``windows``), anchor start positions (``at``), and the mapping between them."""

    def __init__(self, block: pa.Table, min_words: int, key_mask: np.uint64) -> None:
        self.words = Words(block["text"])
        self.min_words = min_words
        self.reach = _max_extension(min_words)
        self.width = min_words - self.reach
        self._mask = key_mask
        self._ids = block["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self.windows = np.flatnonzero(self.words.room >= min_words)

        shingles = self.words.shingles(self.width)
        # Rank shingles by their low bits so that the high bits stay uniformly distributed for key partitioning.
        # The lowest byte of a rank is its offset from the window start, so the leftmost shingle wins ties.
        ranks = shingles.astype(np.uint32) << 8
        min_ranks = ranks.copy()
        for step in range(1, self.reach + 1):
            np.minimum(min_ranks[:-step], ranks[step:] + step, out=min_ranks[:-step])
        anchor_positions = self.windows + (min_ranks[self.windows] & 0xFF)
        runs = run_offsets(anchor_positions)
        self.at = anchor_positions[runs[:-1]]
        self.window_counts = np.diff(runs)
        self.keys = shingles[self.at]

    def sightings(self) -> np.ndarray:
        return build_records(KEY_VALUE_DTYPE, key=self.keys & self._mask, value=1)

    def doc_ids(self, word_indices: np.ndarray) -> np.ndarray:
        return self._ids[self.words.owners[word_indices]]


class _Seeds:
    """The anchors that occur more than once, as ``records``, and the ``windows`` that map to each."""

    def __init__(self, anchors: _Anchors, count: LookupFunction) -> None:
        self.anchors, words = anchors, anchors.words
        is_seed = count(anchors.sightings())["value"] > 1
        self.at = anchors.at[is_seed]
        self.windows = anchors.windows[np.repeat(is_seed, anchors.window_counts)]
        self.seed_of_window = np.repeat(
            np.arange(len(self.at)), anchors.window_counts[is_seed]
        )

        keys = anchors.keys[is_seed]
        doc_ids = anchors.doc_ids(self.at)
        self.records = build_records(
            _seed_dtype(anchors.reach), key=keys, value=doc_ids
        )
        short_hashes = np.maximum(words.hashes.astype(np.uint32), _NO_WORD + 1)
        doc_starts = words.offsets[words.owners[self.at]]
        doc_ends = self.at + words.room[self.at]
        for step in range(anchors.reach):
            for side, word_indices in enumerate(
                [self.at - 1 - step, self.at + anchors.width + step]
            ):
                in_bounds = (doc_starts <= word_indices) & (word_indices < doc_ends)
                self.records["flanks"][:, side, step] = np.where(
                    in_bounds, short_hashes.take(word_indices, mode="clip"), _NO_WORD
                )


class _Matches:
    """The matches from extending each seed against its earliest occurrence, and the windows left unresolved."""

    def __init__(self, seeds: _Seeds, lookup_seed: LookupFunction) -> None:
        self._anchors = anchors = seeds.anchors
        current = seeds.records
        earliest = lookup_seed(seeds.records)
        flank_matches = (current["flanks"] == earliest["flanks"]) & (
            current["flanks"] != _NO_WORD
        )
        is_extending = np.ones((len(current), 2), bool)
        extension = np.zeros((len(current), 2), np.int64)
        for step in range(anchors.reach):
            is_extending &= flank_matches[:, :, step]
            extension += is_extending
        starts = seeds.at - extension[:, 0]
        ends = seeds.at + anchors.width + extension[:, 1]

        is_duplicate = (ends - starts >= anchors.min_words) & (
            earliest["value"] < current["value"]
        )
        self._starts = starts[is_duplicate]
        self._ends = ends[is_duplicate]
        windows = seeds.windows
        seed_indices = seeds.seed_of_window
        self._open = windows[
            (windows < starts[seed_indices])
            | (windows + anchors.min_words > ends[seed_indices])
        ]
        keys = anchors.words.shingles_at(self._open, anchors.min_words)
        self.open_records = build_records(
            KEY_VALUE_DTYPE, key=keys, value=anchors.doc_ids(self._open)
        )

    def covered(self, lookup_window: LookupFunction) -> np.ndarray:
        """Return a boolean mask of the words that are part of a repeated passage."""
        duplicate_windows = self._open[
            lookup_window(self.open_records)["value"] < self.open_records["value"]
        ]
        size = len(self._anchors.words) + 1
        start_counts = np.bincount(
            np.append(self._starts, duplicate_windows), minlength=size
        )
        end_counts = np.bincount(
            np.append(self._ends, duplicate_windows + self._anchors.min_words),
            minlength=size,
        )
        return np.cumsum(start_counts - end_counts)[:-1] > 0


def _remove_covered_words(
    doc_ids: pa.ChunkedArray, words: Words, is_covered: np.ndarray
) -> pa.Table:
    kept_indices = np.flatnonzero(~is_covered)
    removed_indices = np.flatnonzero(is_covered)
    # This key is constant within a run of consecutive words in one text, and increases between runs.
    runs = run_offsets(
        removed_indices
        - np.arange(len(removed_indices))
        + words.owners[removed_indices]
    )
    starts = removed_indices[runs[:-1]]
    repeats = pa.record_batch(
        {"start": starts - words.offsets[words.owners[starts]], "length": np.diff(runs)}
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": words.counts,
            "n_removed": np.diff(lengths_to_offsets(is_covered)[words.offsets]),
            "repeats": to_list_array(
                np.searchsorted(starts, words.offsets), repeats.to_struct_array()
            ),
            "text": words.joined(
                kept_indices, np.searchsorted(kept_indices, words.offsets)
            ),
        }
    )
