"""Vectorized word tokenization and hashing on Arrow buffers, without creating a Python object per word."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetgauge.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)


def _build_byte_mask(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Lookup tables of word bytes. Separators are ASCII, so splitting UTF-8 bytes never breaks a character.
NOT_SPACE = _build_byte_mask(rb"[^\x20\x09-\x0D]")
NOT_PUNCTUATION = _build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")

# Words are hashed this many bytes at a time.
_LANE_BYTES = 8


class Words:
    """A tokenized batch of non-null texts, with words indexed consecutively across the batch.

    ``lower`` lowercases ASCII only. Text ``i`` spans word indices ``offsets[i]`` to ``offsets[i + 1]`` (exclusive).
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        byte_mask: bytes = NOT_SPACE,
        lower: bool = False,
    ) -> None:
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        # The padding separates adjacent texts and keeps a full-lane read in bounds at the end of the buffer.
        padded = pc.binary_join_element_wise(
            pc.ascii_lower(texts) if lower else texts, " " * _LANE_BYTES, ""
        )
        byte_offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
        content = padded.buffers()[2][: byte_offsets[-1]].to_pybytes()
        self.bytes = np.frombuffer(content, np.uint8)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(content.translate(byte_mask), bool), prepend=False)
        )
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def room(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:].astype(np.int32), self.counts) - np.arange(
            len(self), dtype=np.int32
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = (
            self._lanes(self.starts, self.ends) + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > _LANE_BYTES)
        extra_lanes = (lengths[long_words] - 1) // _LANE_BYTES
        word = np.repeat(long_words, extra_lanes)
        lane = concat_ranges(1, extra_lanes)
        lane_hashes = (
            self._lanes(self.starts[word] + _LANE_BYTES * lane, self.ends[word])
            + lane.view(np.uint64) * GOLDEN_GAMMA
        )
        np.add.at(hashes, word, mix64(lane_hashes))
        return mix64(hashes)

    def shingles(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word shingle starting at each word, truncated at the end of its text."""
        hashes = self.hashes.copy()
        for offset in range(1, width):
            hashes[:-offset] += (
                self.hashes[offset:]
                * (self.room[:-offset] > offset)
                * _position_multiplier(offset)
            )
        return mix64(hashes)

    def shingles_at(self, start_indices: np.ndarray, width: int) -> np.ndarray:
        """Compute only ``shingles(width)[start_indices]``. Each shingle must fit entirely within its text."""
        hashes = self.hashes[start_indices]
        for offset in range(1, width):
            hashes += self.hashes[start_indices + offset] * _position_multiplier(offset)
        return mix64(hashes)

    def joined(self, word_indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Split the selected words into lists at ``offsets`` and join each list with single spaces."""
        # Words and separators alternate, so together they form a zero-copy string array over the same buffer.
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.bytes)
        ).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(self.bytes)
        )
        return pc.binary_join(
            to_list_array(offsets, segments.take(2 * word_indices)), " "
        )

    def _lanes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the 8-byte lane at each start offset, discarding bytes past the matching end offset."""
        lanes = np.ndarray(
            max(len(self.bytes) - _LANE_BYTES + 1, 0), "<u8", self.bytes, strides=(1,)
        )
        excess_bytes = np.maximum(starts + _LANE_BYTES - ends, 0).view(np.uint64)
        return mix64(lanes[starts] << (excess_bytes * 8))


def _position_multiplier(offset: int) -> np.uint64:
    """Return the hash multiplier for the word at ``offset`` in a shingle, independent of shingle width."""
    return np.uint64(pow(int(GOLDEN_GAMMA), offset, 2**64))
