"""Byte-level BPE encoding and decoding, using an inverted index of symbol pairs.

For each chunk of its partition, a task concatenates the distinct pre-tokens into one linked list of
symbols and indexes the positions of every mergeable pair. It then processes the indexed ranks in
ascending order, merging all occurrences of a pair at once and indexing the new pairs under their
later ranks. Each merge rule therefore costs a few array operations regardless of how often it applies.
"""

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetgauge.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from fleetgauge.llm.frames import MIB, slice_by_bytes, split_batches, select_texts
from fleetgauge.llm.pretokens import character_kinds, pretokenize

# Maximum amount of text covered by one pair index.
_MAX_INDEXED_BYTES = 8 * MIB
_NONE = -1


def encode(
    documents: DataFrame, tokenizer_path: str, read_back: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, matching the tokenizers library without special tokens.

    With ``read_back``, the ids are also decoded in the same task, adding the ``decoded`` text and a
    ``lossless`` round-trip flag. ``tokenizer_path`` is a tokenizers ``.json`` file that is only needed
    on the driver. Null or empty text produces no tokens, and text is never truncated. Rows are
    encoded independently, so null and duplicate ids pass through.
    """
    codec = load_codec(tokenizer_path)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _MAX_INDEXED_BYTES):
            columns = {
                "doc_id": batch["doc_id"],
                "token_ids": codec.encode(batch["text"]),
            }
            if read_back:
                decoded = codec.decode(columns["token_ids"])
                columns |= {
                    "decoded": decoded,
                    "lossless": pc.equal(decoded, batch["text"]),
                }
            yield pa.record_batch(columns)

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string, lossless boolean" if read_back else ""
    )
    return select_texts(documents).mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``token_ids`` to ``doc_id`` and ``text``, keeping special tokens.

    A null list decodes to empty text, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    codec = load_codec(tokenizer_path)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["token_ids"])}
            )

    token_ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(token_ids AS array<int>) AS token_ids"
    )
    return token_ids_df.mapInArrow(decode_batches, "doc_id long, text string")


def load_codec(tokenizer_path: str) -> "Codec":
    return Codec(json.loads(Path(tokenizer_path).read_bytes()), character_kinds())


class Codec:
    """Byte-level BPE encoder and decoder with an array-backed vocabulary and merge rules."""

    def __init__(self, config: dict, char_classes: np.ndarray) -> None:
        _validate_byte_level_bpe(config)
        vocabulary = config["model"]["vocab"]
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(
            (content.decode() for content in self._added), key=len, reverse=True
        )
        self._atoms = (
            re.compile("|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._kinds = char_classes

        char_to_byte = {
            character: byte for byte, character in enumerate(_byte_alphabet())
        }
        self._byte_ids = np.array(
            [vocabulary[character] for character in char_to_byte], np.int32
        )
        id_to_bytes = {token_id: content for content, token_id in self._added.items()}
        for token, token_id in vocabulary.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(
                    char_to_byte[character] for character in token
                )
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        ]
        triples = [
            [vocabulary[left], vocabulary[right], vocabulary[left + right]]
            for left, right in rules
        ]
        self._rules = MergeRules(np.array(triples, np.int64).reshape(-1, 3))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = [
            pretokenize(texts[rows].to_pylist(), self._kinds, self._atoms)
            for rows in slice_by_bytes(texts)
        ]
        pretokens = pa.concat_arrays(
            [pretokens for pretokens, _ in chunks]
        ).dictionary_encode()
        tokens = self._encode_pieces(pretokens.dictionary).take(pretokens.indices)
        doc_offsets = lengths_to_offsets(
            np.concatenate([counts for _, counts in chunks])
        )
        return to_list_array(tokens.offsets.to_numpy()[doc_offsets], tokens.values)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        # Clamp unknown ids to the last entry, which is empty. The unsigned view puts negative ids out of range too.
        clamped_ids = np.minimum(
            token_ids.flatten().fill_null(_NONE).to_numpy().view(np.uint32),
            len(self._spellings) - 1,
        )
        token_bytes = to_list_array(
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy()),
            self._spellings.take(clamped_ids),
        )
        return pa.array(
            [
                text.as_py().decode(errors="replace")
                for text in pc.binary_join(token_bytes, b"")
            ],
            pa.string(),
        )

    def _encode_pieces(self, pretokens: pa.BinaryArray) -> pa.ListArray:
        offsets = lengths_to_offsets(pc.binary_length(pretokens).to_numpy())
        symbols = self._byte_ids[
            np.frombuffer(pretokens.buffers()[2] or b"", np.uint8, offsets[-1])
        ]
        for index, token_id in zip(
            pc.index_in(pa.array(self._added, pa.binary()), pretokens),
            self._added.values(),
        ):
            if index.is_valid:
                start, end = offsets[index.as_py() :][:2]
                symbols[start], symbols[start + 1 : end] = token_id, _NONE
        merged = PairIndex(self._rules, symbols, offsets).merge_all()
        return to_list_array(
            lengths_to_offsets(merged != _NONE)[offsets], merged[merged != _NONE]
        )


class MergeRules:
    """BPE merge rules as (left, right, merged) token id triples, ordered by rank."""

    def __init__(self, triples: np.ndarray) -> None:
        self.triples = triples
        ranks = np.arange(len(triples))
        creation_ranks = np.full(triples.max(initial=0) + 1, _NONE)
        np.maximum.at(creation_ranks, triples[:, 2], ranks)
        if (creation_ranks[triples[:, :2]] >= ranks[:, None]).any():
            raise ValueError(
                "every merge rule must come after the rules that make its parts"
            )
        pairs = triples[:, 0] << 32 | triples[:, 1]
        self._ranks = np.append(np.argsort(pairs), _NONE)
        self._pairs = np.append(np.sort(pairs), np.iinfo(np.int64).max)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NONE)


class PairIndex:
    """Doubly linked list of pre-token symbols, with the positions of mergeable pairs indexed by rank.

    Uses lazy deletion: a position invalidated by an adjacent merge stays indexed until its rank is processed.
    """

    def __init__(
        self, rules: MergeRules, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._rules = rules
        # Both ends of every pre-token link to a shared sentinel node that never merges.
        sentinel = len(symbols)
        self._symbols = np.append(symbols, np.int32(_NONE))
        self._next = np.arange(1, sentinel + 2)
        self._previous = np.arange(-1, sentinel)
        self._next[offsets - 1] = self._previous[offsets] = sentinel
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._add(concat_ranges(offsets[:-1], np.diff(offsets) - 1))

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the symbol at each position, or -1 if merged into its left neighbour."""
        while self._active:
            rank = heapq.heappop(self._active)
            left, right, merged_id = self._rules.triples[rank].tolist()
            positions = np.concatenate(self._positions.pop(rank))
            positions = positions[
                (self._symbols[positions] == left)
                & (self._symbols[self._next[positions]] == right)
            ]
            if len(positions):
                self._merge(
                    self._without_overlaps(positions) if left == right else positions,
                    merged_id,
                )
        return self._symbols[:-1]

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs by keeping every other pair in a run of identical symbols, from the left."""
        positions = np.unique(positions)
        run_ids = np.cumsum(
            np.append(True, self._next[positions[:-1]] != positions[1:])
        )
        return positions[concat_ranges(0, np.diff(run_offsets(run_ids))) % 2 == 0]

    def _merge(self, positions: np.ndarray, merged_id: int) -> None:
        right_positions = self._next[positions]
        next_positions = self._next[right_positions]
        self._symbols[positions], self._symbols[right_positions] = merged_id, _NONE
        self._next[positions], self._previous[next_positions] = (
            next_positions,
            positions,
        )
        previous_positions = self._previous[positions]
        self._add(np.concatenate([previous_positions, positions]))

    def _add(self, positions: np.ndarray) -> None:
        ranks = self._rules.ranks_of(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        entries = np.sort((ranks << 32 | positions)[ranks != _NONE])
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        offsets = run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:end])


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    unused_code_points = count(0x100)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE without normaliser, dropout or affixes"
        )
