"""Exact token counts, with very long texts encoded in overlapping chunks.

A tokenizer's working memory is many times the size of its input, so long texts are encoded one chunk
at a time. Tokens near a chunk boundary may be wrong. Adjacent chunks are therefore spliced inside
their overlap, at an offset where both have a token boundary and which the vocabulary guarantees
no token can span. If there is no such offset, the overlap is doubled.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetgauge.llm.frames import split_batches, select_texts

# The symbol SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 64,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, excluding BOS, EOS and padding tokens.

    ``tokenizer_path`` is a SentencePiece ``.model`` or a tokenizers ``.json`` file, needed only on the
    driver. The count matches encoding the whole text at once, regardless of chunk and overlap size.
    A null or empty text has no tokens. Rows are counted independently, so null and duplicate ids pass through.
    """
    if chunk_chars < 1 or overlap_chars < 1:
        raise ValueError("chunk_chars and overlap_chars must be positive")
    path = Path(tokenizer_path)
    encoder_cls = {".model": PieceEncoder, ".json": JsonEncoder}.get(path.suffix)
    if encoder_cls is None:
        raise ValueError(f"a tokenizer is a .model or a .json file: {path}")
    tokenizer_bytes = path.read_bytes()

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = encoder_cls(tokenizer_bytes)
        for batch in split_batches(batches):
            token_counts = [
                count_tokens_chunked(encoder, text, chunk_chars, overlap_chars)
                for text in batch["text"].to_pylist()
            ]
            byte_counts = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": byte_counts,
                    "n_tokens": token_counts,
                }
            )

    return select_texts(documents).mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def count_tokens_chunked(
    encoder: "PieceEncoder | JsonEncoder",
    text: str,
    chunk_chars: int,
    overlap_chars: int,
) -> int:
    """Count the tokens in ``text`` by encoding it in overlapping chunks."""
    if len(text) <= chunk_chars:
        return encoder.count(text)

    def get_token_ends(start: int, end: int) -> list[int]:
        return [start + offset for offset in encoder.token_ends(text[start:end])]

    # The left chunk runs from ``left_start`` past ``right_start``. Tokens up to ``last_splice`` are already counted.
    total = 0
    left_start = 0
    last_splice = -1
    right_start = chunk_chars
    overlap = overlap_chars
    left_ends = get_token_ends(left_start, right_start + overlap)
    while right_start + overlap < len(text):
        next_start = right_start + overlap + chunk_chars
        right_ends = get_token_ends(right_start, next_start + overlap_chars)
        common_ends = set(
            left_ends[bisect_right(left_ends, right_start) :]
        ).intersection(right_ends[: bisect_left(right_ends, right_start + overlap)])
        stable_offset = next(
            (
                offset
                for offset in sorted(common_ends)
                if encoder.is_stable(text, offset)
            ),
            None,
        )
        if stable_offset is None:
            overlap *= 2
            left_ends = get_token_ends(left_start, right_start + overlap)
        else:
            total += bisect_right(left_ends, stable_offset) - bisect_right(
                left_ends, last_splice
            )
            left_ends = right_ends
            left_start = right_start
            last_splice = stable_offset
            right_start = next_start
            overlap = overlap_chars
    return total + len(left_ends) - bisect_right(left_ends, last_splice)


class PieceEncoder:
    """An encoder backed by a SentencePiece model."""

    def __init__(self, tokenizer_bytes: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=tokenizer_bytes)

    def count(self, text: str) -> int:
        return len(self._model.encode(text))

    def token_ends(self, text: str) -> list[int]:
        return [end for _, end in self._model.encode_as_offset_mapping(text)["offsets"]]

    def is_stable(self, text: str, offset: int) -> bool:
        """Check that no vocabulary piece contains the bigram spanning ``offset``, so both sides encode independently."""
        return (
            self._keeps_text
            and text[offset - 1 : offset + 1].replace(" ", _SPACE_MARKER)
            not in self._joined_pairs
        )

    @cached_property
    def _joined_pairs(self) -> set[str]:
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        return {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}

    @cached_property
    def _keeps_text(self) -> bool:
        """Whether normalisation leaves text unchanged. If not, no split is known to be safe and texts are encoded whole."""
        probe = "A  \tﬁe\u0301 "
        return self._model.normalize(probe).endswith(probe.replace(" ", _SPACE_MARKER))


class JsonEncoder:
    """An encoder backed by a Hugging Face tokenizers JSON definition."""

    def __init__(self, tokenizer_bytes: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Without special tokens, the post-processor only trims offsets.
        self._tokenizer.post_processor = None
        config = json.loads(tokenizer_bytes)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._splits_before_spaces = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not any(
                " " in token["content"] or token["rstrip"]
                for token in config["added_tokens"]
            )
        )

    def count(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def token_ends(self, text: str) -> list[int]:
        return [
            end
            for _, end in self._tokenizer.encode(text, add_special_tokens=False).offsets
        ]

    def is_stable(self, text: str, offset: int) -> bool:
        """Check that ``offset`` is a space following a word, where a byte-level tokenizer always splits before merging."""
        return (
            self._splits_before_spaces
            and text[offset] == " "
            and not text[offset - 1].isspace()
        )
