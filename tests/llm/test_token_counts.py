"""Tests comparing chunked token counts with counts from encoding the full text."""

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fleetgauge.llm.queries import BYTE_BPE, PIECE_BPE, tokenizer_path
from fleetgauge.llm.token_counts import (
    JsonEncoder,
    PieceEncoder,
    count_tokens,
    count_tokens_chunked,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, table

TEXT_FRAGMENTS = [
    " ",
    " " * 20,
    "\n",
    "\r",
    "the",
    " inter",
    "national",
    "a" * 9,
    "=" * 7,
    "12",
    "é",
    "𠀀",
    "▁",
    "</s>",
    "'s",
]


@pytest.fixture(scope="module", params=[PIECE_BPE, BYTE_BPE, "word_bpe_49k.json"])
def encoder(request):
    encoder_cls = PieceEncoder if request.param == PIECE_BPE else JsonEncoder
    return encoder_cls(Path(tokenizer_path(request.param)).read_bytes())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3),
        max_size=60,
    ),
    st.data(),
)
def test_token_count_is_independent_of_chunk_size_and_overlap(encoder, fragments, data):
    text = "".join(fragments)
    chunk_size = data.draw(st.integers(1, 30))
    overlap = data.draw(st.integers(1, 8))
    assert count_tokens_chunked(encoder, text, chunk_size, overlap) == encoder.count(
        text
    )


def test_chunks_grow_only_when_no_token_boundary_is_stable():
    encoder = PieceEncoder(Path(tokenizer_path(PIECE_BPE)).read_bytes())
    chunk_sizes = []
    original_token_ends = encoder.token_ends
    encoder.token_ends = lambda chunk: chunk_sizes.append(
        len(chunk)
    ) or original_token_ends(chunk)
    text = "some plain words " * 500 + "a" * 1_000 + " and more of them" * 500
    assert count_tokens_chunked(encoder, text, 200, 16) == encoder.count(text)
    assert (
        max(chunk_sizes[:30] + chunk_sizes[-30:]) <= 232
        and 800 < max(chunk_sizes) < 2_500
    )


def test_counts_bytes_and_tokens_in_full_text_of_every_row(spark):
    path = tokenizer_path(PIECE_BPE)
    reference_tokenizer = SentencePieceProcessor(model_file=path)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "".join(TEXT_FRAGMENTS) * 3_000]),
        (None, "no id"),
        (3, "one"),
    ]
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_tokenizer.encode(text or "")),
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(count_tokens(table(spark, rows), path), expected)
    assert_rows_equal(count_tokens(table(spark, []), path), [])
