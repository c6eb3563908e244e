"""Test the pair-index BPE implementation against the tokenizers library."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetgauge.llm import bpe
from fleetgauge.llm.queries import BYTE_BPE, tokenizer_path
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, table

TEXT_FRAGMENTS = [
    "'",
    "'s",
    "'re",
    "'ll",
    "'S",
    "l",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "\x85",
    "a" * 7,
    "." * 9,
    "0" * 5,
]
TEXT_FRAGMENTS += [
    "the",
    "é",
    "½",
    "📶",
    "\u0558",
    "<|endoftext|>",
    "<|endoftext|",
    "!",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(BYTE_BPE))


@pytest.fixture(scope="module")
def codec():
    return bpe.load_codec(tokenizer_path(BYTE_BPE))


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_token_ids_match_reference_and_round_trip(library, codec, texts):
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(token_ids).to_pylist() == texts


def test_encodes_every_row_without_truncation(spark, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "".join(TEXT_FRAGMENTS) * 20_000, "ab" * 50_001]),
        (None, "no id"),
        (3, "one"),
    ]
    expected = [
        (doc_id, library.encode(text or "").ids, text or "", True)
        for doc_id, text in rows
    ]
    assert_rows_equal(
        bpe.encode(table(spark, rows), tokenizer_path(BYTE_BPE), read_back=True),
        expected,
    )
    assert_rows_equal(bpe.encode(table(spark, []), tokenizer_path(BYTE_BPE)), [])


def test_decoding_malformed_token_ids_matches_reference(spark, library):
    # Synthetic input: a truncated emoji, an out-of-vocabulary ID and the special token.
    malformed_ids = [library.encode("📶").ids[0], 64, 999_999, 50_256]
    rows = [(1, malformed_ids), (2, None), (None, [None, -7, 64])]
    token_ids_df = spark.createDataFrame(rows, "doc_id long, token_ids array<long>")
    expected = [
        (1, library.decode(malformed_ids, skip_special_tokens=False)),
        (2, ""),
        (None, "a"),
    ]
    assert_rows_equal(bpe.decode(token_ids_df, tokenizer_path(BYTE_BPE)), expected)


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_codec(tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="must come after"):
        bpe.MergeRules(np.array([[2, 0, 3], [0, 1, 2]]))
