"""Tests for splitting and hashing words in Arrow buffers and aggregating word statistics across blocks."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm.blocks import (
    KEY_VALUE_DTYPE,
    Blocks,
    add_values,
    least_value,
    build_records,
)
from fleetgauge.llm.frames import split_batches, select_texts
from fleetgauge.llm.words import Words
from tests.comparing import assert_rows_equal
from tests.llm.corpora import ascii_lower, split_on_whitespace, table

TEXT_FRAGMENTS = ["a", "A", "é", "\x00", "abcdefg", " ", " ", "\n"]
TEXTS = st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_match_if_and_only_if_words_match(texts, width):
    words = Words(pa.array(["cut off", *texts])[1:], lower=True)
    word_lists = [split_on_whitespace(ascii_lower(text)) for text in texts]
    assert words.joined(np.arange(len(words)), words.offsets).to_pylist() == [
        " ".join(doc_words) for doc_words in word_lists
    ]
    shingles = [
        tuple(doc_words[pos : pos + width])
        for doc_words in word_lists
        for pos in range(len(doc_words))
    ]
    hashes = words.shingles(width)
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )
    assert (words.shingles(width + 1) == hashes)[words.room <= width].all()
    full_shingle_starts = np.flatnonzero(words.room >= width)
    assert (
        words.shingles_at(full_shingle_starts, width) == hashes[full_shingle_starts]
    ).all()


def test_split_batches_keeps_rows_intact_and_in_order():
    texts = ["", "abc", "x" * 50, "", "de", "f"]
    batches = [
        batch["text"].to_pylist()
        for batch in split_batches([pa.record_batch({"text": texts})], 10)
    ]
    assert batches == [texts[:3], texts[3:]]


def test_least_value_keeps_first_record_on_ties():
    tagged_dtype = np.dtype([*KEY_VALUE_DTYPE.descr, ("tag", np.int8)])
    merged, group_indices = least_value(
        build_records(
            tagged_dtype, key=[9, 4, 9, 9], value=[2, 7, -1, -1], tag=[0, 1, 2, 3]
        )
    )
    assert (merged.tolist(), group_indices.tolist()) == (
        [(4, 7, 1), (9, -1, 2)],
        [1, 0, 1, 1],
    )


def test_blocks_receive_global_word_counts_with_single_text_shuffle(spark, capsys):
    rows = [
        (doc_id, f"everywhere own{doc_id} pair{doc_id // 2} everywhere")
        for doc_id in range(40)
    ]
    blocks = Blocks(select_texts(table(spark, rows)), 7)

    def build_word_records(block):
        return build_records(KEY_VALUE_DTYPE, key=Words(block["text"]).hashes, value=1)

    def get_word_counts(block, lookup):
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "counts": lookup(build_word_records(block))["value"]
                .reshape(-1, 4)
                .tolist(),
            }
        )

    result_df = blocks.map(
        get_word_counts,
        "doc_id long, counts array<long>",
        blocks.pool(build_word_records, add_values),
    )
    counts = Counter(word for _, text in rows for word in text.split())
    assert_rows_equal(
        result_df.collect(),
        [(doc_id, [counts[word] for word in text.split()]) for doc_id, text in rows],
    )
    result_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out
