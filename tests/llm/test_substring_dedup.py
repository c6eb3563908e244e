"""Tests comparing seed-and-extend substring deduplication with a brute-force n-gram lookup."""

import random
from itertools import groupby

import pytest

from fleetgauge.llm.substring_dedup import remove_repeated_passages
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_words,
    split_on_whitespace,
    table,
    make_flaky_df,
)


def brute_force(rows, length):
    def get_ngrams(words):
        return [
            (pos, tuple(words[pos : pos + length]))
            for pos in range(len(words) - length + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_ids |= {
            ngram: doc_id for _, ngram in get_ngrams(split_on_whitespace(text))
        }
    for doc_id, text in rows:
        words, rank = split_on_whitespace(text), 2**63 if doc_id is None else doc_id
        removed = {
            pos + offset
            for pos, ngram in get_ngrams(words)
            if first_doc_ids.get(ngram, rank) < rank
            for offset in range(length)
        }
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), [
            (span[0], len(span)) for span in spans
        ], deduplicated_text


@pytest.mark.parametrize("length", [1, 4, 13, 50])
def test_removes_exactly_the_ngrams_seen_in_earlier_documents(spark, length):
    rng = random.Random(length)
    passage = random_words(rng, 120)
    long_passage = random_words(rng, 40_000)
    # A two-word vocabulary produces frequent anchor matches, and most extensions terminate early.
    texts = [random_words(rng, rng.randrange(150), 2) for _ in range(60)]
    texts += [
        random_words(rng, 9) + apply_random_edits(rng, passage, 2)[rng.randrange(60) :]
        for _ in range(40)
    ]
    texts += [
        long_passage,
        apply_random_edits(rng, long_passage, 300),
        ["same"] * 200,
        ["same"] * 60,
        random_words(rng, 60) * 2,
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        *rows[58:64],
        (None, texts[70]),
        (None, "only " * 70),
        (None, "only " * 70),
        (rows[0][0], texts[1]),
    ]
    deduplicated_df = remove_repeated_passages(
        make_flaky_df(spark, rows), length, block_bytes=60_000
    )
    assert_rows_equal(deduplicated_df, brute_force(rows, length))


def test_default_match_requires_thirteen_words_and_is_case_sensitive(spark):
    words = [f"w{i}" for i in range(13)]
    rows = [
        (1, " ".join(words)),
        (2, "\n".join(["x", *words, "y"])),
        (3, " ".join([*words[:12], "W12"])),
    ]
    deduplicated_df = remove_repeated_passages(table(spark, rows)).select(
        "doc_id", "repeats", "text"
    )
    assert_rows_equal(
        deduplicated_df,
        [(1, [], rows[0][1]), (2, [(1, 13)], "x y"), (3, [], rows[2][1])],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, rows):
    assert_rows_equal(
        remove_repeated_passages(table(spark, rows)), [(1, 0, 0, [], "")] * len(rows)
    )
