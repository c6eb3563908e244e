"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from fleetgauge.llm.jaccard_join import find_near_duplicates, find_similar_pairs
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    brute_force_components,
    ascii_lower,
    random_words,
    split_on_whitespace,
    table,
    make_flaky_df,
)


def make_shingles(text, width):
    words = split_on_whitespace(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force(rows, width, threshold):
    shingle_sets = {
        (doc_id, row_index): make_shingles(text, width)
        for row_index, (doc_id, text) in enumerate(rows)
    }

    def is_similar(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap and Fraction(
            overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ) >= Fraction(str(threshold))

    component_ids = brute_force_components(
        [key for key in shingle_sets if key[0] is not None], is_similar
    )
    return [
        (key[0], len(shingles), component_ids.get(key, [None])[0])
        for key, shingles in shingle_sets.items()
    ]


def make_corpus(rng):
    footer = random_words(rng, 40)
    long_doc = random_words(rng, 30_000)
    texts = [long_doc, apply_random_edits(rng, long_doc, 50)]
    for _ in range(25):
        words = random_words(
            rng, rng.choice([8, 30, 100]), rng.choice([4, 5_000])
        ) + rng.choice([[], footer])
        for _ in range(rng.randrange(1, 12)):
            texts.append(
                apply_random_edits(
                    rng, rng.choice([words, texts[-1][:150]]), rng.randrange(3)
                )
            )
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [
        *rows,
        *rows[5:9],
        (None, texts[10]),
        (None, None),
        (rows[20][0], texts[60]),
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "orders"), [(3, 0.9, 3), (5, 0.8, 1), (2, 0.5, 4)]
)
def test_near_duplicate_groups_match_brute_force(spark, width, threshold, orders):
    rows = make_corpus(random.Random(width))
    groups_df = find_near_duplicates(
        make_flaky_df(spark, rows), width, threshold, orders, block_bytes=50_000
    )
    assert_rows_equal(groups_df, brute_force(rows, width, threshold))


def test_returns_each_similar_pair_of_distinct_sets_once(spark, monkeypatch):
    monkeypatch.setattr("fleetgauge.llm.linking._TILE_MEMBERS", 4)
    rows = list(enumerate(text for _, text in make_corpus(random.Random(1))))
    shingle_sets = [make_shingles(text, 5) for _, text in rows]
    set_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    pairs = combinations(
        sorted({set_id for set_id in set_ids if shingle_sets[set_id]}), 2
    )
    scored_pairs = [
        (a, b, overlap / len(shingle_sets[a] | shingle_sets[b]))
        for a, b in pairs
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
    ]
    pairs_df, members_df = find_similar_pairs(table(spark, rows))
    assert_rows_equal(pairs_df, [pair for pair in scored_pairs if pair[2] >= 0.8])
    assert_rows_equal(
        members_df,
        [
            (doc_id, len(shingle_sets[doc_id]), set_id)
            for doc_id, set_id in enumerate(set_ids)
        ],
    )


def test_matches_pairs_at_threshold_but_not_below(spark):
    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    rows = [
        (1, make_text("a", 12)),
        (2, make_text("A", 11)),
        (3, make_text("b", 11)),
        (4, make_text("b", 10)),
    ]
    assert_rows_equal(
        find_near_duplicates(table(spark, rows), 3, 0.9),
        [(1, 10, 1), (2, 9, 1), (3, 9, 3), (4, 8, 4)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_near_duplicates(table(spark, [])), [])
