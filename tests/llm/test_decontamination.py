"""Test benchmark contamination detection against a brute-force n-gram search."""

import random
import re
from collections import defaultdict

import pytest

from fleetgauge.llm import decontamination
from fleetgauge.llm.decontamination import find_leaks
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    ascii_lower,
    random_words,
    table,
)


def brute_force(rows, benchmark_items, ngram_size):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in benchmark_items
    ):
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[words[start : start + ngram_size]].add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        spans = [
            (start, end)
            for start in range(len(words))
            for end in range(start + 1, min(start + ngram_size, len(words)) + 1)
        ]
        matched_spans = [
            (start, end)
            for start, end in spans
            if words[start:end] in item_ids_by_ngram
        ]
        item_ids = {
            item_id
            for start, end in matched_spans
            for item_id in item_ids_by_ngram[words[start:end]]
        } - {None}
        yield doc_id, len(words), sorted(
            {pos for span in matched_spans for pos in range(*span)}
        ), sorted(item_ids)


@pytest.mark.parametrize(("shingle_words", "cell_bits"), [(4, 20), (1, 1)])
def test_leaks_match_brute_force_even_with_saturated_filter(
    spark, monkeypatch, shingle_words, cell_bits
):
    monkeypatch.setattr(decontamination, "_CELL_BITS", cell_bits)
    rng = random.Random(shingle_words)
    passages = [random_words(rng, length) for length in (2, 3, 4, 5, 9, 10, 11, 40)] + [
        random_words(rng, 20, 2)
    ]
    benchmark_items = list(
        enumerate([*map(" ".join, passages), None, "", "?!", "one", "TWO, words"])
    )
    benchmark_items += [
        benchmark_items[7],
        (99, benchmark_items[7][1]),
        (None, "an item without an id"),
    ]
    texts = [random_words(rng, 60, 2) for _ in range(20)] + [
        random_words(rng, 20_000) + passages[5],
        *passages,
    ]
    texts += [
        random_words(rng, 2) + apply_random_edits(rng, words, 1) + words[:9]
        for words in passages
        for _ in range(5)
    ]
    texts = [rng.choice([" ", ", ", "\n-"]).join(words).upper() for words in texts]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "An item without an id."]),
        (None, texts[25]),
        (26, texts[26]),
        (26, "one"),
    ]
    leaks_df = find_leaks(
        table(spark, rows),
        table(spark, benchmark_items, "item_id"),
        shingle_words=shingle_words,
    )
    assert_rows_equal(leaks_df, brute_force(rows, benchmark_items, 10))


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, "a few words")]
    assert_rows_equal(
        find_leaks(table(spark, rows), table(spark, [], "item_id")), [(1, 3, [], [])]
    )
    assert_rows_equal(find_leaks(table(spark, []), table(spark, rows, "item_id")), [])
