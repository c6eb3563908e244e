"""Test exact deduplication with the extendible hash index against brute-force grouping by text."""

import hashlib
import random

import numpy as np
import pytest

from fleetgauge.llm.exact_dedup import Directory, find_exact_duplicates
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, ascii_lower, table, make_flaky_df


def brute_force(rows):
    normalized_rows = [(doc_id, ascii_lower(text)) for doc_id, text in rows]
    for doc_id, text in normalized_rows:
        matching_ids = [
            other_id for other_id, other_text in normalized_rows if other_text == text
        ]
        keep_id = max(set(matching_ids) - {None}, default=None)
        yield doc_id, keep_id, len(matching_ids), doc_id == keep_id, hashlib.sha256(
            text.encode()
        ).hexdigest()


@pytest.mark.parametrize("hash_bits", [63, 5])
def test_detects_duplicates_by_content_despite_hash_collisions(
    spark, tmp_path, hash_bits
):
    rng = random.Random(hash_bits)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "É",
        "é",
        "x" * 2_000_000 + "a",
        "X" * 2_000_000 + "A",
        "x" * 2_000_000 + "b",
    ]
    texts += ["Hot"] * 100 + [
        f"{rng.choice('tT')}ext {rng.randrange(60)}" for _ in range(150)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        (900, "twice"),
        (900, "twice"),
        (900, "hot"),
        (None, "hot"),
        (None, "no id"),
    ]
    index_path = str(tmp_path / "index")
    assert_rows_equal(
        find_exact_duplicates(
            make_flaky_df(spark, rows), index_path, 500_000, hash_bits
        ),
        brute_force(rows),
    )
    index_stats_df = spark.read.parquet(index_path).selectExpr(
        "count(*)", "count(DISTINCT bucket) > 2", "max(chain_length) > 1"
    )
    assert_rows_equal(
        index_stats_df,
        [(len({ascii_lower(text) for _, text in rows}), True, hash_bits == 5)],
    )


def test_directory_doubles_and_splits_only_overflowing_buckets():
    directory = Directory.grown(np.array([1, 1, 1, 1, 9, 2, 3, 3]), capacity=6)
    assert (directory.depth, directory.slots.tolist(), directory.buckets) == (
        3,
        [0, 0, 0, 0, 1, 2, 3, 3],
        4,
    )
    assert Directory.grown(np.array([1, 2, 3, 0]), capacity=6).slots.tolist() == [0]


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_exact_duplicates(table(spark, [])), [])
