"""Tests for the k-nearest-neighbour quality classifier, using synthetic text and held-out labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fleetgauge.llm import quality, queries
from fleetgauge.operators.rows import summarize
from tests.comparing import assert_rows_equal
from tests.llm.corpora import CLASHING_NAMES, EDGE_CASE_TEXTS, random_words, table


def good(chance, length=80):
    return " ".join(random_words(chance, length))


def junk(chance, length=80):
    return " ".join(f"{word.upper()}!!" for word in random_words(chance, length))


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    rows = [(doc_id, (junk, good)[doc_id % 2](rng)) for doc_id in range(60)]
    labels = [(doc_id, doc_id % 2) for doc_id in range(60)] + [
        (1, 1),
        (None, 0),
        (2, None),
        (70, 1),
        (999, 0),
    ]
    return quality.fit(
        table(spark, [*rows, rows[3], (70, None), (None, "x")]),
        make_labels_df(spark, labels),
        50,
    )


def test_fit_respects_training_example_limit(model):
    assert 49 <= len(model.examples) <= 50


def test_scores_match_weighted_vote_of_nearest_neighbours(model):
    rng = random.Random(8)
    counts = quality.term_counts(
        pa.array(
            [
                f"{good(rng, num_good)} {junk(rng, 80 - num_good)}"
                for num_good in range(80)
            ]
        )
    )
    for row, score in zip(
        counts, quality.predict_knn(model, counts, neighbours=30), strict=True
    ):
        vector = np.sqrt(row.astype(float)) @ model.projection
        nearest = sorted(
            zip(model.examples @ vector / np.linalg.norm(vector), model.labels)
        )[-30:]
        weights, labels = np.array(nearest).T
        assert score == pytest.approx(
            np.average(labels, weights=weights.clip(0) ** quality.SHARPNESS), abs=1e-3
        )


def test_scores_full_text_of_every_row_and_preserves_columns(spark, model):
    rng = random.Random(9)
    good_text = good(rng)
    mostly_junk_text = f"{good(rng, 2_000)} {junk(rng, 200_000)}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, good_text),
        (50, good_text),
        (50, good_text),
        (51, mostly_junk_text),
    ]
    scored_rows = quality.score(
        table(spark, rows).withColumnRenamed("row", "score"), model
    ).collect()
    assert len(scored_rows) == len(rows) and len(scored_rows[0]) == 2 + len(
        CLASHING_NAMES
    )
    scores = {row.text: row.score for row in scored_rows}
    assert all(0 <= score <= 1 for score in scores.values())
    assert [scores[text] for text in (None, "", good_text, mostly_junk_text)] == [
        0,
        0,
        1,
        0,
    ]


def test_handles_empty_labels_or_documents(spark):
    documents_df = table(spark, [(1, "some words"), (2, None)])
    empty_model = quality.fit(documents_df, make_labels_df(spark, []))
    assert_rows_equal(
        quality.score(documents_df, empty_model).select("doc_id", "score"),
        [(1, 0.5), (2, 0.0)],
    )
    assert_rows_equal(quality.score(table(spark, []), empty_model), [])


def test_predicts_held_out_labels_with_high_recall(spark, data_root):
    folder = str(data_root / "sf0.01")
    predictions_df = queries.quality_scores(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    recall_df = summarize(
        predictions_df.filter("held_out"),
        ["quality"],
        recall="avg(int(predicted = quality))",
    )
    assert [recall > 0.9 for _, recall in recall_df.collect()] == [True, True]
