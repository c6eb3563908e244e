"""Test the GRU's forward pass and gradients, and the trained language model's scores."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm.blocks import ShardedRecords
from fleetgauge.llm.gru import END_TOKEN_ID, Network
from fleetgauge.llm.language_model import TrainingConfig, score_documents
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    random_words,
    split_on_whitespace,
    table,
)


@pytest.fixture
def network():
    untrained = Network.untrained(np.ones(7), np.array([0, 2, 6, 7]), hidden=3)
    return replace(
        untrained, weights=np.random.default_rng(1).normal(size=len(untrained.weights))
    )


def score_token_by_token(network, sequence):
    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum()

    params, state, log_likelihood = network.parts(), np.zeros(network.hidden), 0.0
    for prev_token, token in zip([END_TOKEN_ID, *sequence], sequence):
        gate_inputs = [
            params.embedding[prev_token] @ params.input[gate]
            + params.gate_bias[gate, 0]
            for gate in range(3)
        ]
        update, reset = (
            1 / (1 + np.exp(-gate_inputs[gate] - state @ params.recurrent[gate]))
            for gate in range(2)
        )
        state = update * state + (1 - update) * np.tanh(
            gate_inputs[2] + reset * (state @ params.recurrent[2])
        )
        token_logits_by_class = np.split(
            params.to_token @ state + params.token_bias[:, 0],
            network.class_bounds[1:-1],
        )
        class_probs = softmax(params.to_class @ state + params.class_bias[:, 0])
        log_likelihood += np.log(
            np.concatenate(
                [
                    prob * softmax(logits)
                    for prob, logits in zip(class_probs, token_logits_by_class)
                ]
            )[token]
        )
    return log_likelihood


@pytest.mark.parametrize("window", [1, 5, 10_000])
def test_hidden_state_persists_across_windows_and_resets_between_sequences(
    network, window
):
    sequences = [
        [*np.random.default_rng(length).integers(1, 7, length), END_TOKEN_ID]
        for length in (3, 0, 40, 3, 11)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences),
        np.array([len(sequence) for sequence in sequences]),
        window,
    )
    assert actual == pytest.approx(
        [score_token_by_token(network, sequence) for sequence in sequences], rel=1e-5
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    batch = *rng.integers(0, 7, (2, 6, 4)), rng.normal(size=(4, 3))
    loss, gradient, _ = network.gradient(*batch)
    perturbed_networks = [
        replace(network, weights=network.weights + 1e-7 * unit_vector)
        for unit_vector in np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(
        [
            (perturbed.gradient(*batch)[0] - loss) / 1e-7
            for perturbed in perturbed_networks
        ],
        abs=1e-5,
    )


def test_counts_are_exact_and_model_learns_word_order(spark):
    rng = random.Random(3)

    def make_cyclic_sequence(length):
        start = rng.randrange(12)
        return [f"n{(start + step) % 12}" for step in range(length)] + random_words(
            rng, 2
        )

    ordered_words = make_cyclic_sequence(60)
    rows = [(doc_id, " ".join(make_cyclic_sequence(100))) for doc_id in range(100, 400)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        rows[0],
        (None, "no id"),
        (-1, " ".join(ordered_words)),
        (-2, " ".join(ordered_words[::-1])),
    ]
    rows += [(-3, " ".join(make_cyclic_sequence(30_000))), (-4, None)]
    config = TrainingConfig(frequent_words=20, block_bytes=100_000)
    scored_rows = score_documents(
        table(spark, rows), F.col("doc_id") < 0, config
    ).collect()

    tokenized_docs = [
        (
            doc_id,
            doc_id is None or doc_id < 0,
            [*split_on_whitespace(ascii_lower(text)), None],
        )
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for _, held_out, doc_tokens in tokenized_docs
        if not held_out
        for token in doc_tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        )
        + (
            sum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in doc_tokens
            ),
        )
        for doc_id, held_out, doc_tokens in tokenized_docs
    ]
    assert_rows_equal([row[:-1] for row in scored_rows], expected)
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert all(-math.inf < row.score < 0 for row in scored_rows)
    assert (
        rows_by_id[-1].score > rows_by_id[-1].base_score / 2
        and rows_by_id[-2].score < rows_by_id[-2].base_score
    )


def test_order_of_infrequent_words_affects_score(spark):
    rng = random.Random(5)

    def make_phrases(pattern):
        return " ".join(
            pattern.format(rng.randrange(10), rng.randrange(300)) for _ in range(40)
        )

    rows = [(doc_id, make_phrases("a usual{} b scarce{}")) for doc_id in range(200)]
    rows += [(-1, "a usual1 b scarce1 " * 10), (-2, "a scarce1 b usual1 " * 10)]
    scored_df = score_documents(
        table(spark, rows),
        F.col("doc_id") < 0,
        TrainingConfig(frequent_words=2, block_bytes=50_000),
    )
    original, swapped = scored_df.filter("held_out").orderBy(F.desc("doc_id")).collect()
    assert original.base_score == pytest.approx(swapped.base_score)
    assert original.score > original.base_score > swapped.score


def test_tree_aggregation_of_model_replicas_matches_flat_mean(spark, monkeypatch):
    rng = random.Random(4)
    documents_df = table(
        spark,
        [
            (doc_id, " ".join(random_words(rng, rng.randrange(200), 30)))
            for doc_id in range(60)
        ],
    )
    config = TrainingConfig(frequent_words=20, phases=1, block_bytes=4_000)
    flat_rows = (
        score_documents(documents_df, F.lit(False), config).orderBy("doc_id").collect()
    )
    monkeypatch.setattr("fleetgauge.llm.language_model._COPIES_AT_ONCE", 2)
    tree_rows = (
        score_documents(documents_df, F.lit(False), config).orderBy("doc_id").collect()
    )
    assert [row.score for row in tree_rows] == pytest.approx(
        [row.score for row in flat_rows], rel=1e-5
    )


def test_handles_empty_training_set(spark):
    (row,) = score_documents(table(spark, [(1, "two words")]), F.lit(True)).collect()
    assert row[:-1] == (1, True, 3, 0, 0, 0.0) and -2 < row.score < 0
    assert_rows_equal(score_documents(table(spark, []), F.lit(False)), [])


def test_counts_are_merged_once_across_training_phases_and_scoring(spark, monkeypatch):
    original_corrections = ShardedRecords.corrections
    merge_calls = []

    def spy_corrections(records):
        merge_calls.append(records.shards)
        return original_corrections(records)

    monkeypatch.setattr(ShardedRecords, "corrections", spy_corrections)
    rng = random.Random(6)
    documents_df = table(
        spark, [(doc_id, " ".join(random_words(rng, 50, 30))) for doc_id in range(60)]
    )
    scored_df = score_documents(
        documents_df,
        F.col("doc_id") < 10,
        TrainingConfig(frequent_words=20, block_bytes=2_000),
    )
    assert_rows_equal(
        scored_df.groupBy("n_tokens", "n_known", "train_tokens").count(),
        [(51, 51, 50 * 51, 60)],
    )
    assert len(merge_calls) == 1
