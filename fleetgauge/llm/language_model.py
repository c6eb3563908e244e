"""Document likelihood scoring with a recurrent language model trained on the corpus.

The network predicts the most frequent words, the END token, and a frequency band for all other words.
A word's probability within its band is derived from its exact corpus count, so the model is a proper
distribution over the whole vocabulary, however large. The counts are never collected in one place:
each block of documents receives only the counts of its own words.

Training runs for one epoch, split into a few phases of increasing size. In each phase, every block
trains its own replica of the network with truncated backpropagation, and Spark averages the replicas.
Counting, training and scoring use the same blocks, so counts are sent to each block only once.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import index_in, lengths_to_offsets
from fleetgauge.llm.blocks import (
    BLOCK_BYTES,
    KEY_VALUE_DTYPE,
    ROW_SIZE_SQL,
    Answers,
    Blocks,
    ShardedRecords,
    add_values,
    assign_block,
    build_records,
)
from fleetgauge.llm.frames import release_unused, checkpoint_and_release, select_texts
from fleetgauge.llm.gru import END_TOKEN_ID, Network
from fleetgauge.llm.words import Words
from fleetgauge.operators.rows import with_columns

# Additive smoothing applied to every count, including that of the single unknown word.
SMOOTHING = 0.1
# Minimum count of each frequency band. With four bands per doubling, the number of bands grows with the corpus.
_BAND_STARTS = np.unique(np.ceil(2 ** (np.arange(4 * 63) / 4)).astype(np.int64))
# Number of weight slices, and the fan-in of the tree aggregation that averages the replicas.
_WEIGHT_SLICES, _COPIES_AT_ONCE = 32, 1_024


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters. ``window`` is the truncated backpropagation length."""

    frequent_words: int = 2_048
    hidden: int = 16
    window: int = 16
    rate: float = 0.02
    phases: int = 3
    block_bytes: int = BLOCK_BYTES


def score_documents(
    documents: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on all rows for which ``held_out`` is false, and score every row.

    Texts are split on ASCII whitespace, with A-Z lower-cased and an END token appended. Words are
    identified by 64-bit hashes. The result has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, and two log10 probabilities of the text: ``base_score`` from
    smoothed unigram counts, and ``score`` from the network.

    A null or empty text contains only the END token. Rows for which ``held_out`` is null are held out,
    and duplicate rows count once per occurrence. If there is no training data, ``base_score`` is 0.
    """
    texts_df = select_texts(documents, held_out=F.coalesce(held_out, F.lit(True)))
    size_exprs = (
        f"coalesce(sum({ROW_SIZE_SQL}) FILTER (WHERE {predicate}), 0)"
        for predicate in ("true", "held_out")
    )
    total_bytes, held_out_bytes, num_train_docs = texts_df.selectExpr(
        *size_exprs, "count_if(NOT held_out)"
    ).first()
    blocks, phases = _split_into_phases(texts_df, total_bytes, held_out_bytes, config)
    vocabulary, counts = _count_words(blocks, num_train_docs, config.frequent_words)
    release_unused(documents.sparkSession)
    network = Network.untrained(
        vocabulary.masses, vocabulary.class_bounds(), config.hidden
    )
    for phase in phases:
        network = _train_and_average(
            blocks.only(phase), counts.only(phase), network, vocabulary, config
        )

    def score_block(
        block: pa.Table, lookup_counts: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        tokens = _TokenizedBlock(block)
        count_records = lookup_counts(tokens.counts)
        train_counts = count_records["value"]
        ids = vocabulary.ids_of(count_records)
        in_band_log_probs = np.where(
            ids >= vocabulary.rare,
            np.log10((train_counts + SMOOTHING) / vocabulary.masses[ids]),
            0,
        )
        network_scores = network.log_likelihoods(
            tokens.stream(ids), tokens.lengths
        ) / math.log(10)
        unigram_scores = tokens.sum_of(
            np.log10((train_counts + SMOOTHING) / vocabulary.smoothed_total)
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "held_out": block["held_out"],
                "n_tokens": tokens.lengths,
                "n_known": tokens.sum_of(train_counts > 0).astype(np.int64)
                + (vocabulary.total > 0),
                "train_tokens": np.full(len(block), vocabulary.total),
                "base_score": unigram_scores
                + math.log10(
                    vocabulary.masses[END_TOKEN_ID] / vocabulary.smoothed_total
                ),
                "score": network_scores + tokens.sum_of(in_band_log_probs),
            }
        )

    schema = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
        base_score double, score double"""
    return blocks.map(score_block, schema, counts)


class _TokenizedBlock:
    """A block's dictionary-encoded texts, with the ``counts`` of its distinct words in its training rows."""

    def __init__(self, block: pa.Table) -> None:
        words = Words(block["text"], lower=True)
        encoded = pa.array(words.hashes).dictionary_encode()
        self._owners = words.owners
        self._numbers = encoded.indices.to_numpy()
        train_mask = np.repeat(~block["held_out"].to_numpy(), words.counts)
        counts = np.bincount(
            self._numbers[train_mask], minlength=len(encoded.dictionary)
        )
        self.counts = build_records(
            KEY_VALUE_DTYPE, key=encoded.dictionary.to_numpy(), value=counts
        )
        self.lengths = words.counts + 1

    def stream(self, ids: np.ndarray) -> np.ndarray:
        """Concatenate all texts as END-terminated token sequences, given an id for each distinct word."""
        stream = np.full(self.lengths.sum(), END_TOKEN_ID)
        stream[np.arange(len(self._owners)) + self._owners] = ids.take(self._numbers)
        return stream

    def sum_of(self, values: np.ndarray) -> np.ndarray:
        """Sum over the words of each text, given a value for each distinct word."""
        return np.bincount(self._owners, values.take(self._numbers), len(self.lengths))


@dataclass(frozen=True)
class _Vocabulary:
    """The network's token ids: END, frequent ``words``, then rare-word ``bands``. ``masses`` are smoothed counts."""

    words: np.ndarray
    bands: np.ndarray
    masses: np.ndarray
    total: int
    smoothed_total: float

    @property
    def rare(self) -> int:
        return len(self.words) + 1

    def ids_of(self, count_records: np.ndarray) -> np.ndarray:
        """Map (word hash, corpus count) records to token ids."""
        indices = index_in(count_records["key"], self.words)
        return np.where(
            indices >= 0,
            indices + 1,
            self.rare
            + np.searchsorted(self.bands, _frequency_band(count_records["value"])),
        )

    def class_bounds(self) -> np.ndarray:
        """Return softmax class boundaries balanced by square-root frequency, so frequent words get small classes."""
        cumulative_weights = lengths_to_offsets(
            np.ceil(np.sqrt(self.masses[:-1])).astype(np.int64)
        )
        split_points = np.searchsorted(
            cumulative_weights,
            np.linspace(0, cumulative_weights[-1], math.isqrt(self.rare // 2) + 1),
        )
        return np.unique([*split_points, self.rare, len(self.masses)])


def _frequency_band(counts: np.ndarray) -> np.ndarray:
    """Return the frequency band of each count. Unknown words share the first band with words seen once."""
    return np.searchsorted(_BAND_STARTS[1:], counts, side="right")


def _build_vocabulary(
    counts: ShardedRecords, num_train_docs: int, max_words: int
) -> _Vocabulary:
    word_counts_df = checkpoint_and_release(counts.totals().filter("value > 0"))
    # Small enough to collect: n tokens produce fewer than sqrt(2n) distinct counts.
    frequencies, words_per_frequency = (
        column.to_numpy()
        for column in word_counts_df.groupBy("value").count().toArrow().columns
    )
    total_words = int(frequencies @ words_per_frequency)
    num_distinct = int(words_per_frequency.sum())
    top_words = (
        word_counts_df.orderBy(F.desc("value"), "key").limit(max_words).toArrow()
    )
    top_hashes = top_words["key"].to_numpy().view(np.uint64)
    top_counts = top_words["value"].to_numpy()
    rare_per_frequency = words_per_frequency - np.bincount(
        index_in(top_counts, frequencies), minlength=len(frequencies)
    )
    # The first band also includes the single unknown word.
    band_masses = np.bincount(
        np.append(_frequency_band(frequencies), 0),
        np.append(rare_per_frequency * (frequencies + SMOOTHING), SMOOTHING),
    )
    bands = np.flatnonzero(band_masses)
    masses = np.concatenate(
        [[num_train_docs + SMOOTHING], top_counts + SMOOTHING, band_masses[bands]]
    )
    return _Vocabulary(
        top_hashes,
        bands,
        masses,
        total_words + num_train_docs,
        total_words
        + num_train_docs
        + SMOOTHING * (num_distinct + (num_train_docs > 0) + 1),
    )


def _split_into_phases(
    texts_df: DataFrame, total_bytes: int, held_out_bytes: int, config: TrainingConfig
) -> tuple[Blocks, list[range]]:
    """Partition texts into blocks and return them with each phase's block range. Held-out blocks come last."""
    # Each phase takes three times as many documents as all earlier phases combined.
    bounds = [0, *(4**phase_index for phase_index in range(config.phases))]
    hash_bucket = F.pmod(F.hash("doc_id", "text"), F.lit(bounds[-1]))
    byte_sizes = [
        *(total_bytes * (end - start) / bounds[-1] for start, end in pairwise(bounds)),
        held_out_bytes,
    ]
    block_offsets = accumulate(
        (max(math.ceil(size / config.block_bytes), 1) for size in byte_sizes), initial=0
    )
    *phases, held_out_blocks = (
        range(start, end) for start, end in pairwise(block_offsets)
    )
    block = F.when(
        F.col("held_out"), held_out_blocks.start + assign_block(len(held_out_blocks))
    )
    for start, phase in reversed(list(zip(bounds, phases))):
        block = block.when(hash_bucket >= start, phase.start + assign_block(len(phase)))
    return Blocks(texts_df, held_out_blocks.stop, block), phases


def _count_words(
    blocks: Blocks, num_train_docs: int, max_words: int
) -> tuple[_Vocabulary, Answers]:
    """Return the vocabulary and the corpus counts of each block's words."""
    counts = blocks.pool(lambda block: _TokenizedBlock(block).counts, add_values)
    counts = replace(counts, offers=checkpoint_and_release(counts.offers))
    return _build_vocabulary(counts, num_train_docs, max_words), Answers.of(counts)


def _train_and_average(
    blocks: Blocks,
    counts: Answers,
    network: Network,
    vocabulary: _Vocabulary,
    config: TrainingConfig,
) -> Network:
    """Train a replica of ``network`` on each block and return their average, weighted by token count."""

    def train_block(
        block: pa.Table, lookup_counts: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        tokens = _TokenizedBlock(block)
        stream = tokens.stream(vocabulary.ids_of(lookup_counts(tokens.counts)))
        slices = np.array_split(
            network.trained(stream, config.window, config.rate).weights, _WEIGHT_SLICES
        )
        metadata = {"copy": block["block"][0], "tokens": len(stream)}
        metadata_columns = {
            name: pa.repeat(value, len(slices)) for name, value in metadata.items()
        }
        return pa.table(
            {"slice": range(len(slices)), **metadata_columns, "weights": slices}
        )

    def average_weights(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        weighted_sum, total_tokens = 0.0, 0
        for batch in batches:
            token_counts = batch["tokens"].to_numpy()
            weighted_sum = weighted_sum + token_counts @ batch[
                "weights"
            ].flatten().to_numpy().reshape(len(batch), -1)
            total_tokens += token_counts.sum()
        key_columns = {"slice": [key[0].as_py()], "copy": [key[1].as_py()]}
        yield pa.record_batch(
            {
                **key_columns,
                "tokens": [total_tokens],
                "weights": [(weighted_sum / total_tokens).astype(np.float32)],
            }
        )

    schema = "slice long, copy long, tokens long, weights array<float>"
    replicas_df = with_columns(
        blocks.map(train_block, schema, counts), copy=f"copy % {blocks.count}"
    )
    num_merged = 1
    while num_merged < blocks.count:
        replicas_df = (
            with_columns(replicas_df, copy=f"copy DIV {_COPIES_AT_ONCE}")
            .groupBy("slice", "copy")
            .applyInArrow(average_weights, schema)
        )
        num_merged *= _COPIES_AT_ONCE
    slices = checkpoint_and_release(replicas_df).toArrow()
    if not len(slices):
        return network
    return replace(
        network,
        weights=slices.sort_by("slice")["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy(),
    )
