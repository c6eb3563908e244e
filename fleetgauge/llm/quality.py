"""Document quality scoring with a k-nearest-neighbours classifier.

Each text is featurised as hashed term counts covering its words, word shapes, repetition and length.
Latent semantic analysis (LSA), fitted on the labelled examples, reduces these to a low-dimensional unit
vector. The example vectors are broadcast, and each task multiplies them by one block of documents at a
time to get exact cosine similarities. The score is a similarity-weighted vote of the nearest examples.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import mix64
from fleetgauge.llm.frames import slice_by_bytes, select_texts
from fleetgauge.llm.words import Words
from fleetgauge.operators.rows import summarize

# Votes are weighted by cosine similarity to this power, so a few close examples of a rare junk type outweigh distant ones.
SHARPNESS = 8

# Number of features for words, word shapes, and the bit length of the word count.
_WORD_TERMS = 256
_SHAPE_TERMS = 736
_LENGTH_TERMS = 32
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _LENGTH_TERMS
# Word shapes use one symbol each for lowercase letters, uppercase letters, digits and non-ASCII bytes.
_SIGNS = np.arange(256, dtype=np.uint64)
for _first, _last in ("az", "AZ", "09", "\x80\xff"):
    _SIGNS[ord(_first) : ord(_last) + 1] = ord(_first)
# Sentinel shape for a word that repeats the previous word.
_REPEATED = 2**24
# Maximum number of documents whose term counts and similarities to all examples are held in memory at once.
_BLOCK_ROWS = 128


@dataclass(frozen=True)
class QualityModel:
    """The projection from term counts to latent vectors, and the labelled examples in that space."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 16_384,
    dimensions: int = 48,
) -> QualityModel:
    """Fit a model on the documents listed in ``labels``, which has ``doc_id`` and ``quality`` (0 or 1).

    At most ``max_examples`` documents are sampled, by id hash. This bounds the data collected (up to
    4 KiB per example) and broadcast (4 bytes per example per dimension). Null ids, null labels and
    texts without words are ignored. Multiple labels for one id are averaged, and multiple texts for
    one id are deduplicated to one.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "double(quality) AS quality"
    ).dropna()
    texts = select_texts(documents)
    matched_labels = summarize(valid_labels, ["doc_id"], label="avg(quality)").join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )

    @F.arrow_udf("binary")
    def encode_term_counts(texts: pa.Array) -> pa.Array:
        rows = (row for block in _iter_blocks(texts) for row in term_counts(block))
        return pa.array(
            [zlib.compress(row, level=1) if row.any() else None for row in rows],
            pa.binary(),
        )

    features = texts.join(F.broadcast(sampled_labels), "doc_id").select(
        "doc_id", "label", encode_term_counts("text").alias("terms")
    )
    sample = sorted(
        summarize(features, ["doc_id", "label"], terms="max(terms)").dropna().collect()
    )
    return _fit_lsa(
        [row.terms for row in sample],
        np.array([row.label for row in sample]),
        dimensions,
    )


def score(
    documents: DataFrame,
    model: QualityModel,
    neighbours: int = 15,
    column: str = "score",
) -> DataFrame:
    """Add a quality score from 0 to 1 to ``documents`` as ``column``, replacing that column if it exists.

    The score depends only on the full text, so ids may be null or duplicated. A text that is null or
    has no words scores 0. All examples tied for the k-th nearest are included in the vote. A text with
    no similar examples gets the mean training label, or 0.5 if the model has no examples.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(**broadcast_model.value)
        return pa.array(
            np.concatenate(
                [
                    predict_knn(local_model, term_counts(block), neighbours)
                    for block in _iter_blocks(texts)
                ]
            )
        )

    # Mark the UDF as nondeterministic so that a filter on the score does not evaluate it a second time.
    return documents.withColumn(
        column,
        predict_quality.asNondeterministic()(F.expr("coalesce(string(text), '')")),
    )


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return one row of hashed term counts per text."""
    words = Words(texts)
    length_bins = np.minimum((words.ends - words.starts) // 3, 4).view(np.uint64)
    shapes = (
        _SIGNS[words.bytes[words.starts]] << 16
        | _SIGNS[words.bytes[words.ends - 1]] << 8
        | length_bins
    )
    shapes[1:][
        (words.hashes[1:] == words.hashes[:-1]) & (words.room[:-1] > 1)
    ] = _REPEATED

    row_offsets = words.owners * _NUM_TERMS
    num_cells = len(texts) * _NUM_TERMS
    counts = np.bincount(
        row_offsets + (words.hashes % _WORD_TERMS).view(np.int64), minlength=num_cells
    )
    counts += np.bincount(
        row_offsets + _WORD_TERMS + (mix64(shapes) % _SHAPE_TERMS).view(np.int64),
        minlength=num_cells,
    )
    counts = counts.reshape(-1, _NUM_TERMS).astype(np.float32)
    counts[
        np.arange(len(texts)), _WORD_TERMS + _SHAPE_TERMS + np.frexp(words.counts)[1]
    ] = (words.counts > 0)
    return counts


def predict_knn(model: QualityModel, counts: np.ndarray, neighbours: int) -> np.ndarray:
    """Return the similarity-weighted mean label of the nearest examples for each row of term counts."""
    scores = np.full(len(counts), model.labels.mean() if len(model.labels) else 0.5)
    if len(model.labels):
        similarities = (
            _l2_normalise(np.sqrt(counts) @ model.projection) @ model.examples.T
        )
        kth_index = max(len(model.labels) - neighbours, 0)
        kth_similarity = np.partition(similarities, kth_index, axis=1)[
            :, kth_index, None
        ]
        nearest = np.flatnonzero(
            similarities >= np.maximum(kth_similarity, np.finfo(np.float32).tiny)
        )
        row_idx, example_idx = np.divmod(nearest, len(model.labels))
        weights = similarities[row_idx, example_idx].astype(np.float64) ** SHARPNESS
        total_weight = np.bincount(row_idx, weights, len(counts))
        np.divide(
            np.bincount(row_idx, weights * model.labels[example_idx], len(counts)),
            total_weight,
            scores,
            where=total_weight > 0,
        )
    return np.where(counts.any(axis=1), scores.clip(0, 1), 0.0)


def _fit_lsa(
    compressed_counts: list[bytes], labels: np.ndarray, dimensions: int
) -> QualityModel:
    """Fit a truncated SVD on the examples' sublinear TF-IDF rows, decompressing one block at a time."""

    def iter_sqrt_counts() -> Iterator[np.ndarray]:
        for start in range(0, len(compressed_counts) or 1, _BLOCK_ROWS):
            content = b"".join(
                map(zlib.decompress, compressed_counts[start : start + _BLOCK_ROWS])
            )
            yield np.sqrt(np.frombuffer(content, np.float32)).reshape(-1, _NUM_TERMS)

    doc_freq = sum(np.count_nonzero(rows, axis=0) for rows in iter_sqrt_counts())
    idf = (1 + np.log((1 + len(compressed_counts)) / (1 + doc_freq))).astype(np.float32)
    tfidf_blocks = (_l2_normalise(rows * idf) for rows in iter_sqrt_counts())
    components = np.linalg.eigh(
        sum(rows.T @ rows for rows in tfidf_blocks)
    ).eigenvectors[:, -dimensions:]
    projection = idf[:, None] * components
    return QualityModel(
        projection,
        np.concatenate(
            [_l2_normalise(rows @ projection) for rows in iter_sqrt_counts()]
        ),
        labels,
    )


def _l2_normalise(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(
        np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(np.float32).tiny
    )


def _iter_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    for start in range(0, len(texts), _BLOCK_ROWS):
        block = texts[start : start + _BLOCK_ROWS]
        yield from (block[row_slice] for row_slice in slice_by_bytes(block))
