"""Predefined queries that run the operators on a directory of tables and report counts and digests.

Equivalent DuckDB queries are included for the results that can be expressed in SQL.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import bpe, quality
from fleetgauge.llm.decontamination import find_leaks
from fleetgauge.llm.exact_dedup import find_exact_duplicates
from fleetgauge.llm.jaccard_join import find_near_duplicates
from fleetgauge.llm.language_model import score_documents
from fleetgauge.llm.substring_dedup import remove_repeated_passages
from fleetgauge.llm.token_counts import count_tokens
from fleetgauge.queries.dataset import table_path

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
MIN_QUALITY = 0.3
CONTEXT_TOKENS = 4096


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out(num_folds: int) -> Column:
    """Return a predicate for documents in the one fold of ``num_folds`` that is excluded from training."""
    return F.expr(f"crc32(string(doc_id)) % {num_folds} = 0")


def train_quality_model(documents: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on an 80% split of the labels in ``data_dir``."""
    return quality.fit(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(~held_out(5)),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 90% Jaccard similarity on three-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir), shingle_words=3, threshold=0.9
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document, and return word counts and a text digest."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir), min_words=13)
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with ten-word benchmark windows, with a count and digest of the matched items."""
    leaks = find_leaks(
        read_table(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        window_words=10,
    )
    return leaks.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    return find_exact_duplicates(read_table(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    documents = read_table(spark, data_dir)
    predicted = F.expr(f"int(score >= {MIN_QUALITY}) AS predicted")
    scored = quality.score(documents, train_quality_model(documents, data_dir))
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", predicted)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    counts = count_tokens(read_table(spark, data_dir), tokenizer_path(PIECE_BPE))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on a 90% split of the documents."""
    return score_documents(read_table(spark, data_dir), held_out(10))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    return bpe.encode(
        read_table(spark, data_dir), tokenizer_path(BYTE_BPE), read_back=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_NON_WHITESPACE_PATTERN}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 90 * (x.n + y.n - common.n)),
reached AS (SELECT doc_id, doc_id AS other FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

REPEATED_PASSAGES_SQL = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_NON_WHITESPACE_PATTERN}) AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM placed),
judged AS (SELECT *, len(ahead) = 13 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_LEAKS_SQL = f"""
WITH items AS (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_PATTERN}) AS words FROM benchmark),
windows AS (
    SELECT item_id, unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS wanted
    FROM items WHERE len(words) > 0),
split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_PATTERN}) AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
starts AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM placed),
cut AS (SELECT *, unnest((SELECT list(DISTINCT len(wanted)) FROM windows)) AS n FROM starts),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + n)) AS hit
    FROM cut JOIN windows ON ahead[1:n] = wanted AND len(wanted) = n)
SELECT doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id) GROUP BY doc_id, len(words)
"""

EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = keep_id AS kept, sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY {_LOWERCASE_TEXT_SQL})
"""

# Covers every column of language_model_scores except the neural network's score.
TOKEN_COUNT_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out,
        unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_NON_WHITESPACE_PATTERN}), ' ')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1) / (SELECT sum(c) + 0.1 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""
