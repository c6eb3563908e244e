"""Test the built-in corpus queries against their reference SQL or the reference tokenizer libraries."""

import hashlib
import zlib

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetgauge.llm import queries
from tests.comparing import assert_rows_equal


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def engine(folder):
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    for table_name in ("documents", "benchmark"):
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
        )
    return connection


@pytest.fixture
def documents(engine):
    return engine.sql("SELECT doc_id, text FROM documents").fetchall()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.near_duplicate_groups,
            queries.NEAR_DUPLICATE_GROUPS_SQL,
            id="near_duplicate_groups",
        ),
        pytest.param(
            queries.repeated_passages,
            queries.REPEATED_PASSAGES_SQL,
            id="repeated_passages",
        ),
        pytest.param(
            queries.benchmark_leaks, queries.BENCHMARK_LEAKS_SQL, id="benchmark_leaks"
        ),
        pytest.param(queries.exact_copies, queries.EXACT_COPIES_SQL, id="exact_copies"),
    ],
)
def test_query_matches_reference_sql(spark, folder, engine, query, statement):
    result_df = query(spark, folder)
    expected = engine.sql(statement).to_arrow_table()
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(result_df, expected.to_pylist())


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, folder, engine
):
    scored_rows = queries.language_model_scores(spark, folder).collect()
    assert_rows_equal(
        [row[:-1] for row in scored_rows],
        engine.sql(queries.TOKEN_COUNT_SCORES_SQL).fetchall(),
    )
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert sum(row.score for row in held_out_rows) > 0.95 * sum(
        row.base_score for row in held_out_rows
    )


def test_token_counts_match_reference(spark, folder, documents):
    tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_BPE)
    )
    counts = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in documents
    ]
    assert_rows_equal(
        queries.token_counts(spark, folder), [(*row, row[2] > 4096) for row in counts]
    )


def test_token_ids_match_reference(spark, folder, documents):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.BYTE_BPE))
    expected = []
    for doc_id, text in documents:
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_rows_equal(queries.bpe_round_trip(spark, folder), expected)
