"""Tests for null-safe joins, broadcast size checks and hot key salting."""

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators import joins
from fleetgauge.operators.rows import summarize
from fleetgauge.session import BROADCAST_BYTES, ROWS_PER_GROUP
from tests.comparing import assert_rows_equal

FACT_ROWS = list(enumerate(["hot"] * 300 + [None] * 20 + ["cold", "unlisted"]))
LOOKUP_ROWS = [("hot", 1), ("hot", 2), (None, 3), ("cold", 4), ("unused", 5)]


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame(FACT_ROWS, "id long, key string")


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(LOOKUP_ROWS, "key string, x long")


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("huge", [False, True])
def test_skew_aware_join_matches_plain_null_safe_join(facts, table, huge, request):
    if huge:
        request.getfixturevalue("as_if_huge")
    matched = [
        (*fact, x) for fact in FACT_ROWS for key, x in LOOKUP_ROWS if key == fact[1]
    ]
    assert_rows_equal(joins.skew_aware_join(facts, table, ["key"], "id"), matched)
    assert_rows_equal(
        joins.skew_aware_join(facts, table, ["key"], "id", "left"),
        [*matched, (*FACT_ROWS[-1], None)],
    )
    assert_rows_equal(
        joins.skew_aware_join(facts, table, ["key"], "id", "left_anti"), [FACT_ROWS[-1]]
    )


def test_skew_aware_join_spreads_hot_key_across_partitions(
    facts, table, as_if_huge, configure
):
    configure(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    joined = joins.skew_aware_join(facts, table, ["key"], "id").filter("key = 'hot'")
    assert largest_task_share(joined) < 1 / 4


def test_salted_join_matches_each_fact_once_and_spreads_hot_key(facts, configure):
    configure(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    aggregates = summarize(
        facts, ["key"], size="count(*)", shares=joins.salt_bitmask_sql("id")
    )
    joined = joins.salted_join(facts, aggregates, ["key"], "id")
    assert_rows_equal(
        joined,
        [(key, row_id, 300 if key == "hot" else 1) for row_id, key in FACT_ROWS if key],
    )
    assert largest_task_share(joined) < 1 / 4


def test_broadcast_size_check_accounts_for_string_length(spark, configure):
    configure({BROADCAST_BYTES: "1000"})
    assert joins.fits_broadcast(spark.range(10))
    assert not joins.fits_broadcast(spark.range(100))
    assert not joins.fits_broadcast(
        spark.range(1).select(F.repeat(F.lit("x"), 2000).alias("text"))
    )


@pytest.mark.parametrize(
    ("limit", "kept"), [(1000, range(10, 15)), (20, range(10, 20)), (0, range(100))]
)
def test_prefilter_gets_coarser_as_broadcast_limit_decreases(
    spark, configure, limit, kept
):
    configure({BROADCAST_BYTES: str(limit)})
    filtered = joins.prefilter_by_keys(
        spark.range(100), spark.range(10, 15), ["id"], or_else=[F.expr("id DIV 10")]
    )
    assert_rows_equal(filtered, [(key,) for key in kept])


@pytest.mark.parametrize("max_values", [100, 1])
def test_filter_by_values_is_exact_as_filter_and_as_join(
    facts, table, monkeypatch, max_values
):
    monkeypatch.setattr(joins, "MAX_FILTER_VALUES", max_values)
    assert_rows_equal(joins.filter_by_values(facts, table, "key"), FACT_ROWS[:-1])


@pytest.mark.parametrize(
    ("limit", "buckets", "apart"),
    [(300, 999, 0), (20, 999, 300), (19, 999, 320), (20, 1, 322)],
)
def test_split_hot_keys_isolates_all_rows_in_hot_buckets(
    facts, configure, monkeypatch, limit, buckets, apart
):
    configure({ROWS_PER_GROUP: str(limit)})
    monkeypatch.setattr(joins, "HOT_BUCKETS", buckets)
    cold_df, hot_df = joins.split_hot_keys(facts, ["key"])
    assert_rows_equal(hot_df, FACT_ROWS[:apart])
    assert_rows_equal(cold_df, FACT_ROWS[apart:])
