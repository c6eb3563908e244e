"""Null-safe and skew-aware joins.

A join side is size-checked before it is broadcast. Above the limit, a fallback strategy is used.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.session import (
    BROADCAST_BYTES,
    ROWS_PER_GROUP,
    reliable_checkpoint,
    get_limit,
)

MAX_SALTS = 10_000
# Caps the broadcast list of hot keys. Any omitted key has under 1/1000 of the rows and is
# joined without salting.
MAX_HOT_KEYS = 1_000
# When every hot key must be caught, hash buckets are tracked instead. The bucket count is independent of data size.
HOT_BUCKETS = 2**16
# Maximum number of values to push down to a scan as a filter.
MAX_FILTER_VALUES = 2_000
# Parquet skips pages by each value of a short IN list, but only by the min and max of a longer one. Filters
# are therefore split into short lists, unless so many are needed that hardly any page could be skipped.
_SHORT_LIST, _MAX_SHORT_LISTS = 10, 25


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` columns with null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Scan the table to estimate its size, and return whether it is within the broadcast limit."""
    length_exprs = [
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in table.schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]
    row_size_sql = " + ".join([f"{8 * (len(table.columns) + 1)}L", *length_exprs])
    total_bytes = table.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()[0]
    return total_bytes <= get_limit(table.sparkSession, BROADCAST_BYTES)


def skew_aware_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join skewed ``facts`` to a ``table`` with at most a few rows per key. Supports inner, left and anti joins.

    A small table is broadcast. Otherwise, the facts of each hot key are salted by the hash of
    ``spread_by``, and the matching table rows are replicated once per salt. The table is read
    twice, so it should be materialized or checkpointed.
    """
    if fits_broadcast(table):
        return null_safe_join(facts, F.broadcast(table), keys, how)
    rows_per_salt = get_limit(facts.sparkSession, ROWS_PER_GROUP)
    key_counts = summarize(facts, keys, _rows="count(*)").filter(
        f"_rows > {rows_per_salt}"
    )
    top_keys = key_counts.orderBy(F.desc("_rows"), *keys).limit(MAX_HOT_KEYS)
    hot_keys = F.broadcast(
        with_columns(
            top_keys, _salts=f"least(ceil(_rows / {rows_per_salt}), {MAX_SALTS})"
        )
    )

    def add_salt(rows: DataFrame, salt_sql: str) -> DataFrame:
        return with_columns(
            null_safe_join(rows, hot_keys, keys, "left"), _salt=salt_sql
        ).drop("_rows", "_salts")

    salted = add_salt(facts, f"pmod(xxhash64({spread_by}), coalesce(_salts, 1))")
    replicated = add_salt(table, "explode(sequence(0L, coalesce(_salts, 1) - 1))")
    return null_safe_join(salted, replicated.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def salt_bitmask_sql(spread_by: str) -> str:
    """Return the SQL aggregate that ``salted_join`` requires: a 64-bit mask of the salts used by a key's facts."""
    return f"bit_or({_share(spread_by)})"


def salted_join(
    facts: DataFrame, aggregates: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner-join ``facts`` to their per-key ``aggregates``, for cases where both have similar row counts.

    Keys must be non-null. Facts are salted by the hash of ``spread_by``, and each aggregate row is
    replicated once per bit set in its ``shares`` mask (see ``salt_bitmask_sql``). This splits hot keys
    with no overhead for single-row keys and no separate pass to detect skew.
    """
    replicated = _replicate_per_salt(aggregates)
    return (
        with_columns(facts, _share=_share(spread_by))
        .join(replicated.hint("merge"), [*keys, "_share"])
        .drop("_share")
    )


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str], spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (guaranteed unique, possible duplicates) by hashing ``keys``, without a sort.

    Both outputs reuse one shuffle, in which hot keys are salted by the hash of ``spread_by``.
    """
    # With a nullable salt, Spark would add a null filter to one branch and shuffle the rows twice.
    salted = with_columns(
        rows, _hash=F.xxhash64(*keys), _share=f"coalesce({_share(spread_by)}, 0L)"
    )
    hash_counts = summarize(
        salted, ["_hash"], _rows="count(*)", shares="bit_or(_share)"
    )
    duplicate_hashes = _replicate_per_salt(
        hash_counts.filter("_rows > 1").drop("_rows")
    ).hint("shuffle_hash")
    unique, candidates = (
        salted.join(duplicate_hashes, ["_hash", "_share"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique.select(*rows.columns), candidates.select(*rows.columns)


def split_hot_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (keys guaranteed to fit in one task, possibly hot keys). No key appears in both.

    A key in the same hash bucket as a hot key is treated as hot. ``rows`` is read three times, so checkpoint it first.
    """
    hash_counts = summarize(rows, [F.xxhash64(*keys).alias("_hash")], _rows="count(*)")
    hot_hashes = hash_counts.filter(
        F.col("_rows") > get_limit(rows.sparkSession, ROWS_PER_GROUP)
    )
    hot_buckets = F.broadcast(
        reliable_checkpoint(
            hot_hashes.select(F.pmod("_hash", HOT_BUCKETS).alias("_bucket")).distinct()
        )
    )
    in_hot_bucket = F.pmod(F.xxhash64(*keys), HOT_BUCKETS) == F.col("_bucket")
    return rows.join(hot_buckets, in_hot_bucket, "left_anti"), rows.join(
        hot_buckets, in_hot_bucket, "left_semi"
    )


def prefilter_by_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    or_else: Sequence[str | Column] = (),
) -> DataFrame:
    """Prefilter ``rows`` to a superset of those whose keys are in ``lookup``, to reduce a downstream shuffle.

    If the lookup key hashes can be broadcast, a semi join drops nearly all non-matching rows at the
    scan. Otherwise, this falls back to ``or_else``, a coarser function of the keys such as their
    hour. If that is also too large, all rows are kept. ``lookup`` is read several times, and its key
    types must match those in ``rows``.
    """
    strategies = [(keys, lookup.select(F.xxhash64(*keys)))]
    if or_else:
        strategies.append((or_else, lookup.select(F.xxhash64(*or_else)).distinct()))
    for columns, hashes in strategies:
        if fits_broadcast(hashes):
            return rows.join(
                F.broadcast(hashes.toDF("_hash")),
                F.xxhash64(*columns) == F.col("_hash"),
                "left_semi",
            )
    return rows


def filter_by_values(rows: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` value also appears in ``lookup``.

    Small value sets are pushed down as a predicate so the scan can skip files and pages; larger ones use a join.
    """
    distinct = lookup.select(column).distinct()
    values = [row[0] for row in distinct.take(MAX_FILTER_VALUES + 1)]
    if len(values) > MAX_FILTER_VALUES:
        return skew_aware_join(rows, distinct, [column], spread_by="*")
    non_null = [value for value in values if value is not None]
    chunk_size = (
        _SHORT_LIST
        if len(non_null) <= _SHORT_LIST * _MAX_SHORT_LISTS
        else len(non_null)
    )
    predicates = [
        F.col(column).isin(non_null[start : start + chunk_size])
        for start in range(0, len(non_null), chunk_size)
    ]
    return rows.filter(
        reduce(
            or_, predicates, F.col(column).isNull() if None in values else F.lit(False)
        )
    )


def _replicate_per_salt(aggregates: DataFrame) -> DataFrame:
    all_salts = ", ".join(f"shiftleft(1L, {bit})" for bit in range(64))
    exploded = with_columns(
        aggregates,
        _share=f"explode(IF(bit_count(shares) = 1, array(shares), array({all_salts})))",
    )
    return exploded.filter("shares & _share != 0").drop("shares")


def _share(spread_by: str) -> str:
    return f"shiftleft(1L, int(pmod(xxhash64({spread_by}), 64)))"
