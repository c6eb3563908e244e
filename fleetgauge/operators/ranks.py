"""Exact order statistics for groups that are too large to sort in one task.

Values are counted in narrow histogram buckets before the shuffle. A cumulative count over a group's
buckets identifies those that contain the target ranks. A bucket is resolved if all of its values
are equal, which is common for sensor readings. Otherwise, it is subdivided in another pass.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.operators.joins import salted_join, skew_aware_join, salt_bitmask_sql
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.session import ROWS_PER_GROUP, reliable_checkpoint, get_limit

# Buckets are 1/1024 wide on a logarithmic scale, so 1.5 million of them cover all finite doubles.
_LOG_BUCKET_SQL = "floor(signum(number) * log1p(abs(double(number))) * 1024)"
_PARTS_PER_PASS = 1024


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    ranks: Mapping[str, str],
    weight: str = "1L",
) -> DataFrame:
    """Return each key's count ``n`` and the value of ``column`` at each named rank. Values must not be null or NaN.

    Each rank is a SQL expression over ``n``, zero-based in ascending order. Each row is counted
    ``weight`` times.
    """
    values = df.selectExpr(
        *keys, f"{column} AS number", f"{weight} AS copies", "xxhash64(*) AS scatter"
    )
    bucketed = with_columns(values, band=_LOG_BUCKET_SQL)
    bucket_aggs = {"size": "sum(copies)", "low": "min(number)", "high": "max(number)"}
    rank_conditions = {
        name: f"({rank}) - before BETWEEN 0 AND size - 1"
        for name, rank in ranks.items()
    }
    is_target = " OR ".join(rank_conditions.values())

    bucket_window = Window.partitionBy(*keys).orderBy("band")
    buckets = with_columns(
        summarize(bucketed, [*keys, "band"], **bucket_aggs),
        before=F.sum("size").over(bucket_window) - F.col("size"),
        n=F.sum("size").over(
            bucket_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
    )
    targets = reliable_checkpoint(buckets.filter(is_target))

    # A bucket with few enough rows is split directly into its distinct values.
    sub_bucket = F.expr(f"floor((number - low) / (high - low) * {_PARTS_PER_PASS})")
    exact_value = F.expr(
        f"IF(size <= {get_limit(df.sparkSession, ROWS_PER_GROUP)}, number, NULL)"
    )
    sub_bucket_window = Window.partitionBy(*keys, "before").orderBy("low")
    while not (unresolved := targets.filter("low < high")).isEmpty():
        candidates = skew_aware_join(
            bucketed, unresolved, [*keys, "band"], "scatter"
        ).filter("number BETWEEN low AND high")
        sub_buckets = with_columns(
            summarize(
                candidates,
                [*keys, "band", "n", "before", sub_bucket, exact_value],
                **bucket_aggs,
            ),
            before=F.col("before")
            + F.sum("size").over(sub_bucket_window)
            - F.col("size"),
        )
        targets = reliable_checkpoint(
            targets.filter("low = high").union(
                sub_buckets.filter(is_target).select(targets.columns)
            )
        )
    return summarize(
        targets,
        [*keys, "n"],
        **{
            name: f"max(IF({cond}, low, NULL))"
            for name, cond in rank_conditions.items()
        },
    )


def compute_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    weight: str = "1L",
) -> DataFrame:
    """Return each key's count ``n`` and the named percentiles of ``column``, using linear interpolation."""
    if not quantiles or not all(0 <= quantile <= 1 for quantile in quantiles.values()):
        raise ValueError(f"percentiles must lie between 0 and 1, got {dict(quantiles)}")
    ranks, percentile_exprs = {}, []
    for name, quantile in quantiles.items():
        position = f"{float(quantile)!r}D * (n - 1)"
        low, high = f"{name}_low", f"{name}_high"
        ranks |= {low: f"floor({position})", high: f"ceil({position})"}
        fraction = f"({position} - floor({position}))"
        percentile_exprs.append(
            f"IF({low} = {high}, {low}, {low} * (1 - {fraction}) + {high} * {fraction}) AS {name}"
        )
    return values_at_ranks(df, keys, column, ranks, weight).selectExpr(
        *keys, "n", *percentile_exprs
    )


def rank_descending(
    df: DataFrame, column: str, rank_column: str, spread_by: str
) -> DataFrame:
    """Rank rows by ``column`` in descending order, starting at 1. Ties share a rank. ``df`` is read three times."""
    value_counts = summarize(
        df,
        [F.col(column).alias("number")],
        size="count(*)",
        shares=salt_bitmask_sql(spread_by),
    )
    bucketed = with_columns(value_counts, band=_LOG_BUCKET_SQL)
    buckets = summarize(bucketed, ["band"], size="sum(size)")
    # This is the only single-partition step. It processes and broadcasts just one row per bucket.
    bucket_offset = F.sum("size").over(Window.orderBy(F.desc("band"))) - F.col("size")
    local_offset = F.sum("size").over(
        Window.partitionBy("band").orderBy(F.desc("number"))
    ) - F.col("size")
    ranked = bucketed.join(
        F.broadcast(buckets.select("band", bucket_offset.alias("above"))), "band"
    ).select(
        F.col("number").alias(column),
        (F.col("above") + local_offset + 1).alias(rank_column),
        "shares",
    )
    return salted_join(df, ranked, [column], spread_by)
