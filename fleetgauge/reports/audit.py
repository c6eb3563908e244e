"""Data quality checks: invalid records, conflicting values, ingestion lag and export reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import clock_fault
from fleetgauge.functions.numbers import is_decimal
from fleetgauge.operators import ranks, timeline
from fleetgauge.operators.datapoints import with_date_epoch
from fleetgauge.operators.joins import (
    salted_join,
    prefilter_by_keys,
    salt_bitmask_sql,
    split_hot_keys,
)
from fleetgauge.operators.json_lines import decode_lines
from fleetgauge.operators.keys import key_block
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.periods import HOUR, Period
from fleetgauge.schema import (
    CHANNEL_KEYS,
    CONTINUOUS_STREAMS,
    DEVICE_KEYS,
    IDENTITY,
    SERIES_KEYS,
)
from fleetgauge.session import reliable_checkpoint, run_concurrently


def quality_report(datapoints: DataFrame, period: Period) -> DataFrame:
    """Count the rows that fail each data quality check, per stream. A row can fail several checks."""
    failure_conditions = {
        "missing_key": F.expr(
            " OR ".join(f"coalesce({key}, '') = ''" for key in DEVICE_KEYS)
        ),
        "missing_epoch": F.isnull("date_epoch"),
        "outside_period": ~F.col("date_epoch").between(period.first, period.last),
        "missing_value": F.expr("coalesce(value, '') = ''"),
        "not_numeric": F.col("datastream_id").isin(*CONTINUOUS_STREAMS)
        & F.expr("value != ''")
        & ~is_decimal("value"),
    }
    return summarize(
        summarize(with_date_epoch(datapoints), IDENTITY, copies="count(*)"),
        ["datastream_id"],
        points="sum(copies)",
        **{
            name: F.sum(F.when(condition, F.col("copies")).otherwise(0))
            for name, condition in failure_conditions.items()
        },
        repeats="sum(copies - 1)",
    )


def clock_faults(datapoints: DataFrame) -> DataFrame:
    """Count timestamp errors by device and error type, with the first and last ingestion time."""
    classified_df = with_columns(
        datapoints, fault=clock_fault("date.epoch", "stored_ms")
    )
    return summarize(
        classified_df.filter("fault IS NOT NULL"),
        ["device_id", "fault"],
        points="count(*)",
        first_stored_ms="min(stored_ms)",
        last_stored_ms="max(stored_ms)",
    )


def conflicts(datapoints: DataFrame) -> DataFrame:
    """Return the timestamps at which a series has conflicting values, with the last value ingested."""
    valid_df = with_date_epoch(
        datapoints.filter("date.epoch IS NOT NULL AND value IS NOT NULL")
    )
    conflict_keys = [*SERIES_KEYS, "date_epoch"]
    # Conflicts are rare, so detect them by comparing hashes and collect value lists only for the affected keys.
    hashed_df = with_columns(
        valid_df, instant=F.xxhash64(*conflict_keys), content=F.xxhash64("value")
    )
    compared_df = summarize(
        hashed_df,
        ["instant"],
        differs="min(content) != max(content)",
        shares=salt_bitmask_sql("point_id"),
    )
    conflict_hashes_df = reliable_checkpoint(
        compared_df.filter("differs").drop("differs")
    )
    candidates_df = salted_join(
        prefilter_by_keys(hashed_df, conflict_hashes_df, ["instant"]),
        conflict_hashes_df,
        ["instant"],
        spread_by="point_id",
    )
    value_counts_df = summarize(
        candidates_df,
        IDENTITY,
        copies="count(*)",
        arrival="max(struct(stored_ms, point_id))",
    )
    return summarize(
        value_counts_df,
        conflict_keys,
        points="sum(copies)",
        seen_values="sort_array(collect_list(value))",
        last_value="max_by(value, arrival)",
    ).filter("size(seen_values) > 1")


def arrival_lag(
    datapoints: DataFrame, period: Period, late_after: int = HOUR
) -> DataFrame:
    """Return ingestion lag statistics and counts of late and out-of-order datapoints per channel.

    A lag that overflows is clamped to the signed 64-bit range.
    """
    # Scan the store once and compute all metrics from this narrow projection.
    timestamps_df = with_date_epoch(period.select(datapoints)).select(
        *SERIES_KEYS, "stored_ms", "date_epoch"
    )
    lags_df = with_columns(
        reliable_checkpoint(timestamps_df),
        points="1L",
        lag=f"coalesce(try_subtract(stored_ms, date_epoch), IF(stored_ms < date_epoch, {-(2**63)}L, {2**63 - 1}L))",
    )
    percentile_ranks = {"median_ms": "(n - 1) DIV 2", "p99_ms": "(99 * n - 1) DIV 100"}
    percentiles_df, out_of_order_df = run_concurrently(
        datapoints.sparkSession,
        lambda: ranks.values_at_ranks(
            lags_df, CHANNEL_KEYS, "lag", percentile_ranks, weight="points"
        ),
        lambda: _count_out_of_order(lags_df),
    )
    return summarize(
        lags_df.unionByName(percentiles_df, allowMissingColumns=True).unionByName(
            out_of_order_df, allowMissingColumns=True
        ),
        CHANNEL_KEYS,
        points="sum(points)",
        **{name: f"max({name})" for name in percentile_ranks},
        max_ms="max(lag)",
        late=F.sum(F.when(F.col("lag") > late_after, F.col("points")).otherwise(0)),
        out_of_order="coalesce(sum(overtaken), 0)",
    )


def _count_out_of_order(timestamps_df: DataFrame) -> DataFrame:
    """Return partial counts, by channel, of rows ingested after a row of the same series with a later event time."""
    regular_df, hot_df = split_hot_keys(timestamps_df, SERIES_KEYS)
    # Break ingestion time ties by ascending event time, so rows ingested together are never out of order with each other.
    running_aggs = {"reached": timeline.running_max("date_epoch")}
    running_max_df = timeline.with_running_aggregates(
        regular_df,
        SERIES_KEYS,
        running_aggs,
        "stored_ms",
        inclusive=False,
        short=True,
        then_by=["date_epoch"],
    )
    out_of_order_df = running_max_df.filter("date_epoch < reached").selectExpr(
        *CHANNEL_KEYS, "points AS overtaken"
    )
    return out_of_order_df.union(_count_out_of_order_sliced(hot_df))


def _count_out_of_order_sliced(timestamps_df: DataFrame) -> DataFrame:
    """Count out-of-order rows in series too large for one task, even if all their rows share an ingestion time."""
    batch_keys = [*SERIES_KEYS, "stored_ms"]
    batch_aggs = {
        "oldest": "min(date_epoch)",
        "newest": "max(date_epoch)",
        "shares": salt_bitmask_sql("date_epoch"),
    }
    batches_df = summarize(
        timestamps_df, batch_keys, arrived="sum(points)", **batch_aggs
    )
    running_max_df = timeline.with_running_aggregates(
        batches_df,
        SERIES_KEYS,
        {"reached": timeline.running_max("newest")},
        "stored_ms",
        inclusive=False,
    )
    # Wrap the join key in a struct so that its fields are compared null-safely.
    affected_batches_df = reliable_checkpoint(
        with_columns(
            running_max_df.filter("oldest < reached"), arrival=F.struct(*batch_keys)
        )
    )
    # Only batches with both in-order and out-of-order rows need a row-level check.
    mixed_batches_df = affected_batches_df.filter("newest >= reached").select(
        "arrival", "reached", "shares"
    )
    candidates_df = prefilter_by_keys(
        timestamps_df.select(F.struct(*batch_keys).alias("arrival"), "date_epoch"),
        mixed_batches_df,
        ["arrival"],
    )
    out_of_order_rows_df = salted_join(
        candidates_df, mixed_batches_df, ["arrival"], spread_by="date_epoch"
    ).filter("date_epoch < reached")
    out_of_order_batches_df = affected_batches_df.filter("newest < reached").selectExpr(
        *CHANNEL_KEYS, "arrived AS overtaken"
    )
    return out_of_order_batches_df.union(
        out_of_order_rows_df.select("arrival.*").selectExpr(*CHANNEL_KEYS, "1L")
    )


def reconcile(
    export_lines: DataFrame, datapoints: DataFrame, exported_period: Period
) -> DataFrame:
    """Compare an export with the store by key: ``same``, ``differs``, ``only_export`` or ``only_store``.

    The export is expected to contain the store's datapoints for ``exported_period``. ``copies`` is the
    number of export lines per key.
    """
    record = F.struct(*IDENTITY)
    # All export lines for a key match the stored row if both their minimum and maximum do.
    decoded_df = decode_lines(export_lines).filter("point_id IS NOT NULL")
    min_max_aggs = {"least": F.min(record), "greatest": F.max(record)}
    exported_df = reliable_checkpoint(
        summarize(decoded_df, ["point_id"], copies="count(*)", **min_max_aggs)
    )
    is_in_period = F.col("date_epoch").between(
        exported_period.first, exported_period.last
    )
    store_df = with_date_epoch(datapoints).select(
        "point_id", "date_epoch", record.alias("stored")
    )
    outside_period_df = prefilter_by_keys(
        store_df.filter(~is_in_period.eqNullSafe(True)),
        exported_df,
        ["point_id"],
        or_else=[key_block("point_id")],
    )
    candidates_df = store_df.filter(is_in_period).union(outside_period_df)
    status_expr = """CASE
        WHEN copies IS NULL THEN 'only_store'
        WHEN stored IS NULL THEN 'only_export'
        WHEN least = stored AND greatest = stored THEN 'same'
        ELSE 'differs' END AS status"""
    return (
        candidates_df.join(exported_df, "point_id", "full")
        .filter(F.isnotnull("copies") | is_in_period)
        .selectExpr("point_id", status_expr, "coalesce(copies, 0) AS copies")
    )
