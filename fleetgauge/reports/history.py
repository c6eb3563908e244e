"""Reports combining current datapoints with documents from earlier analytics runs, whose datapoints were deleted.

Historical and current rows are unioned and grouped rather than joined, so null keys match and either side
may be missing.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import finite_or_null, is_finite
from fleetgauge.operators.datapoints import (
    filter_discrete_streams,
    filter_streams,
    get_numeric_readings,
)
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.operators.rows import with_columns, max_row_per_key, summarize
from fleetgauge.schema import COVERAGE, DEVICE_KEYS, SERIES_KEYS
from fleetgauge.session import reliable_checkpoint


def latest_per_period(analytics: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest document per series and period, deduplicating reruns."""
    return max_row_per_key(
        analytics, [*SERIES_KEYS, "period_end_ms"], ["analytic_id"], columns
    )


def latest_per_series(analytics: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest document of each series' most recent period."""
    return max_row_per_key(
        analytics, SERIES_KEYS, ["period_end_ms", "analytic_id"], columns
    )


def coverage_baselines(analytics: DataFrame) -> DataFrame:
    """Return each device's latest stored ``past_avg`` (if finite) and ``past_stddev`` (if finite and positive)."""
    return latest_per_series(filter_streams(analytics, [COVERAGE]), "stats").select(
        *DEVICE_KEYS,
        finite_or_null("stats.avg").alias("past_avg"),
        F.when(F.col("stats.stddev") > 0, finite_or_null("stats.stddev")).alias(
            "past_stddev"
        ),
    )


def lifetime_coverage(analytics: DataFrame, datapoints: DataFrame) -> DataFrame:
    """Compute all-time coverage statistics per device from stored summaries and current readings."""
    stored_stats = latest_per_period(filter_streams(analytics, [COVERAGE]), "stats")
    historical_stats = with_columns(
        stored_stats.filter(F.col("stats.count") > 0).filter(is_finite("stats.avg")),
        is_past="true",
        n="stats.count",
        mean="stats.avg",
        squares=F.coalesce(finite_or_null("stats.stddev") ** 2, F.lit(0.0))
        * (F.col("stats.count") - 1),
        high=finite_or_null("stats.max"),
        low=finite_or_null("stats.min"),
    )
    current_stats = summarize(
        get_numeric_readings(datapoints),
        DEVICE_KEYS,
        n="count(*)",
        mean="avg(reading)",
        squares="var_pop(reading) * count(*)",
        high="max(reading)",
        low="min(reading)",
    )
    # Each device has one partial aggregate per period. Centring on the overall mean keeps the variance numerically stable.
    device_window = Window.partitionBy(*DEVICE_KEYS)
    overall_mean = F.expr("sum(n * mean)").over(device_window) / F.sum("n").over(
        device_window
    )
    return summarize(
        with_columns(
            historical_stats.unionByName(current_stats, allowMissingColumns=True),
            centre=overall_mean,
        ),
        DEVICE_KEYS,
        weeks="count(is_past)",
        count="sum(n)",
        avg="max(centre)",
        stddev="sqrt(try_divide(sum(squares + n * pow(mean - centre, 2)), sum(n) - 1))",
        max="max(high)",
        min="min(low)",
    )


def lifetime_value_counts(analytics: DataFrame, datapoints: DataFrame) -> DataFrame:
    """Count each value per discrete series in the stored histograms, in the current datapoints and in total."""
    stored_histograms = latest_per_period(
        filter_discrete_streams(analytics), "accumulators"
    )
    return with_columns(
        _past_and_new_counts(stored_histograms, datapoints),
        count="past_count + new_count",
    )


def coverage_drift(analytics: DataFrame, datapoints: DataFrame) -> DataFrame:
    """Compute each device's drift from its latest stored mean coverage, including ``new`` and ``gone`` devices."""
    baselines = with_columns(coverage_baselines(analytics), is_past="true")
    comparison = summarize(
        get_numeric_readings(datapoints)
        .select(*DEVICE_KEYS, "reading")
        .unionByName(baselines, allowMissingColumns=True),
        DEVICE_KEYS,
        status="CASE WHEN count(is_past) = 0 THEN 'new' WHEN count(reading) = 0 THEN 'gone' ELSE 'both' END",
        readings="count(reading)",
        avg="avg(reading)",
        past_avg="max(past_avg)",
        past_stddev="max(past_stddev)",
    )
    return with_columns(
        comparison, shift="avg - past_avg", z="(avg - past_avg) / past_stddev"
    ).drop("past_stddev")


def histogram_drift(analytics: DataFrame, datapoints: DataFrame) -> DataFrame:
    """Compute each discrete series' total variation distance (0 to 1) from its latest stored histogram."""
    stored_histograms = latest_per_series(
        filter_discrete_streams(analytics), "accumulators"
    )
    counts = reliable_checkpoint(_past_and_new_counts(stored_histograms, datapoints))
    totals = summarize(
        counts, SERIES_KEYS, points="sum(new_count)", past_points="sum(past_count)"
    )
    return summarize(
        skew_aware_join(
            counts,
            reliable_checkpoint(totals.filter("points > 0 AND past_points > 0")),
            SERIES_KEYS,
            spread_by="name",
        ),
        [*SERIES_KEYS, "points", "past_points"],
        distance="""IF(count_if(new_count > 0 AND past_count > 0) = 0, 1D,
            sum(abs(new_count / points - past_count / past_points)) / 2)""",
        new_values="count_if(past_count = 0)",
        gone_values="count_if(new_count = 0)",
    )


def _past_and_new_counts(
    stored_histograms: DataFrame, datapoints: DataFrame
) -> DataFrame:
    entries = stored_histograms.select(*SERIES_KEYS, F.inline("accumulators")).filter(
        "count > 0"
    )
    historical_counts = entries.selectExpr(
        *SERIES_KEYS, "name", "count AS past", "0 AS new"
    )
    current_counts = filter_discrete_streams(datapoints).selectExpr(
        *SERIES_KEYS, "value AS name", "0L AS past", "1 AS new"
    )
    return summarize(
        historical_counts.unionByName(current_counts),
        [*SERIES_KEYS, "name"],
        past_count="sum(past)",
        new_count="sum(new)",
    )
