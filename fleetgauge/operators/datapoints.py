"""Typed views of the datapoint store: flattened rows, readings, presence reports and positions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import geo
from fleetgauge.functions.numbers import is_decimal
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.schema import CONTINUOUS_STREAMS, COVERAGE, LOCATION

# Timelines are keyed by device only, so they continue when a device changes channel.
BY_DEVICE = ("device_id",)
# Readings below this threshold (in dBm) count as a weak signal.
WEAK_DBM = -100.0
# Presence states for reachable and unreachable devices.
UP, DOWN = "UP", "DOWN"


def with_date_epoch(datapoints: DataFrame) -> DataFrame:
    """Copy ``date.epoch`` into a top-level ``date_epoch`` column."""
    return datapoints.selectExpr("*", "date.epoch AS date_epoch")


def filter_streams(datapoints: DataFrame, streams: Sequence[str]) -> DataFrame:
    """Filter datapoints to the given streams, matching names exactly."""
    return datapoints.filter(F.col("datastream_id").isin(*streams))


def filter_discrete_streams(df: DataFrame) -> DataFrame:
    """Keep rows whose stream is non-null and not continuous."""
    return df.filter(~F.col("datastream_id").isin(*CONTINUOUS_STREAMS))


def filter_with_device_and_epoch(datapoints: DataFrame) -> DataFrame:
    """Keep datapoints with a non-null device and epoch, both of which timelines require."""
    return datapoints.filter("device_id IS NOT NULL AND date.epoch IS NOT NULL")


def get_non_null_datapoints(datapoints: DataFrame, *streams: str) -> DataFrame:
    """Return the given streams' datapoints that have a non-null value, adding ``date_epoch``."""
    return with_date_epoch(
        filter_streams(datapoints, streams).filter("value IS NOT NULL")
    )


def get_numeric_readings(datapoints: DataFrame, stream: str = COVERAGE) -> DataFrame:
    """Return a stream's numeric datapoints, adding ``date_epoch`` and the parsed value as ``reading``."""
    numeric = filter_streams(datapoints, [stream]).filter(is_decimal("value"))
    return numeric.selectExpr(
        "*", "date.epoch AS date_epoch", "try_cast(value AS DOUBLE) AS reading"
    )


def aggregate_readings(readings_df: DataFrame, **measures: str | Column) -> DataFrame:
    """Aggregate readings by device and timestamp into ``count``, ``total``, ``least`` and any extra ``measures``."""
    base_aggs = {
        "count": "count(reading)",
        "total": "sum(reading)",
        "least": "min(reading)",
    }
    return summarize(readings_df, [*BY_DEVICE, "date_epoch"], **base_aggs, **measures)


def get_valid_positions(datapoints: DataFrame) -> DataFrame:
    """Return location datapoints with valid coordinates, adding ``date_epoch``, ``lat`` and ``lon``."""
    valid = get_non_null_datapoints(datapoints, LOCATION).filter(
        geo.is_valid_position("value")
    )
    return with_columns(
        valid, lat=geo.parse_latitude("value"), lon=geo.parse_longitude("value")
    )
