"""Statistics for continuous streams and histograms for discrete ones, computed in a single scan.

``aggregate_datapoints`` reduces datapoints to one row per continuous series and one per value of a
discrete series. Partial aggregation runs before the shuffle, and the values of a hot series go to
different tasks. The other functions format these aggregates as documents.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import to_decimal
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.schema import CONTINUOUS_STREAMS, SERIES_KEYS

_ACCUMULATORS_SQL = (
    "IF(continuous, NULL, sort_array(collect_list(struct(name, points AS count))))"
)


def aggregate_datapoints(
    datapoints: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    continuous_streams: Sequence[str] = CONTINUOUS_STREAMS,
    text_extremes: bool = False,
) -> DataFrame:
    """Aggregate datapoints by ``keys`` and, for discrete streams, by value (``name``).

    ``points`` counts rows and ``present`` counts non-null values. For continuous streams, ``numbers``
    counts the numeric values, over which ``avg``, ``stddev``, ``max`` and ``min`` are computed.
    ``text_extremes`` selects the min and max lexicographically, matching legacy documents.
    """
    flagged = with_columns(
        datapoints, continuous=F.col("datastream_id").isin(*continuous_streams)
    )
    typed = with_columns(
        flagged,
        name="IF(continuous, NULL, value)",
        number=F.when(F.col("continuous"), to_decimal("value")),
    )
    min_max_aggs = {
        agg: (
            to_decimal(F.expr(f"{agg}(IF(continuous, value, NULL))"))
            if text_extremes
            else f"{agg}(number)"
        )
        for agg in ("max", "min")
    }
    return summarize(
        typed,
        [*keys, "continuous", "name"],
        points="count(*)",
        present="count(value)",
        numbers="count(number)",
        avg="avg(number)",
        stddev="stddev_samp(number)",
        **min_max_aggs,
    )


def documents(aggregates: DataFrame) -> DataFrame:
    """Build one document per series, with nested ``stats`` if continuous or sorted ``accumulators`` if discrete.

    A document contains every distinct value of its series. If the cardinality is too high for one
    row, read the histogram from the aggregates instead.
    """
    stats_sql = """IF(continuous, struct(
        max(present) AS count, max(avg) AS avg, max(stddev) AS stddev, max(max) AS max, max(min) AS min
    ), NULL)"""
    valid = aggregates.filter("datastream_id IS NOT NULL")
    return summarize(
        valid,
        [*SERIES_KEYS, "continuous"],
        stats=stats_sql,
        accumulators=_ACCUMULATORS_SQL,
    ).drop("continuous")


def build_keyed_documents(aggregates: DataFrame) -> DataFrame:
    """Build one document per series, with its keys nested under ``_id``. ``count`` includes null values."""
    grouped = summarize(
        aggregates,
        [*SERIES_KEYS, "continuous"],
        count="IF(continuous, sum(points), NULL)",
        avg="max(avg)",
        max="max(max)",
        min="max(min)",
        accumulators=_ACCUMULATORS_SQL,
    )
    return grouped.select(
        F.struct(*SERIES_KEYS).alias("_id"),
        "count",
        "avg",
        "max",
        "min",
        "accumulators",
    )


def compute_stats(
    aggregates: DataFrame, keys: Sequence[str], **measures: str
) -> DataFrame:
    """Return each key's datapoint count, plus ``avg``, ``max`` and ``min`` if continuous, else ``distinct_values``."""
    return summarize(
        aggregates,
        [*keys, "continuous"],
        points="sum(points)",
        avg="max(avg)",
        max="max(max)",
        min="max(min)",
        distinct_values="IF(continuous, NULL, count(*))",
        **measures,
    ).drop("continuous")


def flatten_documents(df: DataFrame) -> DataFrame:
    """Flatten each document's ``stats`` struct into top-level columns."""
    return df.select(*SERIES_KEYS, "stats.*", "accumulators")
