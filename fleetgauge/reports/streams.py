"""Summary reports on the streams and series in the store."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.analytics import compute_stats, aggregate_datapoints
from fleetgauge.operators.datapoints import filter_discrete_streams, filter_streams
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.periods import filter_after
from fleetgauge.schema import CONTINUOUS_STREAMS, KNOWN_STREAMS, SERIES_KEYS


def catalog(datapoints: DataFrame, window_after: int) -> DataFrame:
    """Return each stream's analytics classification and data volume, in total and after ``window_after``."""
    stream = F.col("datastream_id")
    return summarize(
        datapoints.filter(stream.isNotNull()),
        ["datastream_id"],
        kind=F.when(stream.isin(*CONTINUOUS_STREAMS), "continuous").otherwise(
            "discrete"
        ),
        known=stream.isin(*KNOWN_STREAMS),
        points="count(*)",
        window_points=F.count_if(F.col("date.epoch") > window_after),
        devices="count(DISTINCT device_id)",
        first_epoch="min(date.epoch)",
        last_epoch="max(date.epoch)",
    )


def value_counts(datapoints: DataFrame) -> DataFrame:
    """Return the histogram of each discrete series as one row per value, which scales to any cardinality."""
    return summarize(
        filter_discrete_streams(datapoints), [*SERIES_KEYS, "value"], count="count(*)"
    )


def dominant_values(datapoints: DataFrame) -> DataFrame:
    """Return each discrete series' most frequent value and the entropy of its values in bits."""
    return summarize(
        value_counts(datapoints.filter("value IS NOT NULL")),
        SERIES_KEYS,
        points="sum(count)",
        distinct_values="count(*)",
        top_value="min(struct(-count, value)).value",
        top_share="max(count) / sum(count)",
        # This form of the entropy formula avoids a second pass to divide by the series total.
        entropy="IF(count(*) = 1, 0D, log2(sum(count)) - sum(count * log2(count)) / sum(count))",
    )


def window_stats(
    datapoints: DataFrame,
    bounds: Mapping[str, int],
    streams: Sequence[str] = KNOWN_STREAMS,
) -> DataFrame:
    """Compute per-series statistics for several windows in one scan. ``bounds`` maps window names to lower bounds."""
    filtered = filter_streams(filter_after(datapoints, min(bounds.values())), streams)
    window_names = F.array(
        *(F.when(F.col("date.epoch") > bound, name) for name, bound in bounds.items())
    )
    keys = ["preset", *SERIES_KEYS]
    return compute_stats(
        aggregate_datapoints(
            with_columns(filtered, preset=F.explode(window_names)).filter(
                "preset IS NOT NULL"
            ),
            keys,
        ),
        keys,
    )


def compare_flavours(
    datapoints: DataFrame, main_after: int, keyed_after: int
) -> DataFrame:
    """Compare the per-series counts that the main and keyed analytics would produce, each with its own time bound."""
    epoch = F.col("date.epoch")
    stream = F.col("datastream_id")
    flagged = with_columns(
        filter_after(datapoints, min(main_after, keyed_after)).filter(
            stream.isNotNull()
        ),
        in_main=epoch > main_after,
        in_keyed=(epoch > keyed_after) & stream.isin(*KNOWN_STREAMS),
        counts_in_main=F.isnotnull("value") | ~stream.isin(*CONTINUOUS_STREAMS),
    )
    counts = summarize(
        flagged.filter("in_main OR in_keyed"),
        SERIES_KEYS,
        main_count="sum(IF(in_main, int(counts_in_main), NULL))",
        keyed_count="sum(IF(in_keyed, 1, NULL))",
    )
    status_sql = """CASE
        WHEN keyed_count IS NULL THEN 'only_main'
        WHEN main_count IS NULL THEN 'only_keyed'
        WHEN main_count = keyed_count THEN 'same'
        ELSE 'differs' END"""
    return with_columns(counts, status=status_sql)
