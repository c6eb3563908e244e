"""Streaming jobs that maintain tables with one row per series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.analytics import documents, aggregate_datapoints
from fleetgauge.operators.datapoints import with_date_epoch
from fleetgauge.operators.joins import null_safe_join, filter_by_values
from fleetgauge.operators.rows import with_columns, max_row_per_key
from fleetgauge.periods import validate_epoch
from fleetgauge.schema import CONTINUOUS_STREAMS, SERIES_KEYS, SERIES_ANALYTIC_SCHEMA
from fleetgauge.session import cached
from fleetgauge.sinks.tables import Table
from fleetgauge.streaming.runner import (
    LiveJob,
    Progress,
    materialize_aggregation,
    upsert_changes,
)


def analyze_live(
    feed: DataFrame,
    target: str,
    progress: Progress,
    continuous: Sequence[str] = CONTINUOUS_STREAMS,
) -> LiveJob:
    """Incrementally update the statistics or histogram of each series.

    The state store holds one small entry per aggregate, never a whole histogram. The bins updated by
    a micro-batch are merged with the stored documents of only the affected series. The target's
    files are sorted by device, so a small batch reads only the pages that contain its devices.
    """
    table = Table(
        feed.sparkSession,
        target,
        SERIES_ANALYTIC_SCHEMA,
        key=SERIES_KEYS,
        order=["device_id"],
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        if not table.batches():
            table.upsert(documents(batch_df), batch_name)
            return
        with cached(batch_df) as updates_df:
            series_keys_df = (
                updates_df.filter("NOT continuous").select(*SERIES_KEYS).distinct()
            )
            existing_df = null_safe_join(
                filter_by_values(table.read(), series_keys_df, "device_id"),
                series_keys_df,
                SERIES_KEYS,
                "left_semi",
            )
            bins_df = existing_df.select(
                *SERIES_KEYS, F.inline("accumulators").alias("name", "points")
            )
            unchanged_df = null_safe_join(
                bins_df,
                updates_df.select(*SERIES_KEYS, "name"),
                [*SERIES_KEYS, "name"],
                "left_anti",
            )
            merged_df = updates_df.unionByName(
                with_columns(unchanged_df, continuous="false"), allowMissingColumns=True
            )
            table.upsert(documents(merged_df), batch_name)

    return upsert_changes(
        aggregate_datapoints(
            feed.filter("datastream_id IS NOT NULL"), SERIES_KEYS, continuous
        ),
        table,
        progress,
        write_batch,
    )


def track_last_values(
    feed: DataFrame, target: str, progress: Progress, as_of: int | None = None
) -> LiveJob:
    """Maintain the latest value of each series. A late-arriving datapoint never overwrites one with a later epoch.

    A future-dated datapoint from a skewed clock would block later updates, so epochs after ``as_of``
    are ignored. If ``as_of`` is omitted, the cutoff is the row's own ``stored_ms``.
    """
    cutoff_expr = "stored_ms" if as_of is None else f"{validate_epoch(as_of, 'as_of')}L"
    valid_df = with_date_epoch(feed).filter(
        f"datastream_id IS NOT NULL AND value IS NOT NULL AND date_epoch <= {cutoff_expr}"
    )
    columns = ["point_id", "date_epoch", "value"]
    latest_df = max_row_per_key(
        valid_df, SERIES_KEYS, ["date_epoch", "point_id"], columns, points="count(*)"
    )
    return materialize_aggregation(latest_df, SERIES_KEYS, target, progress)
