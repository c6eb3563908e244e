"""Sessionize device activity, allowing late-arriving data to extend and merge sessions.

Spark's session windows require a watermark and therefore drop late rows. Here the target table holds
the state instead: each micro-batch is merged with the stored sessions within the maximum gap of it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.clock import interval_index
from fleetgauge.operators.datapoints import BY_DEVICE, filter_with_device_and_epoch
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.periods import MINUTE, validate_duration
from fleetgauge.schema import BIGINT, STRING, build_schema
from fleetgauge.session import cached
from fleetgauge.sinks.tables import Table
from fleetgauge.streaming.runner import LiveJob, Progress, for_each_batch

SESSION_SCHEMA = build_schema(
    device_id=STRING, start_epoch=BIGINT, end_epoch=BIGINT, points=BIGINT
)


def track_sessions(
    feed: DataFrame, target: str, progress: Progress, max_gap: int = 30 * MINUTE
) -> LiveJob:
    """Maintain per-device sessions, in which consecutive datapoints are at most ``max_gap`` ms apart."""
    validate_duration(max_gap, "max_gap")
    table = Table(
        feed.sparkSession,
        target,
        SESSION_SCHEMA,
        key=[*BY_DEVICE, "start_epoch"],
        order=["end_epoch", *BY_DEVICE],
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        if not table.version():
            table.upsert(
                _merge_sessions(_preaggregate_sessions(batch_df, max_gap), max_gap),
                batch_name,
                delete_where="absorbed",
            )
            return
        with cached(_preaggregate_sessions(batch_df, max_gap)) as partial_sessions_df:
            sessions_df = partial_sessions_df.unionByName(
                _find_candidate_sessions(table.read(), partial_sessions_df, max_gap)
            )
            table.upsert(
                _merge_sessions(sessions_df, max_gap),
                batch_name,
                delete_where="absorbed",
            )

    return LiveJob(
        [
            for_each_batch(
                filter_with_device_and_epoch(feed).select(*BY_DEVICE, "date.epoch"),
                write_batch,
                progress,
            )
        ],
        table.read,
    )


def _preaggregate_sessions(batch_df: DataFrame, max_gap: int) -> DataFrame:
    """Pre-aggregate by device and ``max_gap`` ms bucket to reduce the shuffle; rows in a bucket share a session."""
    return summarize(
        batch_df,
        [*BY_DEVICE, interval_index("epoch", max_gap).alias("block")],
        start_epoch="min(epoch)",
        end_epoch="max(epoch)",
        points="count(*)",
        is_new="true",
    ).drop("block")


def _find_candidate_sessions(
    existing_df: DataFrame, partial_sessions_df: DataFrame, max_gap: int
) -> DataFrame:
    """Return stored sessions that may merge with the partial sessions, skipping files too old to match."""
    lower_bound_expr = f"try_subtract(min(start_epoch), {max_gap})"
    upper_bound_expr = f"try_add(max(end_epoch), {max_gap})"
    if (
        min_end_epoch := partial_sessions_df.selectExpr(lower_bound_expr).first()[0]
    ) is not None:
        existing_df = existing_df.filter(F.col("end_epoch") >= min_end_epoch)
    bounds_df = summarize(
        partial_sessions_df, BY_DEVICE, since=lower_bound_expr, until=upper_bound_expr
    )
    candidates_df = existing_df.join(bounds_df, list(BY_DEVICE)).filter(
        "(end_epoch < since OR start_epoch > until) IS NOT TRUE"
    )
    return with_columns(candidates_df.select(*SESSION_SCHEMA.names), is_new="false")


def _merge_sessions(sessions_df: DataFrame, max_gap: int) -> DataFrame:
    """Merge sessions and return the new or updated ones, plus superseded stored sessions flagged as ``absorbed``."""
    device_window = Window.partitionBy(*BY_DEVICE).orderBy("start_epoch", "is_new")
    prev_max_end = F.max("end_epoch").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = with_columns(
        sessions_df,
        opens=F.coalesce(
            F.try_subtract("start_epoch", prev_max_end) > max_gap, F.lit(True)
        ),
    )
    sessionized_df = with_columns(
        flagged_df,
        session=F.max(F.when(F.col("opens"), F.col("start_epoch"))).over(device_window),
    )
    session_window = Window.partitionBy(*BY_DEVICE, "session")
    merged_df = with_columns(
        sessionized_df,
        end_epoch=F.max("end_epoch").over(session_window),
        points=F.sum("points").over(session_window),
        changed=F.max("is_new").over(session_window),
        absorbed="NOT is_new AND start_epoch > session",
    )
    return merged_df.filter("absorbed OR opens AND changed")
