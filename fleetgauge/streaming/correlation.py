"""Detect devices that go down shortly after a weak signal reading.

A stream-stream join would emit every report-reading pair and, without a watermark, keep unbounded
state. Instead, both sides are appended to an evidence table, and each micro-batch recomputes
matches only for the affected time buckets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import interval_index
from fleetgauge.functions.numbers import to_decimal
from fleetgauge.operators import timeline
from fleetgauge.operators.datapoints import (
    BY_DEVICE,
    DOWN,
    WEAK_DBM,
    with_date_epoch,
    filter_streams,
    filter_with_device_and_epoch,
)
from fleetgauge.operators.joins import (
    salted_join,
    prefilter_by_keys,
    filter_by_values,
    salt_bitmask_sql,
)
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.periods import MINUTE, validate_duration
from fleetgauge.schema import BIGINT, COVERAGE, PRESENCE, STRING, build_schema
from fleetgauge.sinks.tables import Table
from fleetgauge.streaming.runner import LiveJob, Progress, for_each_batch

MATCH_SCHEMA = build_schema(
    point_id=BIGINT, device_id=STRING, down_epoch=BIGINT, weak_epoch=BIGINT
)
# point_id is set for DOWN reports and null for weak readings.
EVIDENCE_SCHEMA = build_schema(
    device_id=STRING, block=BIGINT, date_epoch=BIGINT, point_id=BIGINT
)


def match_down_after_weak(
    feed: DataFrame,
    target: str,
    progress: Progress,
    within: int = 30 * MINUTE,
    weak_below: float = WEAK_DBM,
) -> LiveJob:
    """Maintain a table of ``DOWN`` reports matched to the latest weak reading in the preceding ``within`` ms."""
    validate_duration(within, "within")
    spark = feed.sparkSession
    matches = Table(spark, target, MATCH_SCHEMA, key=["point_id"])
    evidence = Table(spark, f"{target}/_evidence", EVIDENCE_SCHEMA)

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        evidence.append(batch.distinct().sortWithinPartitions("block"), batch_name)
        candidates = new_events = evidence.read_batch(batch_name)
        if len(evidence.batches()) > 1:
            buckets = new_events.selectExpr(
                *BY_DEVICE, "explode(sequence(block - 1, block + 1)) AS block"
            ).distinct()
            candidates = prefilter_by_keys(
                filter_by_values(evidence.read(), buckets, "block"),
                buckets,
                [*BY_DEVICE, "block"],
            )
        matches.upsert(_find_matches(candidates, within), batch_name)

    is_down = F.expr(f"datastream_id = '{PRESENCE}' AND value = '{DOWN}'")
    is_weak = (F.col("datastream_id") == COVERAGE) & (to_decimal("value") < weak_below)
    events = with_columns(
        with_date_epoch(
            filter_streams(
                filter_with_device_and_epoch(feed), [COVERAGE, PRESENCE]
            ).filter(is_down | is_weak)
        ),
        block=interval_index("date_epoch", within),
        point_id=F.when(is_down, F.col("point_id")),
    )
    return LiveJob(
        [
            for_each_batch(
                events.select(*EVIDENCE_SCHEMA.names), process_batch, progress
            )
        ],
        matches.read,
    )


def _find_matches(evidence: DataFrame, within: int) -> DataFrame:
    """As-of join each ``DOWN`` report to the device's latest weak reading at most ``within`` ms earlier.

    Each time bucket (``block``) in ``evidence`` is either complete or absent, so any match found is correct.
    """
    join_keys = [*BY_DEVICE, "date_epoch"]
    reports = evidence.filter("point_id IS NOT NULL")
    readings = with_columns(
        evidence.filter("point_id IS NULL").select(*join_keys).distinct(),
        weak_epoch="date_epoch",
    )
    joined = timeline.as_of(
        summarize(reports, join_keys, shares=salt_bitmask_sql("point_id")),
        readings,
        BY_DEVICE,
        ["weak_epoch"],
    )
    matches = joined.filter(f"try_subtract(date_epoch, weak_epoch) <= {within}")
    return salted_join(reports, matches, join_keys, "point_id").withColumnRenamed(
        "date_epoch", "down_epoch"
    )
