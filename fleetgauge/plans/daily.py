"""Incrementally maintained daily analytics.

No column reliably identifies new rows: a row may have a future timestamp, or be cloned or restored
with its original ``stored_ms``. Each run therefore records its processed keys as bitmaps, along with
a watermark of its position in the store, so the next run only needs to scan later writes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.clock import floor_to_interval
from fleetgauge.operators.analytics import compute_stats, aggregate_datapoints
from fleetgauge.operators.joins import prefilter_by_keys, filter_by_values
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.periods import DAY, validate_epoch
from fleetgauge.schema import (
    BIGINT,
    BOOLEAN,
    DATAPOINT_SCHEMA,
    DOUBLE,
    INT,
    SERIES_KEYS,
    SERIES_KEY_SCHEMA,
    STRING,
    build_schema,
)
from fleetgauge.sinks.folders import require_disjoint_paths
from fleetgauge.sinks.tables import APPEND, Table
from fleetgauge.sources.store import Source, plain_files_fingerprint, store_table

SERIES_DAY_KEYS = (*SERIES_KEYS, "day_start")
_STATS_SCHEMA = build_schema(
    SERIES_KEY_SCHEMA,
    day_start=BIGINT,
    points=BIGINT,
    avg=DOUBLE,
    max=DOUBLE,
    min=DOUBLE,
)
DAILY_STATS_SCHEMA = build_schema(_STATS_SCHEMA, distinct_values=BIGINT, last_run=INT)
# Each row is either a partial aggregate or a processed-key bitmap for 64 consecutive keys. One write commits both kinds.
DAILY_AGGREGATE_SCHEMA = build_schema(
    _STATS_SCHEMA,
    continuous=BOOLEAN,
    name=STRING,
    numbers=BIGINT,
    run=INT,
    key_group=BIGINT,
    counted=BIGINT,
)

# A run's name encodes its number and watermark: the store version and a fingerprint of its plain files.
_INITIAL_WATERMARK = "0_none"


def refresh_daily(
    spark: SparkSession, source: Source, target: str, stored_before: int | None = None
) -> DataFrame:
    """Merge unprocessed datapoints into the statistics per series and day.

    Older rows may already have been archived. A run appends partial aggregates of the new rows to
    ``<target>/tallies``, then upserts the affected series-days into ``<target>/days``, which is
    returned. A run interrupted between the two steps is completed by the next. Each ``point_id`` is
    counted once, as first seen. If ``stored_before`` is set, rows not stored before it are deferred to a later run.
    """
    require_disjoint_paths(spark, source=source, target=target)
    aggregates_table = Table(
        spark,
        f"{target}/tallies",
        DAILY_AGGREGATE_SCHEMA,
        order=["day_start", "key_group"],
    )
    stats_table = Table(
        spark, f"{target}/days", DAILY_STATS_SCHEMA, key=SERIES_DAY_KEYS
    )
    runs = aggregates_table.batches()
    previous_watermark = runs[-1].name.partition("_")[2] if runs else _INITIAL_WATERMARK
    candidates, watermark = _read_since_watermark(spark, source, previous_watermark)
    if stored_before is not None:
        candidates = candidates.filter(
            F.col("stored_ms") < validate_epoch(stored_before, "stored_before")
        )
        watermark = previous_watermark
    new_rows = with_columns(
        candidates.filter("datastream_id IS NOT NULL AND date.epoch IS NOT NULL"),
        day_start=floor_to_interval("date.epoch", DAY),
        key_group="shiftright(point_id, 6)",
        key_bit="shiftleft(1L, int(point_id & 63))",
    )
    if runs:
        _recompute_daily_stats(aggregates_table, stats_table, runs[-1].name)
        new_rows = _exclude_already_counted(new_rows, aggregates_table.read())
    key_bitmaps = summarize(new_rows, ["key_group"], counted="bit_or(key_bit)")
    run_number = len(runs) + 1
    batch_rows = aggregate_datapoints(new_rows, SERIES_DAY_KEYS).unionByName(
        key_bitmaps, allowMissingColumns=True
    )
    aggregates_table.append(
        with_columns(batch_rows, run=F.lit(run_number)),
        batch_name := f"{run_number}_{watermark}",
    )
    _recompute_daily_stats(aggregates_table, stats_table, batch_name)
    return stats_table.read()


def _read_since_watermark(
    spark: SparkSession, source: Source, watermark: str
) -> tuple[DataFrame, str]:
    """Return the datapoints written after ``watermark`` (possibly with earlier ones) and the updated watermark."""
    if isinstance(source, DataFrame):
        return source, watermark
    store = store_table(spark, source, DATAPOINT_SCHEMA)
    store.folder.required()
    previous_version, _, previous_fingerprint = watermark.partition("_")
    batches = store.batches()
    current_fingerprint = plain_files_fingerprint(store)
    new_batches = [batch for batch in batches if batch.number > int(previous_version)]
    current_version = batches[-1].number if batches else 0
    # If maintenance has removed a newer batch, its rows are in a rewrite and a full scan is required.
    is_incremental = previous_fingerprint == current_fingerprint and len(
        new_batches
    ) == current_version - int(previous_version)
    datapoints = (
        store.scan([batch for batch in new_batches if batch.kind == APPEND])
        if is_incremental
        else store.read()
    )
    return datapoints, f"{current_version}_{current_fingerprint}"


def _exclude_already_counted(candidates: DataFrame, aggregates: DataFrame) -> DataFrame:
    # Keys increase over time, so a range filter lets Parquet skip most of the bitmaps.
    min_group, max_group = candidates.agg(
        F.min("key_group"), F.max("key_group")
    ).first()
    key_bitmaps = summarize(
        aggregates.filter(F.col("key_group").between(min_group, max_group)),
        ["key_group"],
        counted="bit_or(counted)",
    )
    return candidates.join(key_bitmaps, "key_group", "left").filter(
        "coalesce(counted, 0) & key_bit = 0"
    )


def _recompute_daily_stats(
    aggregates_table: Table, stats_table: Table, batch_name: str
) -> None:
    """Recompute and upsert the series-days affected by the latest batch of partial aggregates."""
    if stats_table.has(batch_name):
        return
    aggregates = new_aggregates = aggregates_table.read_batch(batch_name).filter(
        "points > 0"
    )
    run_number = len(aggregates_table.batches())
    if run_number > 1:
        aggregates = summarize(
            prefilter_by_keys(
                filter_by_values(
                    aggregates_table.read().filter("points > 0"),
                    new_aggregates,
                    "day_start",
                ),
                new_aggregates,
                SERIES_DAY_KEYS,
            ),
            [*SERIES_DAY_KEYS, "continuous", "name"],
            points="sum(points)",
            avg="try_divide(sum(avg * numbers), sum(numbers))",
            max="max(max)",
            min="min(min)",
            run="max(run)",
        )
    stats_table.upsert(
        compute_stats(aggregates, SERIES_DAY_KEYS, last_run="max(run)").filter(
            F.col("last_run") == run_number
        ),
        batch_name,
    )
