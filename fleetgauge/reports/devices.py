"""Device reports: current state, inventory, identifiers and reporting gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.clock import floor_to_interval, interval_index
from fleetgauge.functions.numbers import matches_fully, to_decimal
from fleetgauge.operators import timeline
from fleetgauge.operators.components import connected_components
from fleetgauge.operators.datapoints import (
    BY_DEVICE,
    WEAK_DBM,
    with_date_epoch,
    filter_with_device_and_epoch,
    aggregate_readings,
    get_non_null_datapoints,
)
from fleetgauge.operators.joins import skew_aware_join, prefilter_by_keys
from fleetgauge.operators.rows import with_columns, with_columns_once, summarize
from fleetgauge.periods import DAY, HOUR, Period, validate_epoch
from fleetgauge.schema import (
    CHANNEL_KEYS,
    COVERAGE,
    DEVICE_KEYS,
    IDENTIFIER_STREAMS,
    INVENTORY_STREAMS,
    LOCATION,
    PRESENCE,
)
from fleetgauge.session import reliable_checkpoint

REGISTER_STREAMS = (COVERAGE, PRESENCE, LOCATION, *INVENTORY_STREAMS)
_IDENTIFIER_KEYS = ("datastream_id", "value")


def register(
    datapoints: DataFrame, as_of: int, streams: Sequence[str] = REGISTER_STREAMS
) -> DataFrame:
    """Return one wide row per device with its latest organization, channel and stream values up to ``as_of``."""
    filtered = with_date_epoch(
        filter_with_device_and_epoch(datapoints).filter(
            f"date.epoch <= {validate_epoch(as_of, 'as_of')}L"
        )
    )
    # Pre-aggregate to a few rows per device to keep the pivot cheap.
    is_requested_value = F.isnotnull("value") & F.col("datastream_id").isin(*streams)
    latest_per_stream = summarize(
        with_columns(
            filtered, stream=F.when(is_requested_value, F.col("datastream_id"))
        ),
        [*BY_DEVICE, "stream"],
        row=F.max(F.struct("date_epoch", "point_id", *CHANNEL_KEYS, "value")),
    )
    value_aggs = {
        name: F.max(F.when(F.col("stream") == name, F.col("row.value")))
        for name in streams
    }
    channel_aggs = {name: f"max(row).{name}" for name in CHANNEL_KEYS}
    return summarize(
        latest_per_stream,
        BY_DEVICE,
        **channel_aggs,
        last_epoch="max(row).date_epoch",
        **value_aggs,
    )


def inventory_history(
    datapoints: DataFrame, streams: Sequence[str] = INVENTORY_STREAMS
) -> DataFrame:
    """Collapse repeated inventory reports into numbered versions, each valid until the next starts (SCD Type 2)."""
    keys = [*BY_DEVICE, "datastream_id"]
    value_runs = timeline.find_state_runs(
        timeline.deduplicate_by_timestamp(
            get_non_null_datapoints(filter_with_device_and_epoch(datapoints), *streams),
            keys,
            ["value"],
        ),
        keys,
        "value",
    )
    versions = timeline.with_running_aggregates(
        with_columns(value_runs, one="1"),
        keys,
        {"version": timeline.total("one")},
        "first_epoch",
    )
    return versions.selectExpr(
        *keys,
        "version",
        "value",
        "first_epoch AS valid_from",
        "next_epoch AS valid_to",
        "length AS reports",
    )


def channel_moves(datapoints: DataFrame, period: Period) -> DataFrame:
    """Return each change of a device's channel or organization, with the time it last used the old one.

    Rows with a null or empty key are invalid and do not count as moves.
    """
    valid_datapoints = with_date_epoch(
        period.select(datapoints).filter(
            " AND ".join(f"{key} != ''" for key in DEVICE_KEYS)
        )
    )
    # Few devices change channel, so filter to those before sorting their timelines.
    channel_counts = summarize(
        valid_datapoints.select(*BY_DEVICE, *CHANNEL_KEYS).distinct(),
        BY_DEVICE,
        homes="count(*)",
    )
    moved_datapoints = prefilter_by_keys(
        valid_datapoints,
        reliable_checkpoint(channel_counts.filter("homes > 1")),
        BY_DEVICE,
    )
    channel_history = timeline.deduplicate_by_timestamp(
        with_columns(moved_datapoints, home=F.struct(*CHANNEL_KEYS)),
        BY_DEVICE,
        ["home"],
    )
    channel_runs = timeline.find_state_runs(channel_history, BY_DEVICE, "home")
    return channel_runs.filter("next_epoch IS NOT NULL").selectExpr(
        *BY_DEVICE,
        "last_epoch AS left_epoch",
        "next_epoch AS arrived_epoch",
        *(f"home.{key} AS from_{key}" for key in CHANNEL_KEYS),
        *(f"next_state.{key} AS to_{key}" for key in CHANNEL_KEYS),
    )


def reporting_gaps(
    datapoints: DataFrame, period: Period, longer_than: int = 6 * HOUR
) -> DataFrame:
    """Return each device's reporting gaps over ``longer_than`` ms, flagged ``ongoing`` if it hasn't reported since."""
    # A qualifying gap cannot fit inside a time bucket of that length, so only each bucket's min and max epochs matter.
    bucket_bounds = summarize(
        filter_with_device_and_epoch(period.select(datapoints)),
        [*BY_DEVICE, interval_index("date.epoch", longer_than)],
        first="min(date.epoch)",
        start_epoch="max(date.epoch)",
    )
    gaps = with_columns(
        bucket_bounds,
        next=F.lead("first").over(Window.partitionBy(*BY_DEVICE).orderBy("first")),
    )
    gap_end_sql = f"coalesce(next, {period.last}L)"
    return gaps.selectExpr(
        *BY_DEVICE,
        "start_epoch",
        f"{gap_end_sql} AS end_epoch",
        f"{gap_end_sql} - start_epoch AS gap_ms",
        "next IS NULL AS ongoing",
    ).filter(F.col("gap_ms") > longer_than)


def delivery_completeness(datapoints: DataFrame, period: Period) -> DataFrame:
    """Return the ``reports`` count per device and day, and the share missing relative to its ``usual`` count.

    Reports are deduplicated by stream and timestamp so duplicates cannot mask data loss. Only full days in the period
    count, starting from the device's first active day. ``usual`` is the median count over days with any reports.
    """
    start = -(-period.first // DAY) * DAY
    end = (period.last + 1) // DAY * DAY
    filtered = with_date_epoch(
        filter_with_device_and_epoch(datapoints).filter(
            f"date.epoch >= {start}L AND date.epoch < {end}L"
        )
    )
    distinct_reports = filtered.select(
        *BY_DEVICE, "datastream_id", "date_epoch"
    ).distinct()
    daily_counts = summarize(
        distinct_reports,
        [*BY_DEVICE, floor_to_interval("date_epoch", DAY).alias("day")],
        reports="count(*)",
    )
    counts_by_day_sql = "map_from_entries(collect_list(struct(day, reports)))"
    baselines = summarize(
        daily_counts,
        BY_DEVICE,
        since="min(day)",
        usual="median(reports)",
        by_day=counts_by_day_sql,
    )
    device_days = with_columns(
        baselines, day_start=f"explode(sequence(since, {end - DAY}L, {DAY}L))"
    )
    return with_columns(
        device_days, reports="coalesce(by_day[day_start], 0)"
    ).selectExpr(
        *BY_DEVICE,
        "day_start",
        "reports",
        "usual",
        "greatest(1 - reports / usual, 0D) AS missing_share",
    )


def firmware_adoption(datapoints: DataFrame, period: Period) -> DataFrame:
    """Return the count and share of devices on each firmware version at the end of each day of the period."""
    daily_firmware = summarize(
        get_non_null_datapoints(
            filter_with_device_and_epoch(period.select(datapoints)), "firmware"
        ),
        [*BY_DEVICE, floor_to_interval("date_epoch", DAY).alias("day")],
        firmware="max_by(value, struct(date_epoch, point_id))",
    )
    next_report_day = F.lead("day").over(Window.partitionBy(*BY_DEVICE).orderBy("day"))
    validity_intervals = with_columns(
        daily_firmware, until=F.coalesce(next_report_day - 1, F.lit(period.last))
    )
    device_days = with_columns(
        validity_intervals, day_start=f"explode(sequence(day, until, {DAY}L))"
    )
    version_counts = summarize(
        device_days, ["day_start", "firmware"], devices="count(*)"
    )
    daily_totals = summarize(version_counts, ["day_start"], fleet="sum(devices)")
    return version_counts.join(daily_totals, "day_start").selectExpr(
        "day_start", "firmware", "devices", "devices / fleet AS share"
    )


def coverage_by_equipment(
    datapoints: DataFrame, weak_below: float = WEAK_DBM
) -> DataFrame:
    """Aggregate coverage by the device's manufacturer and firmware at the time of each reading."""
    equipment_streams = ("manufacturer", "firmware")
    parsed = with_columns_once(
        get_non_null_datapoints(
            filter_with_device_and_epoch(datapoints), COVERAGE, *equipment_streams
        ),
        reading=F.when(F.col("datastream_id") == COVERAGE, to_decimal("value")),
    )
    equipment_aggs = {
        name: f"max_by(value, IF(datastream_id = '{name}', point_id, NULL))"
        for name in equipment_streams
    }
    per_timestamp = reliable_checkpoint(
        aggregate_readings(
            parsed, weak=F.count_if(F.col("reading") < weak_below), **equipment_aggs
        )
    )
    return summarize(
        timeline.with_running_aggregates(
            per_timestamp,
            BY_DEVICE,
            {name: timeline.last_non_null(name) for name in equipment_streams},
        ).filter("count > 0"),
        equipment_streams,
        readings="sum(count)",
        devices="count(DISTINCT device_id)",
        avg="sum(total) / sum(count)",
        weak_share="sum(weak) / sum(count)",
    )


def shared_identifiers(datapoints: DataFrame, period: Period) -> DataFrame:
    """Return the modem and SIM identifiers reported by more than one device.

    ``overlapping`` distinguishes a cloned identifier, used by two devices concurrently, from a reassigned one.
    """
    usage_intervals = summarize(
        _filter_identifiers(period.select(datapoints)),
        [*_IDENTIFIER_KEYS, *BY_DEVICE],
        points="count(*)",
        since="min(date_epoch)",
        last="max(struct(date_epoch, point_id, device_id))",
    )
    intervals_by_start = summarize(
        usage_intervals,
        [*_IDENTIFIER_KEYS, "since"],
        devices="count(*)",
        points="sum(points)",
        until="max(last).date_epoch",
        last="max(last)",
    )
    running_aggs = {"in_use_until": timeline.running_max("until")}
    with_prior_end = timeline.with_running_aggregates(
        intervals_by_start, _IDENTIFIER_KEYS, running_aggs, "since", inclusive=False
    )
    return summarize(
        with_prior_end,
        _IDENTIFIER_KEYS,
        devices="sum(devices)",
        points="sum(points)",
        overlapping="count_if(devices > 1 OR since <= in_use_until) > 0",
        last_device="max(last).device_id",
    ).filter("devices > 1")


def sim_swaps(datapoints: DataFrame, period: Period) -> DataFrame:
    """Return each SIM change per device, with the device and time of the old SIM's next report, if any.

    Empty and all-zero ICCs are ignored as placeholders. Reports with the same device and timestamp are deduplicated
    to the last stored key. If several devices report the old SIM at the same time, the lowest device ID is used.
    """
    sim_reports = (
        get_non_null_datapoints(period.select(datapoints), "icc")
        .filter("device_id != ''")
        .filter(~matches_fully("value", "0*+"))
    )
    sim_history = reliable_checkpoint(
        timeline.deduplicate_by_timestamp(sim_reports, BY_DEVICE, ["value"])
    )
    closed_runs = timeline.find_state_runs(sim_history, BY_DEVICE, "value").filter(
        "next_epoch IS NOT NULL"
    )
    swaps = reliable_checkpoint(
        closed_runs.selectExpr(
            *BY_DEVICE, "value", "last_epoch AS date_epoch", "next_state", "next_epoch"
        )
    )
    sim_devices = summarize(
        sim_history, ["value", "date_epoch"], holder="min(device_id)"
    )
    next_reports = timeline.with_next(sim_devices, ["value"], ["holder", "date_epoch"])
    matched_reports = reliable_checkpoint(
        prefilter_by_keys(next_reports, swaps, ["value", "date_epoch"])
    )
    return skew_aware_join(
        swaps,
        matched_reports,
        ["value", "date_epoch"],
        spread_by="device_id",
        how="left",
    ).selectExpr(
        *BY_DEVICE,
        "value AS old_icc",
        "next_state AS new_icc",
        "date_epoch AS last_epoch",
        "next_epoch AS swapped_epoch",
        "next_holder AS next_device_id",
        "next_date_epoch AS next_epoch",
    )


def identity_clusters(datapoints: DataFrame) -> DataFrame:
    """Group devices into connected components by shared identifiers, ignoring all-zero placeholders."""
    valid_identifiers = _filter_identifiers(datapoints).filter(
        ~matches_fully("value", "0++")
    )
    device_identifiers = reliable_checkpoint(
        valid_identifiers.select(*_IDENTIFIER_KEYS, *BY_DEVICE).distinct()
    )
    # Linking each device to the identifier's lowest device ID connects them all with one edge per device.
    shared = summarize(
        device_identifiers, _IDENTIFIER_KEYS, first="min(device_id)", holders="count(*)"
    ).filter("holders > 1")
    edges = skew_aware_join(
        device_identifiers,
        reliable_checkpoint(shared),
        _IDENTIFIER_KEYS,
        spread_by="device_id",
    ).select(*BY_DEVICE, "first")
    clusters = connected_components(
        device_identifiers.select(*BY_DEVICE).distinct(), edges.distinct()
    )
    return clusters.toDF(*BY_DEVICE, "cluster_id", "cluster_size")


def _filter_identifiers(datapoints: DataFrame) -> DataFrame:
    return get_non_null_datapoints(datapoints, *IDENTIFIER_STREAMS).filter(
        "device_id != '' AND value != ''"
    )
