"""Geospatial reports on device movement and coverage by location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import geo
from fleetgauge.functions.clock import floor_to_interval
from fleetgauge.functions.numbers import to_decimal
from fleetgauge.operators import timeline
from fleetgauge.operators.components import connected_components
from fleetgauge.operators.datapoints import (
    BY_DEVICE,
    filter_with_device_and_epoch,
    get_valid_positions,
    aggregate_readings,
    get_numeric_readings,
    get_non_null_datapoints,
)
from fleetgauge.operators.joins import split_hot_keys
from fleetgauge.operators.nearest import find_nearest_neighbours
from fleetgauge.operators.ranks import compute_percentiles
from fleetgauge.operators.rows import with_columns, with_columns_once, summarize
from fleetgauge.operators.visits import with_anchors
from fleetgauge.periods import DAY, HOUR, MINUTE
from fleetgauge.schema import COVERAGE, LOCATION
from fleetgauge.session import reliable_checkpoint

CELLS_PER_DEGREE = 64
_CELL_KEYS = ("cell_lat", "cell_lon")
# A cell ID is cell_lat * _CELL_ROW_STRIDE + cell_lon + _CELL_ROW_STRIDE / 2, which sorts like (cell_lat, cell_lon).
# The stride far exceeds the longitude range, so the ends of consecutive grid rows never have adjacent IDs.
_CELL_ROW_STRIDE = 2**32


def daily_distance(datapoints: DataFrame) -> DataFrame:
    """Sum the kilometres between consecutive positions per device and UTC day. Each leg counts on the day it ends."""
    legs = with_columns(
        _add_leg_distances(_deduplicate_positions(datapoints)),
        km="coalesce(km, 0D)",
        day_start=floor_to_interval("date_epoch", DAY),
    )
    return summarize(
        legs,
        [*BY_DEVICE, "day_start"],
        positions="count(*)",
        km="sum(km)",
        longest_km="max(km)",
    )


def position_jumps(
    datapoints: DataFrame, above_kmh: float = 300.0, above_km: float = 1.0
) -> DataFrame:
    """Return legs with an implausible speed, which indicate a bad position fix or two devices sharing an ID.

    Legs up to ``above_km`` are ignored as receiver jitter, regardless of speed.
    """
    legs = _add_leg_distances(_deduplicate_positions(datapoints)).selectExpr(
        *BY_DEVICE,
        "previous_date_epoch AS from_epoch",
        "date_epoch AS to_epoch",
        "km",
        f"km * {HOUR} / try_subtract(date_epoch, previous_date_epoch) AS kmh",
    )
    return legs.filter((F.col("km") > above_km) & (F.col("kmh") > above_kmh))


def stops(
    datapoints: DataFrame, within_km: float = 0.2, at_least: int = 30 * MINUTE
) -> DataFrame:
    """Return stops where a device stayed ``within_km`` of one point for ``at_least`` ms, each with its preceding trip.

    A trip covers all positions since the end of the previous stop. Trip columns are null for a device's first stop.
    """
    regular_positions, hot_key_positions = split_hot_keys(
        reliable_checkpoint(_deduplicate_positions(datapoints)), BY_DEVICE
    )
    visits = summarize(
        _add_anchor_and_odometer(regular_positions, within_km, short=True).unionByName(
            _add_anchor_and_odometer(hot_key_positions, within_km, short=False)
        ),
        [*BY_DEVICE, "anchor.date_epoch", "anchor.lat", "anchor.lon"],
        end_epoch="max(date_epoch)",
        positions="count(*)",
        arrived_km="min(odometer)",
        left_km="max(odometer)",
    )
    long_visits = reliable_checkpoint(
        visits.filter(F.try_subtract("end_epoch", "date_epoch") >= at_least)
    )
    return timeline.with_previous(
        long_visits, BY_DEVICE, ["end_epoch", "left_km"]
    ).selectExpr(
        *BY_DEVICE,
        "date_epoch AS start_epoch",
        "end_epoch",
        "lat AS latitude",
        "lon AS longitude",
        "positions",
        "try_subtract(date_epoch, previous_end_epoch) AS trip_ms",
        "arrived_km - previous_left_km AS trip_km",
    )


def neighbour_comparison(datapoints: DataFrame, neighbours: int = 5) -> DataFrame:
    """Compare each device's mean coverage with its nearest neighbours' to separate device faults from poor locations.

    A device's site is its median latitude and median longitude.
    """
    filtered = filter_with_device_and_epoch(datapoints)
    coordinates = get_valid_positions(filtered).selectExpr(
        "point_id", *BY_DEVICE, "posexplode(array(lat, lon)) AS (axis, degrees)"
    )
    medians = compute_percentiles(
        reliable_checkpoint(coordinates),
        [*BY_DEVICE, "axis"],
        "degrees",
        {"median": 0.5},
    )
    median_positions = summarize(
        medians, BY_DEVICE, lat="min_by(median, axis)", lon="max_by(median, axis)"
    )
    sites = reliable_checkpoint(
        median_positions.join(
            summarize(get_numeric_readings(filtered), BY_DEVICE, avg="avg(reading)"),
            "device_id",
        )
    )
    neighbour_stats = summarize(
        find_nearest_neighbours(sites, "device_id", neighbours),
        BY_DEVICE,
        neighbours="sort_array(collect_list(struct(metres, neighbour.device_id))).device_id",
        reach_m="max(metres)",
        neighbour_avg="avg(neighbour.avg)",
    )
    comparison = with_columns(
        sites.join(neighbour_stats, "device_id", "left"),
        neighbours="coalesce(neighbours, array())",
        shift="avg - neighbour_avg",
    )
    return comparison.withColumnsRenamed({"lat": "latitude", "lon": "longitude"})


def coverage_map(
    datapoints: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Aggregate coverage per grid cell, assigning each reading to its device's last known position."""
    is_valid_location = (F.col("datastream_id") == LOCATION) & geo.is_valid_position(
        "value"
    )
    position = F.struct(
        "point_id",
        geo.parse_latitude("value").alias("lat"),
        geo.parse_longitude("value").alias("lon"),
    )
    parsed = with_columns_once(
        get_non_null_datapoints(
            filter_with_device_and_epoch(datapoints), COVERAGE, LOCATION
        ),
        reading=F.when(F.col("datastream_id") == COVERAGE, to_decimal("value")),
        fix=F.when(is_valid_location, position),
    )
    cell_aggs = {
        f"cell_{axis}": f"max_by(int(floor(fix.{axis} * {cells_per_degree})), fix.point_id)"
        for axis in ("lat", "lon")
    }
    # Read both streams in one scan. The forward fill then reads this much smaller checkpoint twice.
    per_timestamp = reliable_checkpoint(aggregate_readings(parsed, **cell_aggs))
    forward_filled = timeline.with_running_aggregates(
        per_timestamp,
        BY_DEVICE,
        {name: timeline.last_non_null(name) for name in _CELL_KEYS},
    )
    return summarize(
        forward_filled.filter("cell_lat IS NOT NULL AND count > 0"),
        _CELL_KEYS,
        readings="sum(count)",
        devices="count(DISTINCT device_id)",
        avg="sum(total) / sum(count)",
        min="min(least)",
    )


def weak_zones(cells: DataFrame, poor_below: float = -90.0) -> DataFrame:
    """Merge the weak cells of a ``coverage_map`` into zones connected by shared sides or corners.

    Each zone is identified by the cell with the lowest ID.
    """
    weak_cells = cells.filter(F.round("avg", 6) < poor_below)
    nodes = reliable_checkpoint(
        weak_cells.selectExpr(
            f"cell_lat * {_CELL_ROW_STRIDE}L + cell_lon + {_CELL_ROW_STRIDE // 2}L AS node"
        )
    )
    # Edges are undirected, so checking four of the eight neighbours finds every adjacent pair.
    neighbours_sql = ", ".join(
        f"node + {offset}L"
        for offset in (1, _CELL_ROW_STRIDE - 1, _CELL_ROW_STRIDE, _CELL_ROW_STRIDE + 1)
    )
    candidates = nodes.selectExpr(
        "node", f"explode(array({neighbours_sql})) AS neighbour"
    )
    edges = candidates.join(nodes.toDF("neighbour"), "neighbour", "left_semi")
    # Range partitioning co-locates nearby cells, so most zones are fully merged after the first contraction.
    return connected_components(nodes, edges.repartitionByRange("node")).selectExpr(
        *_decode_cell_sql("node", "cell"),
        *_decode_cell_sql("component", "zone"),
        "size AS zone_cells",
    )


def _deduplicate_positions(datapoints: DataFrame) -> DataFrame:
    """Return one valid position per device and timestamp."""
    return timeline.deduplicate_by_timestamp(
        get_valid_positions(filter_with_device_and_epoch(datapoints)),
        BY_DEVICE,
        ["lat", "lon"],
    )


def _add_leg_distances(positions: DataFrame, short: bool = False) -> DataFrame:
    """Add ``km``, the distance from the device's previous position, which is null for its first position."""
    position_pairs = timeline.with_previous(
        positions, BY_DEVICE, ["date_epoch", "lat", "lon"], short
    )
    return with_columns(
        position_pairs, km=geo.distance_km("previous_lat", "previous_lon", "lat", "lon")
    )


def _add_anchor_and_odometer(
    positions: DataFrame, within_km: float, short: bool
) -> DataFrame:
    """Add each position's visit ``anchor`` and an ``odometer`` with the device's cumulative distance in km."""
    legs = _add_leg_distances(positions, short).selectExpr(
        *BY_DEVICE, "date_epoch", "lat", "lon", "coalesce(km, 0D) AS km"
    )
    running_aggs = {"odometer": timeline.total("km")}
    if short:
        # Leg distances, the odometer and anchor assignment share one shuffle and one sort.
        return with_anchors(
            timeline.with_running_aggregates(legs, BY_DEVICE, running_aggs, short=True),
            "device_id",
            within_km,
            short=True,
        )
    legs = reliable_checkpoint(legs)
    cumulative_distances = timeline.with_running_aggregates(
        legs.drop("lat", "lon"), BY_DEVICE, running_aggs
    )
    return with_anchors(legs, "device_id", within_km).join(
        cumulative_distances, [*BY_DEVICE, "date_epoch"]
    )


def _decode_cell_sql(id_column: str, prefix: str) -> list[str]:
    return [
        f"int(shiftright({id_column}, 32)) AS {prefix}_lat",
        f"int(pmod({id_column}, {_CELL_ROW_STRIDE}L) - {_CELL_ROW_STRIDE // 2}L) AS {prefix}_lon",
    ]
