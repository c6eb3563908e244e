"""Exact geospatial k-nearest-neighbour search without a cross join.

Locations are converted to 3D Cartesian points, so the poles and the date line need no special
handling. For each point, the smallest cell of a hierarchical grid that contains it and at least k
others gives an upper bound on the search radius. The point is compared only with candidates in
cells within that radius, so the search adapts to local point density.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.geo import EARTH_RADIUS_KM, distance_km
from fleetgauge.operators.joins import salted_join, salt_bitmask_sql
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.session import reliable_checkpoint

# Cells at level n are cubes with sides of 2**n metres. A single top-level cell contains the Earth.
_TOP_LEVEL = 24
_UNIT_VECTOR_SQL = {
    "x": "cos(radians(lat)) * cos(radians(lon))",
    "y": "cos(radians(lat)) * sin(radians(lon))",
    "z": "sin(radians(lat))",
}
_GRID_CELL_COLUMNS = ["level", *(f"cube_{axis}" for axis in _UNIT_VECTOR_SQL)]


def find_nearest_neighbours(locations: DataFrame, key: str, count: int) -> DataFrame:
    """Return the ``count`` nearest other locations per ``key``, as a ``neighbour`` struct and a distance in ``metres``.

    ``locations`` must have unique keys, ``lat`` and ``lon``, and is read several times. Distances are
    rounded to metres, and ties are broken by the smaller key.
    """
    if count < 1:
        raise ValueError(f"count must be positive, got {count}")
    coordinates = {
        axis: f"{1000 * EARTH_RADIUS_KM} * (1 + {component})"
        for axis, component in _UNIT_VECTOR_SQL.items()
    }
    points = with_columns(
        locations, neighbour=F.struct(*locations.columns), **coordinates
    )
    # Among points with identical coordinates, only the first count + 1 can be selected as neighbours.
    candidates = _assign_grid_cells(
        reliable_checkpoint(_top_n_per_key(points, ["lat", "lon"], [key], count + 1))
    )
    queries = _assign_grid_cells(points.drop("neighbour"))

    bbox_aggs = {
        f"{agg}_{axis}": f"{agg}({axis})"
        for axis in _UNIT_VECTOR_SQL
        for agg in ("min", "max")
    }
    cells = summarize(
        queries,
        _GRID_CELL_COLUMNS,
        size="count(*)",
        shares=salt_bitmask_sql(key),
        **bbox_aggs,
    )
    eligible = salted_join(
        queries,
        cells.filter(f"size > {count} OR level = {_TOP_LEVEL}"),
        _GRID_CELL_COLUMNS,
        spread_by=key,
    )
    max_dist_sq = " + ".join(
        f"pow(greatest({axis} - min_{axis}, max_{axis} - {axis}), 2)"
        for axis in _UNIT_VECTOR_SQL
    )
    # Pad the search radius to include points that tie after rounding.
    search_areas = summarize(
        eligible,
        [key, "lat", "lon", *_UNIT_VECTOR_SQL],
        level="min(level)",
        reach=f"min_by(sqrt({max_dist_sq}), level) + 1.1",
    )
    for axis in _UNIT_VECTOR_SQL:
        cell_range = f"sequence({_grid_cell_sql(f'{axis} - reach')}, {_grid_cell_sql(f'{axis} + reach')})"
        search_areas = with_columns(
            search_areas, **{f"cube_{axis}": f"explode({cell_range})"}
        )

    pairs = (
        candidates.select(*_GRID_CELL_COLUMNS, "neighbour")
        .join(search_areas.hint("merge"), _GRID_CELL_COLUMNS)
        .filter(f"neighbour.{key} != {key}")
    )
    metres = F.round(
        1000 * distance_km("lat", "lon", "neighbour.lat", "neighbour.lon")
    ).cast("long")
    return _top_n_per_key(
        pairs.select(key, "neighbour", metres.alias("metres")),
        [key],
        ["metres", f"neighbour.{key}"],
        count,
    )


def _grid_cell_sql(coordinate: str) -> str:
    return f"floor(({coordinate}) / shiftleft(1, level))"


def _assign_grid_cells(points: DataFrame) -> DataFrame:
    with_levels = with_columns(points, level=f"explode(sequence(1, {_TOP_LEVEL}))")
    return with_columns(
        with_levels,
        **{f"cube_{axis}": _grid_cell_sql(axis) for axis in _UNIT_VECTOR_SQL},
    )


def _top_n_per_key(
    df: DataFrame, keys: list[str], order: list[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key. Spark applies the window group limit in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return with_columns(df, _place=row_number).filter(f"_place <= {n}").drop("_place")
