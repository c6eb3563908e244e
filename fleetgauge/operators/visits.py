"""Segment tracks into visits: a position near the current anchor joins that visit; any other anchors a new one.

Each anchor depends on the previous one. To avoid scanning a long track in a single task, its time slices
are processed in parallel, each from an estimate of the anchor it inherits. The results refine the
estimates, and only slices whose estimate changed are reprocessed. A large move sets an anchor regardless
of the estimate, so this usually converges in a few iterations; at worst each iteration resolves one slice.

Tracks known to be short need no estimates and are processed in a single pass.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.clock import interval_index
from fleetgauge.functions.geo import EARTH_RADIUS_KM
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.schema import build_schema
from fleetgauge.session import SLICE_MS, reliable_checkpoint, get_limit

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POSITION_COLUMNS = ["date_epoch", "lat", "lon"]


def with_anchors(
    track: DataFrame, key: str, radius_km: float, short: bool = False
) -> DataFrame:
    """Return each position (``date_epoch``, ``lat``, ``lon``) per ``key`` with its visit's ``anchor`` position.

    The track must have one position per key and timestamp, and no nulls. If all tracks are ``short`` enough
    for one task, their other columns are preserved too.
    """
    if short:
        ordered = track.repartition(key).sortWithinPartitions(key, "date_epoch")
        schema = build_schema(
            track.schema, anchor=track.select(_POSITION_COLUMNS).schema
        )
        return ordered.mapInArrow(
            lambda batches: _assign_anchors(batches, key, radius_km), schema
        )

    @F.arrow_udf("array<int>")
    def find_anchor_indices_udf(paths: pa.Array) -> pa.Array:
        return pa.array(
            [_find_anchor_indices(path.as_py(), radius_km) for path in paths],
            pa.list_(pa.int32()),
        )

    slice_keys = [key, "slice"]
    key_window = Window.partitionBy(key).orderBy("slice")
    sliced = with_columns(
        track,
        slice=interval_index("date_epoch", get_limit(track.sparkSession, SLICE_MS)),
    )
    slices = reliable_checkpoint(
        summarize(
            sliced,
            slice_keys,
            fixes="sort_array(collect_list(struct(date_epoch, lat, lon)))",
        )
    )

    def with_anchor_indices(estimates: DataFrame) -> DataFrame:
        paths = with_columns(
            slices.join(estimates, slice_keys), path="array_prepend(fixes, inherited)"
        )
        return with_columns(paths, places=find_anchor_indices_udf("path"))

    estimates = slices.select(
        *slice_keys, F.first(F.col("fixes")[0]).over(key_window).alias("origin")
    )
    estimates = reliable_checkpoint(
        with_columns(estimates, inherited="origin", last_set="origin", changed="true")
    )
    while not (pending := estimates.filter("changed")).isEmpty():
        recomputed = with_columns(
            with_anchor_indices(pending),
            last_set="path[nullif(element_at(places, -1), 0)]",
        ).select(estimates.columns)
        previous_anchor = F.last("last_set", ignorenulls=True).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        refined = with_columns(
            recomputed.union(estimates.filter("NOT changed")),
            guess=F.coalesce(previous_anchor, "origin"),
        )
        estimates = reliable_checkpoint(
            with_columns(refined, changed="guess != inherited", inherited="guess").drop(
                "guess"
            )
        )
    anchor_expr = (
        "transform(fixes, (fix, at) -> struct(fix, path[places[at + 1]] AS anchor))"
    )
    return (
        with_anchor_indices(estimates)
        .selectExpr(key, f"inline({anchor_expr}) AS (fix, anchor)")
        .select(key, "fix.*", "anchor")
    )


def _assign_anchors(
    batches: Iterable[pa.RecordBatch], key: str, radius_km: float
) -> Iterator[pa.RecordBatch]:
    """Add ``anchor`` to positions sorted by key and time, carrying the last anchor across batches."""
    carryover = []
    for batch in batches:
        positions = carryover + batch.select([key, *_POSITION_COLUMNS]).to_pylist()
        anchors = []
        for _, group in groupby(positions, itemgetter(key)):
            path = list(group)
            anchors += [path[index] for index in _find_anchor_indices(path, radius_km)]
        yield batch.append_column(
            "anchor",
            pa.array(
                anchors[len(carryover) :],
                pa.struct(batch.select(_POSITION_COLUMNS).schema),
            ),
        )
        carryover = anchors[-1:]


def _find_anchor_indices(path: list[dict], radius_km: float) -> list[int]:
    """Return the index of each position's anchor, using haversine distance. The first position is always an anchor."""
    points = [
        (math.radians(position["lat"]), math.radians(position["lon"]))
        for position in path
    ]
    max_haversine = math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2) ** 2
    anchor_indices = [0]
    for index, (lat, lon) in enumerate(points[1:], 1):
        anchor_lat, anchor_lon = points[anchor_indices[-1]]
        lon_term = (
            math.cos(lat) * math.cos(anchor_lat) * math.sin((lon - anchor_lon) / 2) ** 2
        )
        anchor_indices.append(
            anchor_indices[-1]
            if math.sin((lat - anchor_lat) / 2) ** 2 + lon_term <= max_haversine
            else index
        )
    return anchor_indices
