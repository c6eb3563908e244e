"""Tests that compare each built-in query with its reference SQL on recorded and edge-case tables."""

import inspect
import re

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from fleetgauge.queries import (
    analytics,
    catalog,
    coverage,
    devices,
    exports,
    geography,
    history,
    learning,
    live,
    loading,
    presence,
    snapshots,
    upkeep,
)
from fleetgauge.queries.dataset import PERIOD
from tests.comparing import assert_rows_equal
from tests.making import (
    make_edge_case_tables,
    make_datapoint,
    connect_duckdb,
    write_tables,
)

QUERIES = list(catalog.QUERIES.values())
# These queries switch execution strategy when a table is too large to broadcast or a key is skewed.
SIZE_DEPENDENT = [
    analytics.daily_analytics_refresh,
    coverage.coverage_outliers,
    coverage.coverage_percentiles,
    devices.channel_moves,
    devices.identity_clusters,
    devices.sim_swaps,
    exports.reconcile_export,
    exports.restore_from_export,
    geography.device_stops,
    geography.weak_coverage_zones,
    history.histogram_drift,
    live.stream_coverage_alerts,
    loading.merge_logs_into_store,
    presence.coverage_before_outage,
    upkeep.arrival_lag,
    upkeep.conflicting_values,
]

# Query -> (reference SQL, *columns excluded from comparison), for SQL constants not named after their query.
OTHER_SQL = {
    loading.merge_logs_into_store: (loading.NEW_DATAPOINTS_SQL, "point_id"),
    exports.export_all_pairs: (exports.PAIR_CONTENTS_SQL, "line"),
    live.stream_dedupe: (live.DISTINCT_DATAPOINTS_SQL, "point_id"),
    learning.device_segments: (learning.SEGMENT_FEATURES_SQL, "segment"),
    learning.coverage_forecast: (learning.FORECAST_BASELINES_SQL, "predicted"),
    learning.faulty_device_scores: (learning.DEVICE_VERDICTS_SQL, "score"),
    learning.outage_risk: (learning.OUTAGE_OUTCOMES_SQL, "risk"),
    learning.unusual_devices: (
        learning.DEVICES_SQL,
        "place",
        "score",
        "reason",
        "deviation",
    ),
    snapshots.snapshot_sql_report: (snapshots.SNAPSHOT_TRAFFIC_SQL,),
    snapshots.snapshot_adhoc_sql: (snapshots.SNAPSHOT_DOWN_REPORTS_SQL,),
}


def get_reference_sql(query):
    return OTHER_SQL.get(query) or (
        getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None),
    )


def assert_equals_sql(spark, folder, query):
    sql, *ignored_columns = get_reference_sql(query)
    result = query(spark, folder).drop(*ignored_columns)
    expected = connect_duckdb(folder).sql(sql).to_arrow_table()
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(result, expected.to_pylist())


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(scope="module", params=["recorded", "hostile"])
def folder(request, data_root, hostile_folder):
    return str(data_root / "sf0.001") if request.param == "recorded" else hostile_folder


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def extreme_folder(tmp_path_factory):
    tables = make_edge_case_tables(seed=2)
    int64_bounds = [-(2**63), 2**63 - 1]
    samples = [
        ("coverage", "1.7e308"),
        ("coverage", "-1.7e308"),
        ("coverage", "-1.6e308"),
        ("coverage", "5e-324"),
    ]
    samples += [
        ("presence", "DOWN"),
        ("location", "1,1"),
        ("firmware", "v1"),
        ("imei", "1"),
        ("battery", "50"),
    ]
    rows = [
        make_datapoint(None, epoch, value, stream, device, stored_ms=stored_ms)
        for device in ("a", "extreme")
        for epoch in [*int64_bounds, PERIOD.first, PERIOD.last]
        for stored_ms in int64_bounds
        for stream, value in samples
    ]
    point_ids = [*int64_bounds, *range(10**6, 10**6 + len(rows) - 2)]
    tables["datapoints"] += [
        {**row, "point_id": point_id}
        for row, point_id in zip(rows, point_ids, strict=True)
    ]
    return write_tables(tmp_path_factory.mktemp("extreme"), **tables)


@parametrize_queries([query for query in QUERIES if get_reference_sql(query)[0]])
def test_query_matches_reference_sql(spark, folder, query):
    assert_equals_sql(spark, folder, query)


@parametrize_queries(SIZE_DEPENDENT)
def test_result_is_the_same_without_broadcasts(
    spark, hostile_folder, as_if_huge, query
):
    assert_equals_sql(spark, hostile_folder, query)


@parametrize_queries(
    [query for query in QUERIES if query is not snapshots.snapshot_lifecycle]
)
def test_empty_tables_return_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_empty_snapshot_completes_lifecycle(spark, empty_folder):
    assert_equals_sql(spark, empty_folder, snapshots.snapshot_lifecycle)


@parametrize_queries(QUERIES)
def test_query_handles_extreme_values_and_avoids_cartesian_joins(
    spark, extreme_folder, capsys, query
):
    result = query(spark, extreme_folder)
    assert result.toArrow().num_rows > 0
    result.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", capsys.readouterr().out
    )
