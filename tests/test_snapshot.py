"""Test publishing the snapshot as a catalog table."""

import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetgauge.periods import HOUR
from fleetgauge.plans.snapshot import (
    SNAPSHOT_COLUMNS,
    TableStatus,
    check_liveness,
    publish_table,
    run_sql,
)
from fleetgauge.sinks.folders import Folder
from tests.comparing import assert_rows_equal
from tests.making import make_df, make_datapoint


@pytest.fixture
def store(spark):
    return make_df(
        spark, [make_datapoint(1, 1, "-80"), make_datapoint(2, 2, "it's")]
    ).repartition(2)


@pytest.fixture
def table():
    return f"snapshot_{uuid.uuid4().hex}"


def test_snapshot_is_queryable_by_default_name_from_another_session(spark, store):
    assert tuple(publish_table(spark, store).columns) == SNAPSHOT_COLUMNS
    result_df = run_sql(
        spark.newSession(),
        "SELECT date_epoch FROM ed_datapoints WHERE value = :text",
        {"text": "it's"},
    )
    assert_rows_equal(result_df, [(2,)])


def test_external_table_replacement_is_opt_in_and_preserves_existing_readers(
    spark, store, table, tmp_path
):
    original_df = publish_table(spark, store, table=table, location=str(tmp_path))
    with pytest.raises(FileExistsError):
        publish_table(spark, store, HOUR + 1, 1, table)
    assert (
        publish_table(
            spark, store, HOUR + 1, 1, table, True, f"{tmp_path}/it's here"
        ).count()
        == 1
    )
    assert original_df.count() == 2


@pytest.mark.parametrize("external", [False, True])
def test_replacement_is_visible_to_session_that_read_old_snapshot(
    spark, store, table, tmp_path, external
):
    reader_session = spark.newSession()
    location = str(tmp_path) if external else None
    for as_of, count in [(HOUR, 2), (HOUR + 1, 1)]:
        publish_table(spark, store, as_of, 1, table, True, location)
        assert_rows_equal(
            run_sql(
                reader_session,
                f"SELECT count(it.value) FROM `default`.{table} it WHERE 1.5 > 0",
            ),
            [(count,)],
        )


def test_managed_table_leaves_no_orphan_files_after_replace_or_drop(
    spark, store, table
):
    warehouse = Folder(spark, spark.conf.get("spark.sql.warehouse.dir"))
    publish_table(spark, store, table=table)
    with pytest.raises(FileExistsError):
        publish_table(spark, store, table=table)
    publish_table(spark, store, table=table, replace=True)
    assert warehouse.names(f"{table}*") == [table]
    spark.sql(f"DROP TABLE {table}")
    assert warehouse.names(f"{table}*") == []


def test_failed_replacement_preserves_old_snapshot(spark, store, table):
    publish_table(spark, store, table=table)
    failing_df = store.withColumn(
        "value", F.raise_error("a made-up failure").cast("string")
    )
    with pytest.raises(PySparkException):
        publish_table(spark, failing_df, table=table, replace=True)
    assert spark.table(table).count() == 2


def test_replacement_renames_existing_non_snapshot_table(spark, store, table):
    spark.range(5).write.saveAsTable(table)
    assert publish_table(spark, store, table=table, replace=True).count() == 2
    assert [
        spark.table(backup.name).count()
        for backup in spark.catalog.listTables(pattern=f"{table}_replaced*")
    ] == [5]


def test_liveness_reports_live_empty_and_dropped_tables(spark, store, table):
    publish_table(spark, store, table=table)
    assert check_liveness(spark, table) is TableStatus.LIVE
    publish_table(spark, store, 9 * HOUR, 1, table, replace=True)
    assert check_liveness(spark, table) is TableStatus.EMPTY
    spark.sql(f"DROP TABLE {table}")
    assert check_liveness(spark, table) is TableStatus.DROPPED


def test_rejects_sql_injection_in_table_name(spark, store):
    with pytest.raises(ValueError, match="no table name"):
        publish_table(spark, store, table="a; DROP TABLE b")
