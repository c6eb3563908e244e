"""Test the store's daily partitioning, file formats and organization offboarding."""

import gzip
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from fleetgauge.periods import DAY, HOUR
from fleetgauge.plans import archive
from fleetgauge.plans.analyze import analyze_datapoints
from fleetgauge.plans.copies import clone_store, migrate_table
from fleetgauge.plans.export import export_store
from fleetgauge.plans.ingest import load_logs
from fleetgauge.plans.offboard import offboard
from fleetgauge.plans.snapshot import publish_table
from fleetgauge.schema import ANALYTIC_SCHEMA, EXPORT_LINE_SCHEMA
from fleetgauge.sinks import tables
from fleetgauge.sinks.folders import Folder
from fleetgauge.sinks.tables import TRIM
from fleetgauge.sources.store import read_analytics, read_store, store_table
from tests.comparing import assert_rows_equal
from tests.making import make_df, make_datapoint, write_files, write_rows
from tests.stopping import simulate_interrupted_runs

POINTS = [
    make_datapoint(key, epoch, "-80")
    for key, epoch in enumerate([None, -1, 0, DAY - 1, DAY, DAY + 9, 2 * DAY])
]


@pytest.fixture
def store(spark, tmp_path):
    """Return the path to a store loaded in two batches, each spanning several days."""
    for batch in (POINTS[1::2], POINTS[::2]):
        clone_store(spark, make_df(spark, batch), f"{tmp_path}/store")
    return f"{tmp_path}/store"


def corrupt_partitions_except(tmp_path, *days):
    """Corrupt the data files outside the given day partitions so that reading them fails."""
    for file in tmp_path.glob("store/batch=*/day_start=*/part-*"):
        if file.parent.name not in [f"day_start={day}" for day in days]:
            file.write_text("no data")


def test_time_window_prunes_day_partitions(spark, store, tmp_path):
    corrupt_partitions_except(tmp_path, DAY, 2 * DAY)
    window = DAY + HOUR - 1, 1
    assert_rows_equal(
        clone_store(spark, store, f"{tmp_path}/clone", *window).drop("file_name"),
        POINTS[4:],
    )
    assert (
        analyze_datapoints(spark, store, f"{tmp_path}/analytics", *window)
        .first()
        .stats["count"]
        == 3
    )
    assert export_store(spark, store, f"{tmp_path}/export", *window).count() == 3
    assert publish_table(spark, store, *window, table="two_days").count() == 3
    corrupt_partitions_except(tmp_path, DAY)
    assert_rows_equal(read_store(spark, store, DAY - 1, 2 * DAY), POINTS[4:6])


def test_retention_rewrites_only_cutoff_partition(spark, store, tmp_path):
    retained_df = archive.apply_retention(
        spark, store, f"{tmp_path}/archive", DAY + HOUR, 1
    )
    assert_rows_equal(retained_df, [POINTS[0], *POINTS[5:]])
    table = store_table(spark, store)
    assert table.batches()[-1].kind == TRIM
    assert_rows_equal(table.scan(table.batches()[-1:]).select("point_id"), [(5,)])
    assert sorted(int(path.rpartition("=")[2]) for path in table.superseded()) == [
        -DAY,
        0,
        0,
        DAY,
        DAY,
    ]


def test_clone_skips_write_when_target_is_up_to_date(spark, store):
    assert_rows_equal(clone_store(spark, make_df(spark, POINTS), store), POINTS)
    assert store_table(spark, store).version() == 2


@pytest.mark.parametrize(("first", "second"), [("orc", "json"), ("json", "orc")])
def test_loader_clone_and_analytics_use_target_format(spark, tmp_path, first, second):
    landing_dir = write_files(tmp_path / "drop", {"status.csv": ["ch;a;x;x;-80.50|1"]})
    load_logs(
        spark, landing_dir, f"{tmp_path}/store", f"{tmp_path}/bad", target_format=first
    )
    load_logs(spark, landing_dir, f"{tmp_path}/store", f"{tmp_path}/bad")
    clone_store(spark, f"{tmp_path}/store", f"{tmp_path}/clone", target_format=second)
    analyze_datapoints(
        spark,
        f"{tmp_path}/clone",
        f"{tmp_path}/analytics",
        HOUR,
        1,
        target_format=first,
    )
    assert_rows_equal(
        read_analytics(spark, f"{tmp_path}/analytics").select("stats"),
        [((2, -80.5, 0.0, -80.5, -80.5),)],
    )
    files = [
        (tmp_path / name).rglob("part-*") for name in ("store", "clone", "analytics")
    ]
    extensions = [
        {"".join(file.suffixes[-2:]) for file in table_files} for table_files in files
    ]
    extension_by_format = {"orc": ".zstd.orc", "json": ".json.gz"}
    assert extensions == [
        {extension_by_format[first]},
        {extension_by_format[second]},
        {extension_by_format[first]},
    ]


def test_json_lines_table_is_gzip_compressed(spark, tmp_path):
    rows = [make_datapoint(key, key, "-80") for key in range(500)]
    migrated_df = migrate_table(
        spark,
        write_rows(tmp_path / "source.parquet", rows),
        f"{tmp_path}/target",
        "json",
    )
    assert_rows_equal(migrated_df, rows)
    compressed_parts = [
        part.read_bytes() for part in (tmp_path / "target").rglob("part-*")
    ]
    decompressed = b"".join(map(gzip.decompress, compressed_parts))
    assert len(decompressed.splitlines()) == len(rows) and 10 * sum(
        map(len, compressed_parts)
    ) < len(decompressed)


@pytest.mark.parametrize(
    ("formats", "refusal"),
    [(["csv"], "must be one of"), (["orc", "json"], "kept as parquet")],
)
def test_migration_rejects_unsupported_or_mismatched_format(
    spark, store, tmp_path, formats, refusal
):
    with pytest.raises(ValueError, match=refusal):
        migrate_table(spark, store, f"{tmp_path}/out", *formats)


def test_migration_is_idempotent_across_restarts(spark, store, tmp_path):
    def migrate(target_dir):
        return migrate_table(spark, store, str(target_dir), "json")

    for target_dir in simulate_interrupted_runs(tmp_path, migrate):
        migrate(target_dir)
        assert_rows_equal(migrate(target_dir).drop("file_name"), POINTS)
        with pytest.raises(FileExistsError):
            migrate_table(spark, str(target_dir), store, "parquet")


def test_offboarding_exports_organization_records_and_unattributed_records_of_its_devices(
    spark, tmp_path
):
    owners = [
        ("gone", "a"),
        ("gone", ""),
        (None, "a"),
        (None, ""),
        (None, "b"),
        ("stays", "a"),
        ("Gone", "c"),
    ]
    rows = [
        make_datapoint(key, key, "x", device=device, organization_id=org)
        for key, (org, device) in enumerate(owners)
    ]
    store = write_rows(tmp_path / "store.parquet", rows)
    analytic_rows = [{"analytic_id": 1, "device_id": "a"}, {"analytic_id": 2}]
    analytics = write_rows(tmp_path / "past.parquet", analytic_rows, ANALYTIC_SCHEMA)
    # The truncated JSON lines simulate corrupt records.
    lines = [
        '{"organizationId":"gone"}',
        '{"deviceId":"a"}',
        '{"organizationId":"gone",',
        '{"value":"gone"}',
        "{cut",
    ]
    exports = write_files(tmp_path / "exports", {"part": lines})
    for _ in ("run", "rerun"):
        result = offboard(
            spark,
            "gone",
            store,
            analytics,
            exports,
            f"{tmp_path}/handover",
            f"{tmp_path}/successor",
        )
    for output, expected_slice, analytic_id in [
        (result.handed_over, slice(3), 1),
        (result.kept, slice(3, None), 2),
    ]:
        assert_rows_equal(output["datapoints"], rows[expected_slice])
        assert_rows_equal(output["analytics"].select("analytic_id"), [(analytic_id,)])
        assert_rows_equal(
            output["export_lines"], [("part", line) for line in lines[expected_slice]]
        )


def test_offboarding_avoids_sorting_and_preserves_nulls_duplicates_and_empty_outputs(
    spark, tmp_path
):
    exported = [
        make_datapoint(1, None, None, organization_id="gone"),
        make_datapoint(1, 5, "", organization_id=None),
    ] * 2
    retained = [
        make_datapoint(2, None, None, None, None, organization_id=None),
        make_datapoint(3, 5, "x", organization_id=""),
    ] * 2
    lines = [{"file_name": None, "line": line} for line in (None, "", "{}", "{}")]
    inputs = (
        make_df(spark, exported + retained),
        make_df(spark, [], ANALYTIC_SCHEMA),
        make_df(spark, lines, EXPORT_LINE_SCHEMA),
    )
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as parquet_spy:
        result = offboard(
            spark, "gone", *inputs, f"{tmp_path}/handover", f"{tmp_path}/successor"
        )
    for output, expected_points, expected_lines in [
        (result.handed_over, exported, []),
        (result.kept, retained, lines),
    ]:
        assert_rows_equal(output["datapoints"], expected_points)
        assert_rows_equal(output["analytics"], [])
        assert_rows_equal(output["export_lines"], expected_lines)
    assert parquet_spy.called
    for writer, path in (call.args for call in parquet_spy.call_args_list):
        # Spark adds an implicit sort to any partitioned write.
        assert not Folder(spark, path).names("*=*")
        assert "Sort" not in writer._df._jdf.queryExecution().executedPlan().toString()


def test_sorted_write_caps_split_size_regardless_of_session_config(
    spark, tmp_path, configure, monkeypatch
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1g",
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    monkeypatch.setattr(tables, "SORTED_SPLIT_BYTES", 2**20)
    rows = [make_datapoint(key, key, "-80") for key in range(3)]
    for row in rows:
        write_rows(tmp_path / "source" / f"{row['point_id']}.parquet", [row])
    assert_rows_equal(
        clone_store(spark, f"{tmp_path}/source", f"{tmp_path}/clone"), rows
    )
    assert len(list((tmp_path / "clone").rglob("part-*"))) == len(rows)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
