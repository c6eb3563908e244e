"""Tests for export and restore. The edge-case strings and malformed lines are synthetic."""

import gzip
import json

import pytest

from fleetgauge.periods import HOUR
from fleetgauge.plans.analyze import analyze_datapoints
from fleetgauge.plans.export import JSON, PAIRS, export_analytics, export_store
from fleetgauge.plans.keyed import insert_keyed
from fleetgauge.plans.restore import restore_store
from fleetgauge.schema import ANALYTIC_SCHEMA, DOCUMENT_FIELDS
from fleetgauge.sinks.quarantine import export_quarantine
from fleetgauge.sources.store import read_store
from tests.comparing import assert_rows_equal
from tests.making import make_datapoint, write_files, write_rows
from tests.stopping import simulate_interrupted_runs

TEXTS = [
    None,
    "",
    " -93.0 ",
    "null",
    'a"b\\',
    "two\r\nlines\u2028",
    "(1,{x}),",
    "\x00\x1f",
    "é📶",
    "long " * 4000,
]
POINTS = [
    make_datapoint(key, key, text, device=text)
    for key, text in enumerate(TEXTS, start=1)
]
POINTS.append(
    make_datapoint(
        -(2**63),
        None,
        "undated",
        date=None,
        from_date=POINTS[0]["date"],
        feed_id="feed",
    )
)


@pytest.fixture
def store(tmp_path):
    return write_rows(tmp_path / "source.parquet", POINTS)


def read_part_lines(folder):
    return [
        line
        for part in folder.glob("part-*")
        for line in part.read_bytes().splitlines()
    ]


def read_gzipped_part_lines(folder):
    return [
        line
        for part in folder.glob("part-*")
        for line in gzip.decompress(part.read_bytes()).splitlines()
    ]


@pytest.mark.parametrize("mode", [JSON, PAIRS])
def test_export_round_trips_through_standard_json_parser(spark, store, tmp_path, mode):
    exported_df = export_store(spark, store, f"{tmp_path}/out", mode=mode)
    assert_rows_equal(
        exported_df.select(*DOCUMENT_FIELDS),
        read_store(spark, store).select(*DOCUMENT_FIELDS),
    )
    lines = read_gzipped_part_lines(tmp_path / "out")
    documents = [
        json.loads(line if mode == JSON else line[:-1].partition(b",")[2])
        for line in lines
    ]
    expected = [
        {field: row[column] for column, field in DOCUMENT_FIELDS.items()}
        for row in POINTS
    ]
    assert sorted(documents, key=lambda doc: doc["_id"]) == sorted(
        expected, key=lambda doc: doc["_id"]
    )


def test_time_window_filters_json_export_but_not_pairs_export(spark, store, tmp_path):
    assert (
        export_store(
            spark, store, f"{tmp_path}/json", HOUR // 2 + 8, 0.5, compression="gzip"
        ).count()
        == 2
    )
    assert export_store(
        spark, store, f"{tmp_path}/pairs", HOUR, -1, PAIRS
    ).count() == len(POINTS)


@pytest.mark.parametrize(
    "arguments", [{"mode": "xml"}, {"hours": 1}, {"as_of": 0, "hours": -1}]
)
def test_rejects_invalid_arguments_before_writing(spark, store, tmp_path, arguments):
    with pytest.raises(ValueError):
        export_store(spark, store, f"{tmp_path}/out", **arguments)
    assert not (tmp_path / "out").exists()


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        export_store(spark, f"{tmp_path}/typo", f"{tmp_path}/out")


def test_replacing_export_requires_overwrite_and_keeps_backup(spark, store, tmp_path):
    target = f"{tmp_path}/out"
    export_store(spark, store, target)
    with pytest.raises(FileExistsError):
        export_store(spark, store, target, HOUR + 8, 1)
    with pytest.raises(FileExistsError):
        export_store(spark, read_store(spark, store).filter("point_id = 1"), target)
    assert export_store(spark, store, target, HOUR + 8, 1, overwrite=True).count() == 2
    assert [
        len(read_gzipped_part_lines(folder)) for folder in tmp_path.glob("_replaced-*")
    ] == [len(POINTS)]


def test_export_is_atomic_and_idempotent_on_restart(spark, store, tmp_path):
    def export(work_dir):
        export_store(spark, store, str(work_dir))

    for work_dir in simulate_interrupted_runs(tmp_path, export):
        assert not work_dir.exists()
        export(work_dir)
        export(work_dir)
        assert len(read_gzipped_part_lines(work_dir)) == len(POINTS)


def test_analytics_export_uses_document_field_names(spark, tmp_path):
    store = write_rows(
        tmp_path / "source.parquet", [make_datapoint(1, 1, None, "presence")]
    )
    analyze_datapoints(spark, store, f"{tmp_path}/main", as_of=5)
    insert_keyed(spark, store, f"{tmp_path}/keyed")
    for kind in ("main", "keyed"):
        export_analytics(
            spark,
            f"{tmp_path}/{kind}",
            f"{tmp_path}/{kind}.json",
            keyed=kind == "keyed",
        )
    main_doc, keyed_doc = (
        json.loads(*read_part_lines(tmp_path / name))
        for name in ("main.json", "keyed.json")
    )
    assert keyed_doc["_id"] == {
        "organizationId": "org",
        "channelId": "ch",
        "deviceId": "a",
        "datastreamId": "presence",
    }
    assert keyed_doc["_id"].items() <= main_doc.items() and main_doc["periodEnd"] == 5
    assert (
        main_doc["accumulators"]
        == keyed_doc["accumulators"]
        == [{"name": None, "count": 1}]
    )


def test_nan_and_infinity_are_exported_as_null_not_strings(spark, tmp_path):
    stats = {
        "count": 1,
        "avg": -80.5,
        "stddev": float("nan"),
        "max": float("inf"),
        "min": None,
    }
    source = write_rows(
        tmp_path / "source.parquet",
        [{"analytic_id": 1, "stats": stats}, {"analytic_id": 2}],
        ANALYTIC_SCHEMA,
    )
    export_analytics(spark, source, f"{tmp_path}/out")
    exported_stats = [
        json.loads(line)["stats"] for line in sorted(read_part_lines(tmp_path / "out"))
    ]
    assert exported_stats == [
        {"count": 1, "avg": -80.5, "stddev": None, "max": None, "min": None},
        None,
    ]


def test_export_of_changed_store_is_not_treated_as_restart(spark, store, tmp_path):
    export_store(spark, store, f"{tmp_path}/out")
    write_rows(tmp_path / "source.parquet", POINTS[:1])
    with pytest.raises(FileExistsError):
        export_store(spark, store, f"{tmp_path}/out")


def test_restores_missing_store_from_export(spark, store, tmp_path):
    export_store(spark, store, f"{tmp_path}/out")
    restore_store(spark, f"{tmp_path}/out", f"{tmp_path}/restored", f"{tmp_path}/bad")
    columns = ("point_id", "device_id", "date.epoch", "value")
    assert_rows_equal(
        read_store(spark, f"{tmp_path}/restored").select(*columns),
        read_store(spark, store).select(*columns),
    )


def test_restore_upserts_by_key_and_preserves_unexported_columns(spark, tmp_path):
    lines_by_file = {
        "a": ['{"_id":1,"value":"z"}', '{"_id":3,"value":7.0}', "{cut", "{cut"],
        "b": ['{"_id":1,"value":"new"}', "{}"],
    }
    export_dir = write_files(tmp_path / "export", lines_by_file)

    def seed_store(work_dir):
        write_rows(
            work_dir / "store" / "old.parquet",
            [make_datapoint(1, 5, "old", feed_id="feed"), make_datapoint(2, 5, "kept")],
        )

    def restore(work_dir):
        return restore_store(spark, export_dir, f"{work_dir}/store", f"{work_dir}/bad")

    for work_dir in simulate_interrupted_runs(tmp_path, restore, seed_store):
        restore(work_dir)
        assert restore(work_dir).isEmpty()
        assert_rows_equal(
            read_store(spark, f"{work_dir}/store").select(
                "point_id", "feed_id", "date.epoch", "value"
            ),
            [(1, "feed", None, "new"), (2, None, 5, "kept"), (3, None, None, "7.0")],
        )
        quarantined_df = export_quarantine(spark, f"{work_dir}/bad").read()
        assert_rows_equal(
            quarantined_df, [("a", "{cut", "corrupt", 2), ("b", "{}", "missing_key", 1)]
        )


@pytest.mark.parametrize("mode", [JSON, PAIRS])
def test_export_is_compressed_unless_compression_is_disabled(spark, tmp_path, mode):
    source = write_rows(
        tmp_path / "source.parquet",
        [make_datapoint(key, key, "-80") for key in range(1, 501)],
    )
    export_store(spark, source, f"{tmp_path}/packed", HOUR, 1, mode)
    export_store(spark, source, f"{tmp_path}/plain", HOUR, 1, mode, compression="none")
    lines = read_part_lines(tmp_path / "plain")
    assert len(lines) == 500 and sorted(
        read_gzipped_part_lines(tmp_path / "packed")
    ) == sorted(lines)
    assert 10 * sum(
        part.stat().st_size for part in tmp_path.glob("packed/part-*")
    ) < sum(map(len, lines))
