"""Test atomic table writes and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from fleetgauge.operators.joins import filter_by_values
from fleetgauge.operators.rows import with_columns
from fleetgauge.schema import BIGINT, STRING, build_schema
from fleetgauge.session import reliable_checkpoint, get_checkpoint_dir, unless_set
from fleetgauge.sinks import tables
from fleetgauge.sinks.folders import Folder, require_disjoint_paths, scratch_folder
from fleetgauge.sinks.tables import Table
from tests.comparing import assert_rows_equal
from tests.making import write_files, write_rows
from tests.stopping import Stopped, stopped_after

TABLE_SCHEMA = build_schema(key=BIGINT, text=STRING)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), TABLE_SCHEMA, key=["key"])


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(list(records), TABLE_SCHEMA)


def test_append_is_idempotent_per_run_name(table, rows):
    assert_rows_equal(table.read(), [])
    for run_name in ("monday", "monday", "tuesday"):
        table.append(rows((1, run_name)), run_name)
    assert_rows_equal(table.read(), [(1, "monday"), (1, "tuesday")])


def test_append_only_table_is_readable_as_plain_parquet(spark, table, rows):
    table.append(rows((1, "a")))
    table.append(rows((2, "b")))
    assert_rows_equal(
        spark.read.parquet(table.folder.path).drop("batch"), [(1, "a"), (2, "b")]
    )


def test_failed_write_is_rolled_back(table, rows):
    table.append(rows((1, "kept")))
    listing_before = table.folder.names()
    with pytest.raises(Stopped), stopped_after(0):
        table.replace(rows((2, "lost")), based_on=1)
    assert table.folder.names() == listing_before
    assert_rows_equal(table.read(), [(1, "kept")])


def test_upserts_update_and_delete_by_key_across_compaction(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    table.upsert(rows((1, "a"), (2, "b"), (None, "c")))
    original_df = table.read()
    table.upsert(rows((None, "d"), (2, None)), delete_where="text IS NULL")
    table.upsert(rows((None, "e"), (3, "f")))
    assert_rows_equal(table.read(), [(1, "a"), (None, "e"), (3, "f")])
    table.upsert(rows((2, "back")))
    assert_rows_equal(table.read(), [(1, "a"), (None, "e"), (3, "f"), (2, "back")])
    assert len(table.superseded()) == 3
    assert_rows_equal(original_df, [(1, "a"), (2, "b"), (None, "c")])


def test_small_upserts_are_compacted_without_rewriting_large_table(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 3)
    table.upsert(spark.range(1_000).selectExpr("id AS key", "'old' AS text"))
    for i in range(10):
        table.upsert(
            rows((i % 4, f"v{i}"), (100 + i, None)), delete_where="text IS NULL"
        )
    assert [batch.kind for batch in table.batches() if batch.kind != tables.UPSERT] == [
        tables.APPEND,
        *[tables.FOLD] * 3,
    ]
    assert len(table.superseded()) == 11
    unkeyed_df = Table(spark, table.folder.path, TABLE_SCHEMA).read()
    assert_rows_equal(
        unkeyed_df.filter("text != 'old'"), [(0, "v8"), (1, "v9"), (2, "v6"), (3, "v7")]
    )
    assert unkeyed_df.count() == 990


def test_batch_columns_parse_last_batch_segment_and_handle_long_paths(spark):
    cases = [
        (
            "file:/store/batch=000012.append.monday/day_start=0/part-0.parquet",
            12,
            "append",
        ),
        (
            "file:/batch=000001.append.outer/store/batch=000002.upsert.inner/part-0.parquet",
            2,
            "upsert",
        ),
        ("file:/batch=nightly/store/1.part.parquet", 0, ""),
        (f"file:/{'folder/' * 50_000}part-0.parquet", 0, ""),
    ]
    paths_df = spark.createDataFrame([case[:1] for case in cases], "path string")
    assert_rows_equal(with_columns(paths_df, **tables.batch_columns("path")), cases)


def test_key_lookup_skips_most_rows_of_sorted_table(spark, tmp_path, rows, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    table = Table(spark, str(tmp_path), TABLE_SCHEMA, key=["key"], order=["key"])
    table.upsert(
        spark.range(0, 10**6, numPartitions=2).selectExpr(
            "id * 7919 % 1000000 AS key", "'old' AS text"
        )
    )
    table.upsert(rows((5, "new")))
    expected = [(5, "new"), *((key, "old") for key in range(710_000, 710_050))]
    result_df = filter_by_values(table.read(), rows(*expected), "key")
    assert_rows_equal(result_df.collect(), expected)
    scans = result_df._jdf.queryExecution().executedPlan().collectLeaves()
    assert (
        0
        < sum(
            scans.apply(i).metrics().apply("numOutputRows").value()
            for i in range(scans.size())
        )
        < 10**5
    )


def test_table_includes_plain_parquet_files_in_its_root(table, rows, tmp_path):
    write_rows(
        tmp_path / "a table" / "old.parquet",
        [{"key": 1, "text": "a"}, {"key": 2, "text": "b"}],
        TABLE_SCHEMA,
    )
    table.upsert(rows((2, "c")))
    assert_rows_equal(table.read(), [(1, "a"), (2, "c")])
    table.compact()
    assert_rows_equal(table.read(), [(1, "a"), (2, "c")])
    assert f"{table.folder.path}/old.parquet" in table.superseded()


@pytest.mark.parametrize("foreign", [5, 2**40, 2**63 - 1, -(2**63)])
def test_generated_keys_do_not_collide_with_existing_keys(table, rows, foreign):
    table.append(rows((foreign, "first")))
    table.append_with_keys(rows((None, "a"), (None, "b")), "key")
    table.append_with_keys(rows(), "key")
    table.append_with_keys(rows((None, "c")), "key", "last")
    table.append(rows((table.read_batch("last").first().key + 1, "in the way")))
    table.append_with_keys(rows((None, "d")).coalesce(1), "key")
    assert len({row.key for row in table.read().collect()} - {None}) == 6


def test_consecutive_loads_generate_keys_without_full_table_scan(
    table, rows, monkeypatch
):
    table.append_with_keys(rows((None, "a")), "key")
    monkeypatch.delattr(tables, "free_keys")
    table.append_with_keys(rows((None, "b")), "key")
    assert [row.text for row in table.read().orderBy("key").collect()] == ["a", "b"]


@pytest.mark.parametrize("name", ["", "../up", "a.b", "a*"])
def test_append_rejects_path_unsafe_run_names(table, rows, name):
    with pytest.raises(ValueError, match="run name"):
        table.append(rows(), name)


def test_folder_listing_handles_special_characters(spark, tmp_path):
    names = ["a,b", "c d%20", "e}", "f,file", "é"]
    folder = Folder(spark, write_files(tmp_path / "x,y", dict.fromkeys(names, [])))
    assert (folder.names(), folder.names("a*"), folder.child("missing").names()) == (
        names,
        ["a,b"],
        [],
    )


def test_rejects_target_path_nested_in_source(spark, tmp_path):
    require_disjoint_paths(
        spark, source=f"{tmp_path}/store", target=f"{tmp_path}/store2"
    )
    with pytest.raises(ValueError, match="separate"):
        require_disjoint_paths(
            spark,
            source=tmp_path / "store",
            target=f"file:{tmp_path}/other/../store/inner",
        )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_folder(spark, "trial").startswith(f"file:{checkpoint_dir}/")
    checkpointed_df = reliable_checkpoint(spark.range(3))
    assert list(Path(checkpoint_dir).glob("*/rdd-*"))
    assert checkpointed_df.count() == 3


def test_job_defaults_do_not_override_session_config_and_are_unset_on_exit(
    spark, configure
):
    configure({"trial.chosen": "theirs"})
    with unless_set(spark, {"trial.chosen": "ours", "trial.open": "ours"}):
        assert (spark.conf.get("trial.chosen"), spark.conf.get("trial.open")) == (
            "theirs",
            "ours",
        )
    assert (spark.conf.get("trial.chosen"), spark.conf.get("trial.open", None)) == (
        "theirs",
        None,
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
