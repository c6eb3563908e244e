"""Restore exported datapoints to the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.clock import blank_date, now_ms
from fleetgauge.operators.datapoints import with_date_epoch
from fleetgauge.operators.joins import prefilter_by_keys
from fleetgauge.operators.json_lines import decode_lines
from fleetgauge.operators.keys import key_block
from fleetgauge.operators.rows import with_columns, max_row_per_key
from fleetgauge.schema import IDENTITY, LOADED_DATAPOINT_SCHEMA, STRING, build_schema
from fleetgauge.session import reliable_checkpoint, run_concurrently
from fleetgauge.sinks.folders import require_disjoint_paths
from fleetgauge.sinks.quarantine import export_quarantine, quarantine_new_lines
from fleetgauge.sinks.tables import resolve_batch_name
from fleetgauge.sources.store import Source, store_table
from fleetgauge.sources.text import read_lines

RESTORED_DATAPOINT_SCHEMA = build_schema(LOADED_DATAPOINT_SCHEMA, action=STRING)


def restore_store(
    spark: SparkSession, source: Source, target: str, quarantine: str
) -> DataFrame:
    """Upsert the exported datapoints that are missing from the store or differ from the stored row.

    Lines are deduplicated by key, keeping the last by file name and then line text. Corrupt lines and
    lines without a key are quarantined. Only changed rows are written, so the restore is idempotent.
    Returns the changed rows with their ``action``: ``inserted`` or ``updated``.
    """
    require_disjoint_paths(spark, source=source, target=target, quarantine=quarantine)
    table = store_table(spark, target, RESTORED_DATAPOINT_SCHEMA)
    batch_name = resolve_batch_name()
    # Group lines without a key by file name and text, so one pass over the export produces both outputs.
    decoded = with_columns(
        decode_lines(read_lines(spark, source)),
        bad="IF(point_id IS NULL, struct(file_name, line), NULL)",
    )
    deduplicated = reliable_checkpoint(
        max_row_per_key(
            decoded,
            ["point_id", "bad"],
            ["file_name", "line"],
            [*IDENTITY, "corrupt"],
            copies="count(*)",
        )
    )
    valid_rows = deduplicated.filter("point_id IS NOT NULL")
    reason_expr = "IF(corrupt, 'corrupt', 'missing_key') AS reason"
    rejected_lines = deduplicated.filter("point_id IS NULL").selectExpr(
        "bad.*", reason_expr, "copies"
    )
    stored = prefilter_by_keys(
        store_table(spark, target).read(),
        valid_rows,
        ["point_id"],
        or_else=[key_block("point_id")],
    )

    def apply_changes() -> None:
        changes = reliable_checkpoint(
            _build_upsert_rows(valid_rows, stored).select(
                *RESTORED_DATAPOINT_SCHEMA.names
            )
        )
        # Append new rows as a regular load does, so that streaming jobs and daily aggregates pick them up.
        for action, write in {
            "inserted": table.append,
            "updated": table.upsert,
        }.items():
            if not (rows := changes.filter(F.col("action") == action)).isEmpty():
                write(rows, f"{batch_name}-{action}")

    run_concurrently(
        spark,
        apply_changes,
        lambda: quarantine_new_lines(
            rejected_lines, export_quarantine(spark, quarantine), batch_name
        ),
    )
    return table.read_batch(f"{batch_name}-inserted").union(
        table.read_batch(f"{batch_name}-updated")
    )


def _build_upsert_rows(exported: DataFrame, datapoints: DataFrame) -> DataFrame:
    """Build full rows for new or changed datapoints, preserving the columns that a restore doesn't set."""
    stored = with_date_epoch(datapoints).select(
        "point_id",
        F.struct(*IDENTITY).alias("stored"),
        "feed_id",
        "date",
        "from_date",
        "stored_ms",
        "file_name",
    )
    changes = exported.join(stored, "point_id", "left").filter(
        ~F.col("stored").eqNullSafe(F.struct(*IDENTITY))
    )
    new_date = F.when(F.isnotnull("date_epoch"), blank_date("date_epoch"))
    return with_columns(
        changes,
        date=F.when(F.expr("date.epoch <=> date_epoch"), F.col("date")).otherwise(
            new_date
        ),
        stored_ms=F.coalesce("stored_ms", now_ms()),
        action="IF(stored IS NULL, 'inserted', 'updated')",
    )
