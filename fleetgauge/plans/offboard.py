"""Export an offboarded organization's records, and write successor tables that exclude them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.operators.json_lines import decode_lines
from fleetgauge.operators.rows import with_columns
from fleetgauge.schema import ANALYTIC_SCHEMA, BOOLEAN, EXPORT_LINE_SCHEMA, build_schema
from fleetgauge.session import reliable_checkpoint
from fleetgauge.sinks.folders import (
    Folder,
    fingerprint_args,
    publish_atomically,
    require_disjoint_paths,
    scratch_folder,
)
from fleetgauge.sources.store import (
    Source,
    read_analytics,
    read_store,
    source_fingerprint,
    store_schema,
)
from fleetgauge.sources.text import read_lines


@dataclass(frozen=True)
class OffboardResult:
    """The handed-over and retained rows of the ``datapoints``, ``analytics`` and ``export_lines`` tables."""

    handed_over: dict[str, DataFrame]
    kept: dict[str, DataFrame]


def offboard(
    spark: SparkSession,
    organization: str,
    store: Source,
    analytics: Source,
    exports: Source,
    handover: str,
    successor: str,
    run_name: str | None = None,
) -> OffboardResult:
    """Split the store, the analytics and the exports into an organization's records and all others.

    A record belongs to the organization if its ``organization_id`` matches, if that ID is null and the record
    comes from one of the organization's devices, or if it is a corrupt line containing the organization's name.
    These records are written unchanged to ``handover`` and the rest to ``successor``, whose files never contain
    an offboarded record. The inputs are not modified: point the jobs at the successor, and delete the old
    directories once the handover is accepted.

    Rerunning with the same inputs or the same ``run_name`` completes any missing outputs.
    """
    if not organization:
        raise ValueError("the organization's name must not be empty")
    require_disjoint_paths(
        spark,
        store=store,
        analytics=analytics,
        exports=exports,
        handover=handover,
        successor=successor,
    )
    fingerprint = fingerprint_args(
        organization,
        run_name
        or [
            source_fingerprint(spark, source) for source in (store, analytics, exports)
        ],
    )
    datapoints = read_store(spark, store, schema=store_schema(spark, store))
    org_datapoints = datapoints.filter(
        (F.col("organization_id") == organization) & (F.col("device_id") != "")
    )
    org_devices = reliable_checkpoint(
        org_datapoints.selectExpr("device_id", "true AS is_theirs").distinct()
    )
    result = OffboardResult({}, {})

    def split_and_publish(
        table_name: str, records: DataFrame, schema: StructType
    ) -> None:
        belongs_to_org = (F.col("organization_id") == organization) | (
            F.isnull("organization_id") & F.col("is_theirs")
        )
        if "corrupt" in records.columns:
            belongs_to_org |= F.col("corrupt") & F.col("line").contains(organization)
        flagged = with_columns(
            skew_aware_join(records, org_devices, ["device_id"], "*", "left"),
            leaves=belongs_to_org.eqNullSafe(True),
        )
        # Materialize the flag once so each record goes to exactly one output. It is a regular column because
        # partitioning by it would force every task to sort all of its records before writing any.
        staging_path = scratch_folder(spark, table_name)
        flagged.select(*schema.names, "leaves").write.parquet(staging_path)
        staged = spark.read.schema(build_schema(schema, leaves=BOOLEAN)).parquet(
            staging_path
        )
        for outputs, output_dir, predicate in [
            (result.handed_over, handover, "leaves"),
            (result.kept, successor, "NOT leaves"),
        ]:
            target = Folder(spark, output_dir).child(table_name)
            publish_atomically(
                target,
                staged.filter(predicate).drop("leaves").write.parquet,
                fingerprint,
            )
            outputs[table_name] = spark.read.schema(schema).parquet(target.path)

    split_and_publish("datapoints", datapoints, datapoints.schema)
    split_and_publish("analytics", read_analytics(spark, analytics), ANALYTIC_SCHEMA)
    split_and_publish(
        "export_lines", decode_lines(read_lines(spark, exports)), EXPORT_LINE_SCHEMA
    )
    return result
