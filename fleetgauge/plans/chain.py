"""End-to-end pipeline from device logs to analytic documents."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators.log_lines import DEFAULT_ORGANIZATION
from fleetgauge.operators.rows import empty_dataframe
from fleetgauge.periods import trailing_bound
from fleetgauge.plans.analyze import analyze_datapoints
from fleetgauge.plans.export import export_store
from fleetgauge.plans.ingest import load_new_logs
from fleetgauge.sinks.folders import require_disjoint_paths
from fleetgauge.sinks.tables import resolve_batch_name
from fleetgauge.sources.store import Source, store_table


def run_chain(
    spark: SparkSession,
    source: Source,
    workspace: str,
    as_of: int,
    hours: float,
    organization: str = DEFAULT_ORGANIZATION,
    run_name: str | None = None,
) -> DataFrame:
    """Load new logs, export the store's trailing window, analyze the export and return the documents.

    Writes ``datapoints``, ``rejected_lines``, ``ledger``, ``exports/<run>`` and ``analytics`` under
    ``workspace``. A run is identified by ``run_name`` (by default, its time window) and the store version, so
    a rerun skips completed stages unless it finds new logs. No file is loaded twice.
    """
    lower_bound = trailing_bound(as_of, hours)
    batch_name = resolve_batch_name(run_name or f"window_{lower_bound}_{as_of}")
    require_disjoint_paths(spark, source=source, workspace=workspace)
    store_path = f"{workspace}/datapoints"
    load_new_logs(
        spark,
        source,
        store_path,
        f"{workspace}/rejected_lines",
        f"{workspace}/ledger",
        organization=organization,
    )
    if not (table := store_table(spark, store_path)).version():
        # No logs have been ingested yet, so create an empty store for the downstream stages.
        table.append(empty_dataframe(spark, table.schema))
    batch_name = f"{batch_name}_v{table.version()}"
    exported = export_store(
        spark, store_path, f"{workspace}/exports/{batch_name}", as_of, hours
    )
    return analyze_datapoints(
        spark, exported, f"{workspace}/analytics", as_of, run_name=batch_name
    )
