"""Daily HyperLogLog sketches for estimating the number of active devices over any date range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from fleetgauge.operators.rows import summarize
from fleetgauge.reports.estimates import daily_device_sketches
from fleetgauge.schema import BIGINT, STRING, build_schema
from fleetgauge.sinks.folders import require_disjoint_paths
from fleetgauge.sinks.tables import Table
from fleetgauge.sources.store import Source, read_store, read_table

DEVICE_SKETCH_SCHEMA = build_schema(
    organization_id=STRING, day_start=BIGINT, points=BIGINT, sketch=BinaryType()
)


def add_device_sketches(
    spark: SparkSession, source: Source, target: str, run_name: str | None = None
) -> DataFrame:
    """Append daily sketches of ``source`` to the target, and return the merged sketches.

    The source must contain only datapoints that no previous run has processed. Sketches are mergeable,
    so late-arriving datapoints don't require recomputing a stored day.
    """
    require_disjoint_paths(spark, source=source, target=target)
    Table(spark, target, DEVICE_SKETCH_SCHEMA).append(
        daily_device_sketches(read_store(spark, source)), run_name
    )
    return read_device_sketches(spark, target)


def read_device_sketches(spark: SparkSession, source: Source) -> DataFrame:
    """Return one sketch and datapoint count per organization and day, merged across all runs."""
    sketches = read_table(spark, source, DEVICE_SKETCH_SCHEMA)
    return summarize(
        sketches,
        ["organization_id", "day_start"],
        points="sum(points)",
        sketch="hll_union_agg(sketch)",
    )
