"""Export the store, or the analytic documents, to a folder of text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import finite_or_null
from fleetgauge.operators.json_lines import (
    KEEP_NULLS,
    to_documents,
    to_pairs,
    with_field_names,
)
from fleetgauge.operators.rows import with_columns, ensure_parallelism
from fleetgauge.periods import trailing_bound
from fleetgauge.schema import (
    ANALYTIC_SCHEMA,
    DOUBLE,
    KEYED_ANALYTIC_SCHEMA,
    SERIES_KEYS,
    SERIES_ANALYTIC_SCHEMA,
    STATS_SCHEMA,
)
from fleetgauge.sinks.folders import (
    Folder,
    fingerprint_args,
    publish_atomically,
    require_disjoint_paths,
)
from fleetgauge.sinks.formats import FAST_GZIP_OPTIONS
from fleetgauge.sinks.tables import Table
from fleetgauge.sources.store import Source, read_store, read_table, source_fingerprint
from fleetgauge.sources.text import read_json_export, read_pair_export

JSON, PAIRS = "json", "pairs"


def export_store(
    spark: SparkSession,
    source: Source,
    target: str,
    as_of: int | None = None,
    hours: float | None = None,
    mode: str = JSON,
    overwrite: bool = False,
    compression: str = "gzip",
) -> DataFrame:
    """Write datapoints as text, one per line, and return them as read back from the export.

    Mode ``json`` writes one JSON object per datapoint in the ``hours`` before ``as_of``, or in the whole
    store if ``hours`` is None. Mode ``pairs`` always exports the whole store, as ``(key,document)``.
    Files are gzipped by default; ``compression="none"`` writes plain text, at over ten times the size.

    The folder is published atomically. Rerunning the same export keeps the existing output; a
    different export, or one from a store that has changed, is rejected unless ``overwrite`` is set.
    """
    if mode not in (JSON, PAIRS):
        raise ValueError(f"mode must be {JSON!r} or {PAIRS!r}, got {mode!r}")
    lower_bound = (
        trailing_bound(as_of, hours) if mode == JSON and hours is not None else None
    )
    require_disjoint_paths(spark, source=source, target=target)
    fingerprint = fingerprint_args(source_fingerprint(spark, source), mode, lower_bound)
    datapoints = ensure_parallelism(read_store(spark, source, lower_bound))

    def write(path: str) -> None:
        if mode == JSON:
            to_documents(datapoints).write.options(**FAST_GZIP_OPTIONS).json(
                path, compression=compression, **KEEP_NULLS
            )
        else:
            to_pairs(datapoints).write.options(**FAST_GZIP_OPTIONS).text(
                path, compression=compression
            )

    publish_atomically(Folder(spark, target), write, fingerprint, overwrite)
    return (
        read_json_export(spark, target)
        if mode == JSON
        else read_pair_export(spark, target)
    )


def export_analytics(
    spark: SparkSession,
    source: Source,
    target: str,
    keyed: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Write analytic documents as JSON lines for import into a document database, and return them as read back.

    Set ``keyed`` if the source is a keyed analytics table. JSON has no NaN or infinity, so non-finite
    values are written as null. An existing export is kept or replaced as in ``export_store``.
    """
    require_disjoint_paths(spark, source=source, target=target)
    fingerprint = fingerprint_args(
        source_fingerprint(spark, source), "analytics", keyed
    )
    schema = KEYED_ANALYTIC_SCHEMA if keyed else ANALYTIC_SCHEMA
    if (
        not isinstance(source, DataFrame)
        and Table(spark, source, schema).key == SERIES_KEYS
    ):
        # Live documents have neither a surrogate key nor a period.
        schema = SERIES_ANALYTIC_SCHEMA
    documents = with_field_names(_with_finite_stats(read_table(spark, source, schema)))
    publish_atomically(
        Folder(spark, target),
        documents.write.options(**KEEP_NULLS).json,
        fingerprint,
        overwrite,
    )
    return spark.read.schema(documents.schema).json(target, mode="FAILFAST")


def _with_finite_stats(documents: DataFrame) -> DataFrame:
    double_fields = [field.name for field in STATS_SCHEMA if field.dataType == DOUBLE]
    if "stats" not in documents.columns:
        return with_columns(
            documents,
            **{
                name: finite_or_null(name)
                for name in double_fields
                if name in documents.columns
            },
        )
    stats = F.col("stats")
    for name in double_fields:
        stats = stats.withField(name, finite_or_null(f"stats.{name}"))
    return with_columns(documents, stats=stats)
