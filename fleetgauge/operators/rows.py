"""General-purpose DataFrame helpers for projection, aggregation and row selection."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(0)
        .select(F.from_json(F.lit("{}"), schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def summarize(
    rows: DataFrame, keys: Sequence[str | Column], **measures: str | Column
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates, given as SQL expressions or Columns."""
    return rows.groupBy(*keys).agg(*_alias_columns(measures))


def with_columns(rows: DataFrame, **columns: str | Column) -> DataFrame:
    """Add or replace the named columns, given as SQL expressions or Columns."""
    return rows.withColumns(
        {
            name: F.expr(expr) if isinstance(expr, str) else expr
            for name, expr in columns.items()
        }
    )


def with_columns_once(rows: DataFrame, **columns: str | Column) -> DataFrame:
    """Add expensive columns, evaluating each once per row regardless of how it is used downstream."""
    return expand_struct_once(rows, F.struct(*_alias_columns(columns)))


def expand_struct_once(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating the struct once per row.

    Catalyst pushes a filter below a projection by inlining the column's expression at every
    reference. It cannot do that with the output of a generator.
    """
    return rows.select("*", F.inline(F.array(struct_column)))


def max_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
    **measures: str,
) -> DataFrame:
    """Return each key's maximum row by ``order``, optionally limited to ``columns``, plus group-level ``measures``.

    Unlike a window function, this aggregates map-side, so a hot key shuffles only one row per task.
    """
    return _select_row_per_key(F.max_by, rows, keys, order, columns, measures)


def keep_least(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
    **measures: str,
) -> DataFrame:
    """Return each key's minimum row by ``order``; see ``max_row_per_key``."""
    return _select_row_per_key(F.min_by, rows, keys, order, columns, measures)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions for expensive per-row work.

    Large inputs already have enough partitions and are returned unchanged, without a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() * 2 > parallelism:
        return rows
    return rows.repartition(parallelism)


def _alias_columns(columns: dict[str, str | Column]) -> list[Column]:
    return [
        (
            F.expr(f"{column} AS `{name}`")
            if isinstance(column, str)
            else column.alias(name)
        )
        for name, column in columns.items()
    ]


def _select_row_per_key(
    agg_func: Callable[..., Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None,
    measures: dict[str, str],
) -> DataFrame:
    value_columns = [name for name in columns or rows.columns if name not in keys]
    # Spark uses sort-based aggregation for structs. A leading hash key resolves most comparisons on its own.
    selected = summarize(
        rows,
        [F.xxhash64(*keys), *keys],
        _kept=agg_func(F.struct(*value_columns), F.struct(*order)),
        **measures,
    )
    return selected.select(*keys, "_kept.*", *measures)
