"""Helpers for preparing document input and checkpointing intermediate results."""

import gc
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import lengths_to_offsets, run_offsets
from fleetgauge.session import reliable_checkpoint, unless_set

MIB = 2**20


def select_texts(documents: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` with nulls replaced by empty strings, and any ``extra_columns``."""
    columns = {
        "doc_id": F.expr("bigint(doc_id)"),
        "text": F.expr("coalesce(string(text), '')"),
        **extra_columns,
    }
    return documents.select(*(column.alias(name) for name, column in columns.items()))


def slice_by_bytes(texts: pa.Array, target_bytes: int = MIB) -> Iterator[slice]:
    """Split ``texts`` into row slices of at most ``target_bytes`` each, not counting a slice's last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return (slice(*bounds) for bounds in pairwise(run_offsets(starts // target_bytes)))


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = MIB
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``target_bytes`` of ``text`` to bound a task's working memory."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], target_bytes):
            yield batch[row_slice]


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder and immediately clean up its upstream shuffle files."""
    with unless_set(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        # The setting is read when a DataFrame is created, so create a new one.
        return reliable_checkpoint(df.select("*"))


def drop_size_estimate(df: DataFrame) -> DataFrame:
    """Discard the optimizer's size estimate for a materialized ``df``. Intended for narrow tables in loops.

    A join's estimate is the product of its inputs' estimates, and checkpoints preserve it. Each iteration
    therefore multiplies its number of digits, until computing it exhausts planning time and memory.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


def release_unused(spark: SparkSession) -> None:
    """Trigger Python and JVM garbage collection so Spark can clean up unreferenced plans and checkpoints.

    Spark detects them only during garbage collection, which it otherwise requests every 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()
