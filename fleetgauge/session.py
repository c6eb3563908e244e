"""Spark session configuration and the shared checkpoint directory for intermediate results."""

import atexit
import re
import shutil
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fleetgauge.periods import HOUR

# Streaming state grows with the fleet, so store it off-heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed key is worth an extra shuffle of the join output.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **ROCKSDB_STATE_SETTINGS,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Library config keys: the maximum measured size of a broadcast table, the row count above which
# a key or numeric range is split, and the duration of a timeline slice.
BROADCAST_BYTES = "spark.fleetgauge.broadcastBytes"
ROWS_PER_GROUP = "spark.fleetgauge.rowsPerGroup"
SLICE_MS = "spark.fleetgauge.sliceMs"
_DEFAULT_LIMITS = {
    BROADCAST_BYTES: 64 * 2**20,
    ROWS_PER_GROUP: 100_000,
    SLICE_MS: 6 * HOUR,
}


def build_session(
    app_name: str = "fleetgauge", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    The recommended settings affect only performance and maintenance; results are the same in any session.
    """
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**RECOMMENDED_SETTINGS, **(settings or {})}.items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_limit(spark: SparkSession, config_key: str) -> int:
    """Return a library tuning limit from the session config, or its default. Limits never affect results."""
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    missing = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)


@contextmanager
def splits_of_at_most(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily cap input splits at ``size`` bytes, unless the session's limit is already lower."""
    config_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(config_key)
    if (
        needs_override := spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            original_value
        )
        > size
    ):
        spark.conf.set(config_key, size)
    try:
        yield
    finally:
        if needs_override:
            spark.conf.set(config_key, original_value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It then gets a temporary folder that
    is removed when the process ends.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="fleetgauge-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    spark = rows.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run a few independent Spark actions concurrently so straggler tasks don't leave cores idle.

    Returns their results in order. Waits for all actions to finish before raising any error.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
