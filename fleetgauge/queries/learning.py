"""Queries that train a model and return its scores. The SQL covers all columns except the model outputs."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.learning.forecast import backtest
from fleetgauge.periods import DAY, HOUR
from fleetgauge.plans import training
from fleetgauge.queries import sql_parts as sql
from fleetgauge.queries.dataset import AS_OF, PERIOD, datapoints, device_checks
from fleetgauge.sinks.folders import scratch_folder


def device_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a four-segment clustering model, and return each device's features and segment."""
    return training.train_segments(
        datapoints(spark, data_dir), scratch_folder(spark, "segment-model")
    )


SEGMENT_FEATURES_SQL = f"""
SELECT device_id, avg(reading) AS avg, stddev_samp(reading) AS stddev,
    coalesce(avg((value = 'DOWN')::INT) FILTER (datastream_id = 'presence'), 0) AS down_share
FROM {sql.POINTS} WHERE device_id IS NOT NULL GROUP BY device_id HAVING count(reading) >= 2"""


def coverage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day's readings with forecasts based on the preceding days."""
    return backtest(datapoints(spark, data_dir), PERIOD)


FORECAST_BASELINES_SQL = f"""
SELECT point_id, device_id, date_epoch, reading,
    avg(reading) FILTER (NOT {sql.IN_LAST_DAY}) OVER (PARTITION BY device_id) AS baseline
FROM {sql.READINGS} WHERE device_id IS NOT NULL AND {sql.IN_PERIOD}
QUALIFY {sql.IN_LAST_DAY} AND baseline IS NOT NULL"""


def faulty_device_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on inspection labels, save it, and return each device's fault probability."""
    model_path = scratch_folder(spark, "fault-model")
    return training.train_faults(
        datapoints(spark, data_dir), device_checks(spark, data_dir), PERIOD, model_path
    )


DEVICE_VERDICTS_SQL = """
SELECT DISTINCT device_id, faulty
FROM datapoints LEFT JOIN device_checks USING (device_id) WHERE device_id IS NOT NULL"""


def outage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an outage model with the last two days held out, and score the held-out readings."""
    model_path = scratch_folder(spark, "outage-model")
    return training.train_outages(
        datapoints(spark, data_dir), PERIOD, AS_OF - 2 * DAY, model_path
    )


OUTAGE_OUTCOMES_SQL = f"""
SELECT point_id, device_id, date_epoch, EXISTS (
    SELECT * FROM {sql.POINTS} d
    WHERE d.device_id = r.device_id AND d.datastream_id = 'presence' AND d.value = 'DOWN'
        AND d.date_epoch BETWEEN r.date_epoch + 1 AND r.date_epoch + {HOUR}
) AS went_down
FROM {sql.READINGS} r WHERE device_id IS NOT NULL AND date_epoch > {AS_OF - 2 * DAY} AND date_epoch <= {AS_OF - HOUR}"""


def unusual_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model of normal fleet behaviour, and rank all devices by anomaly score."""
    return training.train_behaviour(
        datapoints(spark, data_dir), PERIOD, scratch_folder(spark, "behaviour-model")
    )


DEVICES_SQL = "SELECT DISTINCT device_id FROM datapoints WHERE device_id IS NOT NULL"
