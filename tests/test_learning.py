"""Tests for model accuracy on held-out data, data leakage and model persistence."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.learning.forecast import backtest
from fleetgauge.learning.segments import FEATURES
from fleetgauge.periods import DAY, HOUR
from fleetgauge.plans import training
from fleetgauge.queries import dataset, learning
from fleetgauge.queries.dataset import AS_OF, PERIOD
from tests.comparing import assert_rows_equal
from tests.making import make_df, make_datapoint


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def datapoints(spark, data_root):
    return dataset.datapoints(spark, str(data_root / "sf0.01"))


def area_under_curve(labels, scores):
    """Return ROC AUC: the probability that a positive scores above a negative, with ties counting as half."""
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    assert min(positives, negatives) >= 100 and scores.between(0, 1).all()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_segments_are_compact_and_devices_are_assigned_to_nearest_centroid(
    spark, large
):
    devices = learning.device_segments(spark, large).toPandas()
    features = devices[list(FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(devices.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == devices.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(devices)), devices.segment].sum()
        <= 0.65 * (scaled.to_numpy() ** 2).sum()
    )


def test_saved_segment_model_reproduces_training_assignments(datapoints, tmp_path):
    assignments = training.train_segments(datapoints, f"{tmp_path}/model")
    in_subset = F.xxhash64("device_id") > 0
    assert_rows_equal(
        training.assign_segments(datapoints.where(in_subset), f"{tmp_path}/model"),
        assignments.where(in_subset),
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_per_device_mean_baseline(spark, data_root, size):
    pdf = learning.coverage_forecast(spark, str(data_root / size)).toPandas()
    assert len(pdf) >= 1000 and np.isfinite(pdf.predicted).all()
    assert (pdf.predicted - pdf.reading).abs().mean() <= 0.97 * (
        pdf.baseline - pdf.reading
    ).abs().mean()


def test_forecast_has_no_leakage_from_holdout_day(datapoints):
    perturbed_value = F.expr(
        f"IF(date.epoch > {AS_OF - DAY}, translate(value, '789', '123'), value)"
    )
    perturbed_df = datapoints.withColumn("value", perturbed_value)
    assert_rows_equal(
        backtest(perturbed_df, PERIOD).drop("reading"),
        backtest(datapoints, PERIOD).drop("reading"),
    )


def test_fault_scores_separate_faulty_from_healthy_devices(spark, large):
    labeled = (
        learning.faulty_device_scores(spark, large)
        .where("faulty IS NOT NULL")
        .toPandas()
    )
    assert area_under_curve(labeled.faulty, labeled.score) >= 0.75


def test_fault_score_does_not_leak_the_devices_own_label(
    spark, datapoints, data_root, tmp_path
):
    checks = dataset.device_checks(spark, str(data_root / "sf0.01"))
    scores = training.train_faults(datapoints, checks, PERIOD, f"{tmp_path}/model")
    device = scores.where("faulty").orderBy("device_id").first()
    is_target = F.col("device_id") == device.device_id
    flipped = checks.withColumn("faulty", F.col("faulty") != is_target)
    rescored = (
        training.train_faults(datapoints, flipped, PERIOD, f"{tmp_path}/other")
        .where(is_target)
        .first()
    )
    assert (rescored.faulty, rescored.score) == (False, pytest.approx(device.score))

    unlabeled_scores = scores.where("faulty IS NULL").drop("faulty")
    unlabeled_points = datapoints.join(unlabeled_scores, "device_id", "left_semi")
    assert_rows_equal(
        training.score_faults(unlabeled_points, PERIOD, f"{tmp_path}/model"),
        unlabeled_scores,
    )


def test_outage_risk_ranks_pre_outage_readings_higher(spark, large):
    pdf = learning.outage_risk(spark, large).toPandas()
    assert area_under_curve(pdf.went_down, pdf.risk) >= 0.85


def test_outage_risk_has_no_leakage_from_future_data(datapoints, tmp_path):
    cutoff = AS_OF - 2 * DAY
    now = AS_OF - 2 * DAY + 3 * HOUR
    history = datapoints.where(f"date.epoch <= {now}")
    full_data_scores = training.train_outages(
        datapoints, PERIOD, cutoff, f"{tmp_path}/model"
    ).where(f"date_epoch <= {now}")
    as_of_scores = training.train_outages(
        history, PERIOD, cutoff, f"{tmp_path}/other"
    ).drop("went_down")
    assert not as_of_scores.isEmpty()
    assert_rows_equal(full_data_scores.drop("went_down"), as_of_scores)
    saved_model_scores = training.score_outages(
        history, PERIOD, f"{tmp_path}/model"
    ).where(f"date_epoch > {cutoff}")
    assert_rows_equal(saved_model_scores.drop("went_down"), as_of_scores)


def test_anomalous_device_is_ranked_first(spark, tmp_path):
    rng = random.Random(9)

    def make_device_rows(name, spread):
        level = rng.gauss(-85, 5)
        epochs = range(PERIOD.first, PERIOD.last, 6 * HOUR)
        return [
            make_datapoint(
                epoch, epoch, f"{level + rng.uniform(-spread, spread):.1f}", device=name
            )
            for epoch in epochs
        ]

    outlier_rows = make_device_rows("odd", spread=40)
    normal_rows = [
        row for i in range(60) for row in make_device_rows(f"usual-{i}", spread=5)
    ]
    top_ranked = training.train_behaviour(
        make_df(spark, normal_rows + outlier_rows), PERIOD, f"{tmp_path}/model"
    ).where("place = 1")
    assert_rows_equal(
        top_ranked.select("device_id", "reason"), [("odd", "coverage_spread")]
    )
    assert_rows_equal(
        training.score_behaviour(
            make_df(spark, outlier_rows), PERIOD, f"{tmp_path}/model"
        ),
        top_ranked.drop("place"),
    )
