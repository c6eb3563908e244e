"""Jobs that train a model and save it to the ``model`` directory, or score new data with a saved model."""

from pyspark.sql import DataFrame

from fleetgauge.learning.anomalies import NormalBehaviour, rank_anomalous_devices
from fleetgauge.learning.faults import FaultModel, score_fleet
from fleetgauge.learning.features import build_behaviour_features
from fleetgauge.learning.models import load_model, save_model
from fleetgauge.learning.outages import OutageModel, build_outage_examples
from fleetgauge.learning.segments import SegmentModel, build_segment_features
from fleetgauge.periods import HOUR, Period, validate_epoch
from fleetgauge.session import reliable_checkpoint


def train_segments(
    datapoints: DataFrame, model: str, segments: int = 4, overwrite: bool = False
) -> DataFrame:
    """Cluster devices into segments by behaviour, and return each device's features and segment."""
    features = reliable_checkpoint(build_segment_features(datapoints))
    fitted_model = SegmentModel.fit(features, segments)
    save_model(datapoints.sparkSession, fitted_model, model, overwrite)
    return fitted_model.assign(features)


def assign_segments(datapoints: DataFrame, model: str) -> DataFrame:
    """Return each device's features and nearest segment, using a saved model."""
    return load_model(datapoints.sparkSession, SegmentModel, model).assign(
        build_segment_features(datapoints)
    )


def train_faults(
    datapoints: DataFrame,
    checks: DataFrame,
    period: Period,
    model: str,
    overwrite: bool = False,
) -> DataFrame:
    """Train a fault classifier on inspection results, and return each device's label and held-out score."""
    scores, fitted_model = score_fleet(datapoints, checks, period)
    save_model(datapoints.sparkSession, fitted_model, model, overwrite)
    return scores


def score_faults(datapoints: DataFrame, period: Period, model: str) -> DataFrame:
    """Predict each device's fault probability using a saved model."""
    return load_model(datapoints.sparkSession, FaultModel, model).score(
        datapoints, period
    )


def train_outages(
    datapoints: DataFrame,
    period: Period,
    trained_until: int,
    model: str,
    overwrite: bool = False,
) -> DataFrame:
    """Train an outage model on the datapoints up to ``trained_until``, and return scores for the later readings.

    The period's last hour is excluded because its labels aren't known yet.
    """
    is_held_out = f"date_epoch > {validate_epoch(trained_until, 'trained_until')} AND date_epoch <= {period.last - HOUR}"
    examples = reliable_checkpoint(build_outage_examples(datapoints, period))
    fitted_model = OutageModel.fit(examples, trained_until)
    save_model(datapoints.sparkSession, fitted_model, model, overwrite)
    return fitted_model.score(examples.filter(is_held_out))


def score_outages(datapoints: DataFrame, period: Period, model: str) -> DataFrame:
    """Predict the risk of a device outage within an hour after each reading, using a saved model."""
    return load_model(datapoints.sparkSession, OutageModel, model).score(
        build_outage_examples(datapoints, period)
    )


def train_behaviour(
    datapoints: DataFrame, period: Period, model: str, overwrite: bool = False
) -> DataFrame:
    """Fit a baseline of normal fleet behaviour, and return all devices ranked by their distance from it."""
    ranking, fitted_model = rank_anomalous_devices(datapoints, period)
    save_model(datapoints.sparkSession, fitted_model, model, overwrite)
    return ranking


def score_behaviour(datapoints: DataFrame, period: Period, model: str) -> DataFrame:
    """Return each device's distance from a saved behaviour baseline, and its most anomalous feature."""
    baseline = load_model(datapoints.sparkSession, NormalBehaviour, model)
    return baseline.score(build_behaviour_features(datapoints, period))
