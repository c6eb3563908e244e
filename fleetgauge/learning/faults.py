"""Predict device fault probability, using field inspection results as labels."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.learning.features import HEALTH_FEATURES, build_device_features
from fleetgauge.learning.models import Logistic, Scaling
from fleetgauge.periods import Period
from fleetgauge.session import reliable_checkpoint, run_concurrently

# Clip features at this many standard deviations so that a single outlier cannot skew the model.
_CLIP_LIMIT = 4.0
_REG_PARAM = 0.05


@dataclass(frozen=True)
class FaultModel:
    """A logistic regression on a device's health features."""

    scaling: Scaling
    regression: Logistic

    @classmethod
    def fit(cls, labelled_df: DataFrame, scaling: Scaling) -> "FaultModel":
        return cls(
            scaling,
            Logistic.fit(labelled_df, scaling.terms(_CLIP_LIMIT), "faulty", _REG_PARAM),
        )

    def chance(self) -> Column:
        return self.regression.chance(self.scaling.terms(_CLIP_LIMIT))

    def score(self, datapoints: DataFrame, period: Period) -> DataFrame:
        """Return the fault probability (``score``) of every device in ``datapoints``."""
        return build_device_features(datapoints, period, HEALTH_FEATURES).select(
            "device_id", self.chance().alias("score")
        )


def score_fleet(
    datapoints: DataFrame, checks: DataFrame, period: Period, num_folds: int = 4
) -> tuple[DataFrame, FaultModel]:
    """Return every device's label and score, and the model trained on all labelled devices.

    Labelled devices are split into ``num_folds`` folds and scored out-of-fold to prevent label
    leakage. Neither features nor fold assignments depend on the device ID string.
    """
    if num_folds < 2:
        raise ValueError(f"at least two folds are needed, got {num_folds}")
    agg_exprs = {
        **HEALTH_FEATURES,
        "fold": f"int(pmod(xxhash64(min(point_id)), {num_folds}))",
    }
    devices_df = reliable_checkpoint(
        build_device_features(datapoints, period, agg_exprs).join(
            checks, "device_id", "left"
        )
    )
    scaling = Scaling.fit(devices_df, list(HEALTH_FEATURES))
    labelled_df = devices_df.filter("faulty IS NOT NULL")
    train_dfs = [
        labelled_df,
        *(labelled_df.filter(f"fold != {fold}") for fold in range(num_folds)),
    ]
    model, *fold_models = run_concurrently(
        devices_df.sparkSession,
        *(partial(FaultModel.fit, df, scaling) for df in train_dfs),
    )
    score = F.when(F.isnull("faulty"), model.chance())
    for fold, fold_model in enumerate(fold_models):
        score = score.when(F.col("fold") == fold, fold_model.chance())
    return devices_df.select("device_id", "faulty", score.alias("score")), model
