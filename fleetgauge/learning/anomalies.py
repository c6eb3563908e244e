"""Unsupervised anomaly detection for devices.

Normal behaviour is modelled by the mean and covariance of device features. The anomaly score is
the Mahalanobis distance from the mean, so unusual combinations of typical values are also detected.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.learning.features import build_behaviour_features
from fleetgauge.learning.models import Scaling, dot_product_sql
from fleetgauge.operators.ranks import rank_descending
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.periods import Period
from fleetgauge.session import reliable_checkpoint

# Clip z-scores during training so that outliers don't distort the baseline.
_CLIP_LIMIT = 3.0
# Added to the covariance diagonal so that a near-constant feature cannot dominate the score.
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class NormalBehaviour:
    """Baseline model of the fleet. ``whitening`` decorrelates standardized features and gives them unit variance."""

    scaling: Scaling
    centre: list[float]
    whitening: list[list[float]]

    @classmethod
    def fit(cls, features_df: DataFrame) -> "NormalBehaviour":
        scaling = Scaling.fit(features_df, features_df.drop("device_id").columns)
        num_features = len(scaling.features)
        vectors_df = features_df.selectExpr(
            f"array({', '.join(scaling.terms(_CLIP_LIMIT))}) AS point"
        )
        # One row per feature, with its mean and the mean of its product with each feature.
        moments_df = summarize(
            vectors_df.select("point", F.posexplode("point").alias("feature", "x")),
            ["feature"],
            mean="avg(x)",
            products=f"array({', '.join(f'avg(x * point[{index}])' for index in range(num_features))})",
        )
        centre = np.zeros(num_features)
        second_moments = np.zeros((num_features, num_features))
        for feature_index, mean, product_means in moments_df.collect():
            centre[feature_index], second_moments[feature_index] = mean, product_means
        covariance = (
            second_moments
            - np.outer(centre, centre)
            + _RIDGE_PENALTY * np.eye(num_features)
        )
        return cls(
            scaling,
            centre.tolist(),
            np.linalg.inv(np.linalg.cholesky(covariance)).tolist(),
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return each device's ``score``, its most anomalous feature (``reason``) and that feature's ``deviation``.

        The deviation is measured in standard deviations.
        """
        feature_cols = self.scaling.features
        terms_with_means = zip(
            feature_cols, self.scaling.terms(), self.centre, strict=True
        )
        deviations_df = with_columns(
            features_df,
            **{name: f"{term} - {mean!r}D" for name, term, mean in terms_with_means},
        )
        squared_distance = " + ".join(
            f"pow({dot_product_sql(feature_cols[: index + 1], row[: index + 1])}, 2)"
            for index, row in enumerate(self.whitening)
        )
        candidates = ", ".join(
            f"struct(abs({name}) AS size, '{name}' AS reason, {name} AS deviation)"
            for name in feature_cols
        )
        scored_df = with_columns(
            deviations_df,
            score=f"sqrt({squared_distance})",
            strongest=f"greatest({candidates})",
        )
        return scored_df.select(
            "device_id", "score", "strongest.reason", "strongest.deviation"
        )


def rank_anomalous_devices(
    datapoints: DataFrame, period: Period
) -> tuple[DataFrame, NormalBehaviour]:
    """Return all devices ranked by anomaly score (``place`` 1 is the most anomalous) and the fitted model."""
    features_df = reliable_checkpoint(build_behaviour_features(datapoints, period))
    model = NormalBehaviour.fit(features_df)
    ranked_df = rank_descending(
        reliable_checkpoint(model.score(features_df)),
        "score",
        "place",
        spread_by="device_id",
    )
    return ranked_df.select("device_id", "place", "score", "reason", "deviation"), model
