"""Cluster devices into segments by mean coverage, coverage variability and downtime."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import to_decimal
from fleetgauge.learning.models import Scaling, assemble_vector
from fleetgauge.operators.datapoints import BY_DEVICE, DOWN, filter_streams
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.schema import COVERAGE, PRESENCE

FEATURES = ("avg", "stddev", "down_share")


def build_segment_features(datapoints: DataFrame) -> DataFrame:
    """Compute clustering features for each device with at least two readings."""
    filtered_df = filter_streams(
        datapoints.filter("device_id IS NOT NULL"), [COVERAGE, PRESENCE]
    )
    return summarize(
        with_columns(
            filtered_df,
            reading=F.when(F.col("datastream_id") == COVERAGE, to_decimal("value")),
        ),
        BY_DEVICE,
        avg="avg(reading)",
        stddev="IF(count(reading) > 1, stddev_samp(reading), NULL)",
        down_share=f"coalesce(avg(IF(datastream_id = '{PRESENCE}', int(value = '{DOWN}'), NULL)), 0D)",
    ).filter("stddev IS NOT NULL")


@dataclass(frozen=True)
class SegmentModel:
    """K-means model holding the feature scaling and the standardized cluster centroids."""

    scaling: Scaling
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, features: DataFrame, num_segments: int = 4, seed: int = 0
    ) -> "SegmentModel":
        """Fit the centroids with k-means. Segments are numbered in ascending order of mean coverage."""
        scaling = Scaling.fit(features, FEATURES)
        if not any(scaling.spreads):
            return cls(scaling, [[0.0] * len(FEATURES)])
        vectors_df = features.select(assemble_vector(scaling.terms()).alias("features"))
        model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(vectors_df)
        return cls(
            scaling, sorted(centroid.tolist() for centroid in model.clusterCenters())
        )

    def assign(self, features: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of the nearest centroid."""
        scaled_exprs = self.scaling.terms()
        distance_exprs = [
            " + ".join(
                f"pow({expr} - {coord!r}D, 2)"
                for expr, coord in zip(scaled_exprs, centroid, strict=True)
            )
            for centroid in self.centres
        ]
        distances_df = with_columns(
            features, distances=f"array({', '.join(distance_exprs)})"
        )
        return with_columns(
            distances_df,
            segment="int(array_position(distances, array_min(distances)) - 1)",
        ).drop("distances")
