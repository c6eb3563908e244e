"""Shared components for feature scaling, model training and persistence.

Models are trained on Spark. Their few fitted parameters are stored as JSON and applied as column
expressions, so scoring uses Spark's code generation and needs no UDF.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields, is_dataclass
from typing import TypeVar

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import finite_or_null
from fleetgauge.sinks.folders import Folder, fingerprint_args, publish_atomically

Model = TypeVar("Model")


@dataclass(frozen=True)
class Scaling:
    """Standard scaler holding the mean and standard deviation of each feature."""

    features: list[str]
    means: list[float]
    spreads: list[float]

    @classmethod
    def fit(cls, df: DataFrame, feature_cols: Sequence[str]) -> "Scaling":
        finite_cols = [finite_or_null(name) for name in feature_cols]
        means, stddevs = df.agg(
            F.array(*map(F.avg, finite_cols)), F.array(*map(F.stddev_pop, finite_cols))
        ).first()
        return cls(
            list(feature_cols),
            [_finite_or_zero(mean) for mean in means],
            [_finite_or_zero(stddev) for stddev in stddevs],
        )

    def terms(self, clip_limit: float | None = None) -> list[str]:
        """Return SQL for each feature's z-score, clipped at ``clip_limit``. Missing and constant features map to 0."""
        terms = []
        for name, mean, stddev in zip(
            self.features, self.means, self.spreads, strict=True
        ):
            z_score = (
                f"IF(abs({name}) < double('inf'), ({name} - {mean!r}D) / {stddev!r}D, 0D)"
                if stddev
                else "0D"
            )
            terms.append(
                z_score
                if clip_limit is None
                else f"least(greatest({z_score}, {-clip_limit!r}D), {clip_limit!r}D)"
            )
        return terms


@dataclass(frozen=True)
class Logistic:
    """A fitted logistic regression model."""

    weights: list[float]
    intercept: float

    @classmethod
    def fit(
        cls, df: DataFrame, terms: Sequence[str], label_col: str, reg_param: float
    ) -> "Logistic":
        """Fit on the boolean ``label_col``, falling back to an intercept-only model if either class is absent."""
        positive_count, total_count = df.agg(
            F.count_if(label_col), F.count(label_col)
        ).first()
        if not 0 < positive_count < total_count:
            return cls(
                [0.0] * len(terms),
                math.log((positive_count + 1) / (total_count - positive_count + 1)),
            )
        train_df = df.select(
            assemble_vector(terms).alias("features"),
            F.col(label_col).cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=reg_param, tol=1e-4).fit(train_df)
        return cls(model.coefficients.toArray().tolist(), model.intercept)

    def chance(self, terms: Sequence[str]) -> Column:
        return F.expr(
            f"1 / (1 + exp(-({self.intercept!r}D + {dot_product_sql(terms, self.weights)})))"
        )


def assemble_vector(terms: Sequence[str]) -> Column:
    """Assemble SQL expressions into an MLlib feature vector."""
    return array_to_vector(F.expr(f"CAST(array({', '.join(terms)}) AS ARRAY<DOUBLE>)"))


def dot_product_sql(terms: Sequence[str], weights: Sequence[float]) -> str:
    """Return SQL for the dot product of ``terms`` and ``weights``."""
    return " + ".join(
        f"{float(weight)!r}D * ({term})"
        for term, weight in zip(terms, weights, strict=True)
    )


def save_model(
    spark: SparkSession, model: object, path: str, overwrite: bool = False
) -> None:
    """Save a model to a directory as a single line of JSON."""
    model_json = json.dumps(asdict(model))
    model_df = spark.range(1, numPartitions=1).select(F.lit(model_json))
    publish_atomically(
        Folder(spark, path),
        model_df.write.text,
        fingerprint_args(model_json),
        overwrite,
    )


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model written by ``save_model``."""
    return _deserialize(model_class, json.loads(spark.read.text(path).first()[0]))


def _deserialize(target_type: type, data: object) -> object:
    if not is_dataclass(target_type):
        return data
    return target_type(
        **{
            field.name: _deserialize(field.type, data[field.name])
            for field in fields(target_type)
        }
    )


def _finite_or_zero(value: float | None) -> float:
    return value if value is not None and math.isfinite(value) else 0.0
