"""Predict, at each coverage reading, whether the device will report an outage within an hour."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetgauge.functions.clock import interval_index
from fleetgauge.learning.features import encode_time_of_day, valid_signal_sql
from fleetgauge.learning.models import Logistic
from fleetgauge.operators.datapoints import (
    BY_DEVICE,
    DOWN,
    WEAK_DBM,
    filter_with_device_and_epoch,
    get_numeric_readings,
    get_non_null_datapoints,
)
from fleetgauge.operators.joins import salted_join, salt_bitmask_sql
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.periods import HOUR, Period
from fleetgauge.schema import PRESENCE

_REG_PARAM = 0.001
_SIGNAL_SQL = valid_signal_sql("reading")

# To avoid data leakage, features use only the current reading and aggregates from earlier hours.
FEATURES = {
    "margin": f"coalesce({_SIGNAL_SQL}, usual, {WEAK_DBM}) - {WEAK_DBM}",
    "below_usual": f"coalesce(usual - {_SIGNAL_SQL}, 0)",
    "below_recent": f"coalesce(recent - {_SIGNAL_SQL}, 0)",
    "proneness": "ln((coalesce(down_hours, 0) + 1) / (hours + 20))",
    **encode_time_of_day("date_epoch"),
}


def build_outage_examples(datapoints: DataFrame, period: Period) -> DataFrame:
    """Return the period's readings with features and a ``went_down`` label (outage within an hour).

    Device history is pre-aggregated by hour, so each window partition has at most one row per hour.
    """
    period_df = with_columns(
        filter_with_device_and_epoch(period.select(datapoints)),
        hour=interval_index("date.epoch", HOUR),
    )
    readings_df = get_numeric_readings(period_df).select(
        "point_id", *BY_DEVICE, "hour", "date_epoch", "reading"
    )
    outages_df = (
        get_non_null_datapoints(period_df, PRESENCE)
        .filter(f"value = '{DOWN}'")
        .selectExpr(*BY_DEVICE, "hour", "date_epoch AS down")
    )
    hourly_df = summarize(
        readings_df.unionByName(outages_df, allowMissingColumns=True),
        [*BY_DEVICE, "hour"],
        level=f"avg({_SIGNAL_SQL})",
        first_down="min(down)",
        last_down="max(down)",
        shares=salt_bitmask_sql("point_id"),
    )
    device_window = "PARTITION BY device_id ORDER BY hour"
    over_prior_hours = (
        f"OVER ({device_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    history_df = with_columns(
        hourly_df,
        usual=f"avg(level) {over_prior_hours}",
        recent=f"last(level, true) {over_prior_hours}",
        hours=f"count(*) {over_prior_hours}",
        down_hours=f"count(first_down) {over_prior_hours}",
        next_down=f"lead(first_down) OVER ({device_window})",
    )
    return salted_join(
        readings_df, history_df, [*BY_DEVICE, "hour"], "point_id"
    ).selectExpr(
        "point_id",
        *BY_DEVICE,
        "date_epoch",
        f"(last_down > date_epoch OR next_down <= date_epoch + {HOUR}) IS TRUE AS went_down",
        *(f"double({expression}) AS {name}" for name, expression in FEATURES.items()),
    )


@dataclass(frozen=True)
class OutageModel:
    """Logistic regression that predicts outages from how far a reading falls below its device's baseline."""

    regression: Logistic

    @classmethod
    def fit(cls, examples: DataFrame, trained_until: int) -> "OutageModel":
        """Train on the examples whose one-hour label window has closed by ``trained_until``."""
        train_df = examples.filter(f"date_epoch <= {trained_until - HOUR}L")
        return cls(Logistic.fit(train_df, list(FEATURES), "went_down", _REG_PARAM))

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the predicted ``risk`` to the output of ``build_outage_examples`` and drop the features."""
        return with_columns(examples, risk=self.regression.chance(list(FEATURES))).drop(
            *FEATURES
        )
