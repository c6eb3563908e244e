"""Forecast coverage from each device's level and trend, plus fleet-wide daily seasonality.

The seasonal pattern is fitted on the whole fleet. Each device's seasonal gain is shrunk toward 1
(the fleet pattern) and its trend toward 0, with stronger shrinkage for devices with less data.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import finite_or_null
from fleetgauge.learning.features import encode_time_of_day, valid_signal_sql
from fleetgauge.learning.models import dot_product_sql
from fleetgauge.operators.datapoints import (
    BY_DEVICE,
    filter_with_device_and_epoch,
    get_numeric_readings,
)
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.periods import DAY, HOUR, Period
from fleetgauge.session import reliable_checkpoint

# Ridge penalties: the noise variance divided by the parameter's variance across devices.
_GAIN_PENALTY = 200.0
_SLOPE_PENALTY = 300.0

_MOMENT_PAIRS = (
    ("sine", "sine"),
    ("sine", "cosine"),
    ("cosine", "cosine"),
    ("signal", "sine"),
    ("signal", "cosine"),
    ("signal", "days"),
    ("days", "days"),
    ("days", "sine"),
    ("days", "cosine"),
)


@dataclass(frozen=True)
class CoverageForecast:
    """Coverage model with time-of-day sine and cosine weights (``cycle``) and per-device parameters (``profiles``)."""

    history: Period
    cycle: tuple[float, float]
    profiles: DataFrame

    @classmethod
    def fit(cls, datapoints: DataFrame, history: Period) -> "CoverageForecast":
        """Fit the model on readings within ``history`` in a single scan."""
        readings_df = _add_time_features(
            get_numeric_readings(
                filter_with_device_and_epoch(history.select(datapoints))
            ),
            history,
            f"{valid_signal_sql('reading')} IS NOT NULL",
        )
        moments_df = reliable_checkpoint(
            summarize(
                with_columns(readings_df, signal=valid_signal_sql("reading")),
                BY_DEVICE,
                baseline="avg(reading)",
                # Noise is highly correlated within an hour, so cap the effective sample size at one per hour.
                n=f"least(count(signal), 1 + (max(date_epoch) - min(date_epoch)) / {HOUR})",
                **{
                    name: f"avg({name})"
                    for name in ("signal", "days", "sine", "cosine")
                },
                **{f"{x}_{y}": f"covar_pop({x}, {y})" for x, y in _MOMENT_PAIRS},
            )
        )
        seasonal_weights = _fit_daily_seasonality(moments_df)
        return cls(history, seasonal_weights, _profiles(moments_df, seasonal_weights))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` and ``baseline`` (the device's mean) to rows with ``device_id`` and ``date_epoch``.

        Rows for devices with no readings in the training period are dropped.
        """
        joined_df = _add_time_features(
            skew_aware_join(df, self.profiles, BY_DEVICE, spread_by="*"), self.history
        )
        model_estimate = F.expr(
            f"level + slope * days + gain * ({dot_product_sql(['sine', 'cosine'], self.cycle)})"
        )
        prediction = F.coalesce(model_estimate, finite_or_null("baseline"), F.lit(0.0))
        return joined_df.select(*df.columns, "baseline", prediction.alias("predicted"))


def backtest(datapoints: DataFrame, period: Period, horizon: int = DAY) -> DataFrame:
    """Hold out the last ``horizon`` ms of the period and forecast its readings from the earlier data."""
    cutoff = period.last - horizon
    holdout_df = get_numeric_readings(
        filter_with_device_and_epoch(Period(cutoff + 1, period.last).select(datapoints))
    )
    model = CoverageForecast.fit(datapoints, Period(period.first, cutoff))
    return model.predict(
        holdout_df.select("point_id", *BY_DEVICE, "date_epoch", "reading")
    )


def _add_time_features(
    df: DataFrame, history: Period, condition: str = "true"
) -> DataFrame:
    terms = {
        "days": f"(date_epoch - {history.last}L) / {DAY}",
        **encode_time_of_day("date_epoch"),
    }
    return with_columns(
        df, **{name: f"IF({condition}, {term}, NULL)" for name, term in terms.items()}
    )


def _fit_daily_seasonality(moments_df: DataFrame) -> tuple[float, float]:
    """Fit the sine and cosine weights by pooled least squares on data mean-centred per device."""
    pooled_moments = moments_df.selectExpr(
        *(f"coalesce(sum(n * {x}_{y}), 0D)" for x, y in _MOMENT_PAIRS[:5])
    ).first()
    sine_sine, sine_cosine, cosine_cosine, *signal_moments = pooled_moments
    normal_matrix = np.array(
        [[sine_sine, sine_cosine], [sine_cosine, cosine_cosine]]
    ) + np.eye(2)
    return tuple(np.linalg.solve(normal_matrix, signal_moments).tolist())


def _profiles(
    moments_df: DataFrame, seasonal_weights: tuple[float, float]
) -> DataFrame:
    def seasonal_term_sql(prefix: str) -> str:
        return f"({dot_product_sql([f'{prefix}sine', f'{prefix}cosine'], seasonal_weights)})"

    a, b = seasonal_weights
    variance = dot_product_sql(
        ["sine_sine", "sine_cosine", "cosine_cosine"], [a * a, 2 * a * b, b * b]
    )
    gain = f"(n * {seasonal_term_sql('signal_')} + {_GAIN_PENALTY}) / (n * ({variance}) + {_GAIN_PENALTY})"
    slope = f"n * (signal_days - gain * {seasonal_term_sql('days_')}) / (n * days_days + {_SLOPE_PENALTY})"
    fitted_df = with_columns(with_columns(moments_df, gain=gain), slope=slope)
    return fitted_df.selectExpr(
        *BY_DEVICE,
        "baseline",
        "gain",
        "slope",
        f"signal - slope * days - gain * {seasonal_term_sql('')} AS level",
    )
