"""Time ranges. All timestamps are Unix epoch milliseconds (UTC)."""

import math
from dataclasses import dataclass
from fractions import Fraction
from numbers import Integral, Real

from pyspark.sql import DataFrame

MINUTE = 60_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Named trailing windows that operators can request, in hours.
PRESET_HOURS = {"day": 24, "hour": 1, "quarter_hour": 0.25}


def validate_epoch(value: int, name: str) -> int:
    """Return ``value`` as a 64-bit timestamp, or raise a ValueError naming the argument."""
    if (
        isinstance(value, bool)
        or not isinstance(value, Integral)
        or not -(2**63) <= value < 2**63
    ):
        raise ValueError(
            f"{name} must be a whole number of milliseconds that fits 64 bits, got {value!r}"
        )
    return int(value)


def validate_duration(value: int, name: str = "a length of time") -> int:
    """Return ``value`` as a positive number of milliseconds, or raise a ValueError naming the argument."""
    if validate_epoch(value, name) <= 0:
        raise ValueError(f"{name} must be positive, got {value}")
    return int(value)


def trailing_bound(as_of: int, hours: float) -> int:
    """Return the exclusive lower bound of the window covering the ``hours`` before ``as_of``.

    The bound is computed exactly and is an integer, because Parquet predicate pushdown only
    applies when a BIGINT column is compared with a BIGINT.
    """
    if (
        isinstance(hours, bool)
        or not isinstance(hours, Real)
        or not 0 < hours < math.inf
    ):
        raise ValueError(f"hours must be a positive, finite number, got {hours!r}")
    lower_bound = math.floor(
        validate_epoch(as_of, "as_of") - Fraction(str(hours)) * HOUR
    )
    return validate_epoch(lower_bound, "as_of minus hours")


def filter_after(datapoints: DataFrame, lower_bound: int | None) -> DataFrame:
    """Return datapoints strictly after ``lower_bound``. If it is None, return all, including those with null timestamps."""
    if lower_bound is None:
        return datapoints
    return datapoints.filter(
        f"date.epoch > {validate_epoch(lower_bound, 'the time bound')}L"
    )


def window_bound(as_of: int | None, hours: float | None) -> int | None:
    """Return the ``trailing_bound``, or None (unbounded) if ``hours`` is None."""
    return None if hours is None else trailing_bound(as_of, hours)


@dataclass(frozen=True)
class Period:
    """An inclusive time range from ``first`` to ``last``, used to exclude invalid timestamps from reports."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if validate_epoch(self.first, "first") > validate_epoch(self.last, "last"):
            raise ValueError(
                f"a period cannot end ({self.last}) before it starts ({self.first})"
            )

    def select(self, datapoints: DataFrame) -> DataFrame:
        """Return the datapoints with a timestamp within the period."""
        return datapoints.filter(f"date.epoch BETWEEN {self.first}L AND {self.last}L")

    def presets(self) -> dict[str, int]:
        """Return the exclusive lower bound of each preset window; ``complete`` covers the whole period."""
        trailing_bounds = {
            name: trailing_bound(self.last, hours)
            for name, hours in PRESET_HOURS.items()
        }
        return {"complete": self.first - 1, **trailing_bounds}
