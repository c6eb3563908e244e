"""Surrogate keys for new rows, assigned without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.rows import summarize

# One write uses 2^33 keys per partition, so this is enough for a million partitions.
_KEYS_PER_WRITE = 2**53
_KEY_UPPER_BOUND = 2**63


def free_keys(df: DataFrame, column: str) -> range:
    """Find a range of keys that is unused in ``df`` and large enough for one write.

    The range starts after the maximum key, so newer rows get larger keys. If externally assigned
    keys reach the end of the 64-bit range, the highest sufficiently large gap is used instead.
    """
    # Grouping by the top eight bits gives at most 256 rows.
    used_ranges = summarize(
        df, [F.shiftright(column, 56)], low=F.min(column), high=F.max(column)
    )
    upper_bound = _KEY_UPPER_BOUND
    for used_range in sorted(
        used_ranges.filter("low IS NOT NULL").collect(), reverse=True
    ):
        if upper_bound - used_range.high > _KEYS_PER_WRITE:
            return range(used_range.high + 1, upper_bound)
        upper_bound = used_range.low
    if upper_bound == _KEY_UPPER_BOUND:
        return range(1, upper_bound)
    if upper_bound + _KEY_UPPER_BOUND > _KEYS_PER_WRITE:
        return range(-_KEY_UPPER_BOUND, upper_bound)
    raise OverflowError(f"{column} has no free range left for new keys")


def get_remaining_keys(
    key_range: range, written: DataFrame, column: str
) -> range | None:
    """Return the part of ``key_range`` after its highest ``written`` key, or None if too small for another write."""
    max_key = (
        written.filter(F.col(column).between(key_range.start, key_range.stop - 1))
        .agg(F.max(column))
        .first()[0]
    )
    start = key_range.start if max_key is None else max_key + 1
    return (
        range(start, key_range.stop)
        if key_range.stop - start >= _KEYS_PER_WRITE
        else None
    )


def generate_surrogate_key(key_range: range) -> Column:
    """Generate a unique key in ``key_range`` for each row of a single write. Keys are not consecutive."""
    return F.monotonically_increasing_id() + key_range.start


def key_block(column: str) -> Column:
    """Return the index of the 65,536-key block containing each key. Rows written together span few blocks."""
    return F.shiftright(column, 16)
