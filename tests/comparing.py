"""Order-insensitive row comparison with floating-point tolerance."""

import math

from pyspark.sql import DataFrame


def to_tuples(value):
    """Recursively convert rows, dicts and lists to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(to_tuples(item) for item in value)
        if isinstance(value, list | tuple)
        else value
    )


def collect_sorted_rows(result):
    """Collect a DataFrame or iterable of rows into a deterministically sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = zip(
            *(column.to_pylist() for column in result.toArrow().columns), strict=True
        )
    return sorted((to_tuples(row) for row in result), key=_sort_key)


def assert_rows_equal(actual, expected):
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert got == wanted or _is_close(
            got, wanted
        ), f"got {got!r:.600}, expected {wanted!r:.600}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row):
    non_floats = [item for item in row if not isinstance(item, float)]
    return repr(non_floats), [
        math.inf if math.isnan(item) else item
        for item in row
        if isinstance(item, float)
    ]


def _is_close(got, wanted):
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
