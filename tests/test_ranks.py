"""Tests that compare order statistics with in-memory reference results."""

import random

import numpy as np
import pytest

from fleetgauge.operators import ranks
from tests.comparing import assert_rows_equal

QUANTILES = {"p00": 0.0, "p33": 1 / 3, "p50": 0.5, "p100": 1.0}


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(5)
    return {
        "wide": [rng.gauss(0, 1) * 10 ** rng.randint(-8, 8) for _ in range(200)],
        "one band": [-90 + rng.random() * 1e-3 for _ in range(300)],
        "nested clusters": [
            1000 + rng.random() * 10.0 ** -rng.randint(1, 5) for _ in range(300)
        ],
        "repeats": [float(rng.randint(-2, 2)) for _ in range(100)],
        None: [7.0],
    }


@pytest.mark.parametrize("huge", [False, True])
def test_percentiles_are_exact(spark, groups, huge, request):
    if huge:
        request.getfixturevalue("as_if_huge")
    df = spark.createDataFrame(
        [(key, x) for key, values in groups.items() for x in values],
        "key string, x double",
    )
    expected = [
        (key, len(values), *np.quantile(values, list(QUANTILES.values())).tolist())
        for key, values in groups.items()
    ]
    assert_rows_equal(ranks.compute_percentiles(df, ["key"], "x", QUANTILES), expected)


def test_integers_beyond_double_precision_remain_distinct(spark, as_if_huge):
    df = spark.createDataFrame(
        [("a", 2**63 - 1 - offset) for offset in range(21)], "key string, x long"
    )
    assert_rows_equal(
        ranks.values_at_ranks(df, ["key"], "x", {"middle": "n DIV 2"}),
        [("a", 21, 2**63 - 11)],
    )


def test_percentiles_apply_row_weights(spark):
    df = spark.createDataFrame([("a", 1.0, 3), ("a", 9.0, 1)], ["key", "x", "copies"])
    assert_rows_equal(
        ranks.compute_percentiles(df, ["key"], "x", {"p75": 0.75}, "copies"),
        [("a", 4, 3.0)],
    )


def test_rejects_quantiles_outside_zero_to_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        ranks.compute_percentiles(spark.range(1), [], "id", {"p": 50})


def test_ties_share_a_rank(spark, groups):
    values = [x for group in groups.values() for x in group]
    ranked = ranks.rank_descending(
        spark.createDataFrame(list(enumerate(values)), ["id", "x"]), "x", "place", "id"
    )
    assert_rows_equal(
        ranked,
        [
            (x, row_id, 1 + sum(other > x for other in values))
            for row_id, x in enumerate(values)
        ],
    )
