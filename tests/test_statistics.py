"""Tests for exact order statistics on large groups, checked against NumPy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count

from tallyhouse.operators.statistics import exact_quantiles, trimmed_mean
from tests.support import assert_same_rows

QUANTILES = {
    "least": 0.0,
    "median": 0.5,
    "beside_median": 0.501,
    "p99": 0.99,
    "greatest": 1.0,
}


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(1)
    return {
        "long tail": rng.lognormal(0, 3, 30_000),
        "rising": np.arange(20_001.0),
        "half tied": np.concatenate([np.zeros(10_000), rng.normal(0, 1, 10_000)]),
        "gap at the median": np.repeat([1.0, 9.0], 5_000),
        "constant": np.full(4_000, 7.0),
        "single": np.array([3.0]),
        None: rng.normal(0, 1, 2_600),
    }


@pytest.fixture(scope="module")
def values(spark, groups):
    """Return a DataFrame of all groups, plus a null value in one group and an additional all-null group."""
    pairs = [
        (key, value) for key, group_values in groups.items() for value in group_values
    ] + [("rising", None), ("no value", None)]
    keys, numbers = zip(*pairs)
    return spark.createDataFrame(
        pa.table({"key": keys, "value": numbers, "id": range(len(pairs))})
    ).repartition(7)


def test_quantiles_are_exact(at_both_sizes, groups, values):
    expected = [
        (
            key,
            *np.quantile(group_values, list(QUANTILES.values())).tolist(),
            len(group_values),
        )
        for key, group_values in groups.items()
    ]
    expected.append(("no value", *[None] * len(QUANTILES), 0))
    assert_same_rows(
        exact_quantiles(values, ["key"], "value", QUANTILES, n=count("value")), expected
    )


def test_trimmed_mean_excludes_both_tails(at_both_sizes, groups, values):
    expected = []
    for key, group_values in groups.items():
        n_trimmed = len(group_values) // 7
        expected.append(
            (
                key,
                len(group_values),
                n_trimmed,
                float(
                    np.sort(group_values)[
                        n_trimmed : len(group_values) - n_trimmed
                    ].mean()
                ),
            )
        )
    assert_same_rows(trimmed_mean(values, ["key"], "value", "id", one_in=7), expected)
