"""Exact bracketed quantiles against NumPy's linear interpolation."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tablescope.operators.quantiles import SORTED_ROWS, exact_quantiles


def _groups():
    rng = np.random.default_rng(7)
    parts = [
        pd.DataFrame({"g": "skewed", "v": rng.lognormal(size=60000)}),
        pd.DataFrame({"g": "ties", "v": np.where(rng.random(30000) < 0.8, 0.0, rng.normal(size=30000))}),
        pd.DataFrame({"g": "one", "v": [5.0]}),
        pd.DataFrame({"g": "two", "v": [1.0, 2.0]}),
        pd.DataFrame({"g": "ints", "v": rng.integers(0, 40, size=5001).astype(float)}),
        pd.DataFrame({"g": "with_inf", "v": [1.0, 2.0, 3.0, np.inf, 4.0, 5.0, 6.0]}),
    ]
    return pd.concat(parts, ignore_index=True)


@pytest.mark.parametrize("sorted_rows", [SORTED_ROWS, 3])
def test_matches_numpy_for_every_group(spark, sorted_rows):
    pdf = _groups()
    df = spark.createDataFrame(pdf).repartition(6)
    got = exact_quantiles(df, ["g"], "v", (0.25, 0.75), sorted_rows=sorted_rows).toPandas().set_index("g")
    for g, grp in pdf.groupby("g"):
        expected = np.quantile(grp["v"].to_numpy(), [0.25, 0.75])
        assert got.loc[g, "n"] == len(grp)
        np.testing.assert_array_equal(got.loc[g, ["q0", "q1"]].to_numpy(dtype=float), expected)


def test_result_does_not_depend_on_partitioning(spark):
    pdf = _groups()
    a = exact_quantiles(spark.createDataFrame(pdf).repartition(1), ["g"], "v").toPandas()
    b = exact_quantiles(spark.createDataFrame(pdf).repartition(13), ["g"], "v").toPandas()
    pd.testing.assert_frame_equal(a.sort_values("g").reset_index(drop=True),
                                  b.sort_values("g").reset_index(drop=True))


def test_nulls_are_ignored(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 3.0)], "g string, v double")
    row = exact_quantiles(df, ["g"], "v").collect()[0]
    assert row.n == 2 and row.q0 == 1.5 and row.q1 == 2.5
