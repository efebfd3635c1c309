"""Histograms and density curves against NumPy's own definitions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(3)
    return pd.DataFrame({
        "a": rng.normal(50, 10, 3000),
        "b": np.where(rng.random(3000) < 0.05, np.nan, rng.lognormal(3, 1, 3000)),
        "c": rng.integers(0, 7, 3000).astype(float),
        "const": np.full(3000, 4.0),
    })


def test_histograms_per_upload_match_numpy(spark):
    from conftest import scale_dir

    from tablescope.plans import by_upload, bulk_table

    sf = scale_dir("0.01")
    got = by_upload.histogram_by_dataset(spark, sf).toPandas()
    rows = bulk_table.blank_to_null(spark, sf).toPandas()
    numeric = ["dataset_id", "row_no", "age", "income", "spend", "visits", "discount_rate", "source_version"]
    for ds, sub in rows.groupby("dataset_id"):
        kept = [c for c in numeric if sub[c].notna().any()][:6]
        assert set(got[got.dataset_id == ds].column_name) == set(kept)
        for col in kept:
            x = sub[col].astype(float).to_numpy()
            x = x[np.isfinite(x)]
            counts, edges = np.histogram(x, bins="auto")
            mine = got[(got.dataset_id == ds) & (got.column_name == col)].sort_values("bin")
            np.testing.assert_array_equal(mine["n"].to_numpy(), counts)
            np.testing.assert_allclose(mine["lo"].to_numpy(), edges[:-1], rtol=1e-12, atol=1e-9)
