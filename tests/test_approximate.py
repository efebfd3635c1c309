"""Approximate quartiles and distinct counts stay inside their stated error."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from tablescope.plans import bulk_table

from conftest import scale_dir

SF = scale_dir("0.01")


def test_approximate_quartiles_respect_the_rank_bound(spark):
    got = bulk_table.approx_iqr_fences(spark, SF).toPandas().set_index("column_name")
    df = bulk_table.cleaned(spark, SF).toPandas()
    for col in got.index:
        v = np.sort(pd.to_numeric(df[col], errors="coerce").dropna().to_numpy(dtype=float))
        n = len(v)
        for p, name in ((0.25, "q1"), (0.75, "q3")):
            lo = v[max(0, math.floor((p - 0.001) * (n - 1)))]
            hi = v[min(n - 1, math.ceil((p + 0.001) * (n - 1)))]
            assert lo <= got.loc[col, name] <= hi


def test_approximate_distinct_counts_within_five_percent(spark):
    exact = {r.column_name: r.n_distinct for r in bulk_table.distinct_counts(spark, SF).collect()}
    approx = {r.column_name: r.n_distinct for r in bulk_table.approx_distinct_counts(spark, SF).collect()}
    for col, n in exact.items():
        if n <= 100:
            assert approx[col] == n
        else:
            assert abs(approx[col] - n) <= 0.05 * n
