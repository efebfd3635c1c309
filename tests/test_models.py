"""Per-upload baseline models against dense NumPy solutions of the same objectives."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablescope.operators import models
from tablescope.plans.by_upload import KEY, keyed_uploads


def _table(seed=5, n=400):
    rng = np.random.default_rng(seed)
    rows = []
    for ds in (11, 12):
        for r in range(n):
            x = rng.normal()
            cat = rng.choice(["a", "b", "c", None])
            label = "yes" if x + (cat == "a") + rng.normal() > 0.5 else "no"
            rows.append((ds, r, float(x), cat, float(rng.integers(0, 9)), label))
    rows += [rows[3], rows[5]]  # repeated rows count twice
    return pd.DataFrame(rows, columns=["dataset_id", "row_no", "x", "cat", "visits", "label"])


def _held_out(ds, r):
    return int(hashlib.md5(f"42:{ds}:{r}".encode()).hexdigest()[:8], 16) / 2 ** 32 < 0.2


def _dense(pdf, ds):
    sub = pdf[pdf.dataset_id == ds].reset_index(drop=True)
    cols = [sub[c].astype(float).fillna(0).to_numpy() for c in ("dataset_id", "row_no", "x", "visits")]
    names = ["dataset_id", "row_no", "x", "visits"]
    for c in ("cat", "label"):
        v = sub[c].fillna("NA")
        for cat in sorted(v.unique()):
            cols.append((v == cat).astype(float).to_numpy())
            names.append(f"{c}_{cat}")
    x = np.array(cols).T
    mu, sd = x.mean(0), x.std(0)
    z = np.where(sd > 0, (x - mu) / np.where(sd > 0, sd, 1), 0.0)
    test = np.array([_held_out(ds, r) for r in sub.row_no])
    return sub, z, names, test


@pytest.fixture(scope="module")
def table(spark):
    pdf = _table()
    df = spark.createDataFrame(pdf, "dataset_id bigint, row_no bigint, x double, cat string, visits double, label string")
    return pdf, keyed_uploads(df)


def test_logistic_matches_newton(spark, table):
    pdf, keyed = table
    design = models.build_design(keyed, KEY, None)
    coefs = models.fit(design, KEY, "logistic")
    named = models.named_coefficients(design, coefs, KEY).toPandas()
    for ds in (11, 12):
        sub, z, names, test = _dense(pdf, ds)
        y = (sub.label == "yes").to_numpy(float)
        a = np.hstack([z[~test], np.ones(((~test).sum(), 1))])
        yy = y[~test]
        theta = np.zeros(a.shape[1])
        pen = np.eye(a.shape[1])
        pen[-1, -1] = 0
        for _ in range(50):
            p = 1 / (1 + np.exp(-a @ theta))
            step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + pen, a.T @ (p - yy) + pen @ theta)
            theta -= step
        got = named[named[KEY] == ds].set_index("feature_name")["coefficient"]
        expected = pd.Series(theta[:-1], index=names)
        assert got["(intercept)"] == pytest.approx(theta[-1], abs=1e-6)
        np.testing.assert_allclose(got[names].to_numpy(), expected.to_numpy(), atol=1e-6)


def test_upload_with_infinite_value_is_unusable(spark):
    df = spark.createDataFrame([(1, 1, float("inf"), "a"), (1, 2, 1.0, "b")],
                               "dataset_id bigint, row_no bigint, v double, s string")
    design = models.build_design(keyed_uploads(df), KEY, None)
    assert design.uploads.collect()[0].usable is False


def test_classifier_row_bound_only_touches_larger_uploads(spark, table):
    pdf, keyed = table
    design = models.build_design(keyed, KEY, None)
    sizes = design.rows.where("not is_test and label is not null").groupBy(KEY).count().toPandas().set_index(KEY)["count"]
    whole = models.fit(design, KEY, "logistic").toPandas().set_index([KEY, "position"]).sort_index()
    bounded = models.fit(design, KEY, "logistic", train_rows=int(sizes.max()) // 2).toPandas()
    assert set(bounded[KEY]) == set(sizes.index)
    same = models.fit(design, KEY, "logistic", train_rows=int(sizes.max())).toPandas().set_index([KEY, "position"]).sort_index()
    np.testing.assert_allclose(same["coefficient"].to_numpy(), whole["coefficient"].to_numpy(), atol=1e-9)


def test_logistic_takes_few_passes_when_every_row_has_its_own_text(monkeypatch):
    """One indicator per row beside numbers and shared categories."""
    n, rng = 4000, np.random.default_rng(3)
    x, shared = rng.normal(size=n), rng.integers(0, 5, n)
    label = (x + (shared == 2) + rng.normal(size=n) > 0.3).astype(float)
    idx = [np.array([1, 2 + s, 7 + i]) for i, s in enumerate(shared)]
    val = [np.array([v, 2.5, np.sqrt(n)]) for v in x]
    train = pd.DataFrame({"key": 1, "weight": 1, "label": label, "idx": idx, "val": val, "n_features": 6 + n})
    looks, real = [], np.logaddexp
    monkeypatch.setattr(np, "logaddexp", lambda *args: looks.append(1) or real(*args))
    fitted = models.fit_logistic_upload(train)
    assert fitted["converged"].all() and len(looks) < 40
    b, w = fitted["coefficient"].iloc[0], fitted["coefficient"].to_numpy()[1:]
    margin = b + np.array([v @ w[i - 1] for i, v in zip(idx, val)])
    missed = label - 1 / (1 + np.exp(-margin))  # at the optimum the penalty balances what the rows still miss
    assert abs(missed.sum()) < 1e-5 and abs(w[0] - missed @ x) < 1e-5
    np.testing.assert_allclose(w[6:], missed * np.sqrt(n), atol=1e-5)


def test_constant_numbers_have_no_deviation(spark):
    """However the rows are spread, equal numbers are not scaled by a rounding error."""
    from tablescope.operators import features

    rows = spark.range(0, 3 * 49, 1, 3).select(F.explode(F.sequence(F.lit(1), F.lit(20))).alias("x"))
    out = rows.groupBy("x").agg(features.deviation(F.col("x").cast("double")).alias("new"), F.stddev_pop("x").alias("plain")).collect()
    assert any(r["plain"] > 0 for r in out), "these rows show no rounding error"
    assert all(r["new"] == 0 for r in out)


def test_design_of_rare_and_frequent_categories(spark):
    """Each row has the entries of its own texts, rare or frequent, and copies count as a weight."""
    n = 200
    rows = [(5, r, f"own {r}" if r % 3 else None, "ab"[r % 2]) for r in range(n)]
    df = spark.createDataFrame(rows + rows[:4], "dataset_id bigint, row_no bigint, note string, side string")
    design = models.build_design(keyed_uploads(df), KEY)
    names = {f.position: f for f in design.features.collect()}
    got = {r.row_no: r for r in design.rows.collect()}
    assert len(got) == n and sum(r.weight for r in got.values()) == n + 4
    for _, r, note, side in rows:
        texts = [names[i].feature_name for i in got[r].idx if names[i].category is not None]
        assert texts == [f"note_{note or 'NA'}", f"side_{side}"]
        assert all(v == pytest.approx(1 / names[i].std) for i, v in zip(got[r].idx, got[r].val) if names[i].category is not None)


def test_two_valued_columns_leave_the_rows_in_place(spark, capsys):
    from tablescope.operators import profile

    df = spark.createDataFrame([(1, "a", 2.0), (1, "b", 3.0), (2, "a", 2.0)], "g int, s string, v double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        profile.two_valued_columns(df, ["g"]).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in capsys.readouterr().out
