"""Model scores, missing labels and named targets against worked or dense answers."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tablescope.operators import features, models
from tablescope.plans import models as model_plans
from tablescope.plans.by_upload import KEY, keyed_uploads

ROWS = f"{KEY} long, row_no long, dataset_id long, weight long, label double, is_test boolean, idx array<int>, val array<double>"


def _design(spark, labels):
    """Upload 1, one feature: held-out rows with ``(label, feature value, weight)``."""
    rows = [(1, n, 1, w, y, True, [1], [x]) for n, (y, x, w) in enumerate(labels)]
    uploads = spark.createDataFrame([(1, True, "t", 1, "a", "b")],
                                    f"{KEY} long, usable boolean, target string, n_features long, low string, high string")
    return models.Design(spark.createDataFrame(rows, ROWS), None, uploads)


def _coefs(spark, converged=True):
    return spark.createDataFrame([(1, 0, -1.0, converged), (1, 1, 2.0, converged)],
                                 f"{KEY} long, position int, coefficient double, converged boolean")


def test_accuracy_and_its_sentence(spark):
    # 2 x - 1 > 0 for x above a half: right, right, wrong (twice).
    design = _design(spark, [(1.0, 1.0, 1), (0.0, 0.0, 1), (1.0, 0.25, 2)])
    row = model_plans.baseline_of(design, _coefs(spark)).first()
    assert (row.target, row.task, row.score) == ("t", "classification", 0.5)
    assert row.message == "Trained classification model; validation score: 0.500"
    late = model_plans.baseline_of(design, _coefs(spark, converged=False)).first()
    assert late.score == 0.5 and late.message == row.message + " (training stopped before it converged)"


@pytest.mark.parametrize("labels, expected", [
    ([(1.0, 1.0, 1), (3.0, 1.5, 1)], 1 - 1 / 2),  # predicted 1 and 2, mean 2
    ([(1.0, 1.0, 2)], 1.0),  # constant and met
    ([(1.0, 2.0, 2)], 0.0),  # constant and missed
    ([(1.0, 1.0, 1)], None),
])
def test_r_squared(spark, labels, expected):
    scored = models.held_out(models.decision(_design(spark, labels), _coefs(spark), KEY))
    assert model_plans.r_squared_of(scored).first().score == expected


def test_features_and_scaling_of_a_small_table(spark):
    df = spark.createDataFrame([(1.0, "b"), (None, "a"), (5.0, None), (2.0, "b")], "x double, s string")
    rows = {r.position: r for r in features.scaling(df).collect()}
    assert [(rows[n].feature_name, rows[n].kind) for n in sorted(rows)] == [
        ("x", "numeric"), ("s_NA", "indicator"), ("s_a", "indicator"), ("s_b", "indicator")]
    dense = np.array([[1, 0, 0, 1], [0, 0, 1, 0], [5, 1, 0, 0], [2, 0, 0, 1]], dtype=float)
    np.testing.assert_allclose([rows[n].mean for n in sorted(rows)], dense.mean(0))
    np.testing.assert_allclose([rows[n]["std"] for n in sorted(rows)], dense.std(0))


def test_missing_labels_are_predicted_without_the_target(spark):
    rng = np.random.default_rng(4)
    n = 120
    x = rng.normal(size=n)
    table = pd.DataFrame({"dataset_id": 7, "row_no": range(n), "x": x, "c": rng.choice(["p", "q", "r"], n),
                          "t": np.where(x + rng.normal(size=n) > 0, "yes", "no")})
    table.loc[table.row_no % 5 == 0, "t"] = None
    table.loc[3, "x"] = np.inf  # counts as missing
    table = pd.concat([table, table.iloc[[0, 1]]])  # copies count and are predicted twice
    rows = [tuple(None if isinstance(v, float) and np.isnan(v) else v for v in row) for row in table.itertuples(index=False)]
    df = spark.createDataFrame(rows, "dataset_id long, row_no long, x double, c string, t string")
    got = model_plans.missing_label_predictions(keyed_uploads(df)).toPandas().sort_values("row_no")

    dense = np.column_stack([table.row_no, table.x.replace(np.inf, 0), table.c == "p", table.c == "q", table.c == "r"]).astype(float)
    scaled = np.column_stack([(dense - dense.mean(0)) / dense.std(0), np.ones(len(dense))])
    known = table.t.notna().to_numpy()
    a, y = scaled[known], (table.t[known] == "yes").to_numpy(float)
    theta, ridge = np.zeros(6), np.diag([1.0, 1, 1, 1, 1, 0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ theta))
        theta -= np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + ridge, a.T @ (p - y) + ridge @ theta)
    order = np.argsort(table.row_no.to_numpy()[~known], kind="stable")
    np.testing.assert_allclose(got.probability, (1 / (1 + np.exp(-scaled[~known] @ theta)))[order], atol=1e-6)
    assert set(got.target) == {"t"} and (got.prediction == (got.probability > 0.5)).all()
