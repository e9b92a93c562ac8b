"""Boosted trees: Shapley values against the brute-force definition, importance laws, scores."""

from __future__ import annotations

import itertools
import math
import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from airpanel.operators import trees as TR

FEATURES = ["a", "b", "c"]


def _frame(spark, n: int, seed: int):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame({"id": np.arange(n), "a": rng.normal(size=n), "b": rng.uniform(0, 10, size=n),
                        "c": rng.integers(0, 3, size=n).astype(float)})
    pdf["y"] = 2 * pdf.a + 0.3 * pdf.b * (pdf.c == 1) + rng.normal(scale=0.1, size=n)
    # odd rows: a missing value and a repeated row
    pdf.loc[3, "b"] = np.nan
    pdf.loc[n - 1] = pdf.loc[n - 2].values
    pdf["id"] = np.arange(n)
    return spark.createDataFrame(pdf.astype({"id": "int64"}))


def _brute_force(model, train_pdf: pd.DataFrame, row: pd.Series, spark) -> np.ndarray:
    """Shapley values by enumerating coalitions and averaging over every training row."""
    n_f = len(FEATURES)
    value = {}
    for k in range(n_f + 1):
        for subset in itertools.combinations(range(n_f), k):
            mixed = train_pdf[FEATURES].copy()
            for j in subset:
                mixed[FEATURES[j]] = row[FEATURES[j]]
            mixed = mixed.fillna(0.0)
            preds = model.transform(TR.assemble(spark.createDataFrame(mixed), FEATURES)).select("prediction")
            value[subset] = float(preds.toPandas()["prediction"].mean())
    phi = np.zeros(n_f)
    for j in range(n_f):
        others = [i for i in range(n_f) if i != j]
        for k in range(n_f):
            for subset in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n_f - k - 1) / math.factorial(n_f)
                phi[j] += w * (value[tuple(sorted(subset + (j,)))] - value[subset])
    return phi


def test_shapley_matches_brute_force_and_adds_up(spark):
    df = _frame(spark, 120, 1)
    train, test = df.where("id < 100"), df.where("id >= 100")
    model = TR.fit_gbt(train, FEATURES, "y", trees=8, step=0.3, depth=3)
    path = os.path.join(tempfile.mkdtemp(prefix="gbt-"), "model")
    model.write().overwrite().save(path)
    boxes = TR.leaf_boxes(spark, path, model.treeWeights, len(FEATURES))
    shares = TR.subset_shares(train, FEATURES, boxes)
    got = TR.shapley(test, ["id"], FEATURES, boxes, shares).toPandas()
    predicted = model.transform(TR.assemble(test, FEATURES)).select("id", "prediction").toPandas()
    train_pdf = train.toPandas()
    for _, row in test.toPandas().head(3).iterrows():
        mine = got[got.id == row.id].set_index("feature").loc[FEATURES, "shap"].to_numpy()
        assert np.allclose(mine, _brute_force(model, train_pdf, row, spark), atol=1e-9)
    for rid, part in got.groupby("id"):
        want = float(predicted.loc[predicted.id == rid, "prediction"].iloc[0])
        total = part["base"].iloc[0] + part["shap"].sum()
        assert abs(total - want) <= 1e-6 * max(1.0, abs(want))
        assert abs(part["prediction"].iloc[0] - want) <= 1e-6 * max(1.0, abs(want))


def test_unused_feature_gets_zero_and_importance_sums_to_one(spark):
    df = _frame(spark, 80, 2).withColumn("c", F.lit(1.0))
    model = TR.fit_gbt(df, FEATURES, "y", trees=5, step=0.5, depth=2)
    rows = TR.importance_rows(model, FEATURES)
    assert abs(sum(r[1] for r in rows) - 1.0) < 1e-9
    assert dict((r[0], r[1]) for r in rows)["c"] == 0.0
    assert sorted(r[2] for r in rows) == [1, 2, 3]
    path = os.path.join(tempfile.mkdtemp(prefix="gbt-"), "model")
    model.write().overwrite().save(path)
    boxes = TR.leaf_boxes(spark, path, model.treeWeights, len(FEATURES))
    shap = TR.shapley(df, ["id"], FEATURES, boxes, TR.subset_shares(df, FEATURES, boxes)).toPandas()
    assert np.allclose(shap.loc[shap.feature == "c", "shap"], 0.0)


def test_held_out_scores_laws(spark):
    pdf = pd.DataFrame({"rate": [1.0, 2.0, 3.0, 4.0], "prediction": [1.0, 2.0, 3.0, 4.0]})
    row = TR.held_out_scores(spark.createDataFrame(pdf), "rate").collect()[0]
    assert row.r2 == 1.0 and row.rmse == 0.0 and row.n_test == 4
    pdf["prediction"] = 2.5
    row = TR.held_out_scores(spark.createDataFrame(pdf), "rate").collect()[0]
    assert abs(row.r2) < 1e-12 and row.rmse > 0


def test_training_rows_use_the_cores_once_they_are_many():
    assert TR.training_partitions(0, 12) == 1
    assert TR.training_partitions(5_000, 12) == 1
    assert TR.training_partitions(200_000, 12) == 8
    assert TR.training_partitions(1_000_000, 12) == 12
    assert TR.training_partitions(10_000_000, 12) == 50
