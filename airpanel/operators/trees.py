"""Boosted regression trees: fitting, held-out scores and exact interventional Shapley values.

Fitting uses Spark ML's distributed gradient-boosted trees. Attributions are computed from the
fitted model's leaves rather than by pairing rows: a leaf is a box (lo, hi] per feature, and the
model's mean prediction with the features outside a coalition S taken from the training rows is

    v_x(S) = sum over leaves L of  weight_L * [x in L on S] * share of training rows in L on F \\ S

so one pass over the training rows (a grouped count per leaf and feature subset) and one pass over
the scored rows give exact Shapley values. The leaf table is bounded by the model size
(trees x 2^depth leaves), independent of the data, and is the only thing broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES_COL = "features"


def assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Feature vector column; a feature without any value (null) is constant 0 and never split on."""
    filled = df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_x_{c}") for c in features])
    return VectorAssembler(inputCols=[f"_x_{c}" for c in features], outputCol=FEATURES_COL).transform(filled)


ROWS_PER_PARTITION = 200_000
# With fewer rows a task costs more than it saves.
LEAST_ROWS_PER_PARTITION = 25_000


def training_partitions(rows: int, cores: int) -> int:
    """Partitions for ``rows`` training rows: enough for all ``cores`` if each gets a worthwhile share, more if they grow large."""
    return max(1, math.ceil(rows / ROWS_PER_PARTITION), min(cores, math.ceil(rows / LEAST_ROWS_PER_PARTITION)))


def fit_gbt(train: DataFrame, features: Sequence[str], label: str, trees: int, step: float, depth: int,
            seed: int = 7) -> GBTRegressionModel:
    """Squared-error gradient boosting with every row and feature used by every tree.

    Each boosting round runs a few Spark jobs, so on a small panel the per-task cost dominates:
    the training rows are cached in as many partitions as their number needs (see
    ``training_partitions``) instead of the session default.
    """
    rows = assemble(train, features).select(FEATURES_COL, label)
    cores = train.sparkSession.sparkContext.defaultParallelism
    rows = rows.repartition(training_partitions(rows.count(), cores)).cache()
    gbt = GBTRegressor(featuresCol=FEATURES_COL, labelCol=label, predictionCol="prediction", maxIter=trees,
                       stepSize=step, maxDepth=depth, subsamplingRate=1.0, featureSubsetStrategy="all",
                       lossType="squared", seed=seed)
    model = gbt.fit(rows)
    rows.unpersist()
    return model


def held_out_scores(predicted: DataFrame, label: str, keys: Sequence[str] = ()) -> DataFrame:
    """R² (against the mean of the scored rows) and RMSE of ``prediction`` versus ``label``."""
    y, p = F.col(label), F.col("prediction")
    stats = predicted.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum((y - p) * (y - p)).alias("sse"),
        F.var_pop(y).alias("var_y"))
    r2 = F.when(F.col("var_y") > 0, F.lit(1.0) - F.col("sse") / (F.col("var_y") * F.col("n")))
    return stats.select(*keys, r2.alias("r2"), F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
                        F.col("n").alias("n_test"))


def importance_rows(model: GBTRegressionModel, features: Sequence[str]) -> list[tuple[str, float, int]]:
    """Share of the total split gain per feature (Spark's gain importance), ranked."""
    imp = model.featureImportances.toArray()
    order = sorted(range(len(features)), key=lambda i: (-float(imp[i]), features[i]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return [(features[i], float(imp[i]), rank[i]) for i in range(len(features))]


@dataclass
class LeafBoxes:
    """Every leaf of the ensemble: its weighted value and its (lo, hi] bounds per feature."""
    value: np.ndarray  # (leaves,)
    lo: np.ndarray  # (features, leaves)
    hi: np.ndarray  # (features, leaves)


def leaf_boxes(spark: SparkSession, model_path: str, tree_weights: Sequence[float], n_features: int) -> LeafBoxes:
    """Leaf boxes of a saved ensemble, read from its node table (bounded by the model size)."""
    nodes = (spark.read.parquet(f"{model_path}/data")
             .select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
                     F.col("nodeData.split.featureIndex").alias("feature"),
                     F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"))
             .toPandas())
    values, los, his = [], [], []
    for tree_id, tree in nodes.groupby("treeID"):
        by_id = {int(r.id): r for r in tree.itertuples(index=False)}
        stack = [(0, np.full(n_features, -np.inf), np.full(n_features, np.inf))]
        while stack:
            node_id, lo, hi = stack.pop()
            node = by_id[node_id]
            if node.leftChild < 0:
                values.append(tree_weights[int(tree_id)] * node.prediction)
                los.append(lo)
                his.append(hi)
                continue
            j, t = int(node.feature), float(node.threshold)
            left_hi, right_lo = hi.copy(), lo.copy()
            left_hi[j] = min(hi[j], t)
            right_lo[j] = max(lo[j], t)
            stack.append((int(node.leftChild), lo, left_hi))
            stack.append((int(node.rightChild), right_lo, hi))
    return LeafBoxes(np.asarray(values), np.asarray(los).T, np.asarray(his).T)


CHUNK = 512


def _chunks(x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Row blocks small enough that a (features, rows, leaves) mask stays a few MB."""
    for start in range(0, len(x), CHUNK):
        yield start, x[start:start + CHUNK]


def _inside(x: np.ndarray, boxes: LeafBoxes) -> np.ndarray:
    """(features, rows, leaves) membership of each row's feature value in each leaf's interval."""
    x = x.T[:, :, None]
    return (x > boxes.lo[:, None, :]) & (x <= boxes.hi[:, None, :])


def _subset_members(inside: np.ndarray, mask: int) -> np.ndarray:
    hit = np.ones(inside.shape[1:], dtype=bool)
    for j in range(inside.shape[0]):
        if mask >> j & 1:
            hit &= inside[j]
    return hit


def subset_shares(train: DataFrame, features: Sequence[str], boxes: LeafBoxes) -> np.ndarray:
    """(subsets, leaves) share of training rows inside each leaf on each feature subset.

    Each task counts its rows per (subset, leaf); a grouped sum adds the tasks up.
    """
    n_f, n_leaves = len(features), boxes.value.size
    spark = train.sparkSession
    bc = spark.sparkContext.broadcast(boxes)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        b = bc.value
        total = np.zeros((1 << n_f, n_leaves), dtype=np.int64)
        for pdf in batches:
            for _, x in _chunks(pdf[list(features)].to_numpy(dtype=float)):
                inside = _inside(x, b)
                for mask in range(1 << n_f):
                    total[mask] += _subset_members(inside, mask).sum(axis=0)
        masks, leaves = np.nonzero(total)
        yield pd.DataFrame({"mask": masks.astype(np.int32), "leaf": leaves.astype(np.int32),
                            "cnt": total[masks, leaves]})

    rows = (train.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])
            .mapInPandas(count, "mask int, leaf int, cnt long")
            .groupBy("mask", "leaf").agg(F.sum("cnt").alias("cnt")))
    n = train.count()
    shares = np.zeros((1 << n_f, n_leaves))
    for r in rows.collect():
        shares[r["mask"], r["leaf"]] = r["cnt"] / n if n else 0.0
    return shares


def shapley(test: DataFrame, keys: Sequence[str], features: Sequence[str], boxes: LeafBoxes,
            shares: np.ndarray) -> DataFrame:
    """Per scored row and feature: exact interventional Shapley value, base value and prediction."""
    n_f = len(features)
    full = (1 << n_f) - 1
    weight = {s: math.factorial(s) * math.factorial(n_f - s - 1) / math.factorial(n_f) for s in range(n_f)}
    leaf_terms = boxes.value[None, :] * shares[[full ^ m for m in range(1 << n_f)], :]
    bc = test.sparkSession.sparkContext.broadcast((boxes, leaf_terms))
    base = float(leaf_terms[0].sum())
    key_fields = [f for f in test.schema.fields if f.name in keys]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields)
    schema += ", feature string, shap double, base double, prediction double"

    def attribute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        b, terms = bc.value
        for pdf in batches:
            x = pdf[list(features)].to_numpy(dtype=float)
            v = np.zeros((1 << n_f, len(x)))
            for start, part in _chunks(x):
                inside = _inside(part, b)
                for m in range(1 << n_f):
                    v[m, start:start + len(part)] = (_subset_members(inside, m) * terms[m]).sum(axis=1)
            out = []
            for j, name in enumerate(features):
                phi = np.zeros(len(pdf))
                for m in range(1 << n_f):
                    if not m >> j & 1:
                        phi += weight[bin(m).count("1")] * (v[m | 1 << j] - v[m])
                part = pdf[list(keys)].copy()
                part["feature"], part["shap"], part["base"], part["prediction"] = name, phi, base, v[full]
                out.append(part)
            if out:
                yield pd.concat(out, ignore_index=True)

    cols = [*keys, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features]]
    return test.select(*cols).mapInPandas(attribute, schema)

