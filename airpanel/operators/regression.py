"""Least-squares fits expressed as Spark aggregates.

A linear model needs only the sums XᵀX, Xᵀy, yᵀy and n. They are one aggregate over the
rows (partial sums combine map-side), the k x k system is solved on the driver (k <= 8 here),
and the coefficients go back to the executors as literals in a column expression, so scoring
stays inside generated code. Grouped fits (per age, per pollutant, per fold) are the same
aggregate with a ``groupBy``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airpanel.functions.stats import t_two_sided_p, t_two_sided_p_udf

# Smallest share of a direction of its own by which a scaled column counts as independent of the others.
RANK_TOLERANCE = 1e-10


@dataclass
class LinearFit:
    terms: list[str]
    coef: np.ndarray
    xtx_inv: np.ndarray
    n: int
    y_mean: float


def gram_aggregates(x: Sequence[Column], y: Column) -> list[Column]:
    k = len(x)
    out = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("yy")]
    out += [F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    out += [F.sum(x[i] * y).alias(f"xy_{i}") for i in range(k)]
    return out


def _system(row, k: int) -> tuple[np.ndarray, np.ndarray]:
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        xty[i] = row[f"xy_{i}"] or 0.0
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    return xtx, xty


def _inverse(xtx: np.ndarray) -> tuple[np.ndarray, bool]:
    """The inverse of a system and whether it is one; where columns depend on one another, the pseudo-inverse.

    Columns are brought to one scale first, so that their units don't decide what counts as dependent.
    """
    scale = np.sqrt(np.diag(xtx))
    scale[scale == 0] = 1.0
    values, vectors = np.linalg.eigh(xtx / np.outer(scale, scale))
    kept = values > RANK_TOLERANCE
    inverse = (vectors[:, kept] / values[kept]) @ vectors[:, kept].T
    return inverse / np.outer(scale, scale), bool(kept.all())


def solve(xtx: np.ndarray, xty: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients (the smallest ones that fit, if rows don't determine them) and the inverse of the system."""
    inv, _ = _inverse(xtx)
    return inv @ xty, inv


def fits_by(df: DataFrame, key: str, terms: dict[str, Column], y: Column) -> dict[object, tuple[list[float], int]]:
    """{key: (coefficients, rows)} of one fit per value of ``key``, from one aggregate.

    Values whose rows don't determine all coefficients are left out. The sums of every value come to
    the driver, so ``key`` must have few of them.
    """
    x, out = list(terms.values()), {}
    for row in df.groupBy(key).agg(*gram_aggregates(x, y)).collect():
        xtx, xty = _system(row, len(x))
        inv, determined = _inverse(xtx)
        if determined:
            out[row[key]] = ((inv @ xty).tolist(), row["n"])
    return out


def fit(df: DataFrame, terms: dict[str, Column], y: Column) -> LinearFit:
    """Ordinary least squares of ``y`` on the given term columns (include an intercept term)."""
    x = list(terms.values())
    row = df.agg(*gram_aggregates(x, y)).first()
    xtx, xty = _system(row, len(x))
    coef, inv = solve(xtx, xty)
    n = int(row["n"])
    return LinearFit(list(terms), coef, inv, n, (row["sy"] or 0.0) / n if n else float("nan"))


def resampled_fits(df: DataFrame, unit: str, terms: dict[str, Column], y: Column, draws: int, seed: int) -> tuple[np.ndarray, int]:
    """(coefficients of every draw, number of units): fits on as many units as there are, drawn with replacement.

    A unit comes with all its rows. Its sums are all that a draw needs of it, so the rows are read once and ``unit``
    must have few values. Draws that don't determine all coefficients are made again.
    """
    x = list(terms.values())
    rows = df.groupBy(unit).agg(*gram_aggregates(x, y)).orderBy(unit).collect()
    systems = [_system(row, len(x)) for row in rows]
    if not rows or not _inverse(sum(xtx for xtx, _ in systems))[1]:
        return np.zeros((0, len(x))), len(rows)
    xtx, xty = (np.stack([system[i] for system in systems]) for i in (0, 1))
    rng, found = np.random.default_rng(seed), []
    while len(found) < draws:
        times = rng.multinomial(len(rows), np.full(len(rows), 1 / len(rows))).astype(float)
        inverse, determined = _inverse(np.tensordot(times, xtx, 1))
        if determined:
            found.append(inverse @ (times @ xty))
    return np.array(found), len(rows)


def prediction(terms: dict[str, Column], coef: Sequence[float]) -> Column:
    """Σ coef_i * term_i as one column expression."""
    out = F.lit(0.0)
    for c, b in zip(terms.values(), coef):
        out = out + F.lit(float(b)) * c
    return out


@dataclass
class Residuals:
    sse: float
    sst: float
    n: int

    @property
    def r2(self) -> float | None:
        return None if not self.sst else 1.0 - self.sse / self.sst

    @property
    def mse(self) -> float | None:
        return self.sse / self.n if self.n else None


def residuals(df: DataFrame, predicted: Column, y: Column, y_mean: float) -> Residuals:
    row = df.agg(F.sum((y - predicted) ** 2).alias("sse"), F.sum((y - F.lit(y_mean)) ** 2).alias("sst"),
                 F.count(F.lit(1)).alias("n")).first()
    return Residuals(row["sse"] or 0.0, row["sst"] or 0.0, int(row["n"]))


def coefficient_table(spark: SparkSession, model: LinearFit, res: Residuals) -> DataFrame:
    """term, coef, se, t, p_value (Student-t, n - k df), r2, adj_r2, n."""
    k, n = len(model.terms), model.n
    dof = n - k
    sigma2 = res.sse / dof if dof > 0 else None
    r2 = res.r2
    adj = None if r2 is None or dof <= 0 else 1.0 - (1.0 - r2) * (n - 1) / dof
    rows = []
    for i, term in enumerate(model.terms):
        b = float(model.coef[i])
        var = None if sigma2 is None else sigma2 * float(model.xtx_inv[i, i])
        se = math.sqrt(var) if var is not None and var >= 0 else None
        t = b / se if se else None
        p = t_two_sided_p(t, float(dof)) if t is not None else None
        rows.append((term, b, se, t, p, r2, adj, n))
    schema = ("term string, coef double, se double, t double, p_value double, r2 double, adj_r2 double, n bigint")
    return spark.createDataFrame(rows, schema)


def simple_ols_by(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Per group: slope, intercept, r2, rmse (sqrt(SSE/n)) and n of y = a + b x.

    The squared errors are summed from the residuals in a second aggregate. As a difference of
    sums they would be lost to rounding where the line fits almost exactly.
    """
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    fits = both.groupBy(*keys).agg(
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"), F.regr_sxx(y, x).alias("_sxx"),
        F.regr_syy(y, x).alias("_syy"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"), F.regr_count(y, x).alias("n"))
    own = fits.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.coalesce("slope", F.lit(0.0)).alias("_b"), "_mx", "_my")
    same = [both[k].eqNullSafe(own[f"_k_{k}"]) for k in keys]
    error = F.col(y) - F.col("_my") - F.col("_b") * (F.col(x) - F.col("_mx"))
    errors = both.join(own, same).groupBy(*[f"_k_{k}" for k in keys]).agg(F.sum(error * error).alias("_sse"))
    g = fits.join(errors, [fits[k].eqNullSafe(errors[f"_k_{k}"]) for k in keys])
    r2 = F.when(F.col("slope").isNotNull(), F.lit(1.0) - F.try_divide("_sse", "_syy"))
    return g.select(*keys, "slope", "intercept", r2.alias("r2"),
                    F.sqrt(F.try_divide("_sse", "n")).alias("rmse"), "n", "_sxx", "_sse")


def slope_tests(df: DataFrame, keys: Sequence[str], x: str, y: str, min_n: int = 3) -> DataFrame:
    """Per group with at least ``min_n`` rows: slope, se, t, two-sided p (n-2 df), r2, n."""
    fits = simple_ols_by(df, keys, x, y).where(F.col("n") >= min_n)
    ok = F.col("_sxx") > 0
    se = F.when(ok, F.sqrt(F.try_divide(F.try_divide(F.col("_sse"), F.col("n") - 2), F.col("_sxx"))))
    tested = (fits.select(*keys, F.when(ok, F.col("slope")).alias("slope"), se.alias("se"), "r2", "n")
                  .withColumn("t", F.try_divide(F.col("slope"), F.col("se"))))
    return tested.select(*keys, "slope", "se", "t",
                         F.when(F.col("t").isNotNull(),
                                t_two_sided_p_udf(F.col("t"), (F.col("n") - 2).cast("double"))).alias("p_value"),
                         "r2", "n")


def hash_fraction(keys: Sequence[str], seed: int) -> Column:
    """A stable pseudo-random number in [0, 1) from the key columns and a seed."""
    h = F.xxhash64(*[F.col(k) for k in keys], F.lit(seed))
    return F.pmod(h, F.lit(1_000_000)).cast("double") / F.lit(1_000_000.0)


def fold_of(keys: Sequence[str], seed: int, folds: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit(seed)), F.lit(folds)).cast("int")


def cross_validate(spark: SparkSession, df: DataFrame, terms: dict[str, Column], y: Column, fold: Column,
                   folds: int) -> tuple[DataFrame, DataFrame]:
    """Out-of-fold predictions and per-fold scores.

    One grouped aggregate gives the sums of every fold (≤ ``folds`` rows to the driver); the
    training system of fold f is total minus fold f, which equals refitting without it.
    """
    x = list(terms.values())
    k = len(x)
    with_fold = df.withColumn("fold", fold)
    rows = with_fold.groupBy("fold").agg(*gram_aggregates(x, y)).collect()
    systems = {r["fold"]: _system(r, k) for r in rows}
    total_xtx = sum(s[0] for s in systems.values())
    total_xty = sum(s[1] for s in systems.values())
    coef_rows = []
    for f, (xtx, xty) in systems.items():
        coef, _ = solve(total_xtx - xtx, total_xty - xty)
        coef_rows.append((int(f), *[float(c) for c in coef]))
    names = [f"_b{i}" for i in range(k)]
    coefs = spark.createDataFrame(coef_rows, T.StructType(
        [T.StructField("fold", T.IntegerType())] + [T.StructField(c, T.DoubleType()) for c in names]))
    predicted = F.lit(0.0)
    for c, b in zip(x, names):
        predicted = predicted + F.col(b) * c
    scored = with_fold.join(F.broadcast(coefs), "fold").withColumn("predicted", predicted).drop(*names)
    fold_mean = F.avg("_y").over(Window.partitionBy("fold"))
    per_fold = (scored.withColumn("_y", y)
                      .withColumn("_m", fold_mean)
                      .groupBy("fold")
                      .agg(F.sum((F.col("_y") - F.col("predicted")) ** 2).alias("_sse"),
                           F.when(F.min("_y") < F.max("_y"), F.sum((F.col("_y") - F.col("_m")) ** 2)).alias("_sst"),
                           F.count(F.lit(1)).alias("n"))
                      .select("fold", (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"),
                              (F.col("_sse") / F.col("n")).alias("mse"), "n"))
    return scored, per_fold
