"""Tree-model jobs: boosted trees per age group and unified, gain importance and Shapley values.

All models train on the 80% share of ``split_80_20`` and are scored on the other 20%. The
unified model is saved to the shared folder once for the same inputs; importance and attribution
load it from there, and its held-out predictions are written beside it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.operators import panel as P
from airpanel.operators import trees as TR
from airpanel.plans import models as model_plans
from airpanel.plans import panel as panel_plans
from airpanel.plans.store import built
from airpanel.sources import sinks

# Boosting settings: (trees, learning rate, maximum depth).
PER_AGE = (200, 0.05, 4)
UNIFIED = (300, 0.03, 5)
UNIFIED_FEATURES = [*P.POLLUTANT_COLUMNS, "age_code"]
KEYS = ["year", "county", "age"]


def _with_split(rows: DataFrame) -> DataFrame:
    """``rows``, stored, with the share they belong to; the same rows are held out as by ``split_80_20``."""
    return sinks.staged(rows.withColumn("is_test", model_plans.is_test()))


def _per_age(spark: SparkSession, rows: DataFrame) -> DataFrame:
    trees, step, depth = PER_AGE
    ages = [r["age"] for r in rows.select("age").distinct().orderBy("age").collect()]

    def one(age: str) -> DataFrame | None:
        part = rows.where(F.col("age") == age)
        train, test = part.where(~F.col("is_test")), part.where(F.col("is_test"))
        n_train = train.count()
        if n_train == 0:
            return None
        model = TR.fit_gbt(train, P.POLLUTANT_COLUMNS, "rate", trees, step, depth)
        scored = model.transform(TR.assemble(test, P.POLLUTANT_COLUMNS))
        return (TR.held_out_scores(scored, "rate")
                .select(F.lit(age).alias("age"), "r2", "rmse", F.lit(n_train).cast("long").alias("n_train"),
                        F.col("n_test").cast("long")))

    # The age groups' models are independent: their Spark jobs run side by side.
    with ThreadPoolExecutor(max_workers=max(1, len(ages))) as pool:
        out = [r for r in pool.map(one, ages) if r is not None]
    if not out:
        return spark.createDataFrame([], "age string, r2 double, rmse double, n_train bigint, n_test bigint")
    result = out[0]
    for more in out[1:]:
        result = result.unionByName(more)
    return result


def gbt_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age group: held-out R², RMSE and row counts of boosted trees on raw pollutant levels."""
    return _per_age(spark, _with_split(panel_plans.impute_global_mean(spark, data_dir)))


def gbt_demeaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``gbt_by_age`` with pollutants demeaned within county (the rate is not demeaned)."""
    return _per_age(spark, _with_split(panel_plans.impute_demean(spark, data_dir)))


def _fit_unified(spark: SparkSession, data_dir: str, again: bool = False) -> tuple[DataFrame, str]:
    """The rows of the unified model and its folder: fitted and saved for these inputs and settings, then reused.

    Its held-out predictions lie beside it.
    """
    trees, step, depth = UNIFIED

    def write(folder: str) -> None:
        panel_plans.impute_demean(spark, data_dir).withColumn("is_test", model_plans.is_test()).write.parquet(f"{folder}/rows")
        rows = spark.read.parquet(f"{folder}/rows")
        model = TR.fit_gbt(rows.where(~F.col("is_test")), UNIFIED_FEATURES, "rate", trees, step, depth)
        model.save(f"{folder}/model")
        scored = model.transform(TR.assemble(rows.where(F.col("is_test")), UNIFIED_FEATURES))
        scored.select(*KEYS, "rate", "prediction").write.parquet(f"{folder}/predictions")

    folder = built(spark, data_dir, f"gbt_unified_{trees}_{step}_{depth}", write, again)
    return spark.read.parquet(f"{folder}/rows"), folder


def gbt_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model for both ages (age code as a feature), fitted anew: held-out R², RMSE and row counts."""
    rows, folder = _fit_unified(spark, data_dir, again=True)
    n_train = rows.where(~F.col("is_test")).count()
    predicted = spark.read.parquet(f"{folder}/predictions")
    return (TR.held_out_scores(predicted, "rate")
            .select("r2", "rmse", F.lit(n_train).cast("long").alias("n_train"), F.col("n_test").cast("long")))


def gbt_unified_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted ED rate of every held-out row of the unified model."""
    _, folder = _fit_unified(spark, data_dir)
    return spark.read.parquet(f"{folder}/predictions").select(
        *KEYS, F.col("rate").alias("actual"), F.col("prediction").alias("predicted"))


def gbt_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain share and rank of each feature of the unified model."""
    _, folder = _fit_unified(spark, data_dir)
    return spark.createDataFrame(TR.importance_rows(GBTRegressionModel.load(f"{folder}/model"), UNIFIED_FEATURES),
                                 "feature string, importance double, rank int")


def shapley(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interventional Shapley values of the unified model for every held-out row and feature."""
    rows, folder = _fit_unified(spark, data_dir)
    weights = GBTRegressionModel.load(f"{folder}/model").treeWeights
    boxes = TR.leaf_boxes(spark, f"{folder}/model", weights, len(UNIFIED_FEATURES))
    shares = TR.subset_shares(rows.where(~F.col("is_test")), UNIFIED_FEATURES, boxes)
    return TR.shapley(rows.where(F.col("is_test")), KEYS, UNIFIED_FEATURES, boxes, shares)
