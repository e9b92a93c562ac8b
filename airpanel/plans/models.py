"""Model jobs: simple and interaction regressions, cross-validation, the forecast and its views.

The interaction regression explains the county-demeaned ED rate by ozone, NO and NO2, each
with its own slope for children (adult is the reference level). All fits are Spark
aggregates (see ``operators.regression``); only the k x k systems are solved on the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airpanel.functions.text import normalize_county
from airpanel.operators import health
from airpanel.operators import panel as P
from airpanel.operators import regression as R
from airpanel.plans import exposure
from airpanel.plans import health as health_plans
from airpanel.plans import panel as panel_plans
from airpanel.plans.store import built, stored
from airpanel.session import HOME_STATE
from airpanel.sources import sinks
from airpanel.sources.csv_files import column_names, read_csv, write_csv
from airpanel.sources.paths import exists
from airpanel.sources.tables import read_table

FOLDS, FOLD_SEED, SPLIT_SEED = 20, 411, 42


def interaction_terms() -> dict[str, Column]:
    """Design of rate ~ is_child + x + x:is_child for x in ozone, no, no2."""
    child = F.col("is_child").cast("double")
    terms: dict[str, Column] = {"intercept": F.lit(1.0), "is_child": child}
    for x in P.POLLUTANT_COLUMNS:
        terms[x] = F.col(x)
        terms[f"{x}:is_child"] = F.col(x) * child
    return terms


def _fit_interaction(train: DataFrame) -> tuple[R.LinearFit, R.Residuals]:
    terms = interaction_terms()
    model = R.fit(train, terms, F.col("rate"))
    res = R.residuals(train, R.prediction(terms, model.coef), F.col("rate"), model.y_mean)
    return model, res


def ols_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients, standard errors, t and p of the interaction regression, with R² and adjusted R²."""
    model, res = _fit_interaction(panel_plans.impute_group_mean(spark, data_dir))
    return R.coefficient_table(spark, model, res)


def fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample R², MSE and RMSE of the interaction regression."""
    _, res = _fit_interaction(panel_plans.impute_group_mean(spark, data_dir))
    mse = res.mse
    rows = [(res.r2, mse, None if mse is None else mse ** 0.5, res.n)]
    return spark.createDataFrame(rows, "r2 double, mse double, rmse double, n bigint")


def kfold_ols(spark: SparkSession, data_dir: str, seed: int = FOLD_SEED) -> DataFrame:
    """Out-of-fold predictions of the interaction regression over twenty hashed folds.

    Per-fold R² and MSE, and their mean and population standard deviation, are written to a
    fold summary table beside the result.
    """
    train = panel_plans.impute_group_mean(spark, data_dir)
    fold = R.fold_of(["year", "county", "age"], seed, FOLDS)
    scored, per_fold = R.cross_validate(spark, train, interaction_terms(), F.col("rate"), fold, FOLDS)
    summary = per_fold.agg(F.avg("r2").alias("mean_r2"), F.stddev_pop("r2").alias("std_r2"),
                           F.avg("mse").alias("mean_mse"), F.stddev_pop("mse").alias("std_mse"),
                           F.count(F.lit(1)).alias("folds"))

    def write(folder: str) -> None:
        sinks.write_table(per_fold, f"{folder}/folds")
        sinks.write_table(summary, f"{folder}/summary")

    built(spark, data_dir, "kfold_scores", write, again=True)
    return scored.select("year", "county", "age", "rate", "fold", "predicted")


def ols_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression of ED rate on integer-coded county, the year itself and the age code."""
    rows = health_plans.label_encode(spark, data_dir)
    terms = {"intercept": F.lit(1.0), "county_code": F.col("county_code").cast("double"),
             "year": F.col("year").cast("double"), "age_code": F.col("age_code").cast("double")}
    model = R.fit(rows, terms, F.col("rate"))
    res = R.residuals(rows, R.prediction(terms, model.coef), F.col("rate"), model.y_mean)
    out = [(t, float(b) if model.n else None, res.r2, model.n) for t, b in zip(model.terms, model.coef)]
    return spark.createDataFrame(out, "term string, coef double, r2 double, n bigint")


def is_test(seed: int = SPLIT_SEED) -> Column:
    """Whether a row of the tree models is held out, from a hash of its key."""
    return R.hash_fraction(["year", "county", "age"], seed) < 0.2


def split_80_20(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Stable 80/20 train/test assignment of the tree-model rows."""
    rows = panel_plans.impute_global_mean(spark, data_dir)
    return rows.select("year", "county", "age", is_test(seed).alias("is_test"))


def ols_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age group, ED rate regressed on county median AQI: slope, intercept, R², RMSE, n."""
    fits = R.simple_ols_by(panel_plans.aqi_outcome_join(spark, data_dir), ["age"], "median_aqi", "rate")
    return fits.select("age", "slope", "intercept", "r2", "rmse", "n")


def ols_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each AQI-rate point with its fitted value and residual from its age group's line."""
    rows = panel_plans.aqi_outcome_join(spark, data_dir).where(F.col("median_aqi").isNotNull() & F.col("rate").isNotNull())
    fits = R.simple_ols_by(rows, ["age"], "median_aqi", "rate").select("age", "slope", "intercept")
    fitted = F.col("intercept") + F.col("slope") * F.col("median_aqi")
    return (rows.join(F.broadcast(fits), "age")
                .select("county", "year", "age", "median_aqi", "rate", fitted.alias("fitted"),
                        (F.col("rate") - fitted).alias("residual")))


def ols_pvalue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pollutant and age: within-county slope, standard error, t and two-sided p-value."""
    return R.slope_tests(panel_plans.demean_particle_age(spark, data_dir), ["particle", "age"],
                         "x_demeaned", "y_demeaned")


def significant_features(spark: SparkSession, data_dir: str, alpha: float = 0.05, min_n: int = 100) -> DataFrame:
    """Pollutant-age pairs with p < alpha supported by more than ``min_n`` rows."""
    tests = ols_pvalue(spark, data_dir)
    return (tests.where((F.col("p_value") < alpha) & (F.col("n") > min_n))
                 .select("particle", "age", "slope", "p_value", "n"))


FORECAST_SCHEMA = T.StructType([
    T.StructField("county", T.StringType()), T.StructField("age_group", T.StringType()),
    T.StructField("risk_score", T.DoubleType()), T.StructField("reference_year", T.IntegerType()),
])
FORECAST_COLUMNS = [f.name for f in FORECAST_SCHEMA.fields]


def _forecast_rows(wide: DataFrame, ed_clean: DataFrame, from_year: int) -> tuple[DataFrame, DataFrame]:
    """The rows that the forecast is fitted on, and those that it scores, with their county's baseline."""
    history = P.exposure_outcome(wide, ed_clean).where(F.col("year") < from_year)
    train = P.impute_group_mean(P.demean_by(history, ["county"], [*P.POLLUTANT_COLUMNS, "rate"]))
    latest = P.latest_features(P.hist_demean(wide.where(F.col("year") >= from_year), history))
    scored = P.for_both_ages(latest).withColumn("is_child", P.is_child())
    return train, scored.join(P.county_baseline(history, from_year), "county").withColumnRenamed("age", "age_group")


def forecast(wide: DataFrame, ed_clean: DataFrame, from_year: int = panel_plans.FROM_YEAR) -> DataFrame:
    """Predicted ED rate per county and age from the latest pollutant levels since ``from_year``.

    ``wide`` has the yearly levels of every county; the regression is fitted on the years before.
    """
    train, scored = _forecast_rows(wide, ed_clean, from_year)
    model, _ = _fit_interaction(train)
    predicted = R.prediction(interaction_terms(), model.coef) if model.n else F.lit(None).cast("double")
    return scored.select("county", "age_group", (predicted + F.col("baseline_mean")).alias("risk_score"), "reference_year")


def forecast_intervals(wide: DataFrame, ed_clean: DataFrame, draws: int = 1000, seed: int = 7,
                       from_year: int = panel_plans.FROM_YEAR) -> DataFrame:
    """The forecast with a 95 % range for every score, from fits on counties drawn with replacement."""
    train, scored = _forecast_rows(wide, ed_clean, from_year)
    train, terms = sinks.staged(train), interaction_terms()
    model, _ = _fit_interaction(train)
    coefs, counties = R.resampled_fits(train, "county", terms, F.col("rate"), draws, seed)

    def limits(rows: pd.Series) -> pd.Series:
        if not len(coefs):
            return pd.Series([None] * len(rows))
        return pd.Series(list(np.quantile(np.stack(rows.to_numpy()) @ coefs.T, [0.025, 0.975], axis=1).T))

    values = F.array(*[term.cast("double") for term in terms.values()])
    predicted = R.prediction(terms, model.coef) if model.n else F.lit(None).cast("double")
    base = F.col("baseline_mean")
    return (scored.withColumn("range", F.pandas_udf(limits, "array<double>")(values))
            .select("county", "age_group", (predicted + base).alias("risk_score"), (F.col("range")[0] + base).alias("lower"),
                    (F.col("range")[1] + base).alias("upper"), F.lit(counties).cast("long").alias("train_counties")))


def risk_forecast_intervals(spark: SparkSession, data_dir: str, draws: int = 1000) -> DataFrame:
    """How sure the forecast over both deliveries is, for every county and age group."""
    return forecast_intervals(all_levels(spark, data_dir), health_plans.ed_clean_frame(spark, data_dir), draws)


def all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly county levels of ozone, NO and NO2 over the readings of both deliveries."""
    return P.pollutant_wide(exposure.all_particle_stats_table(spark, data_dir))


def kfold_fold_scores(spark: SparkSession, data_dir: str, seed: int = FOLD_SEED) -> DataFrame:
    """Score of every fold of the cross-validated regression over both deliveries, with mean and spread."""
    panel = P.exposure_outcome(all_levels(spark, data_dir), health_plans.ed_clean_frame(spark, data_dir))
    train = sinks.staged(P.impute_group_mean(P.demean_by(panel, ["county"], [*P.POLLUTANT_COLUMNS, "rate"])))
    fold = R.fold_of(["year", "county", "age"], seed, FOLDS)
    _, scores = R.cross_validate(spark, train, interaction_terms(), F.col("rate"), fold, FOLDS)
    folds = Window.partitionBy(F.lit(0))  # twenty rows at most
    return scores.select("fold", "n", "r2", "mse", *[f(c).over(folds).alias(f"{name}_{c}") for c in ("r2", "mse")
                                                    for name, f in (("mean", F.avg), ("std", F.stddev_pop))])


def backtest(panel: DataFrame) -> DataFrame:
    """Predictions for every year of ``panel`` from the rows of earlier years only, next to the actual rates.

    Each row is put into the history of every later year. All histories are then demeaned, filled and
    summed up at once, and a small system is solved for each year. A year whose history doesn't determine
    the regression gives no rows, nor does a county that lacks one of the pollutants in it.
    """
    spark, line = panel.sparkSession, ["target", "county"]
    panel = sinks.staged(panel)
    years = sorted(r["year"] for r in panel.select("year").distinct().collect())
    known = P.histories(panel, years)
    train = P.impute_group_mean(P.demean_by(known, line, [*P.POLLUTANT_COLUMNS, "rate"]), ["target"])
    terms = interaction_terms()
    coefs = [(year, n, coef) for year, (coef, n) in R.fits_by(train, "target", terms, F.col("rate")).items()]
    fits = spark.createDataFrame(coefs, "year int, train_rows bigint, coef array<double>")
    usual = (known.groupBy(F.col("target").alias("year"), "county")
             .agg(F.avg("rate").alias("baseline"), *[F.avg(c).alias(f"usual_{c}") for c in P.POLLUTANT_COLUMNS]))
    rows = panel.join(F.broadcast(fits), "year").join(usual, ["year", "county"]).select(
        "year", "county", "age", "rate", "train_rows", "baseline", "coef", P.is_child().alias("is_child"),
        *[(F.col(c) - F.col(f"usual_{c}")).alias(c) for c in P.POLLUTANT_COLUMNS])
    predicted = sum((F.col("coef")[i] * term for i, term in enumerate(terms.values())), F.col("baseline"))
    return (rows.dropna(subset=P.POLLUTANT_COLUMNS)
            .select("year", "county", "age", F.col("rate").alias("actual"), predicted.alias("predicted"), "train_rows"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast tested on past years: each year's ED rates predicted from the years before it."""
    return backtest(P.exposure_outcome(all_levels(spark, data_dir), health_plans.ed_clean_frame(spark, data_dir)))


def forecast_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast(panel_plans.pollutant_wide(spark, data_dir), health_plans.ed_clean_frame(spark, data_dir))


PREDICTION_COLUMNS = ["county", "fips", "age_group", "risk_score"]
PREDICTION_SCHEMA = T.StructType([T.StructField(c, T.DoubleType() if c == "risk_score" else T.StringType())
                                  for c in PREDICTION_COLUMNS])


def export_predictions(spark: SparkSession, data_dir: str, path: str) -> None:
    """The forecast over the readings of both deliveries as CSV files in a new folder ``path``."""
    scores = forecast(all_levels(spark, data_dir), health_plans.ed_clean_frame(spark, data_dir))
    write_csv(scores.select("county", "age_group", "risk_score"), path)


def load_predictions(spark: SparkSession, path: str, county_ref: DataFrame, state: str = HOME_STATE) -> DataFrame:
    """Predictions for the dashboard from a CSV file or folder, with FIPS codes.

    County and fips are taken as they stand if the file has fips. Otherwise the county's spelling is
    normalised and its code looked up among those of ``state``. With nothing at ``path`` there are no rows; a file
    that can't be read or lacks a column is an error.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    rows = read_csv(spark, [path], PREDICTION_SCHEMA, optional=["fips"]).drop("file")
    if "fips" not in column_names(spark, path):
        named = rows.drop("fips").withColumn("county", normalize_county(F.col("county")))
        rows = health.attach_fips(named, county_ref, state, "county")
    return rows.select(*PREDICTION_COLUMNS)


def publish_predictions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The predictions at ``path`` as the dashboard loads them; by default the forecast, exported first."""
    if path is None:
        folder = built(spark, data_dir, "predictions_csv", lambda new: export_predictions(spark, data_dir, f"{new}/csv"), again=True)
        path = f"{folder}/csv"
    return load_predictions(spark, path, read_table(spark, data_dir, "county_ref"))


def risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ED rate per county and age from the latest pollutant levels; written as the
    predictions table."""
    return forecast_table(spark, data_dir, again=True)


def forecast_table(spark: SparkSession, data_dir: str, again: bool = False) -> DataFrame:
    """The stored predictions."""
    return stored(spark, data_dir, "risk_forecast", FORECAST_SCHEMA, FORECAST_COLUMNS,
                  lambda folder: sinks.write_table(forecast_frame(spark, data_dir), f"{folder}/table"), again)


def risk_map(spark: SparkSession, data_dir: str, age: str = "child", selected: str | None = None,
             state: str = HOME_STATE) -> DataFrame:
    """Predicted risk of one age group with FIPS for the map; the selected county is outlined."""
    counties = (read_table(spark, data_dir, "county_ref").where(F.col("state_name") == state)
                .select(F.col("county_name").alias("county"), "fips"))
    width = F.when(F.col("county") == F.lit(selected), F.lit(3.0)).otherwise(F.lit(0.5))
    return (forecast_table(spark, data_dir).where(F.col("age_group") == age)
            .join(counties, "county")
            .select("county", "fips", "risk_score", width.alias("line_width")))


def risk_lookup(spark: SparkSession, data_dir: str, county: str = "San Aldero", age: str = "child") -> DataFrame:
    """Risk score of one county and age group; 0.0 and found = false when none was predicted."""
    hit = forecast_table(spark, data_dir).where((F.col("county") == county) & (F.col("age_group") == age))
    return hit.agg(F.lit(county).alias("county"), F.lit(age).alias("age"),
                   F.coalesce(F.max("risk_score"), F.lit(0.0)).alias("risk_score"),
                   (F.count(F.lit(1)) > 0).alias("found"))


# --- the same results in SQL -------------------------------------------------------------------

OLS_BY_AGE_SQL = f"""WITH {panel_plans.AQI_JOIN_CTE},
j AS (SELECT * FROM aqi_join WHERE median_aqi IS NOT NULL AND rate IS NOT NULL),
f AS (SELECT age, regr_slope(rate, median_aqi) AS slope, regr_intercept(rate, median_aqi) AS intercept,
             regr_syy(rate, median_aqi) AS syy, regr_sxy(rate, median_aqi) AS sxy, regr_count(rate, median_aqi) AS n
      FROM j GROUP BY age)
SELECT age, slope, intercept,
       CASE WHEN slope IS NOT NULL THEN 1 - (syy - slope * sxy) / NULLIF(syy, 0) END AS r2,
       sqrt((syy - coalesce(slope, 0) * sxy) / n) AS rmse, n
FROM f"""

OLS_FITTED_SQL = f"""WITH {panel_plans.AQI_JOIN_CTE},
j AS (SELECT * FROM aqi_join WHERE median_aqi IS NOT NULL AND rate IS NOT NULL),
f AS (SELECT age, regr_slope(rate, median_aqi) AS slope, regr_intercept(rate, median_aqi) AS intercept FROM j GROUP BY age)
SELECT county, year, age, median_aqi, rate, intercept + slope * median_aqi AS fitted,
       rate - (intercept + slope * median_aqi) AS residual
FROM j JOIN f USING (age)"""
