"""Model jobs on made-up tables in which every county has ozone, NO and NO2, against plain least squares."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from airpanel.operators import regression
from airpanel.plans import health, models, panel, trees
from airpanel.sources.tables import SCHEMAS

POLLUTANTS = {"ozone": ("Ozone", "air_ozone_daily/daily_ozone_{}.csv"), "no": ("Nitric oxide (NO)", "air_NONO_daily/daily_NONO_{}.csv"),
              "no2": ("Nitrogen dioxide (NO2)", "air_NO2_daily/daily_NO2_{}.csv")}
COUNTIES = ["Ash", "Birch", "Cedar", "Dell", "Elm", "Fir", "Gorse"]
YEARS = range(2016, 2025)
COLUMNS = ["year", "county", "age", "rate", *POLLUTANTS]


def _write(spark, folder, name, rows):
    schema = SCHEMAS[name]
    full = [tuple(row.get(f.name) for f in schema) for row in rows]
    spark.createDataFrame(full, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def _tables(spark, folder, later_rates=0.0):
    """Writes the tables and returns the panels of the first delivery and of both; Gorse is in the second only.

    ``later_rates`` is added to all ED rates from 2022 on.
    """
    rng = np.random.default_rng(7)
    readings, levels, visits, rates = {False: [], True: []}, {}, [], {}
    for i, county in enumerate(COUNTIES):
        for year in YEARS:
            for name, (label, file) in POLLUTANTS.items():
                if (i, year, name) in {(1, 2018, "no"), (2, 2019, "ozone"), (3, 2023, "no2")} or (i, name) == (4, "no2"):
                    continue
                level = levels[county, year, name] = round(rng.uniform(1, 9) + i, 3)
                readings[county == "Gorse"] += [
                    dict(state_code="07", county_code=f"{i:03}", site_num="0001", parameter_code=name, poc=1, latitude=1.0, longitude=2.0,
                         parameter_name=label, date_local=dt.date(year, 1, day), units_of_measure="ppb", arithmetic_mean=level + day - 2,
                         state_name="Aurelia", county_name=county, city_name="Town", sample_duration="1 HOUR", observation_count=1,
                         date_of_last_change=dt.date(year, 2, 1), source_file=file.format(year)) for day in (1, 2, 3)]
            for age, strata in (("child", "0-17"), ("adult", "18+")):
                if (i, year, age) == (0, 2017, "adult"):
                    continue
                x = [levels.get((county, year, p), 5.0) for p in POLLUTANTS]
                rate = 20 + i + 2 * x[0] - x[1] + (3 * x[2] if age == "child" else 0) + rng.normal() + (later_rates if year >= 2022 else 0)
                rates[county, year, age] = round(rate, 2)
                visits.append(dict(county=f"{county} COUNTY", year=str(year), strata="Age groups", strata_name=strata, age_group=strata,
                                   age_adjusted_ed_visit_rate=f"{rate:.2f}"))
    _write(spark, folder, "daily_reading", readings[False])
    _write(spark, folder, "reading_supplement", readings[True])
    _write(spark, folder, "ed_visits", visits)
    _write(spark, folder, "county_ref", [dict(fips=f"07{i:03}", state_code="07", county_code=f"{i:03}", state_name="Aurelia", county_name=c)
                                         for i, c in enumerate(COUNTIES)])
    rows = [(y, c, a, r, *[levels.get((c, y, p), np.nan) for p in POLLUTANTS]) for (c, y, a), r in rates.items()]
    both = pd.DataFrame(rows, columns=COLUMNS)
    return both[both.county != "Gorse"], both, levels


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model-tables"))
    return folder, *_tables(spark, folder)


def training_rows(rows):
    rows = rows.copy()
    for c in ["rate", *POLLUTANTS]:
        rows[c] -= rows.groupby("county")[c].transform("mean")
    for c in POLLUTANTS:
        rows[c] = rows[c].fillna(rows.groupby("county")[c].transform("mean"))
    return rows.dropna()


def design(rows):
    child = (rows.age == "child").to_numpy(float)
    x = [np.ones(len(rows)), child]
    for c in POLLUTANTS:
        x += [rows[c].to_numpy(), rows[c].to_numpy() * child]
    return np.column_stack(x)


def fitted(rows):
    return np.linalg.lstsq(design(rows), rows.rate.to_numpy(), rcond=None)[0]


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_interaction_regression(spark, made_up):
    folder, first, _, _ = made_up
    train = training_rows(first)
    assert 70 < len(train) < len(first)  # gaps are filled, a county without any NO2 drops out
    x, b = design(train), fitted(train)
    errors = train.rate - x @ b
    free = len(train) - 8
    r2 = 1 - (errors ** 2).sum() / ((train.rate - train.rate.mean()) ** 2).sum()
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * (errors ** 2).sum() / free)
    rows = models.ols_interaction(spark, folder).collect()
    assert [r.term for r in rows] == list(models.interaction_terms())
    assert np.allclose([(r.coef, r.se, r.t) for r in rows], np.column_stack([b, se, b / se]))
    assert all(r.n == len(train) and np.isclose(r.r2, r2) and np.isclose(r.adj_r2, 1 - (1 - r2) * (len(train) - 1) / free) for r in rows)
    assert all((r.p_value < 0.05) == (abs(r.t) > 2.0) for r in rows if abs(abs(r.t) - 2) > 0.05)
    mse = (errors ** 2).mean()
    assert np.allclose(models.fit_metrics(spark, folder).first(), (r2, mse, mse ** 0.5, len(train)))


def test_cross_validation_refits_without_the_fold(spark, made_up):
    folder, first, both, _ = made_up
    found = by_key(models.kfold_ols(spark, folder), "year", "county", "age")
    train = training_rows(first)
    folds = np.array([found[k].fold for k in zip(train.year, train.county, train.age)])
    assert len(found) == len(train) and set(folds) <= set(range(20)) and len(set(folds)) > 15
    for fold in set(folds):
        held = train[folds == fold]
        want = design(held) @ fitted(train[folds != fold])
        assert np.allclose([found[k].predicted for k in zip(held.year, held.county, held.age)], want)


def test_fold_scores(spark, made_up):
    folder, _, both, _ = made_up
    train = training_rows(both)
    fold = regression.fold_of(["year", "county", "age"], models.FOLD_SEED, models.FOLDS)
    keys = spark.createDataFrame(train[["year", "county", "age"]].astype({"year": "int32"}))
    placed = by_key(keys.withColumn("fold", fold), "year", "county", "age")
    folds = np.array([placed[k].fold for k in zip(train.year, train.county, train.age)])
    want = {}
    for f in set(folds):
        held = train[folds == f]
        errors = held.rate - design(held) @ fitted(train[folds != f])
        spread = ((held.rate - held.rate.mean()) ** 2).sum()
        want[f] = (len(held), 1 - (errors ** 2).sum() / spread if len(held) > 1 else np.nan, (errors ** 2).mean())
    rows = models.kfold_fold_scores(spark, folder).collect()
    assert {r.fold for r in rows} == set(want)
    table = pd.DataFrame([want[r.fold] for r in rows], columns=["n", "r2", "mse"])
    got = pd.DataFrame([(r.n, r.r2, r.mse) for r in rows], columns=["n", "r2", "mse"]).astype(float)
    assert np.allclose(got, table, equal_nan=True)
    assert all(np.allclose(r[4:], (table.r2.mean(), table.r2.std(ddof=0), table.mse.mean(), table.mse.std(ddof=0))) for r in rows)


def predicted_later(history, new):
    """The regression on ``history`` applied to ``new``, whose levels are relative to the county's history."""
    usual = history.groupby("county")[["rate", *POLLUTANTS]].mean()
    new = new[new.county.isin(usual.index)].copy()
    for c in POLLUTANTS:
        new[c] -= new.county.map(usual[c])
    new = new.dropna(subset=list(POLLUTANTS))
    return new.assign(predicted=design(new) @ fitted(training_rows(history)) + new.county.map(usual.rate))


def test_forecast(spark, made_up):
    folder, first, _, levels = made_up
    latest = {c: {p: next((levels[c, y, p] for y in (2024, 2023) if (c, y, p) in levels), np.nan) for p in POLLUTANTS}
              for c in COUNTIES if c != "Gorse"}
    new = pd.DataFrame([dict(county=c, age=a, **x) for c, x in latest.items() for a in ("child", "adult")])
    want = predicted_later(first[first.year < 2023], new)
    found = by_key(models.risk_forecast(spark, folder), "county", "age_group")
    assert len(found) == len(want) == 10
    assert all(np.isclose(found[r.county, r.age].risk_score, r.predicted) and found[r.county, r.age].reference_year == 2024
               for r in want.itertuples())
    outlined = by_key(models.risk_map(spark, folder, "adult", "Ash"), "county")
    assert {k[0] for k in outlined} == set(want.county) and outlined["Ash",].line_width == 3 and outlined["Fir",].line_width == 0.5
    assert all(outlined[c,].risk_score == found[c, "adult"].risk_score and outlined[c,].fips == f"07{COUNTIES.index(c):03}" for c in set(want.county))
    hit, miss = models.risk_lookup(spark, folder, "Fir", "child").first(), models.risk_lookup(spark, folder, "Elm").first()
    assert (hit.risk_score, hit.found) == (found["Fir", "child"].risk_score, True) and (miss.risk_score, miss.found) == (0.0, False)


def test_backtest_equals_one_fit_per_year(spark, made_up, tmp_path):
    folder, _, both, _ = made_up
    found = by_key(models.forecast_backtest(spark, folder), "year", "county", "age")
    checked = 0
    for year in YEARS[2:]:
        want = predicted_later(both[both.year < year], both[both.year == year])
        assert len(want) == sum(k[0] == year for k in found)
        for r in want.itertuples():
            row = found[year, r.county, r.age]
            assert np.isclose(row.predicted, r.predicted) and row.actual == r.rate
            assert row.train_rows == len(training_rows(both[both.year < year]))
            checked += 1
    assert checked == len(found) > 60
    _tables(spark, str(tmp_path), later_rates=50.0)
    changed = by_key(models.forecast_backtest(spark, str(tmp_path)), "year", "county", "age")
    assert all(changed[k].predicted == found[k].predicted for k in found if k[0] <= 2022)
    assert changed[2023, "Ash", "child"].predicted != found[2023, "Ash", "child"].predicted


def test_forecast_intervals(spark, made_up):
    folder, _, both, levels = made_up
    rows = by_key(models.risk_forecast_intervals(spark, folder, draws=300), "county", "age_group")
    assert rows == by_key(models.risk_forecast_intervals(spark, folder, draws=300), "county", "age_group") and len(rows) == 12
    history = both[both.year < 2023]
    train, usual, rng = training_rows(history), history.groupby("county")[["rate", *POLLUTANTS]].mean(), np.random.default_rng(1)
    parts = [part for _, part in train.groupby("county")]
    latest = pd.DataFrame([dict(age="child", **{p: levels["Ash", 2024, p] - usual[p]["Ash"] for p in POLLUTANTS})])
    scores = [float((design(latest) @ fitted(pd.concat([parts[i] for i in rng.integers(0, len(parts), len(parts))])))[0]) + usual.rate["Ash"]
              for _ in range(1500)]
    ash = rows["Ash", "child"]
    assert ash.train_counties == len(parts) == 6 and ash.lower <= ash.risk_score <= ash.upper
    assert np.quantile(scores, 0.002) <= ash.lower <= np.quantile(scores, 0.07)
    assert np.quantile(scores, 0.93) <= ash.upper <= np.quantile(scores, 0.998)


def test_encoded_regression_and_split(spark, made_up):
    folder, first, _, _ = made_up
    rows = health.label_encode(spark, folder).toPandas()
    x = np.column_stack([np.ones(len(rows)), rows.county_code, rows.year, rows.age_code]).astype(float)
    b = np.linalg.lstsq(x, rows.rate.to_numpy(), rcond=None)[0]
    assert np.allclose([r.coef for r in models.ols_encoded(spark, folder).collect()], b, rtol=1e-4, atol=1e-6)
    split = by_key(models.split_80_20(spark, folder), "year", "county", "age")
    assert set(split) == set(zip(first.year, first.county, first.age)) and 0.05 < np.mean([r.is_test for r in split.values()]) < 0.4
    assert split == by_key(models.split_80_20(spark, folder), "year", "county", "age")


def test_dependent_columns_have_no_unique_fit(spark):
    rows = spark.createDataFrame([("a", float(i), 2.0 * i + 1e-9 * (i % 2), i * 3.0) for i in range(9)]
                                 + [("b", float(i), float(i * i), i * 3.0 + 1) for i in range(9)], "k string, x double, z double, y double")
    fits = regression.fits_by(rows, "k", {"x": rows.x, "z": rows.z, "one": rows.x * 0 + 1}, rows.y)
    assert set(fits) == {"b"} and np.allclose(fits["b"][0], [3, 0, 1]) and fits["b"][1] == 9


def test_significant_slopes(spark, made_up):
    folder, *_ = made_up
    tests = {(r.particle, r.age): r for r in models.ols_pvalue(spark, folder).collect()}
    kept = {(r.particle, r.age) for r in models.significant_features(spark, folder, alpha=0.01, min_n=40).collect()}
    assert kept == {k for k, r in tests.items() if r.p_value < 0.01 and r.n > 40} and ("Ozone", "adult") in kept


def test_tree_jobs_agree_with_their_predictions(spark, made_up, monkeypatch):
    folder, first, *_ = made_up
    monkeypatch.setattr(trees, "UNIFIED", (6, 0.3, 3))
    monkeypatch.setattr(trees, "PER_AGE", (4, 0.3, 2))
    score = trees.gbt_unified(spark, folder).first()
    rows = trees.gbt_unified_predictions(spark, folder).toPandas()
    errors = rows.actual - rows.predicted
    assert score.n_test == len(rows) and score.n_train + len(rows) == len(first)
    assert np.isclose(score.rmse, (errors ** 2).mean() ** 0.5)
    assert np.isclose(score.r2, 1 - (errors ** 2).sum() / ((rows.actual - rows.actual.mean()) ** 2).sum()) and score.r2 > 0
    gains = trees.gbt_importance(spark, folder).toPandas()
    assert np.isclose(gains.importance.sum(), 1) and set(gains.feature) == set(trees.UNIFIED_FEATURES)
    shares = trees.shapley(spark, folder).toPandas()
    assert len(shares) == len(rows) * len(trees.UNIFIED_FEATURES)
    for job in (trees.gbt_by_age, trees.gbt_demeaned):
        per_age = {r.age: r for r in job(spark, folder).collect()}
        assert set(per_age) == {"child", "adult"} and sum(r.n_train + r.n_test for r in per_age.values()) == len(first)


def test_panel_shares_one_history_per_year(spark, made_up):
    folder, first, *_ = made_up
    filled = panel.impute_group_mean(spark, folder).toPandas().sort_values(["county", "year", "age"])
    want = training_rows(first).sort_values(["county", "year", "age"])
    assert np.allclose(filled[["rate", *POLLUTANTS]], want[["rate", *POLLUTANTS]])
