"""Exact grouped quantiles against pandas, for any number of slices and awkward groups; sketched ones against exact ranks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airpanel.operators import annual
from airpanel.operators.quantiles import exact_quantiles
from airpanel.plans import exposure

PROBS = [0.1, 0.25, 0.5, 0.75, 0.9]


def _data(spark):
    rng = np.random.default_rng(0)
    n = 3000
    pdf = pd.DataFrame({"g": rng.integers(0, 5, n).astype(str), "h": rng.integers(0, 2, n),
                        "x": np.round(rng.normal(size=n) * 10, 1)})
    pdf.loc[pdf.g == "0", "x"] = 3.0                      # a constant group
    pdf.loc[::97, "x"] = np.nan                            # missing values
    far = (pdf.g == "4") & (rng.random(n) < 0.01)
    pdf.loc[far, "x"] = 1e6                                # outliers stretch one group's range
    pdf.loc[len(pdf)] = ["9", 0, 5.0]                      # a one-row group
    df = spark.createDataFrame(pdf).withColumn("x", F.expr("nanvl(x, null)"))
    return pdf, df


@pytest.fixture(params=["1", "8", "200"])
def partitions(spark, request):
    """From one slice per group to many, none of them merged again."""
    settings = {"spark.sql.shuffle.partitions": request.param, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_matches_pandas(spark, partitions):
    pdf, df = _data(spark)
    got = (exact_quantiles(df, ["g", "h"], "x", PROBS, moments=True)
           .toPandas().sort_values(["g", "h"]).reset_index(drop=True))
    want = (pdf.dropna().groupby(["g", "h"])["x"]
            .agg([lambda s, p=p: s.quantile(p) for p in PROBS] + ["mean", "var", "min", "max"]).reset_index())
    cols = [f"percentile_{int(p * 100)}" for p in PROBS] + ["avg_val", "variance", "min_val", "max_val"]
    assert len(got) == len(want)
    assert np.allclose(np.nan_to_num(got[cols].to_numpy(float)), np.nan_to_num(want.iloc[:, 2:].to_numpy(float)))


def test_without_keys(spark, partitions):
    pdf, df = _data(spark)
    row = exact_quantiles(df, [], "x", PROBS).collect()[0]
    assert np.allclose([row[f"percentile_{int(p * 100)}"] for p in PROBS], pdf.x.quantile(PROBS).to_numpy())


def test_sketched_statistics_are_near(spark, mid_dir):
    """Every sketched quantile has a rank within 1 % of the wanted one, or is the nearest value."""
    keys = ["year", "grp", "state_code", "county_code"]
    readings = exposure.readings_table(spark, mid_dir)
    got = annual.approx_particle_stats(readings).toPandas().set_index(keys)
    values = readings.select(*keys, "date_local", "arithmetic_mean").toPandas().groupby(keys)
    assert len(got) == len(values)
    for key, rows in values:
        x, row = np.sort(rows.arithmetic_mean.dropna().to_numpy()), got.loc[key]
        assert row.days_recorded == rows.date_local.nunique()
        for p, column in zip(annual.PROBS, annual.QUANTILE_COLUMNS):
            if not len(x):
                assert np.isnan(row[column])
                continue
            low, high = np.searchsorted(x, row[column]), np.searchsorted(x, row[column], "right") - 1
            want = p * (len(x) - 1)
            assert low <= high and max(low - want, want - high) <= max(0.5, 0.01 * len(x))
