"""Streaming and incremental upkeep: same result as a one-shot load, idempotent replays, restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pandas as pd

import pytest

from airpanel.operators import annual, ingest
from airpanel.plans.exposure import AQI_STATS_SCHEMA
from airpanel.sources import versions
from airpanel.sources.tables import SCHEMAS
from airpanel.streaming import aqi as aqi_stream
from airpanel.streaming import readings as R

D = dt.date


def _reading(site: str, day: D, changed: D, mean: float | None, source: str = "air_CO_daily/daily_CO_2019.csv",
             state: str = "Aurelia", county: str = "Elk") -> dict:
    """A made-up daily reading with only the columns the jobs use filled in."""
    row = {f.name: None for f in SCHEMAS["daily_reading"].fields}
    row.update(state_code="07", county_code="003", site_num=site, parameter_code="42101", poc=1,
               parameter_name="Carbon monoxide", latitude=1.0, longitude=2.0, sample_duration="1 HOUR",
               date_local=day, units_of_measure="ppm", observation_count=24, arithmetic_mean=mean,
               state_name=state, county_name=county, city_name="Not in a city", date_of_last_change=changed,
               source_file=source)
    return row


def _batches() -> list[list[dict]]:
    first = [_reading("0001", D(2019, 1, 1), D(2019, 2, 1), 0.5),
             _reading("0001", D(2019, 1, 2), D(2019, 2, 1), 0.7),
             _reading("0002", D(2019, 1, 1), D(2019, 2, 1), None),
             _reading("0003", D(2019, 1, 1), D(2019, 2, 1), 1.0, source="air_CO_daily/daily_CO_copy.csv")]
    second = [_reading("0001", D(2019, 1, 1), D(2021, 5, 1), 0.9),   # revision years later
              _reading("0001", D(2019, 1, 2), D(2019, 2, 1), 0.7),   # repeat of a first-batch row
              _reading("0002", D(2019, 1, 1), D(2019, 2, 1), 0.4)]   # same revision date, larger mean
    third = [_reading("0001", D(2019, 1, 1), D(2019, 2, 1), 0.5)]    # late repeat of the first version
    return [first, second, third]


def _frame(spark, rows: list[dict]):
    return spark.createDataFrame(pd.DataFrame(rows), SCHEMAS["daily_reading"]) if rows else \
        spark.createDataFrame([], SCHEMAS["daily_reading"])


def _drop_file(df, folder: str, name: str) -> None:
    """Write ``df`` as one parquet file named ``name`` inside ``folder`` (typed by Spark)."""
    staging = tempfile.mkdtemp(prefix="file-")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "out"))
    part = [f for f in os.listdir(os.path.join(staging, "out")) if f.endswith(".parquet")][0]
    shutil.move(os.path.join(staging, "out", part), os.path.join(folder, name))


def _expected(spark, rows: list[dict]) -> list[tuple]:
    readings, _ = ingest.ingest_readings(_frame(spark, rows))
    return sorted(tuple(r) for r in readings.select(*ingest.READING_KEY, "arithmetic_mean", "date_of_last_change",
                                                     "n_versions").collect())


def _got(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.select(*ingest.READING_KEY, "arithmetic_mean", "date_of_last_change",
                                              "n_versions").collect())


def test_upserts_equal_one_shot_load_and_replay_changes_nothing(spark):
    work = tempfile.mkdtemp(prefix="upsert-")
    path, quarantine = os.path.join(work, "readings"), os.path.join(work, "quarantine")
    batches = _batches()
    for i, rows in enumerate(batches):
        R.upsert_readings(spark, _frame(spark, rows), path, quarantine, i)
    want = _expected(spark, [r for b in batches for r in b])
    assert _got(R.read_readings(spark, path)) == want
    R.upsert_readings(spark, _frame(spark, batches[1]), path, quarantine, 1)
    assert _got(R.read_readings(spark, path)) == want
    assert spark.read.parquet(quarantine).count() == 1


def test_stream_one_file_per_batch_and_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    source, path = os.path.join(work, "in"), os.path.join(work, "readings")
    checkpoint, quarantine = os.path.join(work, "checkpoint"), os.path.join(work, "quarantine")
    batches = _batches()
    os.makedirs(source)
    for i, rows in enumerate(batches[:2]):
        _drop_file(_frame(spark, rows), source, f"part-{i}.parquet")
    schema = SCHEMAS["daily_reading"]
    R.start_readings_stream(spark, source, path, checkpoint, quarantine, schema, 1).awaitTermination()
    assert _got(R.read_readings(spark, path)) == _expected(spark, batches[0] + batches[1])
    # a new file after a stop: the restarted stream takes only the new file
    _drop_file(_frame(spark, batches[2]), source, "part-2.parquet")
    R.start_readings_stream(spark, source, path, checkpoint, quarantine, schema, 1).awaitTermination()
    assert _got(R.read_readings(spark, path)) == _expected(spark, [r for b in batches for r in b])


def test_a_stop_before_the_commit_loses_nothing(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="stopped-")
    source, path = os.path.join(work, "in"), os.path.join(work, "readings")
    checkpoint, quarantine = os.path.join(work, "checkpoint"), os.path.join(work, "quarantine")
    batches, schema = _batches(), SCHEMAS["daily_reading"]
    os.makedirs(source)
    _drop_file(_frame(spark, batches[0]), source, "part-0.parquet")
    R.start_readings_stream(spark, source, path, checkpoint, quarantine, schema, 1).awaitTermination()
    _drop_file(_frame(spark, batches[1]), source, "part-1.parquet")
    commit = versions._commit

    def stopped(*args):
        raise RuntimeError("stopped between write and commit, made up for this test")

    monkeypatch.setattr(versions, "_commit", stopped)
    with pytest.raises(Exception, match="made up for this test"):
        R.start_readings_stream(spark, source, path, checkpoint, quarantine, schema, 1).awaitTermination()
    assert _got(R.read_readings(spark, path)) == _expected(spark, batches[0])
    monkeypatch.setattr(versions, "_commit", commit)
    R.start_readings_stream(spark, source, path, checkpoint, quarantine, schema, 1).awaitTermination()
    assert _got(R.read_readings(spark, path)) == _expected(spark, batches[0] + batches[1])
    assert spark.read.parquet(quarantine).count() == 1


def test_only_touched_groups_are_refreshed(spark):
    """A made-up late batch gives one county a new name; its other group and year keep their statistics."""
    work = tempfile.mkdtemp(prefix="refresh-")
    path, quarantine, stats = (os.path.join(work, n) for n in ("readings", "quarantine", "stats"))
    ozone = "air_ozone_daily/daily_ozone_2019.csv"
    rows = [_reading("0001", D(2019, 1, d), D(2019, 2, 1), 0.1 * d) for d in range(1, 5)]
    rows += [_reading("0001", D(2019, 1, d), D(2019, 2, 1), 0.2 * d, ozone) for d in range(1, 5)]
    rows += [dict(_reading("0009", D(2019, 1, d), D(2019, 2, 1), 0.3 * d, county="Ash"), county_code="005") for d in range(1, 5)]
    late = [_reading("0001", D(2019, 1, d), D(2020, 2, 1), 7.0 * d, county="Elk River") for d in range(1, 5)]
    touched = R.upsert_readings(spark, _frame(spark, rows), path, quarantine, 0)
    R.refresh_particle_stats(spark, path, stats, touched, "Aurelia")
    touched = R.upsert_readings(spark, _frame(spark, late), path, quarantine, 1)
    assert {(r.grp, r.county_name) for r in touched.collect()} == {("CO", "Elk"), ("CO", "Elk River")}
    R.refresh_particle_stats(spark, path, stats, touched, "Aurelia")
    want = annual.particle_stats(ingest.ingest_readings(_frame(spark, rows + late))[0])
    got = sorted(map(tuple, R.read_particle_stats(spark, stats).collect()))
    assert got == sorted(map(tuple, want.collect())) and {r[2] for r in got} == {"Elk", "Elk River", "Ash"}


def test_partitions_are_replaced_one_by_one(spark, tmp_path):
    schema = _schema_of(spark, "v int, a string, b int")
    path = str(tmp_path / "table")
    assert versions.read(spark, path, schema).count() == 0
    versions.replace_partitions(spark.createDataFrame([(1, "x/y", 1), (2, "x/y", 2), (3, None, 1)], schema), path, ["a", "b"])
    before = versions.read(spark, path, schema)
    versions.replace_partitions(spark.createDataFrame([(4, "x/y", 2), (5, "z", 1)], schema), path, ["a", "b"])
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(versions.read(spark, path, schema)) == [(1, "x/y", 1), (3, None, 1), (4, "x/y", 2), (5, "z", 1)]
    assert rows(before) == [(1, "x/y", 1), (2, "x/y", 2), (3, None, 1)]
    with pytest.raises(RuntimeError):
        versions._commit(spark, path, 2, {})


def _schema_of(spark, ddl: str):
    return spark.createDataFrame([], ddl).schema


def _aqi(county: str, day: D, value: int, sites: int = 1, state: str = "Aurelia") -> dict:
    """A made-up daily county AQI row."""
    return dict(state_name=state, county_name=county, state_code="07", county_code="003", date=day, aqi=value,
                category="Good", defining_parameter="Ozone", defining_site="07-003-0001",
                number_of_sites_reporting=sites)


def test_aqi_stream_matches_batch_statistics(spark):
    work = tempfile.mkdtemp(prefix="aqi-")
    source = os.path.join(work, "in")
    os.makedirs(source)
    schema = SCHEMAS["daily_aqi"]
    batches = [[_aqi("Elk", D(2019, 1, d), 10 * d) for d in range(1, 6)] + [_aqi("Elk", D(2020, 1, 1), 70)],
               [_aqi("Elk", D(2019, 1, 2), 20), _aqi("Ash", D(2019, 3, 1), 5, 2),
                _aqi("Far", D(2019, 3, 1), 9, state="Other")],
               [_aqi("Elk", D(2019, 1, 9), 300, 3)]]
    names = [f.name for f in schema.fields]
    for i, rows in enumerate(batches):
        _drop_file(spark.createDataFrame(pd.DataFrame(rows)[names], schema), source, f"part-{i}.parquet")
    stats = os.path.join(work, "stats")
    aqi_stream.start_aqi_stats_stream(spark, source, os.path.join(work, "daily"), stats, os.path.join(work, "cp"),
                                      "Aurelia", schema, 1).awaitTermination()
    got = versions.read(spark, stats, AQI_STATS_SCHEMA).select(*annual.AQI_COLUMNS)
    everything = spark.createDataFrame(pd.DataFrame([r for b in batches for r in b])[names], schema)
    want = annual.aqi_stats(everything, "Aurelia")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
