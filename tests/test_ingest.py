"""Ingestion compares the versions of a reading in tasks of bounded size, and for one state only its own readings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airpanel.operators import annual, ingest
from airpanel.plans import exposure
from airpanel.sources.tables import DAILY_READING
from airpanel.streaming import readings as R

FILE = "air_CO_daily/daily_CO_2019.csv"


def _frame(spark, rows: list[tuple]):
    """Made-up readings from (state code, site, state name, day of the revision, mean)."""
    records = []
    for code, site, name, changed, mean in rows:
        row = dict.fromkeys(DAILY_READING.names)
        row.update(state_code=code, county_code="001", site_num=site, parameter_code="42101", poc=1, date_local=dt.date(2019, 1, 1),
                   source_file=FILE, state_name=name, county_name="Elk", parameter_name="Carbon monoxide",
                   date_of_last_change=dt.date(2019, 2, changed), arithmetic_mean=mean)
        records.append(tuple(row[c] for c in DAILY_READING.names))
    return spark.createDataFrame(records, DAILY_READING)


@pytest.fixture
def renamed(spark):
    """A reading that leaves the state's name, one that takes it, one that keeps it, and one of another state."""
    return _frame(spark, [("07", "1", "Aurelia", 1, 1.0), ("07", "1", "Salland", 2, 2.0),
                          ("08", "2", "Salland", 1, 3.0), ("08", "2", "Aurelia", 2, 4.0),
                          ("07", "3", "Aurelia", 1, 5.0), ("07", "3", "Aurelia", 1, 5.0),
                          ("09", "4", "Esland", 1, 6.0), (None, "5", "Aurelia", 1, 7.0)])


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_readings_of_one_state_are_those_of_the_whole_table(renamed):
    columns = [*ingest.READING_COLUMNS, "n_versions"]
    want = ingest.ingest_readings(renamed)[0].where(F.col("state_name") == "Aurelia").select(*columns)
    got = ingest.state_readings(renamed, "Aurelia").select(*columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert sorted(r["arithmetic_mean"] for r in got.collect()) == [4.0, 5.0]


def test_statistics_from_files_compare_only_the_states_readings(renamed, spark, tmp_path, monkeypatch):
    (tmp_path / FILE).parent.mkdir()
    renamed.toPandas().to_csv(tmp_path / FILE, index=False)
    compared, whole = [], ingest.latest_revision
    monkeypatch.setattr(ingest, "latest_revision", lambda good, *args, **more: compared.append(good) or whole(good, *args, **more))
    row, = exposure.csv_yearly_stats(spark, str(tmp_path), str(tmp_path / "out"), "Aurelia").collect()
    assert (row["year"], row["county"], row["min_val"], row["max_val"]) == (2019, "Elk", 4.0, 5.0)
    assert {r["state_code"] for good in compared for r in good.collect()} == {"07", "08"}


def test_tasks_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 10)
    raw = _frame(spark, [("07", str(i % 60), "Aurelia", 1 + i % 3, float(i)) for i in range(100)])
    readings, _ = ingest.ingest_readings(raw, raw.count())
    assert readings.rdd.getNumPartitions() == 10
    assert sorted(map(str, readings.collect())) == sorted(map(str, ingest.ingest_readings(raw)[0].collect()))


def test_quality_report_moves_every_reading_once(renamed, monkeypatch, capsys):
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 2)
    report = ingest.quality_report(renamed)
    assert _plan(report, capsys).count("hashpartitioning(state_code") == 1
    row = report.first()
    assert (row["rows"], row["exact_repeats"], row["superseded"]) == (8, 1, 3)


def test_merging_passes_once_over_the_versions(spark, renamed, capsys):
    good = ingest.split_readings(renamed).good
    stored = R._with_revisions(good)
    assert _plan(R.merge_versions(stored, good), capsys).count("- Window ") == 1


def test_statistics_leave_the_readings_in_place_for_their_labels(renamed, capsys):
    plan = _plan(annual.particle_stats(ingest.ingest_readings(renamed)[0]), capsys)
    assert "date_local" in plan and "hashpartitioning(coalesce(year" not in plan
