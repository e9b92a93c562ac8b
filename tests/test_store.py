"""Stored tables: results outlive later runs, and builds are reused while their inputs stay the same."""

from __future__ import annotations

from airpanel.plans import exposure
from airpanel.plans.store import built


def test_results_outlive_later_runs(spark, small_dir):
    first = exposure.annual_aqi_stats(spark, small_dir)
    count = first.count()
    exposure.annual_aqi_stats(spark, small_dir)
    assert first.count() == count > 0


def test_builds_follow_their_inputs(spark, tmp_path):
    data, made = tmp_path / "tables", []
    spark.range(3).write.parquet(str(data / "daily_aqi.parquet"))

    def write(folder: str) -> None:
        made.append(folder)
        spark.range(1).write.parquet(f"{folder}/table")

    first = built(spark, str(data), "numbers", write)
    assert built(spark, str(data), "numbers", write) == first and len(made) == 1
    spark.range(4).write.parquet(str(data / "documents.parquet"))
    assert built(spark, str(data), "numbers", write) == first  # no table of these jobs
    spark.range(4).write.parquet(str(data / "ed_visits.parquet"))
    assert built(spark, str(data), "numbers", write) != first and len(made) == 2
    built(spark, str(data), "numbers", write, again=True)
    assert len(made) == 3


def test_unfinished_builds_are_not_used(spark, tmp_path):
    data = tmp_path / "tables"
    spark.range(3).write.parquet(str(data / "daily_aqi.parquet"))

    def stopped(folder: str) -> None:
        spark.range(1).write.parquet(f"{folder}/table")
        raise RuntimeError("stopped half-way, made up for this test")

    try:
        built(spark, str(data), "numbers", stopped)
    except RuntimeError:
        pass
    done = []
    built(spark, str(data), "numbers", done.append)
    assert len(done) == 1
