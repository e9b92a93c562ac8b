"""Session helpers: a local session for development and the shared output folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

HOME_STATE = "Aurelia"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "airpanel") -> SparkSession:
    """A local session configured like a small cluster: AQE on, UI off, UTC clock."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. A local-mode session without it gets a fresh
    folder so that development and tests work out of the box.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        try:
            found = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            found = None
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    found = tempfile.mkdtemp(prefix="airpanel-")
    sc.setCheckpointDir(found)
    return found


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Stable location of a written table derived from one input folder."""
    tag = hashlib.md5(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return f"{shared_dir(spark).rstrip('/')}/airpanel/{tag}/{name}"
