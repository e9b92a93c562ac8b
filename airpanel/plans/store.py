"""Tables that several jobs need, written once and read back until their inputs change.

Every build goes to a folder of its own, so results handed out earlier stay readable and two
applications never write to the same place. A build is found again, by later jobs and by later
applications, as long as the files of the air and health tables keep their names, sizes and times. Old
builds lie under ``airpanel/`` in the folder of ``spark.checkpoint.dir``; they may be deleted when
nothing reads them any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airpanel import __version__
from airpanel.session import table_path
from airpanel.sources import sinks
from airpanel.sources.paths import file_system, find_files
from airpanel.sources.tables import SCHEMAS

FINISHED = "_FINISHED"


def _inputs(spark: SparkSession, data_dir: str) -> str:
    """A hash of the names, sizes and times of the input tables' files in ``data_dir``; no file is opened."""
    table = F.regexp_extract("path", r"/([^/]+)\.parquet(/|$)", 1)
    files = find_files(spark, data_dir).where(table.isin(*SCHEMAS))
    state = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{__version__}-{state[0]}-{(state[1] or 0) & (2 ** 64 - 1):016x}"


def built(spark: SparkSession, data_dir: str, name: str, write: Callable[[str], None], again: bool = False) -> str:
    """The folder of the newest finished build of ``name``; ``write(folder)`` makes one if there is none.

    With ``again`` a new one is made in any case.
    """
    builds = f"{table_path(spark, data_dir, name)}/{_inputs(spark, data_dir)}"
    files, pattern = file_system(spark, f"{builds}/*/{FINISHED}")
    finished = [] if again else list(files.globStatus(pattern) or [])
    if finished:
        return max(finished, key=lambda f: f.getModificationTime()).getPath().getParent().toString()
    folder = f"{builds}/{uuid.uuid4().hex}"
    write(folder)
    files.create(file_system(spark, f"{folder}/{FINISHED}")[1]).close()
    return folder


def stored(spark: SparkSession, data_dir: str, name: str, schema: T.StructType, columns: list[str],
           write: Callable[[str], None], again: bool = False) -> DataFrame:
    """The table that ``write(folder)`` puts into ``folder/table``, from a finished build or a new one."""
    folder = built(spark, data_dir, name, write, again)
    return sinks.read_back(spark, f"{folder}/table", schema, columns)
