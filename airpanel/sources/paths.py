"""Files and folders in any store that Spark reads, looked up without opening them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def file_system(spark: SparkSession, path: str):
    """(file system, path) of Hadoop for a path with or without a scheme."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder stands at ``path``. A store that can't be reached is an error, not an absence."""
    files, found = file_system(spark, path)
    return files.exists(found)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, found = file_system(spark, path)
    return files.exists(found) and files.getFileStatus(found).isDirectory()


def find_files(spark: SparkSession, where: str | list[str], name: str = "*") -> DataFrame:
    """path, length and modificationTime of the files named like ``name`` under folders, patterns or files."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", name)
            .load(where).select("path", "length", "modificationTime"))


def file_of_row() -> Column:
    """The path of the file that a row was read from, as the file is named."""
    # Spark writes it like a URL but leaves a plus sign as it is.
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def last_parts(path: Column, parts: int = 2) -> Column:
    """The last ``parts`` names of a path: with two, the folder and the file name."""
    return F.substring_index(path, "/", -parts)
