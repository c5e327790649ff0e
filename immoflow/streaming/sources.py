"""Streaming file sources over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from immoflow.schemas import TABLE_SCHEMAS
from immoflow.sources.tables import table_path


def stream_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """A path the file stream source accepts for a table: the folder of a table stored as a
    folder of Parquet files, or a one-file glob for a table stored as a single file."""
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    # A glob character makes the source list the parent folder and keep the one match.
    return path[:-1] + "[" + path[-1] + "]"


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows appended to a stored table, with its declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_location(spark, data_dir, name))
