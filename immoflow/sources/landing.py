"""Landing folders: list the files of a folder and route each one to its target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immoflow.schemas import SOURCE_STEMS

ROUTABLE_EXTENSIONS = (".csv", ".xlsx")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, path)`` of the files directly inside ``folder`` (subfolders ignored).

    Only names are listed, through the cluster's file system API, as Spark's own readers do.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(conf)
    rows = [(st.getPath().getName(), st.getPath().toString()) for st in fs.listStatus(p) if st.isFile()]
    return spark.createDataFrame(rows, "file_name string, path string")


def route(files: DataFrame) -> DataFrame:
    """``(file_name, path, table_name, stored_table, status)`` for every listed file.

    A ``.csv`` or ``.xlsx`` file whose stem equals a source table name exactly is
    ``routed``; other such files are ``unknown_table``; any other extension is ``skipped``.
    """
    stems = files.sparkSession.createDataFrame(
        [(stem, loaded, stored) for stem, (loaded, stored) in SOURCE_STEMS.items()],
        "stem string, table_name string, stored_table string",
    )
    ext = F.regexp_extract(F.col("file_name"), r"(\.[^.]*)$", 1)
    stem = F.regexp_replace(F.col("file_name"), r"\.[^.]*$", "")
    tagged = files.withColumn("ext", ext).withColumn("stem", stem)
    routable = F.col("ext").isin(*ROUTABLE_EXTENSIONS)
    # The routing table is the fixed list of five source stems.
    joined = tagged.join(F.broadcast(stems), "stem", "left")
    status = (
        F.when(~routable, F.lit("skipped"))
        .when(F.col("table_name").isNull(), F.lit("unknown_table"))
        .otherwise(F.lit("routed"))
    )
    return joined.select(
        "file_name", "path", F.when(routable, F.col("table_name")).alias("table_name"),
        F.when(routable, F.col("stored_table")).alias("stored_table"), "ext", status.alias("status"),
    )
