"""Initial load: a landing folder of CSV and XLSX exports -> typed, key-checked stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immoflow.operators.keys import key_violations
from immoflow.operators.publish import VersionedStore
from immoflow.schemas import TABLE_KEYS
from immoflow.sources.files import append_by_name, conform_workbook_rows, read_headed_csv, workbook_rows
from immoflow.sources.landing import list_files, route


def route_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each file of a landing folder with its target table and status
    (``routed``, ``unknown_table`` or ``skipped``)."""
    return route(list_files(spark, folder)).select("file_name", "table_name", "status")


def _read_csv_group(spark: SparkSession, paths: list[str], stored_table: str, report: dict, names: dict) -> DataFrame | None:
    """All CSV files of one table in one distributed read; only when that read fails are
    the files tried one by one, to name the unreadable ones and keep the others."""
    try:
        df = read_headed_csv(spark, paths, stored_table)
        df.limit(1).count()
        return df
    except Exception:
        pass
    good = []
    for path in paths:
        try:
            one = read_headed_csv(spark, path, stored_table)
            one.limit(1).count()
            good.append(path)
        except Exception as exc:
            report[names[path]] = f"unreadable: {type(exc).__name__}"
    return read_headed_csv(spark, good, stored_table) if good else None


def _read_xlsx_group(spark: SparkSession, paths: list[str], stored_table: str, report: dict, names: dict) -> DataFrame | None:
    """All workbooks of one table decoded in one distributed pass; undecodable workbooks
    are reported by path and left out."""
    rows = workbook_rows(spark, paths).checkpoint(eager=True)
    bad = [r["path"] for r in rows.where(F.col("error").isNotNull()).select("path").distinct().collect()]
    for path in bad:
        report[names.get(path, path)] = "unreadable: workbook"
    if len(bad) == len(paths):
        return None
    return conform_workbook_rows(rows, stored_table)


def initial_load(spark: SparkSession, folder: str, store_root: str, batch_id: str = "initial-load") -> tuple[DataFrame, DataFrame]:
    """Load every routed file of ``folder`` into its table and publish the tables together.

    The files of one table and format are read together in one distributed read. Each
    table's rows are key-checked before it is written; a table with null or duplicate
    keys is not written. An unreadable file is reported and the other files still load.
    A re-run publishes new versions, which replace the previous ones for readers.

    Returns ``(loaded, report)``: one row per loaded table with ``rows_loaded``, and one
    row per file with its status.
    """
    store = VersionedStore(spark, store_root)
    routed = route(list_files(spark, folder))
    # File names only: the listing of a folder, not its data.
    files = routed.select("file_name", "path", "ext", "table_name", "stored_table", "status").collect()
    report = {r["file_name"]: r["status"] for r in files}
    names = {r["path"]: r["file_name"] for r in files}
    groups: dict[tuple[str, str], dict[str, list[str]]] = {}
    for f in files:
        if f["status"] == "routed":
            groups.setdefault((f["table_name"], f["stored_table"]), {}).setdefault(f["ext"], []).append(f["path"])
    tables: dict[str, str] = {}
    loaded = []
    for (table_name, stored_table), by_ext in sorted(groups.items()):
        parts = []
        if ".csv" in by_ext:
            parts.append(_read_csv_group(spark, by_ext[".csv"], stored_table, report, names))
        if ".xlsx" in by_ext:
            parts.append(_read_xlsx_group(spark, by_ext[".xlsx"], stored_table, report, names))
        parts = [p for p in parts if p is not None]
        if not parts:
            continue
        df = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        key = TABLE_KEYS.get(stored_table)
        if key is not None and key_violations(df, stored_table, key).limit(1).count() > 0:
            for paths in by_ext.values():
                for path in paths:
                    if report.get(names[path]) == "routed":
                        report[names[path]] = "rejected: key violations"
            continue
        path = store.write(table_name, df, batch_id)
        tables[table_name] = path
        loaded.append((table_name, spark.read.parquet(path).count()))
    if tables:
        store.publish(batch_id, tables)
    loaded_df = spark.createDataFrame(loaded, "table_name string, rows_loaded bigint")
    report_df = spark.createDataFrame(sorted(report.items()), "file_name string, status string")
    return loaded_df, report_df


def append_table(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Append ``batch`` to the table at ``table_path`` by column name and return the table."""
    append_by_name(spark, batch, table_path)
    return spark.read.parquet(table_path)
