"""Versioned tables on plain Parquet: write new versions, then publish them with one marker.

Parquet has no UPDATE, DELETE or MERGE. A job therefore writes every table of a batch to
fresh paths (never over a path being read) and then appends one marker row naming
them. Readers follow the latest marker, so a batch becomes visible all at once; a batch
whose marker exists is skipped on restart; paths of an attempt that died before its
marker are simply never read. Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("tables", T.StringType()),
        T.StructField("published_at", T.StringType()),
        T.StructField("last_ids", T.StringType()),
    ]
)


class VersionedStore:
    """A folder of versioned tables with an append-only ``_published`` marker log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Markers read once per store object; this object's own publications update it.
        self._markers: list[dict] | None = None

    @property
    def marker_path(self) -> str:
        return f"{self.root}/_published"

    def markers(self) -> list[dict]:
        """Published batches in publication order (small: one row per batch)."""
        if self._markers is None:
            self._markers = self._read_markers()
        return list(self._markers)

    def refresh_markers(self) -> None:
        """Forget the cached markers, e.g. after another process may have published."""
        self._markers = None

    def _read_markers(self) -> list[dict]:
        try:
            df = self.spark.read.schema(MARKER_SCHEMA).json(self.marker_path)
            rows = df.orderBy("seq").collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return []
            raise
        return [{"batch_id": r["batch_id"], "seq": r["seq"], "tables": json.loads(r["tables"]),
                 "last_ids": json.loads(r["last_ids"] or "{}")} for r in rows]

    def is_published(self, batch_id: str) -> bool:
        return any(m["batch_id"] == batch_id for m in self.markers())

    def write(self, name: str, df: DataFrame, batch_id: str, options: dict[str, str] | None = None) -> str:
        """Write one table version to a fresh path, with Parquet ``options``, and return the path."""
        safe = "".join(ch if ch.isalnum() else "_" for ch in batch_id)
        path = f"{self.root}/{name}/v_{safe}_{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").options(**(options or {})).parquet(path)
        return path

    def write_partitioned(self, name: str, df: DataFrame, batch_id: str, column: str) -> str:
        """Write one table version split into ``column=value`` folders; returns the base path."""
        safe = "".join(ch if ch.isalnum() else "_" for ch in batch_id)
        path = f"{self.root}/{name}/v_{safe}_{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").partitionBy(column).parquet(path)
        return path

    def publish(self, batch_id: str, tables: dict[str, str], last_ids: dict[str, int] | None = None) -> None:
        """Append the marker that makes the written versions visible.

        ``last_ids`` records the highest id given out for each kind of key, so that later
        batches continue after it without reading earlier tables.
        """
        self.refresh_markers()
        seq = len(self.markers()) + 1
        row = (batch_id, seq, json.dumps(tables, sort_keys=True), dt.datetime.now(dt.timezone.utc).isoformat(),
               json.dumps(last_ids or {}, sort_keys=True))
        self.spark.createDataFrame([row], MARKER_SCHEMA).coalesce(1).write.mode("append").json(self.marker_path)
        self._markers = self._markers + [{"batch_id": batch_id, "seq": seq, "tables": dict(tables), "last_ids": dict(last_ids or {})}]

    def current_path(self, name: str) -> str | None:
        for m in reversed(self.markers()):
            if name in m["tables"]:
                return m["tables"][name]
        return None

    def current_paths(self, prefix: str) -> dict[str, str]:
        """Latest published path of every table whose name starts with ``prefix``."""
        out: dict[str, str] = {}
        for m in self.markers():
            for name, path in m["tables"].items():
                if name.startswith(prefix):
                    out[name] = path
        return out

    def current(self, name: str) -> DataFrame | None:
        path = self.current_path(name)
        return self.spark.read.parquet(path) if path else None

    def batch_path(self, name: str, batch_id: str) -> str | None:
        for m in self.markers():
            if m["batch_id"] == batch_id and name in m["tables"]:
                return m["tables"][name]
        return None

    def all_versions(self, name: str) -> DataFrame | None:
        """Union of every published version of an append-only table (e.g. history)."""
        paths = [m["tables"][name] for m in self.markers() if name in m["tables"]]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def last_id(self, key: str) -> int:
        """The highest id of this kind that any published batch gave out, 0 at first."""
        return max((m["last_ids"].get(key, 0) for m in self.markers()), default=0)

    def log(self, base: str, additions: str) -> DataFrame | None:
        """An append-only table: the latest version of ``base`` and all ``additions`` published since."""
        paths: list[str] = []
        for m in self.markers():
            if base in m["tables"]:
                paths = [m["tables"][base]]
            if additions in m["tables"]:
                paths.append(m["tables"][additions])
        parts = [self.spark.read.parquet(p) for p in paths]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def max_value(self, name: str, column: str, default: int = 0) -> int:
        df = self.all_versions(name)
        if df is None:
            return default
        v = df.agg(F.max(column)).first()[0]
        return int(v) if v is not None else default
