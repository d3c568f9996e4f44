"""Persistent tables kept as immutable snapshots with a commit log.

Each commit writes a complete new snapshot folder and only then appends one
row to the table's commit log; readers take the newest logged snapshot. A job
that dies part way leaves an unlogged folder that no reader sees, so a step can
simply be run again. Nothing is ever deleted, which also keeps earlier versions
readable for audits. One writer per table is assumed.

A table that is merged into again and again is laid out in buckets of its key:
a commit writes only the buckets it touches and names the folder of every other
one as it was.
"""

from __future__ import annotations

import json
import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tables per brand lie in buckets of brands; airings also by quarter, so that
# a load rewrites the few quarters it reaches back to. Existing tables keep the
# folders they have, so a finer division needs new ones.
BRAND_BUCKET = "CAST(pmod(xxhash64(brand_id), 4) AS STRING)"
AIRING_BUCKET = f"concat({BRAND_BUCKET}, '-', coalesce(CAST(year(airing_date) * 10 + quarter(airing_date) AS STRING), 'undated'))"

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("meta", T.StringType()),
])


class SnapshotTable:
    """A table under ``root``: snapshots in sub-folders, commits in ``_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"
        self._known = None  # newest commit seen by this writer
        self._checked = False

    def _latest(self):
        if self._checked:
            return self._known
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
            rows = log.orderBy(F.col("version").desc()).limit(1).collect()
        except Exception as exc:  # no commit yet: the log folder does not exist
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            rows = []
        self._known = rows[0].asDict() if rows else None
        self._checked = True
        return self._known

    def version(self) -> int:
        """The newest committed version, 0 when nothing is committed."""
        latest = self._latest()
        return int(latest["version"]) if latest else 0

    def meta(self) -> dict:
        """The metadata stored with the newest commit."""
        latest = self._latest()
        return json.loads(latest["meta"]) if latest and latest["meta"] else {}

    def exists(self) -> bool:
        return self._latest() is not None

    def read(self) -> DataFrame:
        latest = self._latest()
        if latest is None:
            raise FileNotFoundError(f"table {self.root} has no committed snapshot")
        return self.spark.read.parquet(latest["path"])

    def new_path(self) -> str:
        """An unused folder for the next snapshot."""
        return f"{self.root}/v{self.version() + 1:08d}-{uuid.uuid4().hex[:8]}"

    def latest_path(self) -> str | None:
        """The folder of the newest snapshot."""
        latest = self._latest()
        return latest["path"] if latest else None

    def stage(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the folder of the next snapshot without logging it;
        readers do not see it until :meth:`publish`."""
        path = self.new_path()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def publish(self, path: str, meta: dict | None = None) -> int:
        """Log a staged folder as the newest snapshot; returns its version."""
        version = self.version() + 1
        entry = (version, path, datetime.now(timezone.utc), json.dumps(meta or {}))
        self.spark.createDataFrame([entry], _LOG_SCHEMA).coalesce(1).write.mode("append") \
            .parquet(self.log_path)
        self._known = dict(zip(_LOG_SCHEMA.fieldNames(), entry))
        self._checked = True
        return version

    def commit(self, df: DataFrame, meta: dict | None = None,
               partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next snapshot and log it; returns its version."""
        return self.publish(self.stage(df, partition_by), meta)


class BucketTable(SnapshotTable):
    """A table in buckets, each the newest folder written for it.

    ``bucket`` is a SQL expression over the table's key columns that gives a
    short, non-null text. A commit that replaces some buckets writes and lists
    only those."""

    def __init__(self, spark: SparkSession, root: str, bucket: str):
        super().__init__(spark, root)
        self.bucket = bucket

    def buckets(self, keys: DataFrame) -> list[str]:
        """The buckets that rows with these keys lie in: at most all of them."""
        return [r[0] for r in keys.select(F.expr(self.bucket)).distinct().collect()]

    def read(self, buckets: list[str] | None = None, staged: dict | None = None) -> DataFrame:
        """The table, or some of its ``buckets``; with ``staged``, as it will be
        once that is published."""
        state = staged or self.meta()["layout"]
        paths = [f"{folder}/_bucket={b}" for b, folder in sorted(state["folders"].items())
                 if buckets is None or b in buckets]
        schema = T.StructType.fromJson(json.loads(state["schema"]))
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def stage(self, df: DataFrame, replaced: list[str] | None = None) -> dict:
        """Write ``df`` as the new rows of the ``replaced`` buckets (all of the
        table by default) without logging it. Rows of one bucket are written
        together; large buckets are split over several tasks."""
        path = self.new_path()
        df.withColumn("_bucket", F.expr(self.bucket)).hint("rebalance", "_bucket") \
            .write.partitionBy("_bucket").parquet(path)
        files = self.spark.read.schema("_bucket string").parquet(path).inputFiles()
        written = {m[1] for f in files if (m := re.search(r"/_bucket=([^/]+)/", f))}
        kept = {} if replaced is None or not self.exists() else {
            b: folder for b, folder in self.meta()["layout"]["folders"].items() if b not in replaced}
        return {"path": path, "schema": df.schema.json(), "folders": kept | dict.fromkeys(written, path)}

    def publish(self, staged: dict, meta: dict | None = None) -> int:
        layout = {"schema": staged["schema"], "folders": staged["folders"]}
        return super().publish(staged["path"], (meta or {}) | {"layout": layout})

    def commit(self, df: DataFrame, meta: dict | None = None, replaced: list[str] | None = None) -> int:
        return self.publish(self.stage(df, replaced), meta)

    def replace(self, keys: DataFrame, fresh: DataFrame, meta: dict | None = None) -> int:
        """Put ``fresh`` in place of all rows whose key is in ``keys``; the keys
        of ``fresh`` are among them. Other buckets are neither read nor written."""
        if not self.exists():
            return self.commit(fresh, meta)
        touched = self.buckets(keys)
        kept = self.read(touched).join(keys, keys.columns, "left_anti")
        return self.commit(kept.unionByName(fresh.select(*kept.columns)), meta, touched)
