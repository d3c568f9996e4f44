"""Session settings and the shared folder jobs write their tables to."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC dates of timestamps, AQE for runtime
# re-planning (partition coalescing, skew-join splitting, broadcast choice).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Brand-day tables are joined on (brand_id, date) after per-brand windows;
    # letting a join reuse a brand_id partitioning saves a shuffle, and a brand
    # has at most one row per calendar day, so no partition grows with a brand.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Version of the stored table layouts; a change that alters what a lasting
# table holds bumps it, so new code never starts from old state.
TABLE_LAYOUT = 3


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "spotmix") -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared folder from ``spark.checkpoint.dir``.

    A cluster names it; only when it is unset (a local run or a test) is a
    fresh folder made for this session.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="spotmix-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def shared_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}/{uuid.uuid4().hex}"


def table_dir(spark: SparkSession, name: str, source: str) -> str:
    """The lasting folder of table ``name`` built from the inputs at
    ``source``: the same on every run, so later runs merge into or replace
    what earlier runs wrote, and different inputs never share a table."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    key = hashlib.sha1(source.encode()).hexdigest()[:16]
    return f"{root}/tables/v{TABLE_LAYOUT}/{name}/{key}"
