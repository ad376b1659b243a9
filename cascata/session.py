"""Spark session settings and shared storage locations.

Every job in the library runs on a caller-supplied ``SparkSession``.  This
module only offers a builder with the settings the jobs assume (UTC session
time, ANSI mode, adaptive execution with skew handling) and a way to find the
shared folder where jobs may cut lineage or stage intermediate tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes.  Adaptive execution re-plans joins at run time,
# coalesces small shuffle partitions and splits skewed join partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cascata", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and staged tables.

    Uses the cluster's ``spark.checkpoint.dir``.  Only a local session may leave
    it unset; its own warehouse folder serves then.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_cascata_checkpoints"
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
