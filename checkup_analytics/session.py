"""Spark session set-up and the shared work folder.

Jobs that must cut lineage or stage intermediate tables write under the
folder the cluster names in ``spark.checkpoint.dir``, or under the session's
warehouse where none is named.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings for every session this library builds. Adaptive execution re-plans
# joins and partition counts at run time from real sizes and splits skewed
# join partitions; ANSI mode stays on, so the jobs use try_* functions for
# text that may not parse.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Keyed streaming state (flags, maxima, running counts) lives in RocksDB
    # on local disk with its changes checkpointed, so state larger than
    # executor memory is fine.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "checkup-analytics",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's defaults, overridable by conf."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). A session without one works in a folder under its
    warehouse, which all executors share; that folder also becomes its
    checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one run's output."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
