"""Session helpers: build a session for local runs and find shared folders.

Jobs never choose machine-local folders. Written tables go under the lake
root (``touchline.lake.root`` if set, otherwise a ``touchline`` folder in the
session's warehouse directory), and lineage cuts use the cluster's
``spark.checkpoint.dir``. On a cluster, executors must share these folders;
a folder's name doesn't tell whether they do, so none is refused.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "touchline.lake.root"


def build_session(master: str = "local[*]", app_name: str = "touchline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured for these jobs (AQE on, UTC, no web UI)."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def lake_root(spark: SparkSession) -> str:
    """Root folder of the versioned table store for this session."""
    root = _conf(spark, LAKE_ROOT_CONF)
    if root:
        return root.rstrip("/")
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return f"{warehouse.rstrip('/')}/touchline"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none (a local run), one is set under the lake
    root, so that ``DataFrame.checkpoint`` works.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    target = configured or f"{lake_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target
