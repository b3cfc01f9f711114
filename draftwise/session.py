"""Session construction and the shared working folder for stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "draftwise.workspace"


def build_session(app_name: str = "draftwise", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and coalesces partitions at run time and
    splits skewed join partitions; the session time zone is pinned to UTC so
    zone-less timestamps keep their wall-clock value.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The reliable checkpoint directory is also registered with the SparkContext
    when only the configuration names it, so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if root is None and current is None:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if current is None:
        sc.setCheckpointDir(root)
    return (root or current).rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """Folder under which jobs store their tables.

    ``draftwise.workspace`` wins when set; otherwise a folder per application
    under the shared checkpoint root, so concurrent applications never collide.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = f"{checkpoint_root(spark)}/draftwise/{spark.sparkContext.applicationId}"
    return "/".join([root.rstrip("/"), *parts])


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, not yet existing folder in the workspace (one per call)."""
    return workspace(spark, *parts, uuid.uuid4().hex[:12])
