"""Session helpers: a configured SparkSession and the shared folder for durable state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "modelwright", **conf: str) -> SparkSession:
    """Create (or reuse) a session with settings suited to model builds.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run time, and skewed
    join partitions are split. Extra settings are passed as keyword arguments, with dots written as
    double underscores (``spark__sql__shuffle__partitions="64"``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and durable job state.

    The cluster names it in ``spark.checkpoint.dir``. When that is unset (a local test session),
    a folder next to the session's warehouse is used, so state never lands in a machine-local
    temporary folder that other executors cannot see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    try:
        sc = spark.sparkContext
    except Exception:
        # a remote (Connect) session: the server uses its own spark.checkpoint.dir
        return root.rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def state_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job's durable state."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """Materialize ``df`` to the shared checkpoint folder and cut its lineage.

    Used by iterative jobs so that plans stay small and a lost executor only recomputes from the
    last checkpoint, not from the first iteration.
    """
    checkpoint_root(df.sparkSession)
    # Writing the checkpoint re-runs only the stage after the last shuffle (shuffle outputs are
    # reused), which measured cheaper than caching the rows while they are written.
    return df.checkpoint(eager=True)
