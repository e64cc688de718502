"""Spark session settings and the shared work folder.

Every job that writes (upserts, published layers, stream checkpoints) writes
under one root folder.  On a cluster that root is the shared folder named by
``spark.checkpoint.dir``; only a local session without that setting gets a
fresh scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "marquee") -> SparkSession:
    """A session with the settings the warehouse relies on.

    UTC session time (all source clocks are UTC), adaptive execution with
    partition coalescing and skew-join splitting, and no web UI.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The folder under which jobs write tables and checkpoints.

    Uses ``spark.checkpoint.dir`` when the session names one.  A local session
    without it gets one scratch folder per application; a cluster session
    without it is refused, since a machine-local folder would not be shared.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for tables "
            "and checkpoints")
    app_id = spark.sparkContext.applicationId
    if app_id not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="marquee-")
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
        _LOCAL_ROOTS[app_id] = root
    return _LOCAL_ROOTS[app_id]


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the work root for one run."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex[:12]}"
