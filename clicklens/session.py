"""Session settings and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or counter stores put
them under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be on shared storage; the library never invents a machine-local
one.  Local runs and tests set it explicitly before calling the jobs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, app: str = "clicklens", checkpoint_dir: str | None = None) -> SparkSession:
    """A ``local[cores]`` session tuned like the production one (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("clicklens.scan.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir is not None:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
        builder = builder.config("spark.sql.warehouse.dir", os.path.join(checkpoint_dir, "warehouse"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared work folder from ``spark.checkpoint.dir`` (session conf or context).

    On a cluster the setting is required.  A local-mode session (one
    machine, as in tests and development) without it gets a fresh folder of
    its own, recorded in the session so later jobs reuse it.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a shared folder before running jobs that keep state"
            )
        root = tempfile.mkdtemp(prefix="clicklens-work-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared work folder, unique to this run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
