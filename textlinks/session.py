"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "textlinks") -> SparkSession:
    """A local session with adaptive execution and UTC time, for tests and tools."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    It is read from ``spark.checkpoint.dir`` (or a folder already set on the
    context). Jobs write lineage cuts and side tables under it, so on a
    cluster it must be storage every executor sees; only a local session
    without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints and side tables"
            )
        # A local session runs on one machine, so a folder of its own is shared.
        conf = tempfile.mkdtemp(prefix="textlinks-checkpoints-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint folder for one job's side outputs."""
    return f"{checkpoint_dir(spark).rstrip('/')}/textlinks/{name}-{uuid.uuid4().hex[:12]}"
