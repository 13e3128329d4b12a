"""Session settings and the shared work folder of the jobs.

Jobs that cut lineage or write intermediate tables use the folder named by the session's
``spark.checkpoint.dir``. On a cluster that setting must name shared storage; only a local
session without it gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "padron",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Session with adaptive execution on and the web UI off.

    ``shuffle_partitions`` should grow with the data: a few hundred MB of shuffle data per
    partition is a good target, and adaptive execution coalesces small ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up if needed.

    Reads ``spark.checkpoint.dir`` (or a folder already given to the context). A local
    session with neither gets a new temporary folder; any other session must name one,
    because a machine-local folder is not visible to the executors of a cluster.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="padron-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder name under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/padron-work/{name}-{uuid.uuid4().hex[:12]}"
