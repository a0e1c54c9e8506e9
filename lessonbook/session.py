"""Session settings and the shared output folder.

Jobs publish their results under the folder named by ``spark.checkpoint.dir``,
which on a cluster is shared storage visible to every executor. A local
session without one gets a fresh folder of its own; a cluster session without
one is an error, because a machine-local folder would not survive the loss of
that machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "lessonbook", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, AQE, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder for published tables and stream state.

    Read from ``spark.checkpoint.dir``. Only a local-mode session may fall back
    to a new temporary folder, which is then set as its checkpoint dir.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lessonbook-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of one job, so runs never overwrite each other."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"
