"""Where jobs keep what they write, and a session builder for local runs.

Jobs never write into the folder they read from.  They write under a *work
root*: the shared folder the cluster names in ``spark.checkpoint.dir``.  Only a
local session without that setting gets a fresh private folder of its own,
so a test run never needs configuration; on a cluster a missing setting is an
error rather than a silent write to one machine's disk.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session without one gets a private temporary folder, which
    also becomes its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs keep their outputs there")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="cardflow-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[app] + "/rdd-checkpoints")
    return _LOCAL_ROOTS[app]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run used: ``<work root>/<job>/<time>-<random>``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder where a job keeps what it has done with a data folder, the same on every call.

    ``<work root>/<job>/<name made from data_dir>``.  Streams, loads and
    published results continue there after a stop.
    """
    return f"{work_root(spark)}/{job}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


# Settings for large clusters (hundreds of executors, input in the tens of
# terabytes).  Jobs are written so these are the only knobs that change with
# scale:
# * the initial shuffle partition count is sized for the largest full shuffle
#   (deduplication, data-quality grouping) at about 200 MB per partition, and
#   adaptive execution coalesces the small shuffles of the reports;
# * skewed partitions (one card can carry a large share of all rows) are split
#   at run time when they exceed five times the median and 256 MB;
# * a join side is broadcast only when its measured size is under 64 MB, which
#   the branch dimension meets and tables that grow with the data do not.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def with_cluster_settings(builder: SparkSession.Builder, **overrides: str) -> SparkSession.Builder:
    """Apply :data:`CLUSTER_SETTINGS` (and any overrides) to a session builder."""
    for key, value in {**CLUSTER_SETTINGS, **overrides}.items():
        builder = builder.config(key, value)
    return builder


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cardflow") -> SparkSession:
    """A local session with the settings the library is tuned for.

    Adaptive execution re-plans joins at run time (broadcasting a side only
    once its measured size is small), coalesces small shuffle partitions and
    splits skewed ones.  Time is UTC so dates derived from timestamps do not
    depend on the machine.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
