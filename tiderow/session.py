"""Session settings and run folders.

Jobs never invent storage locations on their own: durable outputs go under
the folder the cluster names in ``spark.checkpoint.dir`` (shared storage on a
real cluster).  Only when that setting is absent, as in local tests, do we
create a private folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a job relies on.  UTC is part of the data model (days are UTC
# dates); AQE re-plans joins and coalesces shuffle partitions at run time.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tiderow") -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               # Let Spark delete the checkpoint files it wrote once they are
               # no longer referenced (prefix scans checkpoint on every run).
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Pin the settings the jobs depend on in an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


#: Rows that a task of a job over wide rows should sort at most, and their size as shuffled.
TASK_ROWS, TASK_BYTES = 1 << 16, "8m"


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """While it lasts, shuffles of ``rows`` wide rows are cut into tasks of a bounded size.

    The number of tasks then grows with the table, and not what each must sort.
    """
    parts, size = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {name: spark.conf.get(name, None) for name in (parts, size)}
    usual = int(before[parts] or spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(parts, str(max(usual, -(-rows // TASK_ROWS))))
    spark.conf.set(size, TASK_BYTES)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a private temporary folder.  On a
    cluster no machine-local folder would do, so the setting is required there.
    """
    context = spark.sparkContext
    configured = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if not configured:
        if not context.master.startswith("local[") and context.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tiderow-"))
        configured = context.getCheckpointDir()  # the same folder that later calls find
    if not context.getCheckpointDir():
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A path for one run of ``job`` under the checkpoint root; Spark makes the
    folder when it writes there."""
    return f"{checkpoint_root(spark)}/tiderow-runs/{job}/{uuid.uuid4().hex}"
