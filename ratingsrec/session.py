"""Session settings and shared working folders.

The library never creates a SparkSession of its own.  ``recommended_conf``
lists the settings the jobs are designed for, and ``work_dir`` hands out
fresh folders below the cluster's shared checkpoint location, which is where
lineage is cut and where intermediate tables are written.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for on a large cluster: adaptive execution
# re-plans joins and coalesces small shuffle partitions at run time, so the
# shuffle partition count can be sized for the largest stage without hurting
# the small ones (100 TB of reviews are about 10^11 records; their sampled
# rating columns shuffle about 4 TB, some 32,000 partitions of 128 MB); scans split
# files into 256 MB pieces; streaming state lives in RocksDB, which spills to
# local disk instead of holding every key on the JVM heap; timestamps are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "32000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def recommended_conf() -> dict[str, str]:
    """Return the Spark settings the jobs are tuned for."""
    return dict(RECOMMENDED_CONF)


def checkpoint_base(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local session without the
    setting gets a folder of its own (a fresh temporary folder), because a
    machine-local folder is useless to the executors of a real cluster; there
    the missing setting is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    base = tempfile.mkdtemp(prefix="ratingsrec-")
    spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    base = checkpoint_base(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """Return a new, unused folder path below the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return f"{base}/work/{name}-{uuid.uuid4().hex[:12]}"
