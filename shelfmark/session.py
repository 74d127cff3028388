"""Session helpers: shared storage locations and recommended settings."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

#: Settings the jobs are written for.  AQE re-plans joins from runtime sizes
#: (a side is broadcast only after its shuffle output proved small), splits
#: skewed join partitions and coalesces small shuffle partitions.  What a task
#: reads stays at about 8 MB however large the input is, and joins of such
#: partitions use a hash table instead of sorting both sides.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8MB",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32MB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32MB",
}

#: Input files of this size get a shuffle partition of their own (AQE joins small ones).
INPUT_BYTES_PER_PARTITION = 4 << 20


def apply_recommended_conf(spark: SparkSession, input_bytes: int = 0) -> None:
    """Set the settings in ``RECOMMENDED_CONF`` on a running session.

    Shuffles start with the session's number of partitions, or more if
    ``input_bytes``, the size of the input files, calls for it.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), input_bytes // INPUT_BYTES_PER_PARTITION)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is set by the cluster and read from the session.  Only
    when it is unset a new folder is registered, so that
    ``DataFrame.checkpoint`` works: a temporary one in local mode, else one in
    the home folder on the cluster's default file system.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master.startswith("local"):
            configured = tempfile.mkdtemp(prefix="shelfmark-checkpoints-")
        else:
            fs = sc._jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration())
            configured = f"{fs.getHomeDirectory().toString()}/shelfmark-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder, for written tables."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, *parts)


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, size, modification time) of every file at or below ``path``,
    on any file system Hadoop can reach; empty when the path is absent.

    Only file metadata is read, on the driver, as Spark itself does when it
    plans a scan of the same folder.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    out = []
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        status = files.next()
        out.append((status.getPath().toString(), int(status.getLen()), int(status.getModificationTime())))
    return sorted(out)
