"""Where jobs keep durable intermediate data.

Jobs that cut lineage, save models or keep streaming checkpoints write under
the shared folder the cluster names in ``spark.checkpoint.dir`` (or the one
set with ``SparkContext.setCheckpointDir``).  Nothing is ever written to a
machine-local temporary folder: on a cluster another executor, or a restarted
driver, must be able to read it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured.

    The configured root (``spark.checkpoint.dir``) is preferred over the
    per-application sub-folder Spark creates in it, so that saved models
    outlive the application that fitted them.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every node can reach."
        )
    return d


def work_path(spark: SparkSession, name: str, unique: bool = True) -> str:
    """A path for ``name`` under the checkpoint folder, new per call if ``unique``."""
    leaf = f"starcast-{name}-{uuid.uuid4().hex[:12]}" if unique else f"starcast-{name}"
    return os.path.join(checkpoint_dir(spark), leaf)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match a pattern, on any file system Spark reads; errors are raised."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [str(status.getPath()) for status in found or []]


# Settings the jobs are designed around on a large cluster.  Adaptive
# execution coalesces small shuffle partitions and splits skewed ones (a user
# or business holding a large share of all ratings) on both sides of a join;
# forcing skew handling accepts an extra shuffle when that is what it takes.
# Streaming state (latest versions, de-duplication) grows with the number of
# keys, so it lives in RocksDB rather than on the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
}


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Session settings for large clusters, to pass to ``SparkSession.builder.config``.

    ``shuffle_partitions`` sets the initial shuffle width (adaptive execution
    coalesces it down); size it so that one partition of the largest shuffle
    fits comfortably in an executor core's memory share.
    """
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf
