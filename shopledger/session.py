"""Session construction and shared scratch storage.

Jobs that must cut lineage (checkpoints) or stage output (streaming sinks,
incremental tables) need a folder every executor can reach.  On a cluster
that is the folder named by ``spark.checkpoint.dir``; it is read from the
session.  Only when nothing is configured (a laptop or a test run) do we
create a private local folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for every report: adaptive execution re-plans joins
# and coalesces shuffle partitions at runtime, skew-join splitting guards the
# hot customer and hot products, and timestamps stay in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Bytes of input per initial shuffle partition when sizing from the input.
# Shuffles carry only the projected columns, so partitions end up smaller;
# adaptive execution then coalesces them towards its advisory size.
INPUT_BYTES_PER_PARTITION = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, floor: int = 8) -> int:
    """Initial shuffle partitions for ``input_bytes`` of Parquet input."""
    wanted = -(-int(input_bytes) // INPUT_BYTES_PER_PARTITION)
    return max(floor, wanted)


def build_session(master: str | None = None, app_name: str = "shopledger",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the reports rely on.

    ``input_bytes`` (the size of the largest input table) sizes the shuffle:
    the initial partition count grows with the data so no reduce task has
    to hold more than a few hundred megabytes, and adaptive execution
    coalesces partitions that turn out small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if input_bytes and not shuffle_partitions:
        shuffle_partitions = shuffle_partitions_for(input_bytes)
        conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(shuffle_partitions)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    Order of preference: the folder already registered on the SparkContext,
    then the ``spark.checkpoint.dir`` setting.  When neither exists and the
    session is local, a fresh private folder is created and registered; on a
    cluster that is an error, since a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="shopledger-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint root.

    Each call gets its own name, so a run never touches another run's files.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local filesystem path behind ``path``, or None for remote stores."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return os.path.abspath(path)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a frame that
    reads it back, cutting the lineage.

    Used where a result feeds more than one job (for example a sampling job
    that picks rank buckets, then the ranking itself), so the expensive part
    runs once, and a lost executor only costs re-reading the written copy.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
