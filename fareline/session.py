"""Session construction and the shared working folder.

Jobs that persist intermediate results (lineage cuts, streaming checkpoints, staged outputs)
write them under the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that
setting must point to shared storage; only a local-mode session without it gets a fresh
temporary folder, so that tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Streaming state (one entry per distinct trip) lives in RocksDB on local disk, with a fixed amount of
# memory for all partitions of an executor.  Each micro-batch writes its state out when it commits: with
# changelog checkpoints, finished partitions keep theirs in that memory, and those still at work wait for it.
# Rows are not counted, which would take another lookup for each.
STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Settings every fareline session wants: adaptive execution re-plans joins and aggregates from
# runtime sizes, coalesces small shuffle partitions and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    **STREAM_CONF,
}

# Name of the folder with stored results.  The number changes when a release stores other columns or
# values, so that it does not take an earlier one's results for its own.
STORAGE_FOLDER = "fareline-stored-1"


def build_session(master: str | None = None, app_name: str = "fareline",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def stream_settings(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state as :data:`STREAM_CONF` says, in sessions that were built
    without it too: Spark's own default holds all state in the executors' heaps.  What the session has
    set itself stays."""
    missing = {key: value for key, value in STREAM_CONF.items() if spark.conf.get(key, None) is None}
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When neither is set
    and the session runs in local mode, a fresh temporary folder is created and registered;
    a cluster session without the setting is refused, because a machine-local folder would not
    be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage (HDFS, S3, ...)")
        configured = tempfile.mkdtemp(prefix="fareline-")
    sc.setCheckpointDir(configured)
    # The context appends a unique sub-folder; return the folder it actually uses.
    return (sc.getCheckpointDir() or configured).rstrip("/")


def storage_dir(spark: SparkSession) -> str:
    """The shared folder for results that later sessions find again.

    Spark gives each session a checkpoint folder of its own below ``spark.checkpoint.dir``; stored
    results lie beside those folders, under a name that stays the same.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return f"{(configured or checkpoint_dir(spark).rpartition('/')[0]).rstrip('/')}/{STORAGE_FOLDER}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of job ``name``."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
