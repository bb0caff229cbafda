"""Session defaults and the shared work folder.

Streams, checkpoints and written tables go under the folder the cluster names
in `spark.checkpoint.dir`, which must be shared by all executors (HDFS, S3,
ABFS, ...). Only a local-mode session without that setting gets a private
temporary folder, which is then recorded in the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Keeps the state of streams on the executors' disks instead of in the JVM's memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "skytrace", shuffle_partitions: int | None = None):
    """A session with UTC time, adaptive execution, streaming state on disk and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


# Private folders of local sessions that have no spark.checkpoint.dir, by application.
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads `spark.checkpoint.dir` (set when the session is created; Spark does
    not allow changing it later). When it is unset, only a local-mode session
    may fall back to a temporary folder of its own, one per application; a
    cluster session must name a shared folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="skytrace-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(os.path.join(_LOCAL_ROOTS[app], "rdd"))
    return _LOCAL_ROOTS[app]


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def importable(df: DataFrame) -> DataFrame:
    """`df`, after making sure that Python workers can import this package.

    Where it is not installed, they look in the folder that this process has it
    from. Functions that run in tasks need this before they are applied.
    """
    folder = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    environment = df.sparkSession.sparkContext.environment
    path = environment.get("PYTHONPATH", "")
    if folder not in path.split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, (path, folder)))
    return df
