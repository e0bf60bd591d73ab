"""Where jobs keep the tables and checkpoints they write.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``
so that written tables and stream checkpoints survive the loss of any
executor. Only a local-mode session without that setting gets a fresh
temporary folder, as in tests.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_RUN = uuid.uuid4().hex[:12]


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set one only for local sessions lacking it."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="airlake-", dir=tempfile.gettempdir())
    sc.setCheckpointDir(folder)
    return folder


def lake_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A folder for one run's derived tables over the input tables in ``tables_dir``.

    The folder is new for every process, so reruns in one process reuse it and
    a new process never sees another one's state.
    """
    key = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:10]
    return "/".join([shared_dir(spark), "airlake", f"{_RUN}-{key}", *parts])


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def path_component(spark: SparkSession, path: str) -> str:
    """The path part of a qualified location (scheme and authority removed)."""
    fs, jpath = hadoop_fs(spark, path)
    return str(fs.makeQualified(jpath).toUri().getPath()).rstrip("/")


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and its parents) if missing; an existing folder is left as it is."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        fs.mkdirs(jpath)


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let the session look up files in a few tasks per core.

    A stream looks up every new file, by default in a task of its own. Each task reports its metrics to the driver,
    which come to far more than what it found. The session keeps the setting, as running streams go by it; one that
    was already changed stays.
    """
    if spark.conf.get(_LISTING_TASKS) == "10000":
        spark.conf.set(_LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
