"""Session-level helpers: the shared work folder and guarded broadcasts."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("cabline")

# Lookup tables larger than this are joined by shuffle instead of broadcast.
DEFAULT_BROADCAST_ROWS = 1_000_000


def work_root(spark: SparkSession) -> str:
    """The shared folder for layers, checkpoints and models of a run.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session with no
    such setting gets a fresh temporary folder, which becomes its setting.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="cabline-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused location under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def side_by_side(work: Callable, items: Iterable) -> list:
    """Results of ``work`` for each item, in order.

    The items' jobs share the cluster, for work whose many short jobs leave cores idle.
    """
    items = list(items)
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        return list(pool.map(work, items))


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    The row count is taken once on the small side; beyond ``max_rows`` the
    frame is returned unmarked, so the join falls back to a shuffle join.
    """
    rows = df.count()
    if rows <= max_rows:
        return F.broadcast(df)
    log.warning("lookup has %d rows, above %d: joining without broadcast", rows, max_rows)
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def path_is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def single_file_pattern(path: str) -> str:
    """A glob matching exactly one file, for sources that watch folders or patterns."""
    return f"{path[:-1]}[{path[-1]}]"


def spread(df: DataFrame) -> DataFrame:
    """Spreads a narrow input over the cluster's cores before heavy work.

    A scan yields one partition per file split; a single large row group
    gives one task.  Only then is the frame redistributed round-robin; a scan
    that already has at least as many partitions as cores is left as it is,
    so large inputs never pay for an extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
