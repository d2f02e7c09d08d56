"""Session settings shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Dates and hours are computed from epoch milliseconds without the
# session zone, but timestamps shown to users are UTC.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # stream state on disk: it holds an entry per order
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "shopstream",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the defaults above; on a cluster pass the cluster's master URL."""
    builder = (SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    It is the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only a
    local-mode session without one gets a fresh temporary folder, which is then recorded in the
    session so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running streaming jobs")
    root = tempfile.mkdtemp(prefix="shopstream-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of one job under the checkpoint root: ``<root>/<job>/<run_id>``."""
    return f"{checkpoint_root(spark)}/{job}/{run_id or uuid.uuid4().hex}"


def materialize(df, job: str):
    """Write ``df`` once as Parquet under the checkpoint root and return it read back.

    Cuts lineage like a reliable checkpoint, but computes the plan once (a checkpoint of an
    unpersisted DataFrame computes it twice) and later reads are columnar and pruned. Returns the
    DataFrame and its path, which the caller may remove with :func:`remove_path` once superseded.
    """
    spark = df.sparkSession
    path = job_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path), path


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run (Hadoop file system API)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
