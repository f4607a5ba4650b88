"""Where jobs keep their outputs, and how they read input tables.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir`` (or ``clickwell.output.dir`` when set), so that
written tables and checkpoints survive the loss of an executor. Only a
local session without a checkpoint folder gets a fresh private one.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "clickwell.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up only where it is unset locally."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="clickwell-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def output_root(spark: SparkSession) -> str:
    """Root folder for the tables, models and reports that jobs write."""
    conf = spark.conf.get(OUTPUT_CONF, None)
    if conf:
        return conf
    base = checkpoint_dir(spark)
    return base.rstrip("/") + "/clickwell-output"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A per-job, per-input folder under the output root."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return f"{output_root(spark).rstrip('/')}/{tag}/{job}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage by writing to the session's reliable checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder holding at least one visible file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            return True
    return False
