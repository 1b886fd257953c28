"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: timestamps are wall-clock (NTZ) and compared in
# UTC, arithmetic overflows raise instead of wrapping, AQE re-plans joins and
# splits skewed partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings in ``DEFAULT_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled",
                "spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled"):
        spark.conf.set(key, DEFAULT_CONF[key])


def bound_arrow_batches(spark: SparkSession) -> None:
    """Send rows to Python workers in batches of about 4 MB.  By default Spark
    counts rows up to 64 MB, of which a worker and its executor each hold
    several copies."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


WORK_DIR_KEY = "tidemark.work.dir"


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, written tables and quarantine output.

    The session setting ``tidemark.work.dir`` comes first, then the setting
    ``spark.checkpoint.dir``, then a folder given to
    ``SparkContext.setCheckpointDir``.  All executors must reach it, so a
    cluster session without any of them is an error; only a local session
    (one machine, such as a test) gets a fresh temporary folder.  Reliable
    checkpoints work after this call whichever setting named the folder.
    """
    sc = spark.sparkContext
    registered = sc.getCheckpointDir()
    base = spark.conf.get(WORK_DIR_KEY, None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not base and registered:
        base = registered.rstrip("/").rpartition("/")[0]  # Spark adds a folder of its own
    if not base:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError(
                "set spark.checkpoint.dir (or tidemark.work.dir) to a folder that the "
                "driver and all executors share")
        base = tempfile.mkdtemp(prefix="tidemark-")
    if not registered:
        sc.setCheckpointDir(base)
    if base.startswith("file:"):
        base = "/" + base[len("file:"):].lstrip("/")
    return base.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, with its
    lineage cut: a lost executor costs only the tasks it was running."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the work folder for one job's outputs."""
    path = os.path.join(work_dir(spark), *parts)
    return path


def run_output_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder under the work folder for one run's side output
    (quarantined rows, written documents).  Every run gets its own folder,
    so nothing an earlier run wrote is replaced."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return job_dir(spark, *parts, f"run-{stamp}-{uuid.uuid4().hex[:8]}")
