"""Session construction and the shared folder that jobs write into.

Jobs that must leave files behind (tab-separated results, Parquet copies, saved models, streaming
checkpoints) write below the folder the cluster names in ``spark.checkpoint.dir``. That folder is shared by
all executors, so an output written there survives the loss of any one executor. Only when the setting is
missing and Spark runs in local mode (tests, a laptop) is a private temporary folder chosen instead.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def build_session(app_name: str = "cadenza", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    AQE re-plans joins from runtime sizes (a broadcast only when the measured side is under
    ``spark.sql.autoBroadcastJoinThreshold``), splits skewed shuffle partitions and coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the context). When neither is set,
    a local session gets a fresh temporary folder, which is also registered as its checkpoint folder; a
    cluster session without the setting is refused rather than writing to one machine's disk.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a folder that all executors share")
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="cadenza-")
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
        _LOCAL_FALLBACK[key] = folder
    return _LOCAL_FALLBACK[key]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder name, unique to this run, below the shared folder. Nothing is created until Spark writes."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
