"""Session helpers: a local session for tests and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC session zone, ANSI arithmetic, and
#: adaptive execution so joins against small sides turn into broadcasts only
#: after their real size is known, and skewed partitions are split.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for tests and benchmarks, with the UI switched off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tillsight")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must set it: executors there don't see each other's folders. Only
    a local session without it uses ``fallback``, or a new folder under the
    system's temporary one.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not current:
        if not fallback and not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = fallback or os.path.join(os.environ.get("TMPDIR", "/tmp"), f"tillsight-{uuid.uuid4().hex[:8]}")
        spark.conf.set("spark.checkpoint.dir", current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def work_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for ``job`` under the shared checkpoint folder.

    It is keyed by the job's inputs, so a rerun over the same input finds the
    state it left behind and a run over other input never sees it.
    """
    root = ensure_checkpoint_dir(spark)
    key = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/tillsight/{job}/{key}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/tillsight/{job}/run-{uuid.uuid4().hex}"
