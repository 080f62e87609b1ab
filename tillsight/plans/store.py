"""Stored reports: written partitioned by anchor so readers scan instead of
recomputing, with reruns replacing only the anchors they compute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_by_anchor(report: DataFrame, path: str) -> None:
    """Write ``report`` under ``path`` partitioned by ``anchor``.

    Dynamic partition overwrite replaces exactly the anchor partitions present
    in ``report`` and leaves every other anchor as it was, so a rerun with the
    same input rewrites the same rows and never duplicates them.
    """
    (
        report.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("anchor")
        .parquet(path)
    )


def read_by_anchor(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored report with its declared schema (``anchor`` from the folder names)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (never an input)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as parquet in a new folder under the shared checkpoint
    folder and return the table read back.

    Used for small intermediates that several outputs read: each is computed
    once (an RDD checkpoint of an unpersisted frame computes it twice), the
    lineage is cut, and lost executors re-read files instead of recomputing.
    """
    from tillsight.session import fresh_dir

    return write_table(df, fresh_dir(df.sparkSession, job))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` (a new folder) and return it read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
