"""Global positions (1, 2, ...) over a whole table without a single-task sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def global_position(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Add ``position``: 1 + the number of rows before each row under ``order``.

    Rows are range-partitioned on the order keys and written once with their
    partition id (:func:`tillsight.plans.store.materialize`), so each row's
    partition is fixed. Per-partition row counts (one row per partition) give
    each partition's offset, and a window within each partition numbers its
    rows. No task ever holds more than one range partition. ``order`` must be
    a total order for positions to be deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    from tillsight.plans.store import materialize

    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()), "ranked")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_part")
        .count()
        .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy("_part").orderBy(*order)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn("position", (F.col("_offset") + F.row_number().over(within)).cast("int"))
        .drop("_part", "_offset")
    )
