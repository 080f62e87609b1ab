"""Report groups: every store of the store map plus the ``all`` group.

Reports produce one result per group and anchor. The group scaffold is built
by exploding literal anchor lists onto the store rows (no join), so its size
is exactly the number of result groups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight import ALL


def per_store(store: str = "unified_team_sk", out: str = "store") -> Column:
    """The fact row's own store as the report group column."""
    return F.col(store).alias(out)


def add_all(per_store_rows: DataFrame, keys: list[str], measures: list[str], store: str = "store") -> DataFrame:
    """Per-store aggregates plus the ``all`` group, summed from them.

    Facts are aggregated once per store; each of those few rows then counts for
    its store and for ``all`` in a second sum, so the facts are scanned once
    whatever filters follow. Every measure must add up across stores (sums,
    counts, partial sums of a mean). A NULL per-store sum stays out of the
    total, as it would in a sum over the facts.
    """
    return with_all(per_store_rows, store).groupBy(store, *keys).agg(*[F.sum(m).alias(m) for m in measures]).select(*per_store_rows.columns)


def with_all(rows: DataFrame, store: str = "store") -> DataFrame:
    """Each row for its store and once more for ``all``.

    One aggregation then sums both groups: the rows of a task are summed before
    they are shuffled, so ``all`` adds little to them. For finely grouped facts,
    where :func:`add_all` would shuffle nearly as many rows a second time.
    """
    return rows.withColumn(store, F.explode(F.array(F.col(store), F.lit(ALL))))


def keep_groups(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Rows of stores in the store map, plus the ``all`` rows.

    The store rows meet the map in an equi semi-join (broadcast after a size
    check); the ``all`` rows bypass it.
    """
    from tillsight.plans.joins import broadcast_if_small

    keys = stores.select(F.col("unified_team_sk").alias("store")).where(F.col("store").isNotNull())
    own = rows.where(F.col("store") != ALL).join(broadcast_if_small(keys), "store", "left_semi")
    return own.unionByName(rows.where(F.col("store") == ALL))


def report_groups(stores: DataFrame) -> DataFrame:
    """One row per store of the store map, plus ``all``: column ``store``.

    The store map holds each key once, so no de-duplication (and no shuffle)
    is needed.
    """
    spark = stores.sparkSession
    own = stores.select(F.col("unified_team_sk").alias("store")).where(F.col("store").isNotNull())
    return own.unionByName(spark.createDataFrame([(ALL,)], "store string"))


def anchor_literals(anchors: Iterable[dt.date]) -> Column:
    """Literal array of anchor dates (one SQL expression)."""
    return F.expr("array(" + ", ".join(f"DATE'{a.isoformat()}'" for a in sorted(set(anchors))) + ")")


def anchored_groups(stores: DataFrame, anchors: Iterable[dt.date]) -> DataFrame:
    """Every report group with every anchor: columns ``store``, ``anchor``."""
    return report_groups(stores).select("store", F.explode(anchor_literals(anchors)).alias("anchor"))


def anchor_frame(spark: SparkSession, anchors: Iterable[dt.date]) -> DataFrame:
    """The anchors as a one-column DataFrame ``anchor DATE``."""
    return spark.createDataFrame([(a,) for a in sorted(set(anchors))], "anchor date")
