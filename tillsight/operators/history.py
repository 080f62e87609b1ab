"""Sales as they were known at an earlier moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import date_to_id, local_time
from tillsight.operators.access import RESOLVE_SCOPE_SQL
from tillsight.operators.changes import KEY
from tillsight.operators.requests import PARSE_REPORT_RANGES_SQL, PRESET_ENDPOINTS, STAMP_BUSINESS_DATE_SQL
from tillsight.plans.groups import add_all, per_store


def figure_steps(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """How the known sales of each store and day, and of all stores, changed: ``store``, ``date_id``, ``moment``, ``gmv``, ``trx``.

    A version of a store-day holds from its ``updated_at`` until the next one,
    so it adds its difference to the version before it at that moment. Of
    versions with one update time the one wins that wins a merge. The moment is
    null, before any other, for versions without an update time.
    """
    figures = ["gmv", "trx"]
    versions = snapshot.select(*KEY, "updated_at", F.lit(0).alias("change"), *figures).unionByName(
        changes.select(*KEY, "updated_at", F.lit(1).alias("change"), *figures)
    )
    known = versions.groupBy(*KEY, "updated_at").agg(F.max(F.struct("change", *figures)).alias("v"))
    earlier = Window.partitionBy(*KEY).orderBy(F.asc_nulls_first("updated_at"))
    value = lambda c: F.coalesce(f"v.{c}", F.lit(0))
    steps = known.select(
        per_store(), "date_id", F.col("updated_at").alias("moment"), *[(value(c) - F.lag(value(c), 1, 0).over(earlier)).alias(c) for c in figures]
    )
    sums = steps.groupBy("store", "date_id", "moment").agg(*[F.sum(c).alias(c) for c in figures])
    return add_all(sums, ["date_id", "moment"], figures)


def figures_as_seen(scoped: DataFrame, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """What each request for the daily page showed, beside today's figures.

    Requests and the steps of the figures they asked for are put in the order
    of time; the steps up to a request sum up to what it saw, and all of them to
    what is known now. A store and day are sorted together, and there are as many
    steps for all stores as there were different update times. ``scoped`` is
    :func:`tillsight.operators.requests.scoped_requests`.
    """
    asked = scoped.where(F.col("endpoint").isin(*PRESET_ENDPOINTS) & F.col("deny_reason").isNull() & F.col("valid")).select(
        "request_id", "effective_store", "anchor", date_to_id("anchor").alias("date_id"), local_time("requested_at").alias("moment")
    )
    # Bounded by the calendar.
    days = F.broadcast(asked.select("date_id").distinct())
    steps = figure_steps(snapshot.join(days, "date_id", "left_semi"), changes.join(days, "date_id", "left_semi"))
    both = steps.withColumnRenamed("store", "effective_store").unionByName(asked, allowMissingColumns=True)
    group = Window.partitionBy("effective_store", "date_id")
    so_far = group.orderBy(F.asc_nulls_first("moment")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c, kind, over: F.coalesce(F.sum(c).over(over), F.lit(0)).cast(kind)
    found = both.select(
        "request_id", "effective_store", "anchor",
        total("gmv", "decimal(20,2)", so_far).alias("seen_gmv"), total("trx", "bigint", so_far).alias("seen_trx"),
        total("gmv", "decimal(20,2)", group).alias("now_gmv"), total("trx", "bigint", group).alias("now_trx"),
    ).where("request_id is not null")
    return found.withColumn("changed", F.expr("seen_gmv <> now_gmv or seen_trx <> now_trx"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statement: for every request, the version of each store-day at its moment.

FIGURES_AS_SEEN_SQL = f"""
WITH asked AS (
  SELECT r.request_id, s.effective_store, p.anchor, CAST(strftime(p.anchor, '%Y%m%d') AS INT) AS date_id, t.local_time
  FROM report_requests r JOIN ({RESOLVE_SCOPE_SQL}) s USING (request_id) JOIN ({PARSE_REPORT_RANGES_SQL}) p USING (request_id)
  JOIN ({STAMP_BUSINESS_DATE_SQL}) t USING (request_id)
  WHERE r.endpoint IN ('daily', 'ventas') AND s.deny_reason IS NULL AND p.valid
),
versions AS (
  SELECT date_id, unified_team_sk, updated_at, 0 AS change, gmv, trx FROM daily_metrics
  UNION ALL SELECT date_id, unified_team_sk, updated_at, 1, gmv, trx FROM daily_metrics_changes
),
ranked AS (
  SELECT a.request_id, v.*, v.updated_at IS NULL OR v.updated_at <= a.local_time AS known,
         row_number() OVER (PARTITION BY a.request_id, v.unified_team_sk, v.updated_at IS NULL OR v.updated_at <= a.local_time
                            ORDER BY v.updated_at DESC NULLS LAST, change DESC, gmv DESC NULLS LAST, trx DESC NULLS LAST) AS seen,
         row_number() OVER (PARTITION BY a.request_id, v.unified_team_sk
                            ORDER BY v.updated_at DESC NULLS LAST, change DESC, gmv DESC NULLS LAST, trx DESC NULLS LAST) AS latest
  FROM asked a JOIN versions v ON v.date_id = a.date_id AND a.effective_store IN ('all', v.unified_team_sk)
),
sums AS (
  SELECT request_id, sum(gmv) FILTER (known AND seen = 1) AS seen_gmv, sum(trx) FILTER (known AND seen = 1) AS seen_trx,
         sum(gmv) FILTER (latest = 1) AS now_gmv, sum(trx) FILTER (latest = 1) AS now_trx
  FROM ranked GROUP BY request_id
)
SELECT request_id, effective_store, anchor, CAST(coalesce(seen_gmv, 0) AS DECIMAL(20,2)) AS seen_gmv, CAST(coalesce(seen_trx, 0) AS BIGINT) AS seen_trx,
       CAST(coalesce(now_gmv, 0) AS DECIMAL(20,2)) AS now_gmv, CAST(coalesce(now_trx, 0) AS BIGINT) AS now_trx,
       coalesce(seen_gmv, 0) <> coalesce(now_gmv, 0) OR coalesce(seen_trx, 0) <> coalesce(now_trx, 0) AS changed
FROM asked LEFT JOIN sums USING (request_id)
"""
