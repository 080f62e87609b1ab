"""Use of the dashboard: distinct users, visits and requests per store.

The request log is reduced to one row per day and store, with a sketch of the
users instead of their names. Sketches of different days and stores can be
merged, so the summaries answer any range of dates after the log is gone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight import ALL
from tillsight.functions.dates import local_time
from tillsight.operators.access import RESOLVE_SCOPE_SQL
from tillsight.operators.requests import STAMP_BUSINESS_DATE_SQL
from tillsight.plans.groups import report_groups

#: Base-2 logarithm of a sketch's registers: a standard error of 0.8 % for large counts; up to some 2000 users nearly exact.
REGISTERS = 14


def usage_summaries(scoped: DataFrame, users: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Allowed requests per business date and own store of the user: ``requests``, ``visits`` and the sketch ``people``.

    A visit goes on while each request comes less than ``gap`` after the user's
    last one, and counts on the day of its first. Visits are merged within each
    partition before the shuffle, so a user with very many requests is no
    burden. Users without a store come under a null one.
    """
    allowed = scoped.where("deny_reason is null").select("username", "requested_at")
    # Windows that touch are merged, hence the microsecond.
    within = f"{int(gap / dt.timedelta(microseconds=1)) - 1} microseconds"
    visits = allowed.groupBy("username", F.session_window("requested_at", within)).agg(F.lit(1).alias("visits"))
    day = lambda c: local_time(c).cast("date").alias("day")
    counted = allowed.groupBy("username", day("requested_at")).agg(F.count("*").alias("requests"), F.lit(0).alias("visits"))
    begun = visits.groupBy("username", day("session_window.start")).agg(F.lit(0).alias("requests"), F.sum("visits").alias("visits"))
    own = users.select("username", F.col("unified_team_sk").alias("store"))
    return (
        counted.unionByName(begun)
        .join(own, "username", "left")
        .groupBy("day", "store")
        .agg(
            F.sum("requests").alias("requests"), F.sum("visits").alias("visits"),
            F.hll_sketch_agg(F.when(F.col("requests") > 0, F.col("username")), F.lit(REGISTERS)).alias("people"),
        )
    )


def usage_of_ranges(summaries: DataFrame, stores: DataFrame, ranges: Iterable[tuple[dt.date, dt.date]]) -> DataFrame:
    """Users, visits and requests of every store of the map and ``all`` over each distinct range of dates, from the summaries."""
    ranges = sorted(set(ranges))
    asked = summaries.sparkSession.createDataFrame(ranges, "start date, end date")
    first, last = summaries.agg(F.min("day"), F.max("day")).first()
    inside = F.greatest("start", F.lit(first)), F.least("end", F.lit(last))
    days = asked.where(inside[0] <= inside[1]).select("start", "end", F.explode(F.sequence(*inside)).alias("day"))
    merge = [F.hll_union_agg("people").alias("people"), F.sum("visits").alias("visits"), F.sum("requests").alias("requests")]
    per_store = summaries.join(F.broadcast(days), "day").groupBy("start", "end", "store").agg(*merge)
    total = per_store.groupBy("start", "end").agg(*merge).withColumn("store", F.lit(ALL))
    found = per_store.where(F.col("store") != ALL).unionByName(total)
    each = [F.struct(F.lit(start).alias("start"), F.lit(end).alias("end")) for start, end in ranges]
    groups = report_groups(stores).select("store", F.inline(F.array(*each).cast("array<struct<start: date, end: date>>")))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return groups.join(found, ["start", "end", "store"], "left").select(
        "start", "end", "store", number(F.hll_sketch_estimate("people")).alias("users"), number(F.col("visits")).alias("visits"),
        number(F.col("requests")).alias("requests"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statement with exact counts, over every month of the log and its whole span.

DASHBOARD_USAGE_SQL = f"""
WITH counted AS (
  SELECT r.username, r.requested_at, t.business_date AS day, u.unified_team_sk AS own,
         coalesce(r.requested_at - lag(r.requested_at) OVER (PARTITION BY r.username ORDER BY r.requested_at) >= INTERVAL 30 MINUTE, true) AS first
  FROM report_requests r JOIN ({RESOLVE_SCOPE_SQL}) s USING (request_id) JOIN ({STAMP_BUSINESS_DATE_SQL}) t USING (request_id)
  LEFT JOIN users u ON u.username = r.username
  WHERE s.deny_reason IS NULL
),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM counted),
ranges AS (
  SELECT lo AS start, hi AS "end" FROM span
  UNION SELECT CAST(m AS DATE), last_day(m) FROM (SELECT unnest(generate_series(date_trunc('month', lo), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS m FROM span)
),
groups AS (SELECT unified_team_sk AS store FROM unified_restaurant_map UNION SELECT 'all')
SELECT x.start, x."end", g.store, count(DISTINCT c.username) AS users, count(*) FILTER (c.first) AS visits, count(c.username) AS requests
FROM ranges x CROSS JOIN groups g LEFT JOIN counted c ON c.day BETWEEN x.start AND x."end" AND g.store IN ('all', c.own)
GROUP BY ALL
"""
