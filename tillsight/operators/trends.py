"""Sales over time: weekday profiles, growth on comparable days and a forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import id_to_date, py_date_id
from tillsight.functions.numbers import MONEY_SUM, count_sum, money_sum, percent_half_even, ratio_half_even, ratio_half_up
from tillsight.functions.sql import GROUPS, SPAN, aov_half_up, cents, date_of, from_cents, half_even, id_of, pct1_half_even
from tillsight.plans.groups import add_all, per_store, report_groups

#: Weeks of history behind a forecast, and the weight of each week against the one after it.
FORECAST_WEEKS = 8
WEEK_DECAY = 0.8
#: A store gets a forecast if it had a row in so many last days.
OPEN_DAYS = 28


def weekday_profile(daily: DataFrame, stores: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Mean sales and orders per day, and the ticket, of each weekday (1 is Monday).

    Seven rows per store of the map and for ``all``, with zeros where there is
    no data. Means of ``all`` are per day of the whole chain.
    """
    rows = daily.where(F.col("date_id").between(py_date_id(start), py_date_id(end))).withColumn("day", id_to_date("date_id"))
    days = add_all(
        rows.where("day is not null").groupBy(per_store(), "day").agg(F.sum("gmv").alias("gmv"), F.sum("trx").alias("trx")),
        ["day"],
        ["gmv", "trx"],
    )
    sums = days.groupBy("store", (F.weekday("day") + 1).alias("weekday")).agg(
        F.count("*").alias("days"), money_sum("gmv").alias("gmv"), count_sum("trx").alias("trx")
    )
    grid = report_groups(stores).select("store", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday"))
    return grid.join(sums, ["store", "weekday"], "left").na.fill(0, ["days", "gmv", "trx"]).select(
        "store",
        "weekday",
        "days",
        ratio_half_even("gmv", "days").cast(MONEY_SUM).alias("mean_gmv"),
        F.when(F.col("days") > 0, F.try_divide(F.col("trx").cast("double"), "days")).otherwise(0.0).alias("mean_trx"),
        ratio_half_up("gmv", "trx").alias("aov"),
    )


def like_for_like_growth(daily: DataFrame, stores: DataFrame) -> DataFrame:
    """Growth per region and month against the year before, on comparable days.

    A store-day counts if the store sold something that day and on the same
    calendar day a year earlier. Every sale stands for its own day and for the
    day a year later, so both years meet in one aggregation over one scan.
    """
    sold = daily.where("gmv > 0").withColumn("day", id_to_date("date_id")).where("day is not null and not (month(day) = 2 and dayofmonth(day) = 29)")
    both = sold.select(
        "unified_team_sk", F.coalesce("trx", F.lit(0)).alias("trx"), "gmv",
        F.explode(F.array(F.struct("day", F.lit(True).alias("now")), F.struct(F.add_months("day", 12).alias("day"), F.lit(False).alias("now")))).alias("as"),
    )
    sides = [F.sum(F.when(F.col("as.now") == now, F.col(c))).alias(p + c) for now, p in ((True, ""), (False, "prev_")) for c in ("gmv", "trx")]
    pairs = both.groupBy("unified_team_sk", F.col("as.day").alias("day")).agg(*sides).where("gmv is not null and prev_gmv is not null")
    measures = ["gmv", "prev_gmv", "trx", "prev_trx"]
    months = pairs.groupBy("unified_team_sk", (F.year("day") * 100 + F.month("day")).alias("month")).agg(
        F.count("*").alias("days"), *[F.sum(c).alias(c) for c in measures]
    )
    placed = months.join(stores.select("unified_team_sk", "region"), "unified_team_sk", "left").withColumn(
        "group", F.explode(F.array(F.struct("region", F.lit(False).alias("is_total")), F.struct(F.lit(None).cast("string").alias("region"), F.lit(True).alias("is_total"))))
    )
    sums = placed.groupBy("group.region", "month", "group.is_total").agg(
        F.count("*").alias("stores"), F.sum("days").alias("days"), *[F.sum(c).cast(MONEY_SUM).alias(c) for c in measures]
    )
    change = lambda c: percent_half_even(F.col(c) - F.col(f"prev_{c}"), F.col(f"prev_{c}")).alias(f"{c}_pct")
    return sums.select(
        "region", "month", "is_total", "stores", "days", "gmv", "prev_gmv", change("gmv"),
        F.col("trx").cast("long").alias("trx"), F.col("prev_trx").cast("long").alias("prev_trx"), change("trx"),
    )


def forecast_store_sales(daily: DataFrame, as_of: dt.date, horizon: int = 14) -> DataFrame:
    """Expected sales and orders of every open store for the days after ``as_of``.

    The mean of the same weekday over the last weeks, recent weeks weighing
    more. A weekday without sales takes the store's mean over all weekdays, a
    store without any sales 0. Only rows up to ``as_of`` are read.
    """
    first = as_of - dt.timedelta(days=7 * FORECAST_WEEKS - 1)
    age = F.datediff(F.lit(as_of), "day")
    rows = (
        daily.where(F.col("date_id").between(py_date_id(first), py_date_id(as_of)))
        .withColumn("day", id_to_date("date_id"))
        .where("day is not null and unified_team_sk is not null")
        .withColumns({"weight": F.pow(F.lit(WEEK_DECAY), F.floor(age / 7)), "recent": age < OPEN_DAYS})
    )
    sums = [F.sum(F.when(F.col(c) > 0, F.col(c).cast("double") * F.col("weight"))).alias(c) for c in ("gmv", "trx")]
    weights = [F.sum(F.when(F.col(c) > 0, F.col("weight"))).alias(f"{c}_weight") for c in ("gmv", "trx")]
    weekdays = rows.groupBy(per_store(), F.weekday("day").alias("weekday")).agg(*sums, *weights, F.max("recent").alias("recent"))
    mean = lambda c: F.col(c) / F.col(f"{c}_weight")
    usual = weekdays.groupBy("store").agg(
        *[(F.sum(c) / F.sum(f"{c}_weight")).alias(f"usual_{c}") for c in ("gmv", "trx")], F.max("recent").alias("open")
    )
    ahead = usual.where("open").select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")).withColumn("day", F.date_add(F.lit(as_of), F.col("ahead")))
    return ahead.withColumn("weekday", F.weekday("day")).join(weekdays.drop("recent"), ["store", "weekday"], "left").select(
        "store", "day", *[F.coalesce(mean(c), f"usual_{c}", F.lit(0.0)).alias(c) for c in ("gmv", "trx")]
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs return with their default parameters.

WEEKDAY_PROFILE_SQL = f"""
WITH {SPAN}, {GROUPS},
rows AS (SELECT unified_team_sk, {date_of('date_id')} AS d, gmv, trx FROM daily_metrics WHERE date_id BETWEEN 10000101 AND 99991231),
sums AS (
  SELECT g.store, isodow(d) AS weekday, count(DISTINCT d) AS days, coalesce(sum(gmv), 0) AS gmv, coalesce(sum(trx), 0) AS trx
  FROM groups g JOIN rows r ON (g.store = 'all' OR r.unified_team_sk = g.store)
  WHERE d BETWEEN (SELECT lo FROM span) AND (SELECT hi FROM span) GROUP BY ALL
)
SELECT g.store, CAST(w.w AS INTEGER) AS weekday, coalesce(days, 0) AS days,
       CASE WHEN days > 0 THEN {from_cents(half_even(cents('gmv'), 'CAST(days AS HUGEINT)'))} ELSE 0 END AS mean_gmv,
       CASE WHEN days > 0 THEN CAST(trx AS DOUBLE) / days ELSE 0 END AS mean_trx,
       {aov_half_up('coalesce(gmv, 0)', 'coalesce(trx, 0)')} AS aov
FROM groups g CROSS JOIN range(1, 8) w(w) LEFT JOIN sums s ON s.store = g.store AND s.weekday = w.w
"""

LIKE_FOR_LIKE_GROWTH_SQL = f"""
WITH sold AS (
  SELECT unified_team_sk AS s, {date_of('date_id')} AS d, gmv, coalesce(trx, 0) AS trx
  FROM daily_metrics WHERE gmv > 0 AND date_id BETWEEN 10000101 AND 99991231
),
pairs AS (
  SELECT a.s, CAST({id_of('a.d')} // 100 AS INTEGER) AS month, m.region, a.gmv, b.gmv AS prev_gmv, a.trx, b.trx AS prev_trx
  FROM sold a JOIN sold b ON a.s = b.s AND {id_of('a.d')} = {id_of('b.d')} + 10000
  LEFT JOIN unified_restaurant_map m ON m.unified_team_sk = a.s
),
sums AS (
  SELECT region, month, false AS is_total, count(DISTINCT s) AS stores, count(*) AS days, sum(gmv) AS gmv, sum(prev_gmv) AS prev_gmv,
         CAST(sum(trx) AS BIGINT) AS trx, CAST(sum(prev_trx) AS BIGINT) AS prev_trx FROM pairs GROUP BY region, month
  UNION ALL
  SELECT NULL, month, true, count(DISTINCT s), count(*), sum(gmv), sum(prev_gmv), CAST(sum(trx) AS BIGINT), CAST(sum(prev_trx) AS BIGINT)
  FROM pairs GROUP BY month
)
SELECT region, month, is_total, stores, days, gmv, prev_gmv, {pct1_half_even(cents('gmv - prev_gmv'), cents('prev_gmv'))} AS gmv_pct,
       trx, prev_trx, CASE WHEN prev_trx > 0 THEN {pct1_half_even('CAST(trx - prev_trx AS HUGEINT)', 'CAST(prev_trx AS HUGEINT)')} ELSE 0 END AS trx_pct
FROM sums
"""
