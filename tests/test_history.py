"""Figures as seen, dashboard usage, level shifts and the daily page, worked by hand. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from tillsight import jobs
from tillsight.operators import levels, usage

VERSION = "date_id int, unified_team_sk string, gmv decimal(14,2), trx int, updated_at timestamp_ntz"
LOG = "request_id long, requested_at string, username string, endpoint string, restaurant string, date string, start_date string, end_date string, preset string"


def _users(spark):
    rows = [("ann", "admin", None, True), ("bob", "restaurant", "A", True), ("eve", "restaurant", "B", False)]
    return spark.createDataFrame(rows, "username string, role string, unified_team_sk string, is_active boolean").withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))


def _log(spark, rows):
    log = spark.createDataFrame([(i, at, who, where, None, date, None, None, None) for i, (at, who, where, date) in enumerate(rows)], LOG)
    return log.withColumn("requested_at", F.to_timestamp("requested_at"))


def test_sketched_users_are_close_to_all_users(spark):
    people = spark.range(40_000).select(F.concat(F.lit("u"), F.col("id") % 30_000).alias("username"), F.lit("B").alias("unified_team_sk"))
    log = people.select("username", F.lit(None).cast("string").alias("deny_reason"), F.to_timestamp(F.lit("2024-03-06 12:00:00")).alias("requested_at"))
    stores = spark.createDataFrame([("B",)], "unified_team_sk string")
    got = usage.usage_of_ranges(usage.usage_summaries(log, people.distinct()), stores, [(dt.date(2024, 3, 1), dt.date(2024, 3, 31))])
    for r in got.collect():
        assert abs(r.users - 30_000) < 1500 and (r.visits, r.requests) == (30_000, 40_000)


def test_planted_shifts_are_found_and_steady_series_give_none(spark):
    pick = np.random.default_rng(3)
    steady = [pick.gamma(20, 50, 400) for _ in range(60)]
    assert sum(bool(levels.level_shifts(s)) for s in steady) <= 3
    hits = 0
    for s in steady:
        at, factor = pick.integers(60, 341), pick.choice([0.7, 1.3])
        hits += any(abs(i - at) <= 14 for i in levels.level_shifts(np.concatenate([s[:at], s[at:] * factor])))
    assert hits >= 54
    start = dt.date(2023, 1, 1)
    days = [int(f"{start + dt.timedelta(days=i):%Y%m%d}") for i in range(200)]
    rows = [(d, "A", Decimal(100 + i % 7 if i < 90 else 200 + i % 7)) for i, d in enumerate(days)]
    rows += [(d, "B", Decimal(5)) for d in days] + [(20230230, "A", Decimal(9)), (20230101, "C", None), (20230101, "D", Decimal(1))]
    got = levels.sales_level_shifts(spark.createDataFrame(rows, "date_id int, unified_team_sk string, gmv decimal(14,2)")).collect()
    assert [(r.store, r.day) for r in got] == [("A", start + dt.timedelta(days=90))]
    assert 102 < got[0].before < 104 and 202 < got[0].after < 204 and 95 < got[0].change_pct < 99


def test_daily_page_of_the_day_before(spark, small):
    anchor = dt.date(2024, 6, 15)
    pages = {(p, a): jobs.daily_report(spark, small, [a], p).drop("anchor") for p, a in [("yesterday", anchor), ("custom", anchor), ("today", anchor - dt.timedelta(days=1))]}
    delivery = lambda page: sorted(map(tuple, page.where("section = 'delivery_metrics'").drop("period").collect()), key=str)
    assert delivery(pages["yesterday", anchor]) == delivery(pages["today", anchor - dt.timedelta(days=1)]) != delivery(pages["custom", anchor])
    page = pages["yesterday", anchor].where("store = 'all'").collect()
    assert {r.period for r in page if r.section == "delivery_metrics"} == {"Ayer"}
    assert [sum(r.section == s for r in page) for s in ("kpis", "secondary_metrics")] == [12, 16]


def test_a_register_may_have_the_name_shown_for_none(spark):
    from tillsight.operators import anomalies

    orders = [10, 11, 12, 10, 11, 12, 10, 500]
    sales = [(20240101 + i, "A", f"{kind}{i}", Decimal(100), n) for kind in ("named", "unknown") for i, n in enumerate(orders)]
    shifts = [(20240101 + i, "A", f"named{i}", "Sin Nombre", None, "Principal") for i in range(len(orders))]
    got = anomalies.register_shift_outliers(
        spark.createDataFrame(sales, "date_id int, unified_team_sk string, session_sk_n string, gmv decimal(14,2), trx int"),
        spark.createDataFrame(shifts, "date_id int, unified_team_sk string, session_sk_n string, caja string, session_name string, pos_config_category_name string"),
    )
    assert {(r.session_sk_n, r.measure, r.side) for r in got.collect() if r.measure == "trx"} == {("named7", "trx", "high")}
    assert all(r.session_sk_n.startswith("named") for r in got.collect())
