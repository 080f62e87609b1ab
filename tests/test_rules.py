"""Business rules pinned on small hand-built rows (made up for the tests)."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from builders import d, money, table
from tillsight.operators import changes, periods
from tillsight.plans.groups import anchor_frame


def test_compared_periods_of_a_leap_day_anchor(spark):
    got = {
        (r["pair"], r["side"]): (r["start"], r["end"])
        for r in periods.comparison_periods(anchor_frame(spark, [d("2024-03-01")])).collect()
    }
    assert got[("today", "current")] == (d("2024-03-01"), d("2024-03-01"))
    assert got[("today", "previous")] == (d("2024-02-23"), d("2024-02-23"))
    assert got[("yesterday", "current")] == (d("2024-02-29"), d("2024-02-29"))
    assert got[("yesterday", "previous")] == (d("2024-02-22"), d("2024-02-22"))
    assert got[("week", "current")] == (d("2024-02-26"), d("2024-03-03"))
    assert got[("week", "previous")] == (d("2024-02-19"), d("2024-02-25"))
    assert got[("month", "current")] == (d("2024-03-01"), d("2024-03-31"))
    assert got[("month", "previous")] == (d("2024-02-01"), d("2024-02-29"))


def test_period_bounds_cover_every_period():
    for anchor in (d("2024-01-01"), d("2024-03-01"), d("2023-12-31"), d("2024-06-17")):
        lo, hi = periods.py_period_bounds([anchor])
        assert lo <= int((anchor.replace(day=1) - dt.timedelta(days=1)).replace(day=1).strftime("%Y%m%d"))
        assert lo <= int((anchor - dt.timedelta(days=anchor.weekday() + 7)).strftime("%Y%m%d"))
        assert hi >= int((anchor + dt.timedelta(days=6 - anchor.weekday())).strftime("%Y%m%d"))


def test_change_feed_winner_rules(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    snap = table(spark, "daily_metrics", [
        {"date_id": 20240101, "unified_team_sk": "A", "gmv": money(10), "trx": 1, "updated_at": t1},
        {"date_id": 20240102, "unified_team_sk": "A", "gmv": money(10), "trx": 1, "updated_at": t1},
        {"date_id": 20240103, "unified_team_sk": "A", "gmv": money(10), "trx": 1, "updated_at": t0},
    ])
    feed = table(spark, "daily_metrics_changes", [
        {"date_id": 20240101, "unified_team_sk": "A", "gmv": money(5), "trx": 1, "updated_at": t1},
        {"date_id": 20240102, "unified_team_sk": "A", "gmv": money(99), "trx": 1, "updated_at": t0},
        {"date_id": 20240103, "unified_team_sk": "A", "gmv": None, "trx": 3, "updated_at": t1},
        {"date_id": 20240103, "unified_team_sk": "A", "gmv": money(7), "trx": 2, "updated_at": t1},
        {"date_id": 20240103, "unified_team_sk": "A", "gmv": money(7), "trx": 2, "updated_at": t1},
        {"date_id": 20240104, "unified_team_sk": "A", "gmv": money(1), "trx": 1, "updated_at": t0},
    ])
    merged = {r["date_id"]: r for r in changes.merge_changes(snap, feed).collect()}
    assert merged[20240101]["gmv"] == Decimal("5.00")
    assert merged[20240102]["gmv"] == Decimal("10.00")
    assert merged[20240103]["gmv"] == Decimal("7.00") and merged[20240103]["trx"] == 2
    assert 20240104 in merged
    again = changes.merge_changes(changes.merge_changes(snap, feed), feed)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, changes.merge_changes(snap, feed).collect()))
    restated = {r["date_id"]: r for r in changes.restated_days(snap, feed).collect()}
    assert set(restated) == {20240101, 20240103, 20240104}
    assert restated[20240103]["versions"] == 2 and not restated[20240103]["is_new"]
    assert restated[20240104]["is_new"] and restated[20240104]["old_gmv"] is None


def test_range_blocks_cover_ranges_exactly(spark):
    cases = [("2024-01-15", "2024-03-10"), ("2024-01-01", "2024-01-31"), ("2024-02-10", "2024-02-20"),
             ("2023-12-31", "2024-01-01"), ("2024-03-10", "2024-03-01"), ("2024-01-01", "2024-12-31")]
    df = spark.createDataFrame([(d(a), d(b)) for a, b in cases], "s date, e date")
    got = df.select("s", "e", periods.range_blocks("s", "e").alias("b")).collect()
    for r in got:
        days = set()
        for block in r["b"]:
            if block["grain"] == "day":
                assert block["start"] not in days
                days.add(block["start"])
            else:
                start = block["start"]
                nxt = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
                for i in range((nxt - start).days):
                    assert start + dt.timedelta(days=i) not in days
                    days.add(start + dt.timedelta(days=i))
        want = {r["s"] + dt.timedelta(days=i) for i in range((r["e"] - r["s"]).days + 1)}
        assert days == want


def test_jdbc_partitions_cover_the_range_once():
    import duckdb

    from tillsight.sources.tables import date_predicates

    predicates = date_predicates(20230101, 20241231, 7)
    assert len(predicates) == 7
    # Numbers that are no dates, before, between and after the range, count as well.
    for number in (0, 20221231, 20230101, 20240229, 20240230, 20240231, 20240301, 20241231, 20241299, 99999999):
        hits = [duckdb.sql(f"SELECT {p.replace('date_id', str(number))}").fetchall()[0][0] for p in predicates]
        assert sum(hits) == 1, number
    assert date_predicates(20240230, 20240230, 4) == ["date_id IS NOT NULL"]


def test_default_ranges_leave_out_no_dated_fact(spark, small):
    from tillsight import jobs
    from tillsight.functions.dates import id_to_date
    from tillsight.sources.tables import Tables

    for table in ("sales_by_hour", "product_mix_daily", "daily_payment_metrics"):
        lo, hi = jobs.sales_span(spark, small, table)
        days = Tables(spark, small).get(table).select(id_to_date("date_id").alias("d")).where("d is not null")
        assert days.count() == days.where(F.col("d").between(lo, hi)).count()


def test_work_folder_must_be_shared_on_a_cluster():
    from types import SimpleNamespace

    from tillsight.session import ensure_checkpoint_dir

    nothing = SimpleNamespace(get=lambda key, default=None: default)
    context = SimpleNamespace(master="spark://host:7077", getConf=lambda: nothing)
    with pytest.raises(ValueError):
        ensure_checkpoint_dir(SimpleNamespace(conf=nothing, sparkContext=context))


def test_range_blocks_cover_random_ranges(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    days = st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2026, 12, 31))

    @settings(max_examples=5, deadline=None, derandomize=True)
    @given(st.lists(st.tuples(days, days), min_size=20, max_size=40))
    def check(pairs):
        df = spark.createDataFrame(pairs, "s date, e date")
        for r in df.select("s", "e", periods.range_blocks("s", "e").alias("b")).collect():
            covered = []
            for block in r["b"]:
                if block["grain"] == "day":
                    covered.append(block["start"])
                else:
                    start = block["start"]
                    assert start.day == 1
                    nxt = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
                    covered += [start + dt.timedelta(days=i) for i in range((nxt - start).days)]
            want = [r["s"] + dt.timedelta(days=i) for i in range((r["e"] - r["s"]).days + 1)]
            assert sorted(covered) == want

    check()


def test_jdbc_reads_are_partitioned_by_date(spark, small, monkeypatch):
    from pyspark.sql import readwriter

    from tillsight.sources import tables

    calls = []

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None,
                  predicates=None, properties=None):
        calls.append((table, predicates))
        if table.startswith("(SELECT MIN(date_id)"):
            name = table.split("FROM ")[1].split(")")[0]
            return tables.read_table(spark, small, name).selectExpr("min(date_id) AS lo", "max(date_id) AS hi")
        return tables.read_table(spark, small, table)

    monkeypatch.setattr(readwriter.DataFrameReader, "jdbc", fake_jdbc)
    # The URL is made up for the test; no connection is opened.
    got = tables.read_table(spark, "jdbc:postgresql://warehouse/sales", "daily_metrics", {"user": "reader"})
    assert got.schema == tables.SCHEMAS["daily_metrics"]
    assert got.count() == tables.read_table(spark, small, "daily_metrics").count()
    predicates = calls[-1][1]
    assert predicates[-1] == "date_id IS NULL" and len(predicates) > 2
    dims = tables.read_table(spark, "jdbc:postgresql://warehouse/sales", "dim_product", {})
    assert calls[-1] == ("dim_product", None) and dims.schema == tables.SCHEMAS["dim_product"]


def test_integer_half_even_matches_decimal_rounding(spark):
    import decimal
    import random

    from tillsight.functions.numbers import integer_half_even

    rng = random.Random(11)
    pairs = [(rng.randrange(0, 10**12), rng.randrange(1, 10**6)) for _ in range(300)]
    pairs += [(5, 2), (7, 2), (15, 10), (25, 10), (0, 3), (10**20 + 5, 10)]
    df = spark.createDataFrame([(decimal.Decimal(n), decimal.Decimal(d)) for n, d in pairs], "n decimal(38,0), d decimal(38,0)")
    got = [r[0] for r in df.select(integer_half_even("n", "d")).collect()]
    want = [
        int((decimal.Decimal(n) / decimal.Decimal(d)).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_EVEN))
        for n, d in pairs
    ]
    assert got == want


@pytest.mark.parametrize("days", [[20240105, 20240301], [20240105, 20240230, 0, 20240301], [None, 20240105, 20240301], [None, None]])
def test_sales_span_is_that_of_real_dates(spark, scratch, days):
    import datetime as dt

    from tillsight import jobs
    from tillsight.sources.schemas import SCHEMAS
    from tillsight.sources.tables import date_id_bounds

    schema = SCHEMAS["daily_metrics"]
    rows = [(d, *[None] * (len(schema) - 1)) for d in days]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/daily_metrics.parquet")
    plan = date_id_bounds(spark, scratch, "daily_metrics")._jdf.queryExecution().toString()
    assert "PushedAggregation: [MIN(date_id), MAX(date_id)]" in plan
    if any(days):
        assert jobs.sales_span(spark, scratch) == (dt.date(2024, 1, 5), dt.date(2024, 3, 1))
    else:
        with pytest.raises(ValueError):
            jobs.sales_span(spark, scratch)
