"""Compared periods of an anchor day, and fact rollups to those periods.

For anchor ``d`` the daily report compares four pairs (current vs previous):

* ``today``: ``d`` vs ``d - 7``
* ``yesterday``: ``d - 1`` vs ``d - 8``
* ``week``: the Monday-to-Sunday week of ``d`` vs the week before
* ``month``: the calendar month of ``d`` vs the month before

Weeks and months are whole periods: days after ``d`` count. The register
report uses the current side of each pair.

Every period is one day, one calendar week or one calendar month. So facts
are rolled up once to ``(store, grain, period start)`` and each anchor looks
its eight periods up with an equi-join; the work does not grow with the
number of anchors, and no range join is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.sql import ANCHORS, PERIODS, SPAN
from tillsight.functions.dates import date_to_id, id_to_date, month_start, py_date_id, week_start

PAIRS = ("today", "yesterday", "week", "month")
SIDES = ("current", "previous")


def comparison_periods_of(anchor: str) -> Column:
    """Array of the eight compared periods of an anchor date column (by name).

    Each element has ``pair``, ``side``, ``grain`` (day, week or month),
    ``start`` and ``end`` (inclusive). One SQL expression, so building it
    costs one call into the JVM.
    """
    a = f"`{anchor}`"
    ws = f"trunc({a}, 'week')"
    ms = f"trunc({a}, 'month')"

    def period(pair: str, side: str, grain: str, start: str, end: str) -> str:
        return (
            f"named_struct('pair', '{pair}', 'side', '{side}', 'grain', '{grain}', "
            f"'start', {start}, 'end', {end})"
        )

    return F.expr(
        "array("
        + ", ".join(
            [
                period("today", "current", "day", a, a),
                period("today", "previous", "day", f"date_sub({a}, 7)", f"date_sub({a}, 7)"),
                period("yesterday", "current", "day", f"date_sub({a}, 1)", f"date_sub({a}, 1)"),
                period("yesterday", "previous", "day", f"date_sub({a}, 8)", f"date_sub({a}, 8)"),
                period("week", "current", "week", ws, f"date_add({ws}, 6)"),
                period("week", "previous", "week", f"date_sub({ws}, 7)", f"date_sub({ws}, 1)"),
                period("month", "current", "month", ms, f"last_day({a})"),
                period("month", "previous", "month", f"add_months({ms}, -1)", f"date_sub({ms}, 1)"),
            ]
        )
        + ")"
    )


def comparison_periods(anchors: DataFrame, current_only: bool = False) -> DataFrame:
    """Rows ``(..., anchor, pair, side, grain, start, end)`` for each anchor row.

    Other columns of ``anchors`` (such as ``store``) are kept.
    """
    out = anchors.select("*", F.inline(comparison_periods_of("anchor")))
    if current_only:
        out = out.where(F.col("side") == "current")
    return out


def py_period_bounds(anchors: Iterable[dt.date]) -> tuple[int, int]:
    """Smallest and largest ``date_id`` any compared period of the anchors touches.

    Computed on the driver from the anchor list, so the bound reaches the
    parquet scan as a literal filter.
    """
    anchors = list(anchors)
    lo = min(a for a in anchors)
    hi = max(a for a in anchors)
    first_month = dt.date(lo.year - (lo.month == 1), (lo.month - 2) % 12 + 1, 1)
    first = min(first_month, lo - dt.timedelta(days=lo.weekday() + 7), lo - dt.timedelta(days=8))
    next_month = dt.date(hi.year + (hi.month == 12), hi.month % 12 + 1, 1)
    last = max(next_month - dt.timedelta(days=1), hi + dt.timedelta(days=6 - hi.weekday()))
    return py_date_id(first), py_date_id(last)


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """The last day of every month from that of ``first`` to that of ``last``."""
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    return [dt.date(m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in months]


def grain_keys(day: str) -> Column:
    """Generator column giving each dated row (``day`` column name) its day, week
    and month period keys."""
    d = f"`{day}`"
    return F.expr(
        f"inline(array(named_struct('grain', 'day', 'start', {d}), "
        f"named_struct('grain', 'week', 'start', trunc({d}, 'week')), "
        f"named_struct('grain', 'month', 'start', trunc({d}, 'month'))))"
    )


def rollup_to_grains(rows: DataFrame, keys: list[str], aggs: list[Column], periods: DataFrame | None = None) -> DataFrame:
    """Aggregate dated rows to ``(*keys, grain, start)`` for days, weeks and months.

    ``rows`` needs a ``day`` DATE column. One aggregation (one shuffle): the
    three grain copies of a row are folded by the map-side partial aggregate.
    With ``periods`` (rows with ``grain`` and ``start``), only the period keys
    it lists are produced: grain copies of other keys are dropped by a
    broadcast semi-join before the aggregation, so neither the shuffle nor
    the result carries periods no report looks up. The distinct period keys
    are bounded by the calendar (at most one per day, week and month).
    """
    expanded = rows.select("*", grain_keys("day"))
    if periods is not None:
        wanted = periods.select("grain", "start").distinct()
        expanded = expanded.join(F.broadcast(wanted), ["grain", "start"], "left_semi")
    return expanded.groupBy(*keys, "grain", "start").agg(*aggs)


def range_blocks(start: str, end: str) -> Column:
    """Calendar blocks exactly covering ``[start, end]``: whole months inside the
    range, plus the leftover days at either end; empty for a reversed range.

    Each element has ``grain`` (``month`` or ``day``) and ``start``. A range
    of any length maps to at most about 60 day blocks plus its months, so
    arbitrary per-request ranges are summed with an equi-join against
    day and month rollups instead of a range join.
    """
    s, e = f"`{start}`", f"`{end}`"
    no_days = "CAST(array() AS array<date>)"
    first_full = f"(CASE WHEN dayofmonth({s}) = 1 THEN {s} ELSE trunc(add_months({s}, 1), 'month') END)"
    last_full = f"(CASE WHEN {e} = last_day({e}) THEN trunc({e}, 'month') ELSE trunc(add_months({e}, -1), 'month') END)"
    has_months = f"({first_full} <= {last_full})"
    months = f"(CASE WHEN {has_months} THEN sequence({first_full}, {last_full}, INTERVAL 1 MONTH) ELSE {no_days} END)"
    head = (
        f"(CASE WHEN {has_months} THEN (CASE WHEN {s} < {first_full} "
        f"THEN sequence({s}, date_sub({first_full}, 1)) ELSE {no_days} END) ELSE sequence({s}, {e}) END)"
    )
    tail = (
        f"(CASE WHEN {has_months} AND {e} > last_day({last_full}) "
        f"THEN sequence(date_add(last_day({last_full}), 1), {e}) ELSE {no_days} END)"
    )
    blocks = (
        f"concat(transform({months}, m -> named_struct('grain', 'month', 'start', m)), "
        f"transform(concat({head}, {tail}), d -> named_struct('grain', 'day', 'start', d)))"
    )
    return F.expr(
        f"CASE WHEN {s} <= {e} THEN {blocks} ELSE CAST(array() AS array<struct<grain:string,start:date>>) END"
    )


def rollup_to_blocks(rows: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    """Aggregate dated rows (``day`` column) to ``(*keys, grain, start)`` for days
    and months, the blocks :func:`range_blocks` uses."""
    blocks = F.inline(
        F.array(
            F.struct(F.lit("day").alias("grain"), F.col("day").alias("start")),
            F.struct(F.lit("month").alias("grain"), month_start(F.col("day")).alias("start")),
        )
    )
    return rows.select("*", blocks).groupBy(*keys, "grain", "start").agg(*aggs)


def assign_periods(daily: DataFrame, anchors: Iterable[dt.date]) -> DataFrame:
    """Every daily_metrics row in each compared period (of each anchor) that contains it.

    The periods of all anchors are exploded to their days, a table of at most
    ``8 * 31`` rows per anchor, and broadcast-joined on ``date_id``; the fact
    scan is bounded by the literal span of all periods.
    """
    from tillsight.plans.groups import anchor_frame

    anchors = list(anchors)
    spark = daily.sparkSession
    lo, hi = py_period_bounds(anchors)
    period_days = (
        comparison_periods(anchor_frame(spark, anchors))
        .select("anchor", "pair", "side", F.explode(F.sequence("start", "end")).alias("day"))
        .select("anchor", "pair", "side", date_to_id("day").alias("date_id"))
    )
    facts = daily.where(F.col("date_id").between(lo, hi)).select("date_id", "unified_team_sk", "gmv", "trx")
    return facts.join(F.broadcast(period_days), "date_id").select(
        "anchor", "pair", "side", "date_id", "unified_team_sk", "gmv", "trx"
    )


def business_calendar(daily: DataFrame) -> DataFrame:
    """Every day from the first to the last valid ``date_id`` of the facts, gap-free.

    One global min/max aggregate, then a generated day sequence (bounded by
    the calendar span, not by the data volume).
    """
    bounds = daily.select(id_to_date("date_id").alias("d")).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    ws = week_start(F.col("day"))
    return days.select(
        "day",
        date_to_id("day").alias("date_id"),
        ((F.dayofweek("day") + 5) % 7 + 1).alias("weekday"),
        ws.alias("week_start"),
        F.date_add(ws, 6).alias("week_end"),
        month_start(F.col("day")).alias("month_start"),
        F.last_day("day").alias("month_end"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the period jobs return with their default anchors.


BUSINESS_CALENDAR_SQL = f"""
WITH {SPAN},
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT day, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_id, CAST(isodow(day) AS INTEGER) AS weekday,
       CAST(date_trunc('week', day) AS DATE) AS week_start, CAST(date_trunc('week', day) AS DATE) + 6 AS week_end,
       CAST(date_trunc('month', day) AS DATE) AS month_start, last_day(day) AS month_end
FROM days
"""

ASSIGN_PERIODS_SQL = f"""
WITH {ANCHORS}, {PERIODS}
SELECT p.anchor, p.pair, p.side, f.date_id, f.unified_team_sk, f.gmv, f.trx
FROM periods p JOIN daily_metrics f ON f.date_id BETWEEN p.ps_id AND p.pe_id
"""
