"""Text building blocks for the DuckDB reference SQL kept beside each query.

The reference SQL restates what a query returns with plain SQL over the same
tables, registered as views under their table names. DuckDB divides decimals
as doubles, so ratios are rounded here with integer arithmetic on cents:
for ``n >= 0`` and ``d > 0`` half-up is ``(2n + d) // (2d)`` and half-even is
``n // d`` plus one when twice the remainder exceeds ``d`` (or equals it with
an odd quotient); the sign is applied afterwards.
"""

from __future__ import annotations


def half_up(n: str, d: str) -> str:
    """Integer quotient ``n / d`` rounded half away from zero (``d > 0``)."""
    return (
        f"(CASE WHEN ({n}) >= 0 THEN (2*({n}) + ({d})) // (2*({d})) "
        f"ELSE -((2*(-({n})) + ({d})) // (2*({d}))) END)"
    )


def _half_even_pos(n: str, d: str) -> str:
    q = f"(({n}) // ({d}))"
    r = f"(({n}) - {q} * ({d}))"
    return f"({q} + CASE WHEN 2*{r} > ({d}) OR (2*{r} = ({d}) AND {q} % 2 = 1) THEN 1 ELSE 0 END)"


def half_even(n: str, d: str) -> str:
    """Integer quotient ``n / d`` rounded half to even (``d > 0``)."""
    return f"(CASE WHEN ({n}) >= 0 THEN {_half_even_pos(n, d)} ELSE -{_half_even_pos(f'-({n})', d)} END)"


def cents(x: str) -> str:
    """A DECIMAL(.., 2) amount as integer cents."""
    return f"CAST(({x}) * 100 AS HUGEINT)"


def from_cents(c: str) -> str:
    return f"CAST(CAST({c} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2))"


def aov_half_up(gmv: str, trx: str) -> str:
    """``round(gmv / trx, 2)`` half away from zero if ``trx > 0``, else 0; DECIMAL(20,2)."""
    return (
        f"(CASE WHEN ({trx}) > 0 THEN {from_cents(half_up(cents(gmv), f'CAST(({trx}) AS HUGEINT)'))} "
        f"ELSE CAST(0 AS DECIMAL(20,2)) END)"
    )


def pct1_half_even(num_cents: str, den_cents: str) -> str:
    """``100 * num / den`` to one place, half-even, as DOUBLE (``den > 0`` assumed)."""
    return f"CAST(CAST({half_even(f'1000*({num_cents})', den_cents)} AS DECIMAL(38,0)) * 0.1 AS DOUBLE)"


def date_of(date_id: str) -> str:
    """A ``yyyyMMdd`` integer as DATE, NULL when not a real date."""
    return f"CAST(try_strptime(CAST({date_id} AS VARCHAR), '%Y%m%d') AS DATE)"


def id_of(d: str) -> str:
    return f"CAST(strftime({d}, '%Y%m%d') AS INTEGER)"


def span(*tables: str) -> str:
    """First and last real business day of the given fact tables."""
    days = " UNION ALL ".join(f"SELECT date_id FROM {t}" for t in tables)
    return f"""span AS (
  SELECT min(d) AS lo, max(d) AS hi
  FROM (SELECT {date_of('date_id')} AS d FROM ({days}) f WHERE date_id BETWEEN 10000101 AND 99991231)
)"""


SPAN = span("daily_metrics")

#: Default anchors: the last day of every month of the span, and its last day.
ANCHORS = f"""{SPAN},
months AS (
  SELECT CAST(unnest(generate_series(CAST(date_trunc('month', lo) AS DATE), CAST(date_trunc('month', hi) AS DATE), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM span
),
anchors AS (
  SELECT DISTINCT least(CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE), (SELECT hi FROM span)) AS anchor FROM months
  UNION SELECT hi FROM span
)"""

#: Report groups: every store of the store map, and 'all'.
GROUPS = """groups AS (
  SELECT DISTINCT unified_team_sk AS store FROM unified_restaurant_map WHERE unified_team_sk IS NOT NULL
  UNION SELECT 'all'
)"""

#: The eight compared periods of each anchor, with integer bounds.
PERIODS = f"""periods0 AS (
  SELECT anchor, 'today' AS pair, 'current' AS side, anchor AS ps, anchor AS pe FROM anchors
  UNION ALL SELECT anchor, 'today', 'previous', anchor - 7, anchor - 7 FROM anchors
  UNION ALL SELECT anchor, 'yesterday', 'current', anchor - 1, anchor - 1 FROM anchors
  UNION ALL SELECT anchor, 'yesterday', 'previous', anchor - 8, anchor - 8 FROM anchors
  UNION ALL SELECT anchor, 'week', 'current', CAST(date_trunc('week', anchor) AS DATE), CAST(date_trunc('week', anchor) AS DATE) + 6 FROM anchors
  UNION ALL SELECT anchor, 'week', 'previous', CAST(date_trunc('week', anchor) AS DATE) - 7, CAST(date_trunc('week', anchor) AS DATE) - 1 FROM anchors
  UNION ALL SELECT anchor, 'month', 'current', CAST(date_trunc('month', anchor) AS DATE), last_day(anchor) FROM anchors
  UNION ALL SELECT anchor, 'month', 'previous', CAST(date_trunc('month', anchor) - INTERVAL 1 MONTH AS DATE), CAST(date_trunc('month', anchor) AS DATE) - 1 FROM anchors
),
periods AS (SELECT *, {id_of('ps')} AS ps_id, {id_of('pe')} AS pe_id FROM periods0)"""
