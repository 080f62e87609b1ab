"""What looks wrong in the facts: days without a load and unusual register shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import date_to_id, id_to_date
from tillsight.functions.numbers import MONEY_SUM, ratio_half_up
from tillsight.functions.sql import aov_half_up, date_of, id_of
from tillsight.operators.registers import LABEL_REGISTERS_SQL, label_registers

#: Money and count column of each fact table that can show a sale.
_SALES = {
    "daily_metrics": ("gmv", "trx"),
    "sales_by_hour": ("total_ventas_usd", "total_ordenes"),
    "daily_metrics_by_session": ("gmv", "trx"),
    "daily_payment_metrics": ("amount_usd", "ordenes"),
    "product_mix_daily": ("total_price_subtotal_usd", "cantidad"),
}


def store_day_gaps(facts: dict[str, DataFrame]) -> DataFrame:
    """Days between a store's first and last sale that daily_metrics has no row for.

    ``facts`` holds the five fact tables by name. A day on which another table
    shows a sale is a ``missing_load``, any other one ``closed``; ``run_days``
    is the length of the unbroken run of such days. The tables are stacked and
    summed once; only stores' days, not facts, meet the calendar.
    """
    stacked = None
    for name, (money, count) in _SALES.items():
        sold = F.coalesce(F.col(money) > 0, F.lit(False)) | F.coalesce(F.col(count) > 0, F.lit(False))
        rows = facts[name].select("unified_team_sk", id_to_date("date_id").alias("day"), F.lit(name).alias("source"), sold.alias("sold"))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    shows = [F.coalesce(F.max(F.when(F.col("source") == name, F.col("sold").cast("int"))), F.lit(0)) for name in list(_SALES)[1:]]
    days = stacked.where("unified_team_sk is not null and day is not null").groupBy("unified_team_sk", "day").agg(
        F.max(F.col("source") == "daily_metrics").alias("loaded"), F.max("sold").alias("sold"), sum(shows, F.lit(0)).alias("sources")
    )
    spans = days.where("sold").groupBy("unified_team_sk").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select("unified_team_sk", F.explode(F.sequence("first", "last")).alias("day"))
    gaps = calendar.join(days, ["unified_team_sk", "day"], "left").where("not coalesce(loaded, false)").select(
        "unified_team_sk", "day", F.coalesce("sources", F.lit(0)).alias("sources"),
        F.when(F.col("sources") > 0, "missing_load").otherwise("closed").alias("status"),
    )
    # Neighbouring days of a run have the same difference between day and place.
    place = F.row_number().over(Window.partitionBy("unified_team_sk", "status").orderBy("day"))
    run = Window.partitionBy("unified_team_sk", "status", "run")
    return gaps.withColumn("run", F.date_sub("day", place)).select(
        "unified_team_sk", date_to_id("day").alias("date_id"), "status", "sources", F.count("*").over(run).cast("int").alias("run_days")
    )


def register_shift_outliers(session_sales: DataFrame, sessions_dim: DataFrame, k: int = 3) -> DataFrame:
    """Shifts whose orders or ticket lie over ``k`` quartile ranges outside the
    middle half of their register's shifts.

    Quartiles are interpolated between neighbouring values and kept exact:
    four times a quartile is a sum of whole multiples of two values.
    """
    shifts = label_registers(session_sales.select("date_id", "unified_team_sk", "session_sk_n", "gmv", "trx").distinct(), sessions_dim, no_name=None)
    ticket = F.when(F.col("gmv").isNotNull() & (F.col("trx") > 0), ratio_half_up("gmv", "trx"))
    values = F.array(
        F.struct(F.lit("trx").alias("measure"), F.col("trx").cast(MONEY_SUM).alias("value")),
        F.struct(F.lit("aov").alias("measure"), ticket.alias("value")),
    )
    rows = shifts.where("register is not null").select("date_id", "unified_team_sk", "session_sk_n", "register", F.inline(values)).where("value is not null")
    group = Window.partitionBy("unified_team_sk", "register", "measure")
    placed = rows.withColumns({"at": F.row_number().over(group.orderBy("value")) - 1, "n": F.count("*").over(group)})

    def quartile(i: int):
        """Four times the ``i``-th quartile."""
        share = f"value * (CASE at WHEN ({i} * (n - 1)) div 4 THEN 4 - ({i} * (n - 1)) % 4 WHEN ({i} * (n - 1)) div 4 + 1 THEN ({i} * (n - 1)) % 4 ELSE 0 END)"
        return F.sum(F.expr(f"cast({share} as decimal(24,2))")).over(group)

    bound = lambda c: (F.expr(c) * F.lit(0.25).cast("decimal(3,2)")).cast("decimal(20,6)")
    ranged = placed.withColumns({"q1": quartile(1), "q3": quartile(3)}).withColumns(
        {"low": bound(f"q1 - {k} * (q3 - q1)"), "high": bound(f"q3 + {k} * (q3 - q1)")}
    )
    side = F.when(F.col("value") < F.col("low"), "low").when(F.col("value") > F.col("high"), "high")
    return ranged.withColumn("side", side).where("side is not null").select(
        "date_id", "unified_team_sk", "session_sk_n", "register", "measure", "value", "low", "high", "side"
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs return.

_NAMED_SQL = LABEL_REGISTERS_SQL.replace("'Sin Nombre'", "NULL")
_STACKED = " UNION ALL ".join(
    f"SELECT unified_team_sk AS s, {date_of('date_id')} AS d, '{name}' AS source, coalesce({money} > 0, false) OR coalesce({count} > 0, false) AS sold "
    f"FROM {name} WHERE unified_team_sk IS NOT NULL AND date_id BETWEEN 10000101 AND 99991231"
    for name, (money, count) in _SALES.items()
)

STORE_DAY_GAPS_SQL = f"""
WITH stacked AS (SELECT * FROM ({_STACKED}) x WHERE d IS NOT NULL),
calendar AS (
  SELECT s, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM stacked WHERE sold GROUP BY s
),
gaps AS (
  SELECT c.s, c.d, count(DISTINCT x.source) AS sources
  FROM calendar c LEFT JOIN stacked x ON x.s = c.s AND x.d = c.d AND x.sold
  WHERE NOT EXISTS (SELECT 1 FROM stacked y WHERE y.s = c.s AND y.d = c.d AND y.source = 'daily_metrics') GROUP BY c.s, c.d
),
marked AS (SELECT *, CASE WHEN sources > 0 THEN 'missing_load' ELSE 'closed' END AS status FROM gaps),
starts AS (
  SELECT *, CASE WHEN lag(d) OVER w = d - 1 AND lag(status) OVER w = status THEN 0 ELSE 1 END AS fresh FROM marked WINDOW w AS (PARTITION BY s ORDER BY d)
),
runs AS (SELECT *, sum(fresh) OVER (PARTITION BY s ORDER BY d) AS run FROM starts)
SELECT s AS unified_team_sk, {id_of('d')} AS date_id, status, sources, count(*) OVER (PARTITION BY s, run) AS run_days FROM runs
"""

REGISTER_SHIFT_OUTLIERS_SQL = f"""
WITH shifts AS (SELECT DISTINCT * FROM ({_NAMED_SQL}) l WHERE register IS NOT NULL),
vals AS (
  SELECT date_id, unified_team_sk, session_sk_n, register, 'trx' AS measure, CAST(trx AS DECIMAL(20,2)) AS value FROM shifts WHERE trx IS NOT NULL
  UNION ALL
  SELECT date_id, unified_team_sk, session_sk_n, register, 'aov', {aov_half_up('gmv', 'trx')} FROM shifts WHERE gmv IS NOT NULL AND trx > 0
),
lists AS (
  SELECT unified_team_sk, register, measure, list(CAST(value * 100 AS BIGINT) ORDER BY value) AS v, count(*) - 1 AS m FROM vals GROUP BY ALL
),
quartiles AS (
  SELECT unified_team_sk, register, measure,
         v[m // 4 + 1] * (4 - m % 4) + coalesce(v[m // 4 + 2], 0) * (m % 4) AS q1,
         v[3 * m // 4 + 1] * (4 - 3 * m % 4) + coalesce(v[3 * m // 4 + 2], 0) * (3 * m % 4) AS q3
  FROM lists
),
bounds AS (
  SELECT unified_team_sk, register, measure, CAST((q1 - 3 * (q3 - q1)) * 0.0025 AS DECIMAL(20,6)) AS low, CAST((q3 + 3 * (q3 - q1)) * 0.0025 AS DECIMAL(20,6)) AS high
  FROM quartiles
)
SELECT date_id, v.unified_team_sk, session_sk_n, v.register, v.measure, value, low, high, CASE WHEN value < low THEN 'low' ELSE 'high' END AS side
FROM vals v JOIN bounds b ON b.unified_team_sk IS NOT DISTINCT FROM v.unified_team_sk AND b.register = v.register AND b.measure = v.measure
WHERE value < low OR value > high
"""
