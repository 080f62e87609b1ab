"""How customers paid, and what that leaves unexplained of recorded sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import py_date_id
from tillsight.functions.numbers import MONEY_SUM, money_sum, percent_half_even, zero_money
from tillsight.functions.sql import GROUPS, cents, from_cents, half_even, id_of, pct1_half_even, span
from tillsight.operators.delivery import DELIVERY, net_of_vat
from tillsight.plans.groups import add_all, keep_groups, per_store, report_groups


def takings_report(payments: DataFrame, daily: DataFrame, stores: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Takings and orders per payment type, per store of the map and ``all``.

    Delivery amounts come net of VAT. A total row per group, also without
    payments, holds its recorded sales and what payments don't explain of them.
    """
    in_range = F.col("date_id").between(py_date_id(start), py_date_id(end))
    measures = ["amount", "orders"]
    own = payments.where(in_range).groupBy(per_store(), "tipo_pago").agg(money_sum("amount_usd").alias("amount"), money_sum("ordenes").alias("orders"))
    net = F.when(F.col("tipo_pago") == DELIVERY, F.bround(net_of_vat("amount"), 2)).otherwise(F.col("amount")).cast(MONEY_SUM)
    sums = keep_groups(add_all(own, ["tipo_pago"], measures), stores).withColumns({m: F.col(m).cast(MONEY_SUM) for m in measures}).withColumn("net", net)
    none = F.lit(None).cast(MONEY_SUM)
    types = sums.select(
        "store", "tipo_pago", F.lit(False).alias("is_total"), "amount", "net", "orders",
        percent_half_even("net", F.sum("net").over(Window.partitionBy("store"))).alias("share"),
        none.alias("gmv"), none.alias("unexplained"),
    )
    sales = add_all(daily.where(in_range).groupBy(per_store()).agg(money_sum("gmv").alias("gmv")), [], ["gmv"])
    totals = (
        report_groups(stores)
        .join(sums.groupBy("store").agg(*[F.sum(c).alias(c) for c in ("amount", "net", "orders")]), "store", "left")
        .join(sales, "store", "left")
        .select("store", *[zero_money(c).alias(c) for c in ("amount", "net", "orders", "gmv")])
    )
    return types.unionByName(
        totals.select(
            "store", F.lit(None).cast("string").alias("tipo_pago"), F.lit(True).alias("is_total"), "amount", "net", "orders",
            F.lit(100.0).alias("share"), "gmv", (F.col("gmv") - F.col("net")).cast(MONEY_SUM).alias("unexplained"),
        )
    )


#: DuckDB statement of the report over all days with payments or sales.
TAKINGS_REPORT_SQL = f"""
WITH {span('daily_payment_metrics', 'daily_metrics')}, {GROUPS},
ids AS (SELECT {id_of('lo')} AS lo, {id_of('hi')} AS hi FROM span),
types AS (
  SELECT g.store, p.tipo_pago, coalesce(sum(amount_usd), 0) AS amount, coalesce(sum(ordenes), 0) AS orders
  FROM groups g JOIN daily_payment_metrics p ON (g.store = 'all' OR p.unified_team_sk = g.store), ids
  WHERE p.date_id BETWEEN ids.lo AND ids.hi GROUP BY g.store, p.tipo_pago
),
netted AS (
  SELECT *, CASE WHEN tipo_pago = 'Delivery' THEN {half_even(cents('amount') + ' * 100', '116')} ELSE {cents('amount')} END AS nc FROM types
),
totals AS (
  SELECT g.store, coalesce(sum(amount), 0) AS amount, coalesce(sum(nc), 0) AS tc, coalesce(sum(orders), 0) AS orders
  FROM groups g LEFT JOIN netted USING (store) GROUP BY g.store
),
sales AS (
  SELECT g.store, coalesce(sum(gmv), 0) AS gmv FROM groups g JOIN daily_metrics d ON (g.store = 'all' OR d.unified_team_sk = g.store), ids
  WHERE d.date_id BETWEEN ids.lo AND ids.hi GROUP BY g.store
)
SELECT n.store, tipo_pago, false AS is_total, n.amount, {from_cents('nc')} AS net, n.orders,
       CASE WHEN tc > 0 THEN {pct1_half_even('nc', 'CAST(tc AS HUGEINT)')} ELSE 0 END AS share, NULL AS gmv, NULL AS unexplained
FROM netted n JOIN totals t USING (store)
UNION ALL
SELECT store, NULL, true, amount, {from_cents('tc')}, orders, 100, coalesce(gmv, 0), coalesce(gmv, 0) - {from_cents('tc')}
FROM totals LEFT JOIN sales USING (store)
"""
