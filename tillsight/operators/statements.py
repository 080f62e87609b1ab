"""Month-end statements: a month of each store on one row, from current figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import id_to_date
from tillsight.functions.numbers import MONEY_SUM, count_sum, money_sum, percent_half_even, ratio_half_up, zero_count, zero_money
from tillsight.functions.sql import aov_half_up, cents, half_even, pct1_half_even
from tillsight.operators import changes
from tillsight.operators.delivery import delivery_payments, net_of_vat
from tillsight.operators.hours import _TAGGED, DAYPARTS, OTHER, tag_dayparts
from tillsight.operators.products import _LABELLED, label_products

KEY = ["store", "month"]


def _by_month(*more: str) -> list[Column]:
    """Grouping columns of a fact table: store, month and ``more``."""
    return [F.col("unified_team_sk").alias("store"), F.expr("date_id div 100").cast("int").alias("month"), *map(F.col, more)]


def _dated(facts: DataFrame) -> DataFrame:
    return facts.where(id_to_date("date_id").isNotNull())


def _leading(sums: DataFrame, order: list[Column], name: str, out: str) -> DataFrame:
    """The ``name`` of the first row in ``order`` per store and month; a minimum, so no group is sorted."""
    return sums.groupBy(*KEY).agg(F.min_by(name, F.struct(*order)).alias(out))


def monthly_store_statement(
    daily: DataFrame, feed: DataFrame, payments: DataFrame, mix: DataFrame, products: DataFrame, hourly: DataFrame, stores: DataFrame
) -> DataFrame:
    """Sales, orders, ticket, delivery share, leading product and daypart per store and month.

    Daily figures are those after the change feed; ``corrected_days`` counts the
    days whose figures the feed altered. Rows without a real date count nowhere.
    A store that the map lacks has no name, but a statement all the same. Every
    fact is reduced to one row per store and month before these are joined.
    """
    sales = _dated(changes.merge_changes(daily, feed)).groupBy(*_by_month()).agg(
        F.count("*").alias("days"), money_sum("gmv").alias("gmv"), count_sum("trx").alias("trx")
    )
    corrected = _dated(changes.restated_days(daily, feed).where("not is_new")).groupBy(*_by_month()).agg(F.count("*").alias("corrected"))
    delivered = _dated(delivery_payments(payments)).groupBy(*_by_month()).agg(
        F.bround(net_of_vat(money_sum("amount_usd")), 2).alias("delivered")
    )
    sold = _dated(label_products(mix, products)).groupBy(*_by_month("product", "category")).agg(
        F.sum("total_price_subtotal_usd").alias("revenue")
    )
    parts = _dated(tag_dayparts(hourly)).where(F.col("daypart") != OTHER).groupBy(*_by_month("daypart")).agg(
        money_sum("total_ventas_usd").alias("revenue")
    )
    place = F.array_position(F.array(*[F.lit(name) for name, *_ in DAYPARTS]), F.col("daypart"))
    names = stores.select(F.col("unified_team_sk").alias("store"), F.col("restaurant_name").alias("name"), F.col("company_name").alias("company"))
    return (
        sales.join(corrected, KEY, "left")
        .join(delivered, KEY, "left")
        .join(_leading(sold.where("revenue > 0"), [-F.col("revenue"), F.col("product"), F.col("category")], "product", "top_product"), KEY, "left")
        .join(_leading(parts, [-F.col("revenue"), place], "daypart", "top_daypart"), KEY, "left")
        .join(names, "store", "left")
        .withColumn("delivery_gmv", zero_money("delivered"))
        .select(
            *KEY, "name", "company", "days", "gmv", "trx", ratio_half_up("gmv", "trx").alias("aov"),
            zero_count("corrected").alias("corrected_days"), F.col("delivery_gmv").cast(MONEY_SUM).alias("delivery_gmv"),
            percent_half_even("delivery_gmv", "gmv").alias("delivery_pct"), "top_product", "top_daypart",
        )
    )


# ---------------------------------------------------------------- reference SQL

_REAL = "try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') IS NOT NULL AND date_id BETWEEN 10000101 AND 99991231"
_MONTH = "unified_team_sk AS store, CAST(date_id // 100 AS INTEGER) AS month"

MONTHLY_STORE_STATEMENT_SQL = f"""
WITH {changes.CURRENT_CTE}, {_LABELLED}, {_TAGGED},
sales AS (
  SELECT {_MONTH}, count(*) AS days, CAST(coalesce(sum(gmv), 0) AS DECIMAL(20,2)) AS gmv, CAST(coalesce(sum(trx), 0) AS BIGINT) AS trx
  FROM current WHERE {_REAL} GROUP BY ALL
),
corrected AS (SELECT {_MONTH}, count(*) AS n FROM ({changes.RESTATED_DAYS_SQL}) r WHERE NOT is_new AND {_REAL} GROUP BY ALL),
paid AS (
  SELECT {_MONTH}, {cents('coalesce(sum(amount_usd), 0)')} AS c FROM daily_payment_metrics
  WHERE tipo_pago = 'Delivery' AND tipo_delivery IS NOT NULL AND {_REAL} GROUP BY ALL
),
delivered AS (SELECT store, month, {half_even('abs(c) * 100', '116')} * sign(c) AS c FROM paid),
sold AS (SELECT {_MONTH}, product, category, sum(total_price_subtotal_usd) AS revenue FROM lab WHERE {_REAL} GROUP BY ALL HAVING revenue > 0),
best AS (SELECT * FROM sold QUALIFY row_number() OVER (PARTITION BY store, month ORDER BY revenue DESC, product, category) = 1),
parts AS (SELECT {_MONTH}, daypart, coalesce(sum(total_ventas_usd), 0) AS revenue FROM tagged WHERE daypart <> 'Otro' AND {_REAL} GROUP BY ALL),
busiest AS (
  SELECT * FROM parts QUALIFY row_number() OVER (PARTITION BY store, month
    ORDER BY revenue DESC, list_position(['Almuerzo', 'Media Tarde', 'Cena', 'Late Night'], daypart)) = 1
)
SELECT s.store, s.month, m.restaurant_name AS name, m.company_name AS company, s.days, s.gmv, s.trx,
       {aov_half_up('s.gmv', 's.trx')} AS aov, coalesce(c.n, 0) AS corrected_days,
       CAST(CAST(coalesce(d.c, 0) AS DECIMAL(30,2)) / 100 AS DECIMAL(20,2)) AS delivery_gmv,
       CASE WHEN s.gmv > 0 THEN {pct1_half_even('CAST(coalesce(d.c, 0) AS HUGEINT)', cents('s.gmv'))} ELSE 0 END AS delivery_pct,
       b.product AS top_product, h.daypart AS top_daypart
FROM sales s
LEFT JOIN corrected c USING (store, month) LEFT JOIN delivered d USING (store, month)
LEFT JOIN best b USING (store, month) LEFT JOIN busiest h USING (store, month)
LEFT JOIN unified_restaurant_map m ON m.unified_team_sk = s.store
"""
