"""Data checks: agreement between fact tables and keys missing from dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numbers import MONEY_SUM
from tillsight.plans.joins import broadcast_if_small

_SOURCES = ("daily", "hourly", "session")


def reconcile_sales_facts(daily: DataFrame, hourly: DataFrame, session_sales: DataFrame) -> DataFrame:
    """Store-days where daily, hourly and register-shift sales disagree.

    The three tables are stacked and summed in one aggregation (one shuffle,
    partial sums map-side) instead of two full outer joins. A table without
    rows for a store-day contributes 0. ``gap`` is the spread of the three GMVs.
    """
    key = ["date_id", "unified_team_sk"]

    def part(df: DataFrame, source: str, gmv: str, trx: str) -> DataFrame:
        cols = [F.col(c) for c in key]
        for s in _SOURCES:
            cols.append((F.col(gmv) if s == source else F.lit(None)).cast(MONEY_SUM).alias(f"{s}_gmv"))
            cols.append((F.col(trx) if s == source else F.lit(None)).cast("long").alias(f"{s}_trx"))
        return df.select(*cols)

    stacked = (
        part(daily, "daily", "gmv", "trx")
        .unionByName(part(hourly, "hourly", "total_ventas_usd", "total_ordenes"))
        .unionByName(part(session_sales, "session", "gmv", "trx"))
    )
    sums = stacked.groupBy(*key).agg(
        *[F.coalesce(F.sum(f"{s}_{m}"), F.lit(0)).cast(MONEY_SUM if m == "gmv" else "long").alias(f"{s}_{m}")
          for s in _SOURCES for m in ("gmv", "trx")]
    )
    gmvs = [F.col(f"{s}_gmv") for s in _SOURCES]
    trxs = [F.col(f"{s}_trx") for s in _SOURCES]
    agree = (gmvs[0] == gmvs[1]) & (gmvs[1] == gmvs[2]) & (trxs[0] == trxs[1]) & (trxs[1] == trxs[2])
    return sums.where(~agree).select(
        *key,
        "daily_gmv",
        "hourly_gmv",
        "session_gmv",
        "daily_trx",
        "hourly_trx",
        "session_trx",
        (F.greatest(*gmvs) - F.least(*gmvs)).cast(MONEY_SUM).alias("gap"),
    )


def _all_present(keys: list[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _key_usage(df: DataFrame, keys: list[str], amount: str) -> DataFrame:
    return (
        df.where(_all_present(keys))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(amount).cast(MONEY_SUM).alias("amount"),
            F.min("date_id").alias("first_date"),
            F.max("date_id").alias("last_date"),
        )
    )


def orphan_dimension_keys(
    mix: DataFrame, products: DataFrame, session_sales: DataFrame, sessions_dim: DataFrame
) -> DataFrame:
    """Product keys and ``(store, session)`` pairs used by facts but absent from
    their dimension, with the rows, money and dates they carry.

    Facts are reduced to one row per key first, so the anti-joins compare
    distinct keys only.
    """
    product_keys = products.select("product_sk_n").where(F.col("product_sk_n").isNotNull()).distinct()
    orphan_products = _key_usage(mix, ["product_sk_n"], "total_price_subtotal_usd").join(
        broadcast_if_small(product_keys), "product_sk_n", "left_anti"
    )
    session_keys = sessions_dim.select("unified_team_sk", "session_sk_n").distinct()
    orphan_sessions = _key_usage(session_sales, ["unified_team_sk", "session_sk_n"], "gmv").join(
        session_keys, ["unified_team_sk", "session_sk_n"], "left_anti"
    )
    cols = ["rows", "amount", "first_date", "last_date"]
    return orphan_products.select(F.lit("product").alias("kind"), F.col("product_sk_n").alias("key"), *cols).unionByName(
        orphan_sessions.select(
            F.lit("session").alias("kind"),
            F.concat(F.col("unified_team_sk"), F.lit("|"), F.col("session_sk_n")).alias("key"),
            *cols,
        )
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the data-check jobs return.

RECONCILE_SALES_FACTS_SQL = """
WITH d AS (SELECT date_id, unified_team_sk, CAST(coalesce(sum(gmv), 0) AS DECIMAL(20,2)) AS g, CAST(coalesce(sum(trx), 0) AS BIGINT) AS t
           FROM daily_metrics GROUP BY ALL),
h AS (SELECT date_id, unified_team_sk, CAST(coalesce(sum(total_ventas_usd), 0) AS DECIMAL(20,2)) AS g,
             CAST(coalesce(sum(total_ordenes), 0) AS BIGINT) AS t FROM sales_by_hour GROUP BY ALL),
s AS (SELECT date_id, unified_team_sk, CAST(coalesce(sum(gmv), 0) AS DECIMAL(20,2)) AS g, CAST(coalesce(sum(trx), 0) AS BIGINT) AS t
      FROM daily_metrics_by_session GROUP BY ALL),
k AS (SELECT date_id, unified_team_sk FROM d UNION SELECT date_id, unified_team_sk FROM h
      UNION SELECT date_id, unified_team_sk FROM s),
j AS (
  SELECT k.date_id, k.unified_team_sk,
         coalesce(d.g, 0) AS daily_gmv, coalesce(h.g, 0) AS hourly_gmv, coalesce(s.g, 0) AS session_gmv,
         coalesce(d.t, 0) AS daily_trx, coalesce(h.t, 0) AS hourly_trx, coalesce(s.t, 0) AS session_trx
  FROM k
  LEFT JOIN d ON d.date_id IS NOT DISTINCT FROM k.date_id AND d.unified_team_sk IS NOT DISTINCT FROM k.unified_team_sk
  LEFT JOIN h ON h.date_id IS NOT DISTINCT FROM k.date_id AND h.unified_team_sk IS NOT DISTINCT FROM k.unified_team_sk
  LEFT JOIN s ON s.date_id IS NOT DISTINCT FROM k.date_id AND s.unified_team_sk IS NOT DISTINCT FROM k.unified_team_sk
)
SELECT date_id, unified_team_sk, CAST(daily_gmv AS DECIMAL(20,2)) AS daily_gmv, CAST(hourly_gmv AS DECIMAL(20,2)) AS hourly_gmv,
       CAST(session_gmv AS DECIMAL(20,2)) AS session_gmv, daily_trx, hourly_trx, session_trx,
       CAST(greatest(daily_gmv, hourly_gmv, session_gmv) - least(daily_gmv, hourly_gmv, session_gmv) AS DECIMAL(20,2)) AS gap
FROM j
WHERE NOT (daily_gmv = hourly_gmv AND hourly_gmv = session_gmv AND daily_trx = hourly_trx AND hourly_trx = session_trx)
"""

ORPHAN_DIMENSION_KEYS_SQL = """
SELECT 'product' AS kind, m.product_sk_n AS key, count(*) AS rows, CAST(sum(m.total_price_subtotal_usd) AS DECIMAL(20,2)) AS amount,
       min(m.date_id) AS first_date, max(m.date_id) AS last_date
FROM product_mix_daily m
WHERE m.product_sk_n IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_sk_n = m.product_sk_n)
GROUP BY m.product_sk_n
UNION ALL
SELECT 'session', s.unified_team_sk || '|' || s.session_sk_n, count(*), CAST(sum(s.gmv) AS DECIMAL(20,2)), min(s.date_id), max(s.date_id)
FROM daily_metrics_by_session s
WHERE s.unified_team_sk IS NOT NULL AND s.session_sk_n IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_pos_session d WHERE d.unified_team_sk = s.unified_team_sk AND d.session_sk_n = s.session_sk_n)
GROUP BY s.unified_team_sk, s.session_sk_n
"""
