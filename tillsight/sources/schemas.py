"""Declared schemas of every warehouse table.

Tables are read with these schemas, never inferred, so a file with a changed
layout fails at the scan rather than deep inside a report.
"""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(14, 2)
RATE = DecimalType(10, 4)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


_DAILY_COLUMNS = (
    ("date_id", IntegerType()),
    ("unified_team_sk", StringType()),
    ("gmv", MONEY),
    ("trx", IntegerType()),
    ("aov", DecimalType(12, 2)),
    ("gmv_odoo16", MONEY),
    ("gmv_odoo18", MONEY),
    ("trx_odoo16", IntegerType()),
    ("trx_odoo18", IntegerType()),
    ("source_rows", IntegerType()),
    ("updated_at", TimestampNTZType()),
)

SCHEMAS = {
    "unified_restaurant_map": _schema(
        ("unified_team_sk", StringType()),
        ("restaurant_code", IntegerType()),
        ("restaurant_name", StringType()),
        ("region", StringType()),
        ("city_name", StringType()),
        ("state_name", StringType()),
        ("country_name", StringType()),
        ("company_name", StringType()),
        ("dwh_team_sk_16", StringType()),
        ("dwh_team_sk_18", StringType()),
        ("is_active", BooleanType()),
        ("created_at", TimestampNTZType()),
        ("updated_at", TimestampNTZType()),
    ),
    "dim_product": _schema(
        ("product_sk_n", StringType()),
        ("producto_final", StringType()),
        ("product_name", StringType()),
        ("category_name", StringType()),
        ("updated_at", TimestampNTZType()),
    ),
    "users": _schema(
        ("username", StringType()),
        ("role", StringType()),
        ("unified_team_sk", StringType()),
        ("is_active", BooleanType()),
        ("updated_at", TimestampNTZType()),
    ),
    "daily_metrics": _schema(*_DAILY_COLUMNS),
    "daily_metrics_changes": _schema(*_DAILY_COLUMNS),
    "upsell_metrics": _schema(
        ("date_id", IntegerType()),
        ("unified_team_sk", StringType()),
        ("pct_barquillas_combo", RATE),
        ("pct_cambio_pz", RATE),
        ("pct_queso", RATE),
        ("pct_gde", RATE),
        ("updated_at", TimestampNTZType()),
    ),
    "daily_payment_metrics": _schema(
        ("date_id", IntegerType()),
        ("unified_team_sk", StringType()),
        ("tipo_pago", StringType()),
        ("payment_method_name", StringType()),
        ("tipo_delivery", StringType()),
        ("amount_usd", MONEY),
        ("ordenes", MONEY),
        ("calculation_version", IntegerType()),
        ("source_rows", IntegerType()),
        ("created_at", TimestampNTZType()),
        ("updated_at", TimestampNTZType()),
    ),
    "product_mix_daily": _schema(
        ("date_id", IntegerType()),
        ("unified_team_sk", StringType()),
        ("product_sk_n", StringType()),
        ("cantidad", MONEY),
        ("total_price_subtotal_usd", MONEY),
    ),
    "sales_by_hour": _schema(
        ("date_id", IntegerType()),
        ("unified_team_sk", StringType()),
        ("hora", IntegerType()),
        ("total_ordenes", IntegerType()),
        ("total_ventas_usd", MONEY),
    ),
    "daily_metrics_by_session": _schema(
        ("date_id", IntegerType()),
        ("unified_team_sk", StringType()),
        ("session_sk_n", StringType()),
        ("gmv", MONEY),
        ("trx", IntegerType()),
    ),
    "dim_pos_session": _schema(
        ("date_id", IntegerType()),
        ("unified_team_sk", StringType()),
        ("session_sk_n", StringType()),
        ("caja", StringType()),
        ("session_name", StringType()),
        ("pos_config_category_name", StringType()),
    ),
    "report_requests": _schema(
        ("request_id", LongType()),
        ("requested_at", TimestampType()),
        ("username", StringType()),
        ("endpoint", StringType()),
        ("restaurant", StringType()),
        ("date", StringType()),
        ("start_date", StringType()),
        ("end_date", StringType()),
        ("preset", StringType()),
    ),
}

#: Facts summed per business day and store; they grow every day.
FACT_TABLES = (
    "daily_metrics",
    "upsell_metrics",
    "daily_payment_metrics",
    "product_mix_daily",
    "sales_by_hour",
    "daily_metrics_by_session",
)

#: Dimensions and the account table.
DIMENSION_TABLES = ("dim_pos_session", "dim_product", "unified_restaurant_map", "users")
