"""Runnable jobs: one function per query, each taking ``(spark, root)``.

``root`` is a warehouse folder holding one ``<table>.parquet`` per table, or a
JDBC URL of the warehouse database (credentials in the URL).
Parameters have defaults derived from the data, so every job covers the
whole tables when called with the folder alone:

* anchors: the last day of every month in the sales span, and its last day;
* date ranges: every dated row of the fact tables that the job reads;
* a single anchor: the last day of the span.
"""

from __future__ import annotations

import datetime as dt

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import id_to_date
from tillsight.functions.sql import ANCHORS, span
from tillsight.operators import (
    access,
    anomalies,
    cards,
    changes,
    delivery,
    history,
    hours,
    kpis,
    levels,
    periods,
    products,
    quality,
    rates,
    registers,
    requests,
    statements,
    takings,
    trends,
    usage,
)
from tillsight.plans import rollups
from tillsight.plans import store as stored
from tillsight.plans.groups import anchored_groups, report_groups
from tillsight.plans.versions import MonthlyTable
from tillsight.session import fresh_dir, work_dir
from tillsight.sources import validate
from tillsight.sources.tables import Tables, date_id_bounds, table_path
from tillsight.streaming.refresh import REPORT_SCHEMA, STATE_FORMAT, refresh_kpis


# ---------------------------------------------------------------- parameters


def _version(df: DataFrame) -> str:
    """Names the files behind ``df``: another text when a file is added, removed or rewritten."""
    if not df.inputFiles():
        return "database"
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = df.select(F.xxhash64(file).alias("file")).distinct()
    row = files.agg(F.count("*").alias("n"), F.sum(F.col("file").cast("decimal(38,0)")).alias("sum")).first()
    return f"{row['n']}-{row['sum']}"


def _real_dates(spark: SparkSession, root: str, name: str) -> tuple[dt.date, dt.date] | None:
    """First and last real date of a table: the bounds of its keys, or a scan where these are no dates."""
    day = lambda c: id_to_date(c).alias(c)
    try:
        lo, hi = date_id_bounds(spark, root, name).select(day("lo"), day("hi")).first()
    except Py4JJavaError:  # a file without statistics
        lo = hi = None
    if lo is None or hi is None:
        lo, hi = Tables(spark, root).get(name).select(id_to_date("date_id").alias("d")).agg(F.min("d"), F.max("d")).first()
    return None if lo is None else (lo, hi)


def sales_span(spark: SparkSession, root: str, *tables: str) -> tuple[dt.date, dt.date]:
    """First and last real business day of the fact ``tables`` (by default daily_metrics)."""
    known = [s for name in tables or ("daily_metrics",) if (s := _real_dates(spark, root, name))]
    return min(lo for lo, _ in known), max(hi for _, hi in known)


def month_end_anchors(spark: SparkSession, root: str) -> list[dt.date]:
    """Last day of every month of the sales span, plus the span's last day."""
    lo, hi = sales_span(spark, root)
    return sorted({min(end, hi) for end in periods.month_ends(lo, hi)})


def _anchors(spark, root, anchors):
    return list(anchors) if anchors is not None else month_end_anchors(spark, root)


def _span(spark, root, start, end, *tables):
    if start is not None and end is not None:
        return start, end
    lo, hi = sales_span(spark, root, *tables)
    return (start or lo), (end or hi)


# ---------------------------------------------------------------- access


def active_principals(spark: SparkSession, root: str) -> DataFrame:
    """Users who may sign in, with their effective role and store."""
    return access.active_principals(Tables(spark, root).users)


def resolve_scope(spark: SparkSession, root: str) -> DataFrame:
    """For every logged request, the store its user may see, or why it is denied."""
    t = Tables(spark, root)
    return access.resolve_scope(t.report_requests, t.users)


def secure_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row-level security: the daily sales rows each allowed request may see."""
    t = Tables(spark, root)
    return access.secure_rows(access.resolve_scope(t.report_requests, t.users), t.daily_metrics)


def store_directory(spark: SparkSession, root: str) -> DataFrame:
    """The active stores each signed-in user sees in the store picker, by name."""
    t = Tables(spark, root)
    return access.store_directory(t.users, t.unified_restaurant_map)


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every account with role, store and store name; admins first."""
    t = Tables(spark, root)
    return access.user_directory(t.users, t.unified_restaurant_map)


# ---------------------------------------------------------------- requests


def stamp_business_date(spark: SparkSession, root: str) -> DataFrame:
    """Local time, business date and date key of every request at UTC-4."""
    return requests.stamp_business_date(Tables(spark, root).report_requests)


def parse_report_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The anchor day or date range each request asks for, with defaults and validity."""
    return requests.parse_report_ranges(Tables(spark, root).report_requests)


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Requests served or denied per business date, endpoint and outcome."""
    t = Tables(spark, root)
    return requests.request_outcomes(requests.scoped_requests(t.report_requests, t.users))


def principal_day_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The day's sales, orders and ticket within each allowed request's scope."""
    t = Tables(spark, root)
    return requests.principal_day_kpis(requests.scoped_requests(t.report_requests, t.users), t.daily_metrics)


def figures_as_seen(spark: SparkSession, root: str) -> DataFrame:
    """What every request for the daily page showed, beside the figures known now."""
    t = Tables(spark, root)
    return history.figures_as_seen(requests.scoped_requests(t.report_requests, t.users), t.daily_metrics, t.daily_metrics_changes)


def dashboard_usage(spark: SparkSession, root: str, ranges=None, gap=dt.timedelta(minutes=30), out: str | None = None) -> DataFrame:
    """Distinct users, visits and requests per store over date ranges (default: each
    month of the log and its whole span), from daily summaries written to ``out``,
    a new folder (default: one under the shared checkpoint folder)."""
    t = Tables(spark, root)
    scoped = requests.scoped_requests(t.report_requests, t.users)
    summaries = stored.write_table(usage.usage_summaries(scoped, t.users, gap), out or fresh_dir(spark, "usage"))
    if ranges is None:
        lo, hi = summaries.agg(F.min("day"), F.max("day")).first()
        ends = [] if lo is None else periods.month_ends(lo, hi)
        ranges = [(end.replace(day=1), end) for end in ends] + [(lo, hi)] * bool(ends)
    return usage.usage_of_ranges(summaries, t.unified_restaurant_map, ranges)


# ---------------------------------------------------------------- daily KPIs


def store_slice(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rows of one store; by default the first active store of the map."""
    t = Tables(spark, root)
    if store is None:
        store = (
            t.unified_restaurant_map.where(F.col("is_active"))
            .agg(F.min("unified_team_sk").alias("s"))
            .first()["s"]
        )
    return kpis.store_slice(t.daily_metrics, store).select("date_id", "unified_team_sk", "gmv", "trx", "updated_at")


def date_slice(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Hourly sales rows of one day or an inclusive range (default: the whole span)."""
    start, end = _span(spark, root, start, end, "sales_by_hour")
    return kpis.date_slice(Tables(spark, root).sales_by_hour, start, end)


def business_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every business day of the sales span with its week and month bounds."""
    return periods.business_calendar(Tables(spark, root).daily_metrics)


def assign_periods(spark: SparkSession, root: str, anchors=None) -> DataFrame:
    """Every daily sales row in each compared period (of each anchor) containing it."""
    return periods.assign_periods(Tables(spark, root).daily_metrics, _anchors(spark, root, anchors))


def day_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Sales, orders and average ticket per store and day, and for all stores."""
    return kpis.day_kpis(Tables(spark, root).daily_metrics)


def period_kpis(spark: SparkSession, root: str, anchors=None) -> DataFrame:
    """Sales, orders and ticket per store, anchor and compared period; zeros kept."""
    t = Tables(spark, root)
    return kpis.period_kpis(t.daily_metrics, t.unified_restaurant_map, _anchors(spark, root, anchors))


def daily_kpi_report(spark: SparkSession, root: str, anchors=None) -> DataFrame:
    """Revenue, orders and ticket per store and all stores, compared over four period pairs."""
    t = Tables(spark, root)
    return kpis.daily_kpi_report(t.daily_metrics, t.unified_restaurant_map, _anchors(spark, root, anchors))


def daily_report(spark: SparkSession, root: str, anchors=None, preset: str = "today") -> DataFrame:
    """Every card of the daily sales page with its display texts, for every store and all stores."""
    t, anchors = Tables(spark, root), _anchors(spark, root, anchors)
    within = F.col("date_id").between(*periods.py_period_bounds(anchors))
    rated = rollups.sales_with_rates(t.daily_metrics.where(within), t.upsell_metrics.where(within))
    payments = rollups.delivery_days(t.daily_payment_metrics.where(within))
    return cards.daily_report(rated, payments, t.unified_restaurant_map, anchors, preset)


def kpi_scorecard_labels(spark: SparkSession, root: str, anchors=None) -> DataFrame:
    """Display texts of the KPI scorecard: values, changes and baselines."""
    return kpis.scorecard_labels(daily_kpi_report(spark, root, anchors))


# ---------------------------------------------------------------- upsell rates


def attach_rates(spark: SparkSession, root: str) -> DataFrame:
    """Every store-day of sales with its four upsell rates."""
    t = Tables(spark, root)
    return rates.attach_rates(t.daily_metrics, t.upsell_metrics)


def rate_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Store-days reporting each upsell rate, per store and month."""
    t = Tables(spark, root)
    return rates.rate_coverage(rates.attach_rates(t.daily_metrics, t.upsell_metrics))


def upsell_rate_report(spark: SparkSession, root: str, anchors=None) -> DataFrame:
    """The four upsell rates per store and all stores over the four period pairs."""
    t = Tables(spark, root)
    return rates.upsell_rate_report(
        t.daily_metrics, t.upsell_metrics, t.unified_restaurant_map, _anchors(spark, root, anchors)
    )


def rate_scorecard_labels(spark: SparkSession, root: str, anchors=None) -> DataFrame:
    """Display texts of the upsell-rate scorecard: values, changes in points, baseline."""
    return rates.rate_scorecard_labels(upsell_rate_report(spark, root, anchors))


def store_range_summary(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """All stores over a date range: sales, orders, ticket and the four rates."""
    t = Tables(spark, root)
    start, end = _span(spark, root, start, end)
    return rates.store_range_summary(t.daily_metrics, t.upsell_metrics, t.unified_restaurant_map, start, end)


# ---------------------------------------------------------------- delivery


def delivery_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows of delivery orders with a known channel."""
    return delivery.delivery_payments(Tables(spark, root).daily_payment_metrics)


def delivery_by_channel(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Delivery sales net of VAT per channel over a date range, with totals."""
    t = Tables(spark, root)
    start, end = _span(spark, root, start, end, "daily_payment_metrics")
    return delivery.delivery_by_channel(t.daily_payment_metrics, t.unified_restaurant_map, start, end)


def delivery_report(spark: SparkSession, root: str, anchors=None) -> DataFrame:
    """Delivery channels per store and all stores on each anchor day, with shares."""
    t = Tables(spark, root)
    return delivery.delivery_report(
        t.daily_payment_metrics, t.daily_metrics, t.unified_restaurant_map, _anchors(spark, root, anchors)
    )


def delivery_cards(spark: SparkSession, root: str, anchors=None, preset: str = "today") -> DataFrame:
    """Card ids and display texts of the delivery section (anchor day or the day before)."""
    t = Tables(spark, root)
    return delivery.delivery_cards(
        t.daily_payment_metrics, t.daily_metrics, t.unified_restaurant_map, _anchors(spark, root, anchors), preset
    )


def delivery_penetration_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of each store-day's sales that came through delivery."""
    t = Tables(spark, root)
    return delivery.delivery_penetration_daily(t.daily_payment_metrics, t.daily_metrics)


# ---------------------------------------------------------------- product mix


def label_products(spark: SparkSession, root: str) -> DataFrame:
    """Every product sales row with its display name and category."""
    t = Tables(spark, root)
    return products.label_products(t.product_mix_daily, t.dim_product)


def product_mix_report(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Products making up revenue over a date range, with shares and a total."""
    t = Tables(spark, root)
    start, end = _span(spark, root, start, end, "product_mix_daily")
    return products.product_mix_report(t.product_mix_daily, t.dim_product, t.unified_restaurant_map, start, end)


def sort_product_mix(
    spark: SparkSession, root: str, start=None, end=None, column: str = "product", ascending: bool = True
) -> DataFrame:
    """The product table re-sorted on a column, total last."""
    return products.sort_product_mix(product_mix_report(spark, root, start, end), column, ascending)


def top_products(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """The three leading products per store and for all stores."""
    return products.top_products(product_mix_report(spark, root, start, end))


def product_change_report(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Products against the date range before, with new and dropped ones (default:
    the later half of the sales span against the earlier one)."""
    t = Tables(spark, root)
    if start is None or end is None:
        lo, hi = sales_span(spark, root, "product_mix_daily")
        end = end or hi
        start = start or lo + ((hi - lo).days + 1) // 2 * dt.timedelta(days=1)
    return products.product_change_report(t.product_mix_daily, t.dim_product, t.unified_restaurant_map, start, end)


def mix_tiers(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Share tiers (high, med, low, min) of every product of the mix."""
    return products.mix_tiers(product_mix_report(spark, root, start, end))


# ---------------------------------------------------------------- hours


def tag_dayparts(spark: SparkSession, root: str) -> DataFrame:
    """Every hourly sales row with its daypart and band text."""
    return hours.tag_dayparts(Tables(spark, root).sales_by_hour)


def hourly_curve_report(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """The zero-filled 24-hour sales curve per store and all stores."""
    t = Tables(spark, root)
    start, end = _span(spark, root, start, end, "sales_by_hour")
    return hours.hourly_curve_report(t.sales_by_hour, t.unified_restaurant_map, start, end)


def daypart_report(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Orders, revenue, daily average and share per daypart, with a total."""
    t = Tables(spark, root)
    start, end = _span(spark, root, start, end, "sales_by_hour")
    return hours.daypart_report(t.sales_by_hour, t.unified_restaurant_map, start, end)


# ---------------------------------------------------------------- registers


def latest_session_rows(spark: SparkSession, root: str) -> DataFrame:
    """The register-shift dimension reduced to the latest row per store and session."""
    return registers.latest_session_rows(Tables(spark, root).dim_pos_session)


def backfill_category(spark: SparkSession, root: str) -> DataFrame:
    """The latest category each register of each store was configured with."""
    return registers.backfill_category(Tables(spark, root).dim_pos_session)


def label_registers(spark: SparkSession, root: str) -> DataFrame:
    """Every register-shift sales row with its register name and category."""
    t = Tables(spark, root)
    return registers.label_registers(t.daily_metrics_by_session, t.dim_pos_session)


def _register_inputs(spark, root, anchors):
    """Register rows of every group, anchor and period, written once.

    The register sections read these rows several times with different
    period filters; without a materialized copy each filter would be pushed
    into its own recomputation of the whole pipeline. The rows are already
    aggregated (groups x anchors x periods x registers), so the table written
    to the shared folder is small and also cuts the lineage.
    """
    t = Tables(spark, root)
    anchors = _anchors(spark, root, anchors)
    targets = anchored_groups(t.unified_restaurant_map, anchors)
    sales = registers.register_sales(t.daily_metrics_by_session, t.dim_pos_session, t.unified_restaurant_map, anchors)
    return stored.materialize(sales, "register_rows"), targets


def register_sales(spark: SparkSession, root: str, anchors=None) -> DataFrame:
    """Sales per register and category for each register-report period."""
    sales, _ = _register_inputs(spark, root, anchors)
    return sales.select("store", "anchor", "period", "register", "raw_category", "category", "gmv", "trx", "aov")


def leading_register_rows(spark: SparkSession, root: str, anchors=None) -> DataFrame:
    """Each register's leading (highest-revenue) row per period."""
    sales, _ = _register_inputs(spark, root, anchors)
    return registers.leading_register_rows(sales)


def register_table_report(spark: SparkSession, root: str, anchors=None) -> DataFrame:
    """Anchor-day register rows with the change against the day before."""
    sales, _ = _register_inputs(spark, root, anchors)
    return registers.register_table_report(sales)


def register_category_report(spark: SparkSession, root: str, anchors=None) -> DataFrame:
    """Anchor-day sales by register category with shares and a total."""
    sales, targets = _register_inputs(spark, root, anchors)
    return registers.register_category_report(sales, targets)


def register_axis(spark: SparkSession, root: str, anchors=None) -> DataFrame:
    """The ordered register labels of the register chart."""
    sales, targets = _register_inputs(spark, root, anchors)
    return registers.register_axis(sales, targets)


def register_matrix_report(spark: SparkSession, root: str, anchors=None) -> DataFrame:
    """Each charted register's sales, orders and ticket in the four periods."""
    sales, targets = _register_inputs(spark, root, anchors)
    return registers.register_matrix_report(sales, targets)


def register_series(spark: SparkSession, root: str, anchors=None) -> DataFrame:
    """The register matrix as twelve labelled chart series."""
    return registers.register_series(register_matrix_report(spark, root, anchors))


def register_summary_report(spark: SparkSession, root: str, anchors=None) -> DataFrame:
    """Register-report totals per period and the mean register ticket."""
    sales, targets = _register_inputs(spark, root, anchors)
    return registers.register_summary_report(sales, targets)


# ---------------------------------------------------------------- section counts


def report_counts(spark: SparkSession, root: str, start=None, end=None, anchor=None) -> DataFrame:
    """Real rows per report section and store: products and dayparts over
    ``start``-``end``, registers and categories on ``anchor``."""
    t = Tables(spark, root)
    start, end = _span(spark, root, start, end, "product_mix_daily", "sales_by_hour")
    anchor = anchor or sales_span(spark, root, "daily_metrics_by_session")[1]
    stores = t.unified_restaurant_map
    mix = products.product_mix_report(t.product_mix_daily, t.dim_product, stores, start, end)
    parts = hours.daypart_report(t.sales_by_hour, stores, start, end)
    sales = registers.register_sales(t.daily_metrics_by_session, t.dim_pos_session, stores, [anchor])
    table = registers.register_table_report(sales)
    cats = registers.register_category_report(sales, anchored_groups(stores, [anchor]))

    def count(df, name, real):
        return df.where(real).groupBy("store").agg(F.count(F.lit(1)).alias(name))

    out = report_groups(stores)
    for df, name, real in (
        (mix, "products", ~F.col("is_total")),
        (parts, "dayparts", ~F.col("is_total")),
        (table, "registers", F.lit(True)),
        (cats, "categories", ~F.col("is_total")),
    ):
        out = out.join(count(df, name, real), "store", "left")
    return out.select(
        "store", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("products", "dayparts", "registers", "categories")]
    )


# ---------------------------------------------------------------- trends and takings


def weekday_profile(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Mean sales, orders and ticket per weekday, per store and all stores."""
    t = Tables(spark, root)
    return trends.weekday_profile(t.daily_metrics, t.unified_restaurant_map, *_span(spark, root, start, end))


def like_for_like_growth(spark: SparkSession, root: str) -> DataFrame:
    """Growth against the year before per region and month, on comparable days only."""
    t = Tables(spark, root)
    return trends.like_for_like_growth(t.daily_metrics, t.unified_restaurant_map)


def sales_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The days from which a store lastingly sells more or less than before."""
    return levels.sales_level_shifts(Tables(spark, root).daily_metrics)


def forecast_store_sales(spark: SparkSession, root: str, as_of: dt.date | None = None, horizon: int = 14) -> DataFrame:
    """Expected sales and orders of every open store for the days after ``as_of``
    (default: the last day with sales)."""
    return trends.forecast_store_sales(Tables(spark, root).daily_metrics, as_of or sales_span(spark, root)[1], horizon)


def takings_report(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Takings per payment type and what they leave unexplained of recorded sales."""
    t = Tables(spark, root)
    start, end = _span(spark, root, start, end, "daily_payment_metrics", "daily_metrics")
    return takings.takings_report(t.daily_payment_metrics, t.daily_metrics, t.unified_restaurant_map, start, end)


def monthly_store_statement(spark: SparkSession, root: str) -> DataFrame:
    """Month-end statement of every store, from figures after the change feed."""
    t = Tables(spark, root)
    return statements.monthly_store_statement(
        t.daily_metrics, t.daily_metrics_changes, t.daily_payment_metrics, t.product_mix_daily, t.dim_product, t.sales_by_hour, t.unified_restaurant_map
    )


def store_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days without a daily_metrics row, told apart as closed days or missing loads."""
    t = Tables(spark, root)
    names = ("daily_metrics", "sales_by_hour", "daily_metrics_by_session", "daily_payment_metrics", "product_mix_daily")
    return anomalies.store_day_gaps({name: t.get(name) for name in names})


def register_shift_outliers(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Register shifts whose orders or ticket are far outside the register's usual range."""
    t = Tables(spark, root)
    return anomalies.register_shift_outliers(t.daily_metrics_by_session, t.dim_pos_session, k)


# ---------------------------------------------------------------- data checks


def reconcile_sales_facts(spark: SparkSession, root: str) -> DataFrame:
    """Store-days where daily, hourly and register-shift sales disagree."""
    t = Tables(spark, root)
    return quality.reconcile_sales_facts(t.daily_metrics, t.sales_by_hour, t.daily_metrics_by_session)


def orphan_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Product and session keys used by facts but missing from their dimension."""
    t = Tables(spark, root)
    return quality.orphan_dimension_keys(t.product_mix_daily, t.dim_product, t.daily_metrics_by_session, t.dim_pos_session)


def load_and_validate_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validated copies of every table under ``out`` (default: a new folder under
    the shared checkpoint folder); returns the counts per table and reason."""
    return validate.load_and_validate(spark, root, out or fresh_dir(spark, "validated"))


# ---------------------------------------------------------------- change feed


def upsert_daily_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the change feed into the table stored by month under ``out`` (default:
    a new folder under the shared checkpoint folder) and return the merged table.

    A new folder starts from the snapshot; in one written before, only months
    with newer versions are written again. Earlier versions of a month stay, for
    readers that still use them."""
    t = Tables(spark, root)
    table = MonthlyTable(spark, out or fresh_dir(spark, "merged_daily_metrics"), changes.STORED)
    changes.merge_into(table, t.daily_metrics, t.daily_metrics_changes)
    return table.read().select(*changes.COLUMNS)


def restated_days(spark: SparkSession, root: str) -> DataFrame:
    """Store-days whose current figures differ from the snapshot after the change feed."""
    t = Tables(spark, root)
    return changes.restated_days(t.daily_metrics, t.daily_metrics_changes)


def materialize_daily_kpis(spark: SparkSession, root: str, anchors=None, out: str | None = None) -> DataFrame:
    """Store the daily KPI report partitioned by anchor under ``out`` and return
    the folder's whole contents, read back. The default folder is keyed by the
    input and the anchor list."""
    anchors = _anchors(spark, root, anchors)
    out = out or work_dir(spark, "daily_kpis", root, ",".join(a.isoformat() for a in anchors))
    stored.write_by_anchor(daily_kpi_report(spark, root, anchors), out)
    return stored.read_by_anchor(spark, out, spark.createDataFrame([], REPORT_SCHEMA).schema)


def refresh_kpis_stream(spark: SparkSession, root: str, anchors=None, state: str | None = None) -> DataFrame:
    """Run the change-feed stream to the end of the available changes and return
    the stored reports of the watched anchors. The default state folder is keyed
    by the snapshot's files, so a replaced snapshot starts anew."""
    t = Tables(spark, root)
    anchors = _anchors(spark, root, anchors)
    state = state or work_dir(spark, "kpi_refresh", STATE_FORMAT, root, _version(t.daily_metrics), ",".join(a.isoformat() for a in anchors))
    refresher, _ = refresh_kpis(
        spark, table_path(root, "daily_metrics_changes"), t.daily_metrics, t.unified_restaurant_map, anchors, state
    )
    return refresher.result()


# ---------------------------------------------------------------- documents


def report_documents(spark: SparkSession, root: str, anchors=None, out: str | None = None) -> DataFrame:
    """Daily-report JSON documents for every store and ``all`` per anchor, written
    under ``out``, a new folder (default: one under the shared checkpoint folder),
    partitioned by anchor."""
    from tillsight.plans import documents

    t = Tables(spark, root)
    docs = documents.report_documents(
        t.daily_metrics, t.upsell_metrics, t.daily_payment_metrics, t.unified_restaurant_map, _anchors(spark, root, anchors)
    )
    out = out or fresh_dir(spark, "report_documents")
    documents.write_documents(docs, out, "anchor")
    written = spark.read.schema("value string, anchor date").text(out)
    return written.select(
        F.get_json_object("value", "$.store").alias("store"), "anchor", F.col("value").alias("document")
    )


def answer_report_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Answer every logged request with one JSON document, written under ``out``, a new folder,
    partitioned by endpoint; returns ``(request_id, endpoint, status, document)``."""
    from tillsight.plans import documents

    t = Tables(spark, root)
    # Every section reads the scoped requests; writing them once keeps the
    # request parsing and the principal join from running per section.
    scoped = stored.materialize(requests.scoped_requests(t.report_requests, t.users), "scoped_requests")
    answers = documents.answer_requests(t, scoped)
    out = out or fresh_dir(spark, "answered_requests")
    documents.write_documents(answers, out, "endpoint")
    written = spark.read.schema("value string, endpoint string").text(out)
    return written.select(
        F.get_json_object("value", "$.request.request_id").cast("long").alias("request_id"),
        "endpoint",
        F.get_json_object("value", "$.request.status").alias("status"),
        F.col("value").alias("document"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statement of the section counts with the default parameters (products
# and dayparts over the whole span, registers and categories on its last day).


def _on_last_day(sql: str) -> str:
    return sql.replace(ANCHORS, span("daily_metrics_by_session") + ",\nanchors AS (SELECT hi AS anchor FROM span)")


_COUNTED = span("product_mix_daily", "sales_by_hour")
REPORT_COUNTS_SQL = f"""
WITH groups AS (
  SELECT DISTINCT unified_team_sk AS store FROM unified_restaurant_map WHERE unified_team_sk IS NOT NULL
  UNION SELECT 'all'
),
p AS (SELECT store, count(*) AS n FROM ({products.PRODUCT_MIX_REPORT_SQL.replace(span('product_mix_daily'), _COUNTED)}) x WHERE NOT is_total GROUP BY store),
d AS (SELECT store, count(*) AS n FROM ({hours.DAYPART_REPORT_SQL.replace(span('sales_by_hour'), _COUNTED)}) x WHERE NOT is_total GROUP BY store),
r AS (SELECT store, count(*) AS n FROM ({_on_last_day(registers.REGISTER_TABLE_REPORT_SQL)}) x GROUP BY store),
c AS (SELECT store, count(*) AS n FROM ({_on_last_day(registers.REGISTER_CATEGORY_REPORT_SQL)}) x
      WHERE NOT is_total GROUP BY store)
SELECT g.store, coalesce(p.n, 0) AS products, coalesce(d.n, 0) AS dayparts,
       coalesce(r.n, 0) AS registers, coalesce(c.n, 0) AS categories
FROM groups g LEFT JOIN p USING (store) LEFT JOIN d USING (store) LEFT JOIN r USING (store) LEFT JOIN c USING (store)
"""
