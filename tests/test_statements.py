"""The month-end statement on rows worked out by hand. All rows are made up for the tests."""

import datetime as dt

from builders import money, table
from tillsight.operators import statements


def test_statement_of_two_stores(spark):
    at = lambda day: dt.datetime(2024, 3, day)
    sale = lambda store, day, gmv, trx, seen: {"date_id": day, "unified_team_sk": store, "gmv": None if gmv is None else money(gmv), "trx": trx, "updated_at": at(seen)}
    daily = [sale("A", 20240301, 100, 10, 1), sale("A", 20240302, 50, 5, 2), sale("A", 20240331, None, None, 3), sale("A", 20240401, 10, 0, 4),
             sale("A", 20240230, 999, 9, 1), sale("B", 20240301, 0, 3, 1)]
    # A correction, one that came too late, one that changes nothing, and a new day.
    feed = [sale("A", 20240302, "50.05", 6, 5), sale("A", 20240301, 7, 7, 1), sale("B", 20240301, 0, 3, 9), sale("A", 20240303, 9, 1, 6)]
    feed[1]["updated_at"] = dt.datetime(2024, 2, 1)
    pay = lambda store, day, kind, channel, usd: {"date_id": day, "unified_team_sk": store, "tipo_pago": kind, "tipo_delivery": channel,
                                                  "payment_method_name": "card", "amount_usd": money(usd)}
    payments = [pay("A", 20240301, "Delivery", "ARMI", 20), pay("A", 20240331, "Delivery", "", 9), pay("A", 20240301, "Delivery", None, 70),
                pay("A", 20240301, "delivery", "ARMI", 70), pay("A", 20240230, "Delivery", "ARMI", 70), pay("B", 20240301, "Delivery", "ARMI", 5)]
    sold = lambda store, day, sku, usd: {"date_id": day, "unified_team_sk": store, "product_sk_n": sku, "total_price_subtotal_usd": money(usd)}
    mix = [sold("A", 20240301, "p1", 5), sold("A", 20240302, "p1", 5), sold("A", 20240301, "p2", 10), sold("A", 20240230, "p3", 99), sold("B", 20240301, "p1", 0)]
    products = [{"product_sk_n": "p1", "producto_final": "Soup"}, {"product_sk_n": "p2", "producto_final": "Bread"}]
    hour = lambda store, day, h, usd: {"date_id": day, "unified_team_sk": store, "hora": h, "total_ventas_usd": None if usd is None else money(usd)}
    hourly = [hour("A", 20240301, 19, 8), hour("A", 20240302, 12, 3), hour("A", 20240303, 14, 5), hour("A", 20240301, 5, 99), hour("B", 20240301, 23, None)]
    stores = [{"unified_team_sk": "A", "restaurant_name": "Plaza", "company_name": "One"}]
    got = statements.monthly_store_statement(
        table(spark, "daily_metrics", daily), table(spark, "daily_metrics_changes", feed), table(spark, "daily_payment_metrics", payments),
        table(spark, "product_mix_daily", mix), table(spark, "dim_product", products), table(spark, "sales_by_hour", hourly),
        table(spark, "unified_restaurant_map", stores),
    ).collect()
    assert {tuple(r) for r in got} == {
        # 159.05 / 17 = 9.3558...; 29 / 1.16 = 25; 25 of 159.05 is 15.7 %. Equal sales: Bread before Soup, lunch before dinner.
        ("A", 202403, "Plaza", "One", 4, money("159.05"), 17, money("9.36"), 1, money("25.00"), 15.7, "Bread", "Almuerzo"),
        ("A", 202404, "Plaza", "One", 1, money("10.00"), 0, money("0.00"), 0, money("0.00"), 0.0, None, None),
        ("B", 202403, None, None, 1, money("0.00"), 3, money("0.00"), 0, money("4.31"), 0.0, None, "Late Night"),
    }
