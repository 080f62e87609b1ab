"""The sales forecast against a plain rule, and what may not influence it."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tillsight.functions.dates import id_to_date
from tillsight.operators import trends
from tillsight.sources.tables import Tables


def test_forecast_beats_last_same_weekday(spark, data_dir):
    daily = Tables(spark, os.path.join(data_dir, "sf0.01")).daily_metrics
    actual = {(r.s, r.d): float(r.gmv) for r in daily.where("gmv is not null").select(
        F.col("unified_team_sk").alias("s"), id_to_date("date_id").alias("d"), "gmv").collect()}
    errors = plain = compared = 0
    for month in (3, 5, 7, 8, 9, 10, 11, 12):
        as_of = dt.date(2024, month, 8)
        for row in trends.forecast_store_sales(daily, as_of).collect():
            last = row.day - dt.timedelta(days=7 * -(-(row.day - as_of).days // 7))
            assert row.gmv >= 0 and row.trx >= 0
            if (row.store, row.day) in actual and (row.store, last) in actual:
                errors += abs(row.gmv - actual[row.store, row.day])
                plain += abs(actual[row.store, last] - actual[row.store, row.day])
                compared += 1
    assert compared > 500 and errors <= plain


def test_forecast_reads_no_later_rows(spark):
    rows = [(20240100 + d, "A", 100.0 + d % 7, 10) for d in range(1, 29)] + [(20240103, "B", None, None), (20231101, "C", 5.0, 1)]
    later = [(20240129, "A", 9999.0, 999), (20240230, "A", 1.0, 1), (20240129, "D", 5.0, 5)]
    frame = lambda r: spark.createDataFrame(r, "date_id int, unified_team_sk string, gmv double, trx int")
    run = lambda r: {(x.store, x.day): (round(x.gmv, 6), round(x.trx, 6)) for x in trends.forecast_store_sales(frame(r), dt.date(2024, 1, 28), 7).collect()}
    got = run(rows)
    assert got == run(rows + later) and {s for s, _ in got} == {"A", "B"} and len(got) == 14
    assert got["A", dt.date(2024, 1, 29)] == (101.0, 10.0) and got["B", dt.date(2024, 1, 29)] == (0.0, 0.0)
