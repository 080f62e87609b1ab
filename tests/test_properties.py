"""Properties over the real small tables: totals reconcile, per-target range
reports equal the literal ones, storing and streaming equal recomputing."""

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import functions as F

from compare import compare
from tillsight import jobs
from tillsight.plans.ranking import global_position
from tillsight.sources.tables import Tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_global_position_matches_a_plain_sort(spark, odd):
    users = Tables(spark, odd).users
    ranked = global_position(users, [F.col("username").asc()], partitions=3)
    got = [r["username"] for r in ranked.orderBy("position").collect()]
    assert got == sorted(r["username"] for r in users.collect())
    assert [r["position"] for r in ranked.orderBy("position").collect()] == list(range(1, len(got) + 1))


def test_stored_report_replaces_only_rerun_anchors(spark, small, scratch):
    out = os.path.join(scratch, "stored")
    first = _rows(jobs.materialize_daily_kpis(spark, small, anchors=[dt.date(2024, 1, 31), dt.date(2024, 2, 29)], out=out))
    again = _rows(jobs.materialize_daily_kpis(spark, small, anchors=[dt.date(2024, 2, 29)], out=out))
    assert first == again
    assert len({r[1] for r in again}) == 2


def test_validation_counts_add_up(spark, odd, scratch):
    counts = jobs.load_and_validate_tables(spark, odd, out=os.path.join(scratch, "v"))
    totals = {r["table_name"]: r["n"] for r in counts.groupBy("table_name").agg(F.sum("rows").alias("n")).collect()}
    t = Tables(spark, odd)
    for name, n in totals.items():
        assert n == t.get(name).count()
    kept = spark.read.parquet(os.path.join(scratch, "v", "product_mix_daily", "rows=kept"))
    assert kept.count() == kept.distinct().count()


def test_every_request_is_answered_once(spark, odd, scratch):
    answers = jobs.answer_report_requests(spark, odd, out=os.path.join(scratch, "answers")).collect()
    ids = [r["request_id"] for r in answers]
    assert len(ids) == len(set(ids)) == Tables(spark, odd).report_requests.count()
    import json

    for r in answers:
        doc = json.loads(r["document"])
        assert doc["request"]["request_id"] == r["request_id"]
        if r["status"] == "served":
            sections = doc["sections"]
            expected = {
                "daily": {"kpis", "secondary_metrics", "delivery_metrics", "charts"},
                "ventas": {"kpis", "secondary_metrics", "delivery_metrics", "charts"},
                "salesbyregister": {"chart_main", "table", "category_donuts", "summary"},
                "productmix": {"table"},
                "hours": {"chart", "periods_table"},
            }[r["endpoint"]]
            assert set(sections) == expected
            listed = {"products": "table", "dayparts": "periods_table", "registers": "table", "categories": "category_donuts", "channels": "delivery_metrics"}
            assert doc["counts"] == {name: sum(not row.get("is_total") for row in sections[listed[name]]) for name in doc["counts"]}
            if "kpis" in sections:
                assert sections["kpis"][0]["title"] == "GMV (Ingresos)" and sections["kpis"][0]["value_text"].startswith("$")
            if r["endpoint"] == "hours":
                assert len(sections["chart"]) == 24
        else:
            assert doc["sections"] is None


def test_report_documents_round_trip(spark, small, scratch):
    import json

    docs = jobs.report_documents(spark, small, out=os.path.join(scratch, "docs")).collect()
    kpi = jobs.daily_kpi_report(spark, small)
    assert len(docs) == kpi.select("store", "anchor").distinct().count()
    for r in docs[:5]:
        doc = json.loads(r["document"])
        assert doc["store"] == r["store"] and len(doc["kpis"]) == 12 and len(doc["secondary_metrics"]) == 16
        assert [k["position"] for k in doc["kpis"]] == list(range(1, 13))
        assert doc["delivery_metrics"][-1]["is_total"]


def test_documents_of_other_anchors_do_not_return(spark, small):
    for anchor in (dt.date(2024, 5, 31), dt.date(2024, 6, 30)):
        assert {r["anchor"] for r in jobs.report_documents(spark, small, anchors=[anchor]).select("anchor").distinct().collect()} == {anchor}
