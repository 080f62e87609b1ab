"""The stored daily_metrics table as changes arrive. All rows are made up for the tests."""

import datetime as dt

from builders import money, table
from tillsight.operators import changes
from tillsight.plans.versions import MonthlyTable


def test_only_months_with_newer_versions_are_written(spark, scratch):
    row = lambda store, day, gmv, seen: {"date_id": day, "unified_team_sk": store, "gmv": money(gmv), "trx": 1, "updated_at": dt.datetime(2024, 6, seen)}
    daily = lambda rows: table(spark, "daily_metrics", rows)
    feed = lambda rows: table(spark, "daily_metrics_changes", rows)
    snapshot = [row("A", 20240101, 1, 1), row("A", 20240201, 2, 1), row("B", 20240301, 3, 5)]
    first = [row("A", 20240101, 10, 1), row("B", 20240301, 9, 4)]
    stored = MonthlyTable(spark, f"{scratch}/merged", changes.STORED)
    state = lambda: {(r.unified_team_sk, r.date_id): int(r.gmv) for r in stored.read().collect()}

    assert changes.merge_into(stored, daily(snapshot), feed(first)) == [202401, 202402, 202403]
    assert state() == {("A", 20240101): 10, ("A", 20240201): 2, ("B", 20240301): 3}
    assert changes.merge_into(stored, daily(snapshot), feed(first)) == []
    # A tie goes to the greater sales of two changes, whenever they came; a new day and a late version.
    later = [row("A", 20240101, 5, 1), row("C", 20240202, 7, 2), row("B", 20240301, 8, 4)]
    assert changes.merge_into(stored, daily(snapshot), feed(later)) == [202402]
    assert state() == {("A", 20240101): 10, ("A", 20240201): 2, ("C", 20240202): 7, ("B", 20240301): 3}
    everything = changes.merge_changes(daily(snapshot), feed(first + later))
    assert sorted(map(tuple, stored.read().select(*changes.COLUMNS).collect()), key=str) == sorted(map(tuple, everything.collect()), key=str)
