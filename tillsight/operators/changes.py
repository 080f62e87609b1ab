"""The daily_metrics change feed: current versions, merges and restatements.

The current version of a store-day is the row with the latest ``updated_at``
among the snapshot row and every change row for that key. On a tie a change
beats the snapshot, and among changes the greatest GMV, then orders, wins
(NULL lowest). Replaying rows changes nothing, since the winner is a maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.plans.versions import MonthlyTable
from tillsight.sources.schemas import SCHEMAS

KEY = ["date_id", "unified_team_sk"]
COLUMNS = [f.name for f in SCHEMAS["daily_metrics"].fields]
#: A stored version also tells whether it came from the change feed, which decides ties.
STORED = T.StructType([*SCHEMAS["daily_metrics"].fields, T.StructField("_from_changes", T.IntegerType())])
_PRIORITY = ["updated_at", "_from_changes", "gmv", "trx"]


def current_versions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per store-day key: the winning version, with ``_from_changes``.

    A single aggregation: the maximum of a struct ordered by update time,
    source, GMV and orders (then the remaining columns, so the choice is
    deterministic). Partial maxima are taken map-side, so a key with many
    restatements never gathers its rows in one place.
    """
    rest = [c for c in COLUMNS if c not in KEY and c not in _PRIORITY]
    stacked = snapshot.select(*COLUMNS, F.lit(0).alias("_from_changes")).unionByName(
        changes.select(*COLUMNS, F.lit(1).alias("_from_changes"))
    )
    best = stacked.groupBy(*KEY).agg(F.max(F.struct(*[F.col(c) for c in _PRIORITY + rest])).alias("_v"))
    return best.select(*KEY, *[F.col(f"_v.{c}").alias(c) for c in _PRIORITY + rest]).select(
        *COLUMNS, "_from_changes"
    )


def changed_versions(current: DataFrame, changes: DataFrame) -> DataFrame:
    """``current`` store-days (with ``_from_changes``) after ``changes``, with the
    figures each had before: ``was_gmv`` and ``was_trx``, null for a new one."""
    rest = [c for c in COLUMNS if c not in KEY and c not in _PRIORITY]
    stacked = current.select(*COLUMNS, "_from_changes", F.struct("gmv", "trx").alias("_was")).unionByName(
        changes.select(*COLUMNS, F.lit(1).alias("_from_changes")), allowMissingColumns=True
    )
    best = stacked.groupBy(*KEY).agg(F.max(F.struct(*_PRIORITY, *rest)).alias("_v"), F.max("_was").alias("_was"))
    return best.select(*KEY, "_v.*", F.col("_was.gmv").alias("was_gmv"), F.col("_was.trx").alias("was_trx"))


def merge_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The merged daily_metrics table (snapshot with every change applied)."""
    return current_versions(snapshot, changes).select(*COLUMNS)


def merge_into(table: MonthlyTable, snapshot: DataFrame, changes: DataFrame) -> list[int]:
    """Bring the stored ``table`` (of :data:`STORED`) up to date and return the months that were written.

    An empty table starts from ``snapshot``. Later on only months in which some
    change beats the stored version are read in full and written anew, so
    applying the same changes again writes nothing.
    """
    month = F.expr("coalesce(date_id div 100, 0)").cast("int")
    held = table.folders()
    if not held:
        table.write(current_versions(snapshot, changes).withColumn("month", month), 0)
        return sorted(table.current())
    rest = [c for c in COLUMNS if c not in KEY and c not in _PRIORITY]
    version = F.struct(*_PRIORITY, *rest)
    fed = changes.select(*COLUMNS, F.lit(1).alias("_from_changes"))
    # Months are few, however many rows there are.
    told = [r[0] for r in fed.select(month).distinct().collect()]
    stored = table.read(told)
    newest = fed.groupBy(*KEY).agg(F.max(version).alias("new")).join(stored.select(*KEY, version.alias("old")), KEY, "left")
    stale = [r[0] for r in newest.where("old is null or new > old").select(month).distinct().collect()]
    if stale:
        merged = changed_versions(table.read(stale), changes.where(month.isin(stale)))
        table.write(merged.withColumn("month", month), max(v for _, v, _ in held) + 1)
    return sorted(stale)


def restated_days(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Store-days whose current figures differ from the snapshot, and store-days
    that exist only in the changes (``is_new``)."""
    current = current_versions(snapshot, changes)
    old = snapshot.groupBy(*KEY).agg(F.max(F.struct("updated_at", "gmv", "trx")).alias("_o")).select(
        *KEY, F.col("_o.gmv").alias("old_gmv"), F.col("_o.trx").alias("old_trx"), F.lit(True).alias("_in_snapshot")
    )
    versions = changes.select(*COLUMNS).distinct().groupBy(*KEY).agg(F.count(F.lit(1)).alias("versions"))
    joined = current.join(old, KEY, "left").join(versions, KEY, "left")
    in_snapshot = F.coalesce(F.col("_in_snapshot"), F.lit(False))
    differs = ~F.col("gmv").eqNullSafe(F.col("old_gmv")) | ~F.col("trx").eqNullSafe(F.col("old_trx"))
    keep = ~in_snapshot | ((F.col("_from_changes") == 1) & differs)
    return joined.where(keep).select(
        *KEY,
        (~in_snapshot).alias("is_new"),
        "old_gmv",
        F.col("gmv").alias("new_gmv"),
        "old_trx",
        F.col("trx").alias("new_trx"),
        F.coalesce(F.col("versions"), F.lit(0)).cast("long").alias("versions"),
        F.col("updated_at").alias("last_update"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the change-feed jobs return.

_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" for c in ["updated_at", "src", "gmv", "trx"] + [c for c in COLUMNS if c not in KEY + _PRIORITY]
)

CURRENT_CTE = f"""stacked AS (
  SELECT *, 0 AS src FROM daily_metrics UNION ALL SELECT *, 1 FROM daily_metrics_changes
),
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY date_id, unified_team_sk ORDER BY {_ORDER}) AS rn FROM stacked
  ) s WHERE rn = 1
)"""

UPSERT_DAILY_METRICS_SQL = f"WITH {CURRENT_CTE} SELECT {', '.join(COLUMNS)} FROM current"

RESTATED_DAYS_SQL = f"""
WITH {CURRENT_CTE},
versions AS (SELECT date_id, unified_team_sk, count(*) AS versions FROM (SELECT DISTINCT * FROM daily_metrics_changes) d GROUP BY ALL)
SELECT c.date_id, c.unified_team_sk, o.date_id IS NULL AS is_new, o.gmv AS old_gmv, c.gmv AS new_gmv,
       o.trx AS old_trx, c.trx AS new_trx, coalesce(v.versions, 0) AS versions, c.updated_at AS last_update
FROM current c
LEFT JOIN daily_metrics o ON o.date_id = c.date_id AND o.unified_team_sk = c.unified_team_sk
LEFT JOIN versions v ON v.date_id = c.date_id AND v.unified_team_sk = c.unified_team_sk
WHERE o.date_id IS NULL OR (c.src = 1 AND (c.gmv IS DISTINCT FROM o.gmv OR c.trx IS DISTINCT FROM o.trx))
"""
