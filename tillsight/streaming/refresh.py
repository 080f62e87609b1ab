"""Keep stored daily KPI reports current from the daily_metrics change feed.

Sales are kept as sums per store and calendar day, week and month. A batch of
changes subtracts the old figures of the changed store-days from the sums of
their periods and adds the new ones, then builds the reports of the anchors
that compare one of these periods from the sums. The work follows the months
with changes, not the age of the stream or the size of the history.

State lives in one folder:

* ``figures/``: the current version of every store-day in the months changed so
  far; all other months are still those of the snapshot.
* ``sums/``: the sums of all periods, by the month in which a period starts.
* ``reports/``: the daily KPI report of the watched anchors, partitioned by
  anchor (see :mod:`tillsight.plans.store`).
* ``stream/``: the streaming checkpoint (source offsets and committed batches).

A batch writes the first two as a new version of the months it touches, always
from the versions before it (see :mod:`tillsight.plans.versions`). A batch that
is processed again therefore subtracts and adds the same figures once. No
watermark is used: a restatement of any age must apply.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.functions.dates import date_to_id
from tillsight.operators.changes import COLUMNS, changed_versions
from tillsight.operators.kpis import kpi_report_from_rollup, period_rollup
from tillsight.operators.periods import comparison_periods
from tillsight.plans.groups import anchor_frame
from tillsight.plans.store import exists, materialize, read_by_anchor, write_by_anchor
from tillsight.plans.versions import MonthlyTable
from tillsight.sources.schemas import SCHEMAS

#: Layout version of the refresh state; a state folder written in another
#: layout is never resumed.
STATE_FORMAT = "kpi-refresh-v3"

#: What figures hold beside a store-day: where its version comes from, and what it was before.
WAS = "_from_changes int, was_gmv decimal(14,2), was_trx int"
SUMS = "store string, grain string, start date, gmv decimal(24,2), trx bigint"

REPORT_SCHEMA = (
    "store string, anchor date, pair string, metric string, current decimal(20,2), "
    "previous decimal(20,2), diff decimal(20,2), diff_pct double, trend string"
)


def _report_schema(spark: SparkSession):
    return spark.createDataFrame([], REPORT_SCHEMA).schema


def affected_anchors(changed: DataFrame, anchors: list[dt.date]) -> list[dt.date]:
    """Watched anchors whose eight compared periods contain a changed ``date_id``.

    The anchors' period days (at most ``8 * 31`` per anchor) are joined with
    the distinct changed days; only the affected anchors (a subset of the
    parameter list) come back to the driver.
    """
    spark = changed.sparkSession
    period_days = (
        comparison_periods(anchor_frame(spark, anchors))
        .select("anchor", F.explode(F.sequence("start", "end")).alias("day"))
        .select("anchor", date_to_id("day").alias("date_id"))
    )
    days = changed.select("date_id").distinct()
    hit = period_days.join(days, "date_id", "left_semi").select("anchor").distinct()
    return sorted(r["anchor"] for r in hit.collect())


def _month() -> Column:
    """The month (``yyyymm``) of a row's ``date_id``."""
    return F.expr("CAST(date_id div 100 AS INT) AS month")


def _start_month() -> Column:
    return F.expr("year(start) * 100 + month(start)")


def _months_before(anchor: dt.date) -> list[int]:
    """The months in which the compared periods of an anchor start: its own and the one before."""
    first = anchor.replace(day=1)
    return [d.year * 100 + d.month for d in (first, first - dt.timedelta(days=1))]


class KpiRefresher:
    """Maintains the stored KPI reports of some anchors by the differences that changes make."""

    def __init__(self, spark: SparkSession, snapshot: DataFrame, stores: DataFrame, anchors: Iterable[dt.date], state: str):
        self.spark = spark
        self.snapshot = snapshot
        self.stores = stores
        self.anchors = sorted(set(anchors))
        self.state = state.rstrip("/")
        self.reports_path = f"{self.state}/reports"
        versions = StructType(SCHEMAS["daily_metrics"].fields + spark.createDataFrame([], WAS).schema.fields)
        self.figures = MonthlyTable(spark, f"{self.state}/figures", versions)
        self.sums = MonthlyTable(spark, f"{self.state}/sums", spark.createDataFrame([], SUMS).schema)

    def _versions(self, months: list[int] | None = None, before: int | None = None) -> DataFrame:
        """Current store-days of all ``months`` or those given, with ``_from_changes``."""
        kept = list(self.figures.current(before))
        month = _month()
        rest = self.snapshot.where(~month.isin(kept))
        if months is not None:
            # Ranges of the key, unlike a month computed from it, reach the scan.
            ranges = [F.col("date_id").between(m * 100, m * 100 + 99) for m in months if m not in kept]
            rest = self.snapshot.where(reduce(or_, ranges, F.lit(False)))
        columns = [*COLUMNS, "_from_changes"]
        return self.figures.read(months, before).select(*columns).unionByName(rest.select(*COLUMNS, F.lit(0).alias("_from_changes")))

    def current(self) -> DataFrame:
        """daily_metrics with every change so far."""
        return self._versions().select(*COLUMNS)

    def rewrite(self, anchors: list[dt.date]) -> None:
        """Store the reports of ``anchors`` anew from the sums of their periods."""
        if anchors:
            sums = self.sums.read({m for a in anchors for m in _months_before(a)})
            write_by_anchor(kpi_report_from_rollup(sums, self.stores, anchors), self.reports_path)

    def initialize(self) -> None:
        """Sum the snapshot, unless done, and store the report of every watched anchor that has none.

        An anchor's folder appears only when its rows are complete, so this also
        mends an interrupted first write and serves anchors added since.
        """
        if not self.sums.folders():
            self.sums.write(period_rollup(self.snapshot).withColumn("month", _start_month()), -1)
        self.rewrite([a for a in self.anchors if not exists(self.spark, f"{self.reports_path}/anchor={a.isoformat()}")])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: apply the differences of a batch to the sums and rewrite affected anchors."""
        # Months, of figures and of periods, are as few as the calendar has.
        months = [m for m, in batch.select(_month()).distinct().collect()]
        if not months:
            return
        for table in (self.figures, self.sums):
            table.forget(batch_id)
        self.figures.write(changed_versions(self._versions(months, batch_id), batch).withColumn("month", _month()), batch_id)
        new = self.figures.read(months)
        difference = lambda c: (F.coalesce(c, F.lit(0)) - F.coalesce(f"was_{c}", F.lit(0))).alias(c)
        changed = new.select("date_id", "unified_team_sk", difference("gmv"), difference("trx")).where("gmv <> 0 or trx <> 0")
        added = materialize(period_rollup(changed).withColumn("month", _start_month()), "kpi_differences")
        touched = [m for m, in added.select("month").distinct().collect()]
        if not touched:
            return
        before = self.sums.read(touched, batch_id).withColumn("month", _start_month())
        both = before.unionByName(added).groupBy("month", "store", "grain", "start")
        self.sums.write(both.agg(F.sum("gmv").alias("gmv"), F.sum("trx").alias("trx")), batch_id)
        self.rewrite(affected_anchors(changed, self.anchors))

    def result(self) -> DataFrame:
        report = read_by_anchor(self.spark, self.reports_path, _report_schema(self.spark))
        return report.where(F.col("anchor").isin(*self.anchors))


def stream_source(spark: SparkSession, path: str) -> str:
    """The file-stream path for ``path``: a folder as is; a single file as a
    one-file glob (the file source watches folders and globs, not files)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def refresh_kpis(
    spark: SparkSession,
    changes_path: str,
    snapshot: DataFrame,
    stores: DataFrame,
    anchors: Iterable[dt.date],
    state: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "300 seconds",
):
    """Run the refresh stream over the change files at ``changes_path``.

    With ``available_now`` the stream processes everything present and stops
    (for scheduled runs and tests); otherwise it triggers every ``interval``.
    Returns the refresher (its :meth:`KpiRefresher.result` reads the stored
    reports) and the streaming query.
    """
    refresher = KpiRefresher(spark, snapshot, stores, anchors, state)
    refresher.initialize()
    reader = spark.readStream.schema(SCHEMAS["daily_metrics_changes"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        reader.parquet(stream_source(spark, changes_path))
        .writeStream.foreachBatch(refresher.process)
        .option("checkpointLocation", f"{refresher.state}/stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return refresher, query
