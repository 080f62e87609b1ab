"""Tables kept by month, where a change writes only the months it touches.

``<path>/version=<n>/month=<yyyymm>/`` holds a month as of version ``n``. The
latest complete version of each month is current, so writing a version again
(after a failure, from the versions before it) replaces what it left.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.plans.store import remove_own


class MonthlyTable:
    """A table of ``schema``, stored under ``path`` by month and version."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema
        self._made: set[int] = set()

    def _found(self, pattern: str) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [f.getPath().toString() for f in fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, pattern)) or []]

    def folders(self) -> list[tuple[int, int, str]]:
        """Month, version and folder of every complete version, in this order."""
        complete = {p.rsplit("/", 2)[1] for p in self._found("version=*/_SUCCESS")}
        parts = [p.rsplit("/", 2) for p in self._found("version=*/month=*")]
        return sorted((int(m[6:]), int(v[8:]), f"{root}/{v}/{m}") for root, v, m in parts if v in complete)

    def current(self, before: int | None = None) -> dict[int, str]:
        """The folder of each month as it is now, or was before a version."""
        return {month: folder for month, version, folder in self.folders() if before is None or version < before}

    def read(self, months: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
        """The rows of all ``months``, or of those given."""
        held = self.current(before)
        wanted = [held[m] for m in sorted(held if months is None else set(months) & set(held))]
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*wanted)

    def write(self, rows: DataFrame, version: int) -> None:
        """Store the whole months in ``rows`` (``month`` and the columns of the schema) as ``version``."""
        (
            rows.select("month", *[F.col(f.name).cast(f.dataType) for f in self.schema])
            .repartition("month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("month")
            .parquet(f"{self.path}/version={version}")
        )
        self._made.add(version)

    def forget(self, before: int) -> None:
        """Remove months that this object wrote and that a later version, itself older than ``before``, has replaced."""
        current = self.current(before)
        for month, version, folder in self.folders():
            if version < before and version in self._made and folder != current[month]:
                remove_own(self.spark, folder)
