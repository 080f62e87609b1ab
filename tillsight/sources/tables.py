"""Reading warehouse tables with their declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the warehouse folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def is_jdbc(root: str) -> bool:
    return root.startswith("jdbc:")


def read_table(spark: SparkSession, root: str, name: str, properties: dict | None = None) -> DataFrame:
    """Typed scan of one table.

    ``root`` is a warehouse folder (one ``<table>.parquet`` per table), or a
    JDBC URL of the warehouse database, in which case the table of the same
    name is read over JDBC (see :func:`read_jdbc_table`). Filters and
    projections applied later are pushed into the parquet scan, or into the
    database query, by the optimizer.
    """
    if is_jdbc(root):
        properties = properties or {}
        date_range = jdbc_date_range(spark, root, name, properties) if "date_id" in SCHEMAS[name].fieldNames() else None
        return read_jdbc_table(spark, root, name, properties, date_range)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def date_id_bounds(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The least and greatest ``date_id`` of a table (``lo``, ``hi``).

    For files, both come from the statistics that each one holds, without its
    data; the settings for that stay in a session of their own. A file whose
    dates are all null has none, and the query fails.
    """
    bounds = [F.min("date_id").alias("lo"), F.max("date_id").alias("hi")]
    if is_jdbc(root):
        return read_table(spark, root, name).agg(*bounds)
    own = spark.newSession()
    own.conf.set("spark.sql.sources.useV1SourceList", "")
    own.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return read_table(own, root, name).agg(*bounds)


def _date_near(date_id: int) -> dt.date:
    """The date of a ``date_id``, with month and day moved into their bounds."""
    year, month, day = min(max(date_id // 10000, 1), 9998), min(max(date_id // 100 % 100, 1), 12), max(date_id % 100, 1)
    return min(dt.date(year, month, 1) + dt.timedelta(days=day - 1), dt.date(year, month, 28) + dt.timedelta(days=3))


def date_predicates(lo: int, hi: int, parts: int, column: str = "date_id") -> list[str]:
    """``parts`` half-open ``date_id`` ranges that cover all numbers, as SQL predicates.

    They split ``[lo, hi]`` evenly. The first and the last one are open, and
    each begins where another ends, so numbers that are no dates are read too.

    Each predicate becomes one JDBC partition, so a large table is read by
    ``parts`` tasks in parallel, each with its own bounded query.
    """
    first, last = _date_near(lo), _date_near(hi)
    days = (last - first).days + 1
    parts = max(1, min(parts, days))
    edges = [first + dt.timedelta(days=days * i // parts) for i in range(parts + 1)]
    cuts = [f"{edge:%Y%m%d}" for edge in edges[1:-1]]
    lower = [None, *cuts]
    upper = [*cuts, None]
    bounds = [[f"{column} >= {a}"] * bool(a) + [f"{column} < {b}"] * bool(b) for a, b in zip(lower, upper)]
    return [" AND ".join(parts) or f"{column} IS NOT NULL" for parts in bounds]


def jdbc_date_range(spark: SparkSession, url: str, name: str, properties: dict) -> tuple[int, int] | None:
    """Smallest and largest ``date_id`` of a database table, from one small query
    the database answers (two scalars come back), or None when it is empty."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN(date_id) AS lo, MAX(date_id) AS hi FROM {name}) bounds", properties=properties
    ).first()
    if bounds is None or bounds["lo"] is None:
        return None
    return int(bounds["lo"]), int(bounds["hi"])


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict,
    date_range: tuple[int, int] | None = None,
    parts: int = 64,
) -> DataFrame:
    """A table from a relational source (the warehouse database) over JDBC.

    Fact tables are read in ``parts`` parallel partitions, one ``date_id`` range
    each, when ``date_range`` is given; dimensions are read in one query. Rows
    with a NULL ``date_id`` fall in no range, so a last partition reads them. The
    result is cast to the declared schema, so operators see the same types as
    from parquet.
    """
    schema = SCHEMAS[name]
    if date_range is not None and "date_id" in schema.fieldNames():
        predicates = date_predicates(*date_range, parts) + ["date_id IS NULL"]
        df = spark.read.jdbc(url, name, predicates=predicates, properties=properties)
    else:
        df = spark.read.jdbc(url, name, properties=properties)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields if f.name in df.columns])


class Tables:
    """Lazy access to every table of one warehouse: ``Tables(spark, root).daily_metrics``.

    ``root`` is a folder or a JDBC URL; ``properties`` are the JDBC connection
    properties (user, password, driver).
    """

    def __init__(self, spark: SparkSession, root: str, properties: dict | None = None):
        self.spark = spark
        self.root = root
        self.properties = properties

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name, self.properties)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.properties)
