"""Sales analytics for restaurant chains on Spark.

Every public operator is a function from DataFrames to a DataFrame. Reports
are computed for any number of stores and anchor days in one job, with
per-store rows and an ``all`` row that covers every store.
"""

ALL = "all"

__all__ = ["ALL"]
