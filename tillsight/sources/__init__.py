"""Typed scans of the point-of-sale warehouse tables."""

from tillsight.sources.schemas import SCHEMAS, FACT_TABLES, DIMENSION_TABLES
from tillsight.sources.tables import read_table, Tables

__all__ = ["SCHEMAS", "FACT_TABLES", "DIMENSION_TABLES", "read_table", "Tables"]
