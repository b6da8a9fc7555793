"""Reading extracts and keeping warehouse tables."""

from kpiwatch.sources.tables import read_table, Tables
from kpiwatch.sources.warehouse import Warehouse, run_folder

__all__ = ["read_table", "Tables", "Warehouse", "run_folder"]
