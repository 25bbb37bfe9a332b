"""Reading tables and exports, and publishing results safely."""

from blotter.sources.tables import read_table, csv_scan, series_load
from blotter.sources.files import (
    publish_single_csv,
    write_csv_folder,
    write_parquet_replacing,
    write_text_report,
    path_exists,
)

__all__ = [
    "read_table", "csv_scan", "series_load", "publish_single_csv", "write_csv_folder",
    "write_parquet_replacing", "write_text_report", "path_exists",
]
