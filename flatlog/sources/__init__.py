"""Sources: landed log lines (as a table or as text files) and the per-table job arguments."""

from flatlog.sources.landed import assign_daily_scans, daily_scan_condition, select_daily_scan
from flatlog.sources.specs import TableSpec, load_table_specs
from flatlog.sources.text_logs import daily_scan_glob, scan_daily_logs, scan_log_path

__all__ = [
    "assign_daily_scans",
    "daily_scan_condition",
    "select_daily_scan",
    "TableSpec",
    "load_table_specs",
    "daily_scan_glob",
]
