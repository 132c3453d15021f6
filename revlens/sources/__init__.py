"""Readers for the four source exports and writers for the reports."""

from revlens.sources.exports import (
    EXPORT_SCHEMAS,
    export_path,
    read_export,
    read_exports,
)
from revlens.sources.reports import write_csv_report

__all__ = ["EXPORT_SCHEMAS", "export_path", "read_export", "read_exports", "write_csv_report"]
