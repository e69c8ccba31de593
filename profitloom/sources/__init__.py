"""Readers for the raw inputs: Parquet, CSV, workbooks, keyed JSON, text logs and SQLite."""

from profitloom.sources.tables import Sources

__all__ = ["Sources"]
