"""Reporting jobs for the warehouse shift log."""

from pyspark.sql import DataFrame, SparkSession
from profitloom.sources import Sources
from profitloom.sources.delimited import parse_shift_lines
