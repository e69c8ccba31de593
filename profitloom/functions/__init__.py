"""Column expressions for dirty retail data.

All expressions use Spark built-in functions, return null instead of failing on invalid input, and
behave the same with ANSI mode on or off.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col
