"""Generic DataFrame and column utilities."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, sha2, struct, to_json, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from profitloom.errors import SchemaError
from profitloom.functions.numbers import nan_to_null


def quoted(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def strip_headers(df: DataFrame) -> DataFrame:
    """Trim whitespace around column names, which is common in spreadsheet exports."""
    return df.toDF(*(name.strip() for name in df.columns))


def require_columns(df: DataFrame, source: str, names: Iterable[str]) -> None:
    """Raise ``SchemaError`` naming the source and missing columns if any column is absent."""
    if missing := [name for name in names if name not in df.columns]:
        raise SchemaError(
            f"{source} has no column {', '.join(missing)}; it has {df.columns}"
        )


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: nan_to_null(quoted(name)) for name in double_cols})


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream use.

    Predicate pushdown inlines a projection into every filter on it, repeating expensive parsing.
    Generators are not inlined, and exploding a single-element array has negligible overhead.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def row_fingerprint(df: DataFrame) -> Column:
    """Return a SHA-256 row hash that treats nulls as equal, NaN as null, and -0 as 0."""
    values = (
        (
            (nan_to_null(quoted(name)) + 0.0).alias(name)
            if dtype == "double"
            else quoted(name)
        )
        for name, dtype in df.dtypes
    )
    return unhex(sha2(to_json(struct(*values)), 256))


def small_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow so it can be evaluated without Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
