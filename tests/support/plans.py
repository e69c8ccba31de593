"""Helpers for controlling and inspecting Spark query plans."""

from pyspark.sql import DataFrame

# Disable broadcast joins and partition coalescing so small tables are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, as printed by ``explain``."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")
