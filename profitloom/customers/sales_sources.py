"""Consolidation of ledger and outlet shop sales into one table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, when

from profitloom.functions.numbers import or_zero, total
from profitloom.master.ledger import buyer_lines


def union_sales_sources(lines: DataFrame, shop_lines: DataFrame) -> DataFrame:
    """Union ledger and shop customer sales, tagged by ``source``; ledger ``file_name`` is null."""
    common_columns = ["customer_id", "order_date", "order_id", "revenue"]
    ledger_sales = buyer_lines(lines).withColumn("revenue", or_zero("line_revenue"))
    shop_sales = shop_lines.select(
        lit("shop").alias("source"), "file_name", *common_columns
    )
    return shop_sales.unionByName(
        ledger_sales.select(lit("ledger").alias("source"), *common_columns),
        allowMissingColumns=True,
    )


def summarize_sales_by_source(sales: DataFrame) -> DataFrame:
    """Summarize each customer's sales by source. Ties for ``first_source`` go to the ledger."""
    is_ledger = col("source") == "ledger"
    first_date = F.min("order_date")
    first_ledger_date = F.min(when(is_ledger, col("order_date")))
    return sales.groupBy("customer_id").agg(
        count_if(is_ledger).alias("ledger_rows"),
        count_if(~is_ledger).alias("shop_rows"),
        total(when(is_ledger, col("revenue"))).alias("ledger_revenue"),
        total(when(~is_ledger, col("revenue"))).alias("shop_revenue"),
        count_distinct("file_name").alias("shop_count"),
        first_date.alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        when(first_ledger_date == first_date, "ledger")
        .otherwise("shop")
        .alias("first_source"),
    )
