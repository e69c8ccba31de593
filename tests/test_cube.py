"""Test that the margin cube counts distinct orders exactly and keeps shuffle partitions small."""

import re
from itertools import product

from profitloom.finance.queries import margin_and_returns_cube
from profitloom.finance.revenue import build_margin_cube
from profitloom.specs import get_query_sql
from tests.support import tables
from tests.support.comparison import assert_matches_sql
from tests.support.plans import get_physical_plan


def test_shuffle_partition_count_scales_with_input_size(spark):
    def get_shuffles(line_count):
        lines_df = spark.range(line_count).selectExpr(
            "id AS row_id",
            "string(id) AS order_id",
            *(
                f"string(id % 3) AS {column}"
                for column in ("category", "ship_region", "shipping_provider")
            ),
            *(
                f"double(id) AS {column}"
                for column in ("line_revenue", "line_margin", "shipping_cost")
            ),
            "id % 2 AS return_flag",
        )
        plan = get_physical_plan(build_margin_cube(lines_df))
        return re.findall(r"Arguments: hashpartitioning\((.*), (\d+)\)", plan)

    line_count = 2**19 * spark.sparkContext.defaultParallelism
    (_, base_partitions), *_ = get_shuffles(line_count)
    (_, scaled_partitions), *downstream_shuffles = get_shuffles(3 * line_count)
    assert int(scaled_partitions) == 3 * int(base_partitions)
    assert all(keys.startswith("rolled_up") for keys, _ in downstream_shuffles)


def test_cube_matches_sql_with_reused_regular_and_null_order_ids(spark, tmp_path):
    dimension_values = list(
        product(["Bedding", "(all)", "(none)", None], ["Coast", None], ["Van", "Post"])
    )
    ledger = [
        tables.make_order_line(
            order_id=order_id,
            category=category,
            ship_region=region,
            shipping_provider=carrier,
        )
        for index, (category, region, carrier) in enumerate(dimension_values * 100)
        for order_id in ("reused", None, str(index // 3))
    ]
    data_dir = tables.write_tables(tmp_path, order_ledger=ledger)
    cube_df = margin_and_returns_cube(spark, data_dir)
    assert_matches_sql(cube_df, get_query_sql("margin_and_returns_cube"), data_dir)
