"""Running totals by channel, buyer and day, each stored in a table updated per micro-batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from profitloom.functions.dates import day_of, month_key
from profitloom.functions.numbers import safe_divide, total
from profitloom.marketing.activity import MONTH_AND_CHANNEL
from profitloom.master.ledger import buyer_lines, lines_with_digest, valid_lines
from profitloom.master.table import attributed_customers
from profitloom.operators.joins import lookup
from profitloom.storage.files import join_path
from profitloom.storage.state import Combiner, StateTable
from profitloom.storage.workspace import materialize, temporary_tables
from profitloom.streaming.distinct import RunningTotals, deduplicate_stream
from profitloom.streaming.feed import LedgerFeed


class _StreamingStateTable:
    """Base class for merging a stream of changes into a state table."""

    def __init__(
        self, spark: SparkSession, path: str, combine: Combiner, max_changes: int
    ):
        self._path = path
        self._combine = combine
        self._table = StateTable(spark, path, combine, max_changes)

    def stale_folders(self) -> list[str]:
        """Return superseded directories, which can be deleted once they have no active readers."""
        return self._table.stale_folders()

    def _absorb(self, feed: LedgerFeed, changes: DataFrame) -> StreamingQuery:
        def merge_batch(rows: DataFrame, batch_id: int) -> None:
            self._table.merge(self._combine(rows), batch_id)

        return feed.start(changes, merge_batch, self._path)


def _sum_by_month_and_channel(changes: DataFrame) -> DataFrame:
    measures = (name for name in changes.columns if name not in MONTH_AND_CHANNEL)
    return changes.groupBy(*MONTH_AND_CHANNEL).agg(
        *(total(name).alias(name) for name in measures)
    )


class LiveChannelMonths(_StreamingStateTable):
    """Exact distinct customers and orders, revenue and LTV per month and acquisition channel.

    Each batch is joined to the profiles separately, so a customer is spread across tasks as soon as
    it becomes a hot key. Previously counted customers and orders are stored in a second table, from
    which each batch reads only the months it contains.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _sum_by_month_and_channel, max_changes=0)
        self._counted = StateTable(spark, join_path(path, "counted"), self._by_month)

    @staticmethod
    def _by_month(members: DataFrame) -> DataFrame:
        partitioned_df = members.repartitionByRange("order_month", "member")
        return partitioned_df.sortWithinPartitions("order_month")

    def stale_folders(self) -> list[str]:
        """Return superseded directories, which can be deleted once they have no active readers."""
        return super().stale_folders() + self._counted.stale_folders()

    def start(self, feed: LedgerFeed, profiles: DataFrame) -> StreamingQuery:
        """Start or resume the query. Profiles are refreshed only on restart."""
        customers = materialize(
            attributed_customers(profiles, "projected_ltv"), "customers"
        )
        return feed.start(feed.stream(), partial(self._store, customers), self._path)

    def _new_members(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Return the customer and order IDs per month and channel not counted in prior batches."""
        members = lines.unpivot(
            MONTH_AND_CHANNEL, ["customer_id", "order_id"], "kind", "member"
        )
        members = members.dropna().distinct()
        if (counted := self._counted.before(batch_id)) is None:
            return members
        months = [
            row.order_month for row in lines.select("order_month").distinct().collect()
        ]
        counted_in_months = counted.filter(col("order_month").isin(months))
        return members.join(counted_in_months, members.columns, "anti")

    def _store(self, customers: DataFrame, ledger: DataFrame, batch_id: int) -> None:
        with temporary_tables(ledger.sparkSession):
            lines = valid_lines(ledger).select(
                "row_id", "order_month", "customer_id", "order_id", "line_revenue"
            )
            lines = lookup(
                lines,
                customers,
                "customer_id",
                spread_by=["row_id"],
                how="inner",
                probe=ledger,
            )
            lines = materialize(lines, "attributed-lines")
            new_members = materialize(self._new_members(lines, batch_id), "new-members")
            counts = new_members.groupBy(*MONTH_AND_CHANNEL).agg(
                count_if(col("kind") == "customer_id").alias("unique_customers"),
                count_if(col("kind") == "order_id").alias("total_orders"),
            )
            sums = lines.groupBy(*MONTH_AND_CHANNEL).agg(
                F.sum("line_revenue").alias("total_revenue"),
                F.sum("projected_ltv").alias("ltv"),
                count("projected_ltv").alias("valued_lines"),
            )
            changes = counts.unionByName(sums, allowMissingColumns=True)
            self._counted.merge(new_members, batch_id)
            self._table.merge(_sum_by_month_and_channel(changes), batch_id)

    def read(self) -> DataFrame:
        """Return the monthly channel metrics as of the last committed batch."""
        return self._table.read().select(
            *MONTH_AND_CHANNEL,
            "unique_customers",
            "total_orders",
            "total_revenue",
            safe_divide("ltv", "valued_lines").alias("avg_projected_ltv"),
            safe_divide("total_revenue", "total_orders").alias("avg_order_value"),
        )


class LiveBuyers(_StreamingStateTable):
    """Order count, revenue, order dates and cohort per buyer. Deltas hold only changed buyers."""

    _TOTALS = RunningTotals(["customer_id"], {"order_count": "order_key"})

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, self._TOTALS.combine, max_changes=16)

    def start(self, feed: LedgerFeed) -> StreamingQuery:
        """Start or resume the query."""
        # Lines with a null order ID count as one order, distinct from an empty-string ID.
        order_key = concat_ws(":", lit(""), "order_id")
        changes = self._TOTALS.updates(
            buyer_lines(valid_lines(feed.stream())).withColumn("order_key", order_key),
            revenue=total("line_revenue"),
            first_order_date=F.min("order_date"),
            last_order_date=F.max("order_date"),
        )
        return self._absorb(feed, changes)

    def read(self) -> DataFrame:
        """Return the buyer metrics as of the last committed batch."""
        return self._table.read().select(
            "customer_id",
            "order_count",
            "totals.revenue",
            "totals.first_order_date",
            "totals.last_order_date",
            (col("order_count") > 1).alias("repeat_customer"),
            month_key("totals.first_order_date").alias("cohort_month"),
        )


def _sum_by_day(rows: DataFrame) -> DataFrame:
    keys = ("order_day", "category")
    sums = (total(name).alias(name) for name in rows.columns if name not in keys)
    return rows.groupBy(*keys).agg(*sums)


class LiveDailyRevenue(_StreamingStateTable):
    """Line count, units, revenue, margin and returns per day and category, after deduplication."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _sum_by_day, max_changes=0)

    def start(self, feed: LedgerFeed) -> StreamingQuery:
        """Start or resume the query."""
        # The state holds a digest of each line rather than its text, which can be very long.
        lines = lines_with_digest(feed.stream()).select(
            "digest",
            day_of("order_date").alias("order_day"),
            coalesce("category", lit("(none)")).alias("category"),
            lit(1).alias("line_count"),
            col("quantity").alias("units"),
            col("line_revenue").alias("revenue"),
            col("line_margin").alias("margin"),
            (col("return_flag") == 1).cast("int").alias("returned_lines"),
        )
        return self._absorb(feed, deduplicate_stream(lines).drop("digest"))

    def read(self) -> DataFrame:
        """Return the daily category metrics as of the last committed batch."""
        return self._table.read()
