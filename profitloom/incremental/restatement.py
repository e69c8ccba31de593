"""A master table whose customer columns are restated when profiles are updated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, count, lit

from profitloom.functions.numbers import or_zero, total
from profitloom.master.profiles import CUSTOMER_COLUMNS
from profitloom.master.table import join_customers, build_master_table
from profitloom.operators.joins import lookup
from profitloom.sources.keyed_json import latest_entries
from profitloom.storage.files import join_path
from profitloom.storage.state import StateTable
from profitloom.storage.workspace import materialize

_GROUP_KEYS = ["order_month", "acq_channel"]


def get_latest_profiles(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest profile per key, ordered by export time, file name and entry number.

    Keys without updates keep their original profile.
    """
    versions = updates.unionByName(profiles, allowMissingColumns=True)
    latest = latest_entries(
        versions, ["profile_key"], ["exported_at", "file_name", "entry_no"]
    )
    return latest.select(*profiles.columns)


def _aggregate_by_month_and_channel(master: DataFrame) -> DataFrame:
    channel = coalesce("acq_channel", lit("(none)")).alias("acq_channel")
    return master.groupBy("order_month", channel).agg(
        count("*").alias("rows"),
        total("line_revenue").alias("revenue"),
        avg("projected_ltv").alias("avg_ltv"),
    )


class RestatedMaster:
    """A versioned master table, with its current customer snapshot and its baseline totals.

    Each version is committed atomically, so an interrupted run leaves the previous one in use.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._master, self._customers, self._first_totals = (
            StateTable(spark, join_path(path, name), combine=lambda df: df)
            for name in ("master", "customers", "first_totals")
        )

    def is_new(self) -> bool:
        """Return True if the initial load (`store`) has not completed yet."""
        return self._first_totals.next_batch() == 0

    def read(self) -> DataFrame:
        """Return the current version of the master table."""
        return self._master.read()

    def stale_folders(self) -> list[str]:
        """List the folders of superseded versions, safe to delete once they have no readers."""
        return self._master.stale_folders() + self._customers.stale_folders()

    def store(
        self, ledger: DataFrame, customers: DataFrame, products: DataFrame
    ) -> None:
        """Write the initial customer snapshot, master table and baseline totals."""
        self._customers.replace(customers)
        self._master.replace(
            build_master_table(ledger, self._customers.read(), products)
        )
        self._first_totals.replace(_aggregate_by_month_and_channel(self.read()))

    def restate(self, customers: DataFrame) -> bool:
        """Rejoin the order lines of changed customers and return whether any customer changed."""
        customers = materialize(customers, "customers")
        previous = self._customers.read()
        diff = customers.exceptAll(previous).union(previous.exceptAll(customers))
        changed_ids = materialize(
            diff.select("customer_id").distinct(), "changed-customers"
        )
        if changed_ids.isEmpty():
            return False
        master = self.read()
        stale, unchanged = (
            lookup(master, changed_ids, "customer_id", spread_by=["row_id"], how=how)
            for how in ("semi", "anti")
        )
        lines = materialize(stale.drop(*CUSTOMER_COLUMNS).distinct(), "restated-lines")
        self._master.replace(unchanged.unionByName(join_customers(lines, customers)))
        self._customers.replace(customers)
        return True

    def changes(self) -> DataFrame:
        """Compare baseline and current row count, revenue and mean LTV by month and channel."""
        before = self._first_totals.read()
        after = _aggregate_by_month_and_channel(self.read())
        return before.join(after, _GROUP_KEYS, "full").select(
            *_GROUP_KEYS,
            or_zero(before["rows"]).alias("rows_before"),
            or_zero(after["rows"]).alias("rows_after"),
            or_zero(before["revenue"]).alias("revenue_before"),
            or_zero(after["revenue"]).alias("revenue_after"),
            before["avg_ltv"].alias("avg_ltv_before"),
            after["avg_ltv"].alias("avg_ltv_after"),
        )
