"""Incremental cohort retention, maintained without rescanning historical orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
)

from profitloom.customers.retention import (
    COHORT_KEYS,
    collect_active_months,
    count_active_by_cohort,
    with_retention,
)
from profitloom.storage.files import join_path
from profitloom.storage.state import StateTable
from profitloom.storage.workspace import materialize, temporary_tables


def _merge_active_months(activity: DataFrame) -> DataFrame:
    months = array_distinct(flatten(collect_list("months")))
    return activity.groupBy("customer_id").agg(months.alias("months"))


def _sum_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy(*COHORT_KEYS).agg(
        F.sum("customers_active").alias("customers_active")
    )
    return with_retention(totals.filter(col("customers_active") != 0))


class StoredRetention:
    """Persisted state for the retention table and each customer's active months.

    A batch affects only the customers it contains: their previous contributions are retracted and
    their new ones added. This also handles late-arriving order lines that move a customer to an
    earlier cohort.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._activity = StateTable(
            spark, join_path(path, "activity"), _merge_active_months
        )
        self._table = StateTable(
            spark, join_path(path, "retention"), _sum_counts, max_changes=0
        )

    def stale_folders(self) -> list[str]:
        """List the folders of superseded versions, safe to delete once they have no readers."""
        return self._activity.stale_folders() + self._table.stale_folders()

    def read(self) -> DataFrame:
        """Return the retention table as of the latest batch."""
        return self._table.read()

    def apply(self, lines: DataFrame) -> None:
        """Apply a batch of valid order lines. Idempotent: reapplied lines have no effect."""
        batch_id = self._activity.next_batch()
        with temporary_tables(self._spark):
            incoming = materialize(collect_active_months(lines), "arrived-activity")
            if batch_id == 0:
                changed, deltas = incoming, count_active_by_cohort(incoming)
            else:
                changed = materialize(
                    self._changed_customers(incoming), "changed-activity"
                )
                retractions = count_active_by_cohort(
                    changed.select(col("known").alias("months"))
                )
                deltas = count_active_by_cohort(changed).unionByName(
                    retractions.withColumn("customers_active", -col("customers_active"))
                )
            self._table.merge(_sum_counts(deltas), batch_id)
            # Commit the activity last: until it is written, a retry reuses the same batch id.
            self._activity.merge(changed.select("customer_id", "months"), batch_id)

    def _changed_customers(self, incoming: DataFrame) -> DataFrame:
        """Return the customers with a new active month.

        ``months`` holds all their active months, and ``known`` the previously stored ones.
        """
        stored = self._activity.read(keys=incoming.select("customer_id"))
        joined = incoming.join(
            stored.withColumnRenamed("months", "known"), "customer_id", "left"
        )
        merged = joined.withColumn(
            "months", coalesce(array_union("months", "known"), "months")
        )
        return merged.filter(~array_size("months").eqNullSafe(array_size("known")))
