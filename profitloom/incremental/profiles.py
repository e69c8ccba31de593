"""A customer table that keeps the latest exported version of each profile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from profitloom.sources.file_sets import skip_bad_files
from profitloom.sources.keyed_json import flatten_profiles, explode_entries
from profitloom.storage.files import join_path
from profitloom.storage.state import StateTable
from profitloom.storage.workspace import temporary_tables

ATTRIBUTES = ("acq_channel", "loyalty_tier", "projected_ltv", "is_locked")

# Sort keys that order a profile's versions by recency. The original has nulls, which sort first.
_RECENCY_COLUMNS = {
    "exported_at": "timestamp_ntz",
    "file_name": "string",
    "entry_no": "int",
}


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_version = F.max(struct(*_RECENCY_COLUMNS, *ATTRIBUTES))
    latest_df = versions.groupBy("profile_key").agg(
        bool_or("is_original").alias("is_original"), latest_version.alias("newest")
    )
    return latest_df.select("profile_key", "is_original", "newest.*")


class StoredProfiles:
    """One row per profile key, with the `ATTRIBUTES` of its latest version.

    Each row records its source export, so merges are idempotent and order-independent: an older
    version never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._reports = join_path(path, "reports")
        self._table = StateTable(
            spark, join_path(path, "profiles"), _get_latest_versions
        )

    def is_new(self) -> bool:
        """Return True if nothing has been stored yet."""
        return self._table.next_batch() == 0

    def stale_folders(self) -> list[str]:
        """List directories of superseded versions, which can be deleted once they have no readers."""
        return self._table.stale_folders()

    def read(self) -> DataFrame:
        """Read the current profiles, each with its change type and source file."""
        change_kind = (
            when(col("file_name").isNull(), "unchanged")
            .when(col("is_original"), "updated")
            .otherwise("inserted")
        )
        return self._table.read().select(
            "profile_key",
            change_kind.alias("change_kind"),
            col("file_name").alias("source_file"),
            *ATTRIBUTES,
        )

    def store_originals(self, profiles_df: DataFrame) -> None:
        """Store the initial profile snapshot that later exports are applied to."""
        null_recency_cols = {
            name: lit(None).cast(dtype) for name, dtype in _RECENCY_COLUMNS.items()
        }
        originals_df = flatten_profiles(profiles_df, *ATTRIBUTES).withColumn(
            "is_original", lit(True)
        )
        self._table.merge(
            originals_df.withColumns(null_recency_cols), self._table.next_batch()
        )

    def merge_exports(self, exports_df: DataFrame) -> None:
        """Upsert exports. Incomplete files are skipped entirely and listed under ``reports``."""
        batch_id = self._table.next_batch()
        with temporary_tables(self._spark):
            entries_df = flatten_profiles(explode_entries(exports_df), *ATTRIBUTES)
            entries_df = skip_bad_files(entries_df, f"merge_{batch_id}", self._reports)
            changes_df = _get_latest_versions(
                entries_df.withColumn("is_original", lit(False))
            )
            self._table.merge(changes_df, batch_id)
