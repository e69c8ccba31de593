"""Exact and normalized join keys for matching profile keys to ledger customer ids."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_substr, replace

from profitloom.functions import ColumnOrName
from profitloom.functions.text import strip_to_null

# The profile store's key prefix and the canonical customer id format.
PROFILE_KEY_PREFIX = "usr_profile_"
CUSTOMER_ID_PATTERN = "CUST-[0-9]+"


def customer_id_of_key(profile_key: ColumnOrName) -> Column:
    """Return the exact customer id by removing the store's prefix from a profile key."""
    return replace(profile_key, lit(PROFILE_KEY_PREFIX), lit(""))


def normalize_customer_id(text: ColumnOrName) -> Column:
    """Extract the canonical customer id, falling back to the stripped text."""
    return coalesce(regexp_substr(text, lit(CUSTOMER_ID_PATTERN)), strip_to_null(text))
