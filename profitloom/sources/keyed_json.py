"""Parsing of customer profile exports: JSON files that map profile keys to profile documents."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    expr,
    lit,
    map_entries,
    map_values,
    max_by,
    posexplode_outer,
    struct,
    to_json,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, VariantType

from profitloom.functions.dates import day_of, parse_timestamp
from profitloom.functions.documents import (
    unwrap_document,
    has_type_mismatches,
    first_chars_at_paths,
    parse_json_envelope,
    build_schema_from_paths,
    mark_json_strings,
)
from profitloom.functions.numbers import to_number, to_whole_number
from profitloom.operators.columns import with_column_evaluated_once
from profitloom.operators.sizing import repartition_if_small


def _is_locked(flag: Column) -> Column:
    """Fail closed: treat a profile as locked unless the flag is false or absent."""
    return coalesce(to_json(flag) != "false", lit(False))


def _is_fraud(flag: Column) -> Column:
    return to_json(flag).eqNullSafe("true")


class _Attribute(NamedTuple):
    path: str
    convert: Callable[[Column], Column] = lambda value: value
    stored_as: DataType = StringType()


# The JSON path of each profile attribute. Numbers are read as strings first, as they are often
# quoted. The lock is read as a variant, the only type that distinguishes an explicit null from a
# missing field.
_FRAUD_LOCK = "financial_metrics_v2.risk_factors.fraud_lock"
PROFILE_ATTRIBUTES = {
    "last_login_ip": _Attribute("sys_meta.last_login_ip"),
    "macro_region": _Attribute("account_details.geo_segmentation.macro_region"),
    "micro_zone": _Attribute("account_details.geo_segmentation.micro_zone"),
    "primary_goal": _Attribute("account_details.preferences.primary_goal"),
    "secondary_goals": _Attribute(
        "account_details.preferences.secondary_goals",
        array_compact,
        ArrayType(StringType()),
    ),
    "acq_channel": _Attribute("acquisition_telemetry.source.utm_medium"),
    "click_id": _Attribute("acquisition_telemetry.source.click_id"),
    "device": _Attribute("acquisition_telemetry.hardware.primary_device"),
    "loyalty_tier": _Attribute("financial_metrics_v2.status.tier"),
    "reward_points": _Attribute(
        "financial_metrics_v2.status.reward_points", to_whole_number
    ),
    "projected_ltv": _Attribute(
        "financial_metrics_v2.projected_ltv_at_signup_usd", to_number
    ),
    "last_model_update": _Attribute(
        "financial_metrics_v2.last_model_update",
        lambda text: day_of(parse_timestamp(text)),
    ),
    "return_rate_pct": _Attribute(
        "financial_metrics_v2.risk_factors.return_rate_pct", to_number
    ),
    "is_locked": _Attribute(_FRAUD_LOCK, _is_locked, VariantType()),
    "is_fraud": _Attribute(_FRAUD_LOCK, _is_fraud, VariantType()),
}


def _container(item: _Attribute) -> tuple[str, str]:
    """Return the path and opening bracket of the innermost object or array an attribute needs."""
    if isinstance(item.stored_as, ArrayType):
        return item.path, "["
    return item.path.rpartition(".")[0], "{"


def flatten_profiles(
    profiles: DataFrame, *attributes: str, **aliases: str
) -> DataFrame:
    """Replace ``profile_json`` with the given `PROFILE_ATTRIBUTES`; alias as ``name="attribute"``.

    Each document is parsed once, and only along the requested paths. An attribute is null if it
    is missing or invalid, or if one of its parents or the document itself is not a JSON object.
    """
    names = {attribute: attribute for attribute in attributes} | aliases
    requested = {
        name: PROFILE_ATTRIBUTES[attribute] for name, attribute in names.items()
    }
    schema = build_schema_from_paths(
        {item.path: item.stored_as for item in requested.values()}
    )
    profiles = repartition_if_small(profiles, "profile_key")
    parsed = with_column_evaluated_once(
        profiles, "_parsed", parse_json_envelope("profile_json", schema)
    )
    # The parser skips values of the wrong type, so a duplicate key would keep its earlier value.
    containers = dict(map(_container, requested.values()))
    first_chars = when(
        has_type_mismatches(col("_parsed")),
        first_chars_at_paths("profile_json", list(containers)),
    )
    documents = with_column_evaluated_once(parsed, "_openings", first_chars)
    documents = documents.withColumn("_profile", unwrap_document(col("_parsed")))

    def extract_attribute(item: _Attribute) -> Column:
        path, bracket = _container(item)
        first_char = f"_openings[{list(containers).index(path)}]"
        is_valid_container = f"_openings IS NULL OR {first_char} = '{bracket}'"
        return item.convert(
            expr(f"CASE WHEN {is_valid_container} THEN _profile.{item.path} END")
        )

    columns = {name: extract_attribute(item) for name, item in requested.items()}
    return documents.withColumns(columns).drop(
        "profile_json", "_parsed", "_openings", "_profile"
    )


def explode_entries(files: DataFrame) -> DataFrame:
    """Explode ``file_text`` into one row per entry: ``entry_no``, ``profile_key``, ``profile_json``.

    Duplicate keys produce separate rows, and a non-object value produces a null profile. A file
    that isn't one complete JSON object produces a single row with a ``problem``.
    """
    # Entries are parsed as strings, so a second parse is needed to distinguish an object from a
    # string that contains JSON.
    entries_type = MapType(StringType(), StringType())
    parsed = files
    for name, text in (
        ("_plain", "file_text"),
        ("_marked", mark_json_strings("file_text")),
    ):
        parsed = with_column_evaluated_once(
            parsed, name, parse_json_envelope(text, entries_type)
        )
    plain_map = unwrap_document(col("_plain"))
    marked_map = unwrap_document(col("_marked"))
    entries = zip_with(
        map_entries(plain_map),
        map_values(marked_map),
        lambda entry, marked: entry.withField(
            "value", when(marked.startswith("{"), entry["value"])
        ),
    )
    passthrough_columns = [name for name in files.columns if name != "file_text"]
    problem = when(plain_map.isNull(), "no complete JSON object").alias("problem")
    exploded = parsed.select(
        *passthrough_columns,
        problem,
        posexplode_outer(entries).alias("entry_no", "entry"),
    )
    return exploded.filter("problem IS NOT NULL OR entry IS NOT NULL").select(
        *passthrough_columns,
        "problem",
        "entry_no",
        col("entry.key").alias("profile_key"),
        col("entry.value").alias("profile_json"),
    )


def latest_entries(
    entries: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``order_by`` values."""
    value_columns = [name for name in entries.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by))
    return entries.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")
