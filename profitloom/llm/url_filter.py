"""Classify captured URLs against blocklists and allowlists as of each fetch date.

An entry has a ``list_name``, a ``pattern``, an ``action`` and an effective date, ``dated``. A
pattern is a domain, which also matches its subdomains, and optionally whole leading path segments:
``example.com/ads`` matches ``https://m.example.com/ads/1?x`` but not ``example.com/adsl``. Hosts
are case-insensitive, and schemes, credentials, ports, queries and fragments are ignored.
Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    lag,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    trim,
    when,
)

from profitloom.operators.joins import lookup
from profitloom.storage.workspace import materialize, temporary_tables

# Entry actions in ascending order of precedence, used to resolve same-day conflicts.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)"


def _host_labels(url: Column) -> Column:
    return array_remove(split(lower(regexp_extract(url, _URL_PATTERN, 1)), r"\."), "")


def _path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _url_pattern(labels: Column, segments: Column) -> Column:
    return when(size(labels) > 0, concat_ws("/", array_join(labels, "."), segments))


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_until`` per rule.

    An entry is valid from its date (inclusive) until the date of the list's next different entry
    for the pattern (exclusive); the last one is open-ended. Entries without a host, a parseable
    date or one of the `ACTIONS` are ignored. A null list name is treated as a separate list.
    """
    pattern = col("pattern")
    actions = lit(list(ACTIONS))
    normalized = entries.select(
        col("list_name").cast("string"),
        _url_pattern(_host_labels(pattern), _path_segments(pattern)).alias("pattern"),
        col("dated").try_cast("date").alias("valid_from"),
        array_position(actions, lower(trim("action"))).cast("int").alias("strength"),
    )
    valid_entries = normalized.dropna(subset=["pattern", "valid_from"]).filter(
        "strength > 0"
    )
    # Keep one row per day to bound the window partition size, however often a pattern is reported.
    daily = valid_entries.groupBy("list_name", "pattern", "valid_from").agg(
        element_at(actions, F.max("strength")).alias("action")
    )
    history_window = Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    flagged = daily.withColumn(
        "repeats", lag("action").over(history_window).eqNullSafe(col("action"))
    )
    next_change = lead("valid_from").over(history_window)
    changes = flagged.filter("NOT repeats").withColumn("valid_until", next_change)
    return changes.filter(col("action") != "remove").select(
        "list_name", "pattern", "action", "valid_from", "valid_until"
    )


def _match_rules(visits: DataFrame, intervals: DataFrame, max_labels: int) -> DataFrame:
    """Find the highest-priority rule, if any, for each ``visit`` with an as-of join on pattern."""
    url = col("target")
    labels = col("labels")
    segments = col("segments")
    parsed = visits.select(
        "visit",
        "day",
        _host_labels(url).alias("labels"),
        _path_segments(url).alias("segments"),
    )
    with_host_depth = parsed.withColumn(
        "host_depth", explode(sequence(lit(1), least(size(labels), lit(max_labels))))
    )
    with_path_depth = with_host_depth.withColumn(
        "path_depth", explode(sequence(lit(0), size(segments)))
    )
    host = F.slice(labels, -col("host_depth"), col("host_depth"))
    pattern = _url_pattern(host, F.slice(segments, 1, col("path_depth"))).alias(
        "pattern"
    )
    candidates = with_path_depth.select(
        "visit", "day", "host_depth", "path_depth", pattern
    )

    matched = lookup(candidates, intervals, "pattern", spread_by=["visit"], how="inner")
    active = matched.filter(
        "day >= valid_from AND (valid_until IS NULL OR day < valid_until)"
    )
    rule = struct(
        "host_depth", "path_depth", "action", "list_name", "pattern", "valid_from"
    )
    return active.groupBy("visit").agg(F.max(rule).alias("ruling"))


def _with_verdicts(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each capture as a ``row`` struct with its ``verdict`` and matched rule, ``ruling``."""
    with temporary_tables(captures.sparkSession) as materialize_result:
        intervals = materialize(build_validity_intervals(entries), "listings")
        max_depths = (
            F.max(size(split_fn(col("pattern"))))
            for split_fn in (_host_labels, _path_segments)
        )
        max_labels, max_segments = intervals.agg(*max_depths).first()
        # Same-day captures that no pattern can distinguish share a visit key and are matched once.
        url = col("url")
        day = col("fetched_at").try_cast("date").alias("day")
        target = _url_pattern(
            _host_labels(url), F.slice(_path_segments(url), 1, max_segments or 0)
        )
        rows = captures.select(struct("*").alias("row"), day, target.alias("target"))
        rows = rows.withColumn("visit", concat("day", lit(" "), "target"))
        visits = materialize(rows.drop("row").distinct(), "visits").dropna()
        matched_rules = materialize_result(
            _match_rules(visits, intervals, max_labels or 1), "rulings"
        )
    joined = lookup(
        rows, matched_rules, "visit", spread_by=["row.url", "row.fetched_at"]
    )
    verdict = when(col("visit").isNull(), "invalid").otherwise(col("ruling.action"))
    return joined.withColumn("verdict", coalesce(verdict, lit("unlisted")))


def classify_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each capture's ``url`` against the lists as of its ``fetched_at`` date.

    Adds ``verdict`` (block, allow, unlisted or invalid), ``blocked``, and the ``list_name``,
    ``pattern`` and ``listed_since`` of the matched rule: the active one with the longest
    domain and then the longest path; ties go to block, and then to the last list name. Fetch times
    with a time zone are converted to the session time zone.

    A capture without a host or a parseable timestamp is invalid, and isn't blocked. URLs may have
    any length. Duplicate captures are preserved, and duplicate entries count once. Other columns
    pass through unless an added column has the same name. Without entries, all valid captures are
    unlisted.
    """
    added_columns = {
        "verdict": col("verdict"),
        "blocked": col("verdict") == "block",
        "list_name": col("ruling.list_name"),
        "pattern": col("ruling.pattern"),
        "listed_since": col("ruling.valid_from"),
    }
    input_columns = {
        name: col("row")[name]
        for name in captures.columns
        if name.lower() not in added_columns
    }
    return _with_verdicts(captures, entries).select(
        *(
            column.alias(name)
            for name, column in (input_columns | added_columns).items()
        )
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Keep the captures that `classify_urls` doesn't block, with their columns unchanged."""
    return (
        _with_verdicts(captures, entries)
        .filter(col("verdict") != "block")
        .select("row.*")
    )
