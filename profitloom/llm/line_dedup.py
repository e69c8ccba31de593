"""Fuzzy line deduplication by edit distance, using only built-in Spark functions.

Exact duplicates are collapsed first. Distinct lines are joined on their segment keys, and only
lines whose keys collide are re-read for verification. For hot keys, lines are compared with earlier
lines in rounds of increasing size and excluded after their first match, which avoids generating all
pairs in a large near-duplicate cluster. Each round is partitioned into tiles of bounded size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from profitloom.llm.corpus import (
    DOC_KEY_COLUMNS,
    join_doc_attributes,
    select_keyed_text,
    apply_text_edits,
    doc_sort_key,
    with_texts,
)
from profitloom.llm.edit_distance import (
    bounded_edit_distance,
    character_counts,
    may_be_within_distance,
    segment_keys,
)
from profitloom.operators.columns import with_column_evaluated_once
from profitloom.operators.joins import lookup
from profitloom.operators.ranking import rank_all
from profitloom.operators.sizing import shuffle_partitions
from profitloom.storage.workspace import materialize, temporary_tables

_TILE_KEYS = ["key", "row", "column"]
_CELL_SIZE = 1024
_CROWDED_ABOVE = 128
_FIRST_WAVE = 32
_ROUND_GROWTH_FACTOR = 8


def _place() -> Column:
    """Return the sort key that orders lines across the corpus."""
    return struct(doc_sort_key().alias("seniority"), *DOC_KEY_COLUMNS, "number")


def _extract_line_occurrences(
    docs: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return the ``number``, ``digest`` and segment ``keys`` of every non-blank line."""
    numbered = posexplode(split("text", "\n")).alias("number", "line")
    lines = (
        select_keyed_text(docs)
        .select(*DOC_KEY_COLUMNS, numbered)
        .filter(col("line").rlike(r"\S"))
    )
    line, length = col("line"), col("length")
    keys = when(length >= min_length, segment_keys(line, length, max_edits))
    return lines.withColumn("length", F.length(line)).select(
        *DOC_KEY_COLUMNS, "number", md5(line).alias("digest"), keys.alias("keys")
    )


def _find_candidate_lines(
    lines: DataFrame, docs: DataFrame, max_edits: int
) -> DataFrame:
    """Return distinct lines that share a key with another line, with their text and shared keys."""
    keys = posexplode("keys").alias("position", "key")
    entries = lines.select(
        "first.doc_id", "first.version", "first.number", keys
    ).select(
        *DOC_KEY_COLUMNS,
        "number",
        "key",
        (col("position") <= max_edits).alias("indexed"),
    )
    buckets = entries.groupBy("key").agg(
        count("*").alias("size"), F.max("indexed").alias("hit")
    )
    shared_keys = materialize(
        buckets.filter("size > 1 AND hit").drop("hit"), "shared-segments"
    )
    colliding = lookup(
        entries, shared_keys, "key", spread_by=[*DOC_KEY_COLUMNS, "number"], how="inner"
    )
    by_line = colliding.repartition(*DOC_KEY_COLUMNS).groupBy(
        *DOC_KEY_COLUMNS, "number"
    )
    by_line = by_line.agg(collect_list(struct("key", "indexed", "size")).alias("keys"))
    by_document = by_line.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_list(struct("number", "keys")).alias("wanted")
    )
    split_docs = with_texts(by_document, docs).withColumn("lines", split("text", "\n"))
    candidates = transform(
        "wanted", lambda x: x.withField("line", col("lines")[x["number"]])
    )
    return split_docs.select(*DOC_KEY_COLUMNS, inline(candidates)).select(
        _place().alias("place"),
        "line",
        F.length("line").alias("length"),
        character_counts(col("line")).alias("counts"),
        "keys",
    )


def _build_bucket_entries(
    lines: DataFrame, docs: DataFrame, max_edits: int
) -> DataFrame:
    """Return one row per candidate line and shared ``key``, with that key's bucket ``size``."""
    candidates = materialize(
        _find_candidate_lines(lines, docs, max_edits), "suspect-lines"
    )
    return candidates.select("place", "line", "length", "counts", inline("keys"))


def _find_similar_pairs(
    queries: DataFrame,
    candidates: DataFrame,
    max_edits: int,
    at_most: tuple = (None, None),
) -> DataFrame:
    """Return pairs of a ``later`` query and an ``earlier`` candidate within ``max_edits`` edits.

    ``at_most`` gives optional upper bounds on the number of queries and candidates per key, which
    keep the tile grid small.
    """
    num_rows, num_columns = (
        ceil(least("size", lit(bound)) / _CELL_SIZE) for bound in at_most
    )
    entry = struct("place", "line", "length", "counts", "indexed")
    salt = xxhash64("place")
    all_rows, all_columns = (
        explode(sequence(lit(0), n - 1)) for n in (num_rows, num_columns)
    )
    later = queries.select("key", pmod(salt, num_rows), all_columns, entry).toDF(
        *_TILE_KEYS, "new"
    )
    earlier = candidates.select("key", all_rows, pmod(salt, num_columns), entry).toDF(
        *_TILE_KEYS, "old"
    )

    new, old = col("new"), col("old")
    length_diff = new["length"] - old["length"]
    pairs = later.join(earlier, _TILE_KEYS).filter(
        may_be_within_distance(
            new["counts"], old["counts"], F.abs(length_diff), max_edits
        )
        & when(length_diff >= 0, old["indexed"]).otherwise(new["indexed"])
        & (new["place"] > old["place"])
    )
    pairs = pairs.select("new.place", "old.place", "new.line", "old.line")
    pairs = pairs.toDF("later", "earlier", "line", "other")
    # Verification is expensive relative to the data size, so partitions must not be coalesced.
    distinct_pairs = pairs.repartition(
        shuffle_partitions(pairs), "later", "earlier"
    ).distinct()
    distance = bounded_edit_distance(col("line"), col("other"), max_edits)
    verified = with_column_evaluated_once(distinct_pairs, "distance", distance).filter(
        col("distance") <= max_edits
    )
    return verified.select("later", "earlier", md5("line").alias("digest"), "distance")


def _select_first_matches(pairs: DataFrame) -> DataFrame:
    source = F.min(struct("earlier", "distance")).alias("source")
    matches = pairs.groupBy(col("later").alias("place"), "digest").agg(source)
    return materialize(matches, "line-matches")


def _match_earlier_lines(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return each near-duplicate line's ``place``, ``digest`` and one earlier ``source`` line."""
    small_buckets = entries.filter(col("size") <= _CROWDED_ABOVE)
    matches = _select_first_matches(
        _find_similar_pairs(small_buckets, small_buckets, max_edits)
    )
    hot_buckets = entries.filter(col("size") > _CROWDED_ABOVE)
    if hot_buckets.isEmpty():
        return matches

    ranked = rank_all(hot_buckets, ["key", "place"], "rank").rows
    min_ranks = ranked.groupBy("key").agg(F.min("rank").alias("base"))
    hot_buckets = lookup(ranked, min_ranks, "key", spread_by=["rank"])
    hot_buckets = materialize(
        hot_buckets.withColumn("turn", col("rank") - col("base")), "crowds"
    )
    start, stop = 0, _FIRST_WAVE
    while True:
        unmatched = hot_buckets.filter(col("turn") > start).join(
            matches, "place", "anti"
        )
        if not (
            max_per_key := unmatched.groupBy("key")
            .count()
            .agg(F.max("count"))
            .first()[0]
        ):
            return matches
        candidates = hot_buckets.filter(col("turn").between(start, stop - 1))
        round_pairs = _find_similar_pairs(
            unmatched, candidates, max_edits, at_most=(max_per_key, stop - start)
        )
        matches = matches.union(_select_first_matches(round_pairs))
        start, stop = stop, stop * _ROUND_GROWTH_FACTOR


def _extract_distinct_lines(
    docs: DataFrame, max_edits: int, min_length: int
) -> tuple[DataFrame, DataFrame]:
    if not 0 <= max_edits < min_length:
        raise ValueError("max_edits must be at least 0 and less than min_length")
    occurrences = materialize(
        _extract_line_occurrences(docs, max_edits, min_length), "lines"
    )
    lines = occurrences.groupBy("digest").agg(
        F.min(_place()).alias("first"),
        count("*").alias("copies"),
        any_value("keys").alias("keys"),
    )
    return occurrences.drop("keys"), materialize(lines, "distinct-lines")


def find_similar_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 10
) -> DataFrame:
    """Return all pairs of distinct lines that `find_duplicate_lines` treats as near duplicates.

    Each line is identified by its first occurrence: ``doc_id`` and ``line`` for the later line,
    and ``source_doc_id`` and ``source_line`` for the earlier. ``distance`` is their edit distance.
    """
    with temporary_tables(docs.sparkSession) as persist_result:
        _, lines = _extract_distinct_lines(docs, max_edits, min_length)
        entries = _build_bucket_entries(lines, docs, max_edits)
        pairs = _find_similar_pairs(entries, entries, max_edits).select(
            "later.doc_id",
            "later.number",
            "earlier.doc_id",
            "earlier.number",
            "distance",
        )
        output_columns = ("doc_id", "line", "source_doc_id", "source_line", "distance")
        return persist_result(pairs.toDF(*output_columns), "pairs")


def _find_lines_to_remove(
    docs: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    with temporary_tables(docs.sparkSession) as persist_result:
        occurrences, lines = _extract_distinct_lines(docs, max_edits, min_length)
        near_matches = _match_earlier_lines(
            _build_bucket_entries(lines, docs, max_edits), max_edits
        ).select("digest", "source.*")
        exact_matches = lines.filter("copies > 1").select("digest", "first", lit(0))
        earliest = F.min(struct("earlier", "distance")).alias("source")
        sources = materialize(
            near_matches.union(exact_matches).groupBy("digest").agg(earliest),
            "line-sources",
        )
        duplicates = lookup(
            occurrences,
            sources,
            "digest",
            spread_by=[*DOC_KEY_COLUMNS, "number"],
            how="inner",
        )
        removal = struct(
            col("number").alias("line"),
            col("source.earlier.doc_id").alias("source_doc_id"),
            col("source.earlier.number").alias("source_line"),
            "source.distance",
        )
        by_document = duplicates.filter(_place() > col("source.earlier")).groupBy(
            *DOC_KEY_COLUMNS
        )
        removed = sort_array(collect_set(removal)).alias("removed")
        return persist_result(by_document.agg(removed), "removals")


def _apply_line_removals(docs: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    joined = join_doc_attributes(
        docs, _find_lines_to_remove(docs, max_edits, min_length)
    )
    has_removals = col("removed").isNotNull()
    lines = col("lines")
    retained_indices = array_except(
        sequence(lit(0), size(lines) - 1), col("removed.line")
    )
    deduplicated_text = array_join(
        transform(retained_indices, lambda i: lines[i]), "\n"
    )
    return joined.withColumn(
        "lines", when(has_removals, split("row.text", "\n"))
    ).select(
        "row",
        when(has_removals, deduplicated_text).otherwise(col("row.text")).alias("text"),
        coalesce("removed", array()).alias("removed"),
    )


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 10
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``removed_lines`` and ``removed`` list.

    A line is removed if an earlier line in the corpus, ordered by id and then position, is within
    ``max_edits`` insertions, deletions and substitutions. Lines shorter than ``min_length``
    characters must match exactly, since a few edits can produce a different word. Each entry of
    ``removed`` contains the zero-based ``line``, and the ``source_doc_id``, ``source_line`` and
    ``distance`` of an earlier matching line.

    Blank lines are preserved, so null and empty texts are unchanged. Long lines are compared in
    full. Null ids sort last, and texts that share an id are ordered by their hash. Duplicate rows
    are all returned with the same edits. Other columns are ignored; empty input gives empty output.
    """
    removed_count = size("removed").alias("removed_lines")
    return _apply_line_removals(docs, max_edits, min_length).select(
        "row.doc_id", "text", removed_count, "removed"
    )


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 10
) -> DataFrame:
    """Remove lines found by `find_duplicate_lines`, keeping all columns; see `apply_text_edits`."""
    return apply_text_edits(
        _apply_line_removals(docs, max_edits, min_length), size("removed") > 0
    )
