"""Document schema conventions and helpers shared by all operators.

A document table has an integer ``doc_id`` and a ``text``. Both are nullable, and ids and entire
rows may be duplicated. Operators work on a projection of those two columns and join their results
back, so other columns pass through regardless of their names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)

# doc_id alone is not a unique key: the same id can appear with different texts.
DOC_KEY_COLUMNS = ["doc_id", "version"]

# A non-null equivalent of the document key, since nulls never match in a join.
_JOIN_KEYS = ["seniority", "version"]

MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def doc_sort_key() -> Column:
    """Return the sort key for keep-first rules: ``doc_id`` ascending, nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))


def doc_key_exprs() -> list[Column]:
    """Return the expressions that compute `DOC_KEY_COLUMNS` for an input row."""
    doc_id = col("doc_id").cast("long")
    return [doc_id.alias("doc_id"), xxhash64("text", doc_id.isNull()).alias("version")]


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``version`` and ``text``, treating null text as empty."""
    return docs.select(*doc_key_exprs(), text_or_empty().alias("text"))


def _join_key_exprs() -> list[Column]:
    return [doc_sort_key().alias("seniority"), doc_key_exprs()[1]]


def _with_sort_key(df: DataFrame) -> DataFrame:
    return df.withColumn("seniority", doc_sort_key())


def with_texts(attributes: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto rows keyed by `DOC_KEY_COLUMNS`, deduplicating the documents first."""
    texts = docs.select(
        *_join_key_exprs(), text_or_empty().alias("text")
    ).dropDuplicates(_JOIN_KEYS)
    return texts.join(_with_sort_key(attributes), _JOIN_KEYS).drop("seniority")


def join_doc_attributes(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct and left-join ``attributes`` by `DOC_KEY_COLUMNS`."""
    rows = docs.select(struct("*").alias("row"), *_join_key_exprs())
    return rows.join(
        _with_sort_key(attributes).drop("doc_id"), _JOIN_KEYS, "left"
    ).drop(*_JOIN_KEYS)


def apply_text_edits(edited: DataFrame, changed: Column) -> DataFrame:
    """Unpack the documents in ``row``, replacing their text with ``text`` where ``changed``.

    Updates ``n_chars`` if present, and drops documents whose edited text is empty or whitespace.
    """
    schema = edited.schema["row"].dataType
    row = col("row").withField("text", col("text"))
    if "n_chars" in schema.names:
        row = row.withField("n_chars", length("text").cast(schema["n_chars"].dataType))
    updated = edited.select(
        when(changed, row).otherwise(col("row")).alias("row"), changed
    )
    # Drop rows with a generator: a filter would be pushed below the edit and evaluate it twice.
    should_keep = ~col("changed") | col("row.text").rlike(r"\S")
    return updated.toDF("row", "changed").select(
        inline(when(should_keep, array("row")))
    )


def select_unique_docs(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return one document row for each `DOC_KEY_COLUMNS` key in ``keys_to_keep``.

    Among rows with the same id and text, the one whose JSON sorts first is kept. Partial
    aggregation ensures that a heavily duplicated row is shuffled only once per task.
    """
    row = struct("*")
    tiebreaker = to_json(row.withField("text", lit("")))
    rows = docs.select(
        *_join_key_exprs(), row.alias("row"), tiebreaker.alias("details")
    )
    deduplicated = rows.groupBy(*_JOIN_KEYS).agg(min_by("row", "details").alias("row"))
    return deduplicated.join(_with_sort_key(keys_to_keep), _JOIN_KEYS, "semi").select(
        "row.*"
    )
