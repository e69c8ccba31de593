"""Helpers and small corpora for the LLM tests. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Sequence
from functools import cache
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

from profitloom.llm.tokenization import resolve_tokenizer_path

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "version",
    "row",
    "identity",
    "node",
    "digest",
    "score",
    "length",
    "keys",
    "a.b",
)


def make_documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, ``n_chars`` and the `CONFLICTING_COLUMNS`."""
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    df = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
    extra_cols = (lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    return df.select("*", length("text").cast("long").alias("n_chars"), *extra_cols)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def checked_document_rows(result_df: DataFrame, docs: DataFrame) -> Counter:
    """Return the (ID, text) multiset, asserting that the schema and other columns are preserved."""
    assert result_df.dtypes == docs.dtypes
    rows = result_df.collect()
    assert all(row[3:] == ("mine",) * len(CONFLICTING_COLUMNS) for row in rows)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    return Counter(row[:2] for row in rows)


def random_text(seed: Hashable, num_words: int) -> str:
    """Generate seeded random text that shares no word sequences with text from other seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=5)) for _ in range(num_words)
    )


def replace_word(text: str, position: int, word: str) -> str:
    """Return the text with the word at ``position`` replaced."""
    words = text.split(" ")
    return " ".join([*words[:position], word, *words[position + 1 :]])


def brute_force_components(
    items: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict[Hashable, frozenset]:
    """Map each item to its connected component by comparing all pairs."""
    components = {item: {item} for item in items}
    for left, right in combinations(list(components), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {item: frozenset(component) for item, component in components.items()}


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return reference token IDs by encoding the whole text with the tokenizers library."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


# Edge-case inputs for tokenizers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "Hello, world. It's 12.5%  or\t\tso,don't   you think?\n\n  Yes \n",
    "ÉTÉ été İstanbul ΟΔΟΣ. 中文 字 😀👍🏽   x  y　 z\x85 \x1c a\x00 b",
    "a <|endoftext|> b<|startoftext|>",
    "'s 'S.'re a.'t ... ,,, x.. y",
]
