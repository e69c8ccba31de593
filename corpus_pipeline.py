"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory. All but the last
preserve the input schema, including extra columns. Empty input produces empty output. Edge cases
are summarized below and documented in full on each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from profitloom.llm.exact_dedup import drop_exact_duplicates
from profitloom.llm.packing import tokenize_into_segments, pack_segments
from profitloom.llm.queries import SEQUENCE_TOKENS, toxicity_model
from profitloom.llm.simhash import drop_near_duplicates
from profitloom.llm.substring_dedup import remove_duplicate_passages
from profitloom.llm.tokenization import resolve_tokenizer_path
from profitloom.llm.toxicity import drop_toxic
from profitloom.storage.files import join_path
from profitloom.storage.workspace import temporary_tables


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Keep null or empty texts."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null counts as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the smallest id. Wordless texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages also found in a document with a smaller id; drop documents this empties."""
    return remove_duplicate_passages(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokenized segments into sequences. A null or empty text yields only the EOS token."""
    segments = tokenize_into_segments(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), 0, SEQUENCE_TOKENS
    )
    return pack_segments(
        segments.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def _materialize_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    """Materialize each stage as Parquet, then delete its intermediate input and temp tables."""
    if not stages:
        return spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    *upstream_stages, (name, stage) = stages
    with temporary_tables(spark) as materialize_result:
        return materialize_result(
            stage(spark, _materialize_stages(spark, sf_dir, upstream_stages), sf_dir),
            name,
        )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, each reading the previous stage's materialized output."""
    return _materialize_stages(spark, sf_dir, STAGES)
