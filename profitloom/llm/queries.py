"""Queries that run the operators on the tables in a corpus directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from profitloom.llm import byte_bpe
from profitloom.llm.exact_dedup import find_exact_duplicates
from profitloom.llm.line_dedup import find_duplicate_lines
from profitloom.llm.packing import tokenize_into_segments, pack_segments
from profitloom.llm.simhash import find_near_duplicates
from profitloom.llm.substring_dedup import find_duplicate_passages
from profitloom.llm.token_files import read_token_files, write_token_files
from profitloom.llm.tokenization import resolve_tokenizer_path
from profitloom.llm.top_k import quantize, top_k_search
from profitloom.llm.toxicity import score_toxicity, train_toxicity
from profitloom.llm.toxicity_model import ToxicityModel
from profitloom.storage.files import join_path
from profitloom.storage.workspace import new_folder

SEQUENCE_TOKENS = 2048


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th id, excluding self-matches."""
    vector = quantize(col("embedding"), 1024).alias("vector")
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(col("vec_id") % 100 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k_search(vectors, queries, k=10, skip_own=True)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return find_exact_duplicates(_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(
        _table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    return find_duplicate_passages(_table(spark, data_dir, "documents"))


def lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within two edits of an earlier line in the corpus."""
    return find_duplicate_lines(_table(spark, data_dir, "documents"), max_edits=2)


def _is_holdout() -> Column:
    """Return a predicate selecting the 25% of documents held out for classifier evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the holdout set."""
    labels = _table(spark, data_dir, "labels").filter(~_is_holdout())
    return train_toxicity(_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is in the holdout set."""
    scored = score_toxicity(
        _table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks_path = resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    return byte_bpe.round_trip(_table(spark, data_dir, "documents"), ranks_path).select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's position and checksum."""
    token_dir = output_dir or new_folder(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_token_files(
        _table(spark, data_dir, "documents"), token_dir, tokenizer_path, end_id=2
    )
    stored = read_token_files(spark, token_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document segment's sequence and offset, with a checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    segments = tokenize_into_segments(
        docs, tokenizer_path, end_id=0, capacity=SEQUENCE_TOKENS
    )
    return pack_segments(
        segments.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run `build_sequence_layout` on the whole corpus."""
    return build_sequence_layout(_table(spark, data_dir, "documents"), tokenizer_dir)
