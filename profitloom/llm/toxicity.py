"""Train the toxicity classifier on a bounded sample and score a corpus with it."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    col,
    octet_length,
    regexp_replace,
    xxhash64,
)

from profitloom.llm.batches import rebatch_by_size
from profitloom.llm.corpus import text_or_empty
from profitloom.llm.toxicity_model import ToxicityModel, TrainingConfig, fit
from profitloom.storage.workspace import materialize, temporary_tables

DEFAULT_THRESHOLD = 0.3

_CHUNK_BYTES = 8 * 2**20
_SPACE_BETWEEN_SINGLE_LETTERS = r" (?=\pL(?!\pL))(?<=(?<!\pL)\pL )"


def _collapse_spaced_letters() -> Column:
    """Remove the spaces inside spaced-out words such as ``i d i o t``."""
    return regexp_replace(text_or_empty(), _SPACE_BETWEEN_SINGLE_LETTERS, "")


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    max_examples: int = 5000,
    max_bytes: int = 12 * 2**20,
) -> ToxicityModel:
    """Fit a model to the documents or sentences that ``labels`` marks with ``toxic`` 1 or 0.

    The model is fitted on the driver, on a sample of at most ``max_examples`` labelled ids and
    ``max_bytes`` of untruncated text. Sampling is hash-based, so it doesn't depend on row order.
    Labels with a null id or any other value are ignored. An id or text that is labelled more than
    once is deduplicated to one example, which is toxic if any of its labels is.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        bool_or(col("toxic").cast("int") == 1).alias("toxic")
    )
    sampled_labels = broadcast(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = labelled.groupBy(_collapse_spaced_letters().alias("text")).agg(
        bool_or("toxic").alias("toxic")
    )
    with temporary_tables(docs.sparkSession):
        examples = materialize(
            examples.withColumn("draw", xxhash64("text")), "examples"
        )
        sizes = (
            examples.select("draw", octet_length("text"))
            .orderBy("draw")
            .take(max_examples)
        )
        selected_hashes, remaining_bytes = [], max_bytes
        for text_hash, size in sizes:
            if size <= remaining_bytes:
                selected_hashes.append(text_hash)
                remaining_bytes -= size
        sample_keys = docs.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(selected_hashes, pa.int64())})
        )
        sample = (
            examples.join(broadcast(sample_keys), "draw", "semi")
            .toArrow()
            .sort_by("draw")
        )
    return fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy().astype(bool), config
    )


def _score(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_size(
            [pa.record_batch({"text": texts})], "text", _CHUNK_BYTES
        )
        return pa.array(
            np.concatenate([[], *(model.score(batch["text"]) for batch in batches)])
        )

    return toxicity(_collapse_spaced_letters())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= threshold) per row.

    The score depends only on the text, and is that of its most toxic sentence regardless of length.
    Texts that are null, empty or have no letters score 0. Null ids and duplicate rows are kept.
    Other columns are ignored, and empty input gives an empty result. No shuffle is required.
    """
    scored = docs.select("doc_id", _score(model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the rows that `score_toxicity` predicts to be clean, with their columns unchanged."""
    return docs.filter(_score(model) < threshold)
