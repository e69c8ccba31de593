"""Tests that each pipeline stage's output feeds the next stage. The toxic text is synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from profitloom.storage.files import join_path, list_names
from profitloom.storage.workspace import shared_folder
from tests.llm.support import (
    make_documents,
    reference_token_ids,
    random_text,
    replace_word,
)

QUOTE = random_text("quote", 60)
LONG = random_text("long", 30_000)
TRAINING_ROWS = [
    (n, random_text(n, 9) if n % 4 else replace_word(random_text(n, 9), 2, "blockhead"))
    for n in range(100, 400)
]
PLANTED_ROWS = [
    *[
        (1, "you blockhead"),
        (2, "An exact copy"),
        (3, "an exact COPY"),
        (3, "an exact COPY"),
    ],
    *[
        (4, LONG),
        (5, replace_word(LONG, 9, "other")),
        (6, f"{random_text(6, 70)} {QUOTE}"),
    ],
    *[
        (7, f"{QUOTE} {random_text(7, 70)}"),
        (8, None),
        (9, ""),
        (None, "a row without an id"),
    ],
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    make_documents(spark, TRAINING_ROWS + PLANTED_ROWS).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in TRAINING_ROWS] + [(4, 0)]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_pipeline_packs_exactly_the_retained_text(spark, corpus_dir):
    scratch_dir = join_path(shared_folder(spark), "profitloom")
    initial_entry_count = len(list_names(spark, scratch_dir))
    packed_tokens = {}
    for row in corpus_pipeline.run(spark, corpus_dir).orderBy("piece").collect():
        packed_tokens[row.doc_id] = packed_tokens.get(row.doc_id, b"") + row.ids
    expected_texts = dict(row for row in TRAINING_ROWS if row[0] % 4)
    expected_texts |= dict(PLANTED_ROWS[i] for i in (2, 4, 6, 9, 10)) | {
        7: random_text(7, 70)
    }
    assert packed_tokens.keys() == expected_texts.keys()
    for doc_id, text in expected_texts.items():
        ids = np.frombuffer(packed_tokens[doc_id], "<u4").tolist()
        assert ids == [*reference_token_ids("byte_bpe_50k.json", text), 0]
    assert len(list_names(spark, scratch_dir)) == initial_entry_count + 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, corpus_dir, name, stage):
    docs = make_documents(spark, [])
    result = stage(spark, docs, corpus_dir)
    assert result.isEmpty()
    assert name == "packing" or result.dtypes == docs.dtypes
