"""Tests for the string kernel and toxicity classifier accuracy. The toxic text is synthetic."""

import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from profitloom.llm import queries, toxicity
from profitloom.llm.string_kernel import SubsequenceKernel, fit_svm
from profitloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.support import (
    make_documents,
    random_text,
    row_multiset,
    checked_document_rows,
    replace_word,
)

INSULTS = ["blockhead", "nitwit", "dunderpate"]
WORDS = np.array(
    ["cat", "cart", "a", "", "banana", "bandana", "été", "blockhead", "blocxkhead"]
)
LABELS_SCHEMA = "doc_id long, toxic int"


def reference_kernel(left: str, right: str, kernel: SubsequenceKernel) -> float:
    def vectorize(word: str) -> Counter:
        word, weights = f" {word} ".ljust(kernel.order), Counter()
        for positions in combinations(range(len(word)), kernel.order):
            if (
                gap := positions[-1] - positions[0] + 1 - kernel.order
            ) <= kernel.max_gap:
                weights["".join(word[i] for i in positions)] += kernel.decay**gap
        return weights

    a, b = vectorize(left), vectorize(right)
    return (
        sum(a[key] * b[key] for key in a)
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    )


@pytest.fixture(scope="module")
def model(spark):
    sentences = [
        (
            n,
            (
                random_text(n, 8)
                if n % 4
                else replace_word(random_text(n, 8), n % 7, INSULTS[n % 3])
            ),
        )
        for n in range(600)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(600)]
    labels += [(None, 1), (1, None), (2, 7), (4, 1), (999, 1)]
    return train_toxicity(
        make_documents(spark, [*sentences, (3, None)]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


@pytest.mark.parametrize("kernel", [SubsequenceKernel(), SubsequenceKernel(2, 0.4, 9)])
def test_kernel_counts_gapped_subsequences(kernel):
    expected = np.array(
        [[reference_kernel(left, right, kernel) for right in WORDS] for left in WORDS]
    )
    assert np.allclose(kernel.matrix(WORDS, WORDS), expected, atol=1e-6)
    coefficients = np.arange(len(WORDS)) - 3.0
    assert np.allclose(
        kernel.apply(kernel.fold(WORDS, coefficients), WORDS),
        expected @ coefficients,
        atol=1e-5,
    )
    features = expected @ kernel.nystrom_map(WORDS)
    assert np.allclose(features @ features.T, expected, atol=1e-4)


def test_svm_maximizes_margin():
    points = np.array([[0.0], [1.0], [3.0], [9.0]])
    labels = np.array([-1, -1, 1, 1])
    weights, bias = fit_svm(points, labels, cost=1e4)
    assert (weights[0], bias) == pytest.approx((1, -2), abs=0.01)


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "BLOCKHEAD!",
        "n.i.t.w.i.t",
        "n i t w i t",
        "blocxkhead",
        "dunnderpaate",
        "nit-wit",
    ]
    texts = [replace_word(random_text(word, 8), 3, word) for word in obfuscated]
    texts += [random_text(f"clean {n}", 8) for n in range(200)]
    scored_df = score_toxicity(make_documents(spark, list(enumerate(texts))), model)
    assert {row.doc_id for row in scored_df.filter("predicted = 1").collect()} == {
        0,
        1,
        2,
        3,
        4,
        5,
    }


def test_edge_case_rows(spark, model):
    long_toxic_text = "fine. " * 200_000 + "you nitwit"
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "12 ... 😀"),
        (None, "z" * 100_000),
        (4, "fine"),
        (4, "fine"),
    ]
    docs = make_documents(spark, [*clean_rows, (5, long_toxic_text), (None, "nitwit")])
    scores = row_multiset(score_toxicity(docs, model).filter("doc_id <= 3"))
    assert scores == Counter([(1, 0.0, 0), (2, 0.0, 0), (3, 0.0, 0)])
    assert checked_document_rows(drop_toxic(docs, model), docs) == Counter(clean_rows)
    assert score_toxicity(docs.limit(0), model).isEmpty()


def test_model_trained_without_toxic_examples_flags_nothing(spark):
    docs = make_documents(spark, [(1, "nitwit"), (2, "fine")])
    for labels in ([], [(2, 0)]):
        classifier = train_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
        assert classifier.score(pa.array(["nitwit"]))[0] < 0.05


def test_training_sample_respects_size_limits(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, *_: texts.to_pylist())
    docs = make_documents(spark, [(doc_id, f"{doc_id:010}") for doc_id in range(100)])
    labels = docs.select("doc_id", lit(0).alias("toxic"))
    assert len(train_toxicity(docs, labels, max_examples=30)) == 30
    assert len(train_toxicity(docs, labels, max_bytes=75)) == 7


def test_held_out_precision_and_recall(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = (
        queries.toxicity_scores(spark, data_dir)
        .join(labels, "doc_id", "left")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + max(confusion_matrix[1, 0], confusion_matrix[0, 1])
    )


def test_held_out_labels_are_excluded_from_training(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(
        queries, "train_toxicity", lambda docs, labels: labels.collect()
    )
    training_labels = queries.toxicity_model(spark, sample_dir)
    assert training_labels and all(
        zlib.crc32(b"%d" % row.doc_id) % 4 != 2 for row in training_labels
    )
