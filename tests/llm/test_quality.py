"""Tests that the quality model generalizes, attends to low-quality passages, and scores edge-case inputs."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nightcast.llm import queries
from nightcast.llm.quality import (
    fit_quality_model,
    keep_good_documents,
    score_documents,
)
from nightcast.llm.tables import read_corpus_table, read_training_labels
from nightcast.llm.text.passages import MAX_PASSAGE_WORDS, featurize_passages
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def document(seed: int, corrupted_index: int | None, n_passages: int = 8) -> str:
    """Generate a synthetic document, optionally corrupting one passage with uppercase and exclamation marks."""
    passages = [
        prose(1000 * seed + index, MAX_PASSAGE_WORDS) for index in range(n_passages)
    ]
    if corrupted_index is not None:
        passages[corrupted_index] = (
            passages[corrupted_index].upper().replace(" ", "!!! ")
        )
    return " ".join(passages)


@pytest.fixture(scope="module")
def model(make):
    rng = random.Random(0)
    docs = make.frame(
        DOCS_SCHEMA,
        *((n, document(n, None if n % 2 else rng.randrange(8))) for n in range(300))
    )
    return fit_quality_model(
        docs, make.frame(LABELS_SCHEMA, *((n, n % 2) for n in range(300)))
    )


def test_held_out_accuracy(spark, medium_data):
    scores = queries.quality_scores(spark, medium_data)
    labels = read_corpus_table(spark, medium_data, "labels")
    grouped_by_label = (
        scores.filter("held_out").join(labels, "doc_id").groupBy("quality")
    )
    (_, low_quality_recall), (_, high_quality_recall) = collect_sorted(
        grouped_by_label.agg(F.expr("avg(int(predicted = quality))"))
    )
    assert low_quality_recall >= 0.9 and high_quality_recall >= 0.97


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    flipped_quality = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels = read_corpus_table(spark, small_data, "labels").withColumn(
        "quality", flipped_quality
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = read_corpus_table(spark, small_data, "documents")
    baseline_model = fit_quality_model(docs, read_training_labels(spark, small_data))
    flipped_model = fit_quality_model(
        docs.repartition(3), read_training_labels(spark, str(tmp_path))
    )
    assert all(
        np.array_equal(baseline_model.weights[name], flipped_model.weights[name])
        for name in baseline_model.weights
    )


def test_attention_locates_corrupted_passage_even_at_document_end(make, model):
    docs = make.frame(
        DOCS_SCHEMA,
        (1, document(901, None, 40)),
        (2, document(902, 5, 40)),
        (3, document(903, 39, 40)),
    )
    clean, corrupted_early, corrupted_late = collect_sorted(
        score_documents(docs, model)
    )
    assert clean[1] > 0.9 and corrupted_early[1] < 0.1 and corrupted_late[1] < 0.1
    assert (np.argmax(corrupted_early[2]), np.argmax(corrupted_late[2])) == (5, 39)


def test_passage_features_are_independent_of_batching():
    texts = [prose(1, 130), None, "  ", "a a a", prose(1, 130), ""]
    batched = featurize_passages(pa.array(texts))
    assert batched.offsets.tolist() == [0, 3, 4, 5, 6, 9, 10]
    unbatched_features = [
        featurize_passages(pa.array([text], pa.string())).features for text in texts
    ]
    assert np.allclose(batched.features, np.vstack(unbatched_features))


def test_edge_case_rows_are_scored_and_filtered_consistently(make, model):
    docs = with_conflicting_columns(
        make.frame(DOCS_SCHEMA, *make_edge_case_documents()),
        "score",
        "verdict",
        "attention",
    )
    scores = collect_sorted(score_documents(docs, model), "doc_id", "score")
    assert len(scores) == 8 and all(0 <= score <= 1 for _, score in scores)
    assert scores[0][1] == pytest.approx(scores[1][1])
    filtered_docs = keep_good_documents(docs, model)
    assert filtered_docs.columns == docs.columns and collect_sorted(
        filtered_docs, "doc_id"
    ) == [(doc_id,) for doc_id, score in scores if score >= 0.5]
    assert collect_sorted(score_documents(make.frame(DOCS_SCHEMA), model)) == []


def test_scores_default_to_one_half_without_valid_labels(make):
    docs = make.frame(DOCS_SCHEMA, (1, "one"), (2, "two"), (None, "three"))
    labels = make.frame(LABELS_SCHEMA, (1, 0), (1, 1), (2, None), (None, 1), (7, 0))
    assert (
        collect_sorted(score_documents(docs, fit_quality_model(docs, labels)), "score")
        == [(0.5,)] * 3
    )
