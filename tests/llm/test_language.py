"""Tests that language identification generalizes to held-out documents and uses the full text of each."""

import pytest
from pyspark.sql import functions as F

from nightcast.llm import queries
from nightcast.llm.language import fit_language_model, identify_languages
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(make):
    """Fit a model on two synthetic languages that share an alphabet, one being the reverse of the other."""
    rows = [(prose(seed, 40), "fore") for seed in range(300)] + [
        (prose(seed, 40)[::-1], "back") for seed in range(60)
    ]
    return fit_language_model(
        with_conflicting_columns(make.frame(LABELLED_SCHEMA, *rows), "draw", "window"),
        steps=120,
    )


def test_held_out_accuracy(spark, medium_data):
    documents = spark.read.parquet(f"{medium_data}/documents.parquet")
    held_out = (
        queries.document_languages(spark, medium_data)
        .filter("held_out")
        .join(documents, "doc_id")
    )
    assert held_out.agg(F.expr("avg(int(lang = lang_pred))")).first()[0] >= 0.98


def test_prediction_uses_byte_order_and_full_text(make, model):
    texts = [
        prose(900, 8),
        prose(901, 8)[::-1],
        f"{prose(902, 3000)} {prose(903, 7000)[::-1]}",
    ]
    forward_row, backward_row, mixed_row = collect_sorted(
        identify_languages(make.frame(DOCS_SCHEMA, *enumerate(texts)), model)
    )
    assert (forward_row[1], backward_row[1], mixed_row[1]) == (
        "fore",
        "back",
        "back",
    ) and min(forward_row[2], backward_row[2]) > 0.9
    assert dict(zip(model.languages, mixed_row[3])) == pytest.approx(
        {"back": 0.7, "fore": 0.3}, abs=0.02
    )


def test_spans_cover_mixed_text_and_split_at_language_boundary(make, model):
    prefix = f"😀 {prose(904, 6000)} "
    mixed_text = prefix + prose(905, 200)[::-1]
    docs = make.frame(
        DOCS_SCHEMA,
        (1, None),
        (2, mixed_text),
        (3, ""),
        (4, "12 !"),
        (5, prose(906, 8)),
    ).coalesce(1)
    (
        null_spans,
        (forward_span, backward_span),
        empty_spans,
        non_letter_spans,
        [short_span],
    ) = (spans for _, spans in collect_sorted(docs, "doc_id", model.spans("text")))
    assert (
        forward_span["lang"],
        forward_span["start"],
        backward_span["lang"],
        backward_span["end"],
    ) == ("fore", 0, "back", len(mixed_text))
    assert (
        forward_span["end"]
        == backward_span["start"]
        == pytest.approx(len(prefix), abs=30)
    )
    assert null_spans == empty_spans == non_letter_spans == [] and short_span == {
        "lang": "fore",
        "start": 0,
        "end": len(prose(906, 8)),
    }


def test_handles_edge_case_rows(make, model):
    docs = with_conflicting_columns(
        make.frame(DOCS_SCHEMA, *make_edge_case_documents(), (9006, "12 ½ 😀!")),
        "score",
        "lang_pred",
        "verdict",
    )
    predictions = collect_sorted(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0.0) for doc_id in (9000, 9001, 9002, 9006)
    ]
    assert len(predictions) == 9 and all(
        0.5 <= score <= 1 for _, language, score in predictions if language != "und"
    )
    assert collect_sorted(identify_languages(make.frame(DOCS_SCHEMA), model)) == []


def test_model_without_valid_examples_predicts_undetermined(make):
    untrained_model = fit_language_model(
        make.frame(LABELLED_SCHEMA, ("words", None), (None, "en"), ("123", "en"))
    )
    assert collect_sorted(
        identify_languages(make.frame(DOCS_SCHEMA, (1, "words")), untrained_model)
    ) == [(1, "und", 0.0, [])]
