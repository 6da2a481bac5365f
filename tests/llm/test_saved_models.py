"""Tests that models and indexes produce identical results after a save/load round trip."""

import pytest
from pyspark.sql import functions as F

from nightcast.llm import extraction, language, neighbours, quality, randomness
from nightcast.llm.saved_models import load_model, save_model
from nightcast.llm.tables import read_corpus_table
from nightcast.llm.text.layouts import layout_example
from tests.comparing import collect_sorted
from tests.llm.corpus import DOCS_SCHEMA, prose


def test_round_trip_preserves_predictions_for_every_model_type(make, warehouse):
    docs = make.frame(
        DOCS_SCHEMA,
        *((n, prose(n, 30 + n)) for n in range(8)),
        (8, layout_example(99)[0]),
        (9, None)
    )
    parity_label = (F.col("doc_id") % 2).cast("int")
    layouts = make.frame(
        "html string, main_text string", *map(layout_example, range(9))
    )
    tokens = make.frame(
        "token string, is_random boolean", ("kalomirentas", False), ("x7Qp2Zr9", True)
    )
    models = {
        "assess": quality.fit_quality_model(
            docs, docs.withColumn("quality", parity_label), steps=5
        ),
        "identify": language.fit_language_model(
            docs.withColumn("lang", parity_label.cast("string")), steps=5
        ),
        "main_text": extraction.fit_extractor(layouts, steps=20),
        "log_likelihood_ratio": randomness.fit_randomness_model(tokens),
    }
    for method_name, model in models.items():
        save_model(model, warehouse.models)
        loaded_model = load_model(type(model), warehouse.models)
        expected, actual = (
            collect_sorted(
                docs, "doc_id", getattr(instance, method_name)(F.col("text"))
            )
            for instance in (model, loaded_model)
        )
        assert expected == actual and len({repr(result) for _, result in actual}) > 1


def test_load_model_raises_on_missing_model_or_type_mismatch(warehouse):
    with pytest.raises(FileNotFoundError):
        load_model(quality.QualityModel, warehouse.models)
    save_model(language.LanguageModel((), {}), warehouse.models)
    with pytest.raises(TypeError, match="LanguageModel"):
        load_model(quality.QualityModel, warehouse.models)


def test_loaded_index_returns_same_neighbours(spark, small_data, warehouse):
    vectors = read_corpus_table(spark, small_data, "embeddings")
    table = warehouse.table("index")
    for indexed_vectors, expected_count in (
        (vectors, 3 * vectors.count()),
        (vectors.limit(0), 0),
    ):
        index = neighbours.build_index(
            indexed_vectors, neighbours=3, max_shard_size=200
        )
        index.save(table)
        actual = collect_sorted(neighbours.GraphIndex.load(table).search(vectors))
        assert (
            actual == collect_sorted(index.search(vectors))
            and len(actual) == expected_count
        )
