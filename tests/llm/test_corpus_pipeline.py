"""End-to-end tests that each stage affects the packed sequences and clean documents pass through unchanged."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from nightcast.llm.packing import TOKENIZER_FILE
from tests.comparing import collect_sorted
from tests.llm.corpus import make_edge_case_documents, prose, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_QUESTION = prose(7000, 30)
CLEAN_DOCS = {doc_id: prose(doc_id, 40 + 37 * doc_id % 900) for doc_id in range(120)}
# The low-quality text and the password below are synthetic test data.
LOW_QUALITY_DOCS = {
    doc_id: prose(doc_id, 80).upper().replace(" ", "$$$ ") for doc_id in range(200, 240)
}
INJECTED_DOCS = {
    300: CLEAN_DOCS[24].upper().lower(),
    301: f"{CLEAN_DOCS[24]} kalo",
    302: f"{prose(302, 50)} {BENCHMARK_QUESTION} {prose(303, 50)}",
    304: f"{prose(304, 200)} password=hunter2hunter2 {prose(305, 200)}",
}


@pytest.fixture(scope="module")
def data_dir(make, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents = [
        (doc_id, text, "xx", "web", len(text))
        for doc_id, text in (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS]
        if doc_id % 4
    ]
    make.frame(DOCUMENTS_SCHEMA, *documents).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make.frame("doc_id long, quality int", *labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make.frame("item_id long, text string", (1, BENCHMARK_QUESTION)).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_packed_tokens_decode_to_retained_documents(spark, data_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    token_ids_by_doc = {}
    for doc_id, _, chunk in collect_sorted(
        corpus_pipeline.run(spark, data_dir), "doc_id", "piece", "ids"
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(chunk, "<u4").tolist()
        )
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in token_ids_by_doc.items()
    }
    assert texts == CLEAN_DOCS | {
        304: INJECTED_DOCS[304].replace("hunter2hunter2", "<SECRET>")
    }


def test_failed_run_resumes_from_last_checkpoint(data_dir, warehouse, monkeypatch):
    started_stages = []

    def keep_first_ten(spark, docs, sf_dir):
        started_stages.append("first")
        return docs.filter("doc_id < 10")

    def fail_once(spark, docs, sf_dir):
        started_stages.append("second")
        return docs.filter(
            "doc_id > 7"
            if started_stages.count("second") > 1
            else "raise_error('stopped') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", keep_first_ten), ("second", fail_once)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_checkpointed(warehouse, data_dir)
    assert collect_sorted(
        corpus_pipeline.run_checkpointed(warehouse, data_dir), "doc_id"
    ) == [(8,), (9,)]
    assert started_stages == ["first", "second", "second"]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_and_empty_input(spark, make, data_dir, stage):
    edge_case_docs = make.frame(
        DOCUMENTS_SCHEMA,
        *((*row, None, None, None) for row in make_edge_case_documents()),
    )
    docs = with_conflicting_columns(
        edge_case_docs,
        "score",
        "fingerprint",
        "text_hash",
        "spans",
        "length",
        "quality",
    )
    result = stage(spark, docs, data_dir)
    assert {(9003,), (9004,), (None,)} <= set(collect_sorted(result, "doc_id"))
    assert result.dtypes == docs.dtypes or stage is corpus_pipeline.pack_sequences
    assert collect_sorted(stage(spark, docs.limit(0), data_dir)) == []
