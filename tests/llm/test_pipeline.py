"""End-to-end tests for the corpus pipeline. The bad documents and the credential are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from kerbline.scratch import materialize
from tests.llm.support import documents
from tests.support import table_rows, collect_sorted_values

SECRET = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"


@pytest.fixture(autouse=True)
def models_fitted_once(monkeypatch, quality_model, language_model):
    monkeypatch.setattr(corpus_pipeline, "quality_model", lambda *_: quality_model)
    monkeypatch.setattr(corpus_pipeline, "language_model", lambda *_: language_model)


def test_applies_each_stage_and_preserves_clean_documents(spark, medium_dir, tokenizer):
    high_quality_ids = {
        row["doc_id"] for row in table_rows(medium_dir, "labels") if row["quality"]
    }
    high_quality_docs = [
        row
        for row in table_rows(medium_dir, "documents")
        if row["doc_id"] in high_quality_ids
    ]
    clean_texts = {
        row["lang"]: row["text"] for row in high_quality_docs if row["n_chars"] > 2000
    }
    texts = [
        clean_texts["en"],
        f'{clean_texts["de"]} token = "{SECRET}"',
        " | ".join(clean_texts["es"].split()).replace(" |", "$$$ |"),
        "Съешь же ещё этих мягких булок. " * 40,
        clean_texts["en"] + " One more line.",
        clean_texts["fr"],
        clean_texts["fr"],
        None,
        "",
    ]
    docs = input_docs = documents(
        spark, texts, ids=[0, 1, 2, 3, 4, 5, 5, 6, 7], sources=[None] * 9
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, medium_dir))
        assert docs.dtypes == input_docs.dtypes
        ids_by_stage.append(collect_sorted_values(docs, "doc_id"))
    assert 2 not in ids_by_stage[0] and ids_by_stage[1:] == [
        [0, 1, 4, 5, 5],
        [0, 1, 5],
        [0, 1, 5],
    ]

    expected_texts = [texts[0], texts[1].replace(SECRET, "[REDACTED]"), texts[5]]
    assert collect_sorted_values(docs, "text", "n_chars") == sorted(
        (text, len(text)) for text in expected_texts
    )
    pieces = collect_sorted_values(
        corpus_pipeline.pack(spark, docs, medium_dir), "doc_id", "start", "tokens"
    )
    token_ids = np.frombuffer(b"".join(tokens for _, _, tokens in pieces), "<u4")
    assert tokenizer.decode(token_ids.tolist()) == "".join(
        text + tokenizer.decode([1]) for text in expected_texts
    )


def test_pipeline_retains_most_recorded_documents(spark, medium_dir):
    packed_ids = set(
        collect_sorted_values(corpus_pipeline.run(spark, medium_dir), "doc_id")
    )
    assert 0.65 < len(packed_ids) / len(table_rows(medium_dir, "documents")) < 0.85


def test_stages_handle_empty_input(spark, medium_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), medium_dir).collect() == []
