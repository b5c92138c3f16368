"""Test the quality classifier and the language identifier. Edge-case texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbline.llm import jobs, language, quality
from kerbline.llm.training import SampleLimits, in_fold, sample_labelled_documents
from tests.llm.support import documents
from tests.support import plan_of, collect_rows, table_rows, collect_sorted_values


@pytest.fixture(scope="module")
def corpus(spark, medium_dir):
    return jobs.read_corpus(spark, medium_dir)


@pytest.fixture(scope="module")
def clean(medium_dir):
    """Return one high-quality text per language, keyed by language code."""
    high_quality_ids = {
        row["doc_id"] for row in table_rows(medium_dir, "labels") if row["quality"]
    }
    docs = table_rows(medium_dir, "documents")
    return {
        row["lang"]: row["text"]
        for row in docs
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 999
    }


def test_quality_error_rates_on_held_out_labels(
    spark, medium_dir, corpus, quality_model
):
    scored = quality.score_quality(corpus.where(in_fold(0, 5)), quality_model)
    assert "Exchange" not in plan_of(scored)
    labels = jobs.read_corpus(spark, medium_dir, "labels")
    y_true, y_pred = np.array(
        collect_sorted_values(scored.join(labels, "doc_id"), "quality", "predicted")
    ).T
    assert y_pred[y_true == 1].mean() >= 0.98 and y_pred[y_true == 0].mean() <= 0.15


def test_gradients_match_finite_differences(quality_model):
    rng = np.random.default_rng(0)
    texts = pa.array(["a b" * 99, "x | y", ""])
    labels = np.array([1, 0, 0])
    model = quality.QualityModel(
        *(rng.normal(0, 0.3, param.shape) for param in quality_model)
    )

    def compute_loss(param_name, delta):
        perturbed = model._replace(**{param_name: getattr(model, param_name) + delta})
        return -np.log(
            np.abs(1 - labels - quality.predict_proba(perturbed, texts))
        ).mean()

    for param_name, grad in (
        quality.compute_gradients(model, texts, labels)._asdict().items()
    ):
        step = rng.normal(0, 1e-7, grad.shape)
        assert compute_loss(param_name, step) - compute_loss(
            param_name, -step
        ) == pytest.approx(2 * (grad * step).sum(), 1e-3)


def test_quality_scoring_does_not_truncate_long_texts(spark, quality_model, clean):
    noisy_text = "".join(f"{word}$$$ {word}%%% " for word in clean["en"].split())
    texts = [
        clean["en"] * 1500,
        clean["en"] * 50 + noisy_text * 1000,
        None,
        "",
        noisy_text,
        noisy_text,
    ]
    docs = documents(spark, texts, ids=[0, 1, 2, None, 4, 4])
    scored = collect_sorted_values(
        quality.score_quality(docs, quality_model), "doc_id", "predicted", "score"
    )
    assert [predicted for _, predicted, _ in scored[1:3] + scored[4:]] == [1, 0, 0, 0]
    assert 0 <= scored[0][2] == scored[3][2] <= 1 and scored[4] == scored[5]
    filtered = quality.filter_by_quality(docs.where("doc_id IN (0, 4)"), quality_model)
    assert collect_sorted_values(filtered, "doc_id", "score") == [(0, "extra")]


def test_repetitive_text_scores_below_quality_threshold(quality_model, clean):
    repetitive_texts = [
        "".join(f"{word} " * 40 for word in text.split()[:8]) for text in clean.values()
    ]
    assert (
        quality.predict_proba(quality_model, pa.array(repetitive_texts)).max()
        < quality.QUALITY_THRESHOLD
    )
    assert (
        quality.predict_proba(quality_model, pa.array(clean.values())).min()
        > quality.QUALITY_THRESHOLD
    )


def test_quality_score_is_independent_of_batching(quality_model, clean):
    texts = ["again and ", "again and ", "", "again and again and again", clean["fr"]]
    unbatched_scores = [
        quality.predict_proba(quality_model, pa.array([text]))[0] for text in texts
    ]
    assert quality.predict_proba(quality_model, pa.array(texts)) == pytest.approx(
        unbatched_scores, abs=1e-6
    )


def test_language_accuracy_on_held_out_documents(corpus, language_model):
    identified = language.identify_languages(
        corpus.where(in_fold(2, 4)), language_model
    )
    assert "Exchange" not in plan_of(identified)
    rows = collect_rows(identified)
    accuracy = np.mean([row["lang_pred"] == row["lang"] for row in rows])
    assert accuracy >= 0.98 and np.mean([row["accepted"] for row in rows]) >= 0.97
    assert np.mean([row["score"] for row in rows]) == pytest.approx(accuracy, abs=0.02)


def test_unknown_scripts_are_rejected_and_texts_without_letters_undetermined(
    spark, language_model, clean
):
    mostly_german = clean["en"] * 50 + clean["de"] * 1500
    texts = [
        None,
        "",
        "12 ?!",
        "Съешь же ещё этих булок " * 9,
        "qzx vvkj wwq " * 9,
        mostly_german,
    ]
    docs = documents(
        spark, [*texts, clean["fr"], clean["fr"]], ids=[None, 1, 2, 3, 4, 5, 6, 6]
    )
    identified = language.identify_languages(docs, language_model)
    predictions = [
        row[1:]
        for row in collect_sorted_values(
            identified, "doc_id", "lang_pred", "accepted", "score"
        )
    ]
    assert predictions[:3] == [("und", False, 0.0)] * 3
    assert all(lang in clean and not accepted for lang, accepted, _ in predictions[3:5])
    assert [row[:2] for row in predictions[5:]] == [
        ("de", True),
        ("fr", True),
        ("fr", True),
    ]
    filtered = language.filter_identified_documents(docs, language_model)
    assert filtered.columns == docs.columns and collect_sorted_values(
        filtered, "doc_id"
    ) == [5, 6, 6]


def test_mixed_language_text_is_accepted_as_primary_language(
    spark, language_model, clean
):
    pairs = [
        (primary, quoted)
        for primary in sorted(clean)
        for quoted in sorted(clean)
        if primary != quoted
    ]
    texts = [
        f"{clean[primary][:900]} {clean[quoted][-300:]}" for primary, quoted in pairs
    ]
    identified = language.identify_languages(documents(spark, texts), language_model)
    assert collect_sorted_values(identified, "lang_pred", "accepted") == [
        (primary, True) for primary, _ in pairs
    ]


@pytest.mark.parametrize(
    "job, table, column, fold, falsified",
    [
        (jobs.quality_scores, "labels", "quality", (0, 5), "1 - quality"),
        (jobs.document_languages, "documents", "lang", (2, 4), "'xx'"),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, small_dir, tmp_path, job, table, column, fold, falsified
):
    for name in ("documents", "labels"):
        df = jobs.read_corpus(spark, small_dir, name).repartition(3)
        if name == table:
            df = df.withColumn(
                column, F.when(in_fold(*fold), F.expr(falsified)).otherwise(df[column])
            )
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    expected, actual = (
        collect_sorted_values(job(spark, path), "doc_id", "score")
        for path in (small_dir, tmp_path)
    )
    assert np.allclose(expected, actual, rtol=0, atol=1e-9)


def test_empty_training_set_gives_default_predictions(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, ["some words"])
    untrained_quality_model = quality.fit_quality_model(
        empty_docs, empty_docs.selectExpr("doc_id", "1 AS quality")
    )
    assert collect_sorted_values(
        quality.score_quality(docs, untrained_quality_model), "score"
    ) == [0.5]
    assert quality.score_quality(empty_docs, untrained_quality_model).collect() == []
    untrained_language_model = language.fit_language_model(docs)
    identified = language.identify_languages(docs, untrained_language_model)
    assert collect_sorted_values(identified, "lang_pred", "accepted") == [
        ("und", False)
    ]
    assert (
        language.identify_languages(empty_docs, untrained_language_model).collect()
        == []
    )


def test_sampling_respects_limits_and_keeps_rare_labels(spark):
    ids = [*range(200), *[0] * 50]
    docs = documents(spark, ["x" * (99 if n == 1 else 5) for n in ids], ids)
    labels = docs.selectExpr("doc_id", "IF(doc_id < 3, 'rare', 'common') AS label")
    sample = sample_labelled_documents(
        docs, labels.distinct(), SampleLimits(10, text_bytes=9, per_label=8)
    )
    assert sorted(sample["label"].to_pylist()) == ["common"] * 7 + ["rare"] * 2
