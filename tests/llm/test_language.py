"""Tests for language identification on held-out data and against reference kernel regression."""

import numpy as np
import pytest

from bridgelens.llm import queries
from bridgelens.llm.language import fit_language_model, hash_ngrams
from tests.llm.corpus import create_documents_df, read_table_rows
from tests.support import tuples

TRAINING_EXAMPLES = {
    "the quick brown fox jumps over the hedge": "en",
    "where there is a will there is a way": "en",
    "der schnelle braune Fuchs springt über die Hecke": "de",
    "wo ein Wille ist, ist auch ein Weg": "de",
    "быстрая лиса прыгает через изгородь": "ru",
}


def predict_languages(spark, model, texts: list[str | None]) -> list[tuple]:
    predictions_df = create_documents_df(spark, enumerate(texts)).withColumn(
        "guess", model.predict("text")
    )
    return [row[1:] for row in tuples(predictions_df, "doc_id", "guess.*")]


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [(None, "en"), ("12 34", "xx"), ("unlabelled", None)]
    rows = [
        (None, *example)
        for example in [
            *TRAINING_EXAMPLES.items(),
            *TRAINING_EXAMPLES.items(),
            *invalid_examples,
        ]
    ]
    return fit_language_model(create_documents_df(spark, rows, lang="string"))


def test_matches_kernel_ridge_regression_when_all_examples_are_landmarks(spark, model):
    def kernel(left: str, right: str) -> float:
        a, b = (
            {
                text[start : start + size]
                for size in range(1, 5)
                for start in range(len(text))
            }
            for text in (f" {left} ".lower(), f" {right} ".lower())
        )
        return len(a & b) / (len(a) * len(b)) ** 0.5

    texts = ["The fox is over there", "die Hecke ist braun", "лиса"]
    targets = np.array(list(TRAINING_EXAMPLES.values()))[:, None] == ["de", "en", "ru"]
    gram, kernels = (
        [[kernel(a, b) for b in TRAINING_EXAMPLES] for a in rows]
        for rows in (TRAINING_EXAMPLES, texts)
    )
    fitted = kernels @ np.linalg.solve(
        gram + 0.1 * np.eye(len(TRAINING_EXAMPLES)), targets
    )
    languages, scores = zip(*predict_languages(spark, model, texts), strict=True)
    assert languages == ("en", "de", "ru")
    assert scores == pytest.approx(
        fitted.max(axis=1) + (1 - fitted.sum(axis=1)) / 3, abs=1e-4
    )


def test_uses_all_landmark_ngrams_with_large_alphabet(spark):
    # Synthetic data: random CJK ideographs, with a separate code point range for each language.
    code_points = np.random.default_rng(0).integers(0, 5000, (2, 15_000)) + [
        [0x4E00],
        [0x7000],
    ]
    texts = ["".join(map(chr, row)) for row in code_points]
    model = fit_language_model(
        create_documents_df(spark, list(zip((1, 2), texts, "ab")), lang="string")
    )
    a, b = (set(hash_ngrams(text, 4).tolist()) for text in texts)
    similarity = len(a & b) / (len(a) * len(b)) ** 0.5
    gram = np.array([[1, similarity], [similarity, 1]])
    fitted = gram @ np.linalg.inv(gram + 0.1 * np.eye(2))
    languages, scores = zip(*predict_languages(spark, model, texts), strict=True)
    assert languages == ("a", "b")
    assert scores == pytest.approx(fitted.max(axis=1) + (1 - fitted.sum(axis=1)) / 2)
    assert set(model.spectra.grams.tolist()) == a | b


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    long_text = "1" * 1_000_000 + " быстрая лиса"
    predictions = predict_languages(
        spark, model, [None, "", "1 + 2 ½ 😀", long_text, long_text]
    )
    assert predictions[:3] == [("und", 0)] * 3
    assert predictions[3] == predictions[4] and predictions[3][0] == "ru"


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(create_documents_df(spark, [], lang="string"))
    assert predict_languages(spark, model, ["words"]) == [("und", 0)]
    assert predict_languages(spark, model, []) == []


def test_breaks_ties_alphabetically(spark):
    docs_df = create_documents_df(
        spark, [(1, "same", "b"), (2, "same", "a")], lang="string"
    )
    assert predict_languages(spark, fit_language_model(docs_df), ["same"]) == [
        ("a", 0.5)
    ]


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = tuples(queries.document_languages(spark, sample_dir))
    assert [row[0] for row in predictions] == sorted(labels)
    assert (
        np.mean(
            [
                labels[doc_id] == predicted
                for doc_id, held_out, predicted, _ in predictions
                if held_out
            ]
        )
        > 0.97
    )
    assert all(0 <= score <= 1 for *_, score in predictions)
