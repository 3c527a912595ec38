"""Tests for the toxicity classifier. The insults and biased labels are synthetic test data."""

import numpy as np
import pytest

from bridgelens.llm import queries
from bridgelens.llm.logistic import Penalties
from bridgelens.llm.toxicity import IdentityTermSwapper, fit_toxicity_model
from tests.builders import create_df
from tests.llm.corpus import (
    with_conflicting_columns,
    create_documents_df,
    random_words,
    read_table_rows,
)
from tests.support import tuples


def fit(spark, texts: list[tuple], labels: list[tuple], **options):
    labels_df = with_conflicting_columns(
        create_df(spark, {"doc_id": "bigint", "toxic": "int"}, labels)
    )
    return fit_toxicity_model(create_documents_df(spark, texts), labels_df, **options)


def predict_scores(spark, model, *texts: str | None) -> list[float]:
    scores_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in tuples(scores_df)]


@pytest.fixture(scope="module")
def biased() -> tuple[list[tuple], list[tuple]]:
    """Return training data with an identity term in every toxic example and no non-toxic one."""
    insults = ("vile", "rotten", "dreadful", "nasty") * 15
    lines = [f"Those deaf neighbours are {insult}." for insult in insults]
    lines += ["Those neighbours are here."] * 240
    texts = [
        (doc_id, f"{line} {random_words(doc_id, 1)[0]}")
        for doc_id, line in enumerate(lines)
    ]
    labels = [(doc_id, int(doc_id < len(insults))) for doc_id in range(len(lines))]
    edge_cases = [(None, "vile"), (900, None), (901, "vile"), texts[0]]
    return texts + edge_cases, [
        *labels,
        (None, 1),
        (900, 0),
        (901, None),
        (0, 0),
        (999, 1),
    ]


def test_counterfactual_penalty_reduces_bias_and_still_flags_insults(spark, biased):
    neutral = "My deaf neighbours are here."
    insult = "My blind neighbours are “VILE”."
    baseline_model = fit(spark, *biased, penalties=Penalties(counterfactual=0))
    assert predict_scores(spark, baseline_model, neutral)[0] > 0.5

    padded_insult = "Fine words. " * 100_000 + insult
    scores = predict_scores(
        spark,
        fit(spark, *biased, max_examples=280),
        neutral,
        None,
        "",
        insult,
        padded_insult,
    )
    assert scores[1] == scores[2] <= scores[0] < 0.1
    assert scores[3] == scores[4] > 0.9


def test_empty_training_set_predicts_non_toxic(spark):
    model = fit(spark, [], [])
    assert predict_scores(spark, model, "vile")[0] < 0.5
    assert predict_scores(spark, model) == []


def test_only_whole_identity_terms_are_swapped():
    counterfactual_pairs = IdentityTermSwapper([("she", "he")]).twins(
        "The shed. She said he left! Then"
    )
    assert list(counterfactual_pairs) == [(" she said he left", " he said she left")]


@pytest.mark.parametrize(
    ("folder", "least"), [("sample_dir", 0.8), ("large_sample_dir", 0.9)]
)
def test_held_out_precision_and_recall_meet_threshold(spark, request, folder, least):
    """Recall is limited because 5% of the texts labelled toxic contain no abusive word."""
    folder = request.getfixturevalue(folder)
    labels = dict(read_table_rows(folder, "labels", "doc_id", "toxic"))
    rows = tuples(queries.toxicity_scores(spark, folder))
    y_true, y_pred = np.array(
        [
            (labels[doc_id], pred)
            for doc_id, held_out, _, pred in rows
            if held_out and doc_id in labels
        ]
    ).T
    assert y_true @ y_pred >= least * max(y_true.sum(), y_pred.sum())
