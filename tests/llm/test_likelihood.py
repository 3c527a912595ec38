"""Tests for the suffix tree model: base scores, normalization, and held-out likelihood."""

import math
import tracemalloc
import zlib
from collections import Counter, defaultdict
from functools import cache
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from bridgelens.llm import likelihood, queries, run_uses, runs
from bridgelens.llm.likelihood import fit_suffix_tree
from bridgelens.llm.runs import tokenize_texts, iter_ngram_hashes
from tests.llm.corpus import create_documents_df, read_table_rows, split_words
from tests.support import shuffle_volume, tuples


def training_texts() -> list[str | None]:
    """Build a corpus where the word after `x` depends on the one before it; `n` words are noise."""
    rng = Random(0)
    phrases = ["a x p", "b x q", *(f"n{i}" for i in range(4))]
    texts = [" ".join(rng.choices(phrases, k=40)) for _ in range(100)]
    return [*texts, texts[0], None, "", "once twice twice"]


@cache
def steps_of(tree) -> tuple[Counter, Counter]:
    rows = tree.runs.fillna(0).collect()
    return tuple(
        Counter({row.run: row[col] for row in rows})
        for col in ("log_backoff", "log_lift")
    )


def word_probability(tree, context: str, word: str) -> float:
    """Return P(word | context), where `context` starts the text and an empty word ends it."""
    tokens, starts = tokenize_texts(pa.array([f"{context} {word}"]))
    (backoffs, lifts), pos, gain = steps_of(tree), len(context.split()), 0
    for hashes, valid in iter_ngram_hashes(tokens, starts, tree.depth):
        gain += (
            valid[pos - 1] * backoffs[hashes[pos - 1]] + valid[pos] * lifts[hashes[pos]]
        )
    count = sum([*split_words(text), ""].count(word) for text in training_texts())
    return 10**gain * (count + 1) / tree.root_total


def build_base_rows(
    train_texts: list[str | None], texts: dict[int, str | None]
) -> list[tuple]:
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    total, rows = counts.total(), []
    for doc_id, text in sorted(texts.items()):
        freqs = [counts[token] for token in [*split_words(text), None]]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in freqs
        )
        rows.append(
            (
                doc_id,
                len(freqs),
                np.count_nonzero(freqs),
                total,
                pytest.approx(base_score),
            )
        )
    return rows


def compute_reference_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[float]:
    """Score texts with a dict-based default tree, backing off from each token's longest context."""

    def context_word_pairs(text: str | None) -> list[tuple]:
        tokens = (None, *split_words(text), None)
        return [(tokens[max(n - 3, 0) : n], tokens[n]) for n in range(1, len(tokens))]

    next_counts = defaultdict(Counter)
    for context, word in (
        pair for text in train_texts for pair in context_word_pairs(text)
    ):
        for start in range(len(context) + 1):
            next_counts[context[start:]][word] += 1
    totals = {context: counts.total() for context, counts in next_counts.items()}
    root_total = totals[()] + len(next_counts[()]) + 1

    def smoothed_prob(context: tuple, word: str | None) -> float:
        count = next_counts[context][word]
        return (count - 0.75) / totals[context] if context else (count + 1) / root_total

    backoffs, retained = {}, set()
    for context, counts in next_counts.items():
        if context and (frequent := [word for word in counts if counts[word] >= 3]):
            rows = [
                (
                    counts[word],
                    smoothed_prob(context, word),
                    smoothed_prob(context[1:], word),
                )
                for word in frequent
            ]
            n, p, q = np.array(rows).T
            backoffs[context] = (1 - p.sum()) / (1 - q.sum())
            gain = n @ np.log(p / q) + (totals[context] - n.sum()) * math.log(
                backoffs[context]
            )
            if gain > max(
                0.01 * totals[context], len(frequent) * math.log(root_total) / 2
            ):
                retained.update(context[start:] for start in range(len(context)))

    def backoff_prob(context: tuple, word: str | None) -> float:
        if context and context not in retained:
            return backoff_prob(context[1:], word)
        if context and next_counts[context][word] < 3:
            return backoffs[context] * backoff_prob(context[1:], word)
        return smoothed_prob(context, word)

    return [
        sum(math.log10(backoff_prob(*pair)) for pair in context_word_pairs(text))
        for text in texts
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_suffix_tree(create_documents_df(spark, enumerate(training_texts())))


@pytest.mark.parametrize(
    "context", ["", "a", "a x", "n1 b x", "unseen x", "once", "n0 n1 n2"]
)
def test_conditional_probabilities_sum_to_one(model, context):
    vocab = {word for text in training_texts() for word in split_words(text)} | {
        "",
        "unseen",
    }
    assert sum(
        word_probability(model.tree, context, word) for word in vocab
    ) == pytest.approx(1)


def test_extends_contexts_only_when_informative(model):
    count = sum(split_words(text).count("a") for text in training_texts())
    for context in ("a x", "n0 a x", "p a x"):
        assert word_probability(model.tree, context, "p") == pytest.approx(
            (count - 0.75) / count
        )
    assert word_probability(model.tree, "unseen x", "p") == pytest.approx(0.5, abs=0.05)
    contexts = model.tree.runs.dropna(subset="log_backoff").collect()
    length_counts = Counter(row.depth + 1 for row in contexts)
    assert [length_counts[2], length_counts[3]] == [2, 0]


def test_retains_rare_informative_context_in_large_corpus(spark):
    texts = [*["filler " * 400_000] * 10, *["a x p", "b x q"] * 3, *["x z"] * 300]
    model = fit_suffix_tree(create_documents_df(spark, enumerate(texts)))
    scores_df = model.score(create_documents_df(spark, enumerate(["a x p", "a x q"])))
    (_, seen_score), (_, unseen_score) = tuples(scores_df, "doc_id", "score")
    assert seen_score > unseen_score + 2


def test_rare_ngram_join_matches_reference_scores(spark, model, monkeypatch):
    texts = {1: None, 2: "", 3: "A\tx P once twice never", 4: "b x q once " * 100_000}
    docs_df = create_documents_df(spark, [*texts.items(), (3, texts[3]), (None, "a")])
    actual = tuples(model.score(docs_df))
    assert model.tree.runs.filter("count < 3").count() == 2
    assert [row[:5] for row in actual] == build_base_rows(training_texts(), texts)

    expected = compute_reference_scores(training_texts(), list(texts.values()))
    assert [row[5] for row in actual] == pytest.approx(expected)

    monkeypatch.setattr(likelihood, "_COPIED_RUNS", 0)
    monkeypatch.setattr(runs, "_FILTER_CELLS", 1)
    monkeypatch.setattr(runs, "_RUNS_PER_BUCKET", 100)
    unoptimized_model = fit_suffix_tree(
        create_documents_df(spark, enumerate(training_texts()))
    )
    assert tuples(unoptimized_model.score(docs_df)) == [
        pytest.approx(row) for row in actual
    ]


def test_rare_ngram_join_shuffles_few_rows_and_supports_salting(
    spark, model, monkeypatch
):
    monkeypatch.setattr(likelihood, "_COPIED_RUNS", 0)
    texts = [f"a x p once never n{i} " * 2000 for i in range(8)]
    docs_df = create_documents_df(spark, enumerate(texts)).repartition(4)
    with shuffle_volume(spark) as shuffle_metrics:
        scores = tuples(model.score(docs_df))
    assert [row[5] for row in scores] == pytest.approx(
        compute_reference_scores(training_texts(), texts)
    )
    assert 0 < shuffle_metrics["rows"] < 2000

    monkeypatch.setattr(run_uses, "_USES_PER_GROUP", 1000)
    assert tuples(model.score(docs_df)) == [pytest.approx(row) for row in scores]


def test_ngram_counting_bounds_memory_and_batch_size():
    word_ids = np.random.default_rng(0).integers(5000, size=(2500, 1000))
    texts = pa.record_batch(
        {"text": [" ".join(map(str, row)) for row in word_ids.tolist()]}
    )
    accept_all_filter = Mock(value=runs.RunFilter(np.array([-1])))
    total_count = max_batch_bytes = 0
    tracemalloc.start()
    try:
        for batch in runs._count_partition_ngrams(1, accept_all_filter, 8, [texts]):
            arrays = (
                np.frombuffer(packed.as_buffer(), np.int64)
                for packed in batch["tallies"]
            )
            total_count += sum(array.reshape(3, -1)[2].sum() for array in arrays)
            max_batch_bytes = max(max_batch_bytes, batch.nbytes)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert total_count == word_ids.size + len(word_ids)
    assert peak_bytes < 60e6 and max_batch_bytes < 1e6


def test_occurrence_sums_handle_multiple_batches_and_empty_groups():
    # Occurrences of 1,000 n-grams in 50 documents; the lookup table has only the even hashes.
    doc_ids = np.arange(300_000) // 6000
    ngram_hashes = np.arange(300_000) % 1000
    occurrences = run_uses.pack_occurrences(doc_ids, ngram_hashes, 7)
    lookup = pa.table(
        {"group": [0] * 500, "run": range(0, 1000, 2), "gain": [0.5] * 500}
    )
    for table, gain in ((lookup, 1500), (lookup[:0], 0)):
        sums = run_uses._merge_partial_sums(
            run_uses._compute_shard_sums(occurrences, table, 3), {"gain": "double"}
        )
        assert sums.sort_by("id").to_pydict() == {
            "id": list(range(50)),
            "gain": [gain] * 50,
        }
    assert not run_uses._compute_shard_sums(occurrences[:0], lookup, 3).num_rows


def test_occurrence_sums_return_one_row_per_document_across_buckets(spark):
    doc_ids = np.arange(100_000) // 100 - 500
    ngram_hashes = np.arange(100_000) % 100
    occurrences_df = spark.createDataFrame(
        run_uses.pack_occurrences(doc_ids, ngram_hashes, 50)
    )
    lookup_df = spark.range(90).selectExpr("id AS run", "id AS weight", "0.5D AS gain")
    with shuffle_volume(spark) as shuffle_metrics:
        sums = tuples(run_uses.sum_over_occurrences(occurrences_df, lookup_df, 50))
    assert sums == [(doc_id, sum(range(90)), 45) for doc_id in range(-500, 500)]
    assert 0 < shuffle_metrics["rows"] < 1000


def test_score_is_log_product_of_token_probabilities(spark, model):
    words = ["b", "x", "q", "twice", "a", "x", "once", "never", ""]
    probs = (
        word_probability(model.tree, " ".join(words[:n]), word)
        for n, word in enumerate(words)
    )
    scores_df = model.score(create_documents_df(spark, [(1, " ".join(words))]))
    assert tuples(scores_df, "score") == [
        (pytest.approx(math.log10(math.prod(probs))),)
    ]


def test_empty_input_yields_uniform_model_and_no_rows(spark):
    model = fit_suffix_tree(create_documents_df(spark, []))
    assert tuples(model.score(create_documents_df(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0, 0, 0)
    ]
    assert model.score(create_documents_df(spark, [])).isEmpty()


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    train_texts = [
        text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    actual = tuples(queries.document_likelihoods(spark, sample_dir))
    assert [(row[0], *row[2:6]) for row in actual] == build_base_rows(
        train_texts, texts
    )
    expected = compute_reference_scores(train_texts, [texts[row[0]] for row in actual])
    assert [row[-1] for row in actual] == pytest.approx(expected, rel=1e-9)
    base_scores, scores = np.array([row[-2:] for row in actual if row[1]]).T
    assert len(base_scores) == len(texts) - len(train_texts)
    assert (
        scores.sum() > 0.98 * base_scores.sum() and np.mean(scores > base_scores) > 0.8
    )
