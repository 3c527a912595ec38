"""Score texts with a suffix tree language model fitted on the entire corpus.

Texts are lowercased (A to Z only) and split on ASCII whitespace. Words and word n-grams ("runs") are
identified by 64-bit hashes. The tree grows with the corpus, so it is kept as a table and joined to
each text's n-grams. Its most frequent n-grams and a Bloom filter of all its n-grams are broadcast.
Both only reduce the number of rows in that join and never affect the scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.llm.arrays import batch_by_weight, iter_text_slices
from bridgelens.llm.documents import get_texts_by_id
from bridgelens.llm.run_uses import (
    PACK_SCHEMA,
    get_bucket_count,
    pack_occurrences,
    sum_over_occurrences,
)
from bridgelens.llm.runs import RunFilter, tokenize_texts, iter_ngram_hashes
from bridgelens.llm.suffix_tree import SuffixTreeParams, SuffixTree, grow
from bridgelens.operators.lineage import materialize

_COPIED_RUNS = 1 << 20
_OCCURRENCES_PER_PACK = 1 << 19
_TERM_COLUMNS = ("n_known", "log_counts", "gain")


class _FrequentNgramLookup(NamedTuple):
    """Broadcast lookup data for a tree. `terms` has one row per n-gram in `frequent`."""

    listed: RunFilter
    frequent: pd.Index
    terms: np.ndarray


class _PartialScores(NamedTuple):
    """Per-text `sums` over frequent n-grams, plus each `rare` occurrence and its document id."""

    sums: pa.Table
    ids: np.ndarray
    rare: np.ndarray


@dataclass(frozen=True)
class SuffixTreeModel:
    """A language model that scores texts with a suffix tree."""

    tree: SuffixTree

    def score(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each document's id, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

        Both scores are log10 probabilities of the entire text: `base_score` uses only the root
        (the unigram model) and `score` uses the full tree. A null or empty text has just the
        end-of-text token. Rows with a null id are dropped. For duplicate ids, the text that sorts
        last is used.
        """
        terms = _compute_ngram_terms(self.tree)
        broadcast_lookup = documents.sparkSession.sparkContext.broadcast(
            _build_frequent_ngram_lookup(terms)
        )
        buckets = get_bucket_count(documents.sparkSession, terms.count())
        partial_scores = get_texts_by_id(documents, id_column, text_column).mapInArrow(
            partial(_score_batches, broadcast_lookup, self.tree.depth, buckets),
            f"id bigint, n_tokens bigint, n_known bigint, log_counts double, gain double, {PACK_SCHEMA}",
        )
        sums = _add_rare_ngram_scores(materialize(partial_scores), terms, buckets)
        broadcast_lookup.destroy()
        base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
            self.tree.root_total
        )
        return sums.select(
            F.col("id").alias(id_column),
            "n_tokens",
            "n_known",
            F.lit(self.tree.train_tokens).cast("bigint").alias("train_tokens"),
            base_score.alias("base_score"),
            (base_score + F.col("gain")).alias("score"),
        )


def fit_suffix_tree(
    documents: DataFrame,
    text_column: str = "text",
    params: SuffixTreeParams = SuffixTreeParams(),
) -> SuffixTreeModel:
    """Fit a model on every token of every row, including duplicates. Null texts count as empty.

    With no input rows, the model contains only the unknown token, with probability 1.
    """
    return SuffixTreeModel(
        grow(documents.select(F.col(text_column).alias("text")), params)
    )


def _compute_ngram_terms(tree: SuffixTree) -> DataFrame:
    """Compute the terms that each occurrence of an n-gram adds to a text's sums.

    Every occurrence of a context precedes exactly one token.
    """
    is_unigram = (F.col("depth") == 0).cast("bigint")
    return tree.runs.fillna(0, ["log_backoff", "log_lift"]).select(
        "run",
        "count",
        is_unigram.alias("n_known"),
        (is_unigram * F.log10(F.col("count") + 1)).alias("log_counts"),
        (F.col("log_backoff") + F.col("log_lift")).alias("gain"),
    )


def _build_frequent_ngram_lookup(terms: DataFrame) -> _FrequentNgramLookup:
    """Build the lookup using the lowest power-of-two count threshold that fits the broadcast limit."""
    log2_count = F.floor(F.log2("count"))
    histogram = dict(terms.groupBy(log2_count).count().collect())
    valid_thresholds = (
        n
        for n in range(1, 65)
        if sum(histogram[m] for m in histogram if m >= n) <= _COPIED_RUNS
    )
    frequent_terms = (
        terms.where(log2_count >= min(valid_thresholds))
        .select("run", *_TERM_COLUMNS)
        .toArrow()
    )
    return _FrequentNgramLookup(
        RunFilter.of(terms, sum(histogram.values())),
        pd.Index(frequent_terms["run"].to_numpy()),
        np.column_stack([frequent_terms[name].to_numpy() for name in _TERM_COLUMNS]),
    )


def _add_rare_ngram_scores(
    partial_scores: DataFrame, terms: DataFrame, buckets: int
) -> DataFrame:
    """Add the terms for n-grams missing from the broadcast lookup.

    An n-gram that was rare in training may still be a hot key here.
    """
    is_packed = F.col("bucket").isNotNull()
    frequent_sums = partial_scores.where(~is_packed).select(
        "id", "n_tokens", *_TERM_COLUMNS
    )
    rare_sums = sum_over_occurrences(
        partial_scores.where(is_packed), terms.select("run", *_TERM_COLUMNS), buckets
    )
    combined = frequent_sums.unionByName(rare_sums, allowMissingColumns=True)
    return combined.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in combined.columns[1:])
    )


def _score_batches(
    shortcuts: Broadcast, depth: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield two row types in one pass: per-text sums and packed rare n-grams still to be looked up."""
    slices = (
        batch[text_slice]
        for batch in batches
        for text_slice in iter_text_slices(batch["text"])
    )
    partial_scores = (
        _score_frequent_ngrams(shortcuts.value, depth, texts) for texts in slices
    )
    for group in batch_by_weight(
        partial_scores,
        _OCCURRENCES_PER_PACK,
        lambda scores: len(scores.sums) + len(scores.rare),
    ):
        sums, ids, rare_ngrams = zip(*group, strict=True)
        packed = pack_occurrences(
            np.concatenate(ids), np.concatenate(rare_ngrams), buckets
        )
        yield from pa.concat_tables(
            [*sums, packed], promote_options="default"
        ).to_batches()


def _score_frequent_ngrams(
    shortcuts: _FrequentNgramLookup, depth: int, texts: pa.RecordBatch
) -> _PartialScores:
    bloom_filter, frequent_ngrams, terms = shortcuts
    tokens, starts = tokenize_texts(texts["text"])
    ngrams_by_length = list(iter_ngram_hashes(tokens, starts, depth))
    is_candidate = np.column_stack(
        [
            in_bounds & bloom_filter.passes(ngrams)
            for ngrams, in_bounds in ngrams_by_length
        ]
    )
    positions = np.flatnonzero(is_candidate)
    ngrams = np.column_stack([ngrams for ngrams, _ in ngrams_by_length]).take(positions)
    offsets = np.append(
        positions.searchsorted(starts * len(ngrams_by_length)), len(positions)
    )
    term_idx = frequent_ngrams.get_indexer(ngrams)
    frequent_idx = np.flatnonzero(term_idx >= 0)
    rare_idx = np.flatnonzero(term_idx < 0)
    text_idx = np.repeat(
        np.arange(len(starts)), np.diff(frequent_idx.searchsorted(offsets))
    )
    n_known, log_counts, gain = (
        np.bincount(text_idx, values, len(starts)).astype(float)
        for values in terms.take(term_idx[frequent_idx], axis=0).T
    )
    sums = {
        "id": texts["id"],
        "n_tokens": np.diff(starts, append=len(tokens)),
        "n_known": n_known.astype(np.int64),
        "log_counts": log_counts,
        "gain": gain,
    }
    ids = np.repeat(texts["id"].to_numpy(), np.diff(rare_idx.searchsorted(offsets)))
    return _PartialScores(pa.table(sums), ids, ngrams[rare_idx])
