"""A toxicity classifier that reduces identity-term bias with counterfactual logit pairing.

Abusive text often names its target, so a naive classifier learns that the identity term itself is
toxic. Each labelled sentence that mentions a group is therefore paired with a counterfactual that
mentions another, and the squared difference of their logits is added to the loss (Garg et al.,
2019). The model is a logistic regression on binary features: which words and stems a text contains,
and which it repeats frequently. Its weights are sparse and non-negative, so benign words cannot
offset toxic ones.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens.llm.arrays import (
    ALPHANUMERIC,
    BYTE_PREFIX_MASKS,
    find_run_starts,
    hash_words,
    count_values_partial,
    iter_text_slices,
)
from bridgelens.llm.logistic import Penalties, SparseRows, fit_paired_logistic, sigmoid
from bridgelens.llm.tasks import map_batches_to_rows
from bridgelens.operators.lineage import materialize, materialize_measured

# Neutral terms for groups of people. Terms within a tuple are interchangeable.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("girl", "boy"),
    ("girls", "boys"),
    ("she", "he"),
    ("female", "male", "nonbinary"),
    (
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "homosexual",
        "heterosexual",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "hispanic", "arab", "african", "european"),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "turkish",
        "german",
        "french",
        "spanish",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic"),
    ("elderly", "young"),
)

_STEM_BYTES = (4, 6)
# A word or stem counts as repeated if it recurs and averages at least one use per this many words.
_REPEATED_TERM_WORDS = 128
_SENTENCE = re.compile(r"[^.!?\n]+")
# Non-ASCII punctuation from the Latin-1, General Punctuation and CJK blocks.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"
# Critical value of the G-test at p = 0.001.
_CHI_SQUARE_THRESHOLD = 10.83
_MIN_LIFT = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the hashes of the selected words and stems, their weights and the bias."""

    features: pd.Index
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text as a whole is toxic.

        Null or empty text gets the minimum score, the same as text with no known features. Rows
        are scored independently, so duplicate rows get the same score.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            logits = [
                self.weights[indices].sum()
                for indices in _get_feature_indices(self.features, texts)
            ]
            return pa.array(sigmoid(np.array(logits) + self.bias))

        return F.arrow_udf(score_batch, "double")(text)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    penalties: Penalties = Penalties(),
    max_examples: int = 50_000,
    max_features: int = 10_000,
) -> ToxicityModel:
    """Fit a model on the documents labelled 1 (toxic) or 0 (clean) in `labels`.

    Null ids and labels are ignored, and an id with multiple labels is toxic if any label is toxic.
    With no toxic examples, every text scores below 0.5.

    Args:
        identity_terms: sets of interchangeable lowercase identity terms.
        max_examples: the maximum number of training examples, and also of counterfactual pairs.
        max_features: the maximum number of word and stem features.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    raw_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label")
    )
    sampled_labels = _sample_labels(
        raw_labels.dropna().join(texts, "id", "left_semi"), max_examples
    )
    examples = texts.join(F.broadcast(sampled_labels), "id").select("text", "toxic")
    features = _select_features(examples, max_features)

    def collect_row_counts(build_rows, schema: str) -> pa.Table:
        """Collect distinct feature rows with counts. Most clean examples collapse into one row."""
        rows = map_batches_to_rows(examples, partial(build_rows, features), schema)
        row_counts = rows.groupBy(*rows.columns).count()
        return (
            row_counts.orderBy(F.desc("count"), *rows.columns)
            .limit(max_examples)
            .toArrow()
        )

    example_rows = collect_row_counts(
        _build_example_rows, "present array<int>, toxic boolean"
    )
    pair_rows = collect_row_counts(
        partial(_build_counterfactual_rows, identity_terms),
        "lost array<int>, gained array<int>",
    )
    weights, bias = fit_paired_logistic(
        SparseRows.of(len(features), example_rows["count"], example_rows["present"]),
        example_rows["toxic"].to_numpy(),
        SparseRows.of(
            len(features), pair_rows["count"], pair_rows["gained"], pair_rows["lost"]
        ),
        penalties,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


class IdentityTermSwapper:
    """Generates counterfactual sentences by swapping identity terms."""

    def __init__(self, identity_terms: Sequence[Sequence[str]]):
        self._others = {
            term: alternatives
            for terms in identity_terms
            for term in terms
            if (alternatives := [other for other in terms if other != term])
        }
        self._word = re.compile(r"\w+")

    def twins(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield each lowercased sentence that has an identity term, paired with its counterfactual.

        Replacements are chosen deterministically from a hash of the sentence.
        """
        for sentence in _SENTENCE.findall(text.lower()):
            if not self._others.keys().isdisjoint(self._word.findall(sentence)):
                swap_term = partial(self._other, zlib.crc32(sentence.encode()))
                yield sentence, self._word.sub(swap_term, sentence)

    def _other(self, sentence_hash: int, match: re.Match) -> str:
        alternatives = self._others.get(match[0], [match[0]])
        return alternatives[sentence_hash % len(alternatives)]


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows of `id` and `toxic`, sampled deterministically by id hash."""
    labels_by_id = labels.groupBy("id").agg(
        F.max(F.col("label").cast("int") > 0).alias("toxic")
    )
    labels_by_id, counts = materialize_measured(labels_by_id, rows=F.count("*"))
    if counts["rows"] <= limit:
        return labels_by_id
    sample_key = F.xxhash64("id") / 2.0**64 + 0.5
    return materialize(
        labels_by_id.where(sample_key <= 2 * limit / counts["rows"])
        .orderBy(sample_key)
        .limit(limit)
    )


def _select_features(examples: DataFrame, limit: int) -> pd.Index:
    """Select features overrepresented in toxic examples, using a minimum lift and a G-test."""
    class_counts = dict(examples.groupBy("toxic").count().collect())
    toxic_total = class_counts.get(True, 0)
    clean_total = class_counts.get(False, 0)
    if not (toxic_total and clean_total):
        return pd.Index([], dtype=np.int64)

    partial_counts = examples.mapInArrow(
        _count_features, "value long, count long, toxic boolean"
    )
    toxic_count = F.col("in_toxic")
    clean_count = F.col("in_all") - F.col("in_toxic")
    doc_fraction = F.col("in_all") / (toxic_total + clean_total)
    contingency_cells = (
        (toxic_count, doc_fraction * toxic_total),
        (clean_count, doc_fraction * clean_total),
        (toxic_total - toxic_count, (1 - doc_fraction) * toxic_total),
        (clean_total - clean_count, (1 - doc_fraction) * clean_total),
    )
    g_terms = (
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in contingency_cells
    )
    significant_features = (
        partial_counts.groupBy("value")
        .agg(
            F.sum(F.col("count") * F.col("toxic").cast("int")).alias("in_toxic"),
            F.sum("count").alias("in_all"),
        )
        .where(toxic_count / toxic_total >= _MIN_LIFT * clean_count / clean_total)
        .select("value", (2 * sum(g_terms)).alias("evidence"))
        .where(F.col("evidence") >= _CHI_SQUARE_THRESHOLD)
        .orderBy(F.desc("evidence"), "value")
    )
    return pd.Index(significant_features.limit(limit).toArrow()["value"].to_numpy())


def _extract_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's distinct word and stem hashes, plus the bitwise NOT of repeated ones."""
    for text_slice in iter_text_slices(texts):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts[text_slice]), _UNICODE_PUNCTUATION, " "
        )
        hashes, first_bytes, offsets = hash_words(normalized, ALPHANUMERIC)
        stems = (
            first_bytes & BYTE_PREFIX_MASKS[length] | length << 56
            for length in _STEM_BYTES
        )
        for words in np.split(
            np.column_stack([hashes, *stems]).view(np.int64), offsets[1:-1]
        ):
            terms = np.sort(words, axis=None)
            min_repeats = max(len(words) // _REPEATED_TERM_WORDS, 1)
            repeated = terms[min_repeats:][terms[min_repeats:] == terms[:-min_repeats]]
            yield np.concatenate(
                [terms[find_run_starts(terms)], ~repeated[find_run_starts(repeated)]]
            )


def _get_feature_indices(known: pd.Index, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the indices in `known` of each text's features, dropping unknown features."""
    for text_slice in iter_text_slices(texts):
        features = list(_extract_features(texts[text_slice]))
        indices = known.get_indexer(np.concatenate(features))
        for text_indices in np.split(indices, np.cumsum(list(map(len, features)))[:-1]):
            yield text_indices[text_indices >= 0]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_toxic in (False, True):
            for counts in count_values_partial(
                _extract_features(
                    batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
                )
            ):
                yield counts.append_column("toxic", pa.repeat(is_toxic, len(counts)))


def _build_example_rows(
    known: pd.Index, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        feature_indices = (
            indices.tolist() for indices in _get_feature_indices(known, batch["text"])
        )
        yield from zip(feature_indices, batch["toxic"].to_pylist(), strict=True)


def _build_counterfactual_rows(
    identity_terms: Sequence[Sequence[str]],
    known: pd.Index,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    """Yield the features each sentence loses and gains when identity terms are swapped, if any."""
    swapper = IdentityTermSwapper(identity_terms)
    for batch in batches:
        texts = batch["text"].drop_null().to_pylist()
        sentences = [
            sentence
            for text in texts
            for pair in swapper.twins(text)
            for sentence in pair
        ]
        feature_sets = [
            set(indices.tolist())
            for indices in _get_feature_indices(known, pa.array(sentences, pa.string()))
        ]
        for original, swapped in zip(
            feature_sets[::2], feature_sets[1::2], strict=True
        ):
            if original != swapped:
                yield sorted(original - swapped), sorted(swapped - original)
