"""Language identification by kernel ridge regression on a string kernel.

The kernel of two texts is the number of character n-grams they share, up to a maximum length,
normalized so that a text's kernel with itself is 1 (Ionescu, Popescu and Cahill, 2014). Each language
has a one-vs-rest regression. The Nystrom approximation expresses it as a combination of kernels with
a few landmark texts, so neither training nor scoring ever holds an n by n matrix.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.llm.arrays import distinct, ranges
from bridgelens.operators.lineage import materialize

UNDETERMINED = "und"

_LETTER_PATTERN = r"\pL"
_HASH_BITS = 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TRAINING_TASKS = 8


def has_letter(text: Column) -> Column:
    """Return whether the text contains a Unicode letter, or null for null input."""
    return text.rlike(_LETTER_PATTERN)


def hash_ngrams(text: str | None, max_length: int) -> np.ndarray:
    """Return the text's spectrum: the distinct hashes of its lowercased character n-grams."""
    code_points = np.frombuffer(
        f" {text or ''} ".lower().encode("utf-32-le"), np.uint32
    )
    hashes = np.ones(len(code_points) + 1, np.uint32)
    hashes_by_length = []
    for offset in range(max_length):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[offset:]
        ) * _HASH_MULTIPLIER
        hashes_by_length.append(hashes >> (32 - _HASH_BITS))
    return distinct(np.concatenate(hashes_by_length))


@dataclass(frozen=True)
class NgramVectorizer:
    """Encodes texts as normalized indicator vectors over the landmarks' n-grams."""

    max_length: int
    grams: np.ndarray

    def times(self, texts: list[str | None], matrix: np.ndarray) -> np.ndarray:
        """Multiply the text vectors by a matrix with one row per n-gram."""
        hash_to_row = np.full(1 << _HASH_BITS, -1, np.int32)
        hash_to_row[self.grams] = np.arange(len(self.grams))
        products = np.empty((len(texts), matrix.shape[1]))
        for product, text in zip(products, texts, strict=True):
            rows = hash_to_row.take(hash_ngrams(text, self.max_length))
            product[:] = (
                np.einsum("gc->c", matrix.take(rows[rows >= 0], axis=0))
                / len(rows) ** 0.5
            )
        return products


class Landmarks:
    """The landmarks' unit vectors, stored as an inverted index from n-gram to landmarks."""

    def __init__(self, spectra: list[np.ndarray]):
        sizes = np.array([len(spectrum) for spectrum in spectra])
        ngrams = np.concatenate(spectra)
        self.spectra = spectra
        self.grams = distinct(ngrams)
        self._scales = sizes**-0.5
        self._holders = np.repeat(np.arange(len(spectra)), sizes)[ngrams.argsort()]
        self._counts = np.bincount(ngrams, minlength=1 << _HASH_BITS)
        self._starts = self._counts.cumsum() - self._counts

    def kernels(self, spectra: Iterable[np.ndarray]) -> np.ndarray:
        """Return the kernel matrix, with one row per spectrum and one column per landmark."""
        rows, num_landmarks = [], len(self.spectra)
        for ngrams in spectra:
            landmark_idx = self._holders.take(
                ranges(self._starts[ngrams], self._counts[ngrams])
            )
            rows.append(
                np.bincount(landmark_idx, minlength=num_landmarks) / len(ngrams) ** 0.5
            )
        return np.reshape(rows, (-1, num_landmarks)) * self._scales

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        """Multiply the vectors by per-landmark coefficients, giving one row per n-gram in `grams`."""
        products = np.zeros((len(self.grams), coefficients.shape[1]))
        for ngrams, scale, row in zip(
            self.spectra, self._scales, coefficients, strict=True
        ):
            products[self.grams.searchsorted(ngrams)] += scale * row
        return products


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    `weights` is the landmark vectors times their coefficients, with shape (n-grams, languages).
    """

    languages: list[str]
    spectra: NgramVectorizer
    weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the full text's most likely `language` and a `score` from 0 to 1.

        Texts that are null or have no letters get `und` with score 0, as do all texts if the
        training set was empty. Ties go to the language that sorts first. Rows are classified
        independently, so duplicate rows get the same prediction.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            return self._judge(texts)

        return F.arrow_udf(predict_batch, "language string, score double")(text)

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        contains_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(
            False
        )
        if self.languages:
            raw_scores = self.spectra.times(
                texts.filter(contains_letter).to_pylist(), self.weights
            )
            # Distribute the residual evenly across languages so that the scores sum to 1.
            class_scores = raw_scores + (
                1 - raw_scores.sum(axis=1, keepdims=True)
            ) / len(self.languages)
            mask = contains_letter.to_numpy(zero_copy_only=False)
            labels[mask] = np.array(self.languages, object)[class_scores.argmax(axis=1)]
            scores[mask] = class_scores.max(axis=1).clip(0, 1).round(9)
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["language", "score"])


def fit_language_model(
    documents: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    max_examples_per_language: int = 2000,
    landmarks: int = 256,
    max_length: int = 4,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a classifier on the labelled documents that contain a letter. Duplicate texts count once.

    Args:
        max_examples_per_language: maximum training sample size per language. Sampling uses a hash
            of the text, so it is independent of ids and row order.
        landmarks: number of examples used as landmarks, selected round-robin across languages.
        max_length: maximum n-gram length.
        ridge: L2 regularization strength.
    """
    labelled = documents.select(
        F.col(text_column).alias("text"),
        F.col(label_column).cast("string").alias("language"),
    ).filter(F.col("language").isNotNull() & has_letter(F.col("text")))
    counts = dict(
        labelled.groupBy("language").agg(F.approx_count_distinct("text")).collect()
    )
    languages = sorted(counts)
    if not languages:
        return LanguageModel(
            [], NgramVectorizer(max_length, np.empty(0, np.uint32)), np.empty((0, 0))
        )

    examples = materialize(
        _sample_per_language(labelled, counts, max_examples_per_language)
    )
    landmark_examples = examples.orderBy("place", "language").limit(
        max(landmarks, len(languages))
    )
    landmark_spectra = [
        hash_ngrams(row["text"], max_length) for row in landmark_examples.collect()
    ]

    compute_sums = partial(
        _compute_normal_equations, max_length, landmark_spectra, languages
    )
    partial_sums = (
        examples.repartition(_TRAINING_TASKS)
        .mapInArrow(compute_sums, "sums binary")
        .collect()
    )
    sums = sum(np.frombuffer(part["sums"]) for part in partial_sums).reshape(
        len(landmark_spectra), -1
    )
    gram_matrix, targets = np.hsplit(sums, [len(landmark_spectra)])

    basis = Landmarks(landmark_spectra)
    penalty = ridge * basis.kernels(landmark_spectra)
    coefficients, *_ = np.linalg.lstsq(gram_matrix + penalty, targets, rcond=1e-9)
    return LanguageModel(
        languages, NgramVectorizer(max_length, basis.grams), basis.times(coefficients)
    )


def _sample_per_language(
    labelled: DataFrame, counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to `limit` texts per language, ranked in `place`. Shuffles about twice as many."""
    fractions = (
        F.lit(x)
        for language, count in counts.items()
        for x in (language, 2 * limit / max(count, 1))
    )
    sample_key = F.xxhash64("text") / 2.0**64 + 0.5
    sampled = labelled.filter(
        sample_key <= F.create_map(*fractions)[F.col("language")]
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(sample_key, "text")
    )
    return sampled.withColumn("place", rank).filter(F.col("place") <= limit)


def _compute_normal_equations(
    max_length: int,
    landmark_spectra: list[np.ndarray],
    languages: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute [K'K | K'Y] for a partition's kernel matrix K and one-hot labels Y."""
    basis = Landmarks(landmark_spectra)
    sums = np.zeros((len(landmark_spectra), len(landmark_spectra) + len(languages)))
    for batch in batches:
        kernels = basis.kernels(
            hash_ngrams(text, max_length) for text in batch["text"].to_pylist()
        )
        labels = np.array(batch["language"].to_pylist())[:, None] == np.array(languages)
        sums += kernels.T @ np.hstack([kernels, labels])
    yield pa.record_batch({"sums": [sums.tobytes()]})
