"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996), stored as DataFrames.

Each depth is a table of all n-grams that reach a minimum count, regardless of corpus size. Whether
a context is retained depends only on how it compares with its suffix.

The fitted tree is a single n-gram table whose base-10 logarithms are deltas between consecutive
depths. A token's log probability given its longest retained context is its root log probability,
plus the `log_backoff` of all n-grams ending just before it, plus the `log_lift` of all n-grams
ending at it.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgelens.llm.runs import RunFilter, count_ngrams, count_words
from bridgelens.operators.lineage import (
    discard,
    materialize,
    materialize_counted,
    materialize_measured,
)
from bridgelens.operators.skew import HotKeys, detect_hot_keys, salted_join

_TRAINING_CONF = {
    # Delete a step's shuffle files once it is materialized, so they don't accumulate across passes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Use shuffled hash joins to avoid sorting the levels when all partitions are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


@dataclass(frozen=True)
class SuffixTreeParams:
    """Hyperparameters for fitting a suffix tree.

    Attributes:
        max_depth: the maximum context length, in words.
        min_count: the minimum n-gram count. A symbol that follows a context less often backs off to
            the context's suffix.
        min_divergence: the minimum Kullback-Leibler divergence from its suffix, in nats, for a
            context to be retained. Its likelihood gain must also exceed the Bayesian information
            criterion (BIC) penalty for its symbols.
        discount: the absolute discount subtracted from each count and redistributed to the other
            symbols.
    """

    max_depth: int = 3
    min_count: int = 3
    min_divergence: float = 0.01
    discount: float = 0.75


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree. A word with count c has root probability (c + 1) / `root_total`.

    Attributes:
        runs: the `run`, `depth` and `count` of every word, retained context and symbol following
            one. Only contexts have a `log_backoff`, and only their symbols have a `log_lift`.
        depth: an upper bound on the depth of the n-grams.
    """

    runs: DataFrame
    depth: int
    train_tokens: int
    root_total: int


def grow(texts: DataFrame, params: SuffixTreeParams) -> SuffixTree:
    """Fit a suffix tree on the `text` column: count n-grams in one pass per depth, then prune."""
    spark = texts.sparkSession
    with _training_conf(spark):
        word_counts, totals = materialize_measured(
            count_words(texts), tokens=F.sum("count"), words=F.count("*")
        )
        token_count, level_size = totals["tokens"] or 0, totals["words"]
        root_total = token_count + level_size + 1
        levels = []
        parents = word_counts.withColumns(
            {
                "suffix": F.lit(None).cast("bigint"),
                "probability": (F.col("count") + 1) / root_total,
            }
        )
        while level_size and len(levels) < params.max_depth:
            parent_filter = spark.sparkContext.broadcast(
                RunFilter.of(parents, level_size)
            )
            ngram_counts, level_size = materialize_counted(
                count_ngrams(
                    texts, len(levels) + 1, params.min_count, parent_filter, token_count
                )
            )
            parent_filter.destroy()
            if level_size:
                hot_keys = {
                    join_key: detect_hot_keys(ngram_counts, [join_key], level_size)
                    for join_key in ("context", "suffix")
                }
                parents = materialize(
                    _with_probabilities(ngram_counts, parents, hot_keys, params)
                )
                levels.append((parents, hot_keys["context"]))
            discard(ngram_counts)
        ngrams = _prune_tree(word_counts, levels, root_total, params)
    for materialized_df in (word_counts, *(level for level, _ in levels)):
        discard(materialized_df)
    return SuffixTree(ngrams, len(levels), token_count, root_total)


@contextmanager
def _training_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _TRAINING_CONF}
    for key, value in _TRAINING_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _with_probabilities(
    ngrams: DataFrame,
    parents: DataFrame,
    hot_keys: dict[str, HotKeys],
    params: SuffixTreeParams,
) -> DataFrame:
    """Add each n-gram's discounted `probability` and statistics from the parent level.

    `inherited` is the suffix's probability. `total` and `fallback` are the context's count and
    suffix.
    """
    suffixes = parents.select("run", "probability").toDF("suffix", "inherited")
    contexts = parents.select("run", "count", "suffix").toDF(
        "context", "total", "fallback"
    )
    ngrams = salted_join(ngrams, suffixes, ["suffix"], ["run"], hot=hot_keys["suffix"])
    ngrams = salted_join(
        ngrams, contexts, ["context"], ["run"], hot=hot_keys["context"]
    )
    return ngrams.withColumn(
        "probability", (F.col("count") - params.discount) / F.col("total")
    )


def _select_retained_contexts(
    level: DataFrame,
    child_contexts: DataFrame | None,
    root_total: int,
    params: SuffixTreeParams,
) -> DataFrame:
    """Select contexts that diverge from their suffix or are the suffix of a retained child."""
    count, total = F.col("count"), F.col("total")
    contexts = level.groupBy("context", "total", "fallback").agg(
        F.count("*").alias("symbols"),
        F.sum(count).alias("listed"),
        F.sum(count * F.log(F.col("probability") / F.col("inherited"))).alias("gain"),
        ((1 - F.sum("probability")) / (1 - F.sum("inherited"))).alias("backoff"),
    )
    gain = F.col("gain") + (total - F.col("listed")) * F.log("backoff")
    bic_penalty = F.col("symbols") * math.log(root_total) / 2
    is_retained = gain > F.greatest(params.min_divergence * total, bic_penalty)
    if child_contexts is not None:
        child_counts = child_contexts.groupBy(F.col("fallback").alias("context")).agg(
            F.count("*").alias("heirs")
        )
        contexts = contexts.join(child_counts, "context", "left")
        is_retained |= F.col("heirs").isNotNull()
    log_backoff = F.log10("backoff").alias("log_backoff")
    return contexts.filter(is_retained).select(
        "context", "total", "fallback", log_backoff
    )


def _prune_tree(
    word_counts: DataFrame,
    levels: list[tuple[DataFrame, HotKeys]],
    root_total: int,
    params: SuffixTreeParams,
) -> DataFrame:
    dfs = [word_counts.withColumn("depth", F.lit(0))]
    retained_by_depth = {}
    log_lift = F.log10(F.col("probability") / F.col("inherited")) - F.col("log_backoff")
    for depth, (level, hot_keys) in reversed(list(enumerate(levels, 1))):
        retained = materialize(
            _select_retained_contexts(
                level, retained_by_depth.get(depth + 1), root_total, params
            )
        )
        retained_by_depth[depth], backoffs = retained, retained.select(
            "context", "log_backoff"
        )
        symbols = salted_join(level, backoffs, ["context"], ["run"], hot=hot_keys)
        contexts = retained.drop("fallback").withColumnsRenamed(
            {"context": "run", "total": "count"}
        )
        dfs += [
            symbols.select(
                "run", "count", F.lit(depth).alias("depth"), log_lift.alias("log_lift")
            ),
            contexts.withColumn("depth", F.lit(depth - 1)),
        ]
    delta_columns = dict.fromkeys(
        ("log_backoff", "log_lift"), F.lit(None).cast("double")
    )
    dfs[0] = dfs[0].withColumns(delta_columns)
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    sums = (F.sum(name).alias(name) for name in delta_columns)
    ngrams = materialize(combined.groupBy("run", "depth", "count").agg(*sums))
    for materialized_df in retained_by_depth.values():
        discard(materialized_df)
    return ngrams
