"""Compute exact set intersection sizes without generating all pairs of sets.

Every function takes `memberships`: distinct, materialized (`owner`, `member`) rows. The sets can
be, for example, the users of each contract or the contracts of each wallet.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.operators.lineage import (
    materialize,
    materialize_counted,
    materialize_measured,
)
from bridgelens.operators.ordering import top_per_group
from bridgelens.operators.skew import (
    detect_hot_keys,
    salted_many_to_many_join,
    salted_join,
)

# Members in at most this many sets are "narrow"; the rest are "wide". This bounds the fan-out per
# row when narrow members are expanded into pairs of sets.
NARROW_LIMIT = 256
_MIN_SHARED = 2


def fingerprint() -> Column:
    """Return a 128-bit aggregate hash that is equal for groups with the same distinct members."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(field), "member")).alias(field)
        for field in ("high", "low")
    )
    return F.struct(*hashes)


def count_shared(
    pairs: DataFrame, memberships: DataFrame, pair_count: int
) -> DataFrame:
    """Add the intersection size `shared` to materialized set pairs (`a`, `size_a`, `b`, `size_b`).

    Disjoint pairs are dropped. Each member of the smaller set is looked up in the larger one, so no
    set is ever collected.
    """
    a_is_smaller = F.col("size_a") <= F.col("size_b")
    oriented_pairs = pairs.withColumns(
        {
            "owner": F.when(a_is_smaller, F.col("a")).otherwise(F.col("b")),
            "larger": F.when(a_is_smaller, F.col("b")).otherwise(F.col("a")),
        }
    )
    members = memberships.select("owner", "member")
    hot_keys = detect_hot_keys(oriented_pairs, ["owner"], pair_count)
    return (
        salted_join(oriented_pairs, members, ["owner"], ["larger"], hot=hot_keys)
        .join(members.toDF("larger", "member"), ["larger", "member"], "left_semi")
        .groupBy(*pairs.columns)
        .agg(F.count("*").alias("shared"))
    )


def find_top_overlaps(
    memberships: DataFrame, count: int, narrow_limit: int = NARROW_LIMIT
) -> DataFrame:
    """For each set `a`, find the `count` sets `b` that share the most members (at least two).

    The result is exact, with ties broken by the lowest `b`. Only narrow members are expanded into
    pairs. A wide member, such as a bot that calls every contract, adds at most one to a pair's
    count, so it is only looked up for pairs that could still rank in the top `count`.

    Returns `a`, `b`, `shared` and `rank`.
    """
    member_frequencies = memberships.groupBy("member").agg(
        F.count("*").alias("breadth")
    )
    wide_members, wide_count = materialize_counted(
        member_frequencies.filter(F.col("breadth") > narrow_limit)
    )
    if wide_count:
        flagged_df = salted_join(
            memberships, wide_members, ["member"], ["owner"], "left"
        )
        is_wide = F.col("breadth").isNotNull()
        wide_memberships = materialize(flagged_df.filter(is_wide))
        overlaps = _add_wide_members(
            _count_narrow_overlaps(flagged_df.filter(~is_wide)), wide_memberships, count
        )
    else:
        overlaps = _count_narrow_overlaps(memberships)

    return _keep_top_overlaps(
        overlaps.filter(F.col("shared") >= _MIN_SHARED), "a", count
    )


def _count_narrow_overlaps(narrow_memberships: DataFrame) -> DataFrame:
    return (
        narrow_memberships.groupBy("member")
        .agg(F.collect_list("owner").alias("owners"))
        .select(F.explode("owners").alias("a"), "owners")
        .select("a", F.explode("owners").alias("b"))
        .filter(F.col("a") != F.col("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )


def _keep_top_overlaps(overlaps: DataFrame, group: str, count: int) -> DataFrame:
    return top_per_group(overlaps, [group], [F.desc("shared"), "b"], count, "rank")


def _add_wide_members(
    overlaps: DataFrame, wide_memberships: DataFrame, count: int
) -> DataFrame:
    """Add shared wide members to the narrow counts of pairs that could rank in the top `count`."""
    overlaps, pair_count = materialize_counted(overlaps)
    shared = F.col("shared")

    # A set's narrow overlap at rank `count` is a lower bound on its top total overlaps.
    top_narrow_overlaps = materialize(_keep_top_overlaps(overlaps, "a", count))
    lower_bounds = top_narrow_overlaps.filter(F.col("rank") == count).select(
        F.col("a").alias("owner"), shared
    )
    set_stats, metrics = materialize_measured(
        wide_memberships.groupBy("owner")
        .agg(F.count("*").alias("size"), fingerprint().alias("kind"))
        .join(lower_bounds, "owner", "left")
        .withColumn("floor", F.greatest(shared, F.lit(_MIN_SHARED)))
        .drop("shared"),
        undecided=F.count_if(F.col("size") >= F.col("floor")),
    )

    hot_keys = detect_hot_keys(overlaps, ["a"], pair_count)
    stats_a = set_stats.select(
        F.col("owner").alias("a"), F.col("size").alias("size_a"), "floor"
    )
    stats_b = set_stats.select(F.col("owner").alias("b"), F.col("size").alias("size_b"))
    pairs = salted_join(
        overlaps.toDF("a", "b", "narrow"), stats_a, ["a"], ["b"], hot=hot_keys
    )
    pairs = salted_join(pairs, stats_b, ["b"], ["a"], hot=hot_keys)
    upper_bound = F.col("narrow") + F.least("size_a", "size_b")
    wide_overlaps = _count_pair_overlaps(
        pairs.filter(upper_bound >= F.col("floor")), wide_memberships
    )
    total_overlaps = wide_overlaps.select("a", "b", shared + F.col("narrow"))

    # A pair may appear more than once; its highest count is the complete one.
    candidates = top_narrow_overlaps.select("a", "b", shared).union(total_overlaps)
    if metrics["undecided"]:
        candidates = candidates.union(
            _find_wide_only_overlaps(wide_memberships, set_stats, count)
        )
    return candidates.groupBy("a", "b").agg(F.max(shared).alias("shared"))


def _find_wide_only_overlaps(
    wide_memberships: DataFrame, set_stats: DataFrame, count: int
) -> DataFrame:
    """Find top overlaps by wide members alone, for sets with enough to reach their lower bound.

    Sets with the same fingerprint (`kind`) have identical wide members. Only one representative per
    fingerprint is compared, and only its first `count` + 1 sets can win a tie. The largest
    representatives are counted first to tighten the lower bound. To reach a bound of f, a match
    must share a member other than the f - 1 most frequent, so only those other members are used to
    generate candidates (prefix filtering).
    """
    top_sets = top_per_group(set_stats, ["kind"], ["owner"], count + 1, "place")
    # No salting is needed: each set accounts for at most one of each wide member's many rows.
    representatives = wide_memberships.join(
        top_sets.filter(F.col("place") == 1), "owner"
    )
    representatives = materialize(
        representatives.select(
            F.col("kind").alias("owner"), "size", "member", "breadth"
        )
    )
    eligible_sets = set_stats.filter(F.col("size") >= F.col("floor"))
    lower_bounds = eligible_sets.groupBy(F.col("kind").alias("a")).agg(
        F.min("floor").alias("floor")
    )

    members_a = representatives.toDF("a", "size_a", "member", "breadth").join(
        lower_bounds, "a", "left_semi"
    )
    frequency_window = Window.partitionBy("a").orderBy(F.desc("breadth"), "member")
    members_a = materialize(
        members_a.withColumn("place", F.row_number().over(frequency_window))
    )
    members_b = representatives.drop("breadth").toDF("b", "size_b", "member")
    pair_cols = ["a", "size_a", "b", "size_b"]
    hot_keys = detect_hot_keys(representatives, ["member"], paired=True)

    largest_sets = top_per_group(
        members_b, ["member"], [F.desc("size_b"), "b"], count + 1, "rank"
    )
    rarest_members = members_a.filter(F.col("place") == F.col("size_a"))
    seed_pairs = salted_join(
        rarest_members, largest_sets, ["member"], ["a"], hot=hot_keys
    ).select(pair_cols)
    seed_bounds = _keep_top_overlaps(
        _count_pair_overlaps(seed_pairs, representatives), "a", count + 1
    ).filter(F.col("rank") == count + 1)
    lower_bounds = lower_bounds.union(seed_bounds.select("a", "shared"))
    lower_bounds = lower_bounds.groupBy("a").agg(F.max("floor").alias("floor"))

    prefixes = members_a.join(lower_bounds, "a").filter(
        F.col("place") >= F.col("floor")
    )
    candidates = salted_many_to_many_join(
        prefixes, members_b, ["member"], ["a"], hot_keys
    )
    overlaps = (
        _count_pair_overlaps(
            candidates.filter(F.col("size_b") >= F.col("floor"))
            .select(pair_cols)
            .distinct(),
            representatives,
        )
        .select(F.col("a").alias("kind"), F.col("b").alias("kind_b"), "shared")
        .join(top_sets.select("kind", "owner").toDF("kind_b", "b"), "kind_b")
    )
    top_overlaps = _keep_top_overlaps(overlaps, "kind", count + 1)
    owner_overlaps = salted_join(
        eligible_sets.select("kind", "owner"), top_overlaps, ["kind"], ["owner"]
    )
    return owner_overlaps.filter(F.col("owner") != F.col("b")).select(
        "owner", "b", "shared"
    )


def _count_pair_overlaps(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    pairs, pair_count = materialize_counted(pairs)
    return count_shared(pairs, memberships, pair_count)
