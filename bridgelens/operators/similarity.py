"""Near-duplicate set detection using MinHash locality-sensitive hashing (LSH).

As in `overlap`, `memberships` must be distinct, materialized rows of (`owner`, `member`).
"""

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.functions.bits import bit_mask
from bridgelens.operators.graphs import connected_components
from bridgelens.operators.lineage import HEX_CODEC, materialize, materialize_counted
from bridgelens.operators.lookup import sift
from bridgelens.operators.overlap import count_shared, fingerprint
from bridgelens.operators.rows import first_per_key, last_per_key, union_all
from bridgelens.operators.skew import (
    detect_hot_keys,
    salted_many_to_many_join,
    salted_join,
)
from bridgelens.session import get_shuffle_partitions

_FALSE_NEGATIVE_RATE = 0.001
# Buckets with more sets than this are dense, and are split before generating candidate pairs.
_CROWDED_ABOVE = 64
_MEMBERS_FOR_ONE_TASK = 10_000
_BUCKETS_PER_TASK = 200_000
# Members that collide on a bit under one hash function rarely collide under the other.
_FINGERPRINT_HASHES = {"marks": F.hash, "other_marks": F.xxhash64}


def _meets_threshold(part: Column, threshold: Fraction, whole: Column) -> Column:
    return part * threshold.denominator >= whole * threshold.numerator


class SimilarSets:
    """Find sets of at least `min_size` members whose Jaccard similarity meets a threshold.

    Identical sets are first deduplicated by fingerprint (`kind`). MinHash banding then generates
    candidate pairs, with a false negative rate of 0.1% at the threshold regardless of size, and
    far lower for more similar pairs. Every match is verified exactly. Most buckets hold a single
    set and are pruned early. Members are shuffled as hashes; their original values are fetched
    only for the sets that still need to be compared.
    """

    def __init__(self, memberships: DataFrame, min_size: int, threshold: Fraction):
        self._memberships = memberships
        self._threshold = threshold
        self._hot_owners = detect_hot_keys(memberships, ["owner"])
        set_fingerprint = fingerprint()
        for name, hash_func in _FINGERPRINT_HASHES.items():
            set_fingerprint = set_fingerprint.withField(
                name, F.bit_or(bit_mask(F.pmod(hash_func("member"), 64).cast("int")))
            )
        self._sets, self._set_count = materialize_counted(
            memberships.groupBy("owner")
            .agg(F.count("*").alias("size"), set_fingerprint.alias("kind"))
            .filter(F.col("size") >= min_size)
        )
        self._kinds = materialize(
            self._sets.groupBy("kind", "size").agg(
                F.min("owner").alias("owner"), F.count("*").alias("owners")
            )
        )
        tokens = self._of_kinds(
            memberships.withColumn("member", F.xxhash64("member")), self._kinds
        )
        band_length = _choose_band_length(self._set_count)
        collision_probability = min(
            float(threshold) ** band_length, 1 - _FALSE_NEGATIVE_RATE
        )
        num_bands = math.ceil(
            math.log(_FALSE_NEGATIVE_RATE) / math.log(1 - collision_probability)
        )
        buckets = _drop_singleton_buckets(
            _assign_lsh_buckets(tokens, self._set_count, num_bands, band_length)
        )
        self._sparse, self._crowded = _split_dense_buckets(
            buckets, self._members, threshold
        )

    def pairs(self) -> DataFrame:
        """Return each similar pair `a` < `b` with its intersection size (`shared`) and `jaccard`."""
        candidates = [self._meetings(self._sparse, self._sparse, crowded=False)]
        if self._crowded is not None:
            candidates.append(self._meetings(self._crowded, self._crowded))
        near_matches = self._verified(union_all(candidates))
        exact_matches = self._kinds.filter(F.col("owners") > 1).select(
            "kind", "kind", "size", F.lit(1.0)
        )
        fingerprint_pairs = near_matches.union(exact_matches).toDF(
            "kind_a", "kind_b", "shared", "jaccard"
        )

        # Every pair in a large group of identical sets must be output, so salt to distribute the work.
        owners = self._sets.select("owner", "kind")
        hot_fingerprints = detect_hot_keys(self._sets, ["kind"], paired=True)
        pairs = salted_join(
            owners.toDF("a", "kind_a"),
            fingerprint_pairs,
            ["kind_a"],
            ["a"],
            hot=hot_fingerprints,
        )
        pairs = salted_many_to_many_join(
            pairs, owners.toDF("b", "kind_b"), ["kind_b"], ["a"], hot_fingerprints
        )
        is_unique_pair = (F.col("kind_a") != F.col("kind_b")) | (
            F.col("a") < F.col("b")
        )
        return pairs.filter(is_unique_pair).select(
            F.least("a", "b").alias("a"),
            F.greatest("a", "b").alias("b"),
            "shared",
            "jaccard",
        )

    def families(self) -> DataFrame:
        """Cluster similar sets into connected components.

        Returns `owner`, `family`, `family_size` and `size` for each owner with at least one match.

        Sets in a dense bucket are first compared with one representative. Further pairs must
        include a set outside the bucket's largest component, so a farm of near-duplicates takes
        linear work. Sets in sparse buckets are paired directly, unless they are already connected
        through a representative.
        """
        edges, candidates, sparse = [], [], self._sparse
        if self._crowded is not None:
            edges.append(self._verified(self._meetings_with_leaders()))
            labels, label_count = materialize_counted(
                _label_components(edges).toDF("owner", "label")
            )
            outside_largest, in_largest = self._apart(labels)
            candidates.append(
                self._meetings(outside_largest, outside_largest.union(in_largest))
            )
            candidates.append(self._meetings(in_largest, outside_largest))
            maybe_labelled, unlabelled = sift(
                sparse, labels.select("owner"), label_count
            )
            sparse = unlabelled.unionByName(
                _with_component_labels(maybe_labelled, labels)
            )
        candidates.append(self._meetings(sparse, sparse, crowded=False))
        edges.append(self._verified(union_all(candidates)))

        distinct_sets = self._kinds.join(
            _label_components(edges).toDF("kind", "label"), "kind", "left"
        )
        distinct_sets = materialize(
            distinct_sets.withColumn("label", F.coalesce("label", "kind"))
        )
        clusters = distinct_sets.groupBy("label").agg(
            F.min("owner").alias("family"), F.sum("owners").alias("family_size")
        )
        set_clusters = self._spread(
            distinct_sets.select("kind", "label"), clusters, "label", "kind"
        )
        members = self._spread(
            self._sets, set_clusters.filter(F.col("family_size") > 1), "kind", "owner"
        )
        return members.select("owner", "family", "family_size", "size")

    def _of_kinds(self, memberships: DataFrame, distinct_sets: DataFrame) -> DataFrame:
        """Materialize each distinct set's memberships and `size`, with its fingerprint as `owner`."""
        rows = salted_join(
            memberships, distinct_sets, ["owner"], ["member"], hot=self._hot_owners
        )
        rows = rows.select(F.col("kind").alias("owner"), "size", "member")
        return materialize(rows, codec=HEX_CODEC)

    def _members(self, fingerprints: DataFrame) -> DataFrame:
        """Apply `_of_kinds` to a single column of fingerprints, without shuffling all other sets."""
        fingerprints, fingerprint_count = materialize_counted(
            fingerprints.toDF("kind").distinct()
        )
        distinct_sets, _ = sift(self._kinds, fingerprints, fingerprint_count)
        distinct_sets = materialize(
            distinct_sets.join(fingerprints, "kind", "left_semi")
        )
        return self._of_kinds(
            sift(self._memberships, distinct_sets.select("owner"), fingerprint_count)[
                0
            ],
            distinct_sets,
        )

    def _spread(
        self, rows: DataFrame, other: DataFrame, key: str, spread_by: str
    ) -> DataFrame:
        return salted_join(
            rows,
            other,
            [key],
            [spread_by],
            hot=detect_hot_keys(rows, [key], self._set_count),
        )

    def _meetings(
        self, smaller: DataFrame, larger: DataFrame, crowded: bool = True
    ) -> DataFrame:
        """Generate candidate pairs that share a bucket and have compatible sizes and different labels."""
        columns = ["owner", "size", "label", "bucket"]
        sets_a = (
            smaller.filter("as_smaller")
            .select(columns)
            .toDF("a", "size_a", "label_a", "bucket")
        )
        sets_b = larger.select(columns).toDF("b", "size_b", "label_b", "bucket")
        size_a, size_b = F.col("size_a"), F.col("size_b")
        is_ordered = (size_a < size_b) | (
            (size_a == size_b) & (F.col("a") < F.col("b"))
        )
        hot_buckets = (
            detect_hot_keys(sets_b, ["bucket"], paired=True) if crowded else {}
        )
        return (
            salted_many_to_many_join(sets_b, sets_a, ["bucket"], ["b"], hot_buckets)
            .filter(is_ordered & _meets_threshold(size_a, self._threshold, size_b))
            .filter(F.col("label_a") != F.col("label_b"))
            .select("a", "size_a", "b", "size_b")
        )

    def _meetings_with_leaders(self) -> DataFrame:
        """Pair each set in a dense bucket with the smallest one, which has the fewest extra members."""
        entries = self._crowded.select("bucket", "owner", "size")
        representatives = first_per_key(entries, ["bucket"], ["size", "owner"])
        representatives = representatives.toDF("bucket", "a", "size_a")
        candidates = salted_join(
            entries.toDF("bucket", "b", "size_b"), representatives, ["bucket"], ["b"]
        )
        return candidates.filter(F.col("a") != F.col("b")).select(
            "a", "size_a", "b", "size_b"
        )

    def _apart(self, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the labelled entries outside and inside each dense bucket's largest component."""
        entries = materialize(_with_component_labels(self._crowded, labels))
        label_counts = entries.groupBy(
            "bucket", F.col("label").alias("commonest")
        ).count()
        largest_components = last_per_key(label_counts, ["bucket"], ["count"])
        entries = materialize(
            salted_join(entries, largest_components, ["bucket"], ["owner"])
        )
        is_in_largest = F.col("label") == F.col("commonest")
        return entries.filter(~is_in_largest), entries.filter(is_in_largest)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs whose exact Jaccard similarity meets the threshold.

        False positives grow faster than the number of sets, so a bitmap filter prunes them before
        any shuffle: each bit that differs between two sets' `marks` implies an unshared member.
        """
        bitmap_diffs = (
            F.col("a")[name].bitwiseXOR(F.col("b")[name])
            for name in _FINGERPRINT_HASHES
        )
        min_unshared = F.greatest(*map(F.bit_count, bitmap_diffs))
        total_size = F.col("size_a") + F.col("size_b")
        prefiltered = pairs.filter(
            _meets_threshold(
                total_size - min_unshared, self._threshold, total_size + min_unshared
            )
        )
        candidates, pair_count = materialize_counted(prefiltered.distinct())
        members = self._members(candidates.select(F.explode(F.array("a", "b"))))
        intersection_size = F.col("shared")
        union_size = total_size - F.col("shared")
        return materialize(
            count_shared(candidates, members, pair_count)
            .filter(_meets_threshold(intersection_size, self._threshold, union_size))
            .select(
                "a",
                "b",
                intersection_size,
                (intersection_size / union_size).alias("jaccard"),
            )
        )


def _label_components(edges: list[DataFrame]) -> DataFrame:
    return connected_components(union_all(edges).select("a", "b").toDF("src", "dst"))


def _with_component_labels(entries: DataFrame, labels: DataFrame) -> DataFrame:
    joined = entries.drop("label").join(labels, "owner", "left")
    return joined.withColumn("label", F.coalesce("label", "owner"))


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Drop single-entry buckets and materialize the rest. A few may pass the approximate filter."""
    entries = materialize(entries)
    shared_buckets = (
        entries.groupBy("bucket").count().filter(F.col("count") > 1).select("bucket")
    )
    filtered, _ = sift(entries, *materialize_counted(shared_buckets))
    return materialize(filtered)


def _split_dense_buckets(
    buckets: DataFrame,
    get_members: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
) -> tuple[DataFrame, DataFrame | None]:
    """Return sparse bucket entries, and dense ones (or None) subdivided by prefix filtering.

    Sets with a common subset, such as a campaign's contracts, can fill a bucket without meeting
    the threshold. Two sets that do meet it must share a member in their prefixes when sorted
    rarest first (Bayardo, Ma and Srikant, 2007). A shorter prefix suffices for the smaller set,
    and its entries are flagged `as_smaller`.
    """
    bucket_sizes = buckets.groupBy("bucket").agg(F.count("*").alias("sharers"))
    dense_buckets, dense_count = materialize_counted(
        bucket_sizes.filter(F.col("sharers") > _CROWDED_ABOVE)
    )
    default_columns = {"as_smaller": F.lit(True), "label": F.col("owner")}
    if not dense_count:
        return buckets.withColumns(default_columns), None

    maybe_dense, sparse = sift(buckets, dense_buckets.select("bucket"), dense_count)
    with_sizes = materialize(
        salted_join(maybe_dense, dense_buckets, ["bucket"], ["owner"], "left")
    )
    sparse = sparse.unionByName(
        with_sizes.filter(F.col("sharers").isNull()).drop("sharers")
    )
    dense_entries = with_sizes.filter(F.col("sharers").isNotNull()).select(
        "owner", "bucket"
    )
    members = get_members(dense_entries.select("owner"))
    frequencies = members.groupBy("member").count()
    hot_members = detect_hot_keys(members, ["member"])

    # Each of these sets resembles many others, so no single owner skews the window.
    size = F.col("size")
    frequency_rank = F.col("from_here_on")
    frequency_window = Window.partitionBy("owner").orderBy(F.desc("count"), "member")
    prefix_entries = (
        salted_join(members, frequencies, ["member"], ["owner"], hot=hot_members)
        .withColumn("from_here_on", F.row_number().over(frequency_window))
        .filter(_meets_threshold(frequency_rank, threshold, size))
        .withColumn(
            "as_smaller",
            _meets_threshold(frequency_rank, 2 * threshold / (1 + threshold), size),
        )
        .join(dense_entries, "owner")
        .withColumns(
            {"bucket": F.xxhash64("bucket", "member"), "label": F.col("owner")}
        )
    )
    return sparse.withColumns(default_columns), _drop_singleton_buckets(
        prefix_entries.select(*buckets.columns, *default_columns)
    )


def _choose_band_length(set_count: int) -> int:
    """Return the number of MinHashes per band. More sets need longer bands to limit false positives."""
    return max(4, math.ceil(math.log10(set_count + 1)) + 1)


def _assign_lsh_buckets(
    hashed_members: DataFrame, set_count: int, num_bands: int, band_length: int
) -> DataFrame:
    """Assign one `bucket` per set and band.

    Sets with Jaccard similarity J collide in a band with probability J^band_length.

    Members are repartitioned by owner so that the MinHashes, which far outnumber them, are never
    shuffled. Only very large sets stay distributed across partitions.
    """

    def compute_buckets(tokens: DataFrame) -> DataFrame:
        minhashes = (
            F.min(F.xxhash64("token", "band", F.lit(index)))
            for index in range(band_length)
        )
        return (
            tokens.withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
            .groupBy("owner", "size", "band")
            .agg(F.xxhash64(*minhashes).alias("bucket"))
            .drop("band")
        )

    tokens = hashed_members.withColumnRenamed("member", "token")
    num_partitions = max(
        get_shuffle_partitions(tokens.sparkSession),
        set_count * num_bands // _BUCKETS_PER_TASK,
    )
    is_large = F.col("size") > _MEMBERS_FOR_ONE_TASK
    repartitioned = tokens.filter(~is_large).repartition(num_partitions, "owner")
    return compute_buckets(repartitioned).union(
        compute_buckets(tokens.filter(is_large))
    )
