"""Near-duplicate detection: an exact Jaccard self-join on word shingles, using parity sketches.

Texts are lowercased (A-Z only) and split on ASCII whitespace. Documents with identical shingle sets
form an equivalence class, represented by its lowest id. `candidates.stars` joins the classes'
sketches to generate candidates, folded sketches prune most of them, and the rest are verified
against their full shingle sets.

A null or blank text has no shingles and matches nothing. Texts are never truncated. The similarity
threshold is inclusive. Rows with a null id are dropped, and duplicate ids keep the maximum text.
Shingles are identified by 64-bit hashes.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens.llm.candidates import stars
from bridgelens.llm.components import lowest_reachable, relabel_ids
from bridgelens.llm.documents import get_texts_by_id
from bridgelens.llm.joins import Stored, store
from bridgelens.llm.parity import ShingleSimilarity, fold_sketch, fold_to_common_width
from bridgelens.llm.tasks import map_batches_to_rows, map_rows
from bridgelens.operators.skew import detect_hot_keys, salted_join
from bridgelens.session import get_shuffle_partitions

TILE_ROWS = 256


class JaccardJoin:
    """A similarity self-join on documents. The constructor runs candidate generation eagerly."""

    def __init__(
        self,
        documents: DataFrame,
        similarity: ShingleSimilarity = ShingleSimilarity(),
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        self._similarity = similarity
        self._id_column = id_column
        texts = get_texts_by_id(documents, id_column, text_column)

        profile_fn = partial(_sketch_documents, similarity, _fingerprint_sketch)
        profiles = map_batches_to_rows(
            texts, profile_fn, "id bigint, size bigint, fingerprint binary"
        )
        self._profiles = store(profiles)
        self._copies = _copies(self._profiles)
        shingle_count = self._profiles.rows.agg(F.sum("size")).first()[0] or 0
        self._stars = stars(texts, self._copies, shingle_count, similarity)

        candidate_ids = self._stars.rows.select(
            F.explode(F.array("leader", "id")).alias("id")
        )
        candidate_texts = self._stars.summary(candidate_ids.distinct()).sift(
            texts, "id", "left_semi"
        )
        schema = "id bigint, size bigint, folded binary, sketch binary"
        sketches = map_batches_to_rows(
            candidate_texts,
            partial(_sketch_documents, similarity, _serialize_sketch),
            schema,
        )
        self._sketches = store(sketches).side

    def classes(self) -> DataFrame:
        """Return each document's id, `n_shingles` and `class_id` (lowest id with the same set)."""
        return self._classes().toDF(self._id_column, "n_shingles", "class_id")

    def links(self) -> DataFrame:
        """Return all matching class pairs (`class_a` < `class_b`) with their `jaccard` score."""
        members = self._stars.rows.withColumn("component", F.col("id"))
        edges = self._leader_links().rows.union(self._member_links(members).rows)
        endpoints = F.least("src", "dst").alias("class_a"), F.greatest(
            "src", "dst"
        ).alias("class_b")
        return edges.select(*endpoints, "jaccard").distinct()

    def components(self) -> DataFrame:
        """Return each document's id, `n_shingles` and `component_id` (lowest connected id).

        Members of a star (candidate group) are first compared with its leader. Only those still in
        different components are then compared pairwise, so a cluster of near-duplicates takes
        linear work. The new edges merge whole components without revisiting their internal edges.
        """
        labels = lowest_reachable(self._leader_links().rows)
        members = self._stars.rows.withColumn("component", F.col("id"))
        member_edges = self._member_links(
            relabel_ids(members, "component", labels, "leader")
        )

        classes = self._classes().toDF("id", "size", "component")
        documents = relabel_ids(classes, "component", labels, "id")
        if member_edges.count:
            cross_edges = member_edges.rows.select(
                "src", "dst", F.xxhash64("src", "dst").alias("lot")
            )
            for endpoint in ("src", "dst"):
                cross_edges = relabel_ids(cross_edges, endpoint, labels, "lot")
            merged_labels = lowest_reachable(cross_edges.drop("lot").distinct())
            documents = relabel_ids(documents, "component", merged_labels, "id")
        return documents.toDF(self._id_column, "n_shingles", "component_id")

    def _classes(self) -> DataFrame:
        joined = self._profiles.rows.join(self._copies.side, "id", "left")
        return joined.select("id", "size", F.coalesce("original", "id"))

    def _leader_links(self) -> Stored:
        pairs = replace(
            self._stars, rows=self._stars.rows.selectExpr("id AS src", "leader AS dst")
        )
        screen_fn = partial(_screen_pairs, self._similarity)
        candidates = map_rows(
            self._with(pairs, "size", "folded"), screen_fn, "src bigint, dst bigint"
        )
        return self._verified(store(candidates))

    def _member_links(self, members: DataFrame) -> Stored:
        """Find edges between members of the same star that are in different components."""
        tile_plans = self._stars.summary(_plan_tiles(members))
        enriched = tile_plans.attach_to(members, ["leader"], "id")
        enriched = enriched.join(self._sketches.select("id", "size", "folded"), "id")
        member = F.struct("id", "component", "size", "folded", "is_row", "is_column")
        tiles = (
            enriched.select("*", F.inline(_assign_member_tiles()))
            .repartition(
                get_shuffle_partitions(members.sparkSession), "leader", "row", "column"
            )
            .groupBy("leader", "row", "column")
            .agg(F.collect_list(member).alias("members"))
        )
        screen_fn = partial(_screen_tiles, self._similarity)
        candidates = map_rows(
            tiles.select("members"), screen_fn, "src bigint, dst bigint"
        )
        return self._verified(store(candidates.distinct()))

    def _verified(self, pairs: Stored) -> Stored:
        verify_fn = partial(_verify_pairs, self._similarity)
        schema = "src bigint, dst bigint, jaccard double"
        return store(map_rows(self._with(pairs, "sketch"), verify_fn, schema))

    def _with(self, pairs: Stored, *columns: str) -> DataFrame:
        """Join the given sketch columns for `src`, then `dst`. Hot keys are salted to limit skew."""
        joined = pairs.rows
        for side, other_side in (("src", "dst"), ("dst", "src")):
            prefixed_columns = (F.col(name).alias(f"{side}_{name}") for name in columns)
            sketches = self._sketches.select(F.col("id").alias(side), *prefixed_columns)
            hot_keys = detect_hot_keys(pairs.rows, [side], pairs.count)
            joined = salted_join(joined, sketches, [side], [other_side], hot=hot_keys)
        added_columns = (
            f"{side}_{name}" for side in ("src", "dst") for name in columns
        )
        return joined.select("src", "dst", *added_columns)


def _copies(profiles: Stored) -> Stored:
    """Map each duplicate `id` to its `original`, the lowest id with the same shingle set."""
    classes = (
        profiles.rows.filter(F.col("size") > 0)
        .groupBy("fingerprint")
        .agg(F.min("id").alias("original"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    members = profiles.summary(classes).attach_to(profiles.rows, ["fingerprint"], "id")
    return store(
        members.filter(F.col("id") != F.col("original")).select("id", "original")
    )


def _plan_tiles(members: DataFrame) -> DataFrame:
    """Find each multi-component star's `largest` component and count blocks outside and in it."""
    multi_component_stars = (
        members.groupBy("leader", "component")
        .count()
        .groupBy("leader")
        .agg(
            F.max(F.struct("count", "component")).alias("top"),
            F.sum("count").alias("members"),
        )
        .filter(F.col("members") > F.col("top.count"))
    )
    return multi_component_stars.select(
        "leader",
        F.col("top.component").alias("largest"),
        F.ceil((F.col("members") - F.col("top.count")) / TILE_ROWS).alias(
            "outer_blocks"
        ),
        F.ceil(F.col("top.count") / TILE_ROWS).alias("inner_blocks"),
    )


def _assign_member_tiles() -> Column:
    """Assign a member to its tiles (block pairs), skipping pairs within the largest component."""
    outer = F.col("outer_blocks")
    inner = F.col("inner_blocks")
    is_inner = F.col("component") == F.col("largest")
    id_hash = F.xxhash64("id")
    block = F.when(is_inner, outer + F.pmod(id_hash, inner)).otherwise(
        F.pmod(id_hash, outer)
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(is_inner, outer).otherwise(outer + inner) - 1
    )
    return F.transform(
        other_blocks,
        lambda other_block: F.struct(
            F.least(block, other_block).alias("row"),
            F.greatest(block, other_block).alias("column"),
            (block <= other_block).alias("is_row"),
            (block >= other_block).alias("is_column"),
        ),
    )


def _sketch_documents(
    similarity: ShingleSimilarity, forms, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        sketches = similarity.sketches(batch["text"])
        for doc_id, sketch in zip(batch["id"].to_pylist(), sketches, strict=True):
            yield doc_id, len(sketch), *forms(sketch)


def _fingerprint_sketch(sketch: np.ndarray) -> tuple[bytes]:
    return (hashlib.blake2b(sketch, digest_size=16).digest(),)


def _serialize_sketch(sketch: np.ndarray) -> tuple[bytes, bytes]:
    return fold_sketch(sketch), sketch.tobytes()


def _screen_pairs(
    similarity: ShingleSimilarity, pairs: Iterator[tuple]
) -> Iterator[tuple[int, int]]:
    for src, dst, src_size, src_folded, dst_size, dst_folded in pairs:
        src_bits, dst_bits = fold_to_common_width([src_folded, dst_folded])
        if similarity.may_link(src_size, src_bits, dst_size, dst_bits):
            yield src, dst


def _screen_tiles(
    similarity: ShingleSimilarity, tiles: Iterator[tuple]
) -> Iterator[tuple[int, int]]:
    for (members,) in tiles:
        ids, components, sizes, is_row, is_column = (
            np.array([member[name] for member in members])
            for name in ("id", "component", "size", "is_row", "is_column")
        )
        folded = fold_to_common_width([member["folded"] for member in members])
        for row in is_row.nonzero()[0]:
            mask = (
                is_column
                & (components != components[row])
                & (~is_row | (ids > ids[row]))
            )
            is_candidate = similarity.may_link(
                sizes[row], folded[row], sizes[mask], folded[mask]
            )
            for other_id in ids[mask][is_candidate].tolist():
                yield min(other_id, int(ids[row])), max(other_id, int(ids[row]))


def _verify_pairs(
    similarity: ShingleSimilarity, pairs: Iterator[tuple]
) -> Iterator[tuple[int, int, float]]:
    for src, dst, *sketches in pairs:
        src_sketch, dst_sketch = (
            np.frombuffer(sketch, np.uint64) for sketch in sketches
        )
        intersection_size = len(
            np.intersect1d(src_sketch, dst_sketch, assume_unique=True)
        )
        union_size = len(src_sketch) + len(dst_sketch) - intersection_size
        if 100 * intersection_size >= similarity.percent * union_size:
            yield src, dst, intersection_size / union_size
