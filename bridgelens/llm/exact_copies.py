"""Exact deduplication with an extendible hash index, using only built-in Spark functions.

Texts are compared byte for byte after lowercasing A to Z. Null equals the empty string, and long
texts are never truncated. A text's *key* is the leading bits of its SHA-256. A directory maps key
ranges to buckets. Each bucket is one Parquet file, written by the task that owns the range. Hash
collisions are resolved by chaining, so distinct texts are never merged.

Rows with a null id are dropped. For duplicate ids, the text that sorts last is used.
"""

import json
import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bridgelens.llm.documents import get_texts_by_id
from bridgelens.llm.joins import Stored, store
from bridgelens.scratch import scratch_path
from bridgelens.session import get_shuffle_partitions
from bridgelens.sources.files import Journal

_MAX_KEY_BITS = 60
_MAX_BUCKET_KEYS = 1 << 20


def lowercase_ascii(text: Column) -> Column:
    """Lowercase A to Z only. Pure ASCII text uses `lower`, which is many times faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


@dataclass(frozen=True)
class Directory:
    """Maps slots to buckets. A key's leading bits are its slot index."""

    key_bits: int
    buckets: list[int]

    @property
    def depth(self) -> int:
        """The global depth: the number of key bits used to index the directory."""
        return len(self.buckets).bit_length() - 1

    @classmethod
    def grown(cls, key_bits: int, histogram: list[int], capacity: int) -> "Directory":
        """Build a directory by splitting overflowing buckets in half.

        The directory doubles whenever the bucket to split has only one slot.

        Args:
            histogram: key counts for equal-width key ranges. Its length must be a power of two,
                and no count may exceed `capacity`.
        """
        slots, spans = [0], [(0, len(histogram))]
        bucket = 0
        while bucket < len(spans):
            low, high = spans[bucket]
            if sum(histogram[low:high]) <= capacity:
                bucket += 1
                continue
            if high - low == len(histogram) // len(slots):
                slots = [bucket_id for bucket_id in slots for _ in range(2)]
            middle = (low + high) // 2
            width = len(histogram) // len(slots)
            slots[middle // width : high // width] = [len(spans)] * (
                (high - middle) // width
            )
            spans[bucket] = (low, middle)
            spans.append((middle, high))
        return cls(key_bits, slots)

    def bucket_of(self, key_column: str) -> Column:
        """Return the bucket id for each key in `key_column`."""
        slots = F.from_json(F.lit(json.dumps(self.buckets)), "array<int>")
        return F.get(
            slots, F.shiftright(key_column, self.key_bits - self.depth).cast("int")
        )


class HashIndex:
    """A hash index in a shared folder. Its directory is written last and acts as the commit marker."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._buckets = f"{folder}/buckets"
        self._journal = Journal(spark, f"{folder}/directory")

    def directory(self) -> Directory:
        """Load the stored directory."""
        if not (entry := self._journal.latest()):
            raise FileNotFoundError(f"no index at {self._journal.folder}")
        return Directory(entry["key_bits"], entry["buckets"])

    def entries(self) -> DataFrame:
        """Read one entry per distinct text. `content` is set only for texts whose keys collide."""
        return self.spark.read.schema(
            "bucket int, key bigint, link int, keep_id bigint, group_size bigint, content binary"
        ).parquet(self._buckets)

    def write(self, directory: Directory, groups: DataFrame) -> None:
        """Repartition the distinct texts by bucket, chain key collisions and write the index."""
        key_window = Window.partitionBy("bucket", "key")
        bucketed = groups.withColumn("bucket", directory.bucket_of("key"))
        bucketed.repartitionById(max(directory.buckets) + 1, "bucket").select(
            "bucket",
            "key",
            F.row_number().over(key_window.orderBy("content")).alias("link"),
            "keep_id",
            "group_size",
            F.when(F.count("*").over(key_window) > 1, F.col("content")).alias(
                "content"
            ),
        ).write.parquet(self._buckets)
        self._journal.add(
            {"key_bits": directory.key_bits, "buckets": directory.buckets}
        )

    def lookup(
        self,
        new_documents: DataFrame,
        indexed_documents: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return the id and `keep_id` of each new document that duplicates an indexed text."""
        directory = self.directory()
        probes = _add_hash_keys(
            get_texts_by_id(new_documents, id_column, text_column), directory.key_bits
        )
        probes = store(probes.withColumn("bucket", directory.bucket_of("key")))
        probed_buckets = [
            row["bucket"] for row in probes.rows.select("bucket").distinct().collect()
        ]
        entries = (
            self.entries()
            .filter(F.col("bucket").isin(probed_buckets))
            .select("key", "keep_id")
        )
        candidates = store(
            entries.join(probes.side, "key").select("id", "content", "keep_id")
        )
        indexed_texts = get_texts_by_id(indexed_documents, id_column, text_column).toDF(
            "keep_id", "text"
        )
        # As a plain filter, the comparison would become a join key and lowercase every indexed text.
        matched_ids = F.when(
            F.col("content") == _normalized_text_bytes(), F.array("keep_id")
        )
        return indexed_texts.join(candidates.side, "keep_id").select(
            F.col("id").alias(id_column), F.explode(matched_ids).alias("keep_id")
        )


def find_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    index_folder: str | None = None,
    bucket_capacity: int | None = None,
    key_bits: int = _MAX_KEY_BITS,
) -> DataFrame:
    """Return each document's id, `keep_id`, `group_size`, `kept` and `text_sha256`.

    The document with the highest id in each duplicate group is kept. Only texts that share a key
    are compared, and partial aggregation means each task shuffles just one row per group, however
    many duplicates it reads.

    Args:
        index_folder: a new shared folder for the index. Defaults to a scratch folder.
        bucket_capacity: maximum number of keys per bucket. The default gives about one bucket
            per shuffle partition, capped at a million keys.
        key_bits: key length in bits. Fewer bits give longer collision chains but the same result.
    """
    if not 0 < key_bits <= _MAX_KEY_BITS:
        raise ValueError(f"a key has 1 to {_MAX_KEY_BITS} bits")
    spark = documents.sparkSession
    texts = get_texts_by_id(documents, id_column, text_column)
    hashed = store(_add_hash_keys(texts, key_bits).drop("content")).rows
    aggregations = F.max("id").alias("keep_id"), F.count("*").alias("group_size")
    keys = store(hashed.groupBy("key").agg(*aggregations))

    is_duplicate = F.col("group_size") > 1
    duplicate_keys = store(keys.rows.filter(is_duplicate).select("key"))
    candidates = store(
        duplicate_keys.attach_to(hashed.select("id", "key"), ["key"], "id")
    )
    contents = candidates.sift(texts, "id").select(
        "id", "key", _normalized_text_bytes().alias("content")
    )
    groups = contents.groupBy("key", "content").agg(*aggregations)

    default_capacity = min(
        math.ceil(2 * keys.count / get_shuffle_partitions(spark)), _MAX_BUCKET_KEYS
    )
    index = HashIndex(spark, index_folder or scratch_path(spark, "hash-index"))
    index.write(
        _build_directory(keys, key_bits, max(bucket_capacity or default_capacity, 1)),
        groups.unionByName(keys.rows.filter(~is_duplicate), allowMissingColumns=True),
    )

    members = _members(index.entries().filter(is_duplicate), candidates.rows, contents)
    keep_id = F.coalesce("keep_id", "id")
    return hashed.join(members.side, "id", "left").select(
        F.col("id").alias(id_column),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("id")).alias("kept"),
        "text_sha256",
    )


def _normalized_text_bytes() -> Column:
    return lowercase_ascii(F.col("text")).cast("binary")


def _add_hash_keys(texts: DataFrame, key_bits: int) -> DataFrame:
    hash_prefix = F.conv(
        F.substring("text_sha256", 1, _MAX_KEY_BITS // 4), 16, 10
    ).cast("bigint")
    return (
        texts.select("id", _normalized_text_bytes().alias("content"))
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("key", F.shiftright(hash_prefix, _MAX_KEY_BITS - key_bits))
    )


def _build_directory(keys: Stored, key_bits: int, capacity: int) -> Directory:
    """Build the directory from a key histogram, refining its ranges until none exceeds `capacity`."""
    depth = (keys.count // capacity).bit_length()
    while True:
        depth = min(depth + 2, key_bits)
        counts = dict(
            keys.rows.groupBy(F.shiftright("key", key_bits - depth)).count().collect()
        )
        if max(counts.values(), default=0) <= capacity:
            histogram = [counts.get(prefix, 0) for prefix in range(1 << depth)]
            return Directory.grown(key_bits, histogram, capacity)


def _members(entries: DataFrame, candidates: DataFrame, contents: DataFrame) -> Stored:
    """Join each duplicate to its index entry by key, or by key and content if keys collide."""
    is_chained = F.col("content").isNotNull()
    columns = ["id", "keep_id", "group_size"]
    members = (
        store(entries.filter(~is_chained))
        .attach_to(candidates, ["key"], "id")
        .select(*columns)
    )
    if (chained := store(entries.filter(is_chained))).count:
        content_matches = chained.attach_to(contents, ["key", "content"], "id")
        members = members.union(content_matches.select(*columns))
    return store(members)
