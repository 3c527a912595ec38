"""A parallel WARC reader that splits files into byte ranges and verifies record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so it
only reports candidates: offsets that look like a header, each with the implied offset of the next
record. The real records are those reachable from the start of the file. Pointer jumping finds them
in a logarithmic number of steps, first within each split and then across splits.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgelens.llm.joins import store
from bridgelens.llm.tasks import map_rows
from bridgelens.llm.warc_format import GZIP_SUFFIX, FileSplit, parse
from bridgelens.operators.lineage import materialize, materialize_measured

DAMAGED = "damaged"

_RECORD_SCHEMA = (
    "file string, offset bigint, record_type string, record_id string, refers_to_id string, "
    "url string, page_id string, payload binary"
)
_NAMED_FIELDS = (
    "warc-type",
    "warc-record-id",
    "warc-refers-to",
    "warc-target-uri",
    "page-id",
)


def read_archives(
    spark: SparkSession, directory: str, split_bytes: int = 8 << 20
) -> DataFrame:
    """Read the records of a directory's `.warc` and `.warc.gz` files, which may be of any size.

    Returns `file`, `offset`, `record_type`, `record_id`, `refers_to_id`, `url`, `page_id` and
    `payload`. Missing fields are null, and an empty file or directory yields no rows. If a file is
    truncated or its record chain is broken, one row of type `damaged` reports the offset and the
    rest of the file is skipped.
    """
    files = spark.read.format("binaryFile").load(
        directory, pathGlobFilter="*.{warc,warc.gz}"
    )
    split_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    ranges = files.filter(F.col("length") > 0).select(
        F.col("_metadata.file_path").alias("file"),
        "length",
        F.explode(split_starts).alias("start"),
    )
    ranges = ranges.select("file", "start", (F.col("start") + split_bytes).alias("end"))
    ranges, metrics = materialize_measured(
        ranges, ranges=F.count("*"), last=F.max("start")
    )
    num_partitions = max(metrics["ranges"], 1)

    candidate_schema = "file string, offset bigint, successor bigint"
    candidates = materialize(
        map_rows(
            ranges.repartition(num_partitions),
            _scan_candidate_offsets,
            candidate_schema,
        )
    )
    split_offsets = _resolve_split_offsets(
        candidates, ranges, (metrics["last"] or 0) // split_bytes
    )
    end = F.col("offset") - F.col("offset") % split_bytes + split_bytes
    aligned_splits = split_offsets.withColumn("end", end).repartition(num_partitions)
    records = map_rows(aligned_splits, _read_split_records, _RECORD_SCHEMA)
    return records.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def describe_payloads(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per record.

    Size and SHA-1 are computed from the bytes read. A revisit record takes both from the response
    it references, and `refers_to` holds that response's page id. All three are null if the response
    is missing.
    """
    payload_size = F.length("payload").cast("bigint")
    payload_columns = {
        "payload_bytes": payload_size,
        "payload_digest": F.sha1("payload"),
    }
    output_columns = ["page_id", *payload_columns, "record_type"]
    summaries = store(
        records.withColumns(payload_columns).select(
            *output_columns, "record_id", "refers_to_id"
        )
    ).rows
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = summaries.filter(is_revisit).select(
        "page_id", "record_type", "refers_to_id"
    )
    responses = summaries.filter(~is_revisit)

    originals = responses.select(
        F.col("record_id").alias("refers_to_id"),
        F.col("page_id").alias("refers_to"),
        *payload_columns,
    ).join(revisits.select("refers_to_id").distinct(), "refers_to_id")
    resolved = store(originals).attach_to(revisits, ["refers_to_id"], "page_id", "left")
    return resolved.select(*output_columns, "refers_to").unionByName(
        responses.select(*output_columns), True
    )


def _resolve_split_offsets(
    candidates: DataFrame, ranges: DataFrame, max_hops: int
) -> DataFrame:
    """Return the `file` and first record `offset` of each split reachable from the file's start.

    After k steps, all offsets fewer than 2^k hops from the start are known, and the next jump spans
    2^k hops.
    """
    join_keys = ["file", "offset"]
    reachable = ranges.filter(F.col("start") == 0).select(
        "file", F.col("start").alias("offset")
    )
    if not max_hops:
        return reachable
    targets = reachable.union(candidates.select("file", "successor")).distinct()
    jumps = materialize(candidates.join(targets, join_keys, "left_semi"))
    for step in range(max_hops.bit_length()):
        if step:
            doubled_jumps = jumps.toDF("file", "origin", "offset").join(
                jumps, join_keys
            )
            jumps = materialize(
                doubled_jumps.select(
                    "file", F.col("origin").alias("offset"), "successor"
                )
            )
        reachable = reachable.union(
            materialize(jumps.join(reachable, join_keys).select("file", "successor"))
        )
    return reachable


@contextmanager
def _open_split(uri: str, start: int, end: int) -> Iterator[FileSplit]:
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as source:
        yield FileSplit(source, start, end, uri.endswith(GZIP_SUFFIX))


def _scan_candidate_offsets(ranges: Iterator[tuple]) -> Iterator[tuple[str, int, int]]:
    """Yield each candidate in a split with the first offset its chain reaches outside the split."""
    for file, start, end in ranges:
        with _open_split(file, start, end) as split:
            candidates = list(split.candidates())
        offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T
        while (has_local_successor := np.isin(successors, offsets, kind="sort")).any():
            successors[has_local_successor] = successors[
                np.searchsorted(offsets, successors[has_local_successor])
            ]
        for offset, successor in zip(
            offsets.tolist(), successors.tolist(), strict=True
        ):
            if successor >= end:
                yield file, offset, successor


def _read_split_records(stretches: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the records that start between each split's verified offset and its end."""
    for file, offset, end in stretches:
        with _open_split(file, offset, end) as split:
            while offset < split.end:
                if (result := split.record_at(offset)) is None:
                    yield file, offset, DAMAGED, None, None, None, None, None
                    break
                record, successor = result
                fields, payload = parse(record)
                yield file, offset, *map(fields.get, _NAMED_FIELDS), payload
                offset = successor
