"""Write pages to WARC files, deduplicating large payloads."""

import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.llm.documents import deduplicate_by_id
from bridgelens.llm.joins import Stored, store
from bridgelens.llm.tasks import map_rows
from bridgelens.llm.warc_format import GZIP_SUFFIX, MAX_HEADER_BYTES, serialize_record
from bridgelens.sources.files import locate

# WARC profile for revisit records whose payload is identical to that of the referenced record.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    compress: bool = False,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one WARC record per page to a new directory and return the record count per file.

    Among pages with identical payloads of at least `min_revisit_bytes`, the highest id is written
    as a response record and the rest as revisit records. Null HTML becomes an empty payload. URLs
    that are null, empty or too long for a header become `about:blank`, and control characters are
    escaped. Rows with a null id are dropped, and duplicate ids keep the greatest row in sort order.
    """
    file_system, location = locate(pages.sparkSession, output_dir)
    if file_system.exists(location):
        raise FileExistsError(f"archives need a new folder: {output_dir}")
    file_system.mkdirs(location)
    uri = file_system.makeQualified(location).toUri().toASCIIString()

    payloads = pages.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(url_column).alias("url"),
        F.coalesce(F.col(html_column).cast("binary"), F.lit(b"")).alias("payload"),
    )
    payloads = deduplicate_by_id(payloads, "id")
    with_original_ids = _find_duplicate_payloads(payloads, min_revisit_bytes).sift(
        payloads, "id", "left"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_partition, uri, compress, uuid.uuid4(), date)
    return store(
        map_rows(with_original_ids, write_partition, "file string, records bigint")
    ).rows


def _find_duplicate_payloads(payloads: DataFrame, min_bytes: int) -> Stored:
    """Map each duplicate `id` to its `original`. Uses SHA-256 to avoid SHA-1 collision attacks."""
    large_payloads = payloads.filter(F.length("payload") >= min_bytes)
    digests = store(
        large_payloads.select("id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    ).rows
    id_bounds = F.min("id").alias("first"), F.max("id").alias("original")
    digest_groups = digests.groupBy("digest").agg(*id_bounds)
    duplicate_groups = store(digest_groups.filter(F.col("first") < F.col("original")))
    duplicates = duplicate_groups.attach_to(digests, ["digest"], "id").filter(
        F.col("id") < F.col("original")
    )
    return store(duplicates.select("id", "original"))


def _write_partition(
    uri: str, compress: bool, crawl: uuid.UUID, date: str, pages: Iterator[tuple]
) -> Iterator[tuple[str, int]]:
    """Write a partition to a temporary file, then rename it so task retries are idempotent."""
    file_system, output_dir = FileSystem.from_uri(uri)
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc{GZIP_SUFFIX if compress else ''}"
    temp_path = f"{output_dir}/.{uuid.uuid4().hex}.draft"
    record_count = 0
    with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        for page in pages:
            record = _build_page_record(crawl, date, *page)
            stream.write(
                gzip.compress(record, compresslevel=6, mtime=0) if compress else record
            )
            record_count += 1
    file_system.move(temp_path, f"{output_dir}/{file_name}")
    yield f"{uri}/{file_name}", record_count


def _build_page_record(
    crawl: uuid.UUID,
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    original_id: int | None,
) -> bytes:
    def build_record_id(source_page_id: int) -> str:
        return f"<{uuid.uuid5(crawl, str(source_page_id)).urn}>"

    target_uri = quote(url or "", safe=string.punctuation)
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": (
            target_uri if 0 < len(target_uri) < MAX_HEADER_BYTES // 2 else "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is None:
        return serialize_record(headers, _HTTP_HEADER % len(payload) + payload)
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE_URI,
        "WARC-Refers-To": build_record_id(original_id),
    }
    return serialize_record(headers, _HTTP_HEADER % len(payload))
