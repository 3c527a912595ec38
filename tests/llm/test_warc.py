"""WARC round-trip tests. The pages containing fake WARC records are synthetic test data."""

import gzip
import hashlib

import pytest

from bridgelens.llm import queries
from bridgelens.llm.warc_format import serialize_record
from bridgelens.llm.warc_reader import describe_payloads, read_archives
from bridgelens.llm.warc_writer import write_archives
from tests.builders import create_df
from tests.llm.corpus import assert_matches_sql, with_conflicting_columns
from tests.support import tuples

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
FAKE_WARC_RECORD = serialize_record(
    {"WARC-Type": "response", "Page-ID": 666}, b"not a record"
).decode()


@pytest.mark.parametrize(
    ("range_bytes", "compress"), [(701, False), (1 << 20, False), (701, True)]
)
def test_records_embedded_in_payloads_are_not_parsed(
    spark, tmp_path, range_bytes, compress
):
    # With its terminator stripped, a fake record appears to end where the next real one starts.
    htmls = [
        FAKE_WARC_RECORD * 30,
        FAKE_WARC_RECORD[:-4],
        None,
        "",
        "WARC/1.1\r\n",
        "é\r\n\r\n\0",
        FAKE_WARC_RECORD[:-9],
    ]
    urls = ["http://a/é b", "x\r\nContent-Length: 0", None, "", "u" * 2**20, "u", "u"]
    pages_df = create_df(spark, PAGE_SCHEMA, zip(range(7), urls, htmls, strict=True))
    output_dir = str(tmp_path / "with blank")
    write_archives(
        with_conflicting_columns(pages_df).coalesce(1), output_dir, compress=compress
    )
    actual = tuples(
        read_archives(spark, output_dir, range_bytes), "page_id", "payload", "url"
    )
    assert [row[:2] for row in actual] == list(
        enumerate((html or "").encode() for html in htmls)
    )
    expected_urls = [
        "http://a/%C3%A9%20b",
        "x%0D%0AContent-Length:%200",
        *["about:blank"] * 3,
    ]
    assert [url for *_, url in actual[:5]] == expected_urls


def test_deduplicates_only_large_payloads(spark, tmp_path, nothing_is_small):
    large = "é" * 500
    small = "x" * 999
    huge = "y" * 3_000_000
    htmls = {1: large, 2: large, 3: large, 4: small, 5: small, 6: huge}
    rows = [
        (page_id, "u", html)
        for page_id, html in [*htmls.items(), (3, large), (None, large)]
    ]
    write_archives(create_df(spark, PAGE_SCHEMA, rows), str(tmp_path / "new"))
    payloads_df = describe_payloads(
        read_archives(spark, str(tmp_path / "new"), 1 << 20)
    )
    types_and_refs = [("revisit", 3)] * 2 + [("response", None)] * 4
    assert tuples(payloads_df) == [
        (
            page_id,
            len(html.encode()),
            hashlib.sha1(html.encode()).hexdigest(),
            *type_and_ref,
        )
        for (page_id, html), type_and_ref in zip(
            htmls.items(), types_and_refs, strict=True
        )
    ]
    archive_bytes = b"".join(
        file.read_bytes() for file in (tmp_path / "new").glob("*.warc")
    )
    assert archive_bytes.count(large.encode()) == 1


def test_reports_corruption_and_reads_third_party_records(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\ncontent-length:2\r\n\r\nhi\r\n\r\n"
    )
    files = {"cut": record + record[:-5], "empty": b"", "junk": b"?" + record}
    for name, content in files.items():
        (tmp_path / f"{name}.warc").write_bytes(content)
    actual = tuples(
        read_archives(spark, str(tmp_path), 50), "offset", "record_type", "payload"
    )
    assert actual == [
        (0, "damaged", None),
        (0, "resource", b"hi"),
        (len(record), "damaged", None),
    ]


def test_archive_nested_in_compressed_record_is_read_as_payload(spark, tmp_path):
    inner = gzip.compress(FAKE_WARC_RECORD.encode()) * 5
    outer = gzip.compress(
        serialize_record({"WARC-Type": "resource"}, inner), compresslevel=0
    )
    (tmp_path / "nested.warc.gz").write_bytes(outer + outer[:-1])
    actual = tuples(
        read_archives(spark, str(tmp_path), 300), "offset", "record_type", "payload"
    )
    assert actual == [(0, "resource", inner), (len(outer), "damaged", None)]


def test_empty_input_writes_no_records_and_overwrite_raises(spark, tmp_path):
    pages_df = create_df(spark, PAGE_SCHEMA, [])
    output_dir = str(tmp_path / "new")
    assert write_archives(pages_df, output_dir).isEmpty()
    assert describe_payloads(read_archives(spark, output_dir)).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_sample_matches_sql_definition(spark, sample_dir):
    result_df = queries.archive_round_trip(spark, sample_dir)
    assert_matches_sql(result_df, "archive_round_trip", sample_dir)
