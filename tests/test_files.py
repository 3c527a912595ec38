"""Tests for CSV and text file I/O. Edge-case and malformed inputs are synthetic."""

from decimal import Decimal
from itertools import product

import pytest
from bridgelens.plans import transform
from bridgelens.sources import exports, extracts
from bridgelens.sources.csv_files import read_csv, write_csv
from bridgelens.sources.milestones import read_milestones
from tests.builders import EXPORT_HEADER, export_line, create_df, transaction
from tests.support import collect_records, session_conf, tuples


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    characters = ["", '"', ",", "\\", "\n", "\r", " ", "#", "\0", "é", "😀"]
    texts = [None, "\\N", "x" * 100_000, *map("".join, product(characters, repeat=3))]
    schema = {"first": "string", "serial": "int", "last": "string"}
    df = create_df(
        spark, schema, [(text, serial, text) for serial, text in enumerate(texts)]
    )
    write_csv(df, str(tmp_path / "out"))
    assert tuples(read_csv(spark, str(tmp_path / "out"), schema)) == tuples(df)


@pytest.mark.parametrize("block_bytes", ["4096", "128m"])
def test_malformed_line_handling_is_independent_of_partition_size(
    spark, workspace, tmp_path, block_bytes
):
    lines = [
        '1,"a,""b""",5',
        "",
        "   ",
        "2,cut",
        '3,"open',
        "4,a,5,x",
        "five,a,5",
        "6,\\ ,",
    ]
    source_dir = tmp_path / "raw"
    source_dir.mkdir()
    (source_dir / "a.csv").write_text(
        "\n".join(["", "row_no,hash,nonce", *lines * 200])
    )
    (source_dir / "b.csv").write_bytes(
        "\N{BYTE ORDER MARK}nonce,other,row_no\r\n8,x,7\r\n".encode()
    )
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        df = extracts.RAW_TRANSACTIONS.read(str(source_dir), workspace)

    valid_rows = [(1, 'a,"b"', "5"), (2, "cut", None), (6, "\\ ", None)]
    assert tuples(df, "row_no", "tx_hash", "nonce") == sorted(valid_rows * 200) + [
        (7, None, "8")
    ]
    quarantined_df = (
        workspace.quarantine("raw_transaction_lines").read().drop("file_path")
    )
    assert tuples(quarantined_df)[:3] == [
        (7, '3,"open', "unclosed_quote"),
        (8, "4,a,5,x", "extra_fields"),
        (9, "five,a,5", "bad_value"),
    ]
    report = collect_records(workspace.table("reports/raw_transaction_lines").read())
    assert report == [{"whole": 401, "padded": 200, "blank": 400, "quarantined": 600}]


def test_truncated_line_in_typed_extract_is_not_padded(workspace, tmp_path):
    source_path = tmp_path / "processed.csv"
    source_path.write_text("hash,value_eth,is_error\na,1.5e-05,True\nb,12")
    df = extracts.TRANSACTIONS.read(str(source_path), workspace)
    assert tuples(df) == [("a", Decimal("0.000015"), True)]


def test_accepts_raw_files_with_explorer_column_names_and_no_row_number(
    spark, workspace, tmp_path
):
    header = (
        "hash,blockNumber,timeStamp,from,to,value,gasPrice,gasUsed,nonce,confirmations"
    )
    source_path = tmp_path / "raw.csv"
    source_path.write_bytes(
        f"{header}\r\na,1,1,x,,1,1,1,7,0\r\na,1,1,x,,1,1,1,3,0\r\n".encode()
    )
    report = transform.process_transactions(str(source_path), workspace)
    assert report == {"raw_rows": 2, "duplicates_removed": 1, "rows": 1, "rejected": 0}
    processed_df = extracts.TRANSACTIONS.read(
        workspace.processed_transactions, workspace
    )
    assert tuples(processed_df, "tx_hash", "nonce_int") == [("a", 7)]

    batch = exports.export_batch_from_folder(spark, workspace.processed_transactions)
    assert tuples(exports.parse_lines(batch.lines), *processed_df.columns) == tuples(
        processed_df
    )


def test_malformed_lines_are_quarantined_with_file_and_line_number(spark):
    lines = [
        "functionName,other,nonce_int",
        '" a,""b""\\",x,+5',
        "",
        '"open,x,1',
        "a,x",
        "a,x,1.0",
    ]
    batch = exports.export_batch_from_texts(
        create_df(spark, "tx_exports", [(7, "\r\n".join(lines))])
    )
    validated = exports.split_valid_and_rejected(
        exports.parse_lines(batch.lines)
    ).stored()
    assert tuples(
        validated.accepted, "line_no", "function_name", "nonce_int", "tx_hash"
    ) == [(2, ' a,"b"\\', 5, None)]
    assert tuples(validated.rejected) == [
        (7, 4, '"open,x,1', "unclosed quote"),
        (7, 5, "a,x", "wrong number of fields"),
        (7, 6, "a,x,1.0", "bad nonce_int"),
    ]


def test_reading_file_splits_yields_same_lines_as_whole_files(spark, tmp_path):
    texts = [
        "\r\n".join([EXPORT_HEADER, *map(export_line, range(400))]),
        f"{EXPORT_HEADER}\n",
        "hash\n\na\rb\n",
    ]
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        folder_batch = exports.export_batch_from_folder(spark, str(tmp_path))
    text_batch = exports.export_batch_from_texts(
        create_df(spark, "tx_exports", enumerate(texts, start=1))
    )
    assert tuples(folder_batch.lines) == tuples(text_batch.lines)
    assert folder_batch.files.count() == 3


def test_milestones_preserve_text_after_unquoted_commas(spark, tmp_path):
    calendar_path = tmp_path / "calendar.csv"
    calendar_path.write_text(
        'month,a,b\n\n2025-03, Kites ,1,200 "badges"\n2025-13,a\n2025-04\n'
    )
    assert tuples(read_milestones(spark, str(calendar_path))) == [
        (3, "2025-03", "Kites", '1,200 "badges"'),
        (5, "2025-04", None, None),
    ]
