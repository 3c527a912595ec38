"""Tests that results are unchanged when each input task fails once after emitting its rows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from bridgelens.llm.exact_copies import find_exact_duplicates
from bridgelens.llm.packing import PackingConfig, pack_documents
from bridgelens.llm.pieces import get_tokenizer_path
from bridgelens.llm.warc_reader import read_archives
from bridgelens.llm.warc_writer import write_archives
from tests.builders import create_df
from tests.llm.corpus import create_documents_df, random_words
from tests.support import tuples


def with_one_time_failure(df: DataFrame) -> DataFrame:
    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the task is lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_task_retry_archives_each_page_once(spark, tmp_path):
    rows = [
        (page_id, "http://example.org/", f"<p>{page_id}</p>")
        for page_id in range(30_000)
    ]
    pages_df = create_df(
        spark, {"page_id": "bigint", "url": "string", "html": "string"}, rows
    )
    output_dir = str(tmp_path / "archives")
    written_df = write_archives(with_one_time_failure(pages_df), output_dir)
    assert sum(count for (count,) in tuples(written_df, "records")) == len(rows)
    actual = tuples(read_archives(spark, output_dir), "page_id", "payload")
    assert actual == [(page_id, html.encode()) for page_id, _, html in rows]


def test_task_retry_counts_duplicates_once(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, f"text {doc_id % 3}") for doc_id in range(30)]
    )
    actual = tuples(
        find_exact_duplicates(with_one_time_failure(docs_df)),
        "doc_id",
        "keep_id",
        "group_size",
    )
    assert actual == [(doc_id, 27 + doc_id % 3, 10) for doc_id in range(30)]


def test_task_retry_does_not_change_packing(spark):
    docs_df = create_documents_df(
        spark, [(i, " ".join(random_words(i, i))) for i in range(40)]
    )
    packing_args = get_tokenizer_path("byte_bpe_50k.json"), PackingConfig(
        capacity=64, open_windows=4
    )
    assert tuples(
        pack_documents(with_one_time_failure(docs_df), *packing_args)
    ) == tuples(pack_documents(docs_df, *packing_args))
