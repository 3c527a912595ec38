"""Tests that each pipeline stage drops exactly the documents designed to trigger it."""

from random import Random

import pytest

import corpus_pipeline
from bridgelens.operators.lineage import materialize
from tests.builders import create_df
from tests.llm.corpus import create_documents_df
from tests.support import tuples


def random_text(seed: int, alphabet: str, num_words: int = 80) -> str:
    rng = Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=3)) for _ in range(num_words))


@pytest.fixture
def folder(spark, tmp_path) -> str:
    """Return a data directory with labels for even IDs only, marking those >= 100 as toxic."""
    label_rows = [(doc_id, int(doc_id >= 100)) for doc_id in range(0, 130, 2)]
    labels_df = create_df(spark, {"doc_id": "bigint", "toxic": "int"}, label_rows)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, folder):
    languages = ["abcde", "vwxyz", "klmno"]
    rows = [(n, random_text(n, languages[n % 3]), languages[n % 3]) for n in range(130)]
    rows[100:] = [
        (doc_id, f"{text} rotter", language) for doc_id, text, language in rows[100:]
    ]
    rows += [
        (200, None, None),
        (201, "", "abcde"),
        (202, "1 2 3", None),
        (203, "一二三四五六七八九十", None),
    ]
    rows += [(300, rows[1][1].upper(), None), (301, rows[3][1] + " abc", None), rows[5]]
    rows += [
        (None, random_text(400, "abcde"), None),
        (401, random_text(401, "abcde", 30_000), None),
    ]
    expected_drops = [
        {200, 201, 202, 203},
        set(range(100, 130)),
        {1, None},
        {301},
        set(),
    ]

    docs_df = source_df = create_documents_df(spark, rows, lang="string")
    remaining_ids = {row[0] for row in rows}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, expected_drops, strict=True
    ):
        assert docs_df.columns == source_df.columns
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, folder)),
            remaining_ids - dropped_ids,
        )
        assert {
            doc_id for (doc_id,) in tuples(docs_df, "doc_id")
        } == remaining_ids, name
    assert docs_df.filter("start = 0").count() == len(remaining_ids)


def test_empty_input_returns_no_sequences(spark, folder):
    create_documents_df(spark, [], lang="string").write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).isEmpty()
