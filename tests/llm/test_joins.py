"""Tests that joining a materialized result gives the same rows with or without broadcasting."""

import pytest

from bridgelens.llm.joins import store
from tests.llm.corpus import create_documents_df
from tests.support import tuples


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sift_matches_plain_join(spark, nothing_is_small, how):
    large_df = create_documents_df(
        spark, [(doc_id, "a", 0, 0) for doc_id in range(99)], word="int", bits="int"
    )
    lookup = store(
        spark.range(0, 200, 7).selectExpr("int(id) AS doc_id", "-id AS other")
    )
    assert tuples(lookup.sift(large_df, "doc_id", how)) == tuples(
        large_df.join(lookup.rows, "doc_id", how)
    )
