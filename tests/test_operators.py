"""Test that skew-aware operators match their built-in equivalents and keep partitions balanced."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bridgelens.operators import rows as shaping
from bridgelens.operators import skew
from bridgelens.operators.ordering import with_position, with_running_values
from bridgelens.operators.skew import detect_hot_keys, salted_join
from bridgelens.schemas import ETH
from tests.builders import WEI, create_df
from tests.support import session_conf, tuples

PRODUCTION_SAMPLE_FRACTION = skew._SAMPLE_FRACTION
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with 50% of rows on one hot key, 10% on null and the rest on low-frequency keys."""
    rng = Random(0)
    keys = (
        ["hot"] * 1000 + [None] * 200 + [f"k{rng.randrange(300)}" for _ in range(800)]
    )
    rng.shuffle(keys)
    amounts = rng.choices([None, WEI, 7 + WEI], k=len(keys))
    rows = zip(keys, range(-1000, 1000), amounts, strict=True)
    return create_df(spark, {"key": "string", "step": "int", "amount": ETH}, rows)


def max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = create_df(
        spark, {"n": "int", "key": "string"}, enumerate(["hot", "hot", "k1", None])
    )
    salted_df = salted_join(skewed, right_df, ["key"], ["step"], how)
    assert tuples(salted_df) == tuples(skewed.join(right_df, "key", how))


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_detects_only_high_frequency_keys_as_hot(spark, monkeypatch, partitions):
    monkeypatch.setattr(skew, "_SAMPLE_FRACTION", PRODUCTION_SAMPLE_FRACTION)
    uniform_key = F.col("id") % 1000
    df = spark.range(2_000_000).withColumns(
        {"even": uniform_key, "skewed": F.greatest(uniform_key, F.lit(99))}
    )
    with session_conf(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert detect_hot_keys(df, ["even"]) == {}
        hot_keys = detect_hot_keys(df, ["skewed"])
    assert tuples(
        df.filter(skew.is_hot(["skewed"], hot_keys)).select("skewed").distinct()
    ) == [(99,)]


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="replicated"):
        salted_join(skewed, skewed, ["key"], ["step"], "full")


def test_hot_key_is_split_across_partitions(spark, skewed):
    key_counts = skewed.groupBy("key").count()
    joined_df = salted_join(skewed, key_counts, ["key"], ["step"], "left")
    with session_conf(spark, FORCE_SHUFFLE_CONF):
        running_sums = with_running_values(
            skewed, ["key"], ["step"], sums={"sum": "amount"}
        )
        assert (
            max_partition_size(skewed.join(key_counts, "key", "left").dropna(how="all"))
            >= 1000
        )
        assert max_partition_size(joined_df.dropna(how="all")) < 500
        assert max_partition_size(running_sums.dropna(how="all")) < 500


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("sliced", [False, True])
def test_running_values_match_window_functions(spark, skewed, descending, sliced):
    order = F.desc("step") if descending else F.asc("step")
    with session_conf(spark, FORCE_SHUFFLE_CONF):
        actual_df = with_running_values(
            skewed,
            ["key"],
            [order],
            sums={"total": "amount"},
            sums_before={"before": "amount"},
            previous={"last_step": "step", "last_amount": "amount"},
            hot=detect_hot_keys(skewed, ["key"]) if sliced else {},
        )
    window = Window.partitionBy("key").orderBy(order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.withColumns(
        {
            "total": F.sum("amount").over(window),
            "before": F.sum("amount").over(preceding_window),
            "last_step": F.lag("step").over(window),
            "last_amount": F.last("amount", True).over(preceding_window),
        }
    )
    assert tuples(actual_df) == tuples(expected_df)


@pytest.mark.parametrize("group", [[], ["is_hot"]])
def test_positions_match_row_numbers(spark, skewed, group):
    df = skewed.withColumn("is_hot", skewed.key.eqNullSafe("hot"))
    order = [F.desc("amount"), "step"]
    window = Window.partitionBy(*group)
    with session_conf(spark, FORCE_SHUFFLE_CONF):
        actual_df = with_position(df, group, order)
    assert len(actual_df.inputFiles()) == 8
    expected_df = df.select(
        "*", F.row_number().over(window.orderBy(*order)), F.count("*").over(window)
    )
    assert tuples(actual_df) == tuples(expected_df)


def test_conform_to_schema_renames_casts_adds_and_drops_columns(spark):
    df = create_df(spark, {"extra": "int", "from": "string", "n": "int"}, [(0, "a", 1)])
    schema = {"n": "bigint", "sender": "string", "absent": "boolean"}
    conformed_df = shaping.conform_to_schema(df, schema, {"from": "sender"})
    assert (dict(conformed_df.dtypes), tuples(conformed_df)) == (
        schema,
        [(1, "a", None)],
    )


def test_series_gaps_are_filled_with_zeros(spark):
    series = create_df(spark, {"month": "int", "n": "bigint"}, [(4, 7), (1, 5)])
    assert tuples(shaping.fill_gaps(series, "month")) == [
        (1, 5),
        (2, 0),
        (3, 0),
        (4, 7),
    ]
