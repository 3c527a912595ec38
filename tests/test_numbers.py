"""Test number parsing and rounding against Python's exact arithmetic."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bridgelens.functions import numbers
from bridgelens.functions.bits import collect_bitset, has_bit
from bridgelens.functions.measures import percent
from tests.builders import create_df
from tests.support import tuples

batch_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)
BOUNDARY_VALUES = [
    limit + delta
    for limit in (1, 2**60, 2**63, 2**64, 10**38, 2**128)
    for delta in (-1, 0, 1)
]


def evaluate(spark, column_fn, inputs):
    df = create_df(spark, {"text": "string"}, [(text,) for text in inputs])
    return dict(tuples(df.select("text", column_fn(F.col("text")).alias("value"))))


@batch_settings
@given(st.lists(st.integers(0, 2**130), min_size=50))
def test_hex_parses_exactly_or_returns_null_on_overflow(spark, values):
    formatters = (hex, "0X{:X}".format, "0x{:064x}".format)
    inputs = {
        formatter(value): value
        for value in values + BOUNDARY_VALUES
        for formatter in formatters
    }
    for parse, limit in ((numbers.hex_to_long, 2**63), (numbers.hex_to_wide, 10**38)):
        expected = {
            text: value if value < limit else None for text, value in inputs.items()
        }
        assert evaluate(spark, parse, inputs) == expected


def test_hex_parsing_requires_full_match(spark):
    expected = {"0x": 0, "0x1f4": 500} | dict.fromkeys(
        [None, "", "1f4", "0x1zz", "0x1\n", "-0x1"]
    )
    assert evaluate(spark, numbers.hex_to_long, expected) == expected
    assert evaluate(spark, numbers.hex_to_wide, expected) == expected


@batch_settings
@given(
    st.lists(
        st.tuples(st.integers(), st.integers(0), st.integers(-45, 45)), min_size=50
    )
)
def test_decimal_and_scientific_notation_truncate_toward_zero(spark, parts):
    inputs = [
        f"{integer}.{frac}{suffix}"
        for integer, frac, exponent in parts
        for suffix in ("", f"E{exponent}")
    ]
    exact = {text: int(Fraction(text)) for text in inputs}
    expected = {
        text: value if abs(value) < 10**38 else None for text, value in exact.items()
    }
    assert evaluate(spark, numbers.lenient_integer, inputs) == expected


def test_non_numeric_strings_parse_as_zero(spark):
    invalid = [
        None,
        "",
        "junk",
        "0xzz",
        "1,000",
        "NaN",
        "inf",
        ".",
        "e5",
        "1e",
        "--1",
        "1 2",
        "٣",
    ]
    extremes = {"1e-999999999999": 0, "0e999999999999": 0, "1e999999999999": None}
    expected = (
        dict.fromkeys(invalid, 0) | extremes | {"0." + "9" * 60: 0, "0" * 60 + "7": 7}
    )
    assert evaluate(spark, numbers.lenient_integer, expected) == expected


def test_wei_to_eth_preserves_precision(spark):
    def convert_to_eth(column):
        return numbers.wei_to_eth(column.cast(numbers.WIDE_INTEGER))

    inputs = [str(wei) for wei in (0, 1, -5, 5 * 10**17, 2**64 + 1, 10**38 - 1)]
    expected = {text: Decimal(f"{text}e-18") for text in inputs} | {None: None}
    assert evaluate(spark, convert_to_eth, expected) == expected


def test_amounts_round_half_up(spark):
    def parse_amount(column):
        return numbers.parse_rounded_decimal(column, "decimal(4,2)")

    expected = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "15e-3": Decimal("0.02"),
    }
    expected |= {"1e-999999999": 0, "0e99": 0}
    expected |= dict.fromkeys(["99.995", "1e999999999", " 1", "1d", "NaN"])
    assert evaluate(spark, parse_amount, expected) == expected


def test_percentages_round_half_up(spark):
    pairs = [(23, 160), (201, 20_000), (0, 7), (7, 7), (2, 3), (10**13 - 1, 10**13)]
    df = create_df(spark, {"part": "bigint", "whole": "bigint"}, [*pairs, (0, 0)])
    zero_denominator_row, *rates = tuples(
        df.withColumn("rate", percent(df.part, df.whole))
    )
    assert zero_denominator_row == (0, 0, None)
    for numerator, denominator, rate in rates:
        assert rate == (Decimal(100 * numerator) / denominator).quantize(
            Decimal(".01"), ROUND_HALF_UP
        )


def test_bitset_spans_multiple_words(spark):
    positions = [0, 63, 64, 129]
    bitset_df = create_df(
        spark, {"at": "int"}, [(position,) for position in positions]
    ).agg(collect_bitset(F.col("at"), 130).alias("bits"))
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(129)),
        lambda position: has_bit(bitset_df.bits, position),
    )
    assert bitset_df.select(set_bits).first()[0] == positions
