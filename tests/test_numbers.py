"""Tests for exact wei, ETH and uint256 arithmetic, checked against Python integers."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chainsift import schemas
from chainsift.functions import uint256
from chainsift.functions.amounts import fee_wei, wei_to_eth
from chainsift.operators.rows import create_literal_df
from tests.support import rows

MAX_UINT256 = 2**256 - 1
BOUNDARY_VALUES = [
    0,
    1,
    MAX_UINT256,
    10**77,
    *(
        base + offset
        for base in (2**64, 2**120, 10**26, 10**38, 10**52)
        for offset in (-1, 0)
    ),
]

amount_strategy = st.integers(0, 256).flatmap(lambda bits: st.integers(0, 2**bits - 1))
few_examples = settings(max_examples=5, deadline=None, database=None)


@few_examples
@given(st.lists(amount_strategy, min_size=50, max_size=50))
@example(BOUNDARY_VALUES)
def test_from_hex_returns_decimal_string(spark, values):
    df = create_literal_df(spark, [(f"{value:X}",) for value in values], "hex string")
    assert [
        row[0] for row in df.select(uint256.from_hex(col("hex"))).collect()
    ] == list(map(str, values))


@few_examples
@given(st.lists(st.tuples(amount_strategy, amount_strategy), min_size=50, max_size=50))
@example(
    [
        (left, right)
        for left in (*BOUNDARY_VALUES, MAX_UINT256 * 10**9)
        for right in BOUNDARY_VALUES
    ]
)
def test_subtraction_and_comparison_match_python_integers(spark, pairs):
    df = create_literal_df(
        spark,
        [(str(left), f"00{right}") for left, right in pairs],
        "left string, right string",
    )
    operands = col("left"), col("right")
    actual = df.select(
        uint256.subtract(*operands), uint256.is_greater(*operands)
    ).collect()
    assert [tuple(row) for row in actual] == [
        (str(left - right), left > right) for left, right in pairs
    ]


@few_examples
@given(st.lists(amount_strategy, min_size=1))
@example([10**78 - 1] * 1_000)
def test_sum_can_exceed_256_bits(spark, values):
    df = create_literal_df(spark, [(str(value),) for value in values], "amount string")
    total = uint256.from_limbs(
        [F.sum(limb) for limb in uint256.to_limbs(col("amount"))]
    )
    assert df.agg(total).first()[0] == str(sum(values))


def test_amount_validation_accepts_only_ascii_digits(spark):
    expected = {
        "0": True,
        "9" * 78: True,
        "9" * 79: False,
        "": False,
        "-1": False,
        "1\n": False,
        " 1": False,
        "١": False,
    }
    df = create_literal_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(df.select("text", uint256.is_valid_amount(col("text"))).collect())
        == expected
    )


def test_wei_to_eth_preserves_precision(spark):
    df = create_literal_df(
        spark, [("1",), ("0",), ("1234567890123456789",), ("9" * 36,)], "wei string"
    )
    for row in rows(df.withColumn("eth", wei_to_eth(col("wei"), schemas.AMOUNT))):
        assert row["eth"] == Decimal(f"{row['wei']}E-18")


def test_fee_can_exceed_64_bits(spark):
    df = create_literal_df(
        spark, [(2**63 - 1, 2**63 - 1)], "gas_price bigint, gas_used bigint"
    )
    assert df.select(wei_to_eth(fee_wei())).first()[0] == Decimal(
        f"{(2**63 - 1) ** 2}E-18"
    )
