"""Exact arithmetic on uint256 token amounts, which have up to 78 digits and exceed Spark's 38-digit decimals.

Amounts are stored as digit strings. For arithmetic, each is split into three 26-digit limbs, least
significant first. Each limb is a 38-digit decimal, so Spark's built-in `sum` can add 10^12 amounts
limb by limb with partial aggregation, and carries are propagated once at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    conv,
    greatest,
    least,
    length,
    lit,
    lpad,
    regexp_replace,
    substring,
    when,
)

LIMBS = 3
_LIMB_DIGITS = 26
_CARRY_DIGITS = 12
_BASE = 10**_LIMB_DIGITS
_WIDTH = LIMBS * _LIMB_DIGITS + _CARRY_DIGITS
_LIMB_TYPE = "decimal(38,0)"


def is_valid_amount(text: Column) -> Column:
    """Return whether the string consists of 1 to 78 ASCII digits."""
    return text.rlike(r"\A[0-9]{1,78}\z")


def to_limbs(digits: Column) -> list[Column]:
    """Split an amount, or a sum of amounts, into limbs. Extra digits go to the most significant limb."""

    def extract_limb(index: int) -> Column:
        remaining = length(digits) - index * _LIMB_DIGITS
        width = remaining if index == LIMBS - 1 else least(remaining, lit(_LIMB_DIGITS))
        return when(
            remaining > 0,
            substring(digits, remaining - width + 1, width).cast(_LIMB_TYPE),
        ).otherwise(0)

    return [extract_limb(index) for index in range(LIMBS)]


def from_limbs(limbs: Sequence[Column]) -> Column:
    """Combine limbs into a digit string without leading zeros, propagating carries from limbs over 26 digits."""

    def add_limb(acc: Column, limb: Column) -> Column:
        carry = substring(acc, 1, _CARRY_DIGITS).cast("bigint")
        padded_sum = lpad(
            (limb + carry).cast("string"), _CARRY_DIGITS + _LIMB_DIGITS, "0"
        )
        return concat(padded_sum, substring(acc, _CARRY_DIGITS + 1, _WIDTH))

    digits = aggregate(array(*limbs), lit("0" * _CARRY_DIGITS), add_limb)
    low_limb, *high_limbs = limbs
    fits_one_limb = reduce(and_, (limb == 0 for limb in high_limbs))
    return when(fits_one_limb, low_limb.cast("string")).otherwise(
        regexp_replace(digits, r"\A0+(?=\d)", "")
    )


def from_hex(hex_digits: Column) -> Column:
    """Convert a string of 1 to 64 hex digits to a decimal string."""
    padded = lpad(hex_digits, 64, "0")
    words = [
        conv(substring(padded, 57 - 8 * i, 8), 16, 10).cast("decimal(10,0)")
        for i in range(8)
    ]

    def compute_limb(index: int) -> Column:
        weights = [2 ** (32 * i) // _BASE**index % _BASE for i in range(8)]
        return reduce(
            add,
            (
                word * lit(Decimal(weight))
                for word, weight in zip(words, weights)
                if weight
            ),
        )

    high = conv(substring(padded, 35, 14), 16, 10).cast("decimal(17,0)")
    low = conv(substring(padded, 49, 16), 16, 10)
    return (
        when(padded.startswith("0" * 48), low)
        .when(
            padded.startswith("0" * 34),
            (high * lit(Decimal(2**64)) + low.cast("decimal(20,0)")).cast("string"),
        )
        .otherwise(from_limbs([compute_limb(index) for index in range(LIMBS)]))
    )


def is_greater(left: Column, right: Column) -> Column:
    """Return whether the digit string `left` is numerically greater than `right`."""
    return _zero_pad(left) > _zero_pad(right)


def subtract(left: Column, right: Column) -> Column:
    """Return `left - right` as a digit string, with a leading minus sign if negative."""
    larger_limbs = to_limbs(greatest(_zero_pad(left), _zero_pad(right)))
    smaller_limbs = to_limbs(least(_zero_pad(left), _zero_pad(right)))
    # Each limb borrows from the next up front. The borrows cancel out and keep the carries non-negative.
    borrows = (_BASE, _BASE - 1, -1)
    magnitude = from_limbs(
        [
            a - b + lit(Decimal(borrow))
            for a, b, borrow in zip(larger_limbs, smaller_limbs, borrows)
        ]
    )
    fits_decimal = greatest(length(left), length(right)) <= 38
    return when(
        fits_decimal, (left.cast(_LIMB_TYPE) - right.cast(_LIMB_TYPE)).cast("string")
    ).otherwise(concat(when(is_greater(right, left), "-").otherwise(""), magnitude))


def _zero_pad(digits: Column) -> Column:
    return lpad(digits, _WIDTH, "0")
