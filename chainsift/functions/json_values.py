"""Strict parsing and lossless serialization of JSON messages.

Spark's typed JSON reader is lenient: it coerces numbers to strings and numeric strings to decimals,
ignores content after the first value and cannot distinguish null from missing. This module instead parses
each field as a variant, which preserves its JSON type, and casts it only if that type is the expected one.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    overlay,
    parse_json,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    rtrim,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
    zeroifnull,
)

from chainsift import schemas
from chainsift.functions.reuse import evaluate_once, bind_once

SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Randomized per process so that a payload cannot spoof the wrapper keys.
_ITEMS, _END_MARK = (f"{name}_{secrets.token_hex(8)}" for name in ("items", "end"))

_NUMBER_MARKER = f"number_{secrets.token_hex(8)}:"
# Captures sign, integer part, fraction and exponent. Exponents over three digits would be too large to expand.
_MARKED_NUMBER_PATTERN = (
    rf"\A{_NUMBER_MARKER}(-?)(\d+)(?:\.(\d+))?(?:[eE]([+-]?0*\d{{1,3}}))?\z"
)


def parse_object(payload: Column, fields: Sequence[str]) -> Column:
    """Parse a payload into a struct of variant fields, or null unless it is exactly one JSON object.

    Whether variants allow duplicate keys depends on the session config. A payload that fails to parse is therefore
    reparsed with string fields to check that it is well-formed, and then parsed field by field. A field with duplicate
    keys gets a placeholder that preserves only its type and, for arrays, non-emptiness. The result is wrapped in
    `evaluate_once`.
    """

    def parse_each_field(string_fields: Column) -> Column:
        def parse_field(name: str) -> Column:
            placeholder = when(string_fields[name].startswith("["), "[{}]").when(
                string_fields[name].startswith("{"), "{}"
            )
            return coalesce(
                from_json(payload, f"{name} variant")[name], parse_json(placeholder)
            ).alias(name)

        return when(
            string_fields.isNotNull(),
            struct(
                *map(parse_field, fields), string_fields[_END_MARK].alias(_END_MARK)
            ),
        )

    document = _parse_single_object(payload, fields, "variant")
    if fields:
        document = coalesce(
            document,
            bind_once(
                _parse_single_object(payload, fields, "string"), parse_each_field
            ),
        )
    return evaluate_once(document)


def text(value: Column) -> Column:
    """Extract a JSON string from a variant. Returns null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def parse_number(value: Column, result_type: str) -> Column:
    """Cast a JSON number to `result_type`, rounding half up. Returns null for any other type or on overflow."""
    # Once strings are excluded, only JSON numbers have a string representation that casts to a number.
    return when(
        schema_of_variant(value) != "STRING", value.cast("string").try_cast(result_type)
    )


def parse_integer(value: Column, result_type: str = "bigint") -> Column:
    """Cast a JSON number to an integer type. Returns null unless the cast is lossless."""
    decimal_value = parse_number(value, "decimal(38,18)")
    integer_value = when(decimal_value % 1 == 0, decimal_value.try_cast(result_type))
    return when(_is_double(value), integer_value).otherwise(
        parse_number(value, result_type)
    )


def parse_eth_amount(
    payload: Column, document: Column, field: str, exact: bool = False
) -> Column:
    """Parse a JSON number as ETH. Returns null for any other type, on overflow and, if `exact`, for fractional wei.

    Variants store numbers in scientific notation as doubles. These rare fields are reparsed from the raw
    payload as decimals, unless the exponent is so extreme that expanding it would stall the task.
    """
    value = document[field]
    double_value = parse_number(value, "double")
    decimal_value = from_json(payload, f"{field} {schemas.AMOUNT}")[field]
    rounded = when(
        _is_double(value) & F.abs(double_value).between(1e-19, 1e18), decimal_value
    ).otherwise(parse_number(value, schemas.AMOUNT))
    is_whole_wei = when(
        _is_double(value), rounded.cast("double") == double_value
    ).otherwise(~value.cast("string").rlike(r"\.\d{19}"))
    return when(is_whole_wei, rounded) if exact else rounded


def parse_records(
    payload: Column, field: str, schema: str, number_field: str
) -> Column:
    """Parse an array of structs with string fields, preserving the full precision of `number_field`.

    Spark would parse numbers with a decimal point or exponent as doubles, so they are first quoted with a marker prefix.
    """
    float_pattern = rf'("{number_field}"\s*:\s*)(-?\d++[.eE][\d.eE+-]*+)'
    records = from_json(
        regexp_replace(payload, float_pattern, f'$1"{_NUMBER_MARKER}$2"'),
        f"{field} {schema}",
    )[field]

    def restore_number(record: Column) -> Column:
        number = record[number_field]
        expanded_record = record.withField(number_field, _expand_exponent(number))
        return when(number.startswith(_NUMBER_MARKER), expanded_record).otherwise(
            record
        )

    return transform(records, restore_number)


def is_true(payload: Column, field: str, key: str) -> Column:
    """Return whether the payload's `field` is an object whose `key` is the JSON boolean true."""
    return to_json(
        from_json(payload, f"{field} struct<{key}: variant>")[field][key]
    ).eqNullSafe("true")


def is_non_empty_array(value: Column) -> Column:
    """Return whether the value is a JSON array with at least one element."""
    return try_variant_get(value, "$[0]", "variant").isNotNull()


def to_payload(record: Column, time_format: str) -> Column:
    """Serialize a struct to JSON, keeping null fields and formatting timestamps in UTC."""
    return to_json(
        record,
        {
            "ignoreNullFields": "false",
            "timeZone": "UTC",
            "timestampFormat": time_format,
        },
    )


def from_payload(payload: Column, schema: str) -> Column:
    """Deserialize a message that this library wrote with `to_payload`."""
    return from_json(payload, schema, {"timeZone": "UTC", "mode": "FAILFAST"})


def _is_double(value: Column) -> Column:
    return schema_of_variant(value) == "DOUBLE"


def _parse_single_object(
    payload: Column, fields: Sequence[str], field_type: str
) -> Column:
    """Parse exactly one JSON object, wrapping it in an array with an end sentinel to detect trailing content.

    Field-level errors that Spark would otherwise recover from are detected through the corrupt record column.
    """
    item_schema = ", ".join(
        [*(f"{name}: {field_type}" for name in fields), f"{_END_MARK}: boolean"]
    )
    wrapped = concat(
        lit(f'{{"{_ITEMS}":['), payload, lit(f',{{"{_END_MARK}":true}}]}}')
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        items = parsed[_ITEMS]
        return when(
            parsed["corrupt"].isNull() & (size(items) == 2) & get(items, 1)[_END_MARK],
            get(items, 0),
        )

    return bind_once(
        from_json(
            wrapped,
            f"{_ITEMS} array<struct<{item_schema}>>, corrupt string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap_if_valid,
    )


def _expand_exponent(marked_number: Column) -> Column:
    sign, integer_part, fraction, exponent = (
        regexp_extract(marked_number, _MARKED_NUMBER_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    point_offset = 1000 + length(integer_part) + zeroifnull(exponent.try_cast("int"))
    zeros = repeat(lit("0"), 1000)
    padded = overlay(
        concat(zeros, integer_part, fraction, zeros), lit("."), point_offset + 1, 0
    )
    expanded = concat(
        sign, regexp_replace(rtrim(padded, lit("0")), r"\A0+(?=\d)|\.\z", "")
    )
    return when(integer_part != "", expanded).otherwise(
        replace(marked_number, lit(_NUMBER_MARKER))
    )
