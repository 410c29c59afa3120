"""Data quality checks for stored transactions: schema, thresholds and key uniqueness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    try_add,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from chainsift import schemas
from chainsift.functions.amounts import WEI_PER_GWEI, eth_literal
from chainsift.functions.clock import MICROS_PER_SECOND
from chainsift.operators.skew import lookup_join
from chainsift.settings import ValidationSettings

RULES = ("gas_price_too_high", "value_too_low", "block_time_gap", "repeated_hash")


def find_schema_mismatches(
    actual_schema: StructType, expected_ddl: str = schemas.TRANSACTIONS
) -> list[str]:
    """Return a message for each expected column that is missing or has the wrong type. Extra columns are allowed."""
    # Writers may use either timestamp or timestamp_ntz; both are read as UTC.
    actual_types = {
        field.name: field.dataType.simpleString().replace("timestamp_ntz", "timestamp")
        for field in actual_schema
    }
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(expected_ddl)
    }
    return [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]


def violations(
    transactions: DataFrame, settings: ValidationSettings = ValidationSettings()
) -> DataFrame:
    """Return one row per transaction hash and violated rule, with the row count for that hash."""
    block_keys = ["block_number", "block_timestamp"]
    blocks = transactions.select(*block_keys).distinct()
    previous_blocks = blocks.groupBy(
        try_add("block_number", lit(1)).alias("block_number")
    ).agg(F.max("block_timestamp").alias("previous_timestamp"))
    max_gap_micros = settings.max_block_gap_seconds * MICROS_PER_SECOND
    late_blocks = (
        blocks.join(previous_blocks, "block_number")
        .filter(
            unix_micros("block_timestamp") - unix_micros("previous_timestamp")
            > max_gap_micros
        )
        .select(*block_keys, lit(True).alias("is_late"))
    )

    per_hash = transactions.groupBy("hash", *block_keys, "gas_price", "value").agg(
        count("*").alias("row_count")
    )
    violation_conditions = (
        col("gas_price") > settings.max_gas_price_gwei * WEI_PER_GWEI,
        col("value") < eth_literal(settings.min_value),
        col("is_late"),
        col("row_count") > 1,
    )
    violated_rules = array(
        *(when(condition, rule) for rule, condition in zip(RULES, violation_conditions))
    )
    return (
        lookup_join(
            per_hash,
            late_blocks,
            block_keys,
            spread_by="hash",
            key_counts=transactions.groupBy(*block_keys).count(),
        )
        .select(
            "hash", explode(violated_rules).alias("rule"), "block_number", "row_count"
        )
        .filter(col("rule").isNotNull())
    )


def rule_counts(transactions: DataFrame, rule_violations: DataFrame) -> DataFrame:
    """Count `violations` per rule and nulls per required column (as 'null_<column>'), including zero counts."""
    violation_counts = rule_violations.agg(
        *(count_if(col("rule") == rule).alias(rule) for rule in RULES)
    )
    null_counts = transactions.agg(
        *(
            count_if(col(name).isNull()).alias(f"null_{name}")
            for name in schemas.REQUIRED_TRANSACTION_COLUMNS
        )
    )
    return violation_counts.unpivot([], None, "rule", "violations").union(
        null_counts.unpivot([], None, "rule", "violations")
    )
