"""Read transaction tables from external systems and export results to them.

Supports any format the session has a connector for, such as `delta` or `jdbc`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from chainsift import schemas
from chainsift.errors import InvalidSettingsError, SchemaMismatchError
from chainsift.sources.inputs import STRICT_READ_OPTIONS

# Formats that do not support nested types. Nested columns are serialized to JSON on export.
FLAT_FORMATS = ("jdbc", "csv")


def read_table(
    spark: SparkSession,
    path: str | None,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an external table with its source schema. Database tables are identified by `options` instead of a path."""
    return (
        spark.read.format(source_format)
        .options(**STRICT_READ_OPTIONS | dict(options or {}))
        .load(path)
    )


def read_transactions(
    spark: SparkSession,
    path: str | None,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an external transaction table and cast it to `schemas.TRANSACTIONS`.

    The source may store values as doubles and token transfers as maps or JSON strings, and may omit optional columns.
    """
    source_df = read_table(spark, path, source_format, options)
    if missing_columns := [
        name
        for name in schemas.REQUIRED_TRANSACTION_COLUMNS
        if name not in source_df.columns
    ]:
        raise SchemaMismatchError(
            f"the transaction table has no column {', '.join(missing_columns)}"
        )

    if "token_transfers" in source_df.columns:
        is_string = isinstance(source_df.schema["token_transfers"].dataType, StringType)
        transfers_json = (
            col("token_transfers") if is_string else to_json("token_transfers")
        )
        source_df = source_df.withColumn(
            "token_transfers", from_json(transfers_json, schemas.TOKEN_TRANSFERS)
        )
    target_schema = StructType.fromDDL(schemas.TRANSACTIONS)
    padded_df = source_df.withColumns(
        {
            name: lit(None)
            for name in target_schema.names
            if name not in source_df.columns
        }
    )
    return padded_df.select(
        *(col(field.name).cast(field.dataType) for field in target_schema)
    )


def export(
    df: DataFrame,
    target_format: str,
    options: Mapping[str, str],
    mode: str = "errorifexists",
) -> None:
    """Write a DataFrame to an external system. `options` sets the target: `path`, or `url` and `dbtable` for JDBC."""
    if mode == "overwrite" and target_format != "jdbc":
        raise InvalidSettingsError("an export never replaces files; give it a new path")
    if target_format in FLAT_FORMATS:
        nested_columns = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, (ArrayType, MapType, StructType))
        ]
        df = df.withColumns(
            {
                name: to_json(name, {"ignoreNullFields": "false"})
                for name in nested_columns
            }
        )
    # Truncate on overwrite to preserve the database table's keys and indexes.
    default_options = {"truncate": "true"} if target_format == "jdbc" else {}
    df.write.format(target_format).options(**default_options | dict(options)).mode(
        mode
    ).save()
