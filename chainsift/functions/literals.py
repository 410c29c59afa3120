"""Literal columns built from small Python lookup tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit


def literal_map(mapping: Mapping) -> Column:
    """Convert a mapping to a literal map column that can be indexed by another column or exploded."""
    return create_map(*(lit(x) for entry in mapping.items() for x in entry))
