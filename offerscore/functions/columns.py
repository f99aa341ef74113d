"""General-purpose column expressions."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*col_names: str) -> Column:
    """Check that all given columns are non-null. Supports Parquet predicate pushdown."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in col_names))


def nested_literal(value: list, data_type: str) -> Column:
    """Build an array literal from a single JSON string instead of one literal per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def round_to_scaled_int(value: Column, decimals: int) -> Column:
    """Scale a value by ``10**decimals`` and round it using decimal half-up semantics.

    Decimal arithmetic is slow, so it is only used for values close to a rounding tie.
    """
    scaled = value * 10**decimals
    is_unambiguous = F.abs(scaled - F.rint(scaled)) < 0.499
    return F.rint(
        F.when(is_unambiguous, scaled).otherwise(
            F.round(value, decimals) * 10**decimals
        )
    )
