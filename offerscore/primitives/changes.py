"""The inserts, updates and deletes that turn one state of a keyed table into another."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

# Gets a key's earlier and later values as two structs, and says whether they call for an update.
Differ = Callable[[Column, Column], Column]


def any_difference(earlier: Column, later: Column) -> Column:
    return earlier != later


def changes_between(
    earlier: DataFrame,
    later: DataFrame,
    key: list[str],
    differ: Differ = any_difference,
) -> DataFrame:
    """One row per key that differs: the key, an ``action``, and the later values if any."""
    values = [name for name in later.columns if name not in key]
    both = earlier.select(*key, F.struct(*values).alias("_before")).join(
        later.select(*key, F.struct(*values).alias("_after")), key, "full"
    )
    return as_changes(both, key, F.col("_before"), F.col("_after"), differ)


def as_changes(
    rows: DataFrame,
    key: list[str],
    before: Column,
    after: Column,
    differ: Differ = any_difference,
) -> DataFrame:
    """The same for rows that hold a key's values ``before`` and ``after``, as structs or nulls."""
    action = (
        F.when(before.isNull() & after.isNotNull(), INSERT)
        .when(before.isNotNull() & after.isNull(), DELETE)
        .when(differ(before, after), UPDATE)
    )
    changes = rows.select(*key, action.alias("action"), after.alias("_after"))
    return changes.filter(F.isnotnull("action")).select(*key, "action", "_after.*")
