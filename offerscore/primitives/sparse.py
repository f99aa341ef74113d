"""Sparse representation of tables that have a row for every combination of two keys.

The user-offer, user-tag and cluster-offer matrices are nearly all zeros. Computations use only
the populated cells; the zeros are generated last, in the task that writes them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerscore.primitives.ordering import add_row_index
from offerscore.primitives.staging import checkpoint, repartition_by_keys

POSITION_COLUMN = "_position"


@dataclass(frozen=True)
class SparseMatrix:
    """A matrix stored as row labels, column labels and populated cells.

    ``cells`` shares its key columns with ``rows`` and ``columns``; its other columns hold the
    values. Any extra columns in ``rows`` and ``columns`` are attributes of the labels.
    """

    rows: DataFrame
    columns: DataFrame
    cells: DataFrame

    @classmethod
    def of_dense(
        cls,
        df: DataFrame,
        row_key: list[str],
        column_key: list[str],
        is_populated: Column,
    ) -> "SparseMatrix":
        """Convert a dense table to sparse form in one scan, treating non-key columns as values."""
        key_cols = [*row_key, *column_key]
        value_cols = [name for name in df.columns if name not in key_cols]
        cell = F.when(is_populated, F.struct(*key_cols, *value_cols)).alias("_cell")
        grouping_sets = [row_key, column_key, ["_cell"]]
        grouped = df.select(*key_cols, cell).groupingSets(
            grouping_sets, *key_cols, "_cell"
        )
        grouping_flags = {
            "_row": F.grouping(row_key[0]) == 0,
            "_column": F.grouping(column_key[0]) == 0,
        }
        groups = grouped.agg(
            *[flag.alias(name) for name, flag in grouping_flags.items()]
        )
        # Spark filters before aggregating, so an empty cell is grouped only by its two labels.
        parts = checkpoint(
            groups.filter(F.col("_row") | F.col("_column") | F.isnotnull("_cell"))
        )
        return cls(
            parts.filter("_row").select(*row_key),
            parts.filter("_column").select(*column_key),
            parts.filter(F.isnotnull("_cell")).select("_cell.*"),
        )

    @property
    def row_key(self) -> list[str]:
        return [name for name in self.rows.columns if name in self.cells.columns]

    @property
    def column_key(self) -> list[str]:
        return [name for name in self.columns.columns if name in self.cells.columns]

    def dense(self, **fill_values: float | None) -> DataFrame:
        """Return one row per cell, filling the named columns of empty cells with ``fill_values``.

        The columns are indexed, and each populated cell emits the run of empty cells before it in
        its row. Only populated cells are shuffled, as long as the labels can be broadcast.
        """
        row_key = self.row_key
        column_key = self.column_key
        indexed_columns = add_row_index(self.columns, POSITION_COLUMN)
        # Wrap the join key in a struct to make the join null-safe.
        join_key = F.struct(*column_key).alias("_label")
        indexed_cells = self.cells.select(*row_key, join_key, *fill_values).join(
            indexed_columns.select(join_key, POSITION_COLUMN).for_join(), "_label"
        )
        row_sentinels = self.rows.select(
            *row_key, F.struct("*").alias("_row")
        ).withColumn(POSITION_COLUMN, F.lit(indexed_columns.count))
        run_ends = indexed_cells.drop("_label").unionByName(
            row_sentinels, allowMissingColumns=True
        )
        descending_window = Window.partitionBy(*row_key).orderBy(
            F.desc(POSITION_COLUMN)
        )
        runs = repartition_by_keys(run_ends, *row_key).select(
            F.first("_row").over(descending_window).alias("_row"),
            (F.lead(POSITION_COLUMN, default=-1).over(descending_window) + 1).alias(
                "_start"
            ),
            F.col(POSITION_COLUMN).alias("_stop"),
            *fill_values,
        )
        is_populated = F.col(POSITION_COLUMN) == F.col("_stop")
        value_cols = [
            F.when(is_populated, F.col(name)).otherwise(F.lit(fill_value)).alias(name)
            for name, fill_value in fill_values.items()
        ]
        # Each row's sentinel is one position past the last column, so the inner join drops it.
        return (
            runs.withColumn(POSITION_COLUMN, F.explode(F.sequence("_start", "_stop")))
            .join(indexed_columns.for_join(), POSITION_COLUMN)
            .select("_row.*", *self.columns.columns, *value_cols)
        )
