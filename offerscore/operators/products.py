"""Matrix products between user profiles and a cluster model of any size.

A model within the matrix limit is sent to every task in full. A larger one is split into blocks
of clusters that each fit, and every user tile is cogrouped with every block. Either way, each
distance is computed once inside a task, and user-cluster pairs are never materialised as rows.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from offerscore.functions.vectors import Centroids, ClusterDistances, SparseLines
from offerscore.operators.model import ClusterModel, max_matrix_rows
from offerscore.primitives.ordering import add_row_index
from offerscore.primitives.sparse import POSITION_COLUMN
from offerscore.primitives.staging import (
    checkpoint,
    checkpoint_with_metrics,
    repartition_by_keys,
)
from offerscore.sources.folders import empty_table

RESULT_COLUMN = "_result"
MIN_BLOCK_CLUSTERS = 4
# Lower and upper bounds on the target number of users per tile.
TILE_USERS = 2**10, 2**18

ComputeFn = Callable[[ClusterDistances], pa.Array]


class CentroidProduct:
    """A cluster model prepared once for multiplication with any set of profiles.

    ``values`` attaches a vector of length ``width`` to each cluster's centroid, given as rows
    of ``cluster_id``, position and value. Zeros may be omitted.
    """

    def __init__(
        self, model: ClusterModel, values: DataFrame | None = None, width: int = 0
    ):
        spark = model.weights.sparkSession
        self._centroids = model.centroids
        self._width = width
        self._values = self._packed = None
        if self._centroids is not None and len(self._centroids.ids) <= max_matrix_rows(
            spark, width
        ):
            self._values = self._load(values)
        else:
            empty_values = empty_table(
                spark, f"cluster_id bigint, {POSITION_COLUMN} bigint, value double"
            )
            self._pack(
                model.weights,
                empty_values if values is None else empty_values.union(values),
            )

    def apply(
        self,
        profiles: DataFrame,
        keep_cols: list[str],
        compute: ComputeFn,
        result_type: str,
        combine: Callable[[Column], Column] | None,
    ) -> DataFrame:
        """Return each user's ``keep_cols`` with the output of ``compute`` in ``RESULT_COLUMN``.

        If the model is split into blocks, ``combine`` reduces the array of per-block results to
        one value. Without it, each user gets one row per block.
        """
        fields = profiles.select(*keep_cols).schema.toNullable().fields
        schema = StructType(fields).add(RESULT_COLUMN, DataType.fromDDL(result_type))
        arrow_schema = to_arrow_schema(schema)

        def multiply(
            batches: Iterator[pa.RecordBatch], centroids: Centroids, values: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for distances in centroids.gaps(batch, values):
                    yield distances.users.select(keep_cols).append_column(
                        RESULT_COLUMN, compute(distances)
                    ).cast(arrow_schema)

        if self._packed is None:
            full_model = self._centroids, self._values
            return profiles.mapInArrow(
                lambda batches: multiply(batches, *full_model), schema
            )
        partials = self._by_blocks(profiles, multiply, schema)
        if combine is None:
            return partials.select(*keep_cols, RESULT_COLUMN)
        results = F.sort_array(F.collect_list(F.struct("_block", RESULT_COLUMN)))[
            RESULT_COLUMN
        ]
        per_user = partials.groupBy("_user").agg(
            F.first(F.struct(*keep_cols)).alias("_kept"), results.alias(RESULT_COLUMN)
        )
        return per_user.select(
            "_kept.*", combine(F.col(RESULT_COLUMN)).alias(RESULT_COLUMN)
        )

    def _load(self, values: DataFrame | None) -> np.ndarray:
        ids = self._centroids.ids
        matrix = np.zeros((len(ids), self._width))
        if values is not None:
            cluster_ids, positions, data = (
                column.to_numpy() for column in values.toArrow()
            )
            in_model = np.isin(cluster_ids, ids)
            matrix[np.searchsorted(ids, cluster_ids[in_model]), positions[in_model]] = (
                data[in_model]
            )
        return matrix

    def _pack(self, weights: DataFrame, values: DataFrame) -> None:
        """Checkpoint one row per cluster with its ``_block``, plus a ``tags`` header per block."""

        def collect_as_map(cells: DataFrame, key_col: str, value_col: str) -> DataFrame:
            entries = F.collect_list(
                F.when(F.col(value_col) != 0, F.struct(key_col, value_col))
            )
            return cells.groupBy("cluster_id").agg(
                F.map_from_entries(entries).alias(value_col)
            )

        vocabulary = (
            weights.select("tag").distinct().agg(F.sort_array(F.collect_list("tag")))
        )
        tags, metrics = checkpoint_with_metrics(
            vocabulary.toDF("tags"), count=F.max(F.size("tags"))
        )
        max_block_rows = max_matrix_rows(
            weights.sparkSession, max(metrics["count"], self._width)
        )
        vectors = collect_as_map(weights, "tag", "weight").join(
            collect_as_map(values, POSITION_COLUMN, "value"), "cluster_id", "left"
        )
        clusters = add_row_index(vectors, "_block", ["cluster_id"])
        self._blocks = ceil(clusters.count / max(max_block_rows, MIN_BLOCK_CLUSTERS))
        assigned = clusters.rows.withColumn("_block", F.col("_block") % self._blocks)
        headers = tags.withColumn("_block", _explode_range(self._blocks))
        self._packed = checkpoint(
            assigned.unionByName(headers, allowMissingColumns=True)
        )

    def _by_blocks(
        self, profiles: DataFrame, multiply: Callable, schema: StructType
    ) -> DataFrame:
        positions = pa.array(range(self._width), pa.int64())
        index_cols = ["_user", "_block"]
        schema = (
            StructType(list(schema))
            .add(index_cols[0], "long")
            .add(index_cols[1], "long")
        )
        arrow_schema = to_arrow_schema(schema)

        def multiply_block(users: pa.Table, block: pa.Table) -> pa.Table:
            (batch,) = block.sort_by("cluster_id").combine_chunks().to_batches()
            clusters = batch[:-1]
            tags = batch["tags"][-1].values
            weights = SparseLines.of(clusters["weight"], tags).dense()
            values = SparseLines.of(clusters["value"], positions).dense()
            centroids = Centroids(clusters["cluster_id"].to_numpy(), tags, weights)
            results = pa.Table.from_batches(
                multiply(users.to_batches(), centroids, values)
            )
            return pa.table(
                [*results.columns, *users.select(index_cols).columns],
                schema=arrow_schema,
            )

        users = add_row_index(profiles, "_user")
        tile_size = np.clip(
            max_matrix_rows(profiles.sparkSession, self._width), *TILE_USERS
        )
        num_tiles = ceil(users.count / tile_size)
        keys = ["_tile", "_block"]
        left = users.rows.withColumn("_tile", F.col("_user") % max(num_tiles, 1))
        left = repartition_by_keys(
            left.withColumn("_block", _explode_range(self._blocks)), *keys
        )
        right = repartition_by_keys(
            self._packed.withColumn("_tile", _explode_range(num_tiles)), *keys
        )
        return (
            left.groupBy(*keys)
            .cogroup(right.groupBy(*keys))
            .applyInArrow(multiply_block, schema)
        )


def _explode_range(count: int) -> Column:
    return F.explode(F.expr(f"slice(sequence(0L, {count}L), 1, {count})"))
