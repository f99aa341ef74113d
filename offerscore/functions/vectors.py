"""Matrix operations on Arrow batches.

Comparing users to clusters across tags needs matrix multiplication, which Spark SQL lacks. Spark
partitions the rows, and these kernels multiply one batch at a time.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialise the kernels with the tasks so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of elements in an intermediate matrix.
MAX_CHUNK_CELLS = 2**20
# Expected maximum number of populated columns in a chunk of sparse rows, whatever the full width.
MAX_DENSE_COLUMNS = 2**12
# Differences below this fraction of the squared norms may be lost to matrix product rounding.
DOT_PRODUCT_TOLERANCE = 1e-7
# A squared distance below this fraction of the squared norm suffers catastrophic cancellation.
NEAR_ZERO_THRESHOLD = 1e-4
# Profiles per neighbourhood. Smaller neighbourhoods are tighter, so they prune more centroids.
NEIGHBOURS = 2**8


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def chunks(lines: int, width: int) -> Iterator[slice]:
    """Split ``lines`` rows of the given width into slices sized to fit ``MAX_CHUNK_CELLS``."""
    chunk_size = max(1, MAX_CHUNK_CELLS // max(1, width))
    return (
        slice(start, min(start + chunk_size, lines))
        for start in range(0, lines, chunk_size)
    )


class SparseLines:
    """A sparse matrix in coordinate (COO) format, sorted by row index (``lines``)."""

    def __init__(
        self, lines: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple
    ):
        self.lines = lines
        self.columns = columns
        self.values = values
        self.shape = shape

    @classmethod
    def of(cls, profiles: pa.MapArray, tags: pa.Array) -> "SparseLines":
        """Build a matrix with one row per profile and one column per tag, ignoring unknown tags."""
        offsets = profiles.offsets.to_numpy()
        entries = slice(offsets[0], offsets[-1])
        rows = np.repeat(np.arange(len(profiles)), np.diff(offsets))
        columns = (
            pc.index_in(profiles.keys[entries], value_set=tags).fill_null(-1).to_numpy()
        )
        values = profiles.items[entries].to_numpy()
        is_known = columns >= 0
        return cls(
            rows[is_known],
            columns[is_known],
            values[is_known],
            (len(profiles), len(tags)),
        )

    def __len__(self) -> int:
        return self.shape[0]

    def __getitem__(self, part: slice) -> "SparseLines":
        entries = slice(*np.searchsorted(self.lines, [part.start, part.stop]))
        rows = self.lines[entries] - part.start
        shape = (part.stop - part.start, self.shape[1])
        return SparseLines(rows, self.columns[entries], self.values[entries], shape)

    def dense(self) -> np.ndarray:
        matrix = np.zeros(self.shape)
        matrix[self.lines, self.columns] = self.values
        return matrix

    def line_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by row, given one value per stored entry."""
        return np.bincount(self.lines, values, len(self)).astype(float)

    def means(self, groups: np.ndarray, weights: np.ndarray) -> "SparseLines":
        """Compute the weighted mean of each group's rows. Group ids start at 0."""
        totals = np.bincount(groups, weights)
        entry_groups = groups[self.lines]
        cells, inverse = np.unique(
            entry_groups * self.shape[1] + self.columns, return_inverse=True
        )
        means = np.bincount(
            inverse, self.values * (weights[self.lines] / totals[entry_groups])
        )
        return SparseLines(
            *np.divmod(cells, self.shape[1]), means, (len(totals), self.shape[1])
        )

    def distances(
        self, centres: np.ndarray, room: int = 0
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield squared Euclidean distances to the centres, one chunk of rows at a time.

        Each chunk needs one matrix product over its populated columns. When a row's smallest
        distances are nearly tied or near 0, they are recomputed by direct subtraction so that ties
        and zero distances are exact. Chunks are sized to allow ``room`` output values per row.
        """
        centre_sq_norms = np.square(centres).sum(axis=1)
        for part in chunks(
            len(self), max(len(centres), room, min(self.shape[1], MAX_DENSE_COLUMNS))
        ):
            chunk = self[part]
            active_cols, columns = np.unique(chunk.columns, return_inverse=True)
            points = SparseLines(
                chunk.lines, columns, chunk.values, (len(chunk), len(active_cols))
            ).dense()
            sq_norms = chunk.line_sums(np.square(chunk.values))[:, None]
            sq_dists = (
                points @ (-2 * centres[:, active_cols].T) + centre_sq_norms + sq_norms
            )

            row_min = sq_dists.min(axis=1, keepdims=True)
            near_min = sq_dists <= row_min + DOT_PRODUCT_TOLERANCE * (
                sq_norms + row_min
            )
            unstable = (near_min.sum(axis=1, keepdims=True) > 1) | (
                row_min < NEAR_ZERO_THRESHOLD * sq_norms
            )
            rows, candidates = np.nonzero(near_min & unstable & (sq_norms > 0))
            for batch in chunks(len(rows), self.shape[1]):
                diffs = centres[candidates[batch]]
                diffs[:, active_cols] -= points[rows[batch]]
                sq_dists[rows[batch], candidates[batch]] = np.square(diffs).sum(axis=1)
            yield part, sq_dists


def inverse_distances(sq_dists: np.ndarray) -> np.ndarray:
    """Convert squared distances to inverse distances, returning 0 where the distance is 0."""
    return np.divide(
        1.0, np.sqrt(sq_dists), out=np.zeros_like(sq_dists), where=sq_dists > 0
    )


def smallest(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of up to ``k`` smallest values per row, smallest first."""
    k = min(k, values.shape[1])
    columns = np.argpartition(values, k - 1, axis=1)[:, :k]
    order = np.take_along_axis(values, columns, axis=1).argsort(axis=1)
    return np.take_along_axis(columns, order, axis=1)


def nearest_profiles(
    queries: pa.MapArray, candidates: pa.MapArray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and exact distances of ``k`` nearest neighbours."""
    tags = pa.concat_arrays([queries.keys, candidates.keys]).unique()
    points = SparseLines.of(queries, tags)
    targets = SparseLines.of(candidates, tags).dense()
    nearest = np.zeros((len(queries), min(k, len(candidates))), dtype=np.int64)
    dists = np.zeros(nearest.shape)
    for part, sq_dists in (
        points.distances(targets, k * len(tags)) if len(candidates) else ()
    ):
        nearest[part] = smallest(sq_dists, k)
        dists[part] = np.linalg.norm(
            points[part].dense()[:, None] - targets[nearest[part]], axis=2
        )
    return np.indices(nearest.shape)[0].ravel(), nearest.ravel(), dists.ravel()


def set_cosines(sets: pa.ListArray, lines: slice, columns: np.ndarray) -> np.ndarray:
    """Compute cosine similarities between two selections from a short list of non-empty sets."""
    members = sets.flatten().dictionary_encode()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    multi_hot = np.zeros((len(sets), len(members.dictionary)), dtype=np.float32)
    multi_hot[np.repeat(np.arange(len(sets)), sizes), members.indices.to_numpy()] = 1
    return (
        multi_hot[lines]
        @ multi_hot[columns].T
        / np.sqrt(np.outer(sizes[lines], sizes[columns]))
    )


class ClusterDistances(NamedTuple):
    """The ``squared`` distances from a batch of ``users`` to clusters, with cluster ``values``."""

    users: pa.RecordBatch
    ids: np.ndarray
    squared: np.ndarray
    values: np.ndarray

    def listed(self, columns: np.ndarray) -> pa.ListArray:
        """Return each user's (``distance``, ``cluster_id``) structs for the given columns."""
        distances = np.sqrt(np.take_along_axis(self.squared, columns, axis=1))
        fields = {
            "distance": distances.ravel(),
            "cluster_id": self.ids[columns].ravel(),
        }
        entries = pa.record_batch(fields).to_struct_array()
        return pa.ListArray.from_arrays(to_list_array(columns).offsets, entries)


class Neighbourhood(NamedTuple):
    """Profiles near the centroid at row index ``anchor``, with a count of ``users`` per profile."""

    anchor: int
    users: np.ndarray
    profiles: SparseLines

    SCHEMA = "anchor bigint, users binary, lines binary, columns binary, values binary"

    @classmethod
    def from_row(cls, row: dict, width: int) -> "Neighbourhood":
        users = np.frombuffer(row["users"], "<i8")
        values = np.frombuffer(row["values"], "<f8")
        row_idx, col_idx = (
            np.frombuffer(row[name], "<i4") for name in ("lines", "columns")
        )
        return cls(
            row["anchor"],
            users,
            SparseLines(row_idx, col_idx, values, (len(users), width)),
        )

    def to_row(self) -> dict:
        """Serialise the arrays to bytes to avoid per-element conversion in Spark."""
        return {
            "anchor": self.anchor,
            "users": self.users.astype("<i8").tobytes(),
            "lines": self.profiles.lines.astype("<i4").tobytes(),
            "columns": self.profiles.columns.astype("<i4").tobytes(),
            "values": self.profiles.values.astype("<f8").tobytes(),
        }


class Centroids(NamedTuple):
    """A centroid matrix with one row per cluster id, in ascending order, and one column per tag."""

    ids: np.ndarray
    tags: pa.Array
    points: np.ndarray

    def gaps(
        self, users: pa.RecordBatch, values: np.ndarray
    ) -> Iterator[ClusterDistances]:
        """Yield the users' distances to every centroid, one chunk of users at a time."""
        profiles = SparseLines.of(users["profile"], self.tags)
        for part, sq_dists in profiles.distances(self.points, room=values.shape[1]):
            yield ClusterDistances(users[part], self.ids, sq_dists, values)

    def neighbourhoods(self, batch: pa.RecordBatch) -> Iterator[Neighbourhood]:
        """Split ``profile`` and ``users`` rows into contiguous chunks sharing a ``cluster_id``."""
        profiles = SparseLines.of(batch["profile"], self.tags)
        users = batch["users"].to_numpy()
        anchors = np.searchsorted(self.ids, batch["cluster_id"].to_numpy())
        # Each chunk scans the whole model, so wider models need larger chunks.
        chunk_size = max(NEIGHBOURS, len(self.tags))
        for first, last in pairwise(
            [*np.flatnonzero(np.diff(anchors, prepend=-1)), len(batch)]
        ):
            for start in range(first, last, chunk_size):
                part = slice(start, min(start + chunk_size, last))
                yield Neighbourhood(int(anchors[first]), users[part], profiles[part])

    def member_totals(self, neighbourhoods: Iterable[Neighbourhood]) -> np.ndarray:
        """Return one row per centroid: the sum of its members' profiles, then the member count.

        Centroids are pruned by the triangle inequality (Elkan, ICML 2003): one that is more than
        twice as far from the anchor as a profile cannot be that profile's nearest. The bound holds
        for any anchor, however far it has moved.
        """
        totals = np.zeros((len(self.ids), len(self.tags) + 1))
        sq_norms = np.square(self.points).sum(axis=1)
        for anchor, users, profiles in neighbourhoods:
            centre = self.points[anchor]
            values = profiles.values
            partial_sq_dists = profiles.line_sums(
                values * (values - 2 * centre[profiles.columns])
            )
            bound = 4 * (sq_norms[anchor] + partial_sq_dists.max())
            anchor_sq_dists = sq_norms + sq_norms[anchor] - 2 * (self.points @ centre)
            pruned = anchor_sq_dists > bound + DOT_PRODUCT_TOLERANCE * (
                sq_norms + sq_norms[anchor] + bound
            )
            candidates = np.flatnonzero(~pruned)
            for part, sq_dists in profiles.distances(self.points[candidates]):
                chunk = profiles[part]
                counts = users[part]
                nearest = candidates[sq_dists.argmin(axis=1)]
                np.add.at(
                    totals,
                    (nearest[chunk.lines], chunk.columns),
                    chunk.values * counts[chunk.lines],
                )
                np.add.at(totals[:, -1], nearest, counts.astype(float))
        return totals

    def to_table(self) -> pa.Table:
        """Return a table with one (``cluster_id``, ``tag``, ``weight``) row per coordinate."""
        rows, columns = np.indices(self.points.shape).reshape(2, -1)
        values = [self.ids[rows], self.tags.take(columns), self.points.ravel()]
        return pa.table(values, names=["cluster_id", "tag", "weight"])
