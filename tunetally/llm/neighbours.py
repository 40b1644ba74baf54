"""Exact top-k inner product search as a Voronoi kNN join, following Lu et al., "Efficient Processing of k Nearest
Neighbor Joins using MapReduce" (2012).

Vectors are mapped onto a unit sphere on which a higher inner product means a smaller distance. Queries and data are
then partitioned into Voronoi cells using the same pivots. Per-cell statistics bound the distance from any query to
its neighbours, so a vector is replicated only to the query groups for which it is a candidate. Each task searches a
bounded block of queries against a bounded block of data, regardless of cell skew.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tunetally.llm.arrays import iter_slices
from tunetally.llm.tasks import add_columns, store
from tunetally.operators.ranking import get_top_k_per_group

_MATCHES_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
_LONG = np.iinfo(np.int64)

# Rounding error in unit-sphere distances is far below this, so widening the bounds by it keeps pruning safe.
_TOLERANCE = 1e-5
_TILE_QUERIES, _TILE_VECTORS = 256, 4096


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is null or non-finite.

    Values are clamped to the range of a long.
    """
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    pivots: int = 256,
    queries_per_task: int = 32_768,
    vectors_per_task: int = 16_384,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's ``k`` highest inner products.

    Both inputs have ``vec_id`` and an integer ``vector``, so scores are exact; see ``quantize``. Ties go to the
    smaller ``vec_id``. A query never matches its own id, and gets fewer rows if there are fewer than ``k`` candidates.

    Rows with a null id, vector or component are dropped, and ids are deduplicated by keeping the lexicographically
    smallest vector. Shorter vectors are zero-padded. Scores are clamped to the range of a long. Other columns are
    ignored, and the result is empty if either input is. The data collected and broadcast grows with the square of
    ``pivots``, not with the input size.
    """
    if k < 1 or min(pivots, queries_per_task, vectors_per_task) < 1:
        raise ValueError("k, pivots and the block sizes must be at least 1.")
    queries = _prepare_vectors(queries)
    vectors = store(_prepare_vectors(vectors))
    cells = _Cells.sample(vectors, pivots)
    queries = store(cells.assign(queries, are_queries=True))
    vectors = store(cells.assign(vectors, are_queries=False))
    # Search for k + 1 neighbours throughout, since one of them may be a self-match.
    router = _CellRouter(
        cells, _summarize_cells(queries, 0), _summarize_cells(vectors, k + 1), k + 1
    )
    routed_queries, routed_vectors = router.deal(
        queries, vectors, queries_per_task, vectors_per_task
    )
    bounds_broadcast = vectors.sparkSession.sparkContext.broadcast(router.floors)

    def search_block(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return _top_k_matches(
            query_block.sort_by("cell"),
            vector_block.sort_by("vec_id"),
            bounds_broadcast.value,
            k + 1,
        )

    group_keys = ["group", "query_block", "vector_block"]
    candidates = routed_queries.groupBy(*group_keys).cogroup(
        routed_vectors.groupBy(*group_keys)
    )
    candidates = candidates.applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    )
    top_k = get_top_k_per_group(
        candidates.filter(col("query_id") != col("vec_id")),
        ["query_id"],
        k,
        "score",
        "vec_id",
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True, eq=False)
class _Cells:
    """Voronoi cells defined by pivots on the unit sphere. A data vector is divided by ``radius`` and given an extra
    component that brings it to unit norm. A query is normalized, and its extra component is 0.
    """

    radius: float
    pivots: np.ndarray

    @classmethod
    def sample(cls, vectors: DataFrame, count: int) -> "_Cells":
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        size, max_squared_norm = vectors.agg(
            F.max(F.size("vector")), F.max(squared_norm)
        ).first()
        radius = math.sqrt(max_squared_norm or 1)
        sampled = vectors.orderBy(xxhash64("vec_id")).limit(count).toArrow()["vector"]
        points = _to_matrix(sampled, size) if len(sampled) else np.zeros((1, 0))
        return cls(
            radius,
            _order_by_proximity(
                np.unique(
                    _lift_to_unit_sphere(points, radius, are_queries=False), axis=0
                )
            ),
        )

    def assign(self, rows: DataFrame, are_queries: bool) -> DataFrame:
        """Add the ``cell`` of the nearest pivot and the ``distance`` from it."""

        def find_nearest_pivot(vectors: pa.ListArray):
            points = _lift_to_unit_sphere(
                _to_matrix(vectors, self.pivots.shape[1] - 1), self.radius, are_queries
            )
            distances = _pairwise_distances(points, self.pivots)
            return distances.argmin(axis=1), distances.min(axis=1)

        return add_columns(
            rows, find_nearest_pivot, "cell int, distance double", col("vector")
        )


class _CellRouter:
    """Routes cells to query groups. ``floors[i, j]`` is the lower bound on pivot distance for a vector in cell ``j``
    to be a candidate for queries in cell ``i``. Vectors closer to their pivot are too far from those queries.
    """

    def __init__(
        self, cells: _Cells, query_cells: list[dict], vector_cells: list[dict], k: int
    ) -> None:
        self._query_cells = query_cells
        self._vector_cells = vector_cells
        pivot_distances = _pairwise_distances(cells.pivots, cells.pivots)
        cell_ids = np.array(
            [cell["cell"] for cell in vector_cells for _ in cell["nearest"]], np.int64
        )
        nearest_distances = np.array(
            [distance for cell in vector_cells for distance in cell["nearest"]]
        )
        self.floors = np.full(pivot_distances.shape, np.inf)
        for cell in query_cells:
            # By the triangle inequality, k known vectors are within the search radius of every query in the cell.
            upper_bounds = np.sort(
                cell["farthest"]
                + pivot_distances[cell["cell"], cell_ids]
                + nearest_distances
            )
            search_radius = upper_bounds[k - 1] if len(upper_bounds) >= k else np.inf
            self.floors[cell["cell"]] = (
                pivot_distances[cell["cell"]]
                - cell["farthest"]
                - search_radius
                - _TOLERANCE
            )

    def deal(
        self,
        queries: DataFrame,
        vectors: DataFrame,
        queries_per_task: int,
        vectors_per_task: int,
    ) -> tuple[DataFrame, DataFrame]:
        """Key both inputs by ``group``, ``query_block`` and ``vector_block`` so each candidate pair shares one key."""
        query_routes, vector_routes = [], []
        for group, query_cells in enumerate(self._groups(queries_per_task)):
            lower_bounds = self.floors[[cell["cell"] for cell in query_cells]].min(
                axis=0
            )
            candidate_cells = [
                cell
                for cell in self._vector_cells
                if cell["farthest"] >= lower_bounds[cell["cell"]]
            ]
            block_counts = [
                max(math.ceil(sum(cell["rows"] for cell in cells) / size), 1)
                for cells, size in (
                    (query_cells, queries_per_task),
                    (candidate_cells, vectors_per_task),
                )
            ]
            query_routes += [
                (cell["cell"], 0.0, group, *block_counts) for cell in query_cells
            ]
            vector_routes += [
                (cell["cell"], float(lower_bounds[cell["cell"]]), group, *block_counts)
                for cell in candidate_cells
            ]
        return _dealt(queries, query_routes, "query", "vector"), _dealt(
            vectors, vector_routes, "vector", "query"
        )

    def _groups(self, size: int) -> list[list[dict]]:
        """Group adjacent cells while their queries fit in one task, so that they share one copy of the data."""
        groups, remaining_capacity = [], 0
        for cell in self._query_cells:
            if cell["rows"] > remaining_capacity:
                groups.append([])
                remaining_capacity = size
            groups[-1].append(cell)
            remaining_capacity -= cell["rows"]
        return groups


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid_rows = rows.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return valid_rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _summarize_cells(assignments: DataFrame, n_nearest: int) -> list[dict]:
    """Return statistics in cell order: the count of ``rows`` and their ``farthest`` and ``nearest`` pivot distances."""
    summaries = assignments.groupBy("cell").agg(
        F.count("*").alias("rows"), F.max("distance").alias("farthest")
    )
    if n_nearest:
        distance_rank = row_number().over(
            Window.partitionBy("cell").orderBy("distance")
        )
        closest = assignments.select(
            "cell", "distance", distance_rank.alias("place")
        ).filter(col("place") <= n_nearest)
        summaries = summaries.join(
            closest.groupBy("cell").agg(collect_list("distance").alias("nearest")),
            "cell",
        )
    return summaries.toArrow().sort_by("cell").to_pylist()


def _dealt(rows: DataFrame, routes: list[tuple], own: str, other: str) -> DataFrame:
    """Hash each routed row to one block on its ``own`` side and replicate it to all blocks on the ``other`` side."""
    types = {
        "cell": "int32",
        "floor": "double",
        "group": "int32",
        "query_blocks": "int64",
        "vector_blocks": "int64",
    }
    routing_table = pa.Table.from_pylist(
        [dict(zip(types, route)) for route in routes], pa.schema(types)
    )
    routed = rows.join(
        broadcast(rows.sparkSession.createDataFrame(routing_table)), "cell"
    )
    return routed.filter(col("distance") >= col("floor")).select(
        *rows.columns,
        "group",
        pmod(xxhash64("vec_id", "group"), col(f"{own}_blocks")).alias(f"{own}_block"),
        explode(sequence(lit(0), col(f"{other}_blocks") - 1)).alias(f"{other}_block"),
    )


def _top_k_matches(
    queries: pa.Table, vectors: pa.Table, lower_bounds: np.ndarray, k: int
) -> pa.Table:
    """Return the top ``k`` matches for each query. ``vectors`` must be sorted by id."""
    matches = [_MATCHES_SCHEMA.empty_table()]
    if not len(vectors):
        return matches[0]
    size = int(vectors["vector"].combine_chunks().value_lengths().to_numpy().max())
    points, (ids, cells, distances) = _to_matrix(
        vectors["vector"], size
    ), _columns_to_numpy(vectors, "vec_id", "cell", "distance")
    for query_tile in iter_slices(len(queries), _TILE_QUERIES):
        query_matrix = _to_matrix(queries["vector"][query_tile], size)
        query_ids, query_cells = _columns_to_numpy(
            queries[query_tile], "vec_id", "cell"
        )
        candidate_indices = np.flatnonzero(
            distances >= lower_bounds[query_cells].min(axis=0)[cells]
        )
        top_ids = top_scores = np.zeros((len(query_matrix), 0), np.int64)
        for vector_tile in iter_slices(len(candidate_indices), _TILE_VECTORS):
            scores = np.hstack(
                [
                    top_scores,
                    _inner_products(
                        query_matrix, points[candidate_indices[vector_tile]]
                    ),
                ]
            )
            candidate_ids = np.hstack(
                [
                    top_ids,
                    np.tile(
                        ids[candidate_indices[vector_tile]], (len(query_matrix), 1)
                    ),
                ]
            )
            is_top_k = _top_k_mask(scores, min(k, scores.shape[1]))
            top_ids, top_scores = (
                values[is_top_k].reshape(len(query_matrix), -1)
                for values in (candidate_ids, scores)
            )
        matches.append(
            pa.table(
                [
                    np.repeat(query_ids, top_scores.shape[1]),
                    top_ids.ravel(),
                    top_scores.ravel(),
                ],
                schema=_MATCHES_SCHEMA,
            )
        )
    return pa.concat_tables(matches)


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores in each row. Ties go to the leftmost column."""
    cutoff = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > cutoff
    is_tied = scores == cutoff
    return is_above | is_tied & (
        is_tied.cumsum(axis=1, dtype=np.int32)
        <= k - is_above.sum(axis=1, keepdims=True)
    )


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products: in float64 if no rounding can occur, otherwise in arbitrary-precision integers."""
    left = queries.astype(np.float64)
    right = vectors.astype(np.float64)
    if np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max() < 2**52:
        return (left @ right.T).astype(np.int64)
    return (
        (queries.astype(object) @ vectors.astype(object).T)
        .clip(_LONG.min, _LONG.max)
        .astype(np.int64)
    )


def _columns_to_numpy(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in names]


def _to_matrix(vectors: pa.ListArray | pa.ChunkedArray, size: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``size`` components."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(size, sizes.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :size]


def _lift_to_unit_sphere(
    points: np.ndarray, radius: float, are_queries: bool
) -> np.ndarray:
    points = points.astype(np.float64)
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    if are_queries:
        return np.hstack([points / np.maximum(norms, 1), np.zeros_like(norms)])
    return np.hstack(
        [points / radius, np.sqrt(np.maximum(1 - (norms / radius) ** 2, 0))]
    )


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _order_by_proximity(pivots: np.ndarray) -> np.ndarray:
    """Order the pivots by greedy nearest-neighbour traversal, so that cells with adjacent ids are close in space."""
    distances = _pairwise_distances(pivots, pivots)
    order = [0]
    for _ in pivots[1:]:
        distances[:, order[-1]] = np.inf
        order.append(distances[order[-1]].argmin())
    return pivots[order]
