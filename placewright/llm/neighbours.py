"""Approximate nearest neighbour search by inner product, using a compact random projection index.

The method is SRS (Sun et al., VLDB 2014). Under a Gaussian projection to m dimensions, the ratio of
projected to true squared distance follows a chi-square distribution with m degrees of freedom.
Candidates are read from a kd-tree in order of projected distance and verified against their original
vectors. The search stops early once an unvisited vector is unlikely to beat the current k-th result.

Vectors are hash-partitioned by id into segments of bounded size, each with its own tree, so duplicate
vectors do not cause skew. Each query block searches every segment, and the top results are merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from placewright.frames import (
    first_row_per_group,
    project,
    aggregate_by,
    top_n_per_group,
)
from placewright.functions.text import is_finite
from placewright.llm.documents import staging
from placewright.storage import materialise

_LEAF_SIZE = 64
_MAX_BATCH_SIZE = 2048
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Upper bound on the rounding error per term of a single-precision sum on the unit sphere.
_ROUNDING_TOLERANCE = 2.0**-22


def chi_square_quantile(degrees: int, probability: float) -> float:
    """Compute the chi-square quantile by bisection on the series of the regularised gamma function."""

    def cdf(x: float) -> float:
        powers = (degrees / 2 + term for term in range(int(x) + 100))
        return sum(
            math.exp(power * math.log(x / 2) - x / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * degrees + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class KdTree:
    """A kd-tree that splits at the median of the widest axis and stores each leaf's bounding box."""

    def __init__(self, points: np.ndarray):
        cells = [np.arange(len(points))]
        while len(cells[0]) > _LEAF_SIZE:
            sorted_cells = (
                cell[np.argsort(points[cell, np.ptp(points[cell], axis=0).argmax()])]
                for cell in cells
            )
            cells = [half for cell in sorted_cells for half in np.array_split(cell, 2)]
        self.members = np.stack([np.resize(cell, len(cells[0])) for cell in cells])
        self.filled = np.arange(len(cells[0])) < np.array(
            [[len(cell)] for cell in cells]
        )
        self.points = np.ascontiguousarray(points[self.members].transpose(2, 0, 1))
        self.low, self.high = self.points.min(axis=2), self.points.max(axis=2)

    def nearest_first(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Yield growing batches of point indices in order of distance from ``query``.

        Each batch is paired with a lower bound on the squared distance of all remaining points.
        """
        leaf_distances = np.square(
            query[:, None] - query[:, None].clip(self.low, self.high)
        ).sum(axis=0)
        leaves = np.argsort(leaf_distances)
        n_visited = 0
        n_yielded = 0
        pending = np.zeros(0, int)
        distances = np.zeros(0, self.points.dtype)
        while n_visited < len(leaves):
            next_leaves = np.sort(leaves[n_visited : 16 * n_visited + 8])
            n_visited += len(next_leaves)
            lower_bound = (
                leaf_distances[leaves[n_visited]] if n_visited < len(leaves) else np.inf
            )
            new_distances = sum(
                np.square(axis.take(next_leaves, axis=0) - x)
                for axis, x in zip(self.points, query)
            )
            valid_mask = self.filled[next_leaves]
            pending = np.append(pending, self.members[next_leaves][valid_mask])
            distances = np.append(distances, new_distances[valid_mask])

            ready = np.flatnonzero(distances <= lower_bound)
            ready = ready[np.argsort(distances[ready])]
            while len(ready) > (
                batch_size := min(_LEAF_SIZE + n_yielded, _MAX_BATCH_SIZE)
            ):
                yield pending[ready[:batch_size]], distances[ready[batch_size]]
                ready = ready[batch_size:]
                n_yielded = n_yielded + batch_size
            yield pending[ready], lower_bound
            pending = pending[distances > lower_bound]
            distances = distances[distances > lower_bound]


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = vectors.combine_chunks()
    matrix = np.zeros((len(lists), width))
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix


class _IndexSegment:
    """A segment of vectors and its index. An extra coordinate maps the vectors onto the unit sphere,
    reducing maximum inner product search to nearest neighbour search (Bachrach et al., RecSys 2014).
    """

    def __init__(self, segment: pa.Table, projection: np.ndarray):
        self.ids = segment["vec_id"].to_numpy()
        self.vectors = _to_matrix(segment["embedding"], len(projection) - 1)
        norms = np.hypot.reduce(self.vectors, axis=1, initial=0)
        self.radius = norms.max()
        self.projection = projection
        self.scaled = (self.vectors / self.radius).astype(np.float32)
        extra_coord = np.sqrt(1 - (norms / self.radius) ** 2, dtype=np.float32)
        self.tree = KdTree(
            self.scaled @ projection[:-1] + np.outer(extra_coord, projection[-1])
        )

    def search(
        self, query_id: int, query: np.ndarray, k: int, quantile: float
    ) -> pa.RecordBatch:
        """Find the top ``k`` neighbours, filtering candidates in single precision before exact rescoring."""
        norm = math.hypot(*query)
        unit_query = (query / norm).astype(np.float32)
        margin = _ROUNDING_TOLERANCE * (len(query) + 1)
        top_ids = np.zeros(0, int)
        scores = np.zeros(0)
        threshold = -np.inf
        for batch, lower_bound in self.tree.nearest_first(
            unit_query @ self.projection[:-1]
        ):
            candidates = batch[
                self.scaled.take(batch, axis=0) @ unit_query >= threshold
            ]
            if len(candidates := candidates[self.ids[candidates] != query_id]):
                top_ids = np.append(top_ids, self.ids[candidates])
                scores = np.append(
                    scores, (self.vectors[candidates] * query).sum(axis=1)
                )
                order = np.lexsort((top_ids, -scores))[:k]
                top_ids, scores = top_ids[order], scores[order]
                threshold = (
                    scores[-1] / self.radius / norm - margin
                    if len(top_ids) == k
                    else threshold
                )
            if lower_bound > quantile * (2 - 2 * threshold):
                break
        return pa.record_batch(
            [np.full(len(top_ids), query_id), top_ids, scores], _NEIGHBOURS_SCHEMA
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = (
        f"forall(embedding, x -> {is_finite('x')}) AND exists(embedding, x -> x != 0)"
    )
    valid_rows = project(
        vectors.where(f"vec_id IS NOT NULL AND {is_valid}"),
        "embedding",
        vec_id="bigint(vec_id)",
    )
    return first_row_per_group(valid_rows, ["vec_id"], "embedding")


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    dimensions: int = 12,
    confidence: float = 0.96,
    block_values: int = 1 << 22,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query by inner product.

    Both inputs have ``vec_id`` and ``embedding``; the output has ``query_id``, ``rank``, ``vec_id``
    and ``score``. Every vector is indexed in ``dimensions`` projected dimensions, and each true
    neighbour is found with probability at least ``confidence``. The number of candidates is not
    capped. Scores are exact in double precision, ties are broken by the smaller id, and a query
    never matches its own id. Each segment or query block holds about ``block_values`` numbers.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain a null
    or non-finite value. Rows are deduplicated by id, keeping the vector that sorts first, and shorter
    vectors are zero-padded. If either input is empty, so is the result. Other columns are ignored.
    """
    if k < 1 or dimensions < 1 or not 0 < confidence < 1:
        raise ValueError(
            "k and dimensions must be positive, and confidence between 0 and 1"
        )
    spark = vectors.sparkSession
    with staging(spark) as keep:
        query_df = materialise(_clean_vectors(queries))
        vector_df = materialise(_clean_vectors(vectors))
        shapes = [
            aggregate_by(df, [], n="count(*)", width="max(size(embedding))").first()
            for df in (query_df, vector_df)
        ]
        width = max(shape.width or 1 for shape in shapes)
        n_blocks, n_segments = (shape.n * width // block_values + 1 for shape in shapes)
        n_blocks = max(n_blocks, spark.sparkContext.defaultParallelism // n_segments)
        projection = (
            np.random.default_rng(seed)
            .standard_normal((width + 1, dimensions))
            .astype(np.float32)
        )
        quantile = chi_square_quantile(dimensions, confidence)

        def group_by_tile(
            df: DataFrame, start: str, count: int, step: int
        ) -> GroupedData:
            tile_expr = f"explode(sequence(int({start}), int({start}) + {(count - 1) * step}, {step})) AS tile"
            return (
                df.selectExpr("*", tile_expr)
                .repartitionById(n_blocks * n_segments, col("tile"))
                .groupBy("tile")
            )

        def search_tile(block: pa.Table, segment: pa.Table) -> pa.Table:
            if not (block.num_rows and segment.num_rows):
                return _NEIGHBOURS_SCHEMA.empty_table()
            index = _IndexSegment(segment, projection)
            block_queries = zip(
                block["vec_id"].to_pylist(), _to_matrix(block["embedding"], width)
            )
            results = [index.search(*query, k, quantile) for query in block_queries]
            return pa.Table.from_batches(results).combine_chunks()

        query_tiles = group_by_tile(
            query_df,
            f"pmod(xxhash64(vec_id), {n_blocks}) * {n_segments}",
            n_segments,
            1,
        )
        vector_tiles = group_by_tile(
            vector_df, f"pmod(xxhash64(vec_id), {n_segments})", n_blocks, n_segments
        )
        candidates = query_tiles.cogroup(vector_tiles).applyInArrow(
            search_tile, from_arrow_schema(_NEIGHBOURS_SCHEMA)
        )
        ranked = top_n_per_group(candidates, ["query_id"], "score DESC, vec_id", k)
        return keep(ranked.select("query_id", "rank", "vec_id", "score"))
