"""Exact search for the vectors with the largest inner products, with M-trees.

Inner products become distances when every vector gets one more component that
makes all lengths equal: the nearest vector is then the one with the largest
product.  Vectors are dealt to blocks of bounded size, and each block is indexed
by an M-tree: pages around routing vectors, with covering radii and the stored
distance of every entry to its routing vector.  A query visits pages from the
nearest bound outwards.  It stops when no page can hold a better vector, and by
the triangle inequality most distances are never computed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.llm.shared import written

#: Vectors, and queries, that meet in one task.
BLOCK = 8192
#: Entries of a page, on average.
PAGE = 64
#: Room for rounding in comparisons of distances.
SLACK = 1e-6


class MTree:
    """Two levels of pages over the rows of a matrix of whole numbers."""

    def __init__(self, vectors: np.ndarray, seed: int = 3) -> None:
        squares = (vectors**2).sum(axis=1)
        self.reach = squares.max(initial=0.0)
        points = np.column_stack([vectors, np.sqrt(self.reach - squares)])
        random = np.random.default_rng(seed)

        def routed(rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Routing rows, and for each row its nearest one and the distance to it."""
            routing = rows[random.choice(len(rows), -(-len(rows) // size), replace=False)]
            apart = (rows**2).sum(axis=1)[:, None] + (routing**2).sum(axis=1) - 2 * rows @ routing.T
            home = apart.argmin(axis=1)
            return routing, home, np.linalg.norm(rows - routing[home], axis=1)

        self.leaves, home, distance = routed(points, PAGE)
        self.order = np.lexsort((distance, home))
        self.points, self.distance = vectors[self.order], distance[self.order]
        self.starts = np.searchsorted(home[self.order], np.arange(len(self.leaves) + 1))
        self.radius = np.zeros(len(self.leaves))
        np.maximum.at(self.radius, home, distance)
        self.nodes, self.parent, self.to_parent = routed(self.leaves, int(PAGE**0.5))
        self.node_radius = np.zeros(len(self.nodes))
        np.maximum.at(self.node_radius, self.parent, self.to_parent + self.radius)

    def search(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the best ``k`` rows for each query, but for rows with the query's own id.

        Equal scores go to smaller ids.  Where there are fewer rows, the score is minus infinity.
        """
        n, ids = len(queries), ids[self.order]
        length = (queries**2).sum(axis=1)
        extended = np.column_stack([queries, np.zeros(n)])
        best, found = np.full((n, k), -np.inf), np.full((n, k), np.iinfo(np.int64).max)

        def away(routing: np.ndarray, which: np.ndarray) -> np.ndarray:
            square = length[which, None] + (routing**2).sum(axis=1) - 2 * extended[which] @ routing.T
            return np.sqrt(np.maximum(square, 0))

        def limit(which: np.ndarray) -> np.ndarray:
            """How far a row may lie to be among the best found so far."""
            worst = best[which, -1]
            return np.sqrt(np.maximum(length[which] + self.reach - 2 * worst, 0)) + SLACK * (1 + self.reach**0.5)

        every = np.arange(n)
        to_node = away(self.nodes, every)
        # What the stored distances say about each page, before its own distance is computed.
        bound = np.maximum(
            to_node[:, self.parent] - self.node_radius[self.parent],
            abs(to_node[:, self.parent] - self.to_parent) - self.radius,
        )
        visits = np.argsort(bound, axis=1, kind="stable")
        active = every
        for step in range(len(self.leaves)):
            page = visits[active, step]
            active = active[bound[active, page] <= limit(active)]
            if not len(active):
                break
            page = visits[active, step]
            order = np.argsort(page, kind="stable")
            cuts = np.flatnonzero(np.diff(page[order])) + 1
            for group in np.split(order, cuts):
                self._visit(page[group[0]], active[group], away, limit, queries, own, ids, best, found)
        return best, found

    def _visit(self, page, which, away, limit, queries, own, ids, best, found) -> None:
        """Compare some queries with the entries of one page that can matter to them."""
        distance, most = away(self.leaves[page : page + 1], which)[:, 0], limit(which)
        near = distance - self.radius[page] <= most
        which, distance, most = which[near], distance[near], most[near]
        if not len(which):
            return
        first, last = self.starts[page], self.starts[page + 1]
        first, last = first + np.searchsorted(
            self.distance[first:last], [(distance - most).min(), np.nextafter((distance + most).max(), np.inf)]
        )
        if first == last:
            return
        scores = queries[which] @ self.points[first:last].T
        scores[own[which, None] == ids[first:last]] = -np.inf
        scores = np.hstack([best[which], scores])
        names = np.hstack([found[which], np.broadcast_to(ids[first:last], (len(which), last - first))])
        top = np.lexsort((names, -scores), axis=1)[:, : best.shape[1]]
        best[which] = np.take_along_axis(scores, top, axis=1)
        found[which] = np.take_along_axis(names, top, axis=1)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of numbers as a matrix; shorter rows end in zeros."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def whole_numbers(vector: str, factor: int = 64) -> Column:
    """Components times ``factor``, rounded down."""
    return F.transform(vector, lambda x: F.floor(factor * x.cast("double")).cast("double"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` largest inner products of each query with all other rows.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers whose products stay
    below 2**53.  Repeated rows count once; different vectors of one id are rows
    of their own, but a row never finds rows of its own id.  Queries meet the
    vectors block by block: a task holds one block of each, whatever the size of
    the table.
    """
    # Repeats go first, as they would take the places of other rows in a block's result.
    vectors = vectors.groupBy("vec_id", "vector").agg(F.bool_or(is_query).alias("asked"))
    vectors = written(vectors, "vectors")
    n = vectors.count()
    asked = vectors.where("asked")
    blocks, asked_blocks = -(-n // BLOCK) or 1, -(-asked.count() // BLOCK) or 1

    def dealt(rows: DataFrame, own: int, others: int, name: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(own)).cast("int")
        copies = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return rows.select("vec_id", "vector", F.lit(name == "query_block").alias("query"), block.alias(name), copies.alias(other))

    rows = dealt(vectors, blocks, asked_blocks, "block", "query_block").unionByName(
        dealt(asked, asked_blocks, blocks, "query_block", "block")
    )

    def search(table: pa.Table) -> pa.Table:
        query = table.column("query").to_numpy()
        ids, matrix = table.column("vec_id").to_numpy(), _matrix(table.column("vector"))
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
        if query.all() or not query.any():
            return schema.empty_table()
        best, found = MTree(matrix[~query]).search(matrix[query], ids[query], ids[~query], k)
        real = np.isfinite(best)
        columns = [np.repeat(ids[query], real.sum(axis=1)), found[real], best[real].astype(np.int64)]
        return pa.Table.from_arrays([pa.array(c) for c in columns], schema=schema)

    found = rows.groupBy("block", "query_block").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all embeddings.

    Vectors that are null or hold a null or non-finite component take no part.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.where(finite).select("vec_id", whole_numbers("embedding").alias("vector"))
    return nearest(vectors, F.col("vec_id") % 20 == 0).select("query_id", "rank", "vec_id", "score")
