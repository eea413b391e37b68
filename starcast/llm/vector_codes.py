"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The entries of a part's codebook form a geometric near-neighbour access tree
(GNAT): some entries are split points, every other entry belongs to the split
point nearest to it, and each split point knows how near and how far the entries of
every subtree lie from it.  Once a part's distance to a split point is known, these
ranges rule out whole subtrees.  Parts of many vectors go through the tree together.

Vectors and entries hold whole numbers, so sums and squared distances are exact, and
equal distances go to the lower entry.  Codebooks are refined in rounds: Spark sums up
the parts of each entry, and only these sums, whose number does not depend on the
table's size, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.shared import written

#: Parts of a vector, entries of each part's codebook, and rounds of refinement.
PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Largest whole number a component may become; squared distances then fit 64 bits.
LARGEST = 2**26
#: Pieces that the rows of one label are dealt to when its total is joined to them.
PIECES = 64


class SplitTree:
    """GNAT over the entries of one codebook, with exact search for the nearest entry."""

    def __init__(self, entries: np.ndarray, splits: int = 8, seed: int = 1) -> None:
        self.entries = entries.astype(np.int64)
        # Split points far apart: each is the entry farthest from those before it.
        apart = self._squares(self.entries)
        chosen = [int(np.random.default_rng(seed).integers(len(entries)))]
        while len(chosen) < min(splits, len(entries)):
            chosen.append(int(apart[chosen].min(axis=0).argmax()))
        self.splits = np.unique(chosen)
        home = apart[self.splits].argmin(axis=0)
        home[self.splits] = -1
        self.subtrees = [np.flatnonzero(home == i) for i in range(len(self.splits))]
        # How near to and how far from each split point the entries of each subtree lie.
        distance = np.sqrt(apart[self.splits].astype(float))
        self.low = np.array([[d[t].min(initial=np.inf) for t in self.subtrees] for d in distance])
        self.high = np.array([[d[t].max(initial=-np.inf) for t in self.subtrees] for d in distance])

    def _squares(self, points: np.ndarray, which: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Squared distances of points to entries, as whole numbers."""
        out = np.zeros((len(points), len(self.entries[which])), np.int64)
        for axis in range(points.shape[1]):
            out += (points[:, axis, None] - self.entries[which, axis]) ** 2
        return out

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Number and squared distance of each point's nearest entry, and how many distances that took."""
        squares = self._squares(points, self.splits)
        first = squares.argmin(axis=1)
        best, found = squares[np.arange(len(points)), first], self.splits[first]
        distance, computed = np.sqrt(squares.astype(float)), squares.size
        # Subtrees of near split points come first, as they make later bounds tighter.
        for turn in np.argsort(squares, axis=1, kind="stable").T:
            for i, subtree in enumerate(self.subtrees):
                rows = np.flatnonzero(turn == i)
                if not len(rows) or not len(subtree):
                    continue
                # A subtree goes only if it is surely farther: equal distances stay in, and so does what rounding leaves open.
                reach = np.sqrt(best[rows].astype(float)) * (1 + 1e-9) + 1e-6
                near = distance[rows] * (1 + 1e-9) + reach[:, None] >= self.low[:, i]
                near &= distance[rows] * (1 - 1e-9) - reach[:, None] <= self.high[:, i]
                rows = rows[near.all(axis=1)]
                inside = self._squares(points[rows], subtree)
                computed += inside.size
                at = inside.argmin(axis=1)
                square, entry = inside[np.arange(len(rows)), at], subtree[at]
                better = (square < best[rows]) | ((square == best[rows]) & (entry < found[rows]))
                best[rows[better]], found[rows[better]] = square[better], entry[better]
        return found, best, computed


def _vectors(batch: pa.RecordBatch, length: int) -> np.ndarray:
    """The batch's vectors, cut into parts: one row per vector, part and position within it."""
    column = batch.column("vector")
    out = np.zeros((len(column), length), np.int64)
    sizes = np.diff(column.offsets.to_numpy())
    out[np.arange(length) < sizes[:, None]] = column.flatten().to_numpy()
    return out.reshape(len(column), PARTS, -1)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``vector`` as whole numbers and ``label`` of the rows that take part."""
    scaled = F.transform("vector", lambda x: F.floor(SCALE * x.cast("double")))
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(SCALE * x.cast("double")) < LARGEST) & ~F.isnan(x))
    return vectors.where(usable).select("vec_id", F.when(usable, scaled).cast("array<int>").alias("vector"), "label")


def _refined(vectors: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry moved to the mean of the parts nearest to it, rounded down."""
    length = PARTS * codebooks[0].shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [SplitTree(entries) for entries in codebooks]
        for batch in batches:
            for part, (tree, points) in enumerate(zip(trees, _vectors(batch, length).transpose(1, 0, 2))):
                entry = tree.nearest(points)[0]
                order = np.argsort(entry, kind="stable")
                used, first, count = np.unique(entry[order], return_index=True, return_counts=True)
                total = np.add.reduceat(points[order], first, axis=0) if len(used) else points
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": np.full(len(used), part, np.int32),
                        "entry": used.astype(np.int32),
                        "n": count,
                        "total": pa.array(list(total), pa.list_(pa.int64())),
                    }
                )

    summed = vectors.select("vector").mapInArrow(sums, "part int, entry int, n long, total array<long>")
    totals = [F.sum(F.col("total")[i]) for i in range(codebooks[0].shape[1])]
    refined = [entries.copy() for entries in codebooks]
    for row in summed.groupBy("part", "entry").agg(F.array(*totals).alias("total"), F.sum("n").alias("n")).collect():
        refined[row["part"]][row["entry"]] = [total // row["n"] for total in row["total"]]
    return refined


def encode(vectors: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Code and error of each vector of ``vectors`` (``vec_id``, ``vector``, ``label``).

    ``code`` has two hex digits per part, ``error`` is the squared distance between the
    vector and what its code stands for, ``label_error`` its sum over all rows of the
    same label (null is a label), and ``codebooks_sha256`` the digest of all entries.

    The first entries come from the vectors with the smallest ids, in their order;
    where ids repeat, the smaller vector comes first.  Vectors that are null, or hold a
    component that is null, not finite or too large for exact sums (``LARGEST``), take
    no part.  Shorter vectors end in zeros.  Repeated rows count and return as often
    as they occur.  An empty table gives an empty result.
    """
    vectors = written(whole_vectors(vectors), "whole-vectors")
    length = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    length = -(-length // PARTS) * PARTS
    first = vectors.orderBy("vec_id", "vector").select("vector").limit(ENTRIES).collect()
    start = np.array([row["vector"] + [0] * (length - len(row["vector"])) for row in first] or [[0] * length], np.int64)
    codebooks = list(start.reshape(len(start), PARTS, -1).transpose(1, 0, 2))
    for _ in range(rounds):
        codebooks = _refined(vectors, codebooks)
    digest = hashlib.sha256(",".join(str(x) for entries in codebooks for x in entries.ravel()).encode()).hexdigest()

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [SplitTree(entries) for entries in codebooks]
        for batch in batches:
            parts = _vectors(batch, length).transpose(1, 0, 2)
            found = [tree.nearest(points)[:2] for tree, points in zip(trees, parts)]
            code = np.array([entry for entry, _ in found], np.uint8).T
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column("vec_id"),
                    "label": batch.column("label"),
                    "code": pa.array([row.tobytes().hex() for row in code], pa.string()),
                    "error": np.sum([error for _, error in found], axis=0),
                }
            )

    label = vectors.schema["label"].dataType.simpleString()
    coded = written(vectors.mapInArrow(codes, f"vec_id long, label {label}, code string, error long"), "vector-codes")
    # One label may hold a large share of the rows, so its total goes to several pieces of them.
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    totals = totals.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))))
    rows = coded.withColumn("piece", F.pmod(F.xxhash64("vec_id", "code"), F.lit(PIECES)).cast("int"))
    same = rows["label"].eqNullSafe(totals["label"]) & (rows["piece"] == totals["piece"])
    return rows.join(totals, same).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return encode(rows.select("vec_id", F.col("embedding").alias("vector"), "label"))
