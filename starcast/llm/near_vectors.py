"""Near-duplicate embeddings, found with one small-world graph per shard.

Vectors are dealt to shards of bounded size.  Inside a shard, vectors so close
to a first one that all of them must be near duplicates form a ball, and only the
first vectors of balls become nodes of a hierarchical navigable small-world
graph.  So a group of very many copies costs as much as a few vectors.

Every shard's balls are then looked up in every shard's graph.  How wide a beam
the lookups need is settled by audits: made-up vectors, just close enough to stored
ones, are searched by the graph and by brute force, and the beam is widened until
the graph finds nearly all that brute force does.  Candidates are verified by
their cosine in double precision.  Where the sizes of two balls settle the matter,
their members count as linked without being compared one by one.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.components import components
from starcast.llm.shared import written

#: Cosine from which two vectors are near duplicates.
LINK = 0.95
#: Vectors of a shard, on average.
SHARD = 16384
#: Neighbours of a node; also how many times smaller each higher level of the graph is.
DEGREE = 16
#: Share of near duplicates that audited lookups must find, and audited vectors of a shard.
RECALL, AUDITS = 0.99, 256
#: Vectors searched, or added to a graph, at a time.
BATCH = 1024
#: Room for rounding in sums of angles.
SLACK = 1e-6


def _angle(cosine: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


class SmallWorld:
    """Navigable small-world graph over the rows of ``points``, all of length 1.

    Nodes are numbered as they are added, and the first ones make up the higher
    levels.  All searches of a batch take each step together.
    """

    def __init__(self, size: int, width: int) -> None:
        self.points = np.zeros((size, width), np.float32)
        self.links, level = [], size
        while level or not self.links:
            self.links.append(np.full((level, DEGREE), -1, np.int32))
            level //= DEGREE
        self.n = 0

    def _beam(self, queries: np.ndarray, level: int, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes met from ``start`` on, best first: cosines and numbers (-1 where there are fewer)."""
        links, rows = self.links[level], np.arange(len(queries))
        seen = np.zeros((len(queries), self.n + 1), bool)  # the last column stands for -1
        seen[:, -1] = True
        nodes = np.full((len(queries), width), -1)
        cosines = np.full((len(queries), width), -np.inf, np.float32)
        opened = np.zeros(nodes.shape, bool)
        fresh, active = start, rows
        while len(active):
            fresh = np.sort(fresh, axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
            known = seen[active[:, None], fresh]
            seen[active[:, None], fresh] = True
            row, column = np.nonzero(~known)
            near = np.full(fresh.shape, -np.inf, np.float32)
            near[row, column] = np.einsum("nd,nd->n", self.points[fresh[row, column]], queries[active[row]])
            near, both = np.hstack([cosines[active], near]), np.hstack([nodes[active], fresh])
            was_open = np.hstack([opened[active], np.zeros(fresh.shape, bool)])
            best = np.argsort(-near, axis=1, kind="stable")[:, :width]
            cosines[active], nodes[active] = np.take_along_axis(near, best, 1), np.take_along_axis(both, best, 1)
            opened[active] = np.take_along_axis(was_open, best, 1)
            # The four best nodes not yet opened lead on.
            closed = ~opened[active] & np.isfinite(cosines[active])
            going = closed.any(axis=1)
            active, closed = active[going], closed[going]
            chosen = np.argsort(~closed, axis=1, kind="stable")[:, :4]
            real = np.take_along_axis(closed, chosen, 1)
            opened[active[:, None], chosen] |= real
            ahead = np.where(real[:, :, None], links[nodes[active[:, None], chosen]], -1)
            fresh = ahead.reshape(len(active), ahead[:1].size or 1)
        return cosines, np.where(np.isfinite(cosines), nodes, -1)

    def search(self, queries: np.ndarray, width: int, level: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Down the levels from the first node, with a beam of ``width`` on the last one."""
        start = np.zeros((len(queries), 1), np.int64)
        for above in range(len(self.links) - 1, level, -1):
            if len(self.links[above]):
                start = self._beam(queries, above, start, 4)[1]
        return self._beam(queries, level, start, width)

    def within(self, queries: np.ndarray, reach: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a node with a cosine of at least the query's ``reach``.

        Where a beam holds nothing else, the search is repeated with a wider one.
        """
        found, queries = [], queries.astype(np.float32)
        for first in range(0, len(queries), BATCH):
            rows, beam = np.arange(first, min(first + BATCH, len(queries))), width
            while len(rows):
                beam = min(beam, self.n)
                step = max(BATCH * width // beam, 1)
                more = []
                for part in np.split(rows, range(step, len(rows), step)):
                    cosines, nodes = self.search(queries[part], beam)
                    near = cosines >= reach[part, None]
                    full = near.all(axis=1) & (beam < self.n)
                    more.append(part[full])
                    near[full] = False
                    row, column = np.nonzero(near)
                    found.append((part[row], nodes[row, column]))
                rows, beam = np.concatenate(more), 2 * beam
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, int),) * 2

    def add(self, points: np.ndarray) -> None:
        """Add a batch of nodes and link them with near nodes, old and new."""
        first, self.n = self.n, self.n + len(points)
        self.points[first : self.n] = points
        points = self.points[first : self.n]
        for level, links in enumerate(self.links):
            new = np.arange(first, min(self.n, len(links)))
            if not len(new):
                break
            among = points[: len(new)] @ points[: len(new)].T
            np.fill_diagonal(among, -np.inf)
            near = np.argsort(-among, axis=1)[:, :DEGREE]
            near = np.where(np.isfinite(np.take_along_axis(among, near, 1)), near + first, -1)
            if first:
                self.n = first  # the search sees old nodes only
                near = np.hstack([near, self.search(points[: len(new)], 2 * DEGREE, level)[1]])
                self.n = first + len(points)
            links[new] = self._varied(new, near)
            # Each link also leads back, where it is among the target's best.
            source, target = np.repeat(new, DEGREE), links[new].ravel()
            source, target = source[target >= 0], target[target >= 0]
            near = np.einsum("nd,nd->n", self.points[source], self.points[target])
            order = np.lexsort((-near, target))
            source, target = source[order], target[order]
            targets, at, count = np.unique(target, return_index=True, return_counts=True)
            place = np.arange(len(target)) - np.repeat(at, count)
            back = np.full((len(targets), DEGREE), -1)
            kept = place < DEGREE
            back[np.repeat(np.arange(len(targets)), count)[kept], place[kept]] = source[kept]
            links[targets] = self._varied(targets, np.hstack([links[targets], back]))

    def _varied(self, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
        """The links each node keeps: near ones first that are not nearer to a link already kept."""
        out = np.full((len(nodes), DEGREE), -1)
        for first in range(0, len(nodes), BATCH):
            node, other = nodes[first : first + BATCH], np.sort(near[first : first + BATCH], axis=1)
            other[:, 1:][other[:, 1:] == other[:, :-1]] = -1
            points = self.points[other]
            cosine = np.einsum("qnd,qd->qn", points, self.points[node])
            cosine[other < 0] = -np.inf
            order = np.argsort(-cosine, axis=1)
            other, cosine = np.take_along_axis(other, order, 1), np.take_along_axis(cosine, order, 1)
            points = np.take_along_axis(points, order[:, :, None], 1)
            between = points @ points.transpose(0, 2, 1)
            kept = np.zeros(other.shape, bool)
            for i in range(other.shape[1]):
                kept[:, i] = ~((between[:, i, :i] > cosine[:, i, None]) & kept[:, :i]).any(axis=1)
            order = np.argsort(~(kept & (other >= 0)), axis=1, kind="stable")[:, :DEGREE]
            out[first : first + BATCH, : order.shape[1]] = np.take_along_axis(other, order, 1)
        return out


class Shard:
    """The vectors of one shard in balls, and the graph over the balls' first vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, link: float, seed: int = 13) -> None:
        random = np.random.default_rng(seed)
        order = random.permutation(len(ids))
        vectors = vectors[order] / abs(vectors[order]).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        graph = SmallWorld(len(ids), vectors.shape[1])
        # Two vectors at half the angle of a link from a third one are linked themselves.
        close = np.sqrt((1 + link) / 2) + 1e-9
        home, heads = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        done = 0
        while done < len(ids):
            rows = np.arange(done, min(done + min(max(done, 64), BATCH), len(ids)))
            batch, alone = vectors[rows], np.ones(len(rows), bool)
            if graph.n:
                near = graph.search(batch.astype(np.float32), DEGREE)[1][:, 0]
                alone = np.einsum("nd,nd->n", batch, vectors[heads[near]]) < close
                home[rows] = near
            inside = np.tril(batch @ batch.T >= close, -1)
            for i in np.flatnonzero(alone & inside.any(axis=1)):
                before = np.flatnonzero(inside[i] & alone)
                if len(before):
                    alone[i], home[rows[i]] = False, -1 - before[0]
            new = np.flatnonzero(alone)
            number = np.zeros(len(rows), np.int64)
            number[new] = graph.n + np.arange(len(new))
            home[rows[new]] = number[new]
            late = home[rows] < 0
            home[rows[late]] = number[-1 - home[rows[late]]]
            heads[number[new]] = rows[new]
            if len(new):
                graph.add(batch[new])
            done += len(rows)
        away = _angle(np.einsum("nd,nd->n", vectors, vectors[heads[home]]))
        away[heads[: graph.n]] = 0
        self.graph, self.heads = graph, vectors[heads[: graph.n]]
        by_ball = np.argsort(home, kind="stable")
        self.ids, self.vectors = ids[order][by_ball], vectors[by_ball]
        self.starts = np.searchsorted(home[by_ball], np.arange(graph.n + 1))
        self.radius = np.maximum.reduceat(away[by_ball], self.starts[:-1])
        self.beam = self._audited_beam(link, random)

    def _audited_beam(self, link: float, random: np.random.Generator) -> int:
        """The beam that finds nearly all heads in reach of made-up vectors at the angle of a link."""
        heads, beam = self.heads[random.permutation(len(self.heads))[:AUDITS]], DEGREE
        aside = random.standard_normal(heads.shape)
        aside -= np.einsum("nd,nd->n", aside, heads)[:, None] * heads
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
        asked = link * heads + np.sqrt(1 - link**2) * aside
        reach = np.full(len(asked), link - 1e-5)
        all_near = (asked @ self.heads.T >= reach[:, None]).sum()
        while beam < len(self.heads):
            if len(self.graph.within(asked, reach, beam)[0]) >= RECALL * all_near:
                break
            beam *= 2
        return beam

    def to_bytes(self) -> bytes:
        out, graph = io.BytesIO(), self.graph
        links = {f"links{i}": level[: graph.n] for i, level in enumerate(graph.links)}
        rest = {k: getattr(self, k) for k in ("ids", "vectors", "heads", "starts", "radius", "beam")}
        np.savez(out, **rest, **links)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        shard, stored = cls.__new__(cls), np.load(io.BytesIO(data))
        for k in ("ids", "vectors", "heads", "starts", "radius"):
            setattr(shard, k, stored[k])
        shard.beam = int(stored["beam"])
        shard.graph = SmallWorld(0, shard.heads.shape[1])
        shard.graph.n, shard.graph.points = len(shard.heads), shard.heads.astype(np.float32)
        shard.graph.links = [stored[f"links{i}"] for i in range(sum(k.startswith("links") for k in stored.files))]
        return shard

    def names(self) -> np.ndarray:
        """Each ball's name: the smallest id in it."""
        return np.minimum.reduceat(self.ids, self.starts[:-1])

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)


def _ball_pairs(a: Shard, b: Shard, link: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of balls that may hold near duplicates, looked up from both sides."""
    pairs = []
    for one, other in ((a, b), (b, a))[: 1 if a is b else 2]:
        angle = _angle(link) + one.radius + other.radius.max() + 1e-3  # the graph's cosines have single precision
        asked, node = other.graph.within(one.heads, np.cos(np.minimum(angle, np.pi)), other.beam)
        pairs.append(asked * len(b.heads) + node if one is a else node * len(b.heads) + asked)
    i, j = np.divmod(np.unique(np.concatenate(pairs)), len(b.heads))
    if a is b:
        i, j = np.divmod(np.unique(np.minimum(i, j) * len(b.heads) + np.maximum(i, j)), len(b.heads))
        i, j = i[i < j], j[i < j]
    return i, j


def compare(a: Shard, b: Shard, link: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links of each vector of ``a`` with ``b`` and the reverse, and the pairs of linked balls."""
    i, j = _ball_pairs(a, b, link)
    of_a, of_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
    angle = np.concatenate(
        [_angle(np.einsum("nd,nd->n", a.heads[x], b.heads[y])) for x, y in _parts(i, j)] or [np.zeros(0)]
    )
    extent, most = a.radius[i] + b.radius[j], _angle(link)
    sure, linked = angle + extent <= most - SLACK, np.zeros(len(i), bool)
    linked[sure] = True
    for one, other, mine, its in ((a, b, i, j), (b, a, j, i)):
        added = np.bincount(mine[sure], other.sizes()[its[sure]], len(one.heads)).astype(np.int64)
        (of_a if mine is i else of_b)[:] += np.repeat(added, one.sizes())
    open_ = np.flatnonzero(~sure & (angle - extent <= most + SLACK))
    for group in np.split(open_, np.flatnonzero(np.diff(i[open_])) + 1) if len(open_) else []:
        ball, balls = i[group[0]], j[group]
        sizes = b.sizes()[balls]
        starts = np.cumsum(sizes) - sizes
        others = np.repeat(b.starts[balls] - starts, sizes) + np.arange(sizes.sum())
        step = max((1 << 21) // len(others), 1)
        for first in range(a.starts[ball], a.starts[ball + 1], step):
            rows = slice(first, min(first + step, a.starts[ball + 1]))
            near = a.vectors[rows] @ b.vectors[others].T >= link
            of_a[rows] += near.sum(axis=1)
            of_b[others] += near.sum(axis=0)
            linked[group] |= np.logical_or.reduceat(near.any(axis=0), starts)
    if a is b:
        of_a += of_b + np.repeat(a.sizes() - 1, a.sizes())
        of_b = of_b[:0]
    return of_a, of_b, i[linked], j[linked]


def _parts(*arrays: np.ndarray, size: int = 1 << 16) -> Iterator[tuple[np.ndarray, ...]]:
    for first in range(0, len(arrays[0]), size):
        yield tuple(x[first : first + size] for x in arrays)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of numbers as a matrix; shorter rows end in zeros."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def near_duplicate_vectors(vectors: DataFrame, link: float = LINK, shard_size: int = SHARD) -> DataFrame:
    """Links, component and survivor of every ``vec_id`` of ``vectors`` (``vec_id``, ``vector``).

    ``n_links`` counts the other vectors with a cosine of at least ``link``,
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    that vector.  A vector that is null, zero or empty, or holds a null or non-finite
    component, has no links; nor has a row without an id.  Shorter vectors end in
    zeros.  An id counts once: of its different vectors, the smallest in Spark's
    order stands for it.  An empty table gives an empty result.

    Each pair of shards meets in one task, which holds these two shards only.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    doubles = F.col("vector").cast("array<double>")
    rows = vectors.select("vec_id", F.when(usable, doubles).alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = written(rows, "vectors")
    n = rows.where("vector is not null").count()
    shards = -(-n // shard_size) or 1

    def index(table: pa.Table) -> pa.Table:
        shard = Shard(table.column("vec_id").to_numpy(), _matrix(table.column("vector")), link)
        return pa.table({"shard": table.column("shard")[:1], "index": pa.array([shard.to_bytes()], pa.binary())})

    dealt = rows.where("vector is not null").withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    indexes = written(dealt.groupBy("shard").applyInArrow(index, "shard int, index binary"), "vector-graphs")

    def meet(table: pa.Table) -> pa.Table:
        found = [Shard.from_bytes(x.as_py()) for x in table.column("index")]
        a, b = found[0], found[-1]
        width = max(a.vectors.shape[1], b.vectors.shape[1])
        for shard in found:
            _widen(shard, width)
        of_a, of_b, i, j = compare(a, b, link)
        parts = [("edge", a.names()[i], b.names()[j])]
        for shard, links in ((a, of_a), (b, of_b)):
            some = np.flatnonzero(links)
            parts.append(("links", shard.ids[some], links[some]))
        if a is b:
            parts.append(("ball", a.ids, np.repeat(a.names(), a.sizes())))
        kinds = np.repeat([kind for kind, *_ in parts], [len(x) for _, x, _ in parts])
        return pa.table(
            {"kind": pa.array(kinds, pa.string()), "a": np.concatenate([x for _, x, _ in parts]), "b": np.concatenate([y for *_, y in parts])}
        )

    others = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("other")
    pairs = indexes.select("shard", "index", others).select(
        F.least("shard", "other").alias("low"), F.greatest("shard", "other").alias("high"), "index"
    )
    found = written(pairs.groupBy("low", "high").applyInArrow(meet, "kind string, a long, b long"), "vector-links")

    links = found.where("kind = 'links'").groupBy(F.col("a").alias("vec_id")).agg(F.sum("b").alias("n_links"))
    joined = components(found.where("kind = 'edge'").select("a", "b"))
    balls = found.where("kind = 'ball'").select(F.col("a").alias("vec_id"), F.col("b").alias("node"))
    balls = balls.join(joined, "node", "left").select("vec_id", F.coalesce("component", "node").alias("component_id"))
    result = rows.select("vec_id").join(links, "vec_id", "left").join(balls, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _widen(shard: Shard, width: int) -> None:
    """Let the shard's vectors end in zeros up to ``width`` components."""
    more = ((0, 0), (0, width - shard.vectors.shape[1]))
    shard.vectors, shard.heads = np.pad(shard.vectors, more), np.pad(shard.heads, more)
    shard.graph.points = np.pad(shard.graph.points, more)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings, whatever their labels."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return near_duplicate_vectors(rows.select("vec_id", F.col("embedding").alias("vector")))
