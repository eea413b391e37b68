"""Near-duplicate documents: a similarity join on runs of five words.

1. Copies, documents with the same words, are put together; only one of each
   set goes on.
2. Texts that share a band of MinHash values become candidates.  Their values
   are compared a few at a time.  A pair is dropped as soon as the posterior
   probability that its similarity reaches the threshold is negligible.
3. Candidates that hang together are compared exactly, by the Jaccard similarity
   of their sets of word runs.  A large group in which few pairs are candidates, such
   as a chain of texts that each resemble the next, is compared band by band instead,
   so that the work follows its candidates and not the square of its size.

Pairs exist only inside a task, as matrices.  What leaves it is one row per
document: its number of links and the smallest document it hangs together with.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.components import components
from starcast.llm.shared import written
from starcast.llm.text import BASE, NOT_ALNUM, Spans, Texts, mix, slices, spans, windows

RUN = 5
THRESHOLD = 0.8
#: Bands of MinHash values.  A pair at the threshold shares none with probability 1e-7.
BANDS, ROWS = 40, 5
#: A pair is dropped when it reaches the threshold with less than this probability.
TOLERANCE = 1e-6
#: MinHash values compared at a time.
STEP = 25
#: Texts of one group, and bytes of text, that are compared in one task.
BLOCK, BLOCK_BYTES = 1024, 4 << 20
#: Members of small groups that share a task, so that work spreads and little is lost with an executor.
SHARED = 4096
#: Pairs compared at a time.
PAIRS = 1 << 20
#: A group of several blocks is compared whole if at least this share of its pairs are candidates.
DENSE = 0.1


def word_runs(texts: Texts, words: Spans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and hash of every run of five words, and a 2 x 64 bit hash of each text's words.

    A text of fewer words has one run, all its words; one without words has none.
    """
    n = len(texts)
    count = np.bincount(words.text, minlength=n)
    first = np.cumsum(count) - count
    position = (np.arange(len(words.hash)) - first[words.text]).astype(np.uint64)
    whole = np.zeros((n, 2), np.uint64)
    for k in range(2):
        placed = mix(words.hash + position * np.uint64(BASE) + np.uint64(k))
        if len(placed):
            whole[count > 0, k] = np.add.reduceat(placed, first[count > 0])
    at, runs = windows(words, RUN)
    short = np.flatnonzero((count > 0) & (count < RUN))
    owner = np.concatenate([words.text[at], short])
    order = np.argsort(owner, kind="stable")
    return owner[order], np.concatenate([runs, whole[short, 0]])[order], whole


def minhashes(owner: np.ndarray, runs: np.ndarray, n: int) -> np.ndarray:
    """The low byte of each text's smallest value under each hash function; 0 without runs."""
    random = np.random.default_rng(11)
    keys = random.integers(0, 1 << 32, (2, BANDS * ROWS), dtype=np.uint32) | np.array([[0], [1]], np.uint32)
    out = np.zeros((n, BANDS * ROWS), np.uint8)
    filled, starts = np.unique(owner, return_index=True)
    if len(filled):
        value = (runs >> np.uint64(32)).astype(np.uint32)
        for k, (flip, factor) in enumerate(keys.T):
            out[filled, k] = np.minimum.reduceat((value ^ flip) * factor, starts) & 0xFF
    return out


def band_keys(values: np.ndarray) -> np.ndarray:
    """A key of each band of each row of MinHash values."""
    place = np.int64(1) << np.arange(0, 8 * ROWS, 8)
    return (values.reshape(-1, BANDS, ROWS) * place).sum(axis=2) + (np.arange(BANDS) << (8 * ROWS))


def signatures(text: str | Column) -> Column:
    """Copy key (null without words), MinHash bytes and band keys of whole texts.

    Case and punctuation don't count.
    """

    def signed(column: pa.Array) -> pa.Array:
        keys, values, bands = [], [], []
        for texts in slices(pc.utf8_lower(column)):
            owner, runs, whole = word_runs(texts, spans(texts, NOT_ALNUM))
            found = minhashes(owner, runs, len(texts))
            has = np.bincount(owner, minlength=len(texts)) > 0
            keys += [k.tobytes() if h else None for k, h in zip(whole, has, strict=True)]
            values += [v.tobytes() for v in found]
            bands.append(band_keys(found))
        flat = np.concatenate(bands).ravel() if bands else np.zeros(0, np.int64)
        ends = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * BANDS)
        return pa.StructArray.from_arrays(
            [pa.array(keys, pa.binary()), pa.array(values, pa.binary()), pa.ListArray.from_arrays(ends, pa.array(flat))],
            ["copy", "values", "bands"],
        )

    return F.arrow_udf(signed, "copy binary, values binary, bands array<long>")(text)


@lru_cache(maxsize=4)
def fewest_matches(threshold: float, tolerance: float) -> np.ndarray:
    """How many of the first n MinHash values must agree for a pair to stay, for each n.

    From the posterior of the similarity under a flat prior.  Different minima
    share their low byte once in 256 cases.
    """
    similarity = np.linspace(0, 1, 2001)[1:-1]
    agree = similarity + (1 - similarity) / 256
    fewest = []
    for n in range(BANDS * ROWS + 1):
        matches = np.arange(n + 1)[:, None]
        log = matches * np.log(agree) + (n - matches) * np.log1p(-agree)
        likely = np.exp(log - log.max(axis=1, keepdims=True))
        tail = likely[:, similarity >= threshold].sum(axis=1) / likely.sum(axis=1)
        fewest.append(int(np.argmax(tail >= tolerance)))
    return np.array(fewest)


def surviving(values: np.ndarray, a: np.ndarray, b: np.ndarray, fewest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows that stay after their MinHash values were compared step by step."""
    matches = np.zeros(len(a), np.int64)
    for at in range(0, values.shape[1], STEP):
        part = slice(at, at + STEP)
        matches += (values[a, part] == values[b, part]).sum(axis=1)
        stay = matches >= fewest[min(at + STEP, values.shape[1])]
        a, b, matches = a[stay], b[stay], matches[stay]
    return a, b


def hang_together(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``n`` rows is connected to by the pairs."""
    label = np.arange(n)
    while len(a):
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            break
    return label


def pairs_within(group: np.ndarray):
    """All pairs of rows of the same group, in portions; ``group`` is sorted."""
    after = np.searchsorted(group, group, "right") - np.arange(len(group)) - 1
    total = np.concatenate([[0], np.cumsum(after)])
    at = 0
    while at < len(group):
        stop = max(at + 1, int(np.searchsorted(total, total[at] + PAIRS, "right")) - 1)
        a = np.repeat(np.arange(at, stop), after[at:stop])
        yield a, a + 1 + np.arange(len(a)) - (total[a] - total[at])
        at = stop


def _blocked(rows: DataFrame, key: str, blocks: Column, tasks: int) -> DataFrame:
    """Deal the groups of a key to tasks (``task``, ``low``, ``high``).

    Small groups share tasks.  A group of several blocks gets a task for each
    pair of them, so no task depends on the size of a group.
    """
    rows = rows.withColumn("blocks", blocks.cast("int"))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    shared = -1 - F.pmod(F.xxhash64(key), F.lit(tasks))
    return rows.select(
        "*",
        F.when(F.col("blocks") > 1, F.col(key)).otherwise(shared).alias("task"),
        F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"),
    ).drop("blocks", "other")


def unseen(keys: np.ndarray, band: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows that share no band before ``band``, the one of their row; each pair has one such band."""
    at = band[a] >> (8 * ROWS)
    for k in range(int(at.max(initial=0))):
        stay = (at <= k) | (keys[a, k] != keys[b, k])
        a, b, at = a[stay], b[stay], at[stay]
    return a, b


def candidate_links(texts: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Links (``a``, ``b``) that connect all texts whose similarity may reach the threshold.

    A text has a row for each ``band`` that brings up new candidates for it, with the
    number of candidate ``pairs`` counted there.  Each pair is counted once in all.
    """
    fewest = fewest_matches(threshold, tolerance)
    keys = texts.select("doc_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = written(keys.join(shared, "band"), "bands")
    tasks = members.count() // SHARED + 1
    rows = _blocked(members, "band", F.ceil(F.col("size") / BLOCK), tasks).join(texts.select("doc_id", "values"), "doc_id")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("band")
        band, own = table.column("band").to_numpy(), table.column("own").to_numpy()
        across = table.column("low")[0].as_py() != table.column("high")[0].as_py()
        ids, row = np.unique(table.column("doc_id").to_numpy(), return_inverse=True)
        values = np.frombuffer(b"".join(table.column("values").to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
        keys = band_keys(values)
        found = []
        for a, b in pairs_within(band):
            if across:
                apart = own[a] != own[b]
                a, b = a[apart], b[apart]
            found.append(unseen(keys, band, *surviving(values, a, b, fewest)))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        label = hang_together(len(ids), row[a], row[b])
        pairs = np.bincount(a, minlength=len(row))
        has = np.flatnonzero(pairs + np.bincount(b, minlength=len(row)))
        return pa.table({"a": ids[row[has]], "b": ids[label[row[has]]], "band": band[has], "pairs": pairs[has]})

    rows = rows.select("task", "low", "high", "band", "doc_id", "own", "values")
    return rows.groupBy("task", "low", "high").applyInArrow(compare, "a long, b long, band long, pairs long")


def common_runs(sets: list[np.ndarray]) -> np.ndarray:
    """How many runs each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, run, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = (np.cumsum(shared) - 1)[run]
    owner, column = owner[shared[run]], column[shared[run]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(column, [first, first + 4096]))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[part], column[part] - first] = 1
        common += has @ has.T
    return common


def dealt(rows: DataFrame, key: str, sizes: DataFrame) -> DataFrame:
    """The texts of each group of ``key``, dealt to tasks by their number and bytes (``n`` and ``bytes`` of ``sizes``)."""
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    rows = _blocked(rows.join(sizes.select(key, "n", "bytes"), key), key, _blocks(), total // BLOCK_BYTES + 1)
    return rows.withColumnRenamed(key, "group")


def _blocks() -> Column:
    return F.greatest(F.ceil(F.col("n") / BLOCK), F.ceil(F.col("bytes") / BLOCK_BYTES), F.lit(1))


def _sizes(rows: DataFrame, key: str, *more: Column) -> DataFrame:
    return rows.groupBy(key).agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes"), *more)


def to_compare(docs: DataFrame, texts: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The texts with candidates, dealt to tasks: those compared by whole groups, and those compared by bands."""
    pairs = found.groupBy("a").agg(F.sum("pairs").alias("pairs"))
    groups = components(found.select("a", "b")).join(pairs, F.col("node") == F.col("a"))
    # The same kind of join at every size: a broadcast would only do for small corpora.
    groups = groups.hint("merge")
    rows = docs.join(groups, docs["doc_id"] == groups["node"]).select("doc_id", "component", "pairs", "text")
    rows = written(rows.dropDuplicates(["doc_id"]), "candidates")
    few = (_blocks() > 1) & (F.col("pairs") < DENSE / 2 * F.col("n") * F.col("n"))
    sizes = written(_sizes(rows, "component", F.sum("pairs").alias("pairs")).withColumn("few", few), "group-sizes")
    rows = rows.drop("pairs")
    whole = dealt(rows, "component", sizes.where("not few"))
    # A text goes only to bands that bring up new candidates for it.
    chained = rows.join(sizes.where("few").select("component"), "component", "left_semi")
    chained = chained.join(found.select(F.col("a").alias("doc_id"), "band").distinct(), "doc_id")
    chained = written(chained.join(texts.select("doc_id", "values"), "doc_id").drop("component"), "chained")
    return whole, dealt(chained, "band", _sizes(chained, "band"))


def exact_links(docs: DataFrame, texts: DataFrame, found: DataFrame, threshold: float) -> DataFrame:
    """Links of each text within its candidate group: their number, and the smallest text they lead to."""

    def verify(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("doc_id", "ascending")])
        ids, group, own = (table.column(c).to_numpy() for c in ("doc_id", "group", "own"))
        across = table.column("low")[0].as_py() != table.column("high")[0].as_py()
        keys = None
        if "values" in table.column_names:
            values = np.frombuffer(b"".join(table.column("values").to_pylist()), np.uint8)
            keys = band_keys(values.reshape(-1, BANDS * ROWS))
        sets: list[np.ndarray] = []
        for part in slices(pc.utf8_lower(table.column("text").combine_chunks())):
            owner, runs, _ = word_runs(part, spans(part, NOT_ALNUM))
            sets += [np.unique(s) for s in np.split(runs, np.searchsorted(owner, np.arange(1, len(part))))]
        links, root = np.zeros(len(ids), np.int64), ids.copy()
        for part in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(group)) + 1):
            size = np.array([len(sets[i]) for i in part])
            common = common_runs([sets[i] for i in part])
            near = common >= threshold * (size[:, None] + size - common) - 1e-6
            near &= common > 0
            np.fill_diagonal(near, False)
            if across:
                near &= own[part][:, None] != own[part]
            a, b = np.nonzero(near)
            if keys is not None:
                a, b = unseen(keys[part], group[part], a, b)
            links[part] = np.bincount(a, minlength=len(part))
            root[part] = ids[part][hang_together(len(part), a, b)]
        linked = links > 0
        return pa.table({"doc_id": ids[linked], "root": root[linked], "links": links[linked]})

    whole, by_band = to_compare(docs, texts, found)
    columns, result = ["task", "low", "high", "group", "doc_id", "own", "text"], "doc_id long, root long, links long"
    by_group = whole.select(columns).groupBy("task", "low", "high").applyInArrow(verify, result)
    return by_group.union(by_band.select(*columns, "values").groupBy("task", "low", "high").applyInArrow(verify, result))


def classes(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """The near-duplicate class of every document.

    ``class_id`` is the smallest id that a document is connected to by links of
    at least the threshold; ``copy_of`` the smallest id with the same words;
    ``n_copies`` their number; ``n_links`` the number of other texts the
    document's text is linked to.  Documents without words are classes of their
    own.  Repeated rows of one id count as one document, and rows without an id
    are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    signed = written(docs.select("doc_id", signatures("text").alias("s")).select("doc_id", "s.*"), "signatures")
    copies = signed.where("copy is not null").groupBy("copy").agg(
        F.min("doc_id").alias("copy_of"), F.count_distinct("doc_id").alias("n_copies")
    )
    copies = written(copies, "copies")
    texts = signed.join(copies.select(F.col("copy_of").alias("doc_id"), "copy"), ["doc_id", "copy"], "left_semi")
    texts = written(texts.dropDuplicates(["doc_id"]), "texts")
    found = written(candidate_links(texts, threshold, tolerance), "candidate-links")
    links = written(exact_links(docs, texts, found, threshold), "near-links")
    joined = components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("doc_id").agg(F.sum("links").alias("n_links"))
    near = joined.join(counted, joined["node"] == counted["doc_id"]).select(F.col("node").alias("copy_of"), "component", "n_links")
    known = signed.select("doc_id", "copy").join(copies, "copy", "left").join(near, "copy_of", "left")
    return known.select(
        "doc_id",
        F.coalesce("component", "copy_of", "doc_id").alias("class_id"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    ).dropDuplicates(["doc_id"])


def keep_one(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row of ``docs`` for each class, that of the smallest id; rows without an id all stay.

    Different texts of one id are documents of their own: one keeps the id for the
    comparison, and the others get a hash in its place.
    """
    # The rows travel whole, so no name of theirs can clash with those used here.
    named = docs.where("doc_id is not null").select(
        F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash")
    )
    shared = named.groupBy("id").agg(F.min("hash").alias("first"), F.max("hash").alias("last"))
    shared = written(shared.where("first != last"), "shared-ids")
    other = F.col("hash") != F.col("first")
    key = F.when(other, F.xxhash64("id", "doc.text")).otherwise(F.col("id").cast("long"))
    named = named.join(shared, "id", "left").select("doc", key.alias("key"))
    found = classes(named.select(F.col("key").alias("doc_id"), "doc.text"), threshold)
    others = found.where("class_id != doc_id").select(F.col("doc_id").alias("key"))
    kept = named.join(others, "key", "left_anti").dropDuplicates(["key"])
    return kept.select("doc.*").unionByName(docs.where("doc_id is null"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate classes of all documents."""
    return classes(spark.read.parquet(f"{folder}/documents.parquet"))
