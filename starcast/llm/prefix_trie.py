"""The trie of conversation prefixes, found by fingerprints that compose.

Chats that begin alike share work, for instance cached attention.  Each distinct
sequence of first turns is a node.  Conversations may be described rather than
stored: a conversation continues another one's first turns with its own later ones.
Such texts are never built.  The fingerprint of a sequence of turns is a polynomial
of their digests, and that of two joined sequences follows from the parts:

    print(x + y) = print(x) + BASE ** len(x) * print(y)

So the prints of a rebuilt conversation come from those of the two stored ones, and
a very long conversation is fingerprinted in blocks, in several tasks.  Prefixes with
equal prints form a node.  They are verified by their references to stored turns: if
two last turns or two parents differ, all is computed again with another base.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.llm.shared import written

#: A print has one number for each of these primes, about 93 bits in all.
PRIMES = (2**31 - 1, 2**31 - 19, 2**31 - 61)
BASE = 48271
#: Turn numbers, and depths, of a block.  A conversation within one block is computed in one task.
BLOCK = 1024
#: Pieces that the children of one node are dealt to when they look up their parent.
PIECES = 16
#: Ids with the same bits above these are joined into one text before a node's ids are hashed.
ID_BITS = 16


def _zero() -> Column:
    return F.lit(0).cast("long")


class Prints:
    """Arithmetic with fingerprints, as columns that hold one number per prime."""

    def __init__(self, base: int) -> None:
        # Powers by the four bytes of the exponent.
        self.powers = [
            [F.expr("array(%s)" % ",".join(f"{pow(base, n << 8 * byte, p)}L" for n in range(256))) for byte in range(4)]
            for p in PRIMES
        ]

    def power(self, exponent: Column, i: int) -> Column:
        out = self.powers[i][0][exponent.bitwiseAND(255).cast("int")]
        for byte in range(1, 4):
            digit = F.shiftright(exponent, 8 * byte).bitwiseAND(255).cast("int")
            out = out * self.powers[i][byte][digit] % PRIMES[i]
        return out

    def turn(self, ref: Column, at: Column) -> list[Column]:
        """What the turn ``ref`` adds to a print at position ``at``."""
        return [F.pmod(F.xxhash64(ref, F.lit(i)), F.lit(p)) * self.power(at, i) % p for i, p in enumerate(PRIMES)]

    def shifted(self, prints: Column | list[Column], by: Column) -> list[Column]:
        """A print as if ``by`` more turns came before it; fewer, if negative."""
        return [prints[i] * self.power(F.pmod(by, F.lit(p - 1)), i) % p for i, p in enumerate(PRIMES)]


def _modulo(numbers: list[Column]) -> Column:
    return F.array(*[F.pmod(x, F.lit(p)) for x, p in zip(numbers, PRIMES)])


def _stored_turns(turns: DataFrame) -> DataFrame:
    """Each turn's reference, size and place in its block, and the print of the block up to it."""
    rows = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("block", F.coalesce(F.expr(f"turn div {BLOCK}"), F.lit(-(2**62))))
    order = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), "role", "text")
    content = F.concat(F.length("role"), F.lit(":"), "role", "text")
    return rows.select(
        "conv_id",
        "block",
        F.row_number().over(order).cast("long").alias("at"),
        F.unhex(F.sha2(content, 256)).alias("ref"),
        F.octet_length("text").cast("long").alias("size"),
    )


def _whole_prints(stored: DataFrame, prints: Prints) -> tuple[DataFrame, DataFrame]:
    """Position of each turn in its conversation and the print up to it, composed from blocks; and all blocks."""
    running = Window.partitionBy("conv_id", "block").orderBy("at")
    local = [F.sum(x).over(running) for x in prints.turn(F.col("ref"), F.col("at"))]
    stored = written(stored.withColumn("print", _modulo(local)), "turns")

    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = stored.groupBy("conv_id", "block").agg(F.max("at").alias("n"), F.max_by("print", "at").alias("print"))
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), _zero()))
    sums = [F.coalesce(F.sum(x).over(earlier), _zero()) for x in prints.shifted(F.col("print"), F.col("before"))]
    blocks = blocks.select("conv_id", "block", "before", _modulo(sums).alias("print_before"))

    moved = prints.shifted(F.col("print"), F.col("before"))
    whole = _modulo([F.col("print_before")[i] + x for i, x in enumerate(moved)])
    rows = stored.join(blocks, ["conv_id", "block"])
    return rows.select("conv_id", "block", (F.col("before") + F.col("at")).alias("at"), "ref", "size", whole.alias("print")), blocks


def _prefixes(stored: DataFrame, base: Column, head: Column, longest_head: int, prints: Prints) -> DataFrame:
    """Every prefix of every rebuilt conversation: its depth, print and parent's print, and its last turn."""
    rows, blocks = _whole_prints(stored, prints)
    first_turns = F.when(F.col("at") <= longest_head, F.struct("at", "ref", "size", "print"))
    chats = rows.groupBy("conv_id").agg(F.max("at").alias("n"), F.sort_array(F.collect_list(first_turns)).alias("first"))
    chats = chats.select("*", base.alias("base"), F.least(head, F.lit(longest_head)).cast("int").alias("head"))
    bases = chats.select(F.col("conv_id").alias("base"), F.col("first").alias("base_first"))
    chats = chats.join(bases, "base", "left")
    taken = F.slice("base_first", F.lit(1), F.col("head"))
    zeros = F.array(*[_zero()] * len(PRIMES))
    chats = chats.withColumn("taken", F.when(F.col("base_first").isNull(), F.slice("first", 1, 0)).otherwise(taken))
    chats = chats.select(
        "conv_id",
        "head",
        "taken",
        F.size("taken").cast("long").alias("n_taken"),
        (F.size("taken") + F.greatest(F.col("n") - F.col("head"), _zero())).alias("length"),
        F.coalesce(F.get("taken", F.size("taken") - 1)["print"], zeros).alias("start"),
        F.coalesce(F.get("first", F.col("head") - 1)["print"], zeros).alias("left_out"),
    )

    root = F.struct(_zero().alias("at"), F.lit(None).cast("binary").alias("ref"), _zero().alias("size"), zeros.alias("print"))
    taken = chats.select("conv_id", "length", F.inline(F.concat(F.array(root), "taken"))).withColumnRenamed("at", "depth")
    # One row per block, so that the turns of a very long conversation need not meet in one task.
    plans = blocks.select("conv_id", "block").join(chats.drop("taken"), "conv_id")
    own = rows.join(plans, ["conv_id", "block"]).where(F.col("at") > F.col("head"))
    by = F.col("n_taken") - F.col("head")
    suffix = [F.pmod(F.col("print")[i] - F.col("left_out")[i], F.lit(p)) for i, p in enumerate(PRIMES)]
    joined = [F.col("start")[i] + x for i, x in enumerate(prints.shifted(suffix, by))]
    own = own.select("conv_id", "length", (F.col("at") + by).alias("depth"), "ref", "size", _modulo(joined).alias("print"))

    last = prints.turn(F.col("ref"), F.col("depth"))
    parent = F.when(F.col("depth") > 0, _modulo([F.col("print")[i] - x for i, x in enumerate(last)]))
    return taken.unionByName(own).select(
        "conv_id", "depth", "print", parent.alias("parent"), "ref", "size", (F.col("depth") == F.col("length")).alias("ends")
    )


def _ended(prefixes: DataFrame) -> DataFrame:
    """Digest of the ids that end at each node, in order.

    Ids are first joined in groups of neighbouring numbers.  So the one task that
    must read all ids of a node reads few rows, and holds one of them at a time.
    """
    ids = prefixes.where("ends").groupBy("depth", "print", F.shiftright("conv_id", ID_BITS).alias("range"))
    ids = ids.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ids = ids.repartition("depth", "print").sortWithinPartitions("depth", "print", "range")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            out = []
            for *key, part in zip(*(batch.column(c).to_pylist() for c in ("depth", "print", "ids"))):
                if key == node:
                    digest.update(b",")
                else:
                    out.append((node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256()
                digest.update(part.encode())
            yield rows(out)
        yield rows([(node, digest.hexdigest())])

    def rows(found: list) -> pa.RecordBatch:
        found = [(*node, digest) for node, digest in found if node]
        columns = zip(*found) if found else ([], [], [])
        kinds = (pa.int64(), pa.list_(pa.int64()), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["depth", "print", "ends_sha256"])

    return ids.drop("range").mapInArrow(digests, "depth long, print array<long>, ends_sha256 string")


def _subtree_sums(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sums of ``saved`` and ``leaf`` over the subtree of each node.

    A node is owned by its smallest member, so all nodes below a node are found
    on the way of its members, each once: at its owner, from that depth on.
    """
    owned = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), F.col("leaf").cast("long"))
    rows = prefixes.select("conv_id", "depth", "print", F.expr(f"depth div {BLOCK}").alias("block"))
    rows = rows.join(owned, ["conv_id", "depth"], "left").fillna(0, ["saved", "leaf"])
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf"))
    blocks = blocks.select(
        "conv_id", "block", *[F.coalesce(F.sum(c).over(later), _zero()).alias(f"{c}_later") for c in ("saved", "leaf")]
    )
    deeper = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth"))
    rows = rows.select("conv_id", "block", "depth", "print", *[F.sum(c).over(deeper).alias(c) for c in ("saved", "leaf")])
    return (
        rows.join(blocks, ["conv_id", "block"])
        .groupBy("depth", "print")
        .agg(
            F.sum(F.col("saved") + F.col("saved_later")).alias("saved_tokens"),
            F.sum(F.col("leaf") + F.col("leaf_later")).alias("n_leaves"),
        )
    )


def prefix_trie(turns: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """Nodes of the trie over rebuilt conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``base`` and ``head`` are expressions of ``conv_id``: a conversation consists of the
    first ``head`` turns of conversation ``base`` (fewer if it is shorter, none if it
    does not exist), then of its own turns after its first ``head``.  ``head`` is at
    most ``longest_head``, the number of first turns kept at hand per conversation.

    A node is named by ``conv_id``, its smallest member, and ``depth``.  Further columns:
    the parent's ``conv_id``; members; children; leaves and bytes of repeated texts
    (``saved_tokens``) in its subtree; and a digest of the ids that end there.

    Turns are ordered by ``turn`` (null first), then role and text, so repeated rows are
    repeated turns.  A null role or text is empty, and rows without a ``conv_id`` are
    left out.  An empty table gives an empty result.
    """
    stored = _stored_turns(turns.where("conv_id is not null"))
    n_base = BASE
    while True:
        prefixes = written(_prefixes(stored, base, head, longest_head, Prints(n_base)), "prefixes")
        nodes = prefixes.groupBy("depth", "print").agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.min("size").alias("size"),
            F.min("parent").alias("parent"),
            # No member goes on from here.
            F.bool_and("ends").alias("leaf"),
            (F.min("ref").eqNullSafe(F.max("ref")) & F.min("parent").eqNullSafe(F.max("parent"))).alias("alike"),
        )
        nodes = written(nodes, "trie-nodes")
        if nodes.where("not alike").isEmpty():
            break
        n_base += 2

    key = ["depth", "print"]
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("print"))
    # A parent with one member belongs to the same conversation as its child.
    shared = nodes.where("n_convs > 1").select(
        (F.col("depth") + 1).alias("depth"),
        F.col("print").alias("parent"),
        F.col("conv_id").alias("parent_conv_id"),
        F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))).alias("piece"),
    )
    piece = F.pmod(F.xxhash64("print"), F.lit(PIECES)).cast("int")
    result = nodes.withColumn("piece", piece).join(shared, ["depth", "parent", "piece"], "left")
    result = result.join(children.agg(F.count("*").alias("n_children")), key, "left")
    result = result.join(_subtree_sums(prefixes, nodes), key, "left").join(_ended(prefixes), key, "left")
    return result.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.coalesce("n_children", _zero()).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """Trie of all conversations, each continuing up to eight first turns of one of its neighbours."""
    turns = spark.read.parquet(f"{folder}/conversations.parquet")
    conv_id = F.col("conv_id")
    return prefix_trie(turns, conv_id - F.pmod(conv_id, F.lit(5)), F.crc32(conv_id.cast("string")) % 9, 8)
