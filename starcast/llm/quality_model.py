"""Document selection by importance resampling.

Two generative models over hashed n-grams are fitted: one to the documents
labelled good (the target), one to all documents (the raw corpus).  The ratio
of the two is a document's importance weight.  Gumbel noise on the log weights
turns "take the k largest" into sampling k documents without replacement in
proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.ngrams import BUCKETS, sums, trigrams
from starcast.llm.shared import written
from starcast.llm.text import SPACE, Texts, slices, spans

#: Losing a good document weighs as much as keeping so many bad ones.
LOSS_WEIGHT = 20
#: Width of the steps in which the break-even ratio is looked for.
STEP = 0.002
#: The target model is fitted to so many documents labelled good, at most.
TARGET_DOCUMENTS = 50_000
#: So many candidate keys at most are compared on the driver.
LAST_KEYS = 10_000


def features(texts: Texts) -> np.ndarray:
    """The n-gram bucket of each byte.

    A word that repeats the word before it counts as one n-gram of its own, in
    bucket 0, at its first byte: a model of hashed words can't see repetition.
    """
    found = trigrams(texts)
    found[found == 0] = 1
    words = spans(texts, SPACE)
    again = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    found[words.start[1:][again]] = 0
    return found


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        target = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
        for texts in slices(batch.column(1)):
            found = features(texts)
            good = np.repeat(target[texts.first : texts.first + len(texts)], np.diff(texts.bounds))
            counts[0] += np.bincount(found, minlength=BUCKETS + 1)[:BUCKETS]
            counts[1] += np.bincount(found[good], minlength=BUCKETS + 1)[:BUCKETS]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(counts[0]), pa.array(counts[1])], ["bucket", "raw", "target"]
    )


def fit(docs: DataFrame, labels: DataFrame, target_documents: int = TARGET_DOCUMENTS) -> np.ndarray:
    """Log ratio of target to raw frequency of each bucket.

    The raw model covers all documents.  The target model covers a sample of the
    ids labelled good, of at most ``target_documents``, so that the ids can be
    sent to every task and no text is shuffled.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    good = good.orderBy(F.xxhash64("doc_id")).limit(target_documents).withColumn("target", F.lit(True))
    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(good), "doc_id", "left")
    rows = rows.select(F.coalesce("target", F.lit(False)).alias("target"), "text")
    found = rows.mapInArrow(_histograms, "bucket int, raw long, target long").groupBy("bucket").sum("raw", "target").toArrow()
    counts = np.full((2, BUCKETS), 0.5)
    counts[:, found.column(0).to_numpy()] += [found.column(1).to_numpy(), found.column(2).to_numpy()]
    if counts[1].sum() <= BUCKETS:  # no text is labelled good: all documents weigh the same
        return np.zeros(BUCKETS + 1, np.float32)
    share = counts / counts.sum(axis=1, keepdims=True)
    return np.append(np.log(share[1] / share[0]), 0).astype(np.float32)


def log_ratio(ratios: np.ndarray, text: str | Column) -> Column:
    """Mean log ratio and number of n-grams of a text; 0 and 0 without any."""

    @F.arrow_udf("mean double, n long")
    def score(column: pa.Array) -> pa.Array:
        mean, count = np.zeros(len(column)), np.zeros(len(column), np.int64)
        for texts in slices(column):
            found, here = features(texts), slice(texts.first, texts.first + len(texts))
            count[here] = sums(texts, (found < BUCKETS).astype(np.int64))
            mean[here] = sums(texts, ratios[found].astype(np.float64)) / np.maximum(count[here], 1)
        return pa.StructArray.from_arrays([pa.array(mean), pa.array(count)], ["mean", "n"])

    return score(text)


def break_even(scores: DataFrame, labels: DataFrame) -> float:
    """The mean log ratio that best parts labelled good from bad documents.

    Counted over all labelled rows in steps of ``STEP``; of equally good cuts,
    the middle of the first widest run.  Without bad documents, none is cut.
    """
    step = F.greatest(F.lit(-5000), F.least(F.lit(5000), F.floor(F.col("ratio.mean") / STEP))).cast("int")
    known = scores.join(labels.where("quality in (0, 1)").select("doc_id", "quality").distinct(), "doc_id")
    counts = np.zeros((2, 10_002))
    for row in known.groupBy(step.alias("step"), "quality").count().collect():
        counts[row["quality"], row["step"] + 5000] += row["count"]
    if not counts[0].sum():
        return -np.inf
    lost = np.concatenate([[0], np.cumsum(counts[1])]) * LOSS_WEIGHT + np.concatenate([np.cumsum(counts[0][::-1])[::-1], [0]])
    best = np.flatnonzero(lost == lost.min())
    runs = np.split(best, np.flatnonzero(np.diff(best) > 1) + 1)
    widest = max(runs, key=len)
    return float((widest[len(widest) // 2] - 5000) * STEP)


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest of a column of doubles, by counting in ever finer steps.

    No pass sorts or gathers the rows; only when few are left between the
    bounds, or all are equal, is the value read off.
    """
    low, high = values.agg(F.min(column), F.max(column)).first()
    while True:
        inside = values.where(F.col(column).between(low, high))
        width = (high - low) / 1000
        if width <= 0 or low + width == low:
            return low
        step = F.least(F.lit(999), F.floor((F.col(column) - low) / width)).alias("step")
        counts = inside.groupBy(step).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(counts.collect(), key=lambda r: -r["step"]):
            if row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
        if row["n"] <= LAST_KEYS:
            last = values.where(F.col(column).between(low, high)).select(column).collect()
            return sorted((r[0] for r in last), reverse=True)[k - 1]


class Selection:
    """A fitted selection: the model, the break-even ratio and the key of the last document taken."""

    def __init__(self, docs: DataFrame, labels: DataFrame, seed: int = 17) -> None:
        """Fit the models and draw as many documents as weigh more than the break-even.

        A log weight is the sum of a text's log ratios over its n-grams, less
        the break-even for each.  The noise is a hash of the id, so a lost
        task, run again, draws the same documents.
        """
        self.seed, self.ratios = seed, fit(docs, labels)
        scores = written(docs.select("doc_id", log_ratio(self.ratios, "text").alias("ratio")), "importance")
        self.cut = break_even(scores, labels)
        keys = scores.select(self.weight("ratio").alias("weight"), self.key("ratio", "doc_id").alias("key"))
        k = keys.where("weight >= 0").count()
        self.last = kth_largest(keys, "key", k) if k and np.isfinite(self.cut) else -np.inf if k else np.inf
        self.scores = scores

    def weight(self, ratio: str) -> Column:
        cut = self.cut if np.isfinite(self.cut) else -1e3
        return (F.col(f"{ratio}.mean") - cut) * F.col(f"{ratio}.n")

    def key(self, ratio: str, doc_id: str) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), doc_id), 11) + 0.5) / 2.0**53
        return self.weight(ratio) - F.log(-F.log(uniform))

    def taken(self, ratio: str, doc_id: str) -> Column:
        return self.key(ratio, doc_id) >= self.last


def select(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Log weight, Gumbel key and decision ``kept`` of every document.

    A null or very short text has no n-grams and log weight 0.  Rows that tie
    with the last document taken are taken too, so repeated rows stay together.
    """
    chosen = Selection(docs, labels)
    return chosen.scores.select(
        "doc_id",
        chosen.weight("ratio").alias("log_weight"),
        chosen.key("ratio", "doc_id").alias("key"),
        chosen.taken("ratio", "doc_id").alias("kept"),
    )


def keep_selected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the selection takes, scored again in place of a shuffle of texts."""
    chosen = Selection(docs, labels)
    scored = docs.select(F.struct("*").alias("doc"), log_ratio(chosen.ratios, "text").alias("ratio"))
    return scored.where(chosen.taken("ratio", "doc.doc_id")).select("doc.*")


def document_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weights and selection of all documents, the labelled good ones as the target."""
    return select(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
