"""Quality rules whose failures are also judged host by host.

Each document is counted and tested by itself.  Then the failures of each host
(the site or source a document came from) are added up, and the host's failure
rate is pulled towards the rate of all hosts by a beta prior fitted to them.
A host whose rate stays high after that is rejected with all its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.shared import written
from starcast.llm.text import SPACE, Texts, slices, spans, windows

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: A host goes when more than this share of its documents is expected to fail.
MAX_HOST_RATE = 0.5

SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
NEWLINE = np.arange(256) == 10

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _seen_before(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags for values that occur earlier in their text, and that occur more than once."""
    order = np.lexsort((value, text))
    same = (np.diff(text[order]) == 0) & (value[order][1:] == value[order][:-1])
    later, repeated = np.zeros(len(text), bool), np.zeros(len(text), bool)
    later[order[1:]] = same
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    return later, repeated


def count(texts: Texts) -> list[np.ndarray]:
    """The counts of each text, in the order of ``COUNTS``."""
    n = len(texts)
    words = spans(texts, SPACE)
    characters = ~SPACE[texts.data] & ((texts.data & 0xC0) != 0x80)

    lines = spans(texts, NEWLINE)
    first_word = np.searchsorted(words.start, lines.start)
    with_word = np.append(words.start, len(texts.data))[first_word] < lines.end
    later, _ = _seen_before(lines.text[with_word], lines.hash[with_word])

    at, value = windows(words, WINDOW)
    _, repeated = _seen_before(words.text[at], value)
    covered = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(covered, at[repeated], 1)
    np.add.at(covered, at[repeated] + WINDOW, -1)
    return [
        np.bincount(words.text, minlength=n),
        texts.per_text(characters),
        texts.per_text(SYMBOL[texts.data]),
        np.bincount(lines.text[with_word][later], minlength=n),
        np.bincount(words.text[np.cumsum(covered)[:-1] > 0], minlength=n),
    ]


def _count_column(text: pa.Array) -> pa.Array:
    parts = [count(t) for t in slices(text)] or [[np.zeros(0)] * len(COUNTS)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts, strict=True)], COUNTS
    )


def rule_counts(text: str | Column) -> Column:
    """The counts of whole texts, as a struct; a null text has no words."""
    return F.arrow_udf(_count_column, ", ".join(f"{c} long" for c in COUNTS))(text)


def fails(counts: str) -> Column:
    """Whether a document fails the rules by itself, given the name of its counts."""
    n_words, n_repeat = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)


def count_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Counts, host and own failure of every row of ``docs``, as a written table."""
    counted = docs.select("doc_id", F.col(host).cast("string").alias("host"), rule_counts("text").alias("counts"))
    return written(counted.withColumn("base_failed", fails("counts")), "rule-counts")


def host_rates(counted: DataFrame) -> DataFrame:
    """Documents, failures and shrunk failure rate of each host.

    The prior is the beta distribution with the mean of the hosts' rates and
    their variance beyond chance.  That variance shows only in pairs of documents
    of one host, so hosts of one document have no say in it.  Documents without
    a host form no host.
    """
    hosts = (
        counted.where("host is not null")
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    )
    n, failed = F.col("n_docs"), F.col("n_failed")
    # Sums over hosts, each weighted by (n - 1) / n, which is 0 for a single document.
    moments = hosts.agg(
        F.avg(failed / n).alias("mean"),
        F.sum((n - 1) / n).alias("weight"),
        F.sum((n - 1) / n * failed / n).alias("rate"),
        F.sum(failed / n * (failed - 1) / n).alias("both_fail"),
    ).first()
    mean = min(max(moments["mean"] or 0.0, 1e-6), 1 - 1e-6)
    chance = mean * (1 - mean)
    between = chance  # Without pairs nothing is known of the variance, and the prior is weak.
    if moments["weight"]:
        between = (moments["both_fail"] - 2 * mean * moments["rate"]) / moments["weight"] + mean**2
    # With no variance to see, the prior is as strong as 1,000 documents.
    strength = max(chance / max(between, chance / 1001) - 1, 1.0)
    return hosts.withColumn("host_rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength))


def judge(docs: DataFrame, host: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Counts, own failure, host rate and final verdict ``kept`` of every document.

    A document of no host is judged by itself alone.  Repeated rows are counted
    as often as they occur.  An empty table gives an empty result.
    """
    counted = count_documents(docs, host)
    judged = counted.join(host_rates(counted).select("host", "host_rate"), "host", "left")
    good_host = F.coalesce(F.col("host_rate") <= max_host_rate, F.lit(True))
    return judged.select(
        "doc_id", "counts.*", "base_failed", (~F.col("base_failed") & good_host).alias("kept"), "host", "host_rate"
    )


def keep_good(docs: DataFrame, host: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The rows of ``docs`` that pass the rules and come from no rejected host.

    Texts are not shuffled: they are counted again while the rows are filtered.
    """
    rates = host_rates(count_documents(docs, host)).where(F.col("host_rate") > max_host_rate).select("host")
    rates = written(rates, "bad-hosts")  # a table of known size, which Spark broadcasts only if it is small
    passed = docs.select(F.struct("*").alias("doc"), rule_counts("text").alias("counts")).where(~fails("counts"))
    return passed.join(rates, F.col(f"doc.{host}").cast("string") == F.col("host"), "left_anti").select("doc.*")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdicts of all documents."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"))
