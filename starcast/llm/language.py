"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit a binary classifier, built
from hashed n-gram frequencies, tells the languages with a 1 from those with a
0.  A text gets the language whose codeword costs the smallest loss, where
each bit counts by how well it tells that language apart.  As codewords differ
in many bits, single wrong bits are corrected.  A text whose two best codewords
cost nearly the same is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.ngrams import BUCKETS, sums, trigrams, weighted_sums
from starcast.llm.text import slices

UNKNOWN = "und"
#: Up to so many languages, all ways to split them in two serve as bits.
EXHAUSTIVE = 6
#: Two codewords closer than this (as a share of confidence) are ambiguous.
AMBIGUOUS = 0.2
#: Languages whose counts one task holds before it passes them on.
HELD = 64


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """A row of -1 and 1 for each of ``n`` languages, any two far apart.

    For many languages, the best of 50 random codes of 10 bits per doubling.
    """
    if n <= EXHAUSTIVE:
        splits = range(1, 2 ** max(n - 1, 0))
        return np.array([[1 if (s >> i) & 1 else -1 for s in splits] for i in range(n)]).reshape(n, len(splits))
    random, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(50):
        code = random.choice([-1, 1], (n, int(np.ceil(10 * np.log2(n)))))
        code = code[:, abs(code.sum(axis=0)) < n]
        distance = ((code.shape[1] - code @ code.T) // 2 + np.eye(n, dtype=int) * code.shape[1]).min()
        if distance > apart:
            best, apart = code, distance
    return best


@dataclass
class LanguageModel:
    """``weights``: log odds of each bit for each bucket; the last row, for no n-gram, is 0."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    scale: np.ndarray
    trust: np.ndarray


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, np.ndarray] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(counts[at])],
                ["lang", "bucket", "n"],
            )
        held.clear()

    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for texts in slices(pc.utf8_lower(batch.column(1))):
            names, index = np.unique(langs[texts.first : texts.first + len(texts)].astype(str), return_inverse=True)
            key = np.repeat(index, np.diff(texts.bounds)) * (BUCKETS + 1) + trigrams(texts)
            found = np.bincount(key, minlength=len(names) * (BUCKETS + 1)).reshape(len(names), -1)
            for name, counts in zip(names, found, strict=True):
                held[name] = held.get(name, 0) + counts[:BUCKETS]
            if len(held) > HELD:
                yield from rows()
    yield from rows()


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from the columns ``lang`` and ``text`` of all rows that have both.

    The driver gets one number per language and bucket, whatever the rows.
    """
    rows = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string")).dropna()
    found = rows.mapInArrow(_histograms, "lang string, bucket int, n long")
    found = found.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(found.column("lang").to_pylist()))
    counts = np.full((len(languages), BUCKETS), 0.5)
    index = {lang: i for i, lang in enumerate(languages)}
    if languages:
        row = [index[x] for x in found.column("lang").to_pylist()]
        counts[row, found.column("bucket").to_numpy()] += found.column("n").to_numpy()
    share = counts / counts.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    ones, zeros = (code > 0).astype(float), (code < 0).astype(float)
    odds = np.log((share.T @ ones) / ones.sum(axis=0)) - np.log((share.T @ zeros) / zeros.sum(axis=0))
    expected = share @ odds  # a language's mean log odds on text of its own
    scale = np.maximum(abs(expected).mean(axis=0), 1e-9) if len(languages) else np.ones(0)
    trust = np.maximum(code * expected / scale, 1e-3)
    trust /= np.maximum(trust.sum(axis=1, keepdims=True), 1e-9)
    return LanguageModel(languages, code, np.vstack([odds, np.zeros(odds.shape[1])]).astype(np.float32), scale, trust)


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best language, confidence and ambiguity of rows of bit margins."""
    agree = margins[:, None, :] / model.scale * model.code
    loss = (np.logaddexp(0, -4 * agree) * model.trust).sum(axis=2)
    likely = np.exp(4 * (loss.min(axis=1, keepdims=True) - loss))
    likely /= likely.sum(axis=1, keepdims=True)
    ranked = np.sort(likely, axis=1)
    second = ranked[:, -2] if likely.shape[1] > 1 else np.zeros(len(likely))
    return likely.argmax(axis=1), ranked[:, -1], ranked[:, -1] - second < AMBIGUOUS


def predict(model: LanguageModel, text: str | Column) -> Column:
    """Language, score from 0 to 1 and ambiguity of a text column, as a struct.

    Only the text is looked at.  A text that is null or has no letter, and
    every text when no language was learned, is ``und`` with score 0.
    """

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def identify(column: pa.Array) -> pa.Array:
        column = pc.fill_null(column, "")
        known = pc.match_substring_regex(column, r"\pL").to_numpy(zero_copy_only=False) & bool(model.languages)
        margins = np.zeros((len(column), model.code.shape[1]))
        for texts in slices(pc.utf8_lower(column), 1 << 19):
            grams = trigrams(texts)
            n = np.maximum(sums(texts, (grams < BUCKETS).astype(np.int32)), 1)
            margins[texts.first : texts.first + len(texts)] = weighted_sums(texts, grams, model.weights) / n[:, None]
        names = np.array([*model.languages, UNKNOWN], object)
        best, score, close = np.full(len(column), len(model.languages)), np.zeros(len(column)), np.zeros(len(column), bool)
        if known.any():
            best[known], score[known], close[known] = decode(model, margins[known])
        return pa.StructArray.from_arrays(
            [pa.array(names[best], pa.string()), pa.array(score), pa.array(close)], ["lang", "score", "ambiguous"]
        )

    return identify(text)


def held_out_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all documents, learned from three quarters of them.

    ``held_out`` marks the quarter, chosen by a hash of the id, on which the
    predictions can be compared with the given languages.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict(model, "text").alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), "found.ambiguous"
    )
