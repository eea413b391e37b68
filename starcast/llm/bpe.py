"""BPE encoding as a streaming transducer with bounded lookahead, and streaming decoding.

Merges that depend on text still to come can only reach a bounded distance
back.  That distance follows from the merge list alone: a merge moves the edge
of what is unsettled to the left by the length of its left part, and only if
its right part begins at that edge; the longest such chain of merges, in their
order, is the sufficient lookahead.  Tokens that end before it are final, so
they are emitted at once and forgotten: memory stays constant however long an
unbroken word is.

The tokenizer's JSON file gives merges, ids and added tokens.  Its path must be
readable on every worker.
"""

from __future__ import annotations

import codecs
import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Symbols taken in between two rounds of merging.
BLOCK = 1024
#: Distinct words a worker remembers before it starts afresh.
REMEMBERED = 600_000
#: Longer words hardly ever come back, and are not remembered.  So memory has a bound in bytes, too.
LONGEST = 64
#: Bytes of text for which ids are gathered at a time.
DECODE_BLOCK = 1 << 16


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Transducer:
    """Merges the symbols of one word after another by a ranked merge list."""

    def __init__(self, ids: dict[str, int], merges: Iterable[tuple[str, str]], suffix: str = "") -> None:
        self.ids, self.suffix = ids, suffix
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.lookahead = self._sufficient_lookahead()

    def _sufficient_lookahead(self) -> int:
        """In symbols; see the module's description."""
        made_by: dict[str, tuple[str, str]] = {}
        chain: dict[str, int] = {}
        longest = 0
        for left, right in self.ranks:
            reach, head = 0, right
            while head:  # every token that can begin where the right part begins
                reach = max(reach, chain.get(head, 0))
                head = made_by[head][0] if head in made_by else ""
            reach += len(left)
            chain[left] = max(chain.get(left, 0), reach)
            longest = max(longest, reach)
            if made_by.setdefault(left + right, (left, right)) != (left, right):
                raise ValueError(f"two merges make {left + right!r}")
        return longest

    def merge(self, parts: list[str]) -> list[str]:
        """Apply to ``parts``, in place, the first merge in the list that fits, leftmost, until none does."""
        rank, never = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, never) for pair in zip(parts, parts[1:], strict=False)]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), never)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), never)
        return parts

    def stream(self, symbols: str) -> Iterator[str]:
        """Tokens of one word, each as soon as no further symbol can change it."""
        held: list[str] = []
        for at in range(0, len(symbols), BLOCK):
            held.extend(symbols[at : at + BLOCK])
            if len(held) > 2 * self.lookahead and at + BLOCK < len(symbols):
                yield from self._settled(held)
        if held:
            held[-1] += self.suffix
            yield from self.merge(held)

    def _settled(self, held: list[str]) -> Iterator[str]:
        """Emit the final tokens and leave the other symbols in ``held``.

        The last symbol is not merged: it may still turn out to end the word.
        """
        safe, done = len(held) - 1 - self.lookahead, 0
        for token in self.merge(held[:-1]):
            if done + len(token) > safe:
                break
            done += len(token)
            yield token
        del held[:done]

    def encode(self, word: str) -> list[int]:
        """Ids of one word, given as byte characters; symbols without an id are left out."""
        ids = self.ids
        tokens = self.stream(word) if len(word) > BLOCK else self.merge([*word[:-1], word[-1:] + self.suffix])
        return [ids[token] for token in tokens if token in ids]


class TextDecoder:
    """Turns token bytes into text as they come, keeping at most one unfinished character."""

    def __init__(self) -> None:
        self._decoder = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, token: bytes) -> str:
        return self._decoder.decode(token)

    def end(self) -> str:
        return self._decoder.decode(b"", final=True)


class _Known(dict):
    """Ids of strings as the bytes of 32-bit integers, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self.encode = encode

    def __missing__(self, string: str) -> bytes:
        ids = self.encode(string)
        if len(string) <= LONGEST:
            self[string] = ids
        return ids


class WordTokenizer:
    """A tokenizer of lower-cased words with an end-of-word mark, read from its JSON file.

    Text is brought into normal form C, white space separates words and is
    dropped, capitals are lowered, and words are parted by the file's split
    pattern.  Added tokens in a text are kept whole.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.transducer = Transducer(model["vocab"], merges, model["end_of_word_suffix"])
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")
        self.characters = dict(enumerate(byte_characters()))
        self.parts, self.words = _Known(self._encode_part), _Known(self._encode_word)
        tokens = {i: t for t, i in {**model["vocab"], **self.added}.items()}
        #: The file names no decoder: tokens are written as they are, parted by spaces.
        self.token_bytes = [tokens.get(i, "").encode() for i in range(max(tokens) + 1)]

    def _encode_word(self, word: str) -> bytes:
        lowered = word.lower() if word.isascii() else "".join([c.lower() for c in word])
        parts, known = self.pattern.findall(lowered), self.parts
        return known[parts[0]] if len(parts) == 1 else b"".join([known[part] for part in parts])

    def _encode_part(self, part: str) -> bytes:
        symbols = part.encode().decode("latin-1").translate(self.characters)
        return array("i", self.transducer.encode(symbols)).tobytes()

    def encode(self, text: str) -> bytes:
        """All ids of a whole text, as the bytes of 32-bit integers."""
        if len(self.words) > REMEMBERED:
            self.words.clear()
            self.parts.clear()
        if "<|" in text:
            parts = self.special.split(text)
            return b"".join(
                array("i", [self.added[p]]).tobytes() if p in self.added else self._encode_plain(p) for p in parts
            )
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        words = self.words
        # Python also splits at U+001C to U+001F, which are ordinary characters here.
        parts = text.split() if not _SEPARATORS.search(text) else regex.findall(r"\S+", text)
        return b"".join([words[word] for word in parts])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, block by block."""
        decoder, tokens, out = TextDecoder(), self.token_bytes, []
        for at in range(0, len(ids), DECODE_BLOCK):
            block = b" ".join([tokens[i] for i in ids[at : at + DECODE_BLOCK].tolist()])
            out.append(decoder.feed(b" " + block if at else block))
        return "".join(out) + decoder.end()


_SEPARATORS = regex.compile("[\x1c-\x1f]")


@lru_cache(maxsize=2)
def load(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept by the worker for all its tasks."""
    return WordTokenizer(path)


def encode(text: str | Column, path: str) -> Column:
    """Token ids of whole texts, as an array; a null or empty text has none."""

    def encoded(column: pa.Array) -> pa.Array:
        tokenizer = load(path)
        ids = [tokenizer.encode(text) for text in pc.fill_null(column, "").to_pylist()]
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return F.arrow_udf(encoded, "array<int>")(text)


def decode(ids: str | Column, path: str) -> Column:
    """The text that token ids stand for; null where the ids are null."""

    def decoded(column: pa.Array) -> pa.Array:
        tokenizer = load(path)
        values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
        texts = [tokenizer.decode(values[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
        return pa.array(texts, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False))

    return F.arrow_udf(decoded, "string")(ids)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenized_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digest of the tokens of all documents, and digest of the text decoded from them."""
    path = tokenizer or default_tokenizer()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    coded = docs.select("doc_id", encode("text", path).alias("ids"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode("ids", path), 256).alias("decoded_sha256"),
    )
