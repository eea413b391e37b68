"""Fast token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

from starcast.llm.bpe import LONGEST, byte_characters

#: Contractions, words, numbers and signs, each with the space before it; then white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct words a worker remembers before it starts afresh.
REMEMBERED = 800_000

_SPACE_IN_RUN = re.compile(r"\s ")
_ASCII_RUNS = [c + " " for c in " \n\t\r\v\f\x1c\x1d\x1e\x1f"]


def space_in_run(text: str) -> bool:
    """Whether a space follows other white space."""
    return any(run in text for run in _ASCII_RUNS) if text.isascii() else bool(_SPACE_IN_RUN.search(text))


class ByteTokenizer:
    """Ids as the tokenizer's JSON file defines them, with its added tokens kept whole.

    Almost all words of a corpus have been seen before, so ids are kept per
    word, and the new words of a batch are encoded together.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte = {c: b for b, c in enumerate(byte_characters())}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.coder = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.sizes = np.zeros(max([*ranks.values(), *self.special.values()]) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(t) for t in ranks]
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode words, each after a space, in one go, and cut the ids where the words end."""
        ids = self.coder.encode_to_numpy(" " + " ".join(words), disallowed_special=()).astype("<u4")
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        cuts = np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1
        data, at = ids.tobytes(), 0
        for word, cut in zip(words, (cuts * 4).tolist(), strict=True):
            self.known[word] = data[at:cut]
            at = cut

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as the bytes of 32-bit little-endian integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, out = self.known, [b""] * len(texts)
        # A token may span two white-space characters, so only texts whose spaces stand alone are taken apart.
        simple = [i for i, t in enumerate(texts) if not space_in_run(t) and not any(s in t for s in self.special)]
        parts = {i: texts[i].split(" ") for i in simple}
        new = list({word for words in parts.values() for word in words[1:] if word not in known})
        if new:
            self._learn(new)
        for i, text in enumerate(texts):
            head = parts[i][0] if i in parts else text
            ids = self.coder.encode_to_numpy(head, allowed_special="all").astype("<u4").tobytes() if head else b""
            out[i] = ids + b"".join([known[word] for word in parts[i][1:]]) if i in parts else ids
        for word in new:
            if len(word) > LONGEST:
                del known[word]
        return out


@lru_cache(maxsize=2)
def load(path: str) -> ByteTokenizer:
    """The tokenizer of a file, kept by the worker for all its tasks."""
    return ByteTokenizer(path)
