"""Personal data in texts: fixed patterns, and a semi-Markov model for what they miss.

Four kinds (email, ip, card, phone) have a fixed pattern and a check; their
spans always count.  The model then looks at the surroundings of digits and
``@``.  It scores whole candidate spans, not single characters, so it can use
features such as "sixteen digits with a valid check sum".  Dynamic programming
over spans of bounded length chooses boundaries and kinds together.  What it
finds beside the fixed spans, such as credentials, is added to them.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")
#: The longest span the model considers, in atoms (words, numbers or single signs).
MAX_ATOMS = 16
#: How far from a digit or ``@`` a word around it is followed, in characters.
REACH = 80
#: Generated examples the model learns from, and passes over them.
EXAMPLES, PASSES = 600, 12

Span = tuple[str, int, int]

LOCAL = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number can only begin a match at its first digit, so later digits are not tried.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Numbers grouped as phone numbers are within a country: 3-3-4 digits, or after an area code in brackets or with a 0.
NATIONAL = re.compile(
    r"(?<![0-9])(?<![0-9][.-])"
    r"(?:\([0-9]{2,5}\)[ -]?[0-9]{3,4}[ .-]?[0-9]{3,4}|[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}|(?<![0-9] )0[1-9][0-9]{0,3}([ .-])[0-9]{2,8}(?:\2[0-9]{2,4})*)"
    r"(?![.-]?[0-9])"
)

ATOM = re.compile(r"[^\W_]+|.", re.DOTALL)
SEED = re.compile(r"[0-9@]+")
REST = re.compile(r"\S*")


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Found from each ``@`` outwards, which takes linear time on any text."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        name = len(before) - len(before.rstrip(LOCAL))
        found = DOMAIN.match(text, at) if name else None
        if found:
            yield "email", at - name, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def fixed_spans(text: str) -> list[Span]:
    """The spans of the fixed patterns, by kind as in ``KINDS``, then by start."""
    found = list(emails(text))
    rules: list[tuple[str, re.Pattern, Callable[[str], bool]]] = [
        ("ip", IP, lambda s: all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in s.split("."))),
        ("card", CARD, lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", PHONE, lambda s: 8 <= len(digits(s)) <= 15),
    ]
    for kind, pattern, valid in rules:
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(m[0])]
    return found


FEATURES = (
    "any span",
    "name@domain.end",
    "@ in another place",
    "four numbers up to 255",
    "16 to 19 digits with a valid check sum",
    "16 to 19 digits without",
    "plus sign and 8 to 15 digits",
    "other 8 to 15 digits",
    "under 8 digits, no letter",
    "16 or more letters and digits in one word",
    "the same after an equals sign, colon or quote",
    "letters between spaces",
    "sign at an edge",
    "9 to 11 digits grouped as a national phone number",
)


class Candidates:
    """All spans of up to ``MAX_ATOMS`` atoms within areas of a text, and what holds for them.

    Every span of a text costs the same few array operations, whatever it is made of.
    ``first`` and ``last`` are the spans' borders, ``main`` the index in ``FEATURES`` of
    what a span looks like (0: nothing in particular), ``edge`` whether a sign is at one.
    """

    def __init__(self, text: str, areas: list[tuple[int, int]]) -> None:
        self.text, self.areas, self.base = text, areas, areas[0][0]
        atoms = [m.span() for low, high in areas for m in ATOM.finditer(text, low, high)]
        self.atoms = (np.array(atoms) - self.base).astype(np.int32)
        lows, highs = np.array(areas, np.int64).T - self.base
        self.area = np.searchsorted(lows, self.atoms[:, 0], "right") - 1
        codes = np.frombuffer(text[self.base : areas[-1][1]].encode("utf-32-le", "surrogatepass"), np.uint32)
        self.codes = codes
        self.national = -1, ""  # the area last searched for phone numbers, and its text
        distinct, place = np.unique(codes, return_inverse=True)
        signs = [chr(c) for c in distinct.tolist()]

        def holds(rule: Callable[[str], bool]) -> np.ndarray:
            return np.array([rule(c) for c in signs], bool)[place]

        self.alnum, self.digit = holds(str.isalnum), (codes >= 48) & (codes <= 57)
        self.counts = {
            name: np.append(np.int32(0), np.cumsum(has, dtype=np.int32))
            for name, has in {
                "@": codes == ord("@"),
                ".": codes == ord("."),
                " ": codes == ord(" "),
                "break": holds(str.isspace) | (codes == ord(",")) | (codes == ord(";")),
                "letter": holds(str.isalpha),
                "alnum": self.alnum,
                "digit": self.digit,
            }.items()
        }
        n = len(atoms)
        sizes = range(1, min(MAX_ATOMS, n) + 1)
        i = np.concatenate([np.arange(n - size + 1, dtype=np.int32) for size in sizes])
        j = i + np.repeat(np.array(sizes, np.int32), [n - size + 1 for size in sizes]) - 1
        inside = self.area[i] == self.area[j]
        i, j = i[inside], j[inside]
        first, last = self.atoms[i, 0], self.atoms[j, 1]
        self.main = self._look(i, j, first, last, lows)
        opening = self.alnum[first] | (codes[first] == ord("+")) | (codes[first] == ord("("))
        self.edge = (~opening | ~self.alnum[last - 1]).astype(np.int64)
        self.first, self.last = first + self.base, last + self.base

    def _look(self, i: np.ndarray, j: np.ndarray, first: np.ndarray, last: np.ndarray, lows: np.ndarray) -> np.ndarray:
        count = {name: total[last] - total[first] for name, total in self.counts.items()}
        digits_, letters = count["digit"], count["letter"] > 0
        before = self.codes[np.maximum(first - 1, 0)]
        marked = np.isin(before, [ord(c) for c in "=:\"'"]) & (first > lows[self.area[i]])
        word = (last - first >= 16) & (count["alnum"] == last - first) & (digits_ > 0)
        rules = [
            (count["@"] > 0, np.where(self._is_address(first, last, count), 1, 2)),
            (letters, np.where(word, np.where(marked, 10, 9), np.where(count[" "] > 0, 11, 0))),
            (self._four_numbers()[i] & (j == i + 6), 3),
            ((digits_ >= 16) & (digits_ <= 19), np.where(self._has_check_digit(first, last), 4, 5)),
            ((digits_ >= 8) & (digits_ <= 15), np.where(self.codes[first] == ord("+"), 6, 7)),
            (digits_ < 8, 8),
        ]
        main = np.select([rule for rule, _ in rules], [value for _, value in rules], 0)
        opening = self.digit[first] | (self.codes[first] == ord("("))
        grouped = np.flatnonzero((main == 7) & (digits_ >= 9) & (digits_ <= 11) & opening)
        starts, at = np.unique(i[grouped], return_inverse=True)
        ends = [self._national_end(atom) for atom in starts.tolist()]
        main[grouped[np.array(ends, np.int64)[at] == last[grouped]]] = 13
        return main

    def _is_address(self, first: np.ndarray, last: np.ndarray, count: dict[str, np.ndarray]) -> np.ndarray:
        """One ``@`` after a name, no break, and a dot inside the domain."""
        good = (count["@"] == 1) & (count["break"] == 0)
        places = np.flatnonzero(self.codes == ord("@"))
        other = np.flatnonzero(self.codes != ord("."))
        if not len(places):
            return good
        at = places[np.minimum(self.counts["@"][first], len(places) - 1)]
        # The domain without dots at its ends.
        begin = other[np.minimum(np.searchsorted(other, at + 1), len(other) - 1)]
        end = other[np.maximum(np.searchsorted(other, last) - 1, 0)]
        dots = self.counts["."][np.maximum(end, begin)] - self.counts["."][begin]
        return good & (at > first) & (begin < last) & (dots > 0)

    def _four_numbers(self) -> np.ndarray:
        """Whether four numbers up to 255 with dots between them begin at each atom."""
        first, last = self.atoms.T
        value = np.zeros(len(first), np.int64)
        for back, worth in ((1, 1), (2, 10), (3, 100)):
            at = last - back
            value += np.where(at >= first, worth * (self.codes[np.maximum(at, 0)].astype(np.int64) - 48), 0)
        whole = self.counts["digit"][last] - self.counts["digit"][first] == last - first
        number = np.append(whole & (last - first <= 3) & (value < 256), np.zeros(6, bool))
        dot = np.append(self.codes[first] == ord("."), np.zeros(6, bool))
        n = len(first)
        return np.logical_and.reduce([(number, dot)[k % 2][k : n + k] for k in range(7)])

    def _has_check_digit(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """:func:`luhn` for the digits of each span, from sums in which every other digit is doubled."""
        values = self.codes[self.digit].astype(np.int32) - 48
        doubled = 2 * values - 9 * (values > 4)
        odd = np.arange(len(values)) % 2 == 1
        sums = np.array([np.append(np.int32(0), np.cumsum(np.where(odd == o, values, doubled), dtype=np.int32)) for o in (False, True)])
        begin, end = self.counts["digit"][first], self.counts["digit"][last]
        plain = (end - 1) % 2
        return (sums[plain, end] - sums[plain, begin]) % 10 == 0

    def _national_end(self, atom: int) -> int:
        area = self.area[atom]
        low, high = self.areas[area]
        if area != self.national[0]:
            self.national = area, self.text[low:high]
        found = NATIONAL.match(self.national[1], int(self.atoms[atom, 0]) + self.base - low)
        return found.end() + low - self.base if found else -1


def areas_together(areas: Iterator[tuple[int, int]], size: int = 1 << 15) -> Iterator[list[tuple[int, int]]]:
    """Areas in groups that cover about ``size`` characters, so that long texts need no more memory."""
    group: list[tuple[int, int]] = []
    for area in areas:
        if group and area[1] - group[0][0] > size:
            yield group
            group = []
        group.append(area)
    if group:
        yield group


class SpanModel:
    """Weights of the features for each kind; text outside all spans scores 0."""

    def __init__(self) -> None:
        self.weights = np.zeros((len(FEATURES), len(KINDS)))

    def learn(self, spans: Candidates, gold: set[Span], rate: float) -> None:
        """One step up the likelihood of the true spans among all segmentations."""
        borders = np.append(spans.atoms[:, 0], spans.atoms[-1, 1]) + spans.base
        starts, ends = np.searchsorted(borders, spans.first), np.searchsorted(borders, spans.last)
        active = np.zeros((len(starts), len(FEATURES)))
        rows = np.arange(len(starts))
        active[rows, spans.main] = 1
        active[:, 0] = 1
        active[spans.edge > 0, FEATURES.index("sign at an edge")] = 1
        scores, n = active @ self.weights, len(borders) - 1
        total = np.logaddexp.reduce(scores, axis=1)
        ahead, behind = np.zeros(n + 1), np.zeros(n + 1)
        for j in range(1, n + 1):
            into = ends == j
            ahead[j] = np.logaddexp.reduce(np.append(ahead[starts[into]] + total[into], ahead[j - 1]))
        for i in range(n - 1, -1, -1):
            out = starts == i
            behind[i] = np.logaddexp.reduce(np.append(behind[ends[out]] + total[out], behind[i + 1]))
        likely = np.exp(ahead[starts, None] + scores + behind[ends, None] - ahead[n])
        true = np.zeros_like(likely)
        for kind, start, end in gold:
            true[(spans.first == start) & (spans.last == end), KINDS.index(kind)] = 1
        self.weights += rate * active.T @ (true - likely)

    def scores(self) -> np.ndarray:
        """Score of each kind for every look of a span, without and with a sign at an edge."""
        looks = self.weights[0] + np.vstack([np.zeros(len(KINDS)), self.weights[1:]])
        return np.stack([looks, looks + self.weights[FEATURES.index("sign at an edge")]], axis=1)

    def decode(self, text: str, areas: list[tuple[int, int]]) -> list[Span]:
        """The best segmentation of a text's areas."""
        spans, scores = Candidates(text, areas), self.scores()
        best = scores.max(axis=2)[spans.main, spans.edge]
        # A span that scores no more than the text without it is never chosen.
        some = np.flatnonzero(best > 0)
        some = some[np.lexsort((spans.first[some], spans.last[some]))]
        kinds = scores.argmax(axis=2)[spans.main[some], spans.edge[some]]
        # The best value up to each border where it rises, and the span that ends there.
        ends, values, chosen = [-1], [0.0], [(-1, -1)]
        rows = zip(spans.first[some].tolist(), spans.last[some].tolist(), best[some].tolist(), strict=True)
        for row, (start, end, score) in enumerate(rows):
            before = bisect_right(ends, start) - 1
            if values[before] + score > values[-1]:
                if ends[-1] == end:
                    for part in (ends, values, chosen):
                        part.pop()
                ends.append(end)
                values.append(values[before] + score)
                chosen.append((row, before))
        found, (row, before) = [], chosen[-1]
        while row >= 0:
            found.append((KINDS[kinds[row]], int(spans.first[some[row]]), int(spans.last[some[row]])))
            row, before = chosen[before]
        return found[::-1]


def example(draw: random.Random) -> tuple[str, set[Span]]:
    """A generated text around one value, personal or harmless, and its true spans."""

    def number(n: int) -> str:
        return "".join(draw.choices(string.digits, k=n))

    def word(low: int, high: int, letters: str = string.ascii_lowercase) -> str:
        return "".join(draw.choices(letters, k=draw.randint(low, high)))

    def card() -> str:
        body = number(15)
        whole = next(body + c for c in string.digits if luhn(body + c))
        return draw.choice([whole, " ".join(re.findall("....", whole)), "-".join(re.findall("....", whole))])

    def secret() -> str:
        return word(3, 3) + number(2) + word(14, 36, string.hexdigits)

    area, last = f"({number(3)})", f"{number(3)}-{number(4)}"
    kind, value = draw.choice(
        [
            ("email", f"{word(2, 9)}{draw.choice(['', '.', '_'])}{word(1, 6)}{number(2)}@{word(3, 9)}.{word(2, 3)}"),
            ("ip", ".".join(str(draw.randrange(256)) for _ in range(4))),
            ("card", card()),
            ("phone", draw.choice([f"+{number(1)} {area} {last}", f"+{number(11)}"])),
            ("phone", draw.choice([f"{area} {last}", f"{number(3)}-{last}", f"0{draw.randint(10, 99)} {number(4)} {number(4)}"])),
            ("secret", secret()),
            ("secret", secret().upper()),
            ("", draw.choice([number(n) for n in (1, 2, 4, 6, 9, 12)])),
            ("", f"{draw.randrange(20)}.{draw.randrange(10)}"),
            ("", f"{number(4)}-{number(2)}-{number(2)}"),
            ("", f"{number(4)} {number(4)} {number(4)}"),
            ("", f"{word(2, 8)}{number(2)}"),
            ("", f"{number(3)} {word(2, 5)} {number(5)}"),
            ("", f"@{word(3, 9)}"),
            ("", next(n for n in iter(lambda: number(16), "") if not luhn(n))),
        ]
    )
    before = draw.choice(["", f"{word(2, 8)} ", f"{word(2, 8)}="] if kind == "secret" else ["", f"{word(2, 8)} "])
    text = before + value + draw.choice(["", f" {word(2, 8)}", ".", ", "])
    return text, {(kind, len(before), len(before) + len(value))} if kind else set()


@lru_cache(maxsize=1)
def model() -> SpanModel:
    """The span model, trained in a few seconds on generated examples, the same each time."""
    draw, trained = random.Random(5), SpanModel()
    examples = [example(draw) for _ in range(EXAMPLES)]
    spans_of = [(Candidates(text, [(0, len(text))]), gold) for text, gold in examples]
    for step in range(PASSES):
        for candidates, gold in spans_of:
            trained.learn(candidates, gold, 0.5 / (1 + step))
    return trained


def regions(text: str) -> Iterator[tuple[int, int]]:
    """The words that hold a digit or ``@``; neighbours among them form one region."""
    start = end = -1
    for seed in SEED.finditer(text):
        if seed.start() < end:
            continue
        before = text[max(seed.start() - REACH, end, 0) : seed.start()]
        left = seed.start() - (0 if not before or before[-1].isspace() else len(before.rsplit(None, 1)[-1]))
        right = REST.match(text, seed.end(), seed.end() + REACH).end()
        if start >= 0 and left - end <= 1 and right - start < 4 * REACH:
            end = right
            continue
        if start >= 0:
            yield start, end
        start, end = left, right
    if start >= 0:
        yield start, end


def find(text: str, weights: SpanModel) -> list[tuple[str, int, int, bool]]:
    """All spans of a whole text, by kind and start; the last field tells fixed from added ones."""
    fixed = fixed_spans(text)
    starts, ends = [], []  # of the stretches that fixed spans cover; overlapping ones are one
    for start, end in sorted((start, end) for _, start, end in fixed):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    added = []
    for areas in areas_together(regions(text)):
        for kind, start, end in weights.decode(text, areas):
            at = bisect_right(ends, start)
            if at == len(ends) or starts[at] >= end:
                added.append((kind, start, end, False))
    found = [(*span, True) for span in fixed] + added
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


SPANS = "array<struct<kind string, start int, end int, fixed boolean>>"


def spans(text: str | Column) -> Column:
    """The spans of personal data in whole texts, in code points, ends exclusive; none in null."""
    weights = model()

    def found(column: pa.Array) -> pa.Array:
        rows = [find(t, weights) if t and SEED.search(t) else [] for t in column.to_pylist()]
        fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("fixed", pa.bool_())]
        names = [name for name, _ in fields]
        return pa.array([[dict(zip(names, s, strict=True)) for s in r] for r in rows], pa.list_(pa.struct(fields)))

    return F.arrow_udf(found, SPANS)(text)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as in ``<EMAIL>``.

    Where spans overlap, their whole stretch is replaced by the kind of the
    first.  Null stays null, and all other columns stay as they are.
    """
    weights = model()

    def replaced(column: pa.Array) -> pa.Array:
        out = []
        for text in column.to_pylist():
            if text and SEED.search(text):
                parts, done = [], 0
                for kind, start, end, _ in sorted(find(text, weights), key=lambda s: (s[1], -s[2])):
                    if start >= done:
                        parts += [text[done:start], f"<{kind.upper()}>"]
                    done = max(done, end)
                text = "".join([*parts, text[done:]])
            out.append(text)
        return pa.array(out, pa.string())

    return docs.withColumn("text", F.arrow_udf(replaced, "string")(F.col("text").cast("string")))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of fixed spans by kind, their digest, and all spans of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", spans("text").alias("found"))
    joined = F.array_join(F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    fixed = F.filter("found", lambda s: s["fixed"])
    kinds = F.transform(fixed, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:4]]
    base = F.array_join(F.transform(fixed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return docs.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), joined.alias("spans"))
