"""Secrets in texts: known patterns, and values that would be hard to guess.

Patterns find assignments to credential names, access keys and long hexadecimal
strings. They also match placeholders (``password = required_field``) and miss values
with other characters. So every value in a credential context is also priced like a
password: it is cut into words, dates, repeats, keyboard walks and spans without any
order, in the way that takes an attacker the fewest guesses. Values that still take
many are reported as spans of their own.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Kinds of spans in their order at one place; the last one comes from the guess cost.
KINDS = ("assign", "access", "hex", "guess")
_EITHER_CASE = re.IGNORECASE | re.ASCII
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _EITHER_CASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: A credential's name, a separator, and the value up to white space or a quote.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|login|bearer|(?:api|access|private)[_-]?key)"""
    r"""["']?[\x20\t]*(?:=>|:=|[:=]|\x20is\x20)[\x20\t]*["'`]?([^\s"'`<>]+)""",
    _EITHER_CASE,
)

#: Common words an attacker tries, and the guesses (as a power of ten) from which a value counts as secret.
DICTIONARY_WORDS = 20_000
SECRET_FROM = 8.0

_LONGEST_WORD, _LONGEST_UNIT = 24, 16
_DATES = (
    # A year; a date with the year first; a date with the year last. With the power of ten of their number.
    (re.compile(r"(?:19|20)\d\d"), math.log10(200)),
    (re.compile(r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"), math.log10(200 * 365)),
    (re.compile(r"(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\1(?:19|20)\d\d"), math.log10(200 * 365)),
)
_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_KEYS = {key: (row, 2 * at + row) for row, keys in enumerate(_ROWS) for at, key in enumerate(keys)}
_LEAST_WALK = 3


def _step(a: str, b: str) -> tuple[int, int] | None:
    """The direction from one key to a neighbouring one."""
    if a not in _KEYS or b not in _KEYS:
        return None
    down, right = (y - x for x, y in zip(_KEYS[a], _KEYS[b], strict=True))
    return (down, right) if (abs(down), abs(right)) in ((0, 2), (1, 1)) else None


def _case_cost(word: str) -> float:
    """Guesses for upper case: none, a capital or all, or any letter."""
    if word.islower():
        return 0.0
    return math.log10(2) if word[1:].islower() or word.isupper() else len(word) * math.log10(2)


class GuessCost:
    """Prices values by the guesses they take; ``words`` gives the ranks of common words from 1."""

    def __init__(self, words: Mapping[str, int]) -> None:
        self._words = words

    def cost(self, value: str) -> float:
        """Power of ten of the guesses that find ``value``: the cheapest way to cut it into segments.

        A character outside all segments takes ten guesses.
        """
        return self._cost(value, {})

    def _cost(self, value: str, known: dict[str, float]) -> float:
        if value not in known:
            ending: list[list[tuple[int, float]]] = [[] for _ in range(len(value) + 1)]
            for start, end, cost in self._segments(value, known):
                ending[end].append((start, cost))
            best = [0.0]
            for end in range(1, len(value) + 1):
                best.append(min([best[end - 1] + 1.0, *(best[start] + cost for start, cost in ending[end])]))
            known[value] = best[-1]
        return known[value]

    def _segments(self, value: str, known: dict[str, float]) -> Iterator[tuple[int, int, float]]:
        """``(start, end, cost)`` of parts that may be easier to guess than their characters one by one."""
        low = value.lower() if len(value.lower()) == len(value) else value  # a few letters grow in lower case
        yield from self._common(value, low)
        yield from self._repeats(value, known)
        yield from _walks(low)

    def _common(self, value: str, low: str) -> Iterator[tuple[int, int, float]]:
        for start in range(len(value) - 2):
            for end in range(start + 3, min(len(value), start + _LONGEST_WORD) + 1):
                rank = self._words.get(low[start:end])
                if rank:
                    yield start, end, math.log10(rank + 1) + _case_cost(value[start:end])
            for pattern, cost in _DATES:
                found = pattern.match(value, start)
                if found:
                    yield start, found.end(), cost

    def _repeats(self, value: str, known: dict[str, float]) -> Iterator[tuple[int, int, float]]:
        """A unit and all its repeats that follow."""
        for unit in range(1, min(_LONGEST_UNIT, len(value) // 2) + 1):
            same = 0  # so many characters from here on equal the one a unit later
            for start in range(len(value) - unit - 1, -1, -1):
                same = same + 1 if value[start] == value[start + unit] else 0
                if same >= unit:
                    times = same // unit + 1
                    yield start, start + times * unit, self._cost(value[start : start + unit], known) + math.log10(times)


def _walks(low: str) -> Iterator[tuple[int, int, float]]:
    """Neighbouring keys, for as long as they go on from each place."""
    steps = [_step(a, b) for a, b in zip(low, low[1:])]
    end, turns = len(low), 0
    for start in range(len(steps) - 1, -1, -1):
        if steps[start] is None:
            end, turns = start + 1, 0
            continue
        turns += start + 2 < end and steps[start] != steps[start + 1]
        if end - start >= _LEAST_WALK:
            yield start, end, math.log10(len(_KEYS)) + math.log10(end - start) + turns * math.log10(6)


def spans_of(text: str, guesses: GuessCost, secret_from: float = SECRET_FROM) -> list[tuple[str, int, int, float | None]]:
    """``(kind, start, end, cost)`` of all secrets in a text by start and kind, in characters, the end exclusive."""
    found = [("assign", *m.span(), None) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span(), None) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), None) for m in HEX.finditer(text)]
    for m in CONTEXT.finditer(text):
        value = m[1].rstrip(".,;:!?)]}")
        cost = guesses.cost(value)
        if cost >= secret_from:
            found.append(("guess", m.start(1), m.start(1) + len(value), cost))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def common_words(documents: DataFrame, size: int = DICTIONARY_WORDS) -> dict[str, int]:
    """The most frequent words of all texts with their ranks from 1, in lower case, of 3 letters or more.

    At most ``size`` words; if they end among equally frequent ones, all of these stay
    out. Needs a checkpoint folder.
    """
    words = documents.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    counts = words.filter(F.length("word").between(3, _LONGEST_WORD)).groupBy("word").count().checkpoint()
    # One row for each different count: few, whatever the number of words.
    frequencies = counts.groupBy("count").agg(F.count("*").alias("words"))
    as_frequent = frequencies.withColumn("words", F.sum("words").over(Window.orderBy(F.desc("count"))))
    least = as_frequent.filter(F.col("words") <= size).agg(F.min("count")).first()[0]
    found = counts.filter(F.col("count") >= F.lit(least)).collect() if least else []
    return {row["word"]: rank for rank, row in enumerate(sorted(found, key=lambda row: (-row["count"], row["word"])), 1)}


def find_secrets(documents: DataFrame, words: Mapping[str, int], secret_from: float = SECRET_FROM) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of ``kind, start, end, cost``, for every row of ``documents``.

    Spans count characters of ``text``; the end is exclusive. ``cost`` is the power of ten
    of the guesses a value takes, for spans of kind ``guess`` only; these cover the value
    alone and may lie inside others. Null texts are empty. ``words`` comes from
    :func:`common_words`.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("cost", pa.float64())])
    names, guesses = [field.name for field in span], GuessCost(words)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                [dict(zip(names, found, strict=True)) for found in spans_of(text or "", guesses, secret_from)]
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch([batch["doc_id"], pa.array(rows, pa.list_(span))], names=["doc_id", "secrets"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(scan, "doc_id long, secrets array<struct<kind: string, start: long, end: long, cost: double>>")
