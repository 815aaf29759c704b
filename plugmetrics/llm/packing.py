"""Best-fit packing of tokenized documents into training sequences.

How pieces go together depends only on how many there are of each length, so
the packing is planned on that histogram: best-fit decreasing fills groups of
identical sequences at once, then a local search moves and swaps pieces between
underfull ones, always raising the sum of squared fills, until sequences empty.
The pieces themselves stay distributed; each finds its place by its rank among
pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plugmetrics.llm.bpe import Merges

#: Words that a task remembers with their ids before it starts afresh.
REMEMBERED = 300_000
END_ID = 0
PIECES = "array<struct<piece int, start long, length long, ids_crc32 long, ids binary>>"

#: Words whose lower case and pre-tokens are beyond doubt, and the tokenizer's split of them.
_PLAIN = regex.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_PART = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class _Encoder:
    """Ids of whole texts as little-endian 32-bit numbers; known words are looked up."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._merges = Merges(definition)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {"": b""}

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(special in text for special in self._special):
            return self._library(text)
        words = text.replace("\n", " ").replace("\t", " ").split(" ")  # no token spans white space
        known = self._known
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return b"".join([known[word] for word in words])

    def _word(self, word: str) -> bytes:
        if not _PLAIN.fullmatch(word):
            return self._library(word)
        return np.array([i for part in _PART.findall(word.lower()) for i in self._merges.ids(part)], "<u4").tobytes()

    def _library(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def _encoder(definition: str) -> _Encoder:
    """One encoder for all tasks of a Python worker."""
    return _Encoder(definition)


def tokenize_pieces(documents: DataFrame, definition: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """Cut every document's ids, closed by id 0, into pieces of at most ``capacity``.

    ``definition`` is the content of a tokenizer file that drops white space.
    Returns ``doc_id, piece, start, length, ids_crc32``, and ``ids`` (binary,
    little-endian 32-bit) if asked for. A null text is an empty one.
    """

    @F.pandas_udf(PIECES)
    def cut(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(definition)
        for texts in columns:
            yield pd.Series([pieces(encoder.encode(text)) for text in texts], dtype=object)

    def pieces(ids: bytes) -> list[dict]:
        ids += END_ID.to_bytes(4, "little")
        parts = [ids[i : i + 4 * capacity] for i in range(0, len(ids), 4 * capacity)]
        return [
            {"piece": i, "start": i * capacity, "length": len(part) // 4, "ids_crc32": zlib.crc32(part), "ids": part if with_ids else None}
            for i, part in enumerate(parts)
        ]

    cut_up = documents.select("doc_id", F.explode(cut(F.col("text"))).alias("_p")).select("doc_id", "_p.*")
    return cut_up if with_ids else cut_up.drop("ids")


#: Contents of a sequence: (length, how often) pairs, longest first.
Pattern = tuple[tuple[int, int], ...]


def _fill(pattern: Pattern) -> int:
    return sum(length * n for length, n in pattern)


def _changed(pattern: Pattern, out: tuple[int, ...], into: tuple[int, ...]) -> Pattern:
    counts = dict(pattern)
    for length in out:
        counts[length] -= 1
    for length in into:
        counts[length] = counts.get(length, 0) + 1
    return tuple(sorted(((length, n) for length, n in counts.items() if n), reverse=True))


def best_fit(histogram: dict[int, int], capacity: int) -> dict[Pattern, int]:
    """Best-fit decreasing on a histogram: patterns with the number of sequences that have them."""
    by_room: dict[int, dict[Pattern, int]] = {capacity: {(): sum(histogram.values())}}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = min(r for r in by_room if r >= length)
            pattern, sequences = by_room[room].popitem()
            each = min(room // length, left)
            filled = min(sequences, left // each)
            if sequences > filled:
                by_room[room][pattern] = sequences - filled
            if not by_room[room]:
                del by_room[room]
            group = by_room.setdefault(room - each * length, {})
            new = (*pattern, (length, each))
            group[new] = group.get(new, 0) + filled
            left -= each * filled
    return {pattern: n for group in by_room.values() for pattern, n in group.items() if pattern}


def improve(patterns: dict[Pattern, int], capacity: int, max_steps: int = 2000) -> dict[Pattern, int]:
    """Local search between underfull sequences, until none can empty or ``max_steps`` changes are made.

    A step takes pieces from the emptiest sequences that allow it and gives them
    to fuller ones: one piece moved, one exchanged for one, or two for one. Each
    step raises the sum of squared fills; equal sequences change together.
    """
    patterns = dict(patterns)
    total = sum(_fill(pattern) * n for pattern, n in patterns.items())
    for _ in range(max_steps):
        if sum(patterns.values()) <= -(-total // capacity):
            break
        open_ones = sorted((p for p in patterns if _fill(p) < capacity), key=lambda p: (_fill(p), p))
        step = next((found for giver in open_ones[:40] if (found := _best_step(giver, open_ones, patterns, capacity))), None)
        if not step:
            break
        giver, taker, given, taken = step
        times = patterns[giver] // 2 if giver == taker else min(patterns[giver], patterns[taker])
        for old, new in ((giver, _changed(giver, given, taken)), (taker, _changed(taker, taken, given))):
            patterns[old] -= times
            if new:
                patterns[new] = patterns.get(new, 0) + times
        patterns = {pattern: n for pattern, n in patterns.items() if n}
    return patterns


def _best_step(giver: Pattern, open_ones: list[Pattern], patterns: dict[Pattern, int], capacity: int):
    """The change that fills a fuller sequence most with pieces of ``giver``."""
    own = [length for length, _ in giver][:24]
    pairs = [pair for pair in combinations_with_replacement(own, 2) if pair[0] != pair[1] or dict(giver)[pair[0]] > 1]
    best, most = None, 0
    for taker in reversed(open_ones[-200:]):
        if _fill(taker) < _fill(giver) or (taker == giver and patterns[giver] < 2):
            continue
        room = capacity - _fill(taker)
        for taken in ((), *((length,) for length, _ in taker)):
            for given in (*((length,) for length in own), *(pairs if taken else ())):
                gain = sum(given) - sum(taken)
                if most < gain <= room:
                    best, most = (giver, taker, given, taken), gain
        if best and most == room:
            break
    return best


def _places(patterns: dict[Pattern, int]) -> np.ndarray:
    """Rows (length, first rank, sequence, offset, pieces a sequence) by length and rank."""
    rows, used, sequence = [], {}, 0
    for pattern in sorted(patterns):
        offset, sequences = 0, patterns[pattern]
        for length, each in pattern:
            rows.append((length, used.get(length, 0), sequence, offset, each))
            used[length] = used.get(length, 0) + each * sequences
            offset += length * each
        sequence += sequences
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int, salts: int = 64) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length``.

    The driver sees one row for each length, at most ``capacity``. ``salts``
    spreads pieces of one length over that many sorts.
    """
    by_length = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)).cast("int"))
    sizes = salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    histogram = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = _places(improve(best_fit(histogram, capacity), capacity))
    starts = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(by_length), F.lit(0))).drop("_n")
    within = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        keys = places[:, 0].astype(float) * 2.0**40 + places[:, 1]
        at = places[np.searchsorted(keys, lengths.to_numpy(float) * 2.0**40 + ranks.to_numpy(), "right") - 1]
        nth = ranks.to_numpy() - at[:, 1]
        return pd.DataFrame({"sequence_id": at[:, 2] + nth // at[:, 4], "offset": at[:, 3] + nth % at[:, 4] * at[:, 0]})

    return (
        salted.withColumn("_nth", F.row_number().over(within))
        .join(starts, ["length", "_salt"])
        .withColumn("_at", place("length", F.col("_before") + F.col("_nth") - 1))
        .select(*pieces.columns, "_at.sequence_id", "_at.offset")
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id, ids`` from packed pieces that carry their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda so_far, part: F.concat(so_far, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
