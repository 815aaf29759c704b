"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
Both hold common words; each also holds the beginnings of words that are much
more frequent in its own class. Every word of a text is one window, encoded with
both: a word that the toxic dictionary shortens more gives a gain in bytes.
Weights of these gains, calibrated on labelled texts that the dictionaries have
not seen, turn them into a probability.

Beginnings of words, not whole words, carry languages that build new words from
one stem.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from plugmetrics.llm.sampling import labelled_rows

#: Lengths of the beginnings whose frequencies are compared; a whole word is one too.
BEGINNINGS = range(3, 10)
#: Saved bytes that a chance match seldom reaches.
CLEAR_GAIN = 4
#: Longer words are several windows.
LONGEST_WINDOW = 64
#: How many times more frequent a telling beginning is in its own class.
RATIO = 5
#: Log-likelihood ratio that no beginning of a sample reaches by chance.
SURPRISE = 16
#: Leads every window. In the dictionaries it leads the telling beginnings, so
#: that one reference covers both and even a short beginning shows.
_LEAD = b"zqxjkvzwqgxj "
_DROPPED = bytes(b for b in range(128) if not (chr(b).isalpha() or b == 32))
_SPACES = bytes.maketrans(b"\t\n\r\v\f", b"     ")
_COUNTS = "label int, part binary, words long, texts long"
_MEASURES = "array<double>"


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and the weights of a constant and of each measure of a text."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]

    def probability(self, measures: tuple[float, ...]) -> float:
        total = self.weights[0] + sum(w * x for w, x in zip(self.weights[1:], measures, strict=False))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def _windows(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII digits and marks, long ones in pieces."""
    words = text.lower().encode("utf-8", "replace").translate(_SPACES).translate(None, _DROPPED).split() if text else []
    return [word[i : i + LONGEST_WINDOW] for word in words for i in range(0, len(word), LONGEST_WINDOW)]


def _beginnings(word: bytes) -> list[bytes]:
    """Beginnings of a word; the whole word ends with a space."""
    letters = word.decode("utf-8", "replace")
    return [letters[:n].encode() for n in BEGINNINGS if n <= len(letters)] + [word + b" "]


def _count_beginnings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many different words of how many texts have each beginning, in partial sums."""
    counts: dict[tuple[int, bytes], list[int]] = {}

    def flush() -> pd.DataFrame:
        rows = [(*key, *value) for key, value in counts.items()]
        counts.clear()
        return pd.DataFrame(rows, columns=["label", "part", "words", "texts"])

    for frame in frames:
        for text, label in zip(frame["text"], frame["label"], strict=True):
            for part, n in Counter(part for word in set(_windows(text)) for part in _beginnings(word)).items():
                total = counts.setdefault((label, part), [0, 0])
                total[0] += n
                total[1] += 1
            if len(counts) > 500_000:
                yield flush()
    yield flush()


def _telling(counts: DataFrame, label: int, texts: dict[int, int]) -> list[bytes]:
    """Beginnings over-represented in one class, the most telling first."""
    own, other = f"words_{label}", f"words_{1 - label}"
    share = texts[label] / (texts[0] + texts[1])
    odds = texts[label] / texts[1 - label]
    both = F.col(own) + F.col(other)
    surprise = F.col(own) * F.log(F.col(own) / (both * share)) + F.when(
        F.col(other) > 0, F.col(other) * F.log(F.col(other) / (both * (1 - share)))
    ).otherwise(0.0)
    rows = (
        counts.filter((F.col(f"texts_{label}") >= 5) & (F.col(f"texts_{label}") >= 2 * odds * F.col(f"texts_{1 - label}")))
        .filter(F.col(own) >= RATIO * odds * (F.col(other) + 0.5))
        .select("part", F.col(own).alias("n"), surprise.alias("surprise"))
        .filter(F.col("surprise") >= SURPRISE)
        .collect()
    )
    return _stems(rows)


def _stems(rows: list[Row]) -> list[bytes]:
    """One beginning of each family: the shortest telling one, made longer while most of its words share the letters."""
    shortest: dict[bytes, int] = {}
    chosen: dict[bytes, Row] = {}
    for row in sorted(rows, key=lambda row: (len(row["part"]), row["part"])):
        part = bytes(row["part"])
        stem = next((part[:n] for n in range(1, len(part)) if part[:n] in shortest), part)
        if row["n"] >= 0.75 * shortest.setdefault(stem, row["n"]):
            chosen[stem] = row
    return [bytes(row["part"]) for row in sorted(chosen.values(), key=lambda row: (-row["surprise"], row["part"]))]


def _dictionary(common: list[bytes], telling: list[bytes], size: int) -> bytes:
    """Common words in the first half, the most telling beginnings last, each after the lead.

    Both halves have fixed places, so that either dictionary encodes common words alike.
    """
    half = size // 2
    first = b" ".join(reversed(common))[-half:].rjust(half)
    return first + b"".join(_LEAD + part for part in reversed(telling))[-half:].rjust(half) + _LEAD


def train_dictionaries(sample: DataFrame, texts: dict[int, int], size: int) -> tuple[bytes, bytes]:
    """Toxic and ordinary dictionary from ``text, label``; ``texts`` is the number of texts of each label."""
    sums = [
        F.coalesce(F.sum(F.when(F.col("label") == k, F.col(name))), F.lit(0)).alias(f"{name}_{k}")
        for name in ("words", "texts")
        for k in (0, 1)
    ]
    counts = sample.select("text", "label").mapInPandas(_count_beginnings, _COUNTS).groupBy("part").agg(*sums).checkpoint()
    toxic, ordinary = _telling(counts, 1, texts), _telling(counts, 0, texts)
    whole = counts.filter(F.substring("part", -1, 1) == F.lit(b" "))
    rows = whole.orderBy((F.col("texts_0") + F.col("texts_1")).desc(), "part").limit(size // 8).collect()
    known = tuple(part.rstrip() for part in toxic + ordinary)
    common = [word for row in rows if not (word := bytes(row["part"]).rstrip()).startswith(known)]
    return _dictionary(common, toxic, size), _dictionary(common, ordinary, size)


def _encoders(*dictionaries: bytes) -> list[zstandard.ZstdCompressor]:
    # Every telling beginning follows the same lead, so the search must look at all of them.
    level = zstandard.ZstdCompressionParameters.from_level(
        6,
        source_size=64,
        min_match=4,
        search_log=9,
        chain_log=14,
        hash_log=14,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    made = []
    for content in dictionaries:
        own = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        own.precompute_compress(compression_params=level)
        made.append(zstandard.ZstdCompressor(dict_data=own, compression_params=level))
    return made


def _gain(toxic: bytes, ordinary: bytes) -> Callable[[bytes], int]:
    """Bytes that the toxic dictionary saves in a window; frequent windows are encoded once."""
    shorter, longer = _encoders(toxic, ordinary)

    @lru_cache(1 << 16)
    def gain(word: bytes) -> int:
        part = _LEAD + word + b" "
        return len(longer.compress(part)) - len(shorter.compress(part))

    return gain


def text_measures(text: str | None, gain: Callable[[bytes], int]) -> tuple[float, ...]:
    """Largest gain, number and share of windows with a clear gain, and the length where there are any."""
    gains = [gain(word) for word in _windows(text)]
    clear = sum(own >= CLEAR_GAIN for own in gains)
    largest = min(10, max(gains, default=0))
    return float(max(0, largest)), math.log1p(clear), min(1.0, 20 * clear / max(1, len(gains))), math.log1p(len(gains)) * (clear > 0)


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = 3000, dictionary_bytes: int = 8 << 10) -> ToxicityModel:
    """Fit on a sample of at most ``per_label`` labelled documents of each class, with their whole texts.

    ``labels`` has ``doc_id`` and ``label`` (1 toxic, 0 not). Two thirds of the
    sample train the dictionaries, the rest calibrates; equal texts of a label
    count once, null texts not at all. Without texts of both classes the model
    gives every text the share of toxic ones, or 0.
    """
    labels = labels.select("doc_id", F.col("label").cast("int").alias("label")).filter(F.col("label").isin(0, 1))
    texts = documents.select("doc_id", "text").filter(F.col("text").isNotNull())
    sample = labelled_rows(texts, labels, per_label).select("text", "label").dropDuplicates().checkpoint()
    held = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
    sizes = {(row["held"], row["label"]): row["count"] for row in sample.groupBy(held.alias("held"), "label").count().collect()}
    train = {k: sizes.get((False, k), 0) for k in (0, 1)}
    if not all(train.values()):
        total = sum(sizes.values())
        share = (sum(n for (_, label), n in sizes.items() if label) + 0.01) / (total + 1)
        return ToxicityModel(b"", b"", (math.log(share / (1 - share)) if share < 1 else 30.0,))
    dictionaries = train_dictionaries(sample.filter(~held), train, dictionary_bytes)

    @F.pandas_udf(_MEASURES)
    def measure(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        gain = _gain(*dictionaries)
        for column in columns:
            yield pd.Series([text_measures(text, gain) for text in column], dtype=object)

    rows = sample.filter(held).select(measure("text").alias("measures"), "label").collect()
    if not rows:
        return ToxicityModel(*dictionaries, (-5.0, 1.0))
    rows.sort()
    return ToxicityModel(*dictionaries, _calibrate(np.array([row["measures"] for row in rows]), np.array([row["label"] for row in rows])))


def _calibrate(measures: np.ndarray, truth: np.ndarray, steps: int = 30, ridge: float = 0.1) -> tuple[float, ...]:
    """Logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(measures)), measures])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (truth - p) - ridge * weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
    return tuple(map(float, weights))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to documents with a ``text`` column; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        gain = _gain(model.toxic, model.ordinary) if model.toxic else None
        for texts in columns:
            measures = (text_measures(text, gain) if gain else () for text in texts)
            yield pd.Series([model.probability(own) for own in measures], dtype=float)

    return documents.withColumn("toxicity", score(F.col("text")))
