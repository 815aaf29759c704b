"""Quality of documents by co-training on two views.

One classifier sees only what the text is made of, the other only the page's
metadata. In each round either labels the unlabelled documents it is surest of
for the other. Both are then calibrated on labelled documents kept aside and
combined into one score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmetrics.llm.sampling import labelled_rows

_SPACE, _DIGIT, _UPPER, _LOWER = (np.array([test(chr(b)) for b in range(256)]) & (np.arange(256) < 128) for test in (str.isspace, str.isdigit, str.isupper, str.islower))
_MARKS = b".,!?|*#$%&\"'()-:;/<>="
HASHED = 48


def text_measures(text: str | None, packer: zstandard.ZstdCompressor) -> list[float]:
    """What a text is made of: shares of kinds of characters, word lengths, repetition, size."""
    data = (text or "").encode("utf-8", "replace")
    n = len(data) or 1
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    shares = [counts[kind].sum() / n for kind in (_SPACE, _DIGIT, _UPPER, _LOWER)] + [counts[128:].sum() / n]
    return [
        *shares,
        *(min(1.0, 20 * counts[mark] / n) for mark in _MARKS),
        min(30.0, (n - counts[_SPACE].sum()) / (len(words) or 1)) / 10,
        len(set(words)) / (len(words) or 1),
        len(packer.compress(data)) / (n + 20),
        np.log1p(n) / 10,
        float(n < 60),
    ]


def metadata_measures(lang: str | None, source: str | None, n_chars: float | None) -> list[float]:
    """Language and source as hashed indicators, and the stated size."""
    row = [0.0] * (HASHED + 2)
    for name, value in (("lang", lang), ("source", source)):
        row[zlib.crc32(f"{name}={value}".encode()) % HASHED] = 1.0
    size = 0.0 if n_chars is None or n_chars != n_chars else float(np.log1p(max(0.0, n_chars)))
    row[-2:] = [size / 10, (size / 10) ** 2]
    return row


def _text_view(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
    packer = zstandard.ZstdCompressor(level=1)
    for texts in columns:
        yield pd.Series([text_measures(text, packer) for text in texts], dtype=object)


def _metadata_view(lang: pd.Series, source: pd.Series, n_chars: pd.Series) -> pd.Series:
    return pd.Series([metadata_measures(*row) for row in zip(lang, source, n_chars, strict=True)], dtype=object)


def with_views(documents: DataFrame) -> DataFrame:
    """``doc_id`` with both views of documents that have ``text, lang, source, n_chars``."""
    text_view, page_view = (F.pandas_udf(view, "array<double>") for view in (_text_view, _metadata_view))
    return documents.select(
        "doc_id",
        text_view("text").alias("text_view"),
        page_view(F.col("lang").cast("string"), F.col("source").cast("string"), F.col("n_chars").cast("double")).alias("page_view"),
    )


@dataclass(frozen=True)
class Logistic:
    """Logistic regression on standardized measures."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> Logistic:
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        model = Logistic(mean, scale, np.zeros(x.shape[1] + 1))
        z, weights = model._inputs(x), model.weights
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
            hessian = (z * (p * (1 - p))[:, None]).T @ z + ridge * np.eye(z.shape[1])
            weights = weights + np.linalg.solve(hessian, z.T @ (y - p) - ridge * weights)
        return Logistic(mean, scale, weights)

    def _inputs(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), np.clip((x - self.mean) / self.scale, -8, 8)])

    def odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self._inputs(x) @ self.weights, -30, 30)


@dataclass(frozen=True)
class QualityModel:
    """A classifier of each view, and how their log-odds combine; without views, a constant."""

    text: Logistic | None
    page: Logistic | None
    combined: Logistic | None
    share: float

    def score(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        """Columns: probability of good quality by text, by metadata, by both."""
        if not self.text:
            return np.full((len(text), 3), self.share)
        odds = np.column_stack([self.text.odds(text), self.page.odds(page)])
        return 1 / (1 + np.exp(-np.column_stack([odds, self.combined.odds(odds)])))


def co_train(
    views: list[np.ndarray], truth: np.ndarray, pool: list[np.ndarray], rounds: int = 6, share_each: float = 0.05
) -> QualityModel:
    """Co-train on labelled views and a pool of unlabelled ones.

    Every round, each classifier hands the other its surest positive and
    negative pool documents, ``share_each`` of the pool in all, in the labels'
    proportion. A third of the labelled rows only serves to combine the views.
    """
    if len(set(truth.tolist())) < 2 or len(truth) < 12:
        return QualityModel(None, None, None, float(truth.mean()) if len(truth) else 0.5)
    aside = np.arange(len(truth)) % 3 == 0
    if len(set(truth[aside].tolist())) < 2 or len(set(truth[~aside].tolist())) < 2:
        aside = np.zeros(len(truth), bool)
    given = [(view[~aside], truth[~aside]) for view in views]
    free = [np.ones(len(pool[0]), bool) for _ in views]
    for _ in range(rounds):
        models = [Logistic.fit(*own) for own in given]
        for k, model in enumerate(models):
            other = 1 - k
            open_ones = np.flatnonzero(free[other])
            order = open_ones[np.argsort(model.odds(pool[k][open_ones]), kind="stable")] if len(open_ones) else open_ones
            each = int(share_each * len(pool[0]))
            good = int(round(each * truth.mean()))
            chosen = np.concatenate([order[: each - good], order[len(order) - good :]])
            if len(order) < each or not each:
                continue
            labels = np.repeat([0, 1], [each - good, good])
            given[other] = (np.vstack([given[other][0], pool[other][chosen]]), np.concatenate([given[other][1], labels]))
            free[other][chosen] = False
    models = [Logistic.fit(*own) for own in given]
    kept = aside if aside.any() else ~aside
    odds = np.column_stack([model.odds(view[kept]) for model, view in zip(models, views, strict=True)])
    return QualityModel(*models, Logistic.fit(odds, truth[kept]), float(truth.mean()))


def fit_quality(documents: DataFrame, labels: DataFrame, per_label: int = 3000, pool_rows: int = 6000) -> QualityModel:
    """Fit on bounded samples: ``per_label`` labelled rows of each class (``doc_id, label``) and ``pool_rows`` of all."""

    def collected(chosen: DataFrame, most: int, salt: int) -> list:
        rows = labelled_rows(documents, chosen, most, salt)
        return with_views(rows).join(F.broadcast(rows.select("doc_id", "label").distinct()), "doc_id").orderBy("doc_id").collect()

    known = collected(labels, per_label, 1)
    pool = collected(documents.select("doc_id", F.lit(0).alias("label")), pool_rows, 2)
    columns = ("text_view", "page_view")
    return co_train(
        [np.array([row[c] for row in known]) for c in columns],
        np.array([row["label"] for row in known]),
        [np.array([row[c] for row in pool]) for c in columns],
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, text_score, page_score, score`` of every document; null texts count as empty."""

    @F.pandas_udf("text_score double, page_score double, score double")
    def score(text: pd.Series, page: pd.Series) -> pd.DataFrame:
        found = model.score(np.stack(text.to_numpy()), np.stack(page.to_numpy())) if len(text) else np.zeros((0, 3))
        return pd.DataFrame(found, columns=["text_score", "page_score", "score"])

    return with_views(documents).select("doc_id", score("text_view", "page_view").alias("_s")).select("doc_id", "_s.*")
