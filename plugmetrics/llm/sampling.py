"""Bounded samples of labelled rows, for fitting small classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def remainder(key: Column, divisor: int) -> Column:
    """``crc32`` of the key as text, modulo ``divisor``; a null key counts as the empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % divisor


def labelled_rows(documents: DataFrame, labels: DataFrame, per_label: int, salt: int = 0) -> DataFrame:
    """Up to ``per_label`` documents of every label, with their columns and ``label``.

    ``labels`` has the columns ``doc_id`` and ``label``. Rows are chosen by a
    hash of their id, so a run repeats its sample. Null ids and labels take no
    part. The number of different labels is taken to be small.
    """
    labels = labels.select("doc_id", "label").dropna()
    spread = 1 << 30
    place = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(salt)), F.lit(spread))
    within = F.lit(False)
    for row in labels.groupBy("label").count().collect():
        share = min(1.0, 1.5 * per_label / row["count"])
        within = within | ((F.col("label") == F.lit(row["label"])) & (place <= int(share * spread)))
    by_place = Window.partitionBy("label").orderBy("place", "doc_id")
    chosen = (
        labels.filter(within)
        .withColumn("place", place)
        .dropDuplicates(["doc_id", "label"])
        .withColumn("nth", F.row_number().over(by_place))
        .filter(F.col("nth") <= per_label)
        .select("doc_id", "label")
    )
    # At most per_label rows a label: small enough to send to every task.
    return documents.join(F.broadcast(chosen), "doc_id")


def labelled_texts(
    documents: DataFrame, labels: DataFrame, per_label: int, text_chars: int, salt: int = 0
) -> list[tuple[str, object]]:
    """Sampled ``(text, label)`` pairs; equal texts of a label count once, null texts not at all.

    At most ``text_chars`` characters of a sampled text are used.
    """
    texts = documents.select("doc_id", F.substring("text", 1, text_chars).alias("text")).filter(F.col("text").isNotNull())
    rows = labelled_rows(texts, labels, per_label, salt).select("text", "label").distinct().collect()
    return sorted(((row["text"], row["label"]) for row in rows), key=lambda pair: (str(pair[1]), pair[0]))
