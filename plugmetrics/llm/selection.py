"""Choosing documents by their ids without moving the texts of all others.

A join on ids sends every text through the shuffle. Bitmaps of the wanted ids, small
enough for every task, tell most documents apart where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugmetrics.llm.filter_audit import BITMAP_CELLS, CELLS_PER_TEXT, MAX_BITMAPS


def _marked(documents: DataFrame, ids: DataFrame, max_bitmaps: int) -> tuple[DataFrame, Column]:
    """Documents with the bitmap that would hold their id, and a condition: false only if ``ids`` lacks it."""
    wanted = ids.count() * CELLS_PER_TEXT // BITMAP_CELLS + 1
    bitmaps = min(max_bitmaps, 1 << (wanted - 1).bit_length())
    mixed = F.xxhash64(F.col("doc_id").cast("long"))
    cell, bitmap = mixed.bitwiseAND(BITMAP_CELLS - 1), F.shiftright(mixed, 15).bitwiseAND(bitmaps - 1)
    known = ids.filter(F.col("doc_id").isNotNull()).select(bitmap.alias("_bitmap"), cell.alias("_cell"))
    known = known.groupBy("_bitmap").agg(F.expr("bitmap_construct_agg(_cell)").alias("_known"))
    byte = F.conv(F.hex(F.substring("_known", F.shiftright(cell, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, cell.bitwiseAND(7).cast("int")) == 1, F.lit(False)) & F.col("doc_id").isNotNull()
    # At most max_bitmaps rows.
    return documents.withColumn("_bitmap", bitmap).join(F.broadcast(known), "_bitmap", "left"), found


def with_ids(documents: DataFrame, ids: DataFrame, max_bitmaps: int = MAX_BITMAPS) -> DataFrame:
    """Documents whose ``doc_id`` is in ``ids``, with the other columns of ``ids``."""
    marked, found = _marked(documents, ids, max_bitmaps)
    return marked.filter(found).select(*documents.columns).join(ids, "doc_id")


def without_ids(documents: DataFrame, ids: DataFrame, max_bitmaps: int = MAX_BITMAPS) -> DataFrame:
    """Documents whose ``doc_id`` is not in ``ids``, those without an id included."""
    marked, found = _marked(documents, ids, max_bitmaps)
    unsure = marked.filter(found).select(*documents.columns).join(ids, "doc_id", "left_anti")
    return marked.filter(~found).select(*documents.columns).union(unsure.select(*documents.columns))
