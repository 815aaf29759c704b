"""How text filters overlap: what each removes in every order they could run in.

A filter that looks strict may only remove what another removes anyway. The audit
runs all filters on every document once, keeps those it fails as a bit mask, and
counts documents per mask. Counts of masks add up, so every step of every order
follows from these few numbers.

One filter drops repeats of a text. Most texts occur once and need not be compared:
a counting Bloom filter first counts, for two cells of every text, how many texts
share them. A text with a cell of its own has no copy. Only the others are shuffled,
to find the smallest document of each text exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cells of one of Spark's bitmaps, and how many cells there are for each text.
BITMAP_CELLS = 32768
CELLS_PER_TEXT = 16
#: Most bitmaps, of 4 KB, sent to every task. A fuller filter clears fewer texts and leaves more to the exact step.
MAX_BITMAPS = 16384
_NO_ID = (1 << 63) - 1


def text_filters() -> dict[str, Column]:
    """Conditions on ``text`` and its ``words`` under which a document fails: too short, repetitive, shouting, marked up."""
    return {
        "A": F.size("words") < 50,
        "B": 100 * F.size(F.array_distinct("words")) < 65 * F.size("words"),
        "C": 100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 5 * F.length("text"),
        "D": F.col("text").rlike(r"[#$%&*|]"),
    }


def _any(masks: Column, bits: Column) -> Column:
    return masks.bitwiseAND(bits) != 0


def may_repeat(documents: DataFrame, max_bitmaps: int = MAX_BITMAPS) -> DataFrame:
    """Add ``may_repeat`` to documents with a ``text_hash``: false only where no other row has the text."""
    wanted = documents.count() * CELLS_PER_TEXT // BITMAP_CELLS + 1
    bitmaps = min(max_bitmaps, 1 << (wanted - 1).bit_length())
    mixed = F.xxhash64("text_hash", F.lit(1))
    first, second = (F.shiftright(mixed, shift).bitwiseAND(BITMAP_CELLS - 1) for shift in (0, 15))
    bitmap = F.shiftright(mixed, 30).bitwiseAND(bitmaps - 1)
    counters = documents.select(bitmap.alias("bitmap"), F.explode(F.array(first, second)).alias("cell")).groupBy("bitmap", "cell")
    shared = counters.count().filter("count > 1").groupBy("bitmap").agg(F.expr("bitmap_construct_agg(cell)").alias("shared"))

    def is_shared(cell: Column) -> Column:
        byte = F.conv(F.hex(F.substring("shared", F.shiftright(cell, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, cell.bitwiseAND(7).cast("int")) == 1

    # At most max_bitmaps rows.
    found = documents.withColumn("bitmap", bitmap).join(F.broadcast(shared), "bitmap", "left")
    return found.select(*documents.columns, F.coalesce(is_shared(first) & is_shared(second), F.lit(False)).alias("may_repeat"))


def failed_filters(
    documents: DataFrame, filters: Mapping[str, Column] | None = None, max_bitmaps: int = MAX_BITMAPS
) -> DataFrame:
    """``doc_id, part, mask`` of every document; bit ``i`` of the mask tells that it fails the ``i``-th filter.

    The bit after the last filter tells that a smaller ``doc_id`` has the same text.
    ``documents`` has ``doc_id``, ``text`` and ``source``. Null texts are empty, a null
    source is the empty part, and a null id counts as larger than any other. Rows with
    the same id and text do not repeat each other.
    """
    filters = text_filters() if filters is None else filters
    rows = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
    )
    rows = may_repeat(rows.withColumn("text_hash", F.xxhash64("text")), max_bitmaps)
    # Copies in one task meet before the shuffle, so a text of very many documents is a few rows.
    firsts = (
        rows.filter("may_repeat")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.lit(True).alias("is_first"))
    )
    failed = reduce(Column.__add__, (F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())))
    judged = rows.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")).select(
        "doc_id", "part", "text_hash", "may_repeat", failed.alias("failed")
    )
    repeats = F.when(F.col("may_repeat") & F.col("is_first").isNull(), 1 << len(filters)).otherwise(0)
    joined = judged.join(firsts, ["doc_id", "text_hash"], "left")
    return joined.select("doc_id", "part", (F.col("failed") + repeats).alias("mask"))


def audit_orders(masks: DataFrame, names: Sequence[str]) -> DataFrame:
    """What every step of every order of the filters does, for each part.

    ``masks`` has ``part, mask, documents, good, toxic``: how many documents fail
    exactly the filters in ``mask``, whose bits are in the order of ``names`` (one
    letter each). Returns for each ``part``, ``filter_order`` and ``step`` (from 1) the
    documents ``kept`` after it and ``removed`` by it, those ``redundant`` for it as an
    earlier filter took them, ``unique_fails`` that no other filter takes, the removed
    ``good_lost`` and ``toxic_lost``, and ``shapley``: what the step's filter removes,
    summed over all orders.
    """
    counts = F.collect_list(F.struct("mask", "documents", "good", "toxic"))  # one entry a mask
    orders = F.array(*(F.lit("".join(order)) for order in permutations(names)))
    steps = masks.groupBy("part").agg(counts.alias("counts")).withColumn("filter_order", F.explode(orders))
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(names)))).alias("step"))
    place = [F.instr("filter_order", name) for name in names]
    earlier, own = (
        reduce(Column.__add__, (F.when(chosen, 1 << i).otherwise(0) for i, chosen in enumerate(when)))
        for when in ([p < F.col("step") for p in place], [p == F.col("step") for p in place])
    )
    steps = steps.withColumn("earlier", earlier).withColumn("own", own)

    def total(chosen, what: str = "documents") -> Column:
        return F.aggregate(F.filter("counts", lambda c: chosen(c["mask"])), F.lit(0).cast("long"), lambda n, c: n + c[what])

    def taken(mask: Column) -> Column:
        return _any(mask, F.col("own")) & ~_any(mask, F.col("earlier"))

    found = steps.select(
        "part",
        "filter_order",
        "step",
        "own",
        total(lambda mask: ~_any(mask, F.col("own").bitwiseOR(F.col("earlier")))).alias("kept"),
        total(taken).alias("removed"),
        total(lambda mask: _any(mask, F.col("own")) & _any(mask, F.col("earlier"))).alias("redundant"),
        total(lambda mask: mask == F.col("own")).alias("unique_fails"),
        total(taken, "good").alias("good_lost"),
        total(taken, "toxic").alias("toxic_lost"),
    )
    return found.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column] | None = None,
    repeats: str = "E",
    max_bitmaps: int = MAX_BITMAPS,
) -> DataFrame:
    """:func:`audit_orders` of ``filters`` and of the one named ``repeats`` over all documents, for each source.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; 1 marks good and toxic
    documents, anything else and missing labels do not count. If an id has several
    labels, one of them is enough. An empty table gives no rows.
    """
    filters = text_filters() if filters is None else filters
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic")
    )
    masks = (
        failed_filters(documents, filters, max_bitmaps)
        .join(known, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(F.count("*").alias("documents"), F.count("good").alias("good"), F.count("toxic").alias("toxic"))
    )
    return audit_orders(masks, [*filters, repeats])
