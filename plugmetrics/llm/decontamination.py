"""Benchmark passages in training documents, also with other numbers and names.

Texts are brought to a template: numbers, units after them and names inside
sentences become typed placeholders, everything else lower-case words. The first
word of a sentence may be a name, so it is a placeholder of its own type. Windows
of template words are joined by hash with those of the benchmark. Windows on one
alignment count together, also when words were inserted or dropped between them,
and enough of them must hold the original values, or each value must have been
replaced by the same one throughout, as when a question was re-parameterised.

Everything is a DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NAME, NUMBER, UNIT, START = "\x02", "\x03", "\x04", "\x05"
_CAPITALISED = r"\p{Lu}\p{Ll}\p{L}*+(?: \p{Lu}\p{Ll}\p{L}*+)*+"
#: The first word of the text or after the end of a sentence, in any case.
_START = r"""(^[^\p{L}\d]*+|[.!?:]["')”]*+\s++["'(“]*+)(\p{L}++)"""
#: Capitalised words after a lower-case word or a comma are one name.
_NAME = rf"(?<=[\p{{Ll}},;] )({_CAPITALISED})"
_NUMBER = r"\d+(?:[.,:]\d+)*"
#: Units that count only right after a number.
_UNIT = (
    r"(?<=\d)( ?)(mm|cm|km|m|mg|kg|g|ml|l|ms|s|min|h|hours?|minutes?|seconds?|days?|weeks?|years?"
    r"|miles?|feet|inches|pounds?|dollars?|euros?|percent|%|\$|€|°C|kWh|W|V)(?![\p{L}\d])"
)
_WORD = rf"\x02{_CAPITALISED}|" r"[\x04\x05]?\p{L}+|\x04[%$€°]+C?|\d+(?:[.,:]\d+)*"


def _marked(text: Column, start: str, name: str, unit: str) -> Column:
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(text, _NAME, name), _START, start), _UNIT, unit)


def marked_words(text: Column) -> Column:
    """Words of a text; names, units and sentence starts begin with their placeholder, numbers with a digit."""
    return F.regexp_extract_all(_marked(text, f"$1{START}$2", f"{NAME}$1", f" {UNIT}$2"), F.lit(_WORD), F.lit(0))


def template(text: Column) -> Column:
    """The same words with placeholders for sentence starts, names, units and numbers, others in lower case."""
    numbered = F.regexp_replace(_marked(text, f"$1{START}", NAME, f" {UNIT}"), _NUMBER, f" {NUMBER} ")
    return F.regexp_extract_all(F.lower(numbered), F.lit(r"[\x02-\x05]|\p{L}+"), F.lit(0))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _window_hashes(words: Column, window: int) -> Column:
    """Hash of every window of template words; fewer words have none."""

    def hashes(own: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(own) - window)
        each = F.transform(starts, lambda i: F.xxhash64(*(F.get(own, i + k) for k in range(window))))
        return F.when(F.size(own) >= window, each).otherwise(F.array().cast("array<bigint>"))

    return _let(F.transform(words, lambda word: F.xxhash64(word)), hashes)


def _telling_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Benchmark windows of which at least half are literal words."""
    words = template(F.col("text"))
    each = benchmark.select("item_id", words.alias("words"), F.posexplode(_window_hashes(words, window)).alias("item_at", "hash"))
    literal = F.filter(F.slice("words", F.col("item_at") + 1, window), lambda x: ~x.isin(NAME, NUMBER, UNIT, START))
    return each.filter(F.size(literal) * 2 >= window).select("item_id", "item_at", "hash")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_share: float = 0.3,
    broadcast_windows: int = 200_000,
) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, matched, share``.

    ``documents`` has ``doc_id, text``; ``benchmark`` has ``item_id, text``. A
    document holds an item if windows on one alignment cover ``min_share`` of
    the item's windows, and as many have the item's own values or every value
    has one replacement. Equal numbers of one digit may be different values. An alignment
    goes on after inserted or dropped words, up to half the item's length at
    once. ``matched`` and ``share`` describe the best alignment. Texts of less than ``window``
    words, null texts and null ids take no part. The benchmark's windows go to
    all tasks if there are at most ``broadcast_windows`` of them; beyond that
    Spark chooses the join.
    """
    documents = documents.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    benchmark = benchmark.filter(F.col("item_id").isNotNull()).select("item_id", "text").distinct()
    wanted = _telling_windows(benchmark, window)
    if wanted.count() <= broadcast_windows:
        wanted = F.broadcast(wanted)
    totals = _telling_windows(benchmark, window).groupBy("item_id").agg(
        F.count("*").alias("windows"), ((F.max("item_at") + window) / 2).alias("reach")
    )
    shifts = (
        documents.select(
            "doc_id", F.posexplode(_window_hashes(template(F.col("text")), window)).alias("at", "hash")
        )
        .join(wanted, "hash")
        .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set("item_at").alias("items"))
        .join(totals, "item_id")
    ).checkpoint()
    each = F.transform("items", lambda item_at: F.struct(item_at.alias("item_at"), (item_at + F.col("shift")).alias("at")))
    columns = ["doc_id", "item_id", "windows", "places"]
    aligned = shifts.withColumn("places", each).select(*columns).union(_joined_shifts(shifts).select(*columns))
    aligned = aligned.withColumn("matched", F.size("places")).withColumn("share", F.col("matched") / F.col("windows"))
    return (
        _with_words(aligned.filter(F.col("share") >= min_share), documents, benchmark)
        .filter((_unchanged(window) / F.col("windows") >= min_share) | _consistent(window))
        .groupBy("doc_id", "item_id")
        .agg(F.max("matched").cast("long").alias("matched"), F.max("share").alias("share"))
    )


def _joined_shifts(shifts: DataFrame) -> DataFrame:
    """Neighbouring shifts of an item as one alignment; each item window takes the shift with most windows."""
    in_order = Window.partitionBy("doc_id", "item_id").orderBy("shift")
    starts = F.coalesce(F.col("shift") - F.lag("shift").over(in_order) > F.col("reach"), F.lit(False))
    passages = shifts.withColumn("starts", starts.cast("int")).withColumn("passage", F.sum("starts").over(in_order))
    keys = ["doc_id", "item_id", "windows", "passage"]
    best = (
        passages.select(*keys, "shift", F.size("items").alias("n"), F.explode("items").alias("item_at"))
        .groupBy(*keys, "item_at")
        .agg((F.max(F.struct("n", "shift"))["shift"] + F.col("item_at")).alias("at"))
    )
    return best.groupBy(*keys).agg(F.collect_list(F.struct("item_at", "at")).alias("places"))


def _with_words(aligned: DataFrame, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Alignments with the words of document and item; only documents with a match are read again."""
    words = F.transform(marked_words(F.col("text")), F.lower)
    aligned = aligned.checkpoint()
    texts = documents.join(aligned.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", words.alias("words"))
    return aligned.join(benchmark.select("item_id", words.alias("item_words")), "item_id").join(texts, "doc_id")


def _both(place: Column, window: int) -> tuple[Column, Column]:
    """The words of a window in the item and in the document."""
    return F.slice("item_words", place["item_at"] + 1, window), F.slice("words", place["at"] + 1, window)


def _unchanged(window: int) -> Column:
    """How many windows match with the item's own values."""

    def same(place: Column) -> Column:
        own, other = _both(place, window)
        return own == other

    return F.size(F.filter("places", same))


def _consistent(window: int) -> Column:
    """Whether every value has one replacement; two may have the same one by chance."""

    def pairs(place: Column) -> Column:
        return F.zip_with(*_both(place, window), lambda value, new: F.struct(value.alias("value"), new.alias("new")))

    # Numbers of one digit are often equal by chance, so each place of one is its own slot.
    slots = F.filter(F.flatten(F.transform("places", pairs)), lambda pair: ~pair["value"].rlike(r"^\d$"))
    found = F.array_distinct(slots)
    return _let(found, lambda own: F.size(F.array_distinct(own["value"])) == F.size(own))
