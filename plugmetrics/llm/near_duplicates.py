"""Exact set-similarity self-join of documents' word n-grams.

A set can only be similar to another one if most of its elements occur elsewhere,
so all elements are counted first, and sets with too many of their own are left out.

The others are indexed by the content of slices of the hash range. With one slice more
than two similar sets can have differences, at least one slice is equal, so
similar sets meet in that slice's list. Lists are kept by slice position and in
blocks of sizes; blocks whose sizes rule similarity out are skipped as a whole.

Sets that meet anywhere form a cluster. Within it one set is compared with all
others; their answers then follow from its answers and the few elements in which
they differ from it, so that near-equal sets are never compared element by
element with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugmetrics.llm import exchange
from plugmetrics.llm.arrays import mix, text_blocks, word_hashes
from plugmetrics.llm.components import connected_components
from plugmetrics.llm.selection import with_ids

_MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, borders: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-grams of every text, as sorted hashes and the start of each text's set.

    A text of fewer words has its whole sequence as the only one; without words it has none.
    """
    hashes, first = word_hashes(data, borders)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = np.arange(len(hashes)) - first[text]
    count = np.diff(first)[text]
    grams = np.zeros(len(hashes), np.uint64)
    for k in range(words):  # short texts take what they have; later words count as nothing
        own = np.zeros(len(hashes), np.uint64)
        own[: max(0, len(hashes) - k)] = hashes[k:]
        own[place + k >= count] = 0
        grams += own * _MULTIPLIERS[k]
    kept = (place + words <= count) | (place == 0)
    grams, text = mix(grams[kept]), text[kept]
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(borders)))


def _identity(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One number for each set's whole content; 0 for empty sets."""
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(mix(grams + np.uint64(1)), out=sums[1:])
    sizes = np.diff(starts)
    return np.where(sizes > 0, mix(sums[starts[1:]] - sums[starts[:-1]] + sizes.astype(np.uint64)) | np.uint64(1), np.uint64(0))


class _Classes:
    """Size classes: similar sets lie in one class or in neighbouring ones."""

    def __init__(self, percent: int, largest: int) -> None:
        low, tops, slices, spares = 1, [], [], []
        while low <= largest:
            top = max(low, low * 100 // percent)
            together = top + top * 100 // percent
            # |x| + |y| - 2 |x & y| is at most this share of |x| + |y|
            differences = together * (100 - percent) // (100 + percent)
            # Spare slices beyond the necessary number outweigh the empty ones that a set may have.
            spare = 2
            for _ in range(6):
                empty = (differences + 1 + spare) * math.exp(-low / (differences + 1 + spare))
                spare = min(2 + math.ceil(empty + 5 * empty**0.5), differences + 4)
            tops.append(top)
            slices.append(differences + 1 + spare if differences else 0)
            spares.append(spare)
            low = top + 1
        self.tops, self.slices, self.spares = np.array(tops), np.array(slices), np.array(spares)


@lru_cache(maxsize=4)
def _classes(percent: int, power: int) -> _Classes:
    return _Classes(percent, 1 << power)


def slice_keys(grams: np.ndarray, starts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all slices of all sets, under the set's own size class and the one below, with the set's number."""
    sizes = np.diff(starts)
    classes = _classes(percent, max(10, int(sizes.max(initial=1)).bit_length() + 1))
    own_class = np.searchsorted(classes.tops, sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    keys, owners = [], []
    for below in (0, 1):
        scheme = own_class - below
        slices = np.where((sizes > 0) & (scheme >= 0), classes.slices[np.maximum(scheme, 0)], 0)
        first = np.append(0, np.cumsum(slices))
        used = slices[owner] > 0
        elements, element_owner = grams[used], owner[used]
        at = first[element_owner] + (mix(elements) % slices[element_owner].astype(np.uint64)).astype(np.int64)
        content = np.zeros(first[-1], np.uint64)
        np.add.at(content, at, mix(elements ^ np.uint64(0x5DEECE66D)))
        set_of = np.repeat(np.arange(len(sizes)), slices)
        empty = np.bincount(at, minlength=first[-1]) == 0
        many_empty = np.bincount(set_of, weights=empty, minlength=len(sizes)) > classes.spares[np.maximum(scheme, 0)]
        position = np.arange(first[-1]) - first[set_of]
        key = mix(content ^ mix((scheme[set_of] * (1 << 32) + position).astype(np.uint64) + np.uint64(1)))
        kept = ~empty | many_empty[set_of]
        keys.append(key[kept])
        owners.append(set_of[kept])
    return np.concatenate(keys), np.concatenate(owners)


#: Elements that a task remembers as known to be shared.
REMEMBERED = 1 << 20
_ALONE, _SHARED, _ANSWER = 0, 1, 2


def _short(grams: np.ndarray) -> np.ndarray:
    """Half of each hash; the bucket tells more. Chance matches only let a set stay."""
    return (grams >> np.uint64(32)).astype(np.uint32)


def _shared_elements(documents: DataFrame, words: int, buckets: int) -> DataFrame:
    """``doc, n_shared``: for every document at least the number of its n-grams that others have too.

    What several texts of a block share is answered at once and sent on without
    them, so an n-gram that very many documents have stays small in the exchange.
    Rows without an id are counted together under -1.
    """

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = np.zeros(0, np.uint64)
        for batch in batches:
            ids = batch["doc_id"].fill_null(-1).to_numpy()
            for first, end, data, borders in text_blocks(batch["text"]):
                grams, starts = shingle_sets(data, borders, words)
                docs = np.repeat(ids[first:end], np.diff(starts))
                order = np.argsort(grams)
                again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
                shared = np.zeros(len(grams), bool)
                shared[order[again]] = shared[order[again + 1]] = True
                known = exchange.contains(told, grams)
                new = np.unique(grams[shared & ~known])
                told = np.union1d(told, new) if len(told) < REMEMBERED else new
                alone, answered = ~(shared | known), docs[shared | known]
                yield exchange.deal(exchange.bucket_of(grams[alone], buckets), _short(grams[alone]), doc=docs[alone], kind=_ALONE)
                yield exchange.deal(exchange.bucket_of(new, buckets), _short(new), kind=_SHARED)
                yield exchange.deal(exchange.bucket_of(answered, buckets), None, doc=answered, kind=_ANSWER)

    def answer(table: pa.Table) -> pa.Table:
        key, _, doc = exchange.received(table, _ALONE, np.uint32)
        order = np.sort(key.astype(np.uint64) << np.uint64(32) | np.arange(len(key), dtype=np.uint64))
        key, doc = order >> np.uint64(32), doc[(order & np.uint64(0xFFFFFFFF)).astype(np.int64)]
        shared = exchange.contains(np.unique(exchange.received(table, _SHARED, np.uint32)[0]), key)
        again = np.flatnonzero(key[1:] == key[:-1])
        shared[again] = shared[again + 1] = True
        doc = np.sort(doc[shared])
        found = pa.Table.from_batches([exchange.deal(exchange.bucket_of(doc, buckets), None, doc=doc, kind=_ANSWER)])
        return pa.concat_tables([found, table.filter(pc.equal(table["kind"], _ANSWER)).cast(found.schema)])

    def count(table: pa.Table) -> pa.Table:
        doc, n_shared = np.unique(exchange.received(table, _ANSWER)[2], return_counts=True)
        return pa.table({"doc": doc, "n_shared": n_shared})

    answers = documents.mapInArrow(offer, exchange.PACKED).groupBy("bucket").applyInArrow(answer, exchange.PACKED)
    return answers.groupBy("bucket").applyInArrow(count, "doc long, n_shared long")


def _meetings(key: np.ndarray, node: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of a block's smallest node and each other node, for all blocks of all lists."""
    order = np.lexsort((node, size, key))
    key, node, size = key[order], node[order], size[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (size[:-1] * 100 < size[1:] * percent)
    block = np.cumsum(new) - 1
    least = np.minimum.reduceat(node, np.flatnonzero(new)) if len(node) else node
    pairs = np.stack([node, least[block]], axis=1) if len(node) else np.zeros((0, 2), np.uint64)
    return np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)


class _Sets:
    """Sets of one cluster as codes, with overlaps computed for all at once."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.size = np.array([len(x) for x in sets])
        self.start = np.append(0, np.cumsum(self.size))
        distinct, self.code = np.unique(np.concatenate(sets), return_inverse=True)
        self.mark = np.zeros(len(distinct), bool)

    def codes(self, i: int) -> np.ndarray:
        return self.code[self.start[i] : self.start[i + 1]]

    def index(self, rows: np.ndarray) -> np.ndarray:
        """List the rows that have each code; returns how many these are."""
        codes = np.concatenate([self.codes(i) for i in rows])
        self.listed = np.repeat(rows, self.size[rows])[np.argsort(codes, kind="stable")]
        counts = np.bincount(codes, minlength=len(self.mark))
        self.list_start = np.append(0, np.cumsum(counts))
        return counts

    def overlaps_of(self, i: int) -> np.ndarray:
        """How many codes of row ``i`` every indexed row has; only the lists of these codes are read."""
        first, end = self.list_start[self.codes(i)], self.list_start[self.codes(i) + 1]
        last = np.cumsum(end - first)
        at = np.repeat(end - last, end - first) + np.arange(last[-1])
        return np.bincount(self.listed[at], minlength=len(self.size))

    def overlaps(self, marked: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How many of the marked codes each of the rows has."""
        self.mark[marked] = True
        sizes = self.size[rows]
        ends = np.cumsum(sizes)
        at = np.repeat(self.start[rows] - (ends - sizes), sizes) + np.arange(ends[-1])
        hits = np.add.reduceat(self.mark[self.code[at]].astype(np.int64), ends - sizes)
        self.mark[marked] = False
        return hits


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label of every non-empty set; sets linked directly or through others share one."""
    own, label = _Sets(sets), np.arange(len(sets))

    def join(i: int, others: np.ndarray) -> None:
        merged = np.unique(np.append(label[others], label[i]))
        label[np.isin(label, merged)] = merged[0]

    todo, indexed, central = np.arange(len(sets)), 2 * len(sets), np.zeros(len(sets), np.int64)
    while len(todo) > 1:
        if 2 * len(todo) <= indexed:  # the lists shrink with the sets that are left
            indexed = len(todo)
            usual = np.flatnonzero(own.index(todo) * 2 > len(todo))
            central[todo] = 2 * own.overlaps(usual, todo) - own.size[todo]
        # The set nearest to what most sets have answers first.
        first = todo[np.argmax(central[todo])]
        todo = todo[todo != first]
        common = own.overlaps_of(first)[todo]
        union = own.size[todo] + own.size[first] - common
        linked = common * 100 >= union * percent
        join(first, todo[linked])
        differences = own.size[todo] + own.size[first] - 2 * common
        _derive(own, first, todo[linked], todo[~linked], differences[linked], differences[~linked], percent, label, join)
        todo = todo[~linked]
    return label


def _derive(own, first, linked, others, linked_differ, others_differ, percent, label, join) -> None:
    """Links between sets similar to ``first`` and the others, from their differences to it."""
    if not len(linked) or not len(others):
        return
    most = (own.size[others] + own.size[linked].max()) * (100 - percent) // (100 + percent)
    for i, differ in zip(others[others_differ - linked_differ.max() <= most], others_differ[others_differ - linked_differ.max() <= most], strict=True):
        # Two sets differ by at least the difference of their differences to a third.
        near = linked[(differ - linked_differ) * (100 + percent) <= (own.size[i] + own.size[linked]) * (100 - percent)]
        near = near[label[near] != label[i]]
        if len(near):
            common = own.overlaps(own.codes(i), near)
            hit = near[common * 100 >= (own.size[near] + own.size[i] - common) * percent]
            if len(hit):
                join(i, hit)


#: About so many sets of a divided cluster go to each of its parts.
_EVERYWHERE = 16


def _unpacked(table: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(own, np.uint64) for own in table["grams"].to_pylist()]


def _link_in_parts(texts: DataFrame, clusters: DataFrame, percent: int, task_shingles: int) -> DataFrame:
    """``node, component_id`` for clusters that are too large for one task.

    ``texts`` has ``cluster, node, first_id, grams`` and ``clusters`` the number
    of sets and of all their shingles. The sets are dealt to parts and linked
    there; a few go to every part, so that groups of different parts grow
    together. Most near copies then are in one component. Only the sets outside
    the largest one are compared with all parts, so any two sets that are not
    linked yet meet in some task.
    """

    def groups(table: pa.Table) -> pa.Table:
        node = table["node"].to_numpy()
        return pa.table({"a": node, "b": node[similar_groups(_unpacked(table), percent)]})

    def linked(places: Column, rows: DataFrame) -> DataFrame:
        dealt = rows.select("cluster", "node", "grams", F.explode(places).alias("place"))
        return dealt.groupBy("cluster", "place").applyInArrow(groups, "a long, b long").filter("a != b")

    def numbers(count: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)

    def place(part: Column, chunk: Column) -> Column:
        return F.struct(part.alias("part"), chunk.alias("chunk"))

    zero = F.lit(0).cast("long")
    parts = clusters.select("cluster", "n_sets", F.ceil(F.col("n_shingles") / task_shingles).alias("parts"))
    texts = texts.join(F.broadcast(parts), "cluster").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    everywhere = F.pmod(F.xxhash64("node", F.lit("everywhere")), "n_sets") < _EVERYWHERE
    own_parts = F.when(everywhere, numbers("parts")).otherwise(F.array("part"))
    edges = linked(F.transform(own_parts, lambda part: place(part, zero)), texts).checkpoint()

    # Sets without any link are components of their own.
    component = F.coalesce("component", "node").alias("component")
    sizes = texts.select("cluster", "node", (F.octet_length("grams") / 8).alias("size"))
    sizes = sizes.join(connected_components(edges), "node", "left").select("cluster", "node", "size", component).checkpoint()
    totals = sizes.groupBy("cluster", "component").agg(F.sum("size").alias("size"))
    largest = totals.groupBy("cluster").agg(F.max(F.struct("size", "component"))["component"].alias("largest"))
    outside = sizes.join(F.broadcast(largest), "cluster").filter("component != largest")
    chunks = outside.groupBy("cluster").agg(F.ceil(F.sum("size") / task_shingles).alias("chunks"))
    rows = texts.join(F.broadcast(chunks), "cluster").join(outside.select("node", F.lit(True).alias("outside")), "node", "left")
    chunk = F.pmod(F.xxhash64("node", F.lit("chunk")), "chunks")
    as_member = F.transform(numbers("chunks"), lambda other: place(F.col("part"), other))
    as_guest = F.transform(F.array_remove(numbers("parts"), F.col("part")), lambda part: place(part, chunk))
    edges = edges.union(linked(F.when(F.col("outside"), F.concat(as_member, as_guest)).otherwise(as_member), rows))

    named = texts.select("node", "first_id").join(connected_components(edges), "node", "left").select("node", "first_id", component)
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return named.join(smallest, "component").select("node", "component_id")


def find_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, task_shingles: int = 1 << 21) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents linked by similar sets of word n-grams.

    Two documents link when the intersection of their sets of ``words``-word
    n-grams is at least ``percent`` percent of the union, words being runs
    without ASCII white space with A-Z in lower case. ``component_id`` is the
    smallest ``doc_id`` reachable by links. Texts that are null or without words
    have no n-grams and link with nothing. Rows with a null id keep a null
    component unless they link. Copies count as one set from the start.
    Clusters of more than ``task_shingles`` shingles are linked in several tasks.
    Needs a checkpoint folder.
    """
    spark = documents.sparkSession
    buckets = exchange.bucket_count(spark)
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, borders in text_blocks(batch["text"]):
                grams, starts = shingle_sets(data, borders, words)
                columns = [batch["doc_id"][first:end], pa.array(np.diff(starts)), pa.array(_identity(grams, starts).view(np.int64))]
                yield pa.record_batch(columns, names=["doc_id", "n_shingles", "node"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task are indexed once
        for batch in batches:
            for _, _, data, borders in text_blocks(batch["text"]):
                grams, starts = shingle_sets(data, borders, words)
                node = _identity(grams, starts)
                key, owner = slice_keys(grams, starts, percent)
                fresh = np.array([x not in seen and not seen.add(x) for x in node.tolist()], bool)
                key, owner = key[fresh[owner]], owner[fresh[owner]]
                yield exchange.deal(exchange.bucket_of(key, buckets), key, node[owner], np.diff(starts)[owner])

    def meet(table: pa.Table) -> pa.Table:
        pairs = _meetings(*exchange.received(table), percent)
        return exchange.table([exchange.deal(exchange.bucket_of(mix(pairs[:, 0]) ^ pairs[:, 1], buckets // 4), pairs[:, 0], pairs[:, 1])])

    def distinct(table: pa.Table) -> pa.Table:
        """Similar sets meet in many lists; each pair is told once."""
        pairs = np.unique(np.stack(exchange.received(table)[:2], axis=1), axis=0).view(np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, borders in text_blocks(batch["text"]):
                grams, starts = shingle_sets(data, borders, words)
                sets = [grams[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
                told = [batch[name][first:end] for name in ("cluster", "node", "doc_id")]
                found = pa.record_batch([*told, pa.array(sets, pa.binary())], names=["cluster", "node", "first_id", "grams"])
                yield found.filter(pa.array(_identity(grams, starts).view(np.int64) == told[1].to_numpy()))

    def link(table: pa.Table) -> pa.Table:
        label, first_id = similar_groups(_unpacked(table), percent), table["first_id"].to_numpy()
        smallest = np.full(len(label), np.iinfo(np.int64).max)
        np.minimum.at(smallest, label, first_id)  # all sets of a component are here
        return pa.table({"node": table["node"], "component_id": smallest[label]})

    described = source.mapInArrow(describe, "doc_id long, n_shingles long, node long").checkpoint()
    sets = described.filter(F.col("n_shingles") > 0).groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles")
    )
    shared = _shared_elements(source, words, buckets)
    likely = sets.join(shared, F.col("first_id") == F.col("doc")).filter(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)
    candidates = with_ids(source, likely.select(F.col("first_id").alias("doc_id")).distinct().checkpoint())
    meetings = candidates.mapInArrow(index, exchange.PACKED).groupBy("bucket").applyInArrow(meet, exchange.PACKED)
    clusters = connected_components(meetings.groupBy("bucket").applyInArrow(distinct, "a long, b long"))
    members = clusters.join(sets, "node").select("node", F.col("component").alias("cluster"), F.col("first_id").alias("doc_id"), "n_shingles").checkpoint()
    large = members.groupBy("cluster").agg(F.count("*").alias("n_sets"), F.sum("n_shingles").alias("n_shingles"))
    large = large.filter(F.col("n_shingles") > task_shingles).checkpoint()
    # One text for each set; a repeated id may bring others, which the set's number tells apart.
    texts = with_ids(source, members.drop("n_shingles")).mapInArrow(contents, "cluster long, node long, first_id long, grams binary").dropDuplicates(["node"])
    divided = not large.isEmpty()
    if divided:
        texts = texts.checkpoint()
    whole = texts.join(F.broadcast(large), "cluster", "left_anti") if divided else texts
    linked = whole.groupBy("cluster").applyInArrow(link, "node long, component_id long")
    if divided:
        linked = linked.union(_link_in_parts(texts, large, percent, task_shingles))
    by_node = sets.join(linked, "node", "left").select("node", F.coalesce("component_id", "first_id").alias("component_id"))
    return described.join(by_node, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
