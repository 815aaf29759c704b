"""Removal of long strings that an earlier document already has.

Prefix doubling names the string at a position by ranks of ever longer prefixes
and drops positions as soon as their string is unique. Here the lengths grow
from 20 bytes over runs of positions to the full threshold:

1. Every window of ``threshold`` bytes is represented by its smallest 20-byte
   string. Windows whose representative no other document has are unique.
2. Neighbouring windows with one representative form a run. Runs are ranked by
   representative and whole content; a run that a smaller document also has is
   repeated as a whole.
3. Only runs whose representative stands in differing surroundings go on to the
   last length, where every single window is ranked.

In each round Spark deals keys to tasks that sort them and rank documents; only
keys, never texts, are compared across documents. Equal strings get equal
64-bit keys.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmetrics.llm import exchange
from plugmetrics.llm.arrays import SubstringHashes, mix, text_blocks

#: Length of the strings that represent windows.
PREFIX = 20
#: Bytes of text handled at once, unless one document is longer.
BLOCK_BYTES = 2 << 20
REPEATED, OPEN, WINDOW = 1, 2, 3
RESULT = "doc_id long, text string, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
_NO_ID = np.iinfo(np.int64).max


class _Runs:
    """Runs of windows with one representative in concatenated texts."""

    def __init__(self, data: np.ndarray, borders: np.ndarray, docs: np.ndarray, threshold: int) -> None:
        self.threshold, self.hashes = threshold, SubstringHashes(data)
        smallest, width = self.hashes.windows(PREFIX), 1
        span = threshold - PREFIX + 1
        while width < span and len(smallest):
            step = min(width, span - width)
            smallest = np.minimum(smallest[:-step], smallest[step:])
            width += step
        lengths = np.diff(borders)
        count = np.maximum(lengths - threshold + 1, 0)  # windows that lie in one text
        inside = np.zeros(len(data) + 1, np.int8)
        np.add.at(inside, borders[:-1][count > 0], 1)
        np.add.at(inside, (borders[:-1] + count)[count > 0], -1)
        inside = np.cumsum(inside[: len(smallest)], dtype=np.int8).astype(bool)
        starts_here = np.zeros(len(smallest), bool)
        starts_here[borders[:-1][count > 0]] = True
        starts_here[1:] |= smallest[1:] != smallest[:-1]
        ends_here = np.append(starts_here[1:] | ~inside[1:], True) if len(smallest) else starts_here
        self.start = np.flatnonzero(starts_here & inside)
        self.length = np.flatnonzero(ends_here & inside) + 1 - self.start
        self.representative = smallest[self.start]
        self.doc = docs[np.searchsorted(borders, self.start, "right") - 1]

    def keep(self, chosen: np.ndarray) -> None:
        for name in ("start", "length", "representative", "doc"):
            setattr(self, name, getattr(self, name)[chosen])

    def content(self) -> np.ndarray:
        return self.hashes.between(self.start, self.start + self.length + self.threshold - 1)

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, key and document of every window of the chosen runs."""
        length = self.length[chosen]
        first = np.repeat(self.start[chosen] - (np.cumsum(length) - length), length)
        start = first + np.arange(length.sum())
        return start, self.hashes.between(start, start + self.threshold), np.repeat(self.doc[chosen], length)


def _own_key(key: np.ndarray, doc: np.ndarray, kind: int) -> np.ndarray:
    """A key that speaks of one document only."""
    return mix(key ^ mix(doc.astype(np.uint64) * np.uint64(4) + np.uint64(kind)))


def _blocks(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The documents of a bucket, a few megabytes at a time, as ids, one byte array and borders.

    Runs never cross documents, so blocks can be handled one by one. Work on a block takes
    many times its size.
    """
    unpack, docs = zstandard.ZstdDecompressor(), table["doc"].to_numpy()
    texts: list[bytes] = []
    first, size = 0, 0
    for i, packed in enumerate(table["text"].to_pylist(), 1):
        texts.append(unpack.decompress(packed))
        size += len(texts[-1])
        if size >= BLOCK_BYTES or i == len(docs):
            borders = np.append(0, np.cumsum([len(text) for text in texts], dtype=np.int64))
            yield docs[first:i], np.frombuffer(b"".join(texts), np.uint8), borders
            texts, first, size = [], i, 0


def _to_documents(keys: np.ndarray, docs: np.ndarray, buckets: int) -> pa.Table:
    return pa.Table.from_batches([exchange.deal(exchange.bucket_of(docs, buckets), keys)])


def remove_repeats(documents: DataFrame, threshold: int = 50, carry: Sequence[str] = ()) -> DataFrame:
    """Remove every byte inside a ``threshold``-byte string that also starts in a smaller document.

    ``documents`` has an integer ``doc_id`` and ``text``. Strings are judged on
    the input; matches never cross texts. Returns for each row ``doc_id``, the
    remaining ``text`` (without characters cut in half), the exact remaining
    bytes ``kept``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256``. Null texts are empty; a null id counts as larger than any
    other; rows with the same id never take from each other. The columns named in
    ``carry`` come along in a struct ``carried``.
    """
    if threshold < PREFIX:
        raise ValueError(f"threshold must be at least {PREFIX}")
    buckets = exchange.bucket_count(documents.sparkSession)
    own = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    carried = [F.struct(*carry).alias("carried")] if carry else []
    source = documents.select(own.alias("doc"), "text", *carried)
    carried_type = f", carried {source.schema['carried'].dataType.simpleString()}" if carry else ""

    def with_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1)  # texts take most of the shuffle
        for batch in batches:
            bucket = exchange.bucket_of(batch["doc"].to_numpy(), buckets).astype(np.int32)
            texts = pa.array([pack.compress((text or "").encode()) for text in batch["text"].to_pylist()], pa.binary())
            columns = {"bucket": pa.array(bucket), "doc": batch["doc"], "text": texts} | ({"carried": batch["carried"]} if carry else {})
            yield pa.record_batch(list(columns.values()), names=list(columns))

    def representatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch["doc"].to_numpy()
            for first, end, data, borders in text_blocks(batch["text"], BLOCK_BYTES):
                runs = _Runs(data, borders, docs[first:end], threshold)
                yield exchange.deal(exchange.bucket_of(runs.representative, buckets), runs.representative, doc=runs.doc)

    def shared(table: pa.Table) -> pa.Table:
        key, _, doc = exchange.received(table)
        order = np.lexsort((doc, key))
        key, doc = key[order], doc[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        last = np.append(first[1:], len(key)) - 1
        several = np.repeat(doc[first] != doc[last], last - first + 1)
        key, bucket = key[several], exchange.bucket_of(doc[several], buckets)
        once = np.unique(np.stack([bucket.astype(np.uint64), key]), axis=1) if len(key) else np.zeros((2, 0), np.uint64)
        return pa.Table.from_batches([exchange.deal(once[0].astype(np.uint32), once[1])])

    def runs_of(texts: pa.Table, answers: pa.Table) -> pa.Table:
        shared_keys, dealt = np.sort(exchange.received(answers)[0]), []
        for docs, data, borders in _blocks(texts):
            runs = _Runs(data, borders, docs, threshold)
            runs.keep(exchange.contains(shared_keys, runs.representative))
            runs.keep(np.argsort(runs.doc, kind="stable"))
            dealt.append(exchange.deal(exchange.bucket_of(runs.representative, buckets), runs.representative, runs.content(), runs.doc))
        return exchange.table(dealt)

    def judge_runs(table: pa.Table) -> pa.Table:
        key, content, doc = exchange.received(table)
        order = np.lexsort((doc, content, key))
        key, content, doc = key[order], content[order], doc[order]
        new_key = np.append(True, key[1:] != key[:-1])[: len(key)]
        new_run = new_key | np.append(True, content[1:] != content[:-1])[: len(key)]
        smallest = doc[np.flatnonzero(new_run)][np.cumsum(new_run) - 1] if len(key) else doc
        contents = np.bincount(np.cumsum(new_key) - 1, weights=new_run, minlength=1)[np.cumsum(new_key) - 1] if len(key) else doc
        repeated = doc > smallest
        still_open = ~repeated & (contents > 1)
        keys = np.concatenate([_own_key(content[repeated], doc[repeated], REPEATED), _own_key(content[still_open], doc[still_open], OPEN)])
        return _to_documents(keys, np.concatenate([doc[repeated], doc[still_open]]), buckets)

    def windows_of(texts: pa.Table, answers: pa.Table) -> pa.Table:
        told = np.sort(exchange.received(answers)[0])
        here = exchange.bucket_of(texts["doc"][:1].to_numpy(), buckets)[0] if len(texts) else 0
        dealt = [exchange.deal(np.full(len(told), here), told, kind=1)]
        for docs, data, borders in _blocks(texts):
            runs = _Runs(data, borders, docs, threshold)
            _, key, doc = runs.windows(exchange.contains(told, _own_key(runs.content(), runs.doc, OPEN)))
            order = np.argsort(doc, kind="stable")
            dealt.append(exchange.deal(exchange.bucket_of(key, buckets)[order], key[order], doc=doc[order]))
        return exchange.table(dealt)

    def judge_windows(table: pa.Table) -> pa.Table:
        key, _, doc = exchange.received(table)
        order = np.lexsort((doc, key))
        key, doc = key[order], doc[order]
        new = np.append(True, key[1:] != key[:-1])[: len(key)]
        repeated = doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1] if len(key) else np.zeros(0, bool)
        answers = _to_documents(_own_key(key[repeated], doc[repeated], WINDOW), doc[repeated], buckets)
        onward = table.filter(pc.equal(table["kind"], 1))
        return pa.concat_tables([answers, onward.cast(answers.schema)])

    def removed(texts: pa.Table, answers: pa.Table) -> pa.Table:
        told = np.sort(np.concatenate([exchange.received(answers, kind)[0] for kind in (0, 1)]))
        found = pa.concat_tables([_cut(np.zeros(0), np.zeros(0), np.zeros(1)), *(without(told, *block) for block in _blocks(texts))])
        return found.append_column("carried", texts["carried"]) if carry else found

    def without(told: np.ndarray, docs: np.ndarray, data: np.ndarray, borders: np.ndarray) -> pa.Table:
        runs = _Runs(data, borders, docs, threshold)
        content = runs.content()
        whole = exchange.contains(told, _own_key(content, runs.doc, REPEATED))
        start, key, doc = runs.windows(exchange.contains(told, _own_key(content, runs.doc, OPEN)))
        start = start[exchange.contains(told, _own_key(key, doc, WINDOW))]
        starts = np.concatenate([runs.start[whole], start])
        ends = np.concatenate([(runs.start + runs.length)[whole], start + 1]) + threshold - 1
        change = np.bincount(starts, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1)
        return _cut(docs, data, borders, np.cumsum(change)[: len(data)] > 0)

    texts = source.mapInArrow(with_bucket, f"bucket int, doc long, text binary{carried_type}").groupBy("bucket")
    candidates = source.select("doc", "text").mapInArrow(representatives, exchange.PACKED).groupBy("bucket").applyInArrow(shared, exchange.PACKED)
    runs = texts.cogroup(candidates.groupBy("bucket")).applyInArrow(runs_of, exchange.PACKED)
    told = runs.groupBy("bucket").applyInArrow(judge_runs, exchange.PACKED)
    windows = texts.cogroup(told.groupBy("bucket")).applyInArrow(windows_of, exchange.PACKED)
    answers = windows.groupBy("bucket").applyInArrow(judge_windows, exchange.PACKED)
    return texts.cogroup(answers.groupBy("bucket")).applyInArrow(removed, RESULT + carried_type)


def _cut(docs: np.ndarray, data: np.ndarray, borders: np.ndarray, gone: np.ndarray | None = None) -> pa.Table:
    rows = []
    for doc, a, b in zip(docs.tolist(), borders[:-1].tolist(), borders[1:].tolist(), strict=True):
        own = gone[a:b]
        kept = data[a:b][~own].tobytes()
        spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
        text = kept.decode("utf-8", "ignore")
        rows.append((None if doc == _NO_ID else doc, text, kept, b - a, int(own.sum()), spans, hashlib.sha256(kept).hexdigest()))
    names = ("doc_id", "text", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    types = (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string())
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(names)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
