"""Exchange of 64-bit keys between tasks, many keys to a row.

A task deals its keys to buckets and sends each bucket one row of packed arrays.
Spark then shuffles a few large rows instead of one for every key. The number of
buckets follows ``spark.sql.shuffle.partitions``, so that a bucket's share stays
small when that setting fits the data.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from plugmetrics.llm.arrays import mix

PACKED = "bucket int, kind int, key binary, other binary, doc binary"
_SCHEMA = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), *((name, pa.binary()) for name in ("key", "other", "doc"))])


def bucket_count(spark: SparkSession) -> int:
    """Two buckets for every shuffle partition, to even out their sizes."""
    return 2 * max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of every key; integer ids may be given as they are."""
    return (mix(keys.astype(np.uint64, copy=False)) % np.uint64(buckets)).astype(np.uint32)


def deal(buckets: np.ndarray, key: np.ndarray | None, other: np.ndarray | None = None, doc: np.ndarray | None = None, kind: int = 0) -> pa.RecordBatch:
    """One packed row for every bucket that has keys. Documents are kept as differences, in as few bytes as these need."""
    order = np.argsort(buckets, kind="stable")
    own, first = np.unique(buckets[order], return_index=True)
    cuts = np.append(first, len(order))

    def packed(values: np.ndarray | None, write: Callable[[np.ndarray], bytes] = np.ndarray.tobytes) -> list[bytes]:
        if values is None:
            return [b""] * len(own)
        values = values[order]
        return [write(values[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    columns = [own.astype(np.int32), np.full(len(own), kind, np.int32), packed(key), packed(other), packed(doc, _differences)]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA, strict=True)], schema=_SCHEMA)


def table(dealt: list[pa.RecordBatch]) -> pa.Table:
    """Packed rows of several calls of :func:`deal` as one table."""
    return pa.Table.from_batches(dealt, schema=_SCHEMA)


def _differences(values: np.ndarray) -> bytes:
    """Differences of integers, led by a byte that tells their width."""
    steps = np.diff(values.astype(np.int64, copy=False), prepend=np.int64(0))
    kind = next(kind for kind in "bhiq" if (steps == steps.astype(kind)).all())
    return kind.encode() + steps.astype(kind).tobytes()


def received(table: pa.Table, kind: int = 0, key_type: type = np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, their companions and their documents from all packed rows of a kind."""
    rows = [row for row in zip(*(table[name].to_pylist() for name in ("kind", "key", "other", "doc")), strict=True) if row[0] == kind]
    key, other = (np.frombuffer(b"".join(row[i] for row in rows), of) for i, of in ((1, key_type), (2, np.uint64)))
    docs = [np.cumsum(np.frombuffer(row[3], chr(row[3][0]), offset=1), dtype=np.int64) for row in rows if row[3]]
    return key, other, np.concatenate(docs) if docs else np.zeros(0, np.int64)


def contains(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key is in a sorted array."""
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return sorted_keys[at] == keys
