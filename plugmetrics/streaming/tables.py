"""Keyed results of streaming jobs, stored as changes.

Each micro-batch adds the rows of the keys it changed as one change of a table
(:mod:`plugmetrics.sources.changes`); the newest row of a key counts. Nothing stored is
rewritten, a batch that stops midway leaves the table as it was, and a batch repeated
after a restart is recognised by its number. Once many changes have come together, the
newest rows are written as one.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugmetrics.sources.changes import ChangeTable

#: Changes that readers put together before they are written as one.
COMPACT_AFTER = 50


def touched(rows: DataFrame, partition_col: str = "day") -> list[int]:
    """Distinct partition values (days or hours) of a batch; bounded by the time span of the batch."""
    return [r[0] for r in rows.select(partition_col).distinct().collect()]


def upsert(table: ChangeTable, rows: DataFrame, keys, batch_id: int) -> None:
    """Insert or replace ``rows`` by ``keys``, once for each ``batch_id``."""
    if table.append(rows, name=f"batch {batch_id}") and table.changes() > COMPACT_AFTER:
        table.compact(keys)


def latest_in(table: ChangeTable, keys, partitions: list[int]) -> DataFrame:
    """The table's current rows in some of its partitions."""
    return table.latest(keys, table.read().filter(F.col(table.partition_by).isin(partitions)))


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start streaming queries with ``partitions`` state partitions.

    A stateful streaming query fixes its number of state partitions from
    ``spark.sql.shuffle.partitions`` when it first starts (the checkpoint keeps
    it), and adaptive execution does not coalesce them. Inside this block the
    setting is ``partitions``; a started query keeps its own copy of the
    session, so the previous value is restored on leaving.
    """
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)
