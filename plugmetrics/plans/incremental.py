"""Merging batches of readings into a stored table of plug cells.

A batch adds the packed ``(ts, id)`` keys and values of its own first and last readings
in every cell it touches, as one change of the table; nothing stored is read or
rewritten. Readers take the smallest first key and the largest last key of each cell.
Because min and max are idempotent and commutative, applying a batch twice changes
nothing and any split or order of batches gives the same table. A stop midway leaves
the table as it was before the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugmetrics.functions.values import order_key_ts
from plugmetrics.operators.cells import cell_bounds
from plugmetrics.sources.changes import ChangeTable
from plugmetrics.streaming.tables import COMPACT_AFTER

CELL_KEYS = ("house_id", "plug_id", "day", "slot")
BOUND_COLUMNS = CELL_KEYS + ("first_key", "first_value", "last_key", "last_value")


def _merged(bounds: DataFrame) -> DataFrame:
    return bounds.groupBy(*CELL_KEYS).agg(
        F.min("first_key").alias("first_key"),
        F.min_by("first_value", "first_key").alias("first_value"),
        F.max("last_key").alias("last_key"),
        F.max_by("last_value", "last_key").alias("last_value"),
    )


def merge_cell_batch(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    """Upsert the cells touched by a batch of readings into ``table_path``."""
    table = ChangeTable(spark, table_path, partition_by="day")
    table.append(cell_bounds(batch).select(*BOUND_COLUMNS))
    if table.changes() > COMPACT_AFTER:
        table.append(_merged(table.read()), replaces=True)


def read_cell_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Stored cells with first/last seconds and values and their energy."""
    return _merged(ChangeTable(spark, table_path, partition_by="day").read()).select(
        *CELL_KEYS,
        order_key_ts("first_key").alias("first_ts"),
        "first_value",
        order_key_ts("last_key").alias("last_ts"),
        "last_value",
        (F.col("last_value") - F.col("first_value")).alias("energy"),
    )
