"""Spreading rows over tasks, so that one task's share does not grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows for one task, about: what an aggregate keeps for them takes a few hundred megabytes at most.
TASK_ROWS = 1_000_000


def tasks_for(rows: DataFrame) -> int:
    """How many tasks share the rows: one for every million, and at least one for each core."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // TASK_ROWS + 1)
