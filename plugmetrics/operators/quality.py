"""Data-quality reports over the readings table.

The feed re-sends readings (exact copies sharing an id), delivers some hours
late, and carries nulls, NaN, infinities and unknown property codes. These
reports find and count such rows without changing the readings themselves.

Deduplication is an aggregate on ``id``. Nearly all ids are different, so rows are
first dealt by id to as many tasks as the table needs; each then keeps its share only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plugmetrics.functions.time import epoch_day
from plugmetrics.operators.spread import tasks_for
from plugmetrics.schema import HOUSEHOLD_METER, LOAD, READING_COLUMNS, WORK

# Id blocks for the arrival-order scan of late_readings: each block is one
# window partition, so a block bounds the rows one task orders.
ID_BLOCK = 1 << 20


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct id, all seven columns (copies are identical)."""
    return readings.select(*READING_COLUMNS).repartition(tasks_for(readings), "id").dropDuplicates(["id"])


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Ids received more than once, with their house and number of copies."""
    return (
        readings.select("id", "house_id")
        .repartition(tasks_for(readings), "id")
        .groupBy("id")
        .agg(F.first("house_id").alias("house_id"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def invalid_values(readings: DataFrame) -> DataFrame:
    """Rows no load or energy query can use, counted per house and first reason."""
    v = F.col("value")
    reason = (
        F.when(~F.col("property").isin(WORK, LOAD), "unknown_property")
        .when(v.isNull(), "null_value")
        .when(F.isnan(v), "nan_value")
        .when(F.abs(v) == F.lit(float("inf")), "infinite_value")
    )
    return (
        readings.select("house_id", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .groupBy("house_id", "reason")
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def timestamp_ties(readings: DataFrame) -> DataFrame:
    """Meters that sent two or more different work readings for one second."""
    return (
        readings.filter(F.col("property") == WORK)
        .groupBy(*HOUSEHOLD_METER, "ts")
        .agg(
            F.count_distinct("id").alias("readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(F.col("readings") >= 2)
    )


def meter_inventory(readings: DataFrame) -> DataFrame:
    """First and last second heard and reading counts by kind, per physical meter."""
    v = F.col("value")
    unusable = v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
    p = F.col("property")
    return (
        dedupe_readings(readings)
        .groupBy(*HOUSEHOLD_METER)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count(F.when(p == LOAD, 1)).alias("load_readings"),
            F.count(F.when(p == WORK, 1)).alias("work_readings"),
            F.count(F.when(~p.isin(WORK, LOAD), 1)).alias("other_readings"),
            F.count(F.when(unusable, 1)).alias("unusable"),
        )
    )


def plug_id_collisions(readings: DataFrame) -> DataFrame:
    """Plug ids that several households of one house share."""
    return (
        readings.groupBy("house_id", "plug_id")
        .agg(
            F.count_distinct("household_id").alias("households"),
            F.count(F.lit(1)).alias("readings"),
        )
        .filter(F.col("households") >= 2)
    )


def daily_reading_counts(readings: DataFrame) -> DataFrame:
    """Rows per house and UTC day by kind, and the number of meters heard."""
    p = F.col("property")
    return (
        readings.withColumn("day", epoch_day("ts"))
        .groupBy("house_id", "day")
        .agg(
            F.count(F.when(p == LOAD, 1)).alias("load_readings"),
            F.count(F.when(p == WORK, 1)).alias("work_readings"),
            F.count(F.when(~p.isin(WORK, LOAD), 1)).alias("other_readings"),
            F.count_distinct("household_id", "plug_id").alias("meters"),
        )
    )


def approx_distinct_readings(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct ids per house and day, without deduplicating.

    The sketches merge map-side, so the cost does not depend on how often an id
    was re-sent; ``rsd`` is the relative standard deviation of the estimate.
    At 0.01 a sketch is 16384 registers (about 12 KB per group): the standard
    error is near 0.8%, and for small groups, where one register collision
    already costs several percent, collisions stay rare. Aggregation buffers
    spill like any hash aggregate when a task holds many groups.
    """
    return (
        readings.withColumn("day", epoch_day("ts"))
        .groupBy("house_id", "day")
        .agg(F.approx_count_distinct("id", rsd).alias("distinct_ids"))
    )


def late_readings(readings: DataFrame, allowed_delay: int = 3600, id_block: int = ID_BLOCK) -> DataFrame:
    """Readings whose ts is more than ``allowed_delay`` below the largest earlier ts.

    "Earlier" is arrival order, ascending id; copies of an id count once. The
    running maximum over all smaller ids is computed in two levels so that no
    task scans the whole table: ids are cut into blocks of ``id_block``; a
    small per-block maximum gives, by a prefix maximum over blocks, the largest
    ts before each block, and a window inside each block adds the rows before
    the reading in the same block.
    """
    rows = (
        readings.groupBy("id")
        .agg(F.first("ts").alias("ts"), F.first("house_id").alias("house_id"))
        .withColumn("block", F.expr(f"id div {int(id_block)}"))
    )
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per id block: at most max(id) / id_block rows in this window.
    blocks = (
        rows.groupBy("block")
        .agg(F.max("ts").alias("block_max"))
        .withColumn("prior_max", F.max("block_max").over(before))
        .select("block", "prior_max")
    )
    in_block = Window.partitionBy("block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("block_prior", F.max("ts").over(in_block)).join(blocks, "block")
    max_seen = F.greatest("block_prior", "prior_max")
    return (
        seen.withColumn("max_seen_ts", max_seen)
        .filter(F.col("max_seen_ts").isNotNull() & (F.col("ts") < F.col("max_seen_ts") - allowed_delay))
        .select("id", "ts", "house_id", "max_seen_ts", (F.col("max_seen_ts") - F.col("ts")).alias("delay"))
    )


# Reference SQL (DuckDB) for the data-quality reports.

DEDUPE_READINGS_SQL = """
SELECT DISTINCT id, ts, value, property, plug_id, household_id, house_id FROM plug_readings
"""

DUPLICATE_READINGS_SQL = """
SELECT id, any_value(house_id) AS house_id, count(*) AS copies FROM plug_readings
GROUP BY id HAVING count(*) >= 2
"""

INVALID_VALUES_SQL = """
SELECT house_id, reason, count(*) AS readings FROM (
  SELECT house_id, CASE WHEN property NOT IN (0, 1) THEN 'unknown_property'
                        WHEN value IS NULL THEN 'null_value'
                        WHEN isnan(value) THEN 'nan_value'
                        WHEN isinf(value) THEN 'infinite_value' END AS reason
  FROM plug_readings)
WHERE reason IS NOT NULL GROUP BY ALL
"""

TIMESTAMP_TIES_SQL = """
SELECT house_id, household_id, plug_id, ts, count(DISTINCT id) AS readings,
       min(value) AS min_value, max(value) AS max_value
FROM plug_readings WHERE property = 0 GROUP BY ALL HAVING count(DISTINCT id) >= 2
"""

METER_INVENTORY_SQL = f"""
SELECT house_id, household_id, plug_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE property = 1) AS load_readings,
       count(*) FILTER (WHERE property = 0) AS work_readings,
       count(*) FILTER (WHERE property NOT IN (0, 1)) AS other_readings,
       count(*) FILTER (WHERE value IS NULL OR isnan(value) OR isinf(value)) AS unusable
FROM ({DEDUPE_READINGS_SQL}) GROUP BY ALL
"""

PLUG_ID_COLLISIONS_SQL = """
SELECT house_id, plug_id, count(DISTINCT household_id) AS households, count(*) AS readings
FROM plug_readings GROUP BY ALL HAVING count(DISTINCT household_id) >= 2
"""

DAILY_READING_COUNTS_SQL = """
SELECT house_id, CAST(ts // 86400 AS INTEGER) AS day,
       count(*) FILTER (WHERE property = 1) AS load_readings,
       count(*) FILTER (WHERE property = 0) AS work_readings,
       count(*) FILTER (WHERE property NOT IN (0, 1)) AS other_readings,
       count(DISTINCT (household_id, plug_id)) AS meters
FROM plug_readings GROUP BY ALL
"""

LATE_READINGS_SQL = """
SELECT id, ts, house_id, max_seen_ts, max_seen_ts - ts AS delay FROM (
  SELECT id, ts, house_id,
         max(ts) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ts
  FROM (SELECT DISTINCT id, ts, house_id FROM plug_readings))
WHERE ts < max_seen_ts - 3600
"""
