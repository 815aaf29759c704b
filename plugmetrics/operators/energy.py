"""House energy per slot and day, and the statistics built on it.

Everything here starts from the cell table of :mod:`plugmetrics.operators.cells`.
A house's energy in one slot of one day is the sum of its cells' energies there;
since a difference of sums is a sum of differences, this equals summed closing
values minus summed opening values without a join. Statistics over days count
only the days that have data: a missing day is not a zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plugmetrics.functions.time import week_start
from plugmetrics.operators.cells import RESET_AWARE_PLUG_ENERGY_SQL, cell_table, reset_aware_plug_energy
from plugmetrics.schema import HOUSEHOLD_METER, PLUG_METER


def house_slot_energy_from_cells(cells: DataFrame) -> DataFrame:
    """``(house_id, day, slot, energy)`` summed over a house's cells."""
    return cells.groupBy("house_id", "day", "slot").agg(F.sum("energy").alias("energy"))


def house_slot_energy(readings: DataFrame, meter_keys=PLUG_METER, slot_hours: int = 6) -> DataFrame:
    """Energy each house used in each slot of each day."""
    return house_slot_energy_from_cells(cell_table(readings, meter_keys, slot_hours))


def slot_stats_from_daily(daily: DataFrame) -> DataFrame:
    """Mean and sample deviation over days per ``(house_id, slot)``; null deviation for one day."""
    return daily.groupBy("house_id", "slot").agg(
        F.avg("energy").alias("mean_energy"),
        F.stddev_samp("energy").alias("stddev_energy"),
    )


def slot_energy_stats(readings: DataFrame, meter_keys=PLUG_METER, slot_hours: int = 6) -> DataFrame:
    """Mean and sample standard deviation over days of each house's slot energy."""
    return slot_stats_from_daily(house_slot_energy(readings, meter_keys, slot_hours))


def household_slot_energy_stats(readings: DataFrame) -> DataFrame:
    """:func:`slot_energy_stats` with meters keyed by house, household and plug."""
    return slot_energy_stats(readings, HOUSEHOLD_METER)


def slot_energy_mean(readings: DataFrame) -> DataFrame:
    """Mean over the days present of a house's slot energy, with the number of days."""
    return (
        house_slot_energy(readings)
        .groupBy("house_id", "slot")
        .agg(F.avg("energy").alias("mean_energy"), F.count(F.lit(1)).alias("days"))
    )


def slot_energy_stddev(readings: DataFrame) -> DataFrame:
    """Sample standard deviation over days of a house's slot energy (null for one day)."""
    return (
        house_slot_energy(readings)
        .groupBy("house_id", "slot")
        .agg(F.stddev_samp("energy").alias("stddev_energy"))
    )


def slot_deviation(readings: DataFrame) -> DataFrame:
    """Each house-day energy with its slot mean and squared deviation from it.

    The mean is a window aggregate over ``(house_id, slot)``; its input is one
    row per house, day and slot, so a partition holds at most the days of one
    house slot.
    """
    w = Window.partitionBy("house_id", "slot")
    return (
        house_slot_energy(readings)
        .withColumn("mean_energy", F.avg("energy").over(w))
        .withColumn("squared_deviation", F.pow(F.col("energy") - F.col("mean_energy"), 2))
        .select("house_id", "day", "slot", "energy", "mean_energy", "squared_deviation")
    )


def reset_aware_slot_energy_stats(readings: DataFrame) -> DataFrame:
    """Slot energy statistics from reset-aware cells of physical meters.

    Meters are keyed by house, household and plug, and a falling counter counts
    as a restart, so no cell is negative; otherwise as :func:`slot_energy_stats`.
    """
    daily = house_slot_energy_from_cells(reset_aware_plug_energy(readings))
    return slot_stats_from_daily(daily)


def daily_house_energy(readings: DataFrame) -> DataFrame:
    """Energy per house and UTC day, with the number of slots that had data."""
    return (
        house_slot_energy(readings)
        .groupBy("house_id", "day")
        .agg(F.sum("energy").alias("energy"), F.count(F.lit(1)).cast("int").alias("slots"))
    )


def cumulative_house_energy(readings: DataFrame) -> DataFrame:
    """Running total of a house's daily energy by ascending day."""
    w = Window.partitionBy("house_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        daily_house_energy(readings)
        .select("house_id", "day", "energy")
        .withColumn("running_energy", F.sum("energy").over(w))
    )


def weekly_tariff_energy(readings: DataFrame) -> DataFrame:
    """Energy and cell count per house, week (starting Monday) and tariff class."""
    return (
        cell_table(readings)
        .withColumn("week_start", week_start("day"))
        .groupBy("house_id", "week_start", "is_peak")
        .agg(F.sum("energy").alias("energy"), F.count(F.lit(1)).alias("cells"))
    )


def peak_share(readings: DataFrame) -> DataFrame:
    """Share of a house's summed cell energy that falls in peak cells."""
    sums = cell_table(readings).groupBy("house_id").agg(
        F.sum(F.when(F.col("is_peak"), F.col("energy")).otherwise(0.0)).alias("peak_energy"),
        F.sum(F.when(~F.col("is_peak"), F.col("energy")).otherwise(0.0)).alias("offpeak_energy"),
    )
    total = F.col("peak_energy") + F.col("offpeak_energy")
    return sums.withColumn(
        "peak_share", F.when(total != 0, F.col("peak_energy") / total)
    )


def plug_energy_rank(readings: DataFrame, n: int = 3) -> DataFrame:
    """Each house's ``n`` meters with the largest total cell energy."""
    totals = cell_table(readings).groupBy("house_id", "plug_id").agg(
        F.sum("energy").alias("total_energy")
    )
    w = Window.partitionBy("house_id").orderBy(F.desc("total_energy"), F.asc("plug_id"))
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("house_id", "rank", "plug_id", "total_energy")
    )


def energy_rollup(readings: DataFrame) -> DataFrame:
    """Reset-aware energy and cell counts by plug, household, house and overall.

    One ``rollup`` computes the four levels in a single aggregate; the grouping
    id names the level of each row.
    """
    cells = reset_aware_plug_energy(readings)
    level = (
        F.when(F.grouping_id() == 0, "plug")
        .when(F.grouping_id() == 1, "household")
        .when(F.grouping_id() == 3, "house")
        .otherwise("total")
    )
    return (
        cells.rollup("house_id", "household_id", "plug_id")
        .agg(F.sum("energy").alias("energy"), F.count(F.lit(1)).alias("cells"), level.alias("level"))
        .select("level", "house_id", "household_id", "plug_id", "energy", "cells")
    )


# Reference SQL (DuckDB) for the energy reports.

def _cells_sql(meter: str) -> str:
    return f"""
WITH w AS (
  SELECT {meter}, CAST(ts // 86400 AS INTEGER) AS day,
         CAST((ts % 86400) // 21600 AS INTEGER) AS slot, value,
         CAST(ts AS HUGEINT) * 4294967296 + id AS k
  FROM plug_readings WHERE property = 0 AND value IS NOT NULL AND isfinite(value)
)
SELECT {meter}, day, slot, arg_max(value, k) - arg_min(value, k) AS energy,
       slot IN (1, 2) AND isodow(DATE '1970-01-01' + day) <= 5 AS is_peak
FROM w GROUP BY ALL
"""


PLUG_CELLS_SQL = _cells_sql("house_id, plug_id")
HOUSEHOLD_CELLS_SQL = _cells_sql("house_id, household_id, plug_id")

HOUSE_SLOT_ENERGY_SQL = f"""
SELECT house_id, day, slot, sum(energy) AS energy FROM ({PLUG_CELLS_SQL}) GROUP BY ALL
"""

SLOT_ENERGY_STATS_SQL = f"""
SELECT house_id, slot, avg(energy) AS mean_energy, stddev_samp(energy) AS stddev_energy
FROM ({HOUSE_SLOT_ENERGY_SQL}) GROUP BY ALL
"""

SLOT_ENERGY_MEAN_SQL = f"""
SELECT house_id, slot, avg(energy) AS mean_energy, count(*) AS days
FROM ({HOUSE_SLOT_ENERGY_SQL}) GROUP BY ALL
"""

SLOT_ENERGY_STDDEV_SQL = f"""
SELECT house_id, slot, stddev_samp(energy) AS stddev_energy FROM ({HOUSE_SLOT_ENERGY_SQL}) GROUP BY ALL
"""

SLOT_DEVIATION_SQL = f"""
SELECT house_id, day, slot, energy, mean_energy, (energy - mean_energy) ^ 2 AS squared_deviation
FROM (SELECT *, avg(energy) OVER (PARTITION BY house_id, slot) AS mean_energy
      FROM ({HOUSE_SLOT_ENERGY_SQL}))
"""

HOUSEHOLD_SLOT_ENERGY_STATS_SQL = f"""
SELECT house_id, slot, avg(energy) AS mean_energy, stddev_samp(energy) AS stddev_energy
FROM (SELECT house_id, day, slot, sum(energy) AS energy FROM ({HOUSEHOLD_CELLS_SQL}) GROUP BY ALL)
GROUP BY ALL
"""

DAILY_HOUSE_ENERGY_SQL = f"""
SELECT house_id, day, sum(energy) AS energy, CAST(count(*) AS INTEGER) AS slots
FROM ({HOUSE_SLOT_ENERGY_SQL}) GROUP BY ALL
"""

CUMULATIVE_HOUSE_ENERGY_SQL = f"""
SELECT house_id, day, energy,
       sum(energy) OVER (PARTITION BY house_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS running_energy
FROM ({DAILY_HOUSE_ENERGY_SQL})
"""

WEEKLY_TARIFF_ENERGY_SQL = f"""
SELECT house_id, DATE '1970-01-01' + (day - (day + 3) % 7) AS week_start, is_peak,
       sum(energy) AS energy, count(*) AS cells
FROM ({PLUG_CELLS_SQL}) GROUP BY ALL
"""

PEAK_SHARE_SQL = f"""
SELECT house_id, peak_energy, offpeak_energy,
       CASE WHEN peak_energy + offpeak_energy <> 0 THEN peak_energy / (peak_energy + offpeak_energy) END AS peak_share
FROM (SELECT house_id, sum(CASE WHEN is_peak THEN energy ELSE 0 END) AS peak_energy,
             sum(CASE WHEN NOT is_peak THEN energy ELSE 0 END) AS offpeak_energy
      FROM ({PLUG_CELLS_SQL}) GROUP BY house_id)
"""

PLUG_ENERGY_RANK_SQL = f"""
SELECT house_id, CAST(rank AS INTEGER) AS rank, plug_id, total_energy FROM (
  SELECT house_id, plug_id, total_energy,
         row_number() OVER (PARTITION BY house_id ORDER BY total_energy DESC, plug_id) AS rank
  FROM (SELECT house_id, plug_id, sum(energy) AS total_energy FROM ({PLUG_CELLS_SQL}) GROUP BY ALL))
WHERE rank <= 3
"""

RESET_AWARE_SLOT_ENERGY_STATS_SQL = """
WITH d AS (
  SELECT DISTINCT id, ts, value, house_id, household_id, plug_id FROM plug_readings
  WHERE property = 0 AND value IS NOT NULL AND isfinite(value)
), s AS (
  SELECT house_id, CAST(ts // 86400 AS INTEGER) AS day, CAST((ts % 86400) // 21600 AS INTEGER) AS slot, value,
         lag(value) OVER (PARTITION BY house_id, household_id, plug_id, ts // 86400, (ts % 86400) // 21600
                          ORDER BY ts, id) AS prev
  FROM d
), h AS (
  SELECT house_id, day, slot,
         sum(CASE WHEN prev IS NULL THEN 0.0 WHEN value - prev >= 0 THEN value - prev ELSE value END) AS energy
  FROM s GROUP BY ALL
)
SELECT house_id, slot, avg(energy) AS mean_energy, stddev_samp(energy) AS stddev_energy FROM h GROUP BY ALL
"""

ENERGY_ROLLUP_SQL = f"""
SELECT CASE grouping(house_id, household_id, plug_id) WHEN 0 THEN 'plug' WHEN 1 THEN 'household'
            WHEN 3 THEN 'house' ELSE 'total' END AS level,
       house_id, household_id, plug_id, sum(energy) AS energy, count(*) AS cells
FROM ({RESET_AWARE_PLUG_ENERGY_SQL}) GROUP BY ROLLUP (house_id, household_id, plug_id)
"""
