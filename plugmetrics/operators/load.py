"""Combined instantaneous load of houses.

A house's load at one second is the sum of the load readings of all its plugs
stamped with exactly that second. Readings one second apart are never combined
and nothing is carried forward, which matches how the meters report: plugs of a
house usually share a second. Re-sent copies are summed like any other row.

The house-second aggregate is the only wide step; everything after it works on
one row per house and second (or fewer), and all aggregates here are partial
(map-side) aggregates, so a house holding a large share of the rows is combined
on every executor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plugmetrics.functions.time import hour_of_day, time_slot
from plugmetrics.functions.values import is_usable
from plugmetrics.schema import LOAD

THRESHOLD = 350.0


def load_readings(readings: DataFrame) -> DataFrame:
    """Usable load readings: property 1 with a non-null, finite value."""
    return readings.filter((F.col("property") == LOAD) & is_usable("value"))


def house_load(readings: DataFrame) -> DataFrame:
    """``(house_id, ts, total_load, readings_count)``: one row per house and second."""
    return (
        load_readings(readings)
        .groupBy("house_id", "ts")
        .agg(F.sum("value").alias("total_load"), F.count(F.lit(1)).alias("readings_count"))
    )


def load_over_threshold(readings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Seconds at which a house's total load is at least ``threshold`` (inclusive)."""
    return (
        house_load(readings)
        .filter(F.col("total_load") >= F.lit(threshold))
        .select("house_id", "ts", "total_load")
    )


def peak_load_houses(readings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Houses whose total load ever reaches ``threshold``, with their largest total.

    The maximum of a house is the same whether or not the seconds below the
    threshold are kept, so the filter goes before the second aggregate and
    shrinks its input.
    """
    return (
        load_over_threshold(readings, threshold)
        .groupBy("house_id")
        .agg(F.max("total_load").alias("max_load"))
    )


def max_house_load(readings: DataFrame) -> DataFrame:
    """Largest total load of every house and the earliest second it occurred."""
    peak = F.max(F.struct("total_load", (-F.col("ts")).alias("before"))).alias("peak")
    return (
        house_load(readings)
        .groupBy("house_id")
        .agg(peak)
        .select("house_id", F.col("peak.total_load").alias("max_load"), (-F.col("peak.before")).alias("peak_ts"))
    )


def top_peak_houses(readings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` houses with the highest total load, ranked 1..n (ties by house_id)."""
    peaks = max_house_load(readings).select("house_id", "max_load")
    top = peaks.orderBy(F.desc("max_load"), F.asc("house_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("max_load"), F.asc("house_id")))
    return top.select(rank.cast("int").alias("rank"), "house_id", "max_load")


def slot_load_stats(readings: DataFrame, slot_hours: int = 6) -> DataFrame:
    """Mean and sample deviation of each house's total load per slot of the day."""
    return (
        house_load(readings)
        .withColumn("slot", time_slot("ts", slot_hours))
        .groupBy("house_id", "slot")
        .agg(
            F.avg("total_load").alias("mean_load"),
            F.stddev_samp("total_load").alias("stddev_load"),
        )
    )


def house_hourly_load_profile(readings: DataFrame) -> DataFrame:
    """Mean, maximum and count of a house's totals for each UTC hour of the day."""
    return (
        house_load(readings)
        .withColumn("hour", hour_of_day("ts"))
        .groupBy("house_id", "hour")
        .agg(
            F.avg("total_load").alias("mean_load"),
            F.max("total_load").alias("max_load"),
            F.count(F.lit(1)).alias("instants"),
        )
    )


def approx_load_quantiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile of each house's totals.

    ``percentile_approx`` keeps a mergeable sketch per house, so a large house
    is summarised on every executor and only sketches are shuffled. The rank
    error is at most ``n / accuracy`` (0.1% of a house's totals by default).
    """
    q = F.percentile_approx("total_load", [0.5, 0.95, 0.99], accuracy)
    return (
        house_load(readings)
        .groupBy("house_id")
        .agg(q.alias("q"))
        .select(
            "house_id",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p95"),
            F.col("q")[2].alias("p99"),
        )
    )


def standby_plugs(readings: DataFrame, standby_watts: float = 5.0) -> DataFrame:
    """Meters whose every usable load reading is at most ``standby_watts``."""
    return (
        load_readings(readings)
        .groupBy("house_id", "household_id", "plug_id")
        .agg(F.max("value").alias("max_load"), F.count(F.lit(1)).alias("readings"))
        .filter(F.col("max_load") <= F.lit(standby_watts))
    )


# Reference SQL (DuckDB, tables as views under their own names) stating what
# each report returns; the tests compare the Spark plans with it.

USABLE_LOAD_SQL = """
SELECT * FROM plug_readings
WHERE property = 1 AND value IS NOT NULL AND isfinite(value)
"""

HOUSE_LOAD_SQL = f"""
SELECT house_id, ts, sum(value) AS total_load, count(*) AS readings_count
FROM ({USABLE_LOAD_SQL}) GROUP BY house_id, ts
"""

LOAD_OVER_THRESHOLD_SQL = f"""
SELECT house_id, ts, total_load FROM ({HOUSE_LOAD_SQL}) WHERE total_load >= 350
"""

PEAK_LOAD_HOUSES_SQL = f"""
SELECT house_id, max(total_load) AS max_load
FROM ({LOAD_OVER_THRESHOLD_SQL}) GROUP BY house_id
"""

MAX_HOUSE_LOAD_SQL = f"""
WITH h AS ({HOUSE_LOAD_SQL}),
m AS (SELECT house_id, max(total_load) AS max_load FROM h GROUP BY house_id)
SELECT m.house_id, m.max_load, min(h.ts) AS peak_ts
FROM m JOIN h ON h.house_id = m.house_id AND h.total_load = m.max_load
GROUP BY m.house_id, m.max_load
"""

TOP_PEAK_HOUSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY max_load DESC, house_id) AS INTEGER) AS rank, house_id, max_load
FROM ({MAX_HOUSE_LOAD_SQL}) ORDER BY max_load DESC, house_id LIMIT 10
"""

SLOT_LOAD_STATS_SQL = f"""
SELECT house_id, CAST((ts % 86400) // 21600 AS INTEGER) AS slot,
       avg(total_load) AS mean_load, stddev_samp(total_load) AS stddev_load
FROM ({HOUSE_LOAD_SQL}) GROUP BY ALL
"""

HOUSE_HOURLY_LOAD_PROFILE_SQL = f"""
SELECT house_id, CAST((ts % 86400) // 3600 AS INTEGER) AS hour,
       avg(total_load) AS mean_load, max(total_load) AS max_load, count(*) AS instants
FROM ({HOUSE_LOAD_SQL}) GROUP BY ALL
"""

STANDBY_PLUGS_SQL = f"""
SELECT house_id, household_id, plug_id, max(value) AS max_load, count(*) AS readings
FROM ({USABLE_LOAD_SQL}) GROUP BY ALL HAVING max(value) <= 5
"""
