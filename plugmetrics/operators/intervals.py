"""Reports on the time between readings: hourly energy, sustained and standby load.

A reading says something about a stretch of time: a counter step happened since the
previous reading, and a load holds until the next one. These stretches are cut at clock
hours (or days), so that each piece belongs to one hour, and summed there. Meters are
``(house_id, household_id, plug_id)``. The previous reading comes from the hourly
windows of :mod:`plugmetrics.operators.sequence`, so a meter's history may be of any
length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugmetrics.functions.time import SECONDS_PER_DAY
from plugmetrics.functions.values import is_usable
from plugmetrics.operators.sequence import BUCKET, stitch_previous, time_bucket
from plugmetrics.schema import HOUSEHOLD_METER, LOAD, WORK

HOUR = 3600
#: A load holds until the meter's next reading, but no longer than this; then it is unknown.
MAX_HOLD = 21600
JOULES_PER_KWH = 3_600_000
NIGHT_HOURS = 6
STANDBY_WATTS = 5.0


def _with_previous(readings: DataFrame, property_: int, value: Column) -> DataFrame:
    """One ``value`` for each second of a meter, with the ``prev_ts`` and ``prev_value`` before it."""
    rows = readings.filter((F.col("property") == property_) & is_usable("value"))
    rows = rows.groupBy(*HOUSEHOLD_METER, "ts").agg(value.alias("value")).withColumn(BUCKET, time_bucket("ts"))
    return stitch_previous(rows, HOUSEHOLD_METER, "ts", ["ts", "value"]).drop(BUCKET)


def split_at(rows: DataFrame, start: Column, end: Column, width: int, last: Column | None = None) -> DataFrame:
    """Cut each row's seconds from ``start`` up to ``end`` at multiples of ``width``.

    Adds ``span``, the number of the stretch of ``width`` seconds, and ``seconds``, how many
    lie in it. The last span is that of the final second, or of ``last``.
    """
    last = end - 1 if last is None else last
    spans = F.sequence(time_bucket(start, width), time_bucket(last, width))
    span_start = F.col("span") * width
    overlap = F.least(end, span_start + width) - F.greatest(start, span_start)
    return rows.withColumn("span", F.explode(spans)).withColumn("seconds", overlap)


def _hourly_energy(readings: DataFrame) -> DataFrame:
    """Energy, readings and seconds between readings of every meter and hour number ``span``."""
    steps = _with_previous(readings, WORK, F.min("value"))
    step = F.when(F.col("value") < F.col("prev_value"), F.col("value")).otherwise(F.col("value") - F.col("prev_value"))
    steps = steps.withColumn("step", step).withColumn("since", F.coalesce("prev_ts", "ts"))
    # A reading's own hour belongs to its row even if the reading opens it.
    cut = split_at(steps, F.col("since"), F.col("ts"), HOUR, last=F.col("ts"))
    share = F.when(F.col("seconds") > 0, F.col("step") * F.col("seconds") / (F.col("ts") - F.col("since"))).otherwise(0.0)
    return cut.groupBy(*HOUSEHOLD_METER, "span").agg(
        F.sum(share).alias("energy"),
        F.count(F.when(F.col("span") == time_bucket("ts", HOUR), 1)).alias("readings"),
        F.sum("seconds").alias("seconds"),
    )


def hourly_meter_energy(readings: DataFrame) -> DataFrame:
    """Energy of every meter in each clock hour from its first to its last counter reading, without gaps.

    A counter step is spread evenly over the seconds since the previous reading, so the
    hours add up to all the meter used. A counter that fell started again from zero. Of
    several values for one second the smallest counts. ``readings`` is 0 where an hour is
    wholly estimated.
    """
    return _hourly_energy(readings).select(*HOUSEHOLD_METER, (F.col("span") * HOUR).alias("hour_start"), "energy", "readings")


def load_intervals(readings: DataFrame, max_hold: int = MAX_HOLD) -> DataFrame:
    """Known loads as a step function: ``start``, ``end`` (exclusive) and ``load`` in watts of every meter.

    Of several values for one second that of the largest id counts.
    """
    rows = _with_previous(readings, LOAD, F.max_by("value", "id"))
    known = rows.filter(F.col("ts") - F.col("prev_ts") <= max_hold)
    return known.select(*HOUSEHOLD_METER, F.col("prev_ts").alias("start"), F.col("ts").alias("end"), F.col("prev_value").alias("load"))


def hourly_meter_load(readings: DataFrame, max_hold: int = MAX_HOLD) -> DataFrame:
    """Load times seconds (``joules``) and known ``seconds`` of every meter and hour number ``span``."""
    cut = split_at(load_intervals(readings, max_hold), F.col("start"), F.col("end"), HOUR)
    return cut.groupBy(*HOUSEHOLD_METER, "span").agg(
        F.sum(F.col("load") * F.col("seconds")).alias("joules"), F.sum("seconds").alias("seconds")
    )


def hourly_house_load(readings: DataFrame, max_hold: int = MAX_HOLD) -> DataFrame:
    """Mean load of every house and hour number ``span``: the sum over its meters with any known load."""
    return hourly_meter_load(readings, max_hold).groupBy("house_id", "span").agg(F.sum(F.col("joules") / F.col("seconds")).alias("load"))


def house_baseload(readings: DataFrame, night_hours: int = NIGHT_HOURS) -> DataFrame:
    """The lowest hourly load of every house and night (from midnight UTC), and how many of its hours are known."""
    day_hours = SECONDS_PER_DAY // HOUR
    night = hourly_house_load(readings).filter(F.pmod("span", F.lit(day_hours)) < night_hours)
    day = F.floor(F.col("span") / day_hours).cast("int")
    return night.groupBy("house_id", day.alias("day")).agg(F.min("load").alias("baseload"), F.count("*").cast("int").alias("hours"))


def plug_standby_energy(readings: DataFrame, standby_watts: float = STANDBY_WATTS) -> DataFrame:
    """Energy in kWh and seconds of every meter and UTC day during which its load was at most ``standby_watts``."""
    low = load_intervals(readings).filter(F.col("load") <= standby_watts)
    cut = split_at(low, F.col("start"), F.col("end"), SECONDS_PER_DAY)
    return cut.groupBy(*HOUSEHOLD_METER, F.col("span").cast("int").alias("day")).agg(
        (F.sum(F.col("load") * F.col("seconds")) / JOULES_PER_KWH).alias("standby_energy"), F.sum("seconds").alias("standby_seconds")
    )


def meter_cross_check(readings: DataFrame) -> DataFrame:
    """Energy by counter and by load of every meter, over the hours that both cover from end to end."""
    counted = _hourly_energy(readings).filter(F.col("seconds") == HOUR).select(*HOUSEHOLD_METER, "span", "energy")
    measured = hourly_meter_load(readings).filter(F.col("seconds") == HOUR).select(*HOUSEHOLD_METER, "span", "joules")
    sums = (
        counted.join(measured, [*HOUSEHOLD_METER, "span"])
        .groupBy(*HOUSEHOLD_METER)
        .agg(
            F.count("*").alias("hours"),
            F.sum("energy").alias("counter_energy"),
            (F.sum("joules") / JOULES_PER_KWH).alias("load_energy"),
        )
    )
    return sums.withColumn("difference", F.col("counter_energy") - F.col("load_energy"))


def house_load_prediction(readings: DataFrame, ahead: int = 2) -> DataFrame:
    """Each house's load ``ahead`` hours from a known one: the mean of it and of the usual load at that hour.

    The usual load is the median of all earlier days' loads at the same hour of the day;
    nothing later is used. ``actual_load`` is null where it is not known (yet).
    """
    loads = hourly_house_load(readings)
    # One row an hour that is known, to be predicted, or both.
    now = loads.select("house_id", "span", F.col("load").alias("actual_load"), F.lit(None).cast("double").alias("present"))
    later = loads.select("house_id", (F.col("span") + ahead).alias("span"), F.lit(None).cast("double"), F.col("load"))
    hours = now.union(later).groupBy("house_id", "span").agg(F.max("actual_load").alias("actual_load"), F.max("present").alias("present"))
    same_hour = Window.partitionBy("house_id", F.pmod("span", F.lit(24))).orderBy("span")
    history = F.percentile("actual_load", F.lit(0.5)).over(same_hour.rowsBetween(Window.unboundedPreceding, -1))
    return (
        hours.withColumn("history", history)
        .filter(F.col("present").isNotNull() & F.col("history").isNotNull())
        .select(
            "house_id",
            (F.col("span") * HOUR).alias("hour_start"),
            ((F.col("present") + F.col("history")) / 2).alias("predicted_load"),
            "actual_load",
        )
    )


# Reference SQL (DuckDB): the same reports with windows over whole meters.

_COUNTER_STEPS_SQL = """
SELECT *, lag(ts) OVER m AS since,
       CASE WHEN value < lag(value) OVER m THEN value ELSE value - lag(value) OVER m END AS step
FROM (SELECT house_id, household_id, plug_id, ts, min(value) AS value FROM plug_readings
      WHERE property = 0 AND value IS NOT NULL AND isfinite(value) GROUP BY ALL)
WINDOW m AS (PARTITION BY house_id, household_id, plug_id ORDER BY ts)
"""

HOURLY_METER_ENERGY_SQL = f"""
WITH s AS ({_COUNTER_STEPS_SQL}), h AS (
  SELECT *, unnest(range(coalesce(since, ts) // 3600, ts // 3600 + 1)) * 3600 AS hour_start FROM s)
SELECT house_id, household_id, plug_id, hour_start,
       sum(coalesce(step * greatest(0, least(ts, hour_start + 3600) - greatest(since, hour_start)) / (ts - since), 0)) AS energy,
       count(*) FILTER (WHERE ts // 3600 * 3600 = hour_start) AS readings
FROM h GROUP BY ALL
"""

_LOAD_INTERVALS_SQL = """
SELECT * FROM (
  SELECT house_id, household_id, plug_id, value AS load, ts AS a,
         lead(ts) OVER (PARTITION BY house_id, household_id, plug_id ORDER BY ts) AS b
  FROM (SELECT house_id, household_id, plug_id, ts, arg_max(value, id) AS value FROM plug_readings
        WHERE property = 1 AND value IS NOT NULL AND isfinite(value) GROUP BY ALL))
WHERE b - a <= 21600
"""

_METER_HOURS_SQL = f"""
SELECT house_id, household_id, plug_id, hour, sum(load * seconds) AS joules, sum(seconds) AS seconds
FROM (SELECT *, least(b, hour * 3600 + 3600) - greatest(a, hour * 3600) AS seconds
      FROM (SELECT *, unnest(range(a // 3600, (b - 1) // 3600 + 1)) AS hour FROM ({_LOAD_INTERVALS_SQL})))
GROUP BY ALL
"""

_HOUSE_HOURS_SQL = f"SELECT house_id, hour, sum(joules / seconds) AS load FROM ({_METER_HOURS_SQL}) GROUP BY ALL"

HOUSE_BASELOAD_SQL = f"""
SELECT house_id, CAST(hour // 24 AS INTEGER) AS day, min(load) AS baseload, CAST(count(*) AS INTEGER) AS hours
FROM ({_HOUSE_HOURS_SQL}) WHERE hour % 24 < 6 GROUP BY ALL
"""

PLUG_STANDBY_ENERGY_SQL = f"""
SELECT house_id, household_id, plug_id, CAST(day AS INTEGER) AS day, sum(load * seconds) / 3600000 AS standby_energy,
       CAST(sum(seconds) AS BIGINT) AS standby_seconds
FROM (SELECT *, least(b, day * 86400 + 86400) - greatest(a, day * 86400) AS seconds
      FROM (SELECT *, unnest(range(a // 86400, (b - 1) // 86400 + 1)) AS day FROM ({_LOAD_INTERVALS_SQL}) WHERE load <= 5))
GROUP BY house_id, household_id, plug_id, day
"""

METER_CROSS_CHECK_SQL = f"""
WITH bounds AS (SELECT house_id, household_id, plug_id, min(ts) AS first_ts, max(ts) AS last_ts
                FROM ({_COUNTER_STEPS_SQL}) GROUP BY ALL)
SELECT house_id, household_id, plug_id, count(*) AS hours, sum(energy) AS counter_energy,
       sum(joules) / 3600000 AS load_energy, sum(energy) - sum(joules) / 3600000 AS difference
FROM ({HOURLY_METER_ENERGY_SQL}) JOIN ({_METER_HOURS_SQL}) m USING (house_id, household_id, plug_id)
JOIN bounds USING (house_id, household_id, plug_id)
WHERE hour_start = hour * 3600 AND seconds = 3600 AND first_ts <= hour_start AND hour_start + 3600 <= last_ts
GROUP BY ALL
"""

HOUSE_LOAD_PREDICTION_SQL = f"""
WITH h AS ({_HOUSE_HOURS_SQL})
SELECT p.house_id, (p.hour + 2) * 3600 AS hour_start, (p.load + median(e.load)) / 2 AS predicted_load,
       any_value(n.load) AS actual_load
FROM h p JOIN h e ON e.house_id = p.house_id AND e.hour < p.hour + 2 AND (p.hour + 2 - e.hour) % 24 = 0
LEFT JOIN h n ON n.house_id = p.house_id AND n.hour = p.hour + 2
GROUP BY p.house_id, p.hour, p.load
"""
