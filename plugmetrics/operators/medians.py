"""Medians over sliding windows, found by narrowing down instead of sorting.

An hour's readings belong to every window that covers it. Readings are never copied
to each of their windows: values are counted by hour, and only the counts near a
window's middle are looked at more closely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugmetrics.operators.load import load_readings
from plugmetrics.operators.sequence import time_bucket
from plugmetrics.operators.spread import tasks_for
from plugmetrics.schema import HOUSEHOLD_METER

HOUR = 3600
WINDOW_HOURS = 24
#: Hours of windows that are sent to every task, about a century; a longer span is joined.
BROADCAST_HOURS = 1_000_000
#: Widths in watts to which a median is narrowed down before single values are compared.
NARROWING = (1.0, 0.001)


def distinct_loads(readings: DataFrame) -> DataFrame:
    """Usable load readings without re-sent copies, with the clock hour number ``hour``."""
    hour = time_bucket("ts", HOUR).alias("hour")
    loads = load_readings(readings).select("id", *HOUSEHOLD_METER, hour, "value")
    return loads.repartition(tasks_for(readings), "id").distinct()


def _windows_of(hour: Column, hours: int) -> Column:
    """The numbers of all hours at which a window ends that covers ``hour``."""
    return F.sequence(hour + 1, hour + hours)


def window_medians(loads: DataFrame, hours: int = WINDOW_HOURS) -> DataFrame:
    """``(end, median)``: the exact median of all loads in the ``hours`` before each full hour ``end``.

    The two middle ranks of a window are looked for among whole watts, then milliwatts,
    then single values. Each step counts only values inside the stretch found before.
    """
    counts = loads.groupBy("hour", "value").agg(F.count("*").alias("n"))
    sizes = (
        counts.groupBy("hour").agg(F.sum("n").alias("n"))
        .select(F.explode(_windows_of(F.col("hour"), hours)).alias("end"), "n")
        .groupBy("end").agg(F.sum("n").alias("n"))
    )
    middle = F.array(F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1)
    places = sizes.select("end", F.posexplode(middle).alias("side", "rank"))
    stretch = None
    for width in (*NARROWING, None):
        part = F.col("value") if width is None else F.floor(F.col("value") / width)
        cells = counts.groupBy("hour", *([] if stretch is None else [stretch.alias("stretch")]), part.alias("part"))
        cells = cells.agg(F.sum("n").alias("n"))
        covered = places.withColumn("hour", F.explode(F.sequence(F.col("end") - hours, F.col("end") - 1)))
        found = covered.join(cells, ["hour"] if stretch is None else ["hour", "stretch"])
        found = found.groupBy("end", "side", "rank", "part").agg(F.sum("n").alias("n"))
        upwards = Window.partitionBy("end", "side").orderBy("part")
        found = found.withColumn("upto", F.sum("n").over(upwards))
        found = found.filter((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank")))
        places = found.select("end", "side", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"), F.col("part").alias("stretch"))
        stretch = part
    return places.groupBy("end").agg((F.sum("stretch") / 2).alias("median"))


def high_load_plug_share(readings: DataFrame, hours: int = WINDOW_HOURS) -> DataFrame:
    """Per house and full hour, the share of plugs whose median load beats that of all plugs.

    Medians cover the ``hours`` before ``window_end``. A plug's own median is not needed: how
    many of its loads lie up to the overall median, and its two loads around it, tell on which
    side its median is. These can be merged, so every reading is read once for all its windows.
    Needs a checkpoint folder; the medians of all windows are kept there.
    """
    loads = distinct_loads(readings)
    medians = window_medians(loads, hours).checkpoint()
    by_hour = (
        medians.select(F.explode(F.sequence(F.col("end") - hours, F.col("end") - 1)).alias("hour"), "end", "median")
        .groupBy("hour").agg(F.map_from_entries(F.collect_list(F.struct("end", "median"))).alias("medians"))
    )
    limits = by_hour.select("hour", *(F.try_element_at("medians", F.col("hour") + i).alias(f"limit{i}") for i in range(1, hours + 1)))
    if medians.count() <= BROADCAST_HOURS:
        limits = F.broadcast(limits)
    value = F.col("value")
    sides = []
    for i in range(1, hours + 1):
        high = value > F.col(f"limit{i}")
        sides += [F.count(F.when(~high, 1)).alias(f"n{i}"), F.max(F.when(~high, value)).alias(f"low{i}"), F.min(F.when(high, value)).alias(f"high{i}")]
    # A meter's hour takes three figures for each window: a task keeps them for its own meters and hours only.
    by_meter = loads.repartition(tasks_for(readings), *HOUSEHOLD_METER, "hour")
    hourly = by_meter.join(limits, "hour").groupBy(*HOUSEHOLD_METER, "hour").agg(F.count("*").alias("n"), *sides)
    each = F.array(*(
        F.struct((F.col("hour") + i).alias("end"), F.col(f"n{i}").alias("below"), F.col(f"low{i}").alias("low"), F.col(f"high{i}").alias("high"))
        for i in range(1, hours + 1)
    ))
    plugs = (
        hourly.select(*HOUSEHOLD_METER, "n", F.inline(each))
        .groupBy(*HOUSEHOLD_METER, "end")
        .agg(F.sum("n").alias("n"), F.sum("below").alias("below"), F.max("low").alias("low"), F.min("high").alias("high"))
        .join(medians, "end")
    )
    split = (F.col("below") * 2 == F.col("n")) & ((F.col("low") + F.col("high")) / 2 > F.col("median"))
    is_high = (F.col("below") * 2 < F.col("n")) | split
    return (
        plugs.groupBy("house_id", (F.col("end") * HOUR).alias("window_end"))
        .agg(F.count("*").alias("plugs"), F.count(F.when(is_high, 1)).alias("high_plugs"))
        .withColumn("share", F.col("high_plugs") / F.col("plugs"))
    )


# Reference SQL (DuckDB): the same report with every window's readings side by side.

HIGH_LOAD_PLUG_SHARE_SQL = """
WITH r AS (
  SELECT DISTINCT id, house_id, household_id, plug_id, ts, value FROM plug_readings
  WHERE property = 1 AND value IS NOT NULL AND isfinite(value)),
w AS (SELECT *, unnest(range(ts // 3600 + 1, ts // 3600 + 25)) * 3600 AS window_end FROM r),
o AS (SELECT window_end, list_sort(list(value)) AS v FROM w GROUP BY ALL),
p AS (SELECT house_id, household_id, plug_id, window_end, list_sort(list(value)) AS v FROM w GROUP BY ALL),
m AS (
  SELECT p.house_id, p.window_end,
         (p.v[(len(p.v) + 1) // 2] + p.v[len(p.v) // 2 + 1]) / 2 > (o.v[(len(o.v) + 1) // 2] + o.v[len(o.v) // 2 + 1]) / 2 AS high
  FROM p JOIN o USING (window_end))
SELECT house_id, window_end, count(*) AS plugs, count(*) FILTER (WHERE high) AS high_plugs,
       count(*) FILTER (WHERE high) / count(*) AS share
FROM m GROUP BY ALL
"""
