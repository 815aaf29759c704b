"""Work-counter cells: one meter in one six-hour slot of one UTC day.

A cell's energy is the counter value of its latest reading minus that of its
earliest reading, ordered by ``(ts, id)``. A single reading gives zero; a
counter reset (or two households' plugs merged under one meter key) gives a
negative energy, which is kept. Use between one cell's last reading and the
next cell's first reading is not counted.

All first/last values come out of one hash aggregate per cell, keyed by an
``(ts, id)`` order key packed into one decimal, so the readings are shuffled once
and combined map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmetrics.functions.time import PEAK_SLOTS, WEEKEND_DAYS, day_of_week, epoch_day, is_peak, time_slot
from plugmetrics.functions.values import is_usable, order_key, order_key_ts
from plugmetrics.operators.sequence import BUCKET, stitch_previous, time_bucket
from plugmetrics.schema import PLUG_METER, WORK


def work_readings(readings: DataFrame) -> DataFrame:
    """Usable work-counter readings: property 0 with a non-null, finite value."""
    return readings.filter((F.col("property") == WORK) & is_usable("value"))


def with_buckets(df: DataFrame, slot_hours: int = 6) -> DataFrame:
    """Add the UTC ``day`` and ``slot`` of ``ts``."""
    return df.withColumn("day", epoch_day("ts")).withColumn("slot", time_slot("ts", slot_hours))


def time_buckets(readings: DataFrame, slot_hours: int = 6) -> DataFrame:
    """Every reading with its UTC day, slot, weekday (1 = Sunday) and tariff class."""
    day = epoch_day("ts")
    slot = time_slot("ts", slot_hours)
    return readings.select(
        "id",
        "ts",
        day.alias("day"),
        slot.alias("slot"),
        day_of_week(day).alias("day_of_week"),
        is_peak(slot, day).alias("is_peak"),
    )


def cell_bounds(readings: DataFrame, meter_keys=PLUG_METER, slot_hours: int = 6) -> DataFrame:
    """Per cell: ``first_key``/``first_value``, ``last_key``/``last_value`` and ``readings_count``.

    The keys are packed ``(ts, id)`` order keys; :func:`cell_table` decodes them.
    """
    key = order_key("ts", "id")
    return (
        with_buckets(work_readings(readings), slot_hours)
        .withColumn("k", key)
        .groupBy(*meter_keys, "day", "slot")
        .agg(
            F.min("k").alias("first_key"),
            F.min_by("value", "k").alias("first_value"),
            F.max("k").alias("last_key"),
            F.max_by("value", "k").alias("last_value"),
            F.count(F.lit(1)).alias("readings_count"),
        )
    )


def cell_table(
    readings: DataFrame,
    meter_keys=PLUG_METER,
    slot_hours: int = 6,
    peak_slots=PEAK_SLOTS,
    weekend_days=WEEKEND_DAYS,
) -> DataFrame:
    """Cells with opening and closing readings, energy, reading count and tariff class.

    A cell is peak when its slot is in ``peak_slots`` and its weekday (1 =
    Sunday) is not in ``weekend_days``.
    """
    b = cell_bounds(readings, meter_keys, slot_hours)
    return b.select(
        *meter_keys,
        "day",
        "slot",
        order_key_ts("first_key").alias("first_ts"),
        "first_value",
        order_key_ts("last_key").alias("last_ts"),
        "last_value",
        (F.col("last_value") - F.col("first_value")).alias("energy"),
        "readings_count",
        is_peak("slot", "day", peak_slots, weekend_days).alias("is_peak"),
    )


def first_reading(readings: DataFrame, meter_keys=PLUG_METER) -> DataFrame:
    """Opening counter value (earliest ``(ts, id)``) of each cell."""
    return cell_table(readings, meter_keys).select(*meter_keys, "day", "slot", "first_ts", "first_value")


def last_reading(readings: DataFrame, meter_keys=PLUG_METER) -> DataFrame:
    """Closing counter value (latest ``(ts, id)``) of each cell."""
    return cell_table(readings, meter_keys).select(*meter_keys, "day", "slot", "last_ts", "last_value")


def plug_slot_energy(
    readings: DataFrame, meter_keys=PLUG_METER, peak_slots=PEAK_SLOTS, weekend_days=WEEKEND_DAYS
) -> DataFrame:
    """Energy, reading count and tariff class of every cell."""
    return cell_table(readings, meter_keys, peak_slots=peak_slots, weekend_days=weekend_days).select(
        *meter_keys, "day", "slot", "energy", "readings_count", "is_peak"
    )


def filter_tariff(cells: DataFrame, peak: bool = True) -> DataFrame:
    """Cells of one tariff class (``is_peak == peak``)."""
    return cells.filter(F.col("is_peak") == F.lit(peak))


def house_counter_bounds(readings: DataFrame, meter_keys=PLUG_METER) -> DataFrame:
    """Per house, day and slot: summed opening and closing values of its cells."""
    return (
        cell_table(readings, meter_keys)
        .groupBy("house_id", "day", "slot")
        .agg(
            F.sum("first_value").alias("opening"),
            F.sum("last_value").alias("closing"),
            F.count(F.lit(1)).alias("plugs"),
        )
    )


def reset_aware_plug_energy(
    readings: DataFrame, slot_hours: int = 6, bucket_seconds: int = 3600
) -> DataFrame:
    """Cell energy that treats a falling counter as a restart from zero.

    Meters are ``(house_id, household_id, plug_id)`` and copies of one id count
    once. Within a cell, ordered by ``(ts, id)``, each reading after the first
    adds ``value - previous`` when that is not negative and ``value`` itself
    otherwise. The previous reading comes from a window per cell and time
    bucket, stitched across buckets (see :mod:`plugmetrics.operators.sequence`),
    so a cell with very many readings is ordered in many tasks.
    """
    cell = ["house_id", "household_id", "plug_id", "day", "slot"]
    rows = with_buckets(work_readings(readings), slot_hours).select(*cell, "ts", "value", order_key("ts", "id").alias("k"))
    rows = rows.withColumn(BUCKET, time_bucket("ts", bucket_seconds))
    seq = stitch_previous(rows, cell, "k", ["value", "k"])
    diff = F.col("value") - F.col("prev_value")
    steps = (
        # A re-sent copy sorts right after its original and adds nothing.
        seq.filter(F.col("prev_k").isNull() | (F.col("prev_k") != F.col("k")))
        .select(
            *cell,
            F.when(F.col("prev_value").isNull(), F.lit(0.0))
            .when(diff >= 0, diff)
            .otherwise(F.col("value"))
            .alias("step"),
            (F.col("prev_value").isNotNull() & (diff < 0)).cast("int").alias("reset"),
        )
    )
    return steps.groupBy(*cell).agg(F.sum("step").alias("energy"), F.sum("reset").cast("int").alias("resets"))


# Reference SQL (DuckDB) for the cell table and the reports read from it.

CELL_TABLE_SQL = """
WITH w AS (
  SELECT house_id, plug_id, CAST(ts // 86400 AS INTEGER) AS day,
         CAST((ts % 86400) // 21600 AS INTEGER) AS slot, ts, value,
         CAST(ts AS HUGEINT) * 4294967296 + id AS k
  FROM plug_readings WHERE property = 0 AND value IS NOT NULL AND isfinite(value)
)
SELECT house_id, plug_id, day, slot,
       arg_min(ts, k) AS first_ts, arg_min(value, k) AS first_value,
       arg_max(ts, k) AS last_ts, arg_max(value, k) AS last_value,
       arg_max(value, k) - arg_min(value, k) AS energy, count(*) AS readings_count,
       slot IN (1, 2) AND isodow(DATE '1970-01-01' + day) <= 5 AS is_peak
FROM w GROUP BY house_id, plug_id, day, slot
"""

FIRST_READING_SQL = f"SELECT house_id, plug_id, day, slot, first_ts, first_value FROM ({CELL_TABLE_SQL})"

LAST_READING_SQL = f"SELECT house_id, plug_id, day, slot, last_ts, last_value FROM ({CELL_TABLE_SQL})"

PLUG_SLOT_ENERGY_SQL = f"""
SELECT house_id, plug_id, day, slot, energy, readings_count, is_peak FROM ({CELL_TABLE_SQL})
"""

FILTER_TARIFF_SQL = f"""
SELECT house_id, plug_id, day, slot, energy FROM ({CELL_TABLE_SQL}) WHERE is_peak
"""

HOUSE_COUNTER_BOUNDS_SQL = f"""
SELECT house_id, day, slot, sum(first_value) AS opening, sum(last_value) AS closing, count(*) AS plugs
FROM ({CELL_TABLE_SQL}) GROUP BY house_id, day, slot
"""

TIME_BUCKETS_SQL = """
SELECT id, ts, CAST(ts // 86400 AS INTEGER) AS day, CAST((ts % 86400) // 21600 AS INTEGER) AS slot,
       CAST(dayofweek(DATE '1970-01-01' + CAST(ts // 86400 AS INTEGER)) + 1 AS INTEGER) AS day_of_week,
       (ts % 86400) // 21600 IN (1, 2)
         AND isodow(DATE '1970-01-01' + CAST(ts // 86400 AS INTEGER)) <= 5 AS is_peak
FROM plug_readings
"""

RESET_AWARE_PLUG_ENERGY_SQL = """
WITH d AS (
  SELECT DISTINCT id, ts, value, house_id, household_id, plug_id FROM plug_readings
  WHERE property = 0 AND value IS NOT NULL AND isfinite(value)
), s AS (
  SELECT house_id, household_id, plug_id, CAST(ts // 86400 AS INTEGER) AS day,
         CAST((ts % 86400) // 21600 AS INTEGER) AS slot, value,
         lag(value) OVER (PARTITION BY house_id, household_id, plug_id, ts // 86400, (ts % 86400) // 21600
                          ORDER BY ts, id) AS prev
  FROM d
)
SELECT house_id, household_id, plug_id, day, slot,
       sum(CASE WHEN prev IS NULL THEN 0.0 WHEN value - prev >= 0 THEN value - prev ELSE value END) AS energy,
       CAST(count(*) FILTER (WHERE prev IS NOT NULL AND value - prev < 0) AS INTEGER) AS resets
FROM s GROUP BY ALL
"""
