"""Peak versus off-peak energy per meter.

A meter's tariff mean is the average energy per six-hour cell (not per day) of
one tariff class. The gap is the peak mean minus the off-peak mean; meters that
lack either class are dropped rather than filled with zero. Both means come out
of one conditional aggregate, so no self-join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmetrics.functions.time import PEAK_SLOTS, WEEKEND_DAYS
from plugmetrics.operators.cells import cell_table
from plugmetrics.schema import HOUSEHOLD_METER, PLUG_METER


def tariff_mean(
    readings: DataFrame, meter_keys=PLUG_METER, peak_slots=PEAK_SLOTS, weekend_days=WEEKEND_DAYS
) -> DataFrame:
    """Mean energy per cell and number of cells per meter and tariff class."""
    return (
        cell_table(readings, meter_keys, peak_slots=peak_slots, weekend_days=weekend_days)
        .groupBy(*meter_keys, "is_peak")
        .agg(F.avg("energy").alias("mean_energy"), F.count(F.lit(1)).alias("cells"))
    )


def tariff_gap_from_cells(cells: DataFrame, meter_keys=PLUG_METER) -> DataFrame:
    """Peak mean, off-peak mean and their gap for meters having both classes."""
    peak = F.col("is_peak")
    return (
        cells.groupBy(*meter_keys)
        .agg(
            F.avg(F.when(peak, F.col("energy"))).alias("peak_mean"),
            F.avg(F.when(~peak, F.col("energy"))).alias("offpeak_mean"),
        )
        .filter(F.col("peak_mean").isNotNull() & F.col("offpeak_mean").isNotNull())
        .withColumn("gap", F.col("peak_mean") - F.col("offpeak_mean"))
    )


def tariff_gap(
    readings: DataFrame, meter_keys=PLUG_METER, peak_slots=PEAK_SLOTS, weekend_days=WEEKEND_DAYS
) -> DataFrame:
    """Unsorted tariff gap per meter."""
    cells = cell_table(readings, meter_keys, peak_slots=peak_slots, weekend_days=weekend_days)
    return tariff_gap_from_cells(cells, meter_keys)


def rank_by_gap(gaps: DataFrame, meter_keys=PLUG_METER) -> DataFrame:
    """Sort by gap descending, then the meter key ascending (a range-partitioned sort)."""
    return gaps.select(*meter_keys, "gap").orderBy(F.desc("gap"), *[F.asc(k) for k in meter_keys])


def tariff_gap_ranking(
    readings: DataFrame, meter_keys=PLUG_METER, peak_slots=PEAK_SLOTS, weekend_days=WEEKEND_DAYS
) -> DataFrame:
    """All meters with both tariff classes, ordered by gap descending."""
    return rank_by_gap(tariff_gap(readings, meter_keys, peak_slots, weekend_days), meter_keys)


def household_tariff_gap_ranking(readings: DataFrame) -> DataFrame:
    """:func:`tariff_gap_ranking` with meters keyed by house, household and plug."""
    return tariff_gap_ranking(readings, HOUSEHOLD_METER)


# Reference SQL (DuckDB) for the tariff reports.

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


def _gap_sql(meter: str) -> str:
    return f"""
SELECT {meter}, peak_mean, offpeak_mean, peak_mean - offpeak_mean AS gap FROM (
  SELECT {meter}, avg(energy) FILTER (WHERE is_peak) AS peak_mean,
         avg(energy) FILTER (WHERE NOT is_peak) AS offpeak_mean
  FROM ({_cells_sql(meter)}) GROUP BY ALL)
WHERE peak_mean IS NOT NULL AND offpeak_mean IS NOT NULL
"""


TARIFF_MEAN_SQL = f"""
SELECT house_id, plug_id, is_peak, avg(energy) AS mean_energy, count(*) AS cells
FROM ({_cells_sql("house_id, plug_id")}) GROUP BY ALL
"""

TARIFF_GAP_SQL = _gap_sql("house_id, plug_id")

TARIFF_GAP_RANKING_SQL = f"""
SELECT house_id, plug_id, gap FROM ({TARIFF_GAP_SQL}) ORDER BY gap DESC, house_id, plug_id
"""

HOUSEHOLD_TARIFF_GAP_RANKING_SQL = f"""
SELECT house_id, household_id, plug_id, gap FROM ({_gap_sql("house_id, household_id, plug_id")})
ORDER BY gap DESC, house_id, household_id, plug_id
"""
