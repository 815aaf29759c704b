"""Ready-to-run jobs over a data folder holding the stored tables.

Each job takes a session and the folder that holds ``plug_readings.parquet``,
``raw_lines.parquet`` and ``result_parts.parquet``, reads what it needs and
returns its result as a DataFrame. Jobs whose purpose is an output (a result
folder, a cleaned table, an export) also write it, under a fresh folder in the
session's shared checkpoint location, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugmetrics.operators import alignment, analytics, cells, energy, intervals, load, medians, quality, sequence, tariff
from plugmetrics.plans import export
from plugmetrics.plans.report import report_results
from plugmetrics.schema import GAP_RESULT, MEAN_RESULT, PEAK_RESULT, READING_COLUMNS, STDDEV_RESULT
from plugmetrics.session import checkpoint_root, work_path
from plugmetrics.sources import landing, lines
from plugmetrics.sources.readings import read_raw_lines, read_readings, read_result_parts


# Reports on combined instantaneous load.


def peak_load_houses(spark: SparkSession, data_dir: str, threshold: float = load.THRESHOLD) -> DataFrame:
    """Houses whose combined load reaches ``threshold``; also written as ``query1output``.

    The result has one row per house; it is checkpointed, and both the text
    output and the returned frame read it from there.
    """
    out = work_path(spark, "peak-load-houses")
    result = load.peak_load_houses(read_readings(spark, data_dir), threshold).checkpoint()
    export.write_tuple_text(
        result.select("house_id", F.lit(None).cast("int").alias("second_key"), F.col("max_load").alias("value")),
        f"{out}/{PEAK_RESULT}",
    )
    return result


def house_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(house_id, ts, total_load, readings_count)``: one row per house and second."""
    return load.house_load(read_readings(spark, data_dir))


def load_over_threshold(spark: SparkSession, data_dir: str, threshold: float = load.THRESHOLD) -> DataFrame:
    """Seconds at which a house's total load is at least ``threshold`` (inclusive)."""
    return load.load_over_threshold(read_readings(spark, data_dir), threshold)


def max_house_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest total load of every house and the earliest second it occurred."""
    return load.max_house_load(read_readings(spark, data_dir))


def top_peak_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten houses with the highest total load, ranked 1..10 (ties by house_id)."""
    return load.top_peak_houses(read_readings(spark, data_dir))


def slot_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of each house's total load per slot of the day."""
    return load.slot_load_stats(read_readings(spark, data_dir))


def house_hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, maximum and count of a house's totals for each UTC hour of the day."""
    return load.house_hourly_load_profile(read_readings(spark, data_dir))


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile of each house's totals."""
    return load.approx_load_quantiles(read_readings(spark, data_dir))


def standby_plugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters whose every usable load reading is at most ``standby_watts``."""
    return load.standby_plugs(read_readings(spark, data_dir))


# Energy from work counters.


def slot_energy_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot energy mean and deviation; also written as ``query2mean`` and ``query2standardDeviation``.

    One row per house and slot: the result is checkpointed for both outputs.
    """
    out = work_path(spark, "slot-energy-stats")
    result = energy.slot_energy_stats(read_readings(spark, data_dir)).checkpoint()
    export.write_tuple_text(
        result.select("house_id", F.col("slot").alias("second_key"), F.col("mean_energy").alias("value")),
        f"{out}/{MEAN_RESULT}",
    )
    export.write_tuple_text(
        result.select("house_id", F.col("slot").alias("second_key"), F.col("stddev_energy").alias("value")),
        f"{out}/{STDDEV_RESULT}",
    )
    return result


def tariff_gap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plugs ranked by tariff gap; also written, in order, as ``query3``.

    One row per meter: the sorted result is checkpointed for both outputs.
    """
    out = work_path(spark, "tariff-gap-ranking")
    result = tariff.tariff_gap_ranking(read_readings(spark, data_dir)).checkpoint()
    export.write_tuple_text(
        result.select("house_id", F.col("plug_id").alias("second_key"), F.col("gap").alias("value")),
        f"{out}/{GAP_RESULT}",
    )
    return result


def first_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening counter value (earliest ``(ts, id)``) of each cell."""
    return cells.first_reading(read_readings(spark, data_dir))


def last_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing counter value (latest ``(ts, id)``) of each cell."""
    return cells.last_reading(read_readings(spark, data_dir))


def plug_slot_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy, reading count and tariff class of every cell."""
    return cells.plug_slot_energy(read_readings(spark, data_dir))


def filter_tariff(spark: SparkSession, data_dir: str, peak: bool = True) -> DataFrame:
    """Cells of one tariff class (``is_peak == peak``)."""
    c = cells.filter_tariff(cells.plug_slot_energy(read_readings(spark, data_dir)), peak)
    return c.select("house_id", "plug_id", "day", "slot", "energy")


def house_counter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per house, day and slot: summed opening and closing values of its cells."""
    return cells.house_counter_bounds(read_readings(spark, data_dir))


def house_slot_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy each house used in each slot of each day."""
    return energy.house_slot_energy(read_readings(spark, data_dir))


def slot_energy_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over the days present of a house's slot energy, with the number of days."""
    return energy.slot_energy_mean(read_readings(spark, data_dir))


def slot_energy_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation over days of a house's slot energy (null for one day)."""
    return energy.slot_energy_stddev(read_readings(spark, data_dir))


def slot_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each house-day energy with its slot mean and squared deviation from it."""
    return energy.slot_deviation(read_readings(spark, data_dir))


def household_slot_energy_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`slot_energy_stats` with meters keyed by house, household and plug."""
    return energy.household_slot_energy_stats(read_readings(spark, data_dir))


def reset_aware_slot_energy_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot energy statistics from reset-aware cells of physical meters."""
    return energy.reset_aware_slot_energy_stats(read_readings(spark, data_dir))


def daily_house_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per house and UTC day, with the number of slots that had data."""
    return energy.daily_house_energy(read_readings(spark, data_dir))


def cumulative_house_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of a house's daily energy by ascending day."""
    return energy.cumulative_house_energy(read_readings(spark, data_dir))


def weekly_tariff_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy and cell count per house, week (starting Monday) and tariff class."""
    return energy.weekly_tariff_energy(read_readings(spark, data_dir))


def peak_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a house's summed cell energy that falls in peak cells."""
    return energy.peak_share(read_readings(spark, data_dir))


def plug_energy_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each house's three meters with the largest total cell energy."""
    return energy.plug_energy_rank(read_readings(spark, data_dir))


def energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset-aware energy and cell counts by plug, household, house and overall."""
    return energy.energy_rollup(read_readings(spark, data_dir))


def reset_aware_plug_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell energy that treats a falling counter as a restart from zero."""
    return cells.reset_aware_plug_energy(read_readings(spark, data_dir))


def tariff_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean energy per cell and number of cells per meter and tariff class."""
    return tariff.tariff_mean(read_readings(spark, data_dir))


def tariff_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsorted tariff gap per meter."""
    return tariff.tariff_gap(read_readings(spark, data_dir))


def household_tariff_gap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`tariff_gap_ranking` with meters keyed by house, household and plug."""
    return tariff.household_tariff_gap_ranking(read_readings(spark, data_dir))


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its UTC day, slot, weekday (1 = Sunday) and tariff class."""
    return cells.time_buckets(read_readings(spark, data_dir))


# Data quality.


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading id; the deduplicated table is written and read back."""
    out = work_path(spark, "deduplicated-readings")
    quality.dedupe_readings(read_readings(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out).select(*READING_COLUMNS)


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids received more than once, with their house and number of copies."""
    return quality.duplicate_readings(read_readings(spark, data_dir))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose ts is more than ``allowed_delay`` below the largest earlier ts."""
    return quality.late_readings(read_readings(spark, data_dir))


def invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows no load or energy query can use, counted per house and first reason."""
    return quality.invalid_values(read_readings(spark, data_dir))


def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose work counter is below the meter's previous reading."""
    return sequence.counter_resets(read_readings(spark, data_dir))


def timestamp_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters that sent two or more different work readings for one second."""
    return quality.timestamp_ties(read_readings(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches longer than ``max_gap`` seconds without a reading of one kind."""
    return sequence.reporting_gaps(read_readings(spark, data_dir))


def meter_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last second heard and reading counts by kind, per physical meter."""
    return quality.meter_inventory(read_readings(spark, data_dir))


def plug_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plug ids that several households of one house share."""
    return quality.plug_id_collisions(read_readings(spark, data_dir))


def daily_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per house and UTC day by kind, and the number of meters heard."""
    return quality.daily_reading_counts(read_readings(spark, data_dir))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct ids per house and day, without deduplicating."""
    return quality.approx_distinct_readings(read_readings(spark, data_dir))


def load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a plug was on: runs of readings above ten watts without a longer pause."""
    return sequence.load_sessions(read_readings(spark, data_dir))


def aligned_house_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined load of each house, taking readings up to two seconds apart as one instant."""
    return alignment.aligned_house_load(read_readings(spark, data_dir))


# The time between readings.


def hourly_meter_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy of every meter in each clock hour, with counter steps spread over the time they took."""
    return intervals.hourly_meter_energy(read_readings(spark, data_dir))


def house_baseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest load each house sustained for an hour each night."""
    return intervals.house_baseload(read_readings(spark, data_dir))


def plug_standby_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy each meter used per day while its load stayed at or below five watts."""
    return intervals.plug_standby_energy(read_readings(spark, data_dir))


def meter_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter energy of every meter against the energy its load readings imply."""
    return intervals.meter_cross_check(read_readings(spark, data_dir))


def house_load_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each house's load two hours ahead, from its present load and the usual one at that hour."""
    return intervals.house_load_prediction(read_readings(spark, data_dir))


def high_load_plug_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each house's plugs whose median load of the last 24 hours is above that of all plugs, by hour."""
    checkpoint_root(spark)
    return medians.high_load_plug_share(read_readings(spark, data_dir))


# Analytics.


def load_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings more than ``z_limit`` population deviations from their meter's mean."""
    return analytics.load_outliers(read_readings(spark, data_dir))


def load_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and days whose load departs from the meter's normal pattern."""
    return analytics.load_anomaly_detection(read_readings(spark, data_dir))


def slot_energy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each house's energy per slot for the last ``test_days`` days."""
    return analytics.slot_energy_forecast(read_readings(spark, data_dir))


def plug_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group meters into ``k`` usage profiles with k-means (Lloyd's algorithm)."""
    return analytics.plug_profile_clusters(read_readings(spark, data_dir))


# Landed lines.


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landed lines as typed readings; the quarantine and the readings are written."""
    out = work_path(spark, "ingest-readings")
    lines.write_judged(lines.judge_lines(read_raw_lines(spark, data_dir)), out)
    return lines.read_judged_readings(spark, out)


def ingest_zero_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines parsed with bad lines as all-zero readings; non-finite lines quarantined."""
    out = work_path(spark, "ingest-zero-row")
    lines.write_judged(lines.judge_lines(read_raw_lines(spark, data_dir)), out)
    judged = spark.read.parquet(out)
    readings, _ = lines.ingest_zero_row_judged(judged)
    return readings


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invalid landed lines with their text and reason, as ingestion quarantines them."""
    return lines.quarantined_lines(lines.judge_lines(read_raw_lines(spark, data_dir)))


def line_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line with its verdict: valid, field_count, bad_number or non_finite."""
    return lines.line_verdicts(read_raw_lines(spark, data_dir))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: total lines and lines per verdict."""
    return lines.quarantine_report(read_raw_lines(spark, data_dir))


def landing_file_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery ``(file_path, delivered_at)``: taken, or skipped as hidden, no_match or repeat."""
    return landing.landing_file_selection(read_raw_lines(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths delivered more than once, and whether every copy equals the first."""
    return landing.redelivered_files(read_raw_lines(spark, data_dir))


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines whose ts lies before the day named by their file's date folder."""
    return landing.late_lines(read_raw_lines(spark, data_dir))


def land_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of every file's latest delivery, from a stored table that corrected copies keep current."""
    table = work_path(spark, "corrected-readings")
    landing.land_corrections(read_raw_lines(spark, data_dir), table)
    readings, _ = landing.read_corrected(spark, table)
    return readings


# Result exports.


def write_tuple_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report results as tuple-text lines, written one folder per result."""
    peaks, stats, gaps = report_results(read_readings(spark, data_dir))
    out = work_path(spark, "tuple-text")
    export.write_report(peaks, stats, gaps, out)
    tagged = export.tagged_results(peaks, stats, gaps)
    return tagged.select("result", "house_id", "second_key", export.tuple_line().alias("line"))


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result lines as CSV rows; one headed CSV folder per result directory is written."""
    parsed = export.export_csv(read_result_parts(spark, data_dir))
    export.write_csv_exports(parsed, work_path(spark, "csv-export"))
    return parsed


def export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result lines as tagged documents, appended to one JSON-lines collection."""
    docs = export.export_documents(read_result_parts(spark, data_dir))
    export.append_documents(docs, work_path(spark, "documents"))
    return docs


def export_results_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three report results as typed Parquet tables; returns the slot statistics read back."""
    peaks, stats, gaps = report_results(read_readings(spark, data_dir))
    out = work_path(spark, "result-tables")
    export.write_result_tables(peaks, stats, gaps, out)
    return export.read_result_tables(spark, out)["slot_energy_stats"]
