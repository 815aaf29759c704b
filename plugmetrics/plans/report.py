"""The batch report: one reading file in, four result folders out.

The job parses the input lines with the ingest validator and lands all judged
lines once as Parquet under the shared checkpoint folder, partitioned by
verdict. Bad lines are copied to a quarantine folder with their reason, and
the three reports are computed from the valid partition: peak-load houses,
slot energy statistics and the tariff-gap ranking. The cell table, which both
energy reports need, is computed once and checkpointed, so the work readings
are aggregated a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugmetrics.operators.cells import cell_table
from plugmetrics.operators.energy import house_slot_energy_from_cells, slot_stats_from_daily
from plugmetrics.operators.load import THRESHOLD, peak_load_houses
from plugmetrics.operators.tariff import rank_by_gap, tariff_gap_from_cells
from plugmetrics.plans.export import tagged_results, write_report
from plugmetrics.schema import PLUG_METER
from plugmetrics.functions.time import PEAK_SLOTS, WEEKEND_DAYS
from plugmetrics.session import checkpoint_root, work_path
from plugmetrics.sources.lines import (
    ingest_zero_row_judged,
    judge_lines,
    read_judged_quarantine,
    read_judged_readings,
    write_judged,
)


def read_reading_text(spark: SparkSession, input_path: str) -> DataFrame:
    """Lines of headerless reading text files, split across tasks as the files allow.

    Lines end at ``\n`` only (a carriage return before it stays in the line
    and the validator drops it). The text reader removes a byte-order mark at
    the start of a file, so such a first line is judged on its fields; the
    line-numbered landing scans keep the mark and judge that line bad_number.
    """
    lines = spark.read.option("lineSep", "\n").text(input_path)
    return lines.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def report_results(
    readings: DataFrame,
    threshold: float = THRESHOLD,
    meter_keys=PLUG_METER,
    peak_slots=PEAK_SLOTS,
    weekend_days=WEEKEND_DAYS,
):
    """``(peaks, stats, gaps)`` of a readings frame; ``gaps`` is sorted.

    The cell table is checkpointed (both energy reports read it), and so are the
    three results, since each is written and returned: they have one row per
    house, house slot or meter.
    """
    checkpoint_root(readings.sparkSession)
    cells = cell_table(readings, meter_keys, peak_slots=peak_slots, weekend_days=weekend_days).checkpoint()
    peaks = peak_load_houses(readings, threshold).checkpoint()
    stats = slot_stats_from_daily(house_slot_energy_from_cells(cells)).checkpoint()
    gaps = rank_by_gap(tariff_gap_from_cells(cells, meter_keys), meter_keys).checkpoint()
    return peaks, stats, gaps


def run_report(
    spark: SparkSession,
    input_path: str,
    out_dir: str,
    threshold: float = THRESHOLD,
    meter_keys=PLUG_METER,
    on_malformed: str = "quarantine",
) -> DataFrame:
    """Run the three reports on a reading file and write their four folders.

    Writes ``query1output``, ``query2mean``, ``query2standardDeviation`` and
    ``query3`` under ``out_dir``, replacing earlier results, and the invalid
    input lines under ``out_dir/quarantine``. With ``on_malformed="zero_row"``
    lines with a wrong field count or a bad number count as all-zero readings
    (only non-finite lines stay out). Returns the written results as
    ``(result, house_id, second_key, value)`` rows.
    """
    if on_malformed not in ("quarantine", "zero_row"):
        raise ValueError(f"on_malformed must be 'quarantine' or 'zero_row', not {on_malformed!r}")
    landed = work_path(spark, "report-readings")
    write_judged(judge_lines(read_reading_text(spark, input_path)), landed, keys=("file_path",))
    read_judged_quarantine(spark, landed, keys=("file_path",)).write.mode("overwrite").parquet(
        f"{out_dir.rstrip('/')}/quarantine"
    )
    if on_malformed == "zero_row":
        readings, _ = ingest_zero_row_judged(spark.read.parquet(landed), keys=())
    else:
        readings = read_judged_readings(spark, landed, keys=())
    peaks, stats, gaps = report_results(readings, threshold, meter_keys)
    write_report(peaks, stats, gaps, out_dir)
    return tagged_results(peaks, stats, gaps)
