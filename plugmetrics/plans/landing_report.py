"""From landed reading files to the three reports, in one command that can be run again.

``spark-submit plugmetrics/plans/landing_report.py INPUT_FOLDER OUTPUT_FOLDER``

Each new reading file under the input folder is first copied line by line, unchanged,
into ``landed`` under the output folder, once. The reports are computed from all landed
files and written to a new folder ``run-...`` with the four result folders, a
``quarantine`` of invalid lines with their reason, and ``documents``, one for each
result row. A run that stops midway is completed by the next one; without new files
the next run gives the same results.
"""

from __future__ import annotations

import sys
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugmetrics.plans.export import append_documents, tagged_results, write_report
from plugmetrics.plans.report import report_results
from plugmetrics.schema import GAP_RESULT, MEAN_RESULT, PLUG_METER, READING_COLUMNS, STDDEV_RESULT, WORK
from plugmetrics.sources.changes import ChangeTable
from plugmetrics.sources.landing import take_files, reading_file_stream
from plugmetrics.sources.lines import judge_lines, number_lines, read_judged_quarantine, read_judged_readings, write_judged


def copy_new_files(spark: SparkSession, input_dir: str, output_dir: str) -> ChangeTable:
    """Copy the lines of reading files not taken before into the ``landed`` table."""
    landed = ChangeTable(spark, f"{output_dir}/landed")
    take_files(
        reading_file_stream(spark, input_dir, files_per_batch=None),
        lambda batch, batch_id: landed.append(number_lines(batch), name=f"batch {batch_id}"),
        f"{output_dir}/landed-checkpoint",
    )
    return landed


def order_equal_readings(readings: DataFrame) -> DataFrame:
    """Give counter readings of one plug with equal ``ts`` and ``id`` new ids in the order of their values.

    First and last readings follow ``(ts, id)``; lines that repeat an id with another value
    would leave them open.
    """
    work = F.col("property") == WORK
    others = [c for c in READING_COLUMNS if c not in (*PLUG_METER, "ts", "id", "value", "property")]
    ends = readings.filter(work).groupBy(*PLUG_METER, "ts", "id", "property").agg(
        *(F.min(c).alias(c) for c in others), F.min("value").alias("least"), F.max("value").alias("most")
    )
    values = F.when(F.col("least") == F.col("most"), F.array("least")).otherwise(F.array("least", "most"))
    ordered = ends.select("*", F.posexplode(values).alias("place", "value")).withColumn("id", F.col("id") * 2 + F.col("place"))
    return readings.filter(~work).unionByName(ordered.select(*READING_COLUMNS))


def result_documents(results: DataFrame) -> DataFrame:
    """One document for each result row; fields that do not apply are null."""
    name = F.col("result")
    return results.select(
        "result",
        "house_id",
        F.when(name.isin(MEAN_RESULT, STDDEV_RESULT), F.col("second_key")).alias("slot"),
        F.when(name == GAP_RESULT, F.col("second_key")).alias("plug_id"),
        "value",
    )


def landing_to_report(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Land new files, run the reports on all landed ones and return ``(result, house_id, second_key, value)``."""
    output_dir = output_dir.rstrip("/")
    lines = copy_new_files(spark, input_dir, output_dir).read()
    if lines is None:
        raise FileNotFoundError(f"no reading files in {input_dir}")
    run = f"{output_dir}/run-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"
    keys = ("path", "line_no")
    write_judged(judge_lines(lines), f"{run}/judged", keys)
    append_documents(read_judged_quarantine(spark, f"{run}/judged", keys), f"{run}/quarantine")
    peaks, stats, gaps = report_results(order_equal_readings(read_judged_readings(spark, f"{run}/judged", keys=())))
    write_report(peaks, stats, gaps, run)
    results = tagged_results(peaks, stats, gaps)
    append_documents(result_documents(results), f"{run}/documents")
    return results


def main(arguments: list[str]) -> None:
    if len(arguments) != 2:
        raise SystemExit("usage: landing_report.py INPUT_FOLDER OUTPUT_FOLDER")
    spark = SparkSession.builder.appName("landing-report").getOrCreate()
    landing_to_report(spark, *arguments).groupBy("result").count().orderBy("result").show(truncate=False)
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
