"""Readers for the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugmetrics.schema import READING_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_readings(
    spark: SparkSession, data_dir: str, since: int | None = None, until: int | None = None
) -> DataFrame:
    """The typed readings table ``plug_readings`` of a data folder.

    ``since`` and ``until`` (epoch seconds, ``until`` exclusive) keep only
    readings measured in that span; the bounds reach the Parquet scan, which
    skips row groups whose ``ts`` range lies outside it. (On the day-partitioned
    landed table, filter on ``day`` as well to skip whole partitions.) A report
    over a span covers whole six-hour cells only when the bounds fall on cell
    edges.
    """
    readings = spark.read.parquet(table_path(data_dir, "plug_readings")).select(*READING_COLUMNS)
    if since is not None:
        readings = readings.filter(F.col("ts") >= F.lit(since))
    if until is not None:
        readings = readings.filter(F.col("ts") < F.lit(until))
    return readings


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV lines, one row per line per delivered copy of a file."""
    return spark.read.parquet(table_path(data_dir, "raw_lines")).select(
        "file_path", "delivered_at", "line_no", "line"
    )


def read_result_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of tuple-text result part files."""
    return spark.read.parquet(table_path(data_dir, "result_parts")).select(
        "result_dir", "part_file", "line_no", "line"
    )
