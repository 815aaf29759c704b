"""Event-time windows with a watermark: peak house load per six-hour window.

Readings carry their measurement second; the stream uses it as event time.
A first windowed aggregate sums each house's load per second, a second one
takes the largest of those totals per six-hour window. With a watermark both
aggregates run in append mode: a window is emitted once, when the watermark
passes its end, and readings older than the watermark are dropped instead of
reopening a window that was already emitted. With chained stateful operators
Spark judges lateness against the watermark of the previous micro-batch, so a
reading is dropped once that watermark has passed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugmetrics.operators.load import load_readings
from plugmetrics.streaming.readings import reading_stream
from plugmetrics.streaming.tables import state_partitions


def windowed_peak_load(readings: DataFrame, lateness: str = "1 hour", window: str = "6 hours") -> DataFrame:
    """Per house and ``window``: the largest one-second total load, watermarked by ``lateness``."""
    timed = load_readings(readings).withColumn("event_time", F.timestamp_seconds("ts"))
    per_second = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 second").alias("second"), "house_id")
        .agg(F.sum("value").alias("total_load"))
    )
    return (
        per_second.groupBy(F.window(F.window_time("second"), window).alias("w"), "house_id")
        .agg(F.max("total_load").alias("peak_load"))
        .select(
            "house_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "peak_load",
        )
    )


def watermarked_window_load(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    lateness: str = "1 hour",
    files_per_batch: int | None = 1,
    partitions: int | None = None,
) -> None:
    """Append each closed six-hour window's peak house load to ``table_path``."""
    stream = windowed_peak_load(reading_stream(spark, source_dir, files_per_batch), lateness)
    with state_partitions(spark, partitions):
        query = (
            stream.writeStream.outputMode("append")
            .format("parquet")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(table_path)
        )
    query.awaitTermination()
