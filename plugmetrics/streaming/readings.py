"""Streaming reports over readings that arrive in batches of any size and order.

Every job reads new Parquet files of readings from a folder as a stream. A
stateful streaming aggregate keeps, per key, the exact running result (a
house's total at one second, or a cell's first and last reading) in the
checkpointed state store; nothing is dropped as late, so the final result does
not depend on how the readings were split into batches. Each micro-batch hands
the keys it changed to ``foreachBatch``, which adds them to a day-partitioned
Parquet table as one change and replaces the small result tables. A change counts
only when it is complete, and once, so a stop at any point followed by a restart
gives the same final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugmetrics.functions.time import is_peak
from plugmetrics.functions.values import order_key, order_key_ts
from plugmetrics.operators.cells import with_buckets, work_readings
from plugmetrics.operators.energy import house_slot_energy_from_cells, slot_stats_from_daily
from plugmetrics.operators.load import THRESHOLD, load_readings
from plugmetrics.operators.sequence import time_bucket
from plugmetrics.operators.tariff import rank_by_gap
from plugmetrics.schema import ALL_FILES, PLUG_METER, READINGS_SCHEMA
from plugmetrics.sources.changes import ChangeTable
from plugmetrics.streaming.tables import latest_in, state_partitions, touched, upsert

CELL_KEYS = ("house_id", "plug_id", "day", "slot")


def reading_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """New readings files under ``source_dir`` as a stream of typed readings."""
    reader = spark.readStream.schema(READINGS_SCHEMA).option("maxFileAge", ALL_FILES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(stream: DataFrame, handler, checkpoint: str, partitions: int | None = None) -> None:
    with state_partitions(stream.sparkSession, partitions):
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(handler)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def _replace(spark: SparkSession, path: str, rows: DataFrame, batch_id: int) -> None:
    """Switch a small result table to ``rows`` in one step."""
    ChangeTable(spark, path).append(rows, name=f"batch {batch_id}", replaces=True)


def stream_peak_load(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    threshold: float = THRESHOLD,
    files_per_batch: int | None = None,
    partition_seconds: int = 86400,
    partitions: int | None = None,
) -> None:
    """Keep ``out_dir/peak_load_houses`` current while readings stream in.

    The state holds each house's running total per second. Changed totals are
    added to ``out_dir/house_load``, partitioned into spans of ``partition_seconds``
    (a day by default; an hour suits frequent small micro-batches of recent readings).
    The per-house maxima of the touched spans go to ``out_dir/span_peaks``, and the
    result table is replaced from those small maxima. ``partitions`` sets the number of
    state partitions of a new checkpoint (default: the session's shuffle partitions).
    """
    loads = ChangeTable(spark, f"{out_dir}/house_load", partition_by="span")
    span_peaks = ChangeTable(spark, f"{out_dir}/span_peaks")
    totals = (
        load_readings(reading_stream(spark, source_dir, files_per_batch))
        .groupBy("house_id", "ts")
        .agg(F.sum("value").alias("total_load"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("span", time_bucket("ts", partition_seconds)).persist()
        spans = touched(rows, "span")
        if spans:
            upsert(loads, rows, ("house_id", "ts", "span"), batch_id)
            current = latest_in(loads, ("house_id", "ts", "span"), spans)
            span_max = current.groupBy("house_id", "span").agg(F.max("total_load").alias("max_load"))
            upsert(span_peaks, span_max, ("house_id", "span"), batch_id)
            peaks = span_peaks.latest(("house_id", "span")).groupBy("house_id").agg(F.max("max_load").alias("max_load"))
            _replace(spark, f"{out_dir}/peak_load_houses", peaks.filter(F.col("max_load") >= F.lit(threshold)), batch_id)
        rows.unpersist()

    _run(totals, handle, checkpoint, partitions)


def cell_state(readings: DataFrame, meter_keys=PLUG_METER) -> DataFrame:
    """Running first and last ``(ts, id)`` keys and values per cell of a stream."""
    k = order_key("ts", "id")
    return (
        with_buckets(work_readings(readings))
        .withColumn("k", k)
        .groupBy(*meter_keys, "day", "slot")
        .agg(
            F.min("k").alias("first_key"),
            F.min_by("value", "k").alias("first_value"),
            F.max("k").alias("last_key"),
            F.max_by("value", "k").alias("last_value"),
            F.count(F.lit(1)).alias("readings_count"),
        )
    )


def cells_from_state(cells: DataFrame) -> DataFrame:
    """Stored cell rows with first/last seconds, energy and tariff class."""
    return cells.select(
        *CELL_KEYS,
        order_key_ts("first_key").alias("first_ts"),
        "first_value",
        order_key_ts("last_key").alias("last_ts"),
        "last_value",
        (F.col("last_value") - F.col("first_value")).alias("energy"),
        "readings_count",
        is_peak("slot", "day").alias("is_peak"),
    )


def stream_cells(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    slot_stats: bool = False,
    tariff_gaps: bool = False,
    files_per_batch: int | None = None,
    partitions: int | None = None,
) -> None:
    """Maintain the cell table ``out_dir/cells`` while work readings stream in.

    Optionally also keeps ``out_dir/house_slot_energy`` (by day) with the slot
    statistics in ``out_dir/slot_energy_stats``, and per-meter-and-day tariff
    sums in ``out_dir/tariff_daily`` with the gaps in ``out_dir/tariff_gap``.
    Only the days a micro-batch touched are recomputed from the cell table. A late reading that becomes a cell's new first or
    last reading changes that cell, its house-day energy and the statistics.
    """
    state = cell_state(reading_stream(spark, source_dir, files_per_batch))
    cells = ChangeTable(spark, f"{out_dir}/cells", partition_by="day")
    house_energy = ChangeTable(spark, f"{out_dir}/house_slot_energy")
    tariff_daily = ChangeTable(spark, f"{out_dir}/tariff_daily")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        days = touched(batch)
        if days:
            upsert(cells, batch, CELL_KEYS, batch_id)
            current = cells_from_state(latest_in(cells, CELL_KEYS, days))
            if slot_stats:
                keys = ("house_id", "day", "slot")
                upsert(house_energy, house_slot_energy_from_cells(current), keys, batch_id)
                _replace(spark, f"{out_dir}/slot_energy_stats", slot_stats_from_daily(house_energy.latest(keys)), batch_id)
            if tariff_gaps:
                keys = (*PLUG_METER, "day")
                upsert(tariff_daily, tariff_sums(current), keys, batch_id)
                _replace(spark, f"{out_dir}/tariff_gap", gaps_from_sums(tariff_daily.latest(keys)), batch_id)
        batch.unpersist()

    _run(state, handle, checkpoint, partitions)


def tariff_sums(cells: DataFrame) -> DataFrame:
    """Per meter and day: summed energy and number of peak and of off-peak cells."""
    peak = F.col("is_peak")
    return cells.groupBy(*PLUG_METER, "day").agg(
        F.sum(F.when(peak, F.col("energy"))).alias("peak_sum"),
        F.count(F.when(peak, 1)).alias("peak_cells"),
        F.sum(F.when(~peak, F.col("energy"))).alias("offpeak_sum"),
        F.count(F.when(~peak, 1)).alias("offpeak_cells"),
    )


def gaps_from_sums(sums: DataFrame) -> DataFrame:
    """Peak mean, off-peak mean and gap per meter from per-day tariff sums."""
    t = sums.groupBy(*PLUG_METER).agg(
        (F.sum("peak_sum") / F.sum("peak_cells")).alias("peak_mean"),
        (F.sum("offpeak_sum") / F.sum("offpeak_cells")).alias("offpeak_mean"),
    )
    return t.filter(F.col("peak_mean").isNotNull() & F.col("offpeak_mean").isNotNull()).withColumn(
        "gap", F.col("peak_mean") - F.col("offpeak_mean")
    )


def read_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    """The streamed cell table with energy, reading count and tariff class."""
    return cells_from_state(ChangeTable(spark, f"{out_dir}/cells", partition_by="day").latest(CELL_KEYS))


def read_slot_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    return ChangeTable(spark, f"{out_dir}/slot_energy_stats").read().select("house_id", "slot", "mean_energy", "stddev_energy")


def read_gap_ranking(spark: SparkSession, out_dir: str) -> DataFrame:
    return rank_by_gap(ChangeTable(spark, f"{out_dir}/tariff_gap").read().drop("change"))


def read_peaks(spark: SparkSession, out_dir: str) -> DataFrame:
    return ChangeTable(spark, f"{out_dir}/peak_load_houses").read().select("house_id", "max_load")


def stream_dedupe_readings(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    partitions: int | None = None,
) -> None:
    """Append the first copy of each reading id to ``table_path``; later copies never pass.

    The state remembers every id seen (no watermark, because copies may come
    hours later and batches come in any order). The Parquet file sink commits
    each batch once, so a restart emits no id twice.
    """
    first_copies = reading_stream(spark, source_dir, files_per_batch).dropDuplicates(["id"])
    with state_partitions(spark, partitions):
        query = (
            first_copies.writeStream.format("parquet")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(table_path)
        )
    query.awaitTermination()
