"""Streams and incremental merges: restarts, repeats and late data.

Inputs are small readings and files the tests build under a fresh folder.
"""

from __future__ import annotations

import os
import tempfile
import time

from compare import assert_same_rows, rows_of_spark
from test_edge_cases import EDGE_ROWS

from plugmetrics.operators import cells, energy, load, quality, tariff
from plugmetrics.plans.incremental import merge_cell_batch, read_cell_table
from plugmetrics.schema import READINGS_SCHEMA
from plugmetrics.streaming import readings as stream_readings
from plugmetrics.streaming.windows import watermarked_window_load

# Made-up extra readings: late arrivals that become a cell's new first or last
# reading, and copies of ids that arrive in a later slice.
EXTRA = [
    (40, 1378101500, 9.0, 0, 1, 0, 0),
    (41, 1378123199, 12.5, 0, 1, 0, 0),
    (7, 1378101600, 10.0, 0, 1, 0, 0),
    (42, 1378080001, 500.0, 1, 1, 0, 1),
]
ROWS = EDGE_ROWS + EXTRA


def _slices(spark, rows, folder, n):
    """Write ``rows`` as ``n`` Parquet files, in shuffled order, one folder per file."""
    paths = []
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    for i in range(n):
        part = df.filter(f"pmod(hash(id, ts, property), {n}) = {(i * 7) % n}")
        path = f"{folder}/slice{i}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_slices(paths, source):
    """Move finished slice files into the watched folder, oldest first."""
    os.makedirs(source, exist_ok=True)
    stamp = int(time.time()) - 600
    for path in paths:
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                target = f"{source}/{os.path.basename(path)}-{name}"
                os.rename(f"{path}/{name}", target)
                stamp += 1
                os.utime(target, (stamp, stamp))


def test_cell_streams_survive_restart(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = _slices(spark, ROWS, f"{base}/staged", 4)
    out, ckpt, source = f"{base}/out", f"{base}/ckpt", f"{base}/source"
    _move_slices(paths[:2], source)
    stream_readings.stream_cells(spark, source, out, ckpt, slot_stats=True, tariff_gaps=True, files_per_batch=1)
    _move_slices(paths[2:], source)
    stream_readings.stream_cells(spark, source, out, ckpt, slot_stats=True, tariff_gaps=True, files_per_batch=1)

    batch = spark.createDataFrame(ROWS, READINGS_SCHEMA)
    got = stream_readings.read_cells(spark, out).select(*cells.plug_slot_energy(batch).columns)
    assert_same_rows(rows_of_spark(got), rows_of_spark(cells.plug_slot_energy(batch)))
    assert_same_rows(
        rows_of_spark(stream_readings.read_slot_stats(spark, out)), rows_of_spark(energy.slot_energy_stats(batch))
    )
    assert_same_rows(
        rows_of_spark(stream_readings.read_gap_ranking(spark, out)),
        rows_of_spark(tariff.tariff_gap_ranking(batch)),
        ordered=True,
    )


def test_peak_load_stream_survives_restart(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = _slices(spark, ROWS, f"{base}/staged", 3)
    out, ckpt, source = f"{base}/out", f"{base}/ckpt", f"{base}/source"
    _move_slices(paths[:1], source)
    stream_readings.stream_peak_load(spark, source, out, ckpt, files_per_batch=1)
    _move_slices(paths[1:], source)
    stream_readings.stream_peak_load(spark, source, out, ckpt, files_per_batch=1)
    batch = spark.createDataFrame(ROWS, READINGS_SCHEMA)
    assert_same_rows(rows_of_spark(stream_readings.read_peaks(spark, out)), rows_of_spark(load.peak_load_houses(batch)))


def test_stream_dedupe_passes_each_id_once(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = _slices(spark, ROWS + ROWS[:5], f"{base}/staged", 3)
    table, ckpt, source = f"{base}/table", f"{base}/ckpt", f"{base}/source"
    _move_slices(paths[:2], source)
    stream_readings.stream_dedupe_readings(spark, source, table, ckpt)
    _move_slices(paths[2:], source)
    stream_readings.stream_dedupe_readings(spark, source, table, ckpt)
    stream_readings.stream_dedupe_readings(spark, source, table, ckpt)
    got = spark.read.parquet(table)
    expected = quality.dedupe_readings(spark.createDataFrame(ROWS, READINGS_SCHEMA))
    assert_same_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected))


def test_cell_merge_is_idempotent_and_order_free(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame(ROWS, READINGS_SCHEMA)
    parts = [df.filter(f"id % 3 = {i}") for i in range(3)]
    for p in parts + [parts[1]]:
        merge_cell_batch(spark, p, f"{base}/a")
    for p in reversed(parts):
        merge_cell_batch(spark, p, f"{base}/b")
    expected = cells.cell_table(df).select(*read_cell_table(spark, f"{base}/a").columns)
    assert_same_rows(rows_of_spark(read_cell_table(spark, f"{base}/a")), rows_of_spark(expected))
    assert_same_rows(rows_of_spark(read_cell_table(spark, f"{base}/b")), rows_of_spark(expected))


def _write_file(path, text, stamp):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(text.encode("utf-8"))
    os.utime(path, (stamp, stamp))


def test_watermark_drops_late_readings(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t0 = 1614556800
    # Made-up loads: window one, then a day later, then a reading for window one.
    batches = [
        [(1, t0 + 10, 100.0, 1, 0, 0, 0), (2, t0 + 10, 50.0, 1, 1, 0, 0)],
        [(3, t0 + 86400, 10.0, 1, 0, 0, 0)],
        [(5, t0 + 2 * 86400, 1.0, 1, 0, 0, 0)],
        [(4, t0 + 10, 500.0, 1, 2, 0, 0), (6, t0 + 3 * 86400, 1.0, 1, 0, 0, 0)],
    ]
    source = f"{base}/source"
    stamp = int(time.time()) - 600
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, READINGS_SCHEMA).coalesce(1).write.parquet(f"{base}/staged{i}")
        name = next(f for f in os.listdir(f"{base}/staged{i}") if f.endswith(".parquet"))
        os.makedirs(source, exist_ok=True)
        os.rename(f"{base}/staged{i}/{name}", f"{source}/{i}.parquet")
        os.utime(f"{source}/{i}.parquet", (stamp + i, stamp + i))
    watermarked_window_load(spark, source, f"{base}/table", f"{base}/ckpt")
    got = {(r.house_id, r.window_start.timestamp()): r.peak_load for r in spark.read.parquet(f"{base}/table").collect()}
    assert got[(0, float(t0))] == 150.0


def test_peak_load_stream_with_hour_partitions(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = _slices(spark, ROWS, f"{base}/staged", 2)
    out, ckpt, source = f"{base}/out", f"{base}/ckpt", f"{base}/source"
    _move_slices(paths, source)
    stream_readings.stream_peak_load(spark, source, out, ckpt, files_per_batch=1, partition_seconds=3600)
    batch = spark.createDataFrame(ROWS, READINGS_SCHEMA)
    assert_same_rows(rows_of_spark(stream_readings.read_peaks(spark, out)), rows_of_spark(load.peak_load_houses(batch)))


def test_state_partitions_setting_is_restored(spark):
    from plugmetrics.streaming.tables import state_partitions

    before = spark.conf.get("spark.sql.shuffle.partitions")
    with state_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
