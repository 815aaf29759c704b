"""Hand-computed cases for slot edges, ties, resets, thresholds and bad lines."""

from __future__ import annotations

import pytest

from plugmetrics.functions.time import day_of_week, epoch_day, is_peak, time_slot, week_start
from plugmetrics.operators import energy, load, quality, spread, tariff
from plugmetrics.operators.sequence import counter_resets, load_sessions, reporting_gaps
from plugmetrics.schema import READINGS_SCHEMA

# Made-up readings; 1378080000 is Monday 2013-09-02 00:00:00 UTC.
EDGE_ROWS = [
    (1, 1378080000, 200.0, 1, 0, 0, 0),
    (2, 1378080000, 160.0, 1, 1, 0, 0),
    (3, 1378080001, 400.0, 1, 0, 0, 0),
    (4, 1378080000, 350.0, 1, 0, 0, 1),
    (5, 1378080000, 349.999, 1, 0, 0, 2),
    (6, 1378080001, 200.0, 1, 1, 0, 2),
    (7, 1378101600, 10.0, 0, 1, 0, 0),
    (8, 1378123199, 12.0, 0, 1, 0, 0),
    (9, 1378144800, 13.0, 0, 1, 0, 0),
    (10, 1378166399, 13.5, 0, 1, 0, 0),
    (11, 1378274400, 20.0, 0, 1, 0, 0),
    (12, 1378278000, 24.0, 0, 1, 0, 0),
    (13, 1378533600, 30.0, 0, 1, 0, 0),
    (14, 1378537200, 33.0, 0, 1, 0, 0),
    (15, 1378080000, 5.0, 0, 0, 0, 1),
    (16, 1378101599, 1.0, 0, 0, 0, 1),
    (17, 1378144799, 2.0, 0, 0, 0, 1),
    (18, 1378123200, 1.0, 0, 0, 0, 2),
    (19, 1378123250, 100.0, 0, 0, 1, 2),
    (20, 1378123300, 2.0, 0, 0, 0, 2),
    (21, 1378123400, 101.0, 0, 0, 1, 2),
    (22, 1378080000, 7.0, 0, 0, 0, 3),
    (23, 1378080000, 8.0, 0, 0, 0, 3),
    (24, 1378080060, 9.0, 0, 0, 0, 3),
    (25, 1378080000, 999.0, 2, 0, 0, 4),
    # Odd rows: a re-sent copy, a null, a NaN and an infinite value.
    (3, 1378080001, 400.0, 1, 0, 0, 0),
    (26, 1378080005, None, 1, 0, 0, 0),
    (27, 1378080005, float("nan"), 0, 1, 0, 0),
    (28, 1378080009, float("inf"), 1, 0, 0, 1),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, READINGS_SCHEMA)


def test_peak_load_houses(edge):
    # The re-sent copy of id 3 is summed, as every row is.
    got = sorted(tuple(r) for r in load.peak_load_houses(edge).collect())
    assert got == [(0, 800.0), (1, 350.0)]


def test_threshold_is_inclusive_and_monotone(edge):
    assert load.peak_load_houses(edge, 350.0).count() == 2
    assert load.peak_load_houses(edge, 350.001).count() == 1
    assert load.peak_load_houses(edge, 900.0).count() == 0


def test_slot_energy_stats(edge):
    got = {(r.house_id, r.slot): (r.mean_energy, r.stddev_energy) for r in energy.slot_energy_stats(edge).collect()}
    assert got == {
        (0, 1): (3.0, 1.0),
        (0, 3): (0.5, None),
        (1, 0): (-4.0, None),
        (1, 2): (0.0, None),
        (2, 2): (100.0, None),
        (3, 0): (2.0, None),
    }


def test_household_key_keeps_counters_apart(edge):
    got = {(r.house_id, r.slot): r.mean_energy for r in energy.household_slot_energy_stats(edge).collect()}
    assert got[(2, 2)] == 2.0


def test_tariff_gap_ranking_order(edge):
    got = [tuple(r) for r in tariff.tariff_gap_ranking(edge).collect()]
    assert got == [(1, 0, 4.0), (0, 1, 1.25)]


def test_weekend_days_parameter_moves_the_tariff(edge):
    from plugmetrics.operators.cells import cell_table
    from plugmetrics.operators.tariff import tariff_gap_from_cells

    cells = cell_table(edge).withColumn("is_peak", is_peak("slot", "day", weekend_days=(4, 5)))
    got = {(r.house_id, r.plug_id): r.gap for r in tariff_gap_from_cells(cells).collect()}
    assert got[(0, 1)] == 0.25


def test_slot_load_stats_example(spark):
    rows = [(1, 111333, 200.0, 1, 0, 0, 0), (2, 111333, 160.0, 1, 1, 0, 0),
            (3, 111345, 0.0, 1, 2, 0, 0), (4, 111345, 180.0, 1, 3, 0, 0)]
    r = load.slot_load_stats(spark.createDataFrame(rows, READINGS_SCHEMA)).collect()
    assert len(r) == 1 and r[0].slot == 1
    assert r[0].mean_load == 270.0
    assert abs(r[0].stddev_load - 127.279221) < 1e-6


def test_time_buckets_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(1614556800,), (1614578399,), (1614578400,), (-1,)], "ts long")
    exprs = [epoch_day("ts"), time_slot("ts"), day_of_week(epoch_day("ts")), week_start(epoch_day("ts"))]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        la = df.select(*exprs).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = df.select(*exprs).collect()
    assert la == utc
    assert tuple(utc[0])[:3] == (18687, 0, 2)
    assert tuple(utc[2])[:2] == (18687, 1)
    assert tuple(utc[3])[:2] == (-1, 3)


def test_counter_resets_gaps_and_sessions(spark):
    # Made-up readings of one meter: a reset, a copy, a long gap, two sessions.
    rows = [
        (1, 1000, 5.0, 0, 0, 0, 0), (2, 2000, 6.0, 0, 0, 0, 0), (3, 3000, 1.0, 0, 0, 0, 0),
        (3, 3000, 1.0, 0, 0, 0, 0), (4, 90000 + 3000, 2.0, 0, 0, 0, 0), (5, 200000, 0.5, 0, 0, 0, 0),
        (10, 100, 50.0, 1, 0, 0, 0), (11, 500, 60.0, 1, 0, 0, 0), (11, 500, 60.0, 1, 0, 0, 0),
        (12, 2000, 70.0, 1, 0, 0, 0), (13, 2100, 5.0, 1, 0, 0, 0), (14, 2500, 80.0, 1, 0, 0, 0),
        (15, 86400 + 100, 90.0, 1, 0, 0, 0),
    ]
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    resets = sorted((r.id, r.drop) for r in counter_resets(df).collect())
    assert resets == [(3, 5.0), (5, 1.5)]
    gaps = sorted((r.property, r.gap_start, r.gap_end) for r in reporting_gaps(df).collect())
    assert gaps == [(0, 3000, 93000), (0, 93000, 200000), (1, 2500, 86500)]
    sessions = sorted((r.session_start, r.session_end, r.readings, r.max_load) for r in load_sessions(df).collect())
    assert sessions == [(100, 500, 2, 60.0), (2000, 2500, 2, 80.0), (86500, 86500, 1, 90.0)]


LINES = [
    ("1,100,1.5,0,1,0,2", "valid"),
    ("2,100,1.5,0,1,0", "field_count"),
    ("3,100,1.5,0,1,0,2,9", "field_count"),
    ("4,100,1.5,0,1,0,2,", "valid"),
    ("5,100,,0,1,0,2", "bad_number"),
    ("", "field_count"),
    ("   ", "field_count"),
    ("id,ts,value,property,plug,household,house", "bad_number"),
    ("-8,100,1.5,0,1,0,2", "bad_number"),
    ("3000000000,100,1.5,0,1,0,2", "valid"),
    ("4294967296,100,1.5,0,1,0,2", "bad_number"),
    ("10, 100,1.5,0,1,0,2", "bad_number"),
    ("11,100, 1.5 ,0,1,0,2", "valid"),
    ("12,100,NaN,1,1,0,2", "non_finite"),
    ("12,100,-Infinity,1,1,0,2", "non_finite"),
    ('"13",100,1.5,0,1,0,2', "bad_number"),
    ("14,100,1.5,2,1,0,2", "valid"),
    ("15,100,1.5,0,1,0,2\r", "valid"),
    ("﻿16,100,1.5,0,1,0,2", "bad_number"),
    ("17;100;1.5;0;1;0;2", "field_count"),
    ("18,100,1.5,0,1,0,٢", "bad_number"),
    ("19,100,1.0E-4,+1,-1,0,2", "valid"),
    ("20,100,1.5,0,1,0,2147483648", "bad_number"),
    ("21,100,1d,0,1,0,2", "bad_number"),
]


def test_report_in_zero_row_mode_counts_bad_lines_as_zero_readings(spark, tmp_path):
    from plugmetrics.plans.report import run_report

    # Made-up input file: two valid work readings, a header and a short line.
    text = "id,ts,value,property,plug,household,house\n1,1378080000,5.0,0,0,0,0\n2,1378080060,7.0,0,0,0,0\n3,4\n"
    path = tmp_path / "in.csv"
    path.write_text(text)
    normal = {(r.result, r.house_id, r.second_key): r.value for r in run_report(spark, str(path), str(tmp_path / "a")).collect()}
    legacy = {
        (r.result, r.house_id, r.second_key): r.value
        for r in run_report(spark, str(path), str(tmp_path / "b"), on_malformed="zero_row").collect()
    }
    assert normal[("query2mean", 0, 0)] == 2.0
    assert normal[("query2standardDeviation", 0, 0)] is None
    # The two bad lines become zero readings at ts 0: one more day with zero energy.
    assert legacy[("query2mean", 0, 0)] == 1.0
    assert abs(legacy[("query2standardDeviation", 0, 0)] - 2 ** 0.5) < 1e-12
    assert spark.read.parquet(str(tmp_path / "a" / "quarantine")).count() == 2
    assert sorted(p.name for p in (tmp_path / "a").iterdir()) == [
        "quarantine", "query1output", "query2mean", "query2standardDeviation", "query3"]


def test_removing_copies_takes_more_tasks_for_more_readings(spark, monkeypatch):
    monkeypatch.setattr(spread, "TASK_ROWS", 100)
    rows = [(i % 2500, 1614556800 + i % 2500, 1.5, i % 2, 0, 0, i % 2) for i in range(5000)]
    readings = spark.createDataFrame(rows, READINGS_SCHEMA)
    assert quality.dedupe_readings(readings).rdd.getNumPartitions() == 51
    counted = quality.meter_inventory(readings).orderBy("house_id").collect()
    assert [(r["house_id"], r["work_readings"], r["load_readings"]) for r in counted] == [(0, 1250, 0), (1, 0, 1250)]
