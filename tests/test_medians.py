"""Sliding medians against sorting every window. All readings are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import median

from plugmetrics.operators import spread
from plugmetrics.operators.medians import distinct_loads, high_load_plug_share, window_medians
from plugmetrics.operators.quality import dedupe_readings, duplicate_readings
from plugmetrics.schema import READINGS_SCHEMA


def made_up_rows():
    """Three houses with ties at the median, copies, negative and huge loads, a silent day and unusable values."""
    rng, rows = random.Random(4), []
    for house, household, plug in ((0, 0, 0), (0, 0, 1), (0, 1, 1), (3, 0, 0), (9, 0, 0)):
        for _ in range(60):
            ts = rng.choice([0, 5 * 86400]) + rng.randint(0, 100_000)
            value = rng.choice([0.0, 2.0, 2.0, 2.5, 2.0004, 2.0007, -1.5, 80.25, 1e15, rng.random() * 4])
            rows.append((len(rows), ts, value, 1, plug, household, house))
    rows += [(900, 50, None, 1, 0, 0, 0), (901, 50, float("nan"), 1, 0, 0, 0), (902, 50, 7.0, 0, 0, 0, 0)]
    return rows + rows[::7]


def windows(rows):
    """Loads of every meter by the hour number at which a window ends."""
    found = defaultdict(lambda: defaultdict(list))
    for _, ts, value, kind, plug, household, house in set(rows):
        if kind == 1 and value is not None and value == value:
            for end in range(ts // 3600 + 1, ts // 3600 + 25):
                found[end][house, household, plug].append(value)
    return found


def test_window_medians_and_plug_shares_equal_sorted_windows(spark):
    rows = made_up_rows()
    readings = spark.createDataFrame(rows, READINGS_SCHEMA)
    expected, shares = {}, {}
    for end, meters in windows(rows).items():
        expected[end] = median(value for own in meters.values() for value in own)
        for house in {house for house, _, _ in meters}:
            plugs = [median(own) > expected[end] for meter, own in meters.items() if meter[0] == house]
            shares[house, end * 3600] = (len(plugs), sum(plugs), sum(plugs) / len(plugs))
    assert {row["end"]: row["median"] for row in window_medians(distinct_loads(readings)).collect()} == expected
    assert {(row[0], row[1]): tuple(row[2:]) for row in high_load_plug_share(readings).collect()} == shares


def test_no_readings_give_no_rows(spark):
    assert high_load_plug_share(spark.createDataFrame([], READINGS_SCHEMA)).count() == 0


def test_tasks_grow_with_the_readings(spark, monkeypatch):
    readings = spark.createDataFrame(made_up_rows(), READINGS_SCHEMA)
    monkeypatch.setattr(spread, "TASK_ROWS", 10)
    tasks = readings.count() // 10 + 1
    for rows in (distinct_loads(readings), dedupe_readings(readings), duplicate_readings(readings)):
        assert rows.rdd.getNumPartitions() == tasks
