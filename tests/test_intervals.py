"""Reports on the time between readings against second-by-second versions.

All readings are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict
from statistics import median

import pytest
from conftest import data_root

from plugmetrics.operators import alignment, intervals
from plugmetrics.schema import READINGS_SCHEMA
from plugmetrics.sources.readings import read_readings

DAY = 1614556800


@pytest.fixture(scope="module")
def rows():
    """Two houses over two days with ties, copies, a pause of over six hours, a reset and unusable values."""
    rng, found = random.Random(2), []
    for house, plug in ((0, 0), (0, 1), (7, 0)):
        ts, counter = DAY + rng.randint(0, 9000), 5.0
        while ts < DAY + 2 * 86400:
            counter = counter + rng.random() if rng.random() < 0.95 else 0.25
            found.append((len(found), ts, rng.choice([0.0, 3.0, 5.0, 5.5, 80.0]), 1, plug, 0, house))
            found.append((len(found), ts + rng.randint(0, 5), counter, 0, plug, 0, house))
            if rng.random() < 0.2:  # another value for the same second
                found.append((len(found), ts, 40.0, 1, plug, 0, house))
            ts += rng.choice([60, 600, 1800, 3600, 3601, 21600, 21601])
    found += [(9001, DAY + 50, None, 1, 0, 0, 0), (9002, DAY + 50, float("nan"), 0, 0, 0, 0), (9003, DAY, 1.0, 2, 0, 0, 0)]
    return found + found[:9]


def usable(rows, kind, choose):
    """Value by second of every meter."""
    seen = defaultdict(lambda: defaultdict(set))
    for id_, ts, value, property_, plug, household, house in rows:
        if property_ == kind and value is not None and math.isfinite(value):
            seen[house, household, plug][ts].add((id_, value))
    return {meter: {ts: choose(values) for ts, values in sorted(own.items())} for meter, own in seen.items()}


def loads_by_second(rows):
    for meter, own in usable(rows, 1, lambda values: max(values)[1]).items():
        for a, b in zip(list(own), list(own)[1:]):
            if b - a <= 21600:
                yield from ((meter, second, own[a]) for second in range(a, b))


def house_hours(rows):
    sums = defaultdict(lambda: [0.0, 0])
    for meter, second, load in loads_by_second(rows):
        sums[meter, second // 3600][0] += load
        sums[meter, second // 3600][1] += 1
    hours = defaultdict(float)
    for (meter, hour), (total, seconds) in sums.items():
        hours[meter[0], hour] += total / seconds
    return hours, sums


def energy_by_hour(rows):
    hours = defaultdict(float)
    for meter, own in usable(rows, 0, lambda values: min(v for _, v in values)).items():
        seconds = list(own)
        hours[meter, seconds[-1] // 3600] += 0.0
        for a, b in zip(seconds, seconds[1:]):
            step = own[b] - own[a] if own[b] >= own[a] else own[b]
            for second in range(a, b):
                hours[meter, second // 3600] += step / (b - a)
    return hours


def test_hourly_energy(spark, rows):
    found = intervals.hourly_meter_energy(spark.createDataFrame(rows, READINGS_SCHEMA)).collect()
    expected = energy_by_hour(rows)
    got = {((r.house_id, r.household_id, r.plug_id), r.hour_start // 3600): r.energy for r in found}
    assert len(found) == len(got) and got == pytest.approx(dict(expected))
    counted = sum(len(own) for own in usable(rows, 0, min).values())
    assert sum(r.readings for r in found) == counted


def test_baseload_and_standby(spark, rows):
    readings, (hours, _) = spark.createDataFrame(rows, READINGS_SCHEMA), house_hours(rows)
    nights = defaultdict(list)
    for (house, hour), load in hours.items():
        if hour % 24 < 6:
            nights[house, hour // 24].append(load)
    found = {(r.house_id, r.day): (r.baseload, r.hours) for r in intervals.house_baseload(readings).collect()}
    assert found == {night: (pytest.approx(min(loads)), len(loads)) for night, loads in nights.items()}
    previous = 0
    for watts in (0, 5, 100):
        low = defaultdict(lambda: [0.0, 0])
        for meter, second, load in loads_by_second(rows):
            if load <= watts:
                low[meter, second // 86400][0] += load / 3_600_000
                low[meter, second // 86400][1] += 1
        got = intervals.plug_standby_energy(readings, watts).collect()
        assert {((r.house_id, r.household_id, r.plug_id), r.day): (r.standby_energy, r.standby_seconds) for r in got} == {
            key: (pytest.approx(energy), seconds) for key, (energy, seconds) in low.items()
        }
        total = sum(r.standby_seconds for r in got)
        assert total >= previous
        previous = total


def test_prediction_uses_earlier_loads_only(spark, rows):
    hours, _ = house_hours(rows)
    expected = {}
    for (house, hour), load in hours.items():
        past = [earlier for (h, at), earlier in hours.items() if h == house and at < hour + 2 and (hour + 2 - at) % 24 == 0]
        if past:
            expected[house, hour + 2] = ((load + median(past)) / 2, hours.get((house, hour + 2)))
    found = intervals.house_load_prediction(spark.createDataFrame(rows, READINGS_SCHEMA)).collect()
    got = {(r.house_id, r.hour_start // 3600): (r.predicted_load, r.actual_load) for r in found}
    assert set(got) == set(expected) and any(actual is None for _, actual in got.values())
    for key, (predicted, actual) in expected.items():
        assert got[key] == (pytest.approx(predicted), actual if actual is None else pytest.approx(actual))


def test_faulty_meter_stands_out(spark):
    def meter(plug, counter_share):
        for minute in range(0, 300, 5):
            ts = DAY + 60 * minute
            yield 2 * minute + plug * 10000, ts, 1200.0, 1, plug, 0, 0
            yield 2 * minute + 1 + plug * 10000, ts, counter_share * 1.2 * minute / 60, 0, plug, 0, 0

    rows = [*meter(0, 1.0), *meter(1, 0.5)]
    found = {r.plug_id: r for r in intervals.meter_cross_check(spark.createDataFrame(rows, READINGS_SCHEMA)).collect()}
    # The last hour is covered for 55 minutes only.
    assert {plug: r.hours for plug, r in found.items()} == {0: 4, 1: 4}
    assert found[0].difference == pytest.approx(0) and found[1].difference == pytest.approx(-2.4)


def aligned(rows, offset=2):
    """The rule, followed second by second through each house's history."""
    by_second, instants, start = defaultdict(dict), {}, {}
    for meter, own in usable(rows, 1, lambda values: max(values)[1]).items():
        for ts, value in own.items():
            by_second[meter[0], ts][meter] = value
    for house, ts in sorted(by_second):
        if house not in start or ts > start[house] + offset:
            start[house] = ts
        instants.setdefault((house, start[house]), {}).update(by_second[house, ts])
    return {key: (pytest.approx(sum(loads.values())), len(loads)) for key, loads in instants.items()}


def aligned_rows(readings, **options):
    return {(r.house_id, r.ts): (r.total_load, r.meters) for r in alignment.aligned_house_load(readings, **options).collect()}


@pytest.mark.parametrize("offset", [0, 2, 7])
def test_instants_without_any_pause(spark, offset):
    rng = random.Random(offset)
    rows = [(i, DAY + 3000 + i - rng.randint(0, 1), float(i % 9), 1, i % 3, 0, 0) for i in range(9000)]
    rows += [(20000 + i, DAY + 7199 + 3600 * i, 1.0, 1, 0, 0, 5) for i in range(4)]
    assert aligned_rows(spark.createDataFrame(rows, READINGS_SCHEMA), max_offset=offset) == aligned(rows, offset)


def test_instants_of_stored_readings(spark):
    readings = read_readings(spark, f"{data_root()}/sf0.01")
    assert aligned_rows(readings) == aligned([tuple(row) for row in readings.collect()])
