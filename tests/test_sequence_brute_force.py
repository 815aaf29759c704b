"""Ordered scans against a row-by-row pandas computation on generated readings.

The generated readings are made up for the test: few meters, a narrow time
range (so seconds repeat), re-sent copies, counter drops and unusable values.
A row budget of two per bucket forces every meter's history into many buckets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from compare import assert_same_rows, rows_of_spark
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plugmetrics.operators import cells, sequence
from plugmetrics.schema import READINGS_SCHEMA

METER = ["house_id", "household_id", "plug_id"]


@st.composite
def readings(draw):
    n = draw(st.integers(min_value=5, max_value=120))
    rng = np.random.default_rng(draw(st.integers(min_value=0, max_value=2**31)))
    ts = 1614556800 + rng.integers(0, 3 * 86400, size=n) // rng.choice([1, 600, 3600], size=n) * 1
    rows = pd.DataFrame({
        "id": np.arange(1, n + 1),
        "ts": ts,
        "value": np.round(rng.choice([0.0, 3.0, 12.0, 40.0, 500.0], size=n) + rng.random(n) * 20, 1),
        "property": rng.choice([0, 1, 1, 0, 2], size=n),
        "plug_id": rng.integers(0, 2, size=n),
        "household_id": rng.integers(0, 2, size=n),
        "house_id": rng.integers(0, 2, size=n),
    })
    rows.loc[rng.random(n) < 0.05, "value"] = np.nan
    copies = rows.sample(frac=0.2, random_state=int(rng.integers(0, 1000)))
    return pd.concat([rows, copies]).sample(frac=1.0, random_state=1).reset_index(drop=True)


def usable(df, prop):
    d = df[(df.property == prop) & np.isfinite(df.value)]
    return d.drop_duplicates("id").sort_values(["ts", "id"])


def brute_resets(df):
    out = []
    for _, g in usable(df, 0).groupby(METER):
        prev = g.value.shift()
        hit = g[g.value < prev]
        for (_, r), p in zip(hit.iterrows(), prev[g.value < prev]):
            out.append((r.house_id, r.household_id, r.plug_id, r.id, r.ts, r.value, p, p - r.value))
    return out


def brute_sessions(df, on=10.0, gap=900):
    out = []
    d = usable(df, 1)
    for key, g in d[d.value > on].groupby(METER):
        start = None
        for _, r in g.iterrows():
            if start is None or r.ts - last > gap:
                if start is not None:
                    out.append((*key, start, last, count, top))
                start, count, top = r.ts, 0, r.value
            last, count, top = r.ts, count + 1, max(top, r.value)
        out.append((*key, start, last, count, top))
    return out


def brute_gaps(df, gap=21600):
    out = []
    d = df[df.property.isin([0, 1])]
    for key, g in d.groupby(METER + ["property"]):
        ts = np.unique(g.ts)
        for a, b in zip(ts[:-1], ts[1:]):
            if b - a > gap:
                out.append((*key, a, b, b - a))
    return out


def brute_reset_aware(df):
    d = usable(df, 0).copy()
    d["day"] = d.ts // 86400
    d["slot"] = (d.ts % 86400) // 21600
    out = []
    for key, g in d.groupby(METER + ["day", "slot"]):
        v = g.value.to_numpy()
        steps = [x - p if x - p >= 0 else x for p, x in zip(v[:-1], v[1:])]
        out.append((*key, float(sum(steps)), sum(1 for p, x in zip(v[:-1], v[1:]) if x - p < 0)))
    return out


def norm(rows):
    return [tuple(x.item() if hasattr(x, "item") else x for x in r) for r in rows]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(readings())
def test_ordered_scans_match_brute_force(spark, pdf):
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None).values.tolist(), READINGS_SCHEMA)
    for width in (3600, 7):
        assert_same_rows(rows_of_spark(sequence.counter_resets(df, bucket_seconds=width)), norm(brute_resets(pdf)))
        assert_same_rows(rows_of_spark(sequence.load_sessions(df, bucket_seconds=width)), norm(brute_sessions(pdf)))
        assert_same_rows(rows_of_spark(sequence.reporting_gaps(df, bucket_seconds=width)), norm(brute_gaps(pdf)))
        assert_same_rows(
            rows_of_spark(cells.reset_aware_plug_energy(df, bucket_seconds=width)), norm(brute_reset_aware(pdf))
        )
