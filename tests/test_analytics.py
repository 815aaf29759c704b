"""Checks of the analytic jobs that have no single right answer."""

from __future__ import annotations

import numpy as np
import pandas as pd
from conftest import data_root, duck_for

from plugmetrics.operators import analytics, energy
from plugmetrics.plans import jobs
from plugmetrics.schema import READINGS_SCHEMA


def test_forecast_beats_slot_mean_baseline(spark):
    data_dir = f"{data_root()}/sf0.01"
    pred = jobs.slot_energy_forecast(spark, data_dir).toPandas()
    daily = duck_for(data_dir).sql(energy.HOUSE_SLOT_ENERGY_SQL).df()
    last = daily["day"].max()
    test = daily[daily["day"] > last - 7]
    train = daily[daily["day"] <= last - 7]
    assert len(pred) == len(test)
    assert np.isfinite(pred["predicted_energy"]).all()
    base = train.groupby(["house_id", "slot"])["energy"].mean().rename("base").reset_index()
    t = test.merge(base, on=["house_id", "slot"], how="left").fillna({"base": 0.0})
    t = t.merge(pred, on=["house_id", "day", "slot"])
    mae = (t["energy"] - t["predicted_energy"]).abs().mean()
    base_mae = (t["energy"] - t["base"]).abs().mean()
    assert mae <= 1.1 * base_mae


def test_clusters_are_a_fixed_point(spark):
    data_dir = f"{data_root()}/sf0.01"
    readings = spark.read.parquet(f"{data_dir}/plug_readings.parquet")
    out = analytics.plug_profile_clusters(readings).toPandas()
    prof = analytics.plug_profiles(readings).toPandas()
    df = prof.merge(out, on=["house_id", "plug_id"])
    assert len(df) == len(prof) == len(out)
    dims = analytics.DIMS
    k = out["cluster"].nunique()
    assert sorted(out["cluster"].unique()) == list(range(k))
    centres = df.groupby("cluster")[dims].mean()
    pts = df[dims].to_numpy()
    d2 = ((pts[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d2[np.arange(len(df)), df["cluster"].to_numpy()]
    assert (own <= d2.min(axis=1) + 1e-9).all()
    assert np.allclose(np.sqrt(own), df["distance"], atol=1e-9)


def test_clusters_with_fewer_distinct_profiles(spark):
    # Made-up counters: two meters with identical profiles, one other.
    rows = [
        (1, 1614556800, 0.0, 0, 0, 0, 1), (2, 1614560400, 5.0, 0, 0, 0, 1),
        (3, 1614556800, 0.0, 0, 1, 0, 1), (4, 1614560400, 7.0, 0, 1, 0, 1),
        (5, 1614578400, 0.0, 0, 2, 0, 1), (6, 1614582000, 3.0, 0, 2, 0, 1),
    ]
    readings = spark.createDataFrame(rows, READINGS_SCHEMA)
    out = analytics.plug_profile_clusters(readings).toPandas()
    assert sorted(out["cluster"].unique()) == [0, 1]
    assert np.allclose(out["distance"], 0.0)


def test_anomaly_flags_a_spike_against_brute_force(spark):
    # Made-up loads: a meter at 100 W every 10 minutes for a week, one spike.
    start = 1614556800
    rows = [(i + 1, start + 600 * i, 100.0 + (i % 3), 1, 0, 0, 7) for i in range(7 * 144)]
    rows.append((99999, start + 600 * 500 + 1, 5000.0, 1, 0, 0, 7))
    rows.append((99999, start + 600 * 500 + 1, 5000.0, 1, 0, 0, 7))
    readings = spark.createDataFrame(rows, READINGS_SCHEMA)
    flags = analytics.load_anomaly_detection(readings).toPandas()
    readings_flagged = flags[flags["kind"] == "reading"]
    assert list(readings_flagged["ts"]) == [start + 600 * 500 + 1]
    pdf = pd.DataFrame(rows, columns=[f.name for f in READINGS_SCHEMA]).drop_duplicates("id")
    pdf["hour"] = (pdf["ts"] % 86400) // 3600
    q = pdf.groupby("hour")["value"].quantile([0.25, 0.75]).unstack()
    spike_hour = ((start + 600 * 500 + 1) % 86400) // 3600
    iqr = max(q.loc[spike_hour, 0.75] - q.loc[spike_hour, 0.25], 1.0)
    assert 5000.0 > q.loc[spike_hour, 0.75] + 3 * iqr


def test_approx_quantiles_are_within_rank_tolerance(spark):
    data_dir = f"{data_root()}/sf0.01"
    got = {r.house_id: (r.p50, r.p95, r.p99) for r in jobs.approx_load_quantiles(spark, data_dir).collect()}
    totals = duck_for(data_dir).sql(
        "SELECT house_id, sum(value) AS t FROM plug_readings "
        "WHERE property = 1 AND value IS NOT NULL AND isfinite(value) GROUP BY house_id, ts"
    ).df()
    assert set(got) == set(totals["house_id"])
    for house, group in totals.groupby("house_id"):
        values = np.sort(group["t"].to_numpy())
        n = len(values)
        for q, v in zip((0.5, 0.95, 0.99), got[house]):
            target = int(np.ceil(q * n))
            ranks = np.nonzero(np.isclose(values, v, rtol=0, atol=1e-9))[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * n


def test_approx_distinct_ids_error_bounds(spark):
    data_dir = f"{data_root()}/sf0.01"
    got = jobs.approx_distinct_readings(spark, data_dir).toPandas()
    exact = duck_for(data_dir).sql(
        "SELECT house_id, CAST(ts // 86400 AS INTEGER) AS day, count(DISTINCT id) AS n FROM plug_readings GROUP BY ALL"
    ).df()
    m = exact.merge(got, on=["house_id", "day"], how="outer")
    assert m["n"].notna().all() and m["distinct_ids"].notna().all()
    err = (m["distinct_ids"] - m["n"]).abs() / m["n"]
    assert (err <= 0.05).mean() >= 0.95 and err.max() <= 0.15
