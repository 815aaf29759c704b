"""Analytic reports: load outliers, anomaly flags, slot-energy forecast, plug profiles.

All model fitting is expressed as Spark aggregates. Per-meter or per-house
statistics are partial aggregates joined back on their key (one row per meter
or per meter and hour, which adaptive execution broadcasts when it is small),
so no single task ever holds a large meter's readings. Only small summaries
reach the driver: a few validation errors, the largest day, and the k cluster
centres of each k-means step.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmetrics.functions.time import day_of_week, epoch_day, hour_of_day
from plugmetrics.operators.cells import cell_table
from plugmetrics.operators.energy import house_slot_energy
from plugmetrics.operators.load import load_readings
from plugmetrics.schema import HOUSEHOLD_METER, PLUG_METER
from plugmetrics.session import checkpoint_root


def distinct_load_readings(readings: DataFrame) -> DataFrame:
    """Usable load readings, one row per id (copies are identical)."""
    return load_readings(readings).select(*HOUSEHOLD_METER, "id", "ts", "value").dropDuplicates(["id"])


def load_outliers(readings: DataFrame, z_limit: float = 4.0) -> DataFrame:
    """Load readings more than ``z_limit`` population deviations from their meter's mean."""
    rows = distinct_load_readings(readings)
    stats = rows.groupBy(*HOUSEHOLD_METER).agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd")
    )
    z = (F.col("value") - F.col("mean")) / F.col("sd")
    return (
        rows.join(stats, list(HOUSEHOLD_METER))
        .filter((F.col("sd") > 0) & (F.abs(F.col("value") - F.col("mean")) > z_limit * F.col("sd")))
        .select("id", *HOUSEHOLD_METER, "ts", "value", z.alias("z"))
    )


def load_anomaly_detection(readings: DataFrame, fence: float = 3.0, floor_watts: float = 1.0) -> DataFrame:
    """Readings and days whose load departs from the meter's normal pattern.

    The normal pattern of a meter is, per UTC hour of the day, the quartiles of
    its load readings (approximate, mergeable sketches). A reading is flagged
    when it lies more than ``fence`` interquartile ranges outside the
    quartiles of its hour (the range is at least ``floor_watts``). A day is
    flagged the same way against the quartiles of the meter's daily mean load.
    Returns ``(kind, house_id, household_id, plug_id, day, ts, value,
    expected, score)`` with kind ``reading`` or ``day``; ``expected`` is the
    median and ``score`` the distance from it in interquartile ranges.
    """
    rows = distinct_load_readings(readings).withColumn("hour", hour_of_day("ts")).withColumn("day", epoch_day("ts"))
    meter = list(HOUSEHOLD_METER)

    def fenced(df: DataFrame, keys: list[str], value: str) -> DataFrame:
        q = df.groupBy(*keys).agg(F.percentile_approx(value, [0.25, 0.5, 0.75], 1000).alias("q"))
        iqr = F.greatest(F.col("q")[2] - F.col("q")[0], F.lit(floor_watts))
        return q.select(
            *keys,
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("expected"),
            F.col("q")[2].alias("q3"),
            iqr.alias("iqr"),
        )

    def flag(df: DataFrame, value: str) -> DataFrame:
        out = (F.col(value) > F.col("q3") + fence * F.col("iqr")) | (F.col(value) < F.col("q1") - fence * F.col("iqr"))
        return df.filter(out).withColumn("score", (F.col(value) - F.col("expected")) / F.col("iqr"))

    by_hour = fenced(rows, meter + ["hour"], "value")
    reading_flags = flag(rows.join(by_hour, meter + ["hour"]), "value").select(
        F.lit("reading").alias("kind"), *meter, "day", "ts", "value", "expected", "score"
    )
    daily = rows.groupBy(*meter, "day").agg(F.avg("value").alias("value"))
    day_flags = flag(daily.join(fenced(daily, meter, "value"), meter), "value").select(
        F.lit("day").alias("kind"), *meter, "day", F.lit(None).cast("long").alias("ts"), "value", "expected", "score"
    )
    return reading_flags.unionByName(day_flags)


def _mae(pred: DataFrame, truth: str = "energy", guess: str = "predicted_energy") -> float:
    row = pred.agg(F.avg(F.abs(F.col(truth) - F.col(guess)))).first()
    return row[0] if row and row[0] is not None else math.inf


def _slot_models(train: DataFrame) -> dict[str, tuple[list[str], DataFrame]]:
    """Candidate forecasts fitted on ``train``: keys and one prediction per key."""
    with_kind = train.withColumn("weekend", day_of_week("day").isin(1, 7))
    return {
        "slot_mean": (["house_id", "slot"], train.groupBy("house_id", "slot").agg(F.avg("energy").alias("p"))),
        "slot_median": (
            ["house_id", "slot"],
            train.groupBy("house_id", "slot").agg(F.percentile_approx("energy", 0.5, 10000).alias("p")),
        ),
        "daytype_mean": (
            ["house_id", "slot", "weekend"],
            with_kind.groupBy("house_id", "slot", "weekend").agg(F.avg("energy").alias("p")),
        ),
    }


def _predict(rows: DataFrame, model: tuple[list[str], DataFrame], fallback: DataFrame) -> DataFrame:
    keys, table = model
    rows = rows.withColumn("weekend", day_of_week("day").isin(1, 7))
    return (
        rows.join(table, keys, "left")
        .join(fallback.withColumnRenamed("p", "fallback"), ["house_id", "slot"], "left")
        .withColumn("predicted_energy", F.coalesce("p", "fallback", F.lit(0.0)))
        .drop("p", "fallback", "weekend")
    )


def slot_energy_forecast(readings: DataFrame, test_days: int = 7, margin: float = 0.95) -> DataFrame:
    """Forecast each house's energy per slot for the last ``test_days`` days.

    Training rows are the house-day-slot energies before the test days. The
    last ``test_days`` of the training rows are held out to choose between a
    per-slot mean, a per-slot median and a per-slot mean split by working day
    and weekend; a candidate replaces the mean only when its held-out error is
    below ``margin`` times the mean's. The chosen model is refitted on all
    training rows (falling back to the slot mean, then 0, where it has no
    value).
    """
    checkpoint_root(readings.sparkSession)
    daily = house_slot_energy(readings).checkpoint()
    last = daily.agg(F.max("day")).first()[0]
    cut = last - test_days
    train = daily.filter(F.col("day") <= cut)
    test = daily.filter(F.col("day") > cut)

    fit = train.filter(F.col("day") <= cut - test_days)
    held = train.filter(F.col("day") > cut - test_days)
    candidates = _slot_models(fit)
    fallback = candidates["slot_mean"][1]
    errors = {name: _mae(_predict(held, model, fallback)) for name, model in candidates.items()}
    best = min(errors, key=errors.get)
    if errors[best] >= margin * errors["slot_mean"]:
        best = "slot_mean"

    final = _slot_models(train)
    return _predict(test, final[best], final["slot_mean"][1]).select(
        "house_id", "day", "slot", "predicted_energy"
    )


def plug_profiles(readings: DataFrame) -> DataFrame:
    """Per meter ``(house_id, plug_id)``: share of its positive cell energy in each slot."""
    pos = F.greatest(F.col("energy"), F.lit(0.0))
    sums = cell_table(readings).groupBy(*PLUG_METER).agg(
        *[F.sum(F.when(F.col("slot") == s, pos).otherwise(0.0)).alias(f"e{s}") for s in range(4)]
    )
    total = sum(F.col(f"e{s}") for s in range(4))
    return sums.filter(total > 0).select(*PLUG_METER, *[(F.col(f"e{s}") / total).alias(f"p{s}") for s in range(4)])


DIMS = [f"p{s}" for s in range(4)]


def _sq_dist(centre: list[float]) -> F.Column:
    return sum((F.col(d) - F.lit(c)) ** 2 for d, c in zip(DIMS, centre))


def _assign(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Nearest centre (lowest index on ties) and squared distance to it."""
    dists = [_sq_dist(c) for c in centres]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    cluster = F.lit(len(dists) - 1)
    for i in range(len(dists) - 2, -1, -1):
        cluster = F.when(dists[i] == best, F.lit(i)).otherwise(cluster)
    return points.withColumn("cluster", cluster.cast("int")).withColumn("sq", best)


def plug_profile_clusters(readings: DataFrame, k: int = 4) -> DataFrame:
    """Group meters into ``k`` usage profiles with k-means (Lloyd's algorithm).

    Profiles are four slot shares per meter. Centres start at mutually distant
    profiles (farthest-point seeding) and move to their members' means until
    no meter changes its cluster; a centre that loses all members is reseeded at the
    profile farthest from its centre. Each step is one aggregate over the
    checkpointed profile table; the k centres are passed back into the next
    step's expressions as literals. Returns ``(house_id, plug_id, cluster,
    distance)`` with the Euclidean distance to the final centre.
    """
    checkpoint_root(readings.sparkSession)
    points = plug_profiles(readings).checkpoint()
    distinct = points.select(*DIMS).distinct().count()
    k = min(k, distinct)
    if k == 0:
        return points.select(*PLUG_METER, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))

    first = points.orderBy(*PLUG_METER).select(*DIMS).first()
    centres = [list(first)]
    while len(centres) < k:
        nearest = F.least(*[_sq_dist(c) for c in centres]) if len(centres) > 1 else _sq_dist(centres[0])
        far = points.withColumn("d", nearest).orderBy(F.desc("d"), *PLUG_METER).select(*DIMS).first()
        centres.append(list(far))

    seen = set()
    while True:  # every step lowers the summed distance, so an assignment comes back only at the end
        assigned = _assign(points, centres)
        members = F.bit_xor(F.xxhash64(*PLUG_METER)).alias("members")
        means = assigned.groupBy("cluster").agg(members, *[F.avg(d).alias(d) for d in DIMS]).collect()
        moved = {r["cluster"]: [r[d] for d in DIMS] for r in means}
        new = []
        for i, c in enumerate(centres):
            if i in moved:
                new.append(moved[i])
            else:
                far = assigned.orderBy(F.desc("sq"), *PLUG_METER).select(*DIMS).first()
                new.append(list(far))
        centres, now = new, frozenset((r["cluster"], r["members"]) for r in means)
        if now in seen:
            break
        seen.add(now)

    return _assign(points, centres).select(*PLUG_METER, "cluster", F.sqrt("sq").alias("distance"))


# Reference SQL (DuckDB) for the load outliers.

LOAD_OUTLIERS_SQL = """
WITH d AS (
  SELECT DISTINCT id, ts, value, house_id, household_id, plug_id FROM plug_readings
  WHERE property = 1 AND value IS NOT NULL AND isfinite(value)
), s AS (
  SELECT house_id, household_id, plug_id, avg(value) AS m, stddev_pop(value) AS sd FROM d GROUP BY ALL
)
SELECT id, house_id, household_id, plug_id, ts, value, (value - m) / sd AS z
FROM d JOIN s USING (house_id, household_id, plug_id)
WHERE sd > 0 AND abs(value - m) > 4 * sd
"""
