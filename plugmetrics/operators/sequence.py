"""Ordered scans over a meter's readings: counter resets, reporting gaps, sessions.

A meter's history is a sequence ordered by time, and these reports need the
previous reading of the same meter (``lag``) or a running count along it. A
window partitioned by meter alone would put all of one meter's readings into
one task, which fails when a single meter holds a large share of the data.

Instead the history is cut into time buckets. The window runs per ``(meter,
bucket)`` and a small summary with one row per meter and bucket carries the
last reading of each bucket (and running totals) over to the next bucket that
has data. The summary window holds one row per bucket of one meter, and the
join back to the rows reuses the rows' ``(meter, bucket)`` partitioning.

Buckets are an hour wide for every meter unless a job asks for other ones, so a
task orders one meter-hour whatever the length of the meter's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plugmetrics.functions.values import is_usable, order_key
from plugmetrics.schema import HOUSEHOLD_METER, LOAD, WORK

BUCKET = "bucket"
BUCKET_SECONDS = 3600


def time_bucket(ts="ts", bucket_seconds: int = BUCKET_SECONDS) -> F.Column:
    """The bucket of a second: ``floor(ts / bucket_seconds)``, increasing with ts."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return ((t - F.pmod(t, F.lit(bucket_seconds))) / bucket_seconds).cast("long")


def stitch_previous(rows: DataFrame, group, key: str, carry) -> DataFrame:
    """Add ``prev_<c>`` for each column ``c`` in ``carry``: its value in the
    previous row of the same ``group`` when rows are ordered by ``key``.

    ``rows`` must carry a ``bucket`` column (see :func:`time_bucket`) that
    never decreases along ``key``; the group's first row gets nulls.
    """
    group = list(group)
    part = group + [BUCKET]
    w = Window.partitionBy(*part).orderBy(key)
    lagged = rows.select(
        "*", *[F.lag(c).over(w).alias(f"_in_{c}") for c in carry], F.lag(key).over(w).alias("_in_key")
    )
    # One row per (group, bucket), from a map-side combined aggregate: only the
    # small summary is shuffled, then ordered per group.
    last = rows.groupBy(*part).agg(*[F.max_by(c, key).alias(f"_last_{c}") for c in carry])
    over_buckets = Window.partitionBy(*group).orderBy(BUCKET)
    prior = last.select(*part, *[F.lag(f"_last_{c}").over(over_buckets).alias(f"_prior_{c}") for c in carry])
    joined = lagged.join(prior, part)
    first = F.col("_in_key").isNull()
    return joined.select(
        *rows.columns,
        *[F.when(first, F.col(f"_prior_{c}")).otherwise(F.col(f"_in_{c}")).alias(f"prev_{c}") for c in carry],
    )


def running_count(rows: DataFrame, group, key: str, flag: str, name: str) -> DataFrame:
    """Add ``name``: the number of rows with ``flag`` set up to and including
    each row of its ``group``, ordered by ``key`` across buckets; rows with
    equal keys get the same number."""
    group = list(group)
    part = group + [BUCKET]
    # A range frame gives rows with equal keys (re-sent copies) the same count,
    # whatever order the sort puts them in.
    upto = Window.partitionBy(*part).orderBy(key).rangeBetween(Window.unboundedPreceding, 0)
    local = rows.withColumn("_local", F.sum(F.col(flag).cast("long")).over(upto))
    per_bucket = rows.groupBy(*part).agg(F.sum(F.col(flag).cast("long")).alias("_bucket_count"))
    before = Window.partitionBy(*group).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(*part, F.coalesce(F.sum("_bucket_count").over(before), F.lit(0)).alias("_prior"))
    return local.join(prior, part).select(*rows.columns, (F.col("_prior") + F.col("_local")).alias(name))


def counter_resets(
    readings: DataFrame, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Readings whose work counter is below the meter's previous reading.

    Meters are ``(house_id, household_id, plug_id)`` ordered by ``(ts, id)``.
    Copies of an id sort next to each other with equal values, so they never
    count as a drop and need no separate deduplication.
    """
    rows = (
        readings.filter((F.col("property") == WORK) & is_usable("value"))
        .select(*HOUSEHOLD_METER, "id", "ts", "value", order_key("ts", "id").alias("k"))
    )
    rows = rows.withColumn(BUCKET, time_bucket("ts", bucket_seconds))
    seq = stitch_previous(rows, HOUSEHOLD_METER, "k", ["value"])
    return seq.filter(F.col("value") < F.col("prev_value")).select(
        *HOUSEHOLD_METER,
        "id",
        "ts",
        "value",
        F.col("prev_value").alias("previous_value"),
        (F.col("prev_value") - F.col("value")).alias("drop"),
    )


def reporting_gaps(
    readings: DataFrame,
    max_gap: int = 21600,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Stretches longer than ``max_gap`` seconds without a reading of one kind.

    Per meter and property (0 or 1, whatever the value) consecutive distinct
    seconds more than ``max_gap`` apart form a gap. Equal seconds (copies or
    ties) are zero apart and never form one.
    """
    group = HOUSEHOLD_METER + ("property",)
    rows = (
        readings.filter(F.col("property").isin(WORK, LOAD))
        .select(*group, "ts")
    )
    rows = rows.withColumn(BUCKET, time_bucket("ts", bucket_seconds))
    seq = stitch_previous(rows, group, "ts", ["ts"])
    return seq.filter(F.col("ts") - F.col("prev_ts") > max_gap).select(
        *group,
        F.col("prev_ts").alias("gap_start"),
        F.col("ts").alias("gap_end"),
        (F.col("ts") - F.col("prev_ts")).alias("gap_seconds"),
    )


def load_sessions(
    readings: DataFrame,
    on_watts: float = 10.0,
    max_gap: int = 900,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Periods in which a plug was on: runs of readings above ``on_watts``, each
    at most ``max_gap`` seconds after the previous one.

    A session is numbered by the running count of session starts along the
    meter's history; the final aggregate per session is partial, so even a
    session that spans weeks is combined map-side.
    """
    rows = (
        readings.filter((F.col("property") == LOAD) & is_usable("value") & (F.col("value") > on_watts))
        .select(*HOUSEHOLD_METER, "ts", "value", order_key("ts", "id").alias("k"))
    )
    rows = rows.withColumn(BUCKET, time_bucket("ts", bucket_seconds))
    seq = stitch_previous(rows, HOUSEHOLD_METER, "k", ["ts", "k"])
    flagged = seq.withColumn("is_copy", F.coalesce(F.col("prev_k") == F.col("k"), F.lit(False))).withColumn(
        "starts", F.col("prev_ts").isNull() | (F.col("ts") - F.col("prev_ts") > max_gap)
    )
    numbered = running_count(flagged, HOUSEHOLD_METER, "k", "starts", "session_no")
    return (
        numbered.groupBy(*HOUSEHOLD_METER, "session_no")
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count(F.when(~F.col("is_copy"), 1)).alias("readings"),
            F.max("value").alias("max_load"),
        )
        .drop("session_no")
    )


# Reference SQL (DuckDB): the same scans with windows over whole meters.

COUNTER_RESETS_SQL = """
SELECT house_id, household_id, plug_id, id, ts, value, prev AS previous_value, prev - value AS drop FROM (
  SELECT *, lag(value) OVER (PARTITION BY house_id, household_id, plug_id ORDER BY ts, id) AS prev
  FROM (SELECT DISTINCT id, ts, value, house_id, household_id, plug_id FROM plug_readings
        WHERE property = 0 AND value IS NOT NULL AND isfinite(value)))
WHERE value < prev
"""

REPORTING_GAPS_SQL = """
SELECT house_id, household_id, plug_id, property, prev AS gap_start, ts AS gap_end, ts - prev AS gap_seconds FROM (
  SELECT *, lag(ts) OVER (PARTITION BY house_id, household_id, plug_id, property ORDER BY ts) AS prev
  FROM (SELECT DISTINCT house_id, household_id, plug_id, property, ts FROM plug_readings
        WHERE property IN (0, 1)))
WHERE ts - prev > 21600
"""

LOAD_SESSIONS_SQL = """
WITH d AS (
  SELECT DISTINCT id, ts, value, house_id, household_id, plug_id FROM plug_readings
  WHERE property = 1 AND value IS NOT NULL AND isfinite(value) AND value > 10
), s AS (
  SELECT *, CASE WHEN lag(ts) OVER m IS NULL OR ts - lag(ts) OVER m > 900 THEN 1 ELSE 0 END AS starts
  FROM d WINDOW m AS (PARTITION BY house_id, household_id, plug_id ORDER BY ts, id)
), n AS (
  SELECT *, sum(starts) OVER (PARTITION BY house_id, household_id, plug_id ORDER BY ts, id
                              ROWS UNBOUNDED PRECEDING) AS session_no
  FROM s
)
SELECT house_id, household_id, plug_id, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS readings, max(value) AS max_load
FROM n GROUP BY house_id, household_id, plug_id, session_no
"""
