"""Combined load of a house from readings that are a little apart.

Plugs of one house rarely report in the same second. An instant begins with the first
reading that belongs to none yet and takes all readings up to ``max_offset`` seconds
later, so where it begins depends on the one before. Following a house's history
from its start would put all of it into one task. Instead each hour is followed once
for every second at which its first free reading may lie: the instant before reaches at
most ``max_offset`` seconds into it. What remains to be followed in order is one short row
an hour.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmetrics.functions.values import is_usable
from plugmetrics.operators.sequence import BUCKET_SECONDS, time_bucket
from plugmetrics.schema import HOUSEHOLD_METER, LOAD


def _entries(hours: DataFrame, max_offset: int) -> DataFrame:
    """``free``: the first second of each house's hour that no earlier instant takes.

    ``ends`` of an hour holds, for each number of seconds taken at its start, the first free second after it.
    """

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("bucket")
        free, found = None, []
        for start, ends in zip(rows["bucket"] * BUCKET_SECONDS, rows["ends"], strict=True):
            free = start if free is None else max(start, free)
            found.append(free)
            free = ends[free - start]
        return pd.DataFrame({"house_id": rows["house_id"], "bucket": rows["bucket"], "free": found})

    return hours.select("house_id", "bucket", "ends").groupBy("house_id").applyInPandas(follow, "house_id int, bucket long, free long")


def instants(seconds: DataFrame, max_offset: int) -> DataFrame:
    """``house_id, ts, start`` for every distinct ``house_id, ts``: where the second's instant begins."""
    hours = seconds.groupBy("house_id", time_bucket("ts").alias("bucket")).agg(F.sort_array(F.collect_set("ts")).alias("seconds"))

    def end(taken: int):
        first = F.col("bucket") * BUCKET_SECONDS + taken
        return F.aggregate("seconds", first, lambda free, ts: F.when(ts >= free, ts + max_offset + 1).otherwise(free))

    # At most one entry a second: an hour's list is small, however many readings it has.
    hours = hours.withColumn("ends", F.array(*(end(taken) for taken in range(max_offset + 1))))

    def starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for house, free, seconds_ in zip(rows["house_id"], rows["free"], rows["seconds"], strict=True):
                start = free - max_offset - 1
                for ts in seconds_:
                    if ts > start + max_offset:
                        start = ts
                    found.append((house, ts, start))
            yield pd.DataFrame(found, columns=["house_id", "ts", "start"])

    followed = hours.select("house_id", "bucket", "seconds").join(_entries(hours, max_offset), ["house_id", "bucket"])
    return followed.mapInPandas(starts, "house_id int, ts long, start long")


def aligned_house_load(readings: DataFrame, max_offset: int = 2) -> DataFrame:
    """Total load and number of meters of every house and instant of up to ``max_offset`` seconds.

    ``ts`` is the second it begins. Each meter counts with its latest reading in the
    instant, by time and then id.
    """
    loads = (
        readings.filter((F.col("property") == LOAD) & is_usable("value"))
        .groupBy(*HOUSEHOLD_METER, "ts")
        .agg(F.max_by("value", "id").alias("value"))
    )
    placed = loads.join(instants(loads.select("house_id", "ts"), max_offset), ["house_id", "ts"])
    latest = placed.groupBy(*HOUSEHOLD_METER, "start").agg(F.max_by("value", "ts").alias("value"))
    return latest.groupBy("house_id", F.col("start").alias("ts")).agg(F.sum("value").alias("total_load"), F.count("*").alias("meters"))
