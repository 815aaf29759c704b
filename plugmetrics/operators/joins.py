"""Join forms of the energy and tariff reports, for callers holding separate tables.

The reports in :mod:`plugmetrics.operators.energy` and
:mod:`plugmetrics.operators.tariff` fuse these joins into single aggregates,
because both sides come from the same readings. When the two sides are
separate tables (for example opening values from one system and closing
values from another), these functions pair them with inner equi-joins on
their composite keys; they give the same rows as the fused forms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugmetrics.schema import PLUG_METER


def squared_deviation(value="energy", mean="mean_energy") -> Column:
    """``(value - mean)^2``, the term behind a sample standard deviation."""
    v = F.col(value) if isinstance(value, str) else value
    m = F.col(mean) if isinstance(mean, str) else mean
    return F.pow(v - m, 2)


def join_house_bounds(closing: DataFrame, opening: DataFrame) -> DataFrame:
    """House energy per day and slot from separate closing and opening totals.

    ``closing`` has ``(house_id, slot, day, closing)``, ``opening`` has
    ``(house_id, slot, day, opening)``; returns ``(house_id, day, slot, energy)``.
    """
    keys = ["house_id", "slot", "day"]
    return closing.join(opening, keys, "inner").select(
        "house_id", "day", "slot", (F.col("closing") - F.col("opening")).alias("energy")
    )


def join_slot_mean(daily: DataFrame, means: DataFrame) -> DataFrame:
    """Attach each ``(house_id, slot)`` mean to its daily energies (many to one)."""
    return daily.join(means, ["house_id", "slot"], "inner").withColumn(
        "squared_deviation", squared_deviation("energy", "mean_energy")
    )


def join_plug_bounds(last: DataFrame, first: DataFrame, meter_keys=PLUG_METER) -> DataFrame:
    """Cell energy from separate last-reading and first-reading tables."""
    keys = [*meter_keys, "day", "slot"]
    return last.join(first, keys, "inner").select(
        *keys, (F.col("last_value") - F.col("first_value")).alias("energy")
    )


def join_tariff_means(peak: DataFrame, offpeak: DataFrame, meter_keys=PLUG_METER) -> DataFrame:
    """Pair peak and off-peak means per meter; meters missing either are dropped."""
    return peak.join(offpeak, list(meter_keys), "inner").withColumn(
        "gap", F.col("peak_mean") - F.col("offpeak_mean")
    )
