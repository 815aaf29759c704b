"""Column expressions: time buckets, value checks, line parsing, number text."""

from plugmetrics.functions.time import (
    day_of_week,
    epoch_day,
    hour_of_day,
    is_peak,
    time_slot,
    week_start,
)
from plugmetrics.functions.values import is_usable, order_key, order_key_id, order_key_ts

__all__ = [
    "day_of_week",
    "epoch_day",
    "hour_of_day",
    "is_peak",
    "time_slot",
    "week_start",
    "is_usable",
    "order_key",
    "order_key_id",
    "order_key_ts",
]
