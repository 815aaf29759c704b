"""Smart-plug energy analytics on Spark DataFrames.

Readings come from smart plugs grouped into households and houses. Each plug
reports an instantaneous load (watts, property 1) and a cumulative work counter
(kWh, property 0). The library turns those readings into house load peaks,
per-slot energy statistics, tariff-gap rankings and data-quality reports, and
ingests, lands and exports the files around them.

Every public function takes and returns DataFrames (or paths) and leaves the
physical plan to Catalyst; nothing collects data to the driver.
"""

from plugmetrics.schema import LOAD, WORK, READINGS_SCHEMA

__all__ = ["LOAD", "WORK", "READINGS_SCHEMA"]
