"""Column names, types and property codes shared by every module."""

from pyspark.sql import types as T

# Property codes of the feed: 1 is instantaneous load in watts, 0 the cumulative
# work counter in kWh. Other codes carry no known meaning and are ignored.
LOAD = 1
WORK = 0

READING_COLUMNS = ("id", "ts", "value", "property", "plug_id", "household_id", "house_id")

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("property", T.IntegerType()),
        T.StructField("plug_id", T.IntegerType()),
        T.StructField("household_id", T.IntegerType()),
        T.StructField("house_id", T.IntegerType()),
    ]
)

RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# The default meter key merges plugs that share an id across households of one
# house, as the first version of the reports did. Pass HOUSEHOLD_METER to keep
# them apart.
PLUG_METER = ("house_id", "plug_id")
HOUSEHOLD_METER = ("house_id", "household_id", "plug_id")

# Folder names of the four report results.
PEAK_RESULT = "query1output"
MEAN_RESULT = "query2mean"
STDDEV_RESULT = "query2standardDeviation"
GAP_RESULT = "query3"
RESULT_NAMES = (PEAK_RESULT, MEAN_RESULT, STDDEV_RESULT, GAP_RESULT)

#: ``maxFileAge`` of file streams. By default they forget, and ignore, files more
#: than a week older than the newest; a late or repeated delivery would be lost
#: or taken twice. Spark keeps every path it has taken.
ALL_FILES = "36500d"
