"""Writing report results: tuple text, headed CSV, JSON documents, Parquet.

The report's native format is one printed tuple per line, ``(house_id,v)`` or
``((house_id,k),v)``, with doubles in the JVM's shortest-digits form. Spark's
own double-to-string cast prints exactly that form, so lines are built with
SQL functions and written with the text writer; nothing passes through Python.

The exports read such tuple text back: parentheses are removed, fields split,
and each result directory gets a headed CSV folder, or all lines go to one
append-only document collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugmetrics.schema import GAP_RESULT, MEAN_RESULT, PEAK_RESULT, STDDEV_RESULT

# Value column of each result folder, and the name of its second key.
VALUE_NAMES = {
    PEAK_RESULT: "max_load",
    MEAN_RESULT: "mean_energy",
    STDDEV_RESULT: "stddev_energy",
    GAP_RESULT: "gap",
}
SECOND_KEY_NAMES = {PEAK_RESULT: None, MEAN_RESULT: "slot", STDDEV_RESULT: "slot", GAP_RESULT: "plug_id"}


def jvm_double_text(value) -> F.Column:
    """A double as the JVM prints it (``1.0E-4``, ``-0.0``); null prints as ``NaN``."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(v.cast("string"), F.lit("NaN"))


def tuple_line(house_id="house_id", second_key="second_key", value="value") -> F.Column:
    """``(h,v)`` when ``second_key`` is null, else ``((h,k),v)``."""
    h = F.col(house_id).cast("string")
    k = F.col(second_key)
    v = jvm_double_text(value)
    return F.when(k.isNull(), F.concat(F.lit("("), h, F.lit(","), v, F.lit(")"))).otherwise(
        F.concat(F.lit("(("), h, F.lit(","), k.cast("string"), F.lit("),"), v, F.lit(")"))
    )


def tagged_results(peaks: DataFrame, stats: DataFrame, gaps: DataFrame) -> DataFrame:
    """The three report results as ``(result, house_id, second_key, value)`` rows."""
    return (
        peaks.select(F.lit(PEAK_RESULT).alias("result"), "house_id", F.lit(None).cast("int").alias("second_key"), F.col("max_load").alias("value"))
        .unionByName(stats.select(F.lit(MEAN_RESULT).alias("result"), "house_id", F.col("slot").alias("second_key"), F.col("mean_energy").alias("value")))
        .unionByName(stats.select(F.lit(STDDEV_RESULT).alias("result"), "house_id", F.col("slot").alias("second_key"), F.col("stddev_energy").alias("value")))
        .unionByName(gaps.select(F.lit(GAP_RESULT).alias("result"), "house_id", F.col("plug_id").alias("second_key"), F.col("gap").alias("value")))
    )


def write_tuple_text(result: DataFrame, path: str) -> None:
    """Write ``(house_id, second_key, value)`` rows as a folder of tuple-text part files.

    A sorted input keeps its order: each range partition becomes one part file
    in sequence.
    """
    result.select(tuple_line().alias("value")).write.mode("overwrite").text(path)


def write_report(peaks: DataFrame, stats: DataFrame, gaps: DataFrame, out_dir: str) -> None:
    """Write the four report folders under ``out_dir``, replacing earlier results.

    ``gaps`` must already be sorted by gap descending; the folder keeps that order.
    """
    out = out_dir.rstrip("/")
    write_tuple_text(peaks.select("house_id", F.lit(None).cast("int").alias("second_key"), F.col("max_load").alias("value")), f"{out}/{PEAK_RESULT}")
    write_tuple_text(stats.select("house_id", F.col("slot").alias("second_key"), F.col("mean_energy").alias("value")), f"{out}/{MEAN_RESULT}")
    write_tuple_text(stats.select("house_id", F.col("slot").alias("second_key"), F.col("stddev_energy").alias("value")), f"{out}/{STDDEV_RESULT}")
    write_tuple_text(gaps.select("house_id", F.col("plug_id").alias("second_key"), F.col("gap").alias("value")), f"{out}/{GAP_RESULT}")


def result_name(result_dir="result_dir") -> F.Column:
    """The last segment of a result directory, naming which result it holds."""
    return F.regexp_extract(F.col(result_dir), r"([^/]*)/*$", 1)


def parse_tuple_lines(parts: DataFrame) -> DataFrame:
    """Parse tuple-text lines: ``csv_line``, ``house_id``, ``second_key``, ``value``.

    ``value`` is the last field read as a double (``NaN`` stays NaN, ``-0.0``
    stays negative zero); ``second_key`` is null for peak-load results.
    """
    csv_line = F.translate("line", "()", "")
    fields = F.split(csv_line, ",", -1)
    two_keys = result_name() != PEAK_RESULT
    return parts.select(
        "*",
        csv_line.alias("csv_line"),
        F.get(fields, 0).try_cast("int").alias("house_id"),
        F.when(two_keys, F.get(fields, 1).try_cast("int")).alias("second_key"),
        F.trim(F.element_at(fields, -1)).try_cast("double").alias("value"),
    )


def export_csv(result_parts: DataFrame) -> DataFrame:
    """Rows of the CSV export: each line without parentheses and its typed fields."""
    return parse_tuple_lines(result_parts).select(
        "result_dir", "part_file", "line_no", "csv_line", "house_id", "second_key", "value"
    )


def write_csv_exports(parsed: DataFrame, out_dir: str) -> None:
    """Write one headed CSV folder per result directory under ``out_dir/<result>/``.

    The fields are the text of each line without parentheses, kept as strings
    so numbers are written exactly as they were printed, below a header naming
    the columns of that result. Lines keep their order within each part file.
    """
    out = out_dir.rstrip("/")
    fields = F.split(F.col("csv_line"), ",", -1)
    for name, value_col in VALUE_NAMES.items():
        key = SECOND_KEY_NAMES[name]
        columns = [F.get(fields, 0).alias("house_id")]
        if key:
            columns.append(F.get(fields, 1).alias(key))
        columns.append(F.element_at(fields, -1).alias(value_col))
        rows = (
            parsed.filter(result_name() == name)
            .repartition("result_dir", "part_file")
            .sortWithinPartitions("result_dir", "part_file", "line_no")
            .select("result_dir", *columns)
        )
        rows.write.mode("overwrite").partitionBy("result_dir").option("header", True).csv(f"{out}/{name}")


def export_documents(result_parts: DataFrame) -> DataFrame:
    """One document per result line, tagged by result; inapplicable fields and NaN are null."""
    p = parse_tuple_lines(result_parts)
    name = result_name()
    value = F.when(~F.isnan("value"), F.col("value"))
    return p.select(
        "result_dir",
        "part_file",
        "line_no",
        name.alias("result"),
        "house_id",
        F.when(name.isin(MEAN_RESULT, STDDEV_RESULT), F.col("second_key")).alias("slot"),
        F.when(name == GAP_RESULT, F.col("second_key")).alias("plug_id"),
        *[F.when(name == r, value).alias(c) for r, c in VALUE_NAMES.items()],
    )


def append_documents(documents: DataFrame, collection_path: str, fmt: str = "json") -> None:
    """Append documents to one collection; null fields are left out of each document."""
    documents.write.mode("append").format(fmt).save(collection_path)


def write_result_tables(peaks: DataFrame, stats: DataFrame, gaps: DataFrame, out_dir: str) -> None:
    """Write the three report results as typed Parquet tables, replacing earlier ones."""
    out = out_dir.rstrip("/")
    peaks.write.mode("overwrite").parquet(f"{out}/peak_load_houses")
    stats.write.mode("overwrite").parquet(f"{out}/slot_energy_stats")
    gaps.write.mode("overwrite").parquet(f"{out}/tariff_gap_ranking")


def read_result_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The typed result tables written by :func:`write_result_tables`."""
    out = out_dir.rstrip("/")
    return {
        name: spark.read.parquet(f"{out}/{name}")
        for name in ("peak_load_houses", "slot_energy_stats", "tariff_gap_ranking")
    }


# Reference SQL (DuckDB) for reading tuple-text result lines.

EXPORT_CSV_SQL = r"""
SELECT result_dir, part_file, line_no, csv_line,
       TRY_CAST(f[1] AS INTEGER) AS house_id,
       CASE WHEN regexp_extract(result_dir, '([^/]*)/*$', 1) <> 'query1output' THEN TRY_CAST(f[2] AS INTEGER) END AS second_key,
       TRY_CAST(trim(f[len(f)]) AS DOUBLE) AS value
FROM (SELECT *, replace(replace(line, '(', ''), ')', '') AS csv_line,
             string_split(replace(replace(line, '(', ''), ')', ''), ',') AS f
      FROM result_parts)
"""

EXPORT_DOCUMENTS_SQL = f"""
SELECT result_dir, part_file, line_no, result, house_id,
       CASE WHEN result IN ('query2mean', 'query2standardDeviation') THEN second_key END AS slot,
       CASE WHEN result = 'query3' THEN second_key END AS plug_id,
       CASE WHEN result = 'query1output' AND NOT isnan(value) THEN value END AS max_load,
       CASE WHEN result = 'query2mean' AND NOT isnan(value) THEN value END AS mean_energy,
       CASE WHEN result = 'query2standardDeviation' AND NOT isnan(value) THEN value END AS stddev_energy,
       CASE WHEN result = 'query3' AND NOT isnan(value) THEN value END AS gap
FROM (SELECT *, regexp_extract(result_dir, '([^/]*)/*$', 1) AS result FROM ({EXPORT_CSV_SQL}))
"""
