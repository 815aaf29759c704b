"""Round trips of the result exports."""

from __future__ import annotations

import math

from conftest import data_root
from pyspark.sql import functions as F

from plugmetrics.plans import export
from plugmetrics.plans.report import report_results
from plugmetrics.schema import RESULT_NAMES
from plugmetrics.sources.readings import read_readings, read_result_parts


def test_tuple_text_round_trip(spark, tmp_path):
    peaks, stats, gaps = report_results(read_readings(spark, f"{data_root()}/sf0.01"))
    out = str(tmp_path / "report")
    export.write_report(peaks, stats, gaps, out)
    tagged = {(r.result, r.house_id, r.second_key): r.value for r in export.tagged_results(peaks, stats, gaps).collect()}
    back = (
        spark.read.text(f"{out}/*")
        .select(F.regexp_extract(F.input_file_name(), r"/([^/]+)/part-[^/]*$", 1).alias("result"), F.col("value").alias("line"))
        .withColumn("result_dir", F.concat(F.lit("/x/"), F.col("result")))
    )
    parsed = {
        (r.result, r.house_id, r.second_key): r.value for r in export.parse_tuple_lines(back).collect()
    }
    assert set(parsed) == set(tagged)
    for key, value in tagged.items():
        if value is None:
            assert math.isnan(parsed[key])
        else:
            assert parsed[key] == value


def test_ranking_folder_keeps_its_order(spark, tmp_path):
    peaks, stats, gaps = report_results(read_readings(spark, f"{data_root()}/sf0.01"))
    out = str(tmp_path / "report")
    export.write_report(peaks, stats, gaps, out)
    files = sorted((tmp_path / "report" / "query3").glob("part-*"))
    lines = [line for f in files for line in f.read_text().splitlines()]
    values = [float(line.rsplit(",", 1)[1].rstrip(")")) for line in lines]
    assert values == sorted(values, reverse=True)
    assert len(values) == gaps.count()


def test_csv_folders_have_headers_and_verbatim_lines(spark, tmp_path):
    parsed = export.export_csv(read_result_parts(spark, f"{data_root()}/odd"))
    export.write_csv_exports(parsed, str(tmp_path))
    for name in RESULT_NAMES:
        files = list((tmp_path / name).rglob("part-*.csv"))
        assert files
        header = files[0].read_text().splitlines()[0]
        assert header.startswith("house_id,") and header.endswith(export.VALUE_NAMES[name])
        written = sorted(line for f in files for line in f.read_text().splitlines()[1:])
        expected = sorted(r.csv_line for r in parsed.filter(export.result_name() == name).collect())
        assert written == expected


def test_documents_append(spark, tmp_path):
    docs = export.export_documents(read_result_parts(spark, f"{data_root()}/odd"))
    path = str(tmp_path / "docs")
    export.append_documents(docs, path)
    export.append_documents(docs, path)
    back = spark.read.json(path)
    assert back.count() == 2 * docs.count()
    nan_lines = read_result_parts(spark, f"{data_root()}/odd").filter(F.col("line").contains("NaN")).count()
    missing = back.filter(F.col("mean_energy").isNull() & F.col("max_load").isNull()
                          & F.col("stddev_energy").isNull() & F.col("gap").isNull()).count()
    assert missing == 2 * nan_lines
