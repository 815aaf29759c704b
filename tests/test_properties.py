"""Properties: row order and partitioning do not change results, join forms equal
fused forms, and the report plans read the readings once with no join or Python."""

from __future__ import annotations

from compare import assert_same_rows, rows_of_spark
from conftest import data_root

from plugmetrics.operators import cells, energy, joins, load, tariff
from plugmetrics.plans import jobs
from plugmetrics.sources.readings import read_readings


def _readings(spark):
    return read_readings(spark, f"{data_root()}/odd")


def test_row_order_and_partitions_do_not_matter(spark):
    r = _readings(spark)
    shuffled = r.repartition(13).sortWithinPartitions("value")
    for report in (load.peak_load_houses, energy.slot_energy_stats, tariff.tariff_gap, cells.plug_slot_energy):
        assert_same_rows(rows_of_spark(report(shuffled)), rows_of_spark(report(r)))


def test_ranking_is_independent_of_partitions(spark):
    r = _readings(spark)
    a = rows_of_spark(tariff.tariff_gap_ranking(r.repartition(3)))
    b = rows_of_spark(tariff.tariff_gap_ranking(r.coalesce(1)))
    assert_same_rows(a, b, ordered=True)


def test_join_forms_equal_fused_forms(spark):
    r = _readings(spark)
    bounds = cells.house_counter_bounds(r)
    joined = joins.join_house_bounds(bounds.select("house_id", "slot", "day", "closing"),
                                     bounds.select("house_id", "slot", "day", "opening"))
    assert_same_rows(rows_of_spark(joined), rows_of_spark(energy.house_slot_energy(r).select(*joined.columns)))

    table = cells.cell_table(r)
    by_cell = joins.join_plug_bounds(table.select("house_id", "plug_id", "day", "slot", "last_value"),
                                     table.select("house_id", "plug_id", "day", "slot", "first_value"))
    assert_same_rows(rows_of_spark(by_cell), rows_of_spark(table.select(*by_cell.columns)))

    daily = energy.house_slot_energy(r)
    means = energy.slot_energy_mean(r).select("house_id", "slot", "mean_energy")
    dev = joins.join_slot_mean(daily, means).select(*energy.slot_deviation(r).columns)
    assert_same_rows(rows_of_spark(dev), rows_of_spark(energy.slot_deviation(r)))

    tm = tariff.tariff_mean(r)
    peak = tm.filter("is_peak").selectExpr("house_id", "plug_id", "mean_energy AS peak_mean")
    off = tm.filter("NOT is_peak").selectExpr("house_id", "plug_id", "mean_energy AS offpeak_mean")
    gaps = joins.join_tariff_means(peak, off)
    assert_same_rows(rows_of_spark(gaps.select(*tariff.tariff_gap(r).columns)), rows_of_spark(tariff.tariff_gap(r)))


def test_laws_between_reports(spark):
    data_dir = f"{data_root()}/sf0.01"
    over = jobs.load_over_threshold(spark, data_dir)
    assert over.select("house_id").distinct().count() == jobs.peak_load_houses(spark, data_dir).count()
    first = jobs.first_reading(spark, data_dir)
    last = jobs.last_reading(spark, data_dir)
    assert first.join(last, ["house_id", "plug_id", "day", "slot"]).filter("last_ts < first_ts").count() == 0
    rollup = jobs.energy_rollup(spark, data_dir).groupBy("level").sum("energy").collect()
    totals = [r[1] for r in rollup]
    assert max(totals) - min(totals) < 1e-6
    reset = jobs.reset_aware_plug_energy(spark, data_dir)
    assert reset.filter("energy < 0").count() == 0
    verdicts = jobs.line_verdicts(spark, data_dir).filter("verdict = 'valid'").count()
    assert verdicts == jobs.ingest_readings(spark, data_dir).count()
    q = jobs.approx_load_quantiles(spark, data_dir)
    assert q.filter("p50 > p95 OR p95 > p99").count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_scan_once_without_join_or_python(spark):
    spark.catalog.clearCache()
    r = read_readings(spark, f"{data_root()}/sf0.01")
    for report in (load.peak_load_houses, energy.slot_energy_stats, tariff.tariff_gap_ranking):
        plan = _plan(report(r))
        assert plan.count("FileScan parquet") == 1, plan
        assert "Join" not in plan and "Python" not in plan and "ArrowEval" not in plan, plan
        assert "SortAggregate" not in plan, plan


def test_filters_and_columns_reach_the_scan(spark):
    spark.catalog.clearCache()
    r = read_readings(spark, f"{data_root()}/sf0.01")
    plan = _plan(load.peak_load_houses(r))
    assert "PushedFilters: [IsNotNull(property), EqualTo(property,1), IsNotNull(value)]" in plan
    assert "ReadSchema: struct<ts:bigint,value:double,property:int,house_id:int>" in plan


def test_bucket_width_does_not_change_ordered_scans(spark):
    from plugmetrics.operators import sequence

    r = _readings(spark)
    for scan in (sequence.counter_resets, sequence.reporting_gaps, sequence.load_sessions):
        hourly = rows_of_spark(scan(r))
        for width in (60, 86400, 7 * 86400):
            assert_same_rows(rows_of_spark(scan(r, bucket_seconds=width)), hourly)
        # Buckets of a few seconds split every meter's hours into many small ones.
        assert_same_rows(rows_of_spark(scan(r, bucket_seconds=7)), hourly)


def test_order_key_sorts_like_the_pair_for_any_id(spark):
    from plugmetrics.functions.values import order_key, order_key_id, order_key_ts

    pairs = [(0, -5), (0, 4294967295), (0, 5_000_000_001), (1614556800, 12), (1614556800, 2**63 - 1), (4294967295, 0)]
    df = spark.createDataFrame(pairs, "ts long, id long")
    rows = df.select("ts", "id", order_key("ts", "id").alias("k")).select("*", order_key_ts("k").alias("t"), order_key_id("k").alias("i"))
    found = sorted(rows.collect(), key=lambda r: r["k"])
    assert [(r["ts"], r["id"]) for r in found] == [(r["t"], r["i"]) for r in found] == pairs


def test_cells_resets_and_sessions_take_ids_beyond_32_bits(spark):
    from plugmetrics.operators import sequence

    # Readings made up for the test: one second, large ids in order of arrival.
    base = 5_000_000_000
    rows = [(base + i, 1614556800, float(v), p, 1, 1, 1) for i, (v, p) in enumerate([(4, 0), (9, 0), (2, 0), (50, 1)])]
    df = spark.createDataFrame(rows, "id long, ts long, value double, property int, plug_id int, household_id int, house_id int")
    cell = cells.cell_table(df).first()
    assert (cell["first_value"], cell["last_value"], cell["readings_count"]) == (4.0, 2.0, 3)
    assert sequence.counter_resets(df).count() == 1
    assert sequence.load_sessions(df).count() == 1


def test_peak_second_is_the_earliest_of_equal_peaks(spark):
    from plugmetrics.operators import load

    # Readings made up for the test: house 1 peaks twice, house 2 once.
    rows = [(1, 20, 400.0, 1, 1, 1, 1), (2, 10, 300.0, 1, 1, 1, 1), (3, 10, 100.0, 1, 2, 1, 1), (4, 15, 9.0, 1, 1, 1, 2)]
    df = spark.createDataFrame(rows, "id long, ts long, value double, property int, plug_id int, household_id int, house_id int")
    assert sorted(map(tuple, load.max_house_load(df).collect())) == [(1, 400.0, 10), (2, 9.0, 15)]


def test_reset_aware_energy_does_not_depend_on_buckets(spark):
    r = _readings(spark)
    base = rows_of_spark(cells.reset_aware_plug_energy(r))
    assert_same_rows(rows_of_spark(cells.reset_aware_plug_energy(r, bucket_seconds=7)), base)
    assert_same_rows(rows_of_spark(cells.reset_aware_plug_energy(r, bucket_seconds=60)), base)


def test_time_bounds_reach_the_scan(spark):
    spark.catalog.clearCache()
    day = 1614556800 + 3 * 86400
    r = read_readings(spark, f"{data_root()}/sf0.01", since=day, until=day + 86400)
    plan = _plan(energy.slot_energy_stats(r))
    assert f"GreaterThanOrEqual(ts,{day})" in plan and f"LessThan(ts,{day + 86400})" in plan
    days = {row.day for row in energy.house_slot_energy(r).collect()}
    assert days == {day // 86400}


def test_reports_follow_a_replaced_table(spark, tmp_path):
    # Readings made up for the test: the table is written twice with other loads.
    for value in (400.0, 900.0):
        rows = [(1, 1614556800, value, 1, 1, 1, 1)]
        df = spark.createDataFrame(rows, "id long, ts long, value double, property int, plug_id int, household_id int, house_id int")
        df.write.mode("overwrite").parquet(str(tmp_path / "plug_readings.parquet"))
        assert [r["max_load"] for r in jobs.peak_load_houses(spark, str(tmp_path)).collect()] == [value]


def test_streams_take_files_of_any_age_once(spark, tmp_path):
    import os
    import time

    from plugmetrics.streaming.readings import reading_stream

    source, out = tmp_path / "in", tmp_path / "out"
    # Readings made up for the test: the second file is ten days older than the first.
    for n, age in enumerate((0, 10 * 86400, 20 * 86400)):
        rows = [(n, 1614556800, 1.0, 1, 1, 1, 1)]
        df = spark.createDataFrame(rows, "id long, ts long, value double, property int, plug_id int, household_id int, house_id int")
        df.coalesce(1).write.mode("append").parquet(str(source))
        newest = max(source.glob("part-*"), key=lambda path: path.stat().st_mtime)
        os.utime(newest, (time.time() - age,) * 2)
        query = reading_stream(spark, str(source)).writeStream.option("checkpointLocation", str(tmp_path / "state"))
        query.trigger(availableNow=True).format("parquet").start(str(out)).awaitTermination()
    assert sorted(r["id"] for r in spark.read.parquet(str(out)).collect()) == [0, 1, 2]
