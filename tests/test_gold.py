"""Silver and gold tables: hand-worked cases, DuckDB statements, invariants and plans."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ridelake.operators import gold
from ridelake.operators.cleaning import bronze_from_events, clean_rides
from ridelake.operators.gold import driver_stats, hourly_revenue, ride_status_daily
from ridelake.plans import jobs
from ridelake.streaming.ingest import bronze_from_records

import edge_cases
from compare import duckdb_rows, rows_of


def _close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float):
        return (math.isnan(a) and math.isnan(b)) or abs(a - b) <= 1e-9 * max(1.0, abs(b))
    return a == b


def _assert_rows(got, expected):
    assert len(got) == len(expected)
    for row, want in zip(got, expected):
        assert all(_close(a, b) for a, b in zip(tuple(row), want)), (row, want)


@pytest.fixture(scope="module")
def edge_silver(spark):
    return clean_rides(bronze_from_records(edge_cases.message_records(spark))).cache()


def test_hourly_revenue_of_the_edge_cases(edge_silver):
    _assert_rows(hourly_revenue(edge_silver).collect(), edge_cases.HOURLY_REVENUE)


def test_driver_stats_of_the_edge_cases(edge_silver):
    got = driver_stats(edge_silver).orderBy(F.col("driver_id").asc_nulls_first()).collect()
    _assert_rows(got, edge_cases.DRIVER_STATS)


def test_ride_status_daily_of_the_edge_cases(edge_silver):
    _assert_rows(ride_status_daily(edge_silver).collect(), edge_cases.RIDE_STATUS_DAILY)


def test_nan_prices_propagate_and_exact_thirty_is_normal(spark):
    rows = [("a", "d", "completed", 1.0, float("nan"), "2025-01-01T10:00:00", "2025-01-01T10:05:00", "2025-01-01T10:30:00"),
            ("b", "d", "completed", 1.0, 30.0, "2025-01-01T10:00:00", "2025-01-01T10:05:00", "2025-01-01T10:40:00")]
    df = spark.createDataFrame(
        rows, "ride_id string, driver_id string, status string, distance_km double, price double, "
        "start_time string, end_time string, created_at string"
    ).withColumns({"passenger_id": F.lit(None).cast("string")})
    silver = clean_rides(bronze_from_events(df))
    assert {r.ride_id: r.price_bucket for r in silver.collect()} == {"a": "high", "b": "normal"}
    (hour,) = hourly_revenue(silver).collect()
    assert math.isnan(hour.total_revenue) and math.isnan(hour.avg_price)


def test_sums_do_not_depend_on_partitioning(spark, data_root):
    silver = jobs._silver(spark, f"{data_root}/sf0.01")
    one = driver_stats(silver.coalesce(1)).collect()
    many = driver_stats(silver.repartition(13, "ride_id")).collect()
    assert rows_of(one) == rows_of(many)


def test_preview_is_the_first_forty_hours_in_order(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    got = [tuple(r) for r in jobs.preview_hourly_revenue_job(spark, sf_dir).collect()]
    _, expected = duckdb_rows(sf_dir, gold.PREVIEW_HOURLY_REVENUE_SQL)
    assert len(got) == 40
    assert [r[0] for r in got] == [r[0] for r in expected]
    assert rows_of(got) == rows_of(expected)


def test_gold_invariants(spark, data_root):
    silver = jobs._silver(spark, f"{data_root}/sf0.01").cache()
    n = silver.count()
    hourly, drivers, daily = hourly_revenue(silver), driver_stats(silver), ride_status_daily(silver)
    for table in (hourly, drivers, daily):
        assert table.agg(F.sum("total_rides")).first()[0] == n
    a = hourly.agg(F.sum("total_revenue")).first()[0]
    b = drivers.agg(F.sum("total_revenue")).first()[0]
    assert math.isnan(a) == math.isnan(b)
    finite = silver.where(F.col("price").isNull() | ~F.isnan("price"))
    a = hourly_revenue(finite).agg(F.sum("total_revenue")).first()[0]
    b = driver_stats(finite).agg(F.sum("total_revenue")).first()[0]
    c = finite.agg(F.sum("price")).first()[0]
    assert abs(a - c) <= 1e-9 * abs(c) and abs(b - c) <= 1e-9 * abs(c)
    hours = [r.event_hour for r in hourly.collect()]
    assert hours == sorted(hours, key=lambda h: (h is not None, h))
    days = [(r.ride_date, r.status) for r in daily.collect()]
    assert days == sorted(days, key=lambda k: tuple((v is not None, v) for v in k))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune_columns(spark, small_dir):
    silver = jobs._silver(spark, small_dir)
    silver_plan = _plan(silver)
    assert "Exchange" not in silver_plan
    assert "PythonUDF" not in silver_plan and "BatchEvalPython" not in silver_plan
    hourly_plan = _plan(hourly_revenue(silver))
    assert "ReadSchema: struct<status:string,price:double,start_time:string,end_time:string,created_at:string>" in hourly_plan
    assert hourly_plan.count("Exchange hashpartitioning") == 1


def test_results_do_not_depend_on_the_session_zone(spark, small_dir):
    def hourly_and_daily():
        silver = jobs._silver(spark, small_dir)
        return (
            rows_of(hourly_revenue(silver).collect()),
            rows_of(ride_status_daily(silver).collect()),
        )

    in_utc = hourly_and_daily()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        elsewhere = hourly_and_daily()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == in_utc


def test_revenue_by_status_adds_up_to_hourly_revenue(spark, data_root):
    from ridelake.operators.gold import hourly_revenue_by_status

    silver = jobs._silver(spark, f"{data_root}/sf0.01")
    finite = silver.where(F.col("price").isNull() | ~F.isnan("price"))
    by_status = hourly_revenue_by_status(finite).groupBy("event_hour").agg(
        F.sum("total_rides").alias("rides"), F.sum("total_revenue").alias("revenue")
    )
    hourly = {r.event_hour: (r.total_rides, r.total_revenue) for r in hourly_revenue(finite).collect()}
    for row in by_status.collect():
        rides, revenue = hourly[row.event_hour]
        assert row.rides == rides
        assert (revenue is None) == (row.revenue is None)
        if revenue is not None:
            assert abs(row.revenue - revenue) <= 1e-9 * max(1.0, abs(revenue))


def test_repeat_searches_read_the_table_once_without_a_join(spark, small_dir):
    for job in (jobs.duplicate_ride_ids_job, jobs.republished_messages_job):
        plan = _plan(job(spark, small_dir))
        assert plan.count("FileScan parquet") == 1
        assert "Join" not in plan
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
