"""Inputs that real feeds contain now and then: odd numbers, missing rows, constant columns."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quarry.functions.numbers import parse_finite, parse_float32
from quarry.operators import regression, trips
from quarry.plans import flights as flight_jobs
from quarry.plans import trips as trip_jobs
from quarry.sources.trips import TRIP_SCHEMA
from quarry.streaming import retrieval


def test_only_decimal_numbers_parse(spark):
    texts = ["12", " -1.5 ", ".5", "1e3", "12f", "12d", "0x1p3", "NaN", "inf", "1e999", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", parse_finite("t").alias("a"), parse_float32("t").alias("b")).orderBy("i").collect()
    want = [12.0, -1.5, 0.5, 1000.0] + [None] * 8
    assert [r.a for r in got] == want and [r.b for r in got] == want
    big = df.limit(1).select(parse_finite(F.lit("1e39")).alias("a"), parse_float32(F.lit("1e39")).alias("b")).first()
    assert (big.a, big.b) == (1e39, None)


def test_no_valid_trip(spark, tmp_path):
    row = {f.name: None for f in TRIP_SCHEMA.fields} | {"medallion": "A"}
    spark.createDataFrame([row], TRIP_SCHEMA).write.parquet(f"{tmp_path}/in/taxi_trips.parquet")
    valid = trip_jobs.ingest_trips(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert valid.count() == 0 and valid.columns == trips.VALID_COLUMNS
    assert trip_jobs.quarantined_trips(spark, f"{tmp_path}/out/checked").count() == 1
    assert trip_jobs.total_multi_gradient_descent(spark, f"{tmp_path}/in").count() == 51


def test_constant_feature_has_no_line(spark):
    df = spark.range(1000).select(F.lit(0.1).alias("x"), F.col("id").cast("double").alias("y"))
    row = regression.fit_ols(df, "x", "y").first()
    assert (row.n, row.slope, row.intercept) == (1000, None, None)


def test_empty_driver_id_counts_as_a_driver(spark):
    df = spark.createDataFrame([("t", ""), ("t", "A"), ("t", "B"), ("t", None)], "medallion string, hack_license string")
    assert trips.approx_drivers_per_taxi(df).first().n_drivers == 3


def test_halving_folds_all_trips_of_a_busy_driver(spark):
    start = datetime(2013, 1, 1)
    rows = [("d", start + timedelta(minutes=17 * i), 60.0, float(i % 97 + 1)) for i in range(5000)]
    rows += [("d", None, 60.0, float(i)) for i in range(1, 40)] + [("e", None, 60.0, v) for v in (3.0, 1.0, 2.5)]
    df = spark.createDataFrame(rows, "hack_license string, pickup_datetime timestamp_ntz, seconds double, total double")
    got = {r.hack_license: r for r in trips.driver_rates_halving(df).collect()}
    for driver in "de":
        own = sorted((r for r in rows if r[0] == driver), key=lambda r: (r[1] is not None, r[1] or start, r[3]))
        fold = own[0][3]
        for r in own[1:]:
            fold = (fold + r[3]) / 2
        assert got[driver].n_trips == len(own) and got[driver].rate == pytest.approx(fold, rel=1e-12)


def test_occupancy_counts_shared_time_once(spark):
    def trip(taxi, start, end, seconds="600"):
        day = datetime(2013, 5, 1)
        values = {"medallion": taxi, "pickup_datetime": day + timedelta(minutes=start), "dropoff_datetime": day + timedelta(minutes=end)}
        numbers = {"trip_time_in_secs": seconds, "trip_distance": "1", "fare_amount": "5", "total_amount": "6"}
        return {f.name: None for f in TRIP_SCHEMA.fields} | values | numbers

    rows = [trip("a", 0, 10), trip("a", 5, 20), trip("a", 6, 8), trip("a", 40, 60), trip("a", 40, 60), trip("a", 70, 65)]
    rows += [trip("a", 1430, 1450), trip("b", 100, 130), trip("b", 0, 500, "10")]
    got = {(r.medallion, r.day.day): tuple(r)[2:] for r in trips.taxi_occupancy(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()}
    assert got == {("a", 1): (3600.0, 87000.0, 3600 / 87000), ("b", 1): (1800.0, 1800.0, 1.0)}


def test_residuals_and_daily_forecast(spark, sf0001):
    scores = flight_jobs.regression_metrics(spark, sf0001).first()
    residuals = flight_jobs.delay_residuals(spark, sf0001)
    n, mean, square = residuals.agg(F.count("*"), F.avg("residual"), F.avg(F.col("residual") ** 2)).first()
    assert n == scores.n and abs(mean) < 1e-6 and square**0.5 == pytest.approx(scores.rmse)
    days = flight_jobs.daily_delay_forecast(spark, sf0001)
    assert days.count() == days.select("day").distinct().count() > 0
    assert days.agg(F.corr("actual", "predicted")).first()[0] > 0


def test_flight_split_ignores_how_the_scan_is_divided(spark, sf0001):
    sides = []
    for size in ("128m", "16k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        rows = flight_jobs.split_flight_rows(spark, sf0001)
        sides.append(sorted(map(str, rows.groupBy(*rows.columns).count().collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sides[0] == sides[1]


def test_replaced_document_leaves_the_index(spark, tmp_path):
    batches = [[("1", "apple pear"), ("2", "apple")], [("1", "123")]]
    for batch in batches:
        rows = [(f'<doc id="{i}" url="u" title="t">{text}</doc>',) for i, text in batch]
        spark.createDataFrame(rows, "line string").write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema("line string").parquet(f"{tmp_path}/in")
        retrieval.index_line_stream(stream, f"{tmp_path}/out")
    terms = {(r.doc_id, r.word) for r in retrieval.current_terms(spark, f"{tmp_path}/out", "replace").collect()}
    assert terms == {("2", "apple")}
    # Two lines stand, one of them with the word, so its weight is not zero.
    weights = [r.tfidf for r in retrieval.current_index(spark, f"{tmp_path}/out", "replace").collect()]
    assert len(weights) == 1 and weights[0] > 0
