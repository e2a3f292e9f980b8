import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.operators import flights as ops
from quarry.plans import flights as jobs
from quarry.sources.flights import MEASURES
from tests.oracle import assert_same_rows, run_sql

CASES = [
    (jobs.prepare_flights, jobs.PREPARE_FLIGHTS_SQL),
    (jobs.flight_rejects, jobs.FLIGHT_REJECTS_SQL),
    (jobs.prepare_weather, jobs.PREPARE_WEATHER_SQL),
    (jobs.distinct_weather, jobs.DISTINCT_WEATHER_SQL),
    (jobs.join_flight_weather, jobs.JOIN_FLIGHT_WEATHER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_flight_jobs_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), run_sql(folder, sql))


def test_worked_join(spark):
    # Made-up departures and readings of one day.
    flights = spark.createDataFrame(
        [
            ("1", "HIX", "01/05/2019", "5"),
            ("2", "HIX", "01/05/2019", "7"),
            ("3", "HIX", "1/5/2019", "9"),
            ("4", "OTH", "01/05/2019", "1"),
        ],
        "Flight_Number string, Origin_Airport string, FlightDate string, Departure_Delay_Minutes string",
    )
    base = {m: "1" for m in MEASURES}
    other = dict(base, temperature="2")
    readings = [
        ("Highland", "2019-01-05 01:00:00", "0.1", base),
        ("Highland", "2019-01-05 02:00:00", "0.1", base),
        ("Highland", "2019-01-05 03:00:00", "0.1", other),
        ("Highland", "2019-01-05 04:00:00", None, other),
    ]
    cols = ["airport", "time", "precipIntensity", *MEASURES]
    weather = spark.createDataFrame([(a, t, p, *[m[x] for x in MEASURES]) for a, t, p, m in readings], ", ".join(f"{c} string" for c in cols))
    dist = ops.distinct_weather(ops.prepare_weather(weather))
    assert dist.count() == 2
    joined = ops.join_flight_weather(ops.prepare_flights(flights), dist)
    assert joined.count() == 4
    rejects = ops.flight_rejects(flights).collect()
    assert [(r.Flight_Number, r.reason) for r in rejects] == [("3", "date")]


def test_split_is_complete_and_stable(spark, sf001):
    a = jobs.split_flight_rows(spark, sf001)
    b = jobs.split_flight_rows(spark, sf001)
    n = a.count()
    complete = ops.complete_rows(jobs.join_flight_weather(spark, sf001)).count()
    assert n == complete
    train = a.filter(F.col("side") == "train").count()
    assert abs(train - 0.66 * n) <= 4 * math.sqrt(0.2244 * n)
    assert train == b.filter(F.col("side") == "train").count()


def test_joined_rows_are_written_in_small_files(spark, sf001, monkeypatch):
    monkeypatch.setattr(jobs, "FILE_ROWS", 100)
    split = jobs.split_flight_rows(spark, sf001)
    sizes = [r["count"] for r in split.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) > 1 and max(sizes) <= 100


def _brute_silhouette(points, labels):
    d = ((points[:, None, :] - points[None, :, :]) ** 2).sum(-1)
    ks = sorted(set(labels.tolist()))
    total = 0.0
    for i in range(len(points)):
        own = labels[i]
        size = (labels == own).sum()
        if size <= 1 or len(ks) < 2:
            continue
        a = d[i, labels == own].sum() / (size - 1)
        b = min(d[i, labels == k].mean() for k in ks if k != own)
        total += (b - a) / max(a, b)
    return total / len(points)


def test_models(spark, sf001):
    centres = jobs.fit_kmeans_weather(spark, sf001).collect()
    split = jobs.split_flight_rows(spark, sf001)
    n_train = split.filter(F.col("side") == "train").count()
    sizes = {r.cluster: r.size for r in centres}
    assert len(sizes) <= 3 and sum(sizes.values()) == n_train
    train = split.filter(F.col("side") == "train")
    ranges = train.agg(*[F.min(f).alias("lo_" + f) for f in jobs.FEATURES], *[F.max(f).alias("hi_" + f) for f in jobs.FEATURES]).first()
    for r in centres:
        assert ranges["lo_" + r.feature] - 1e-9 <= r.center <= ranges["hi_" + r.feature] + 1e-9
    assigned = jobs.assign_weather_clusters(spark, sf001)
    assert assigned.count() == split.filter(F.col("side") == "test").count()
    hist = [r.objective for r in jobs.elastic_net_history(spark, sf001).orderBy("iteration").collect()]
    assert 1 <= len(hist) <= 11 and all(b <= a + 1e-12 for a, b in zip(hist, hist[1:]))
    metrics = jobs.regression_metrics(spark, sf001).first()
    assert metrics.n == n_train and metrics.rmse >= 0 and metrics.r2 <= 1 and metrics.r2 > 0.9
    held = jobs.delay_regression_weather_only(spark, sf001).first()
    assert held.rmse >= 0 and held.r2 <= 1
    whole = jobs.flight_weather_models(spark, sf001).first()
    assert whole.n_train == n_train and -1 <= whole.silhouette <= 1
    sil = jobs.silhouette_score(spark, sf001).first()[0]
    assert whole.silhouette == pytest.approx(sil)


def test_delay_by_weather_cluster(spark, sf001):
    per = jobs.delay_by_weather_cluster(spark, sf001).collect()
    assigned = jobs.assign_weather_clusters(spark, sf001)
    assert sum(r.n for r in per) == assigned.count()
    direct = {r.cluster: r.m for r in assigned.groupBy("cluster").agg(F.avg("delay").alias("m")).collect()}
    for r in per:
        assert r.mean_delay == pytest.approx(direct[r.cluster])


def test_only_four_digit_years_are_dates(spark):
    from quarry.sources.flights import FLIGHT_COLUMNS, MEASURES, WEATHER_COLUMNS

    dates = ["01/02/2013", "01/02/-2013", "01/02/+2013", "1/2/2013", "01/02/12013", "01/02/2013\n", "02/30/2013", None]
    rows = [tuple({"Origin_Airport": "HIX", "FlightDate": d}.get(c) for c in FLIGHT_COLUMNS) for d in dates]
    got = ops.prepare_flights(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FLIGHT_COLUMNS))).collect()
    assert [str(r.day) for r in got] == ["2013-01-02"] + ["None"] * 7
    times = ["2013-01-02 10:00:00", "-2013-01-02 10:00:00", "+2013-01-02 10:00:00", "2013-1-2 10:00:00"]
    known = dict.fromkeys(["airport", "precipIntensity", *MEASURES], "1")
    rows = [tuple((known | {"time": t}).get(c) for c in WEATHER_COLUMNS) for t in times]
    got = ops.prepare_weather(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in WEATHER_COLUMNS))).collect()
    assert [str(r.day) for r in got] == ["2013-01-02"]
