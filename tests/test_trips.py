import pytest
from pyspark.sql import functions as F

from quarry.operators import trips as ops
from quarry.plans import trips as jobs
from tests.oracle import assert_same_rows, run_sql

CASES = [
    (jobs.drivers_per_taxi, jobs.DRIVERS_PER_TAXI_SQL),
    (jobs.driver_rates, jobs.DRIVER_RATES_SQL),
    (jobs.driver_rates_halving, jobs.DRIVER_RATES_HALVING_SQL),
    (jobs.driver_earnings_by_hour, jobs.DRIVER_EARNINGS_BY_HOUR_SQL),
    (jobs.top_taxis, jobs.TOP_TAXIS_SQL),
    (jobs.top_drivers, jobs.TOP_DRIVERS_SQL),
    (jobs.trip_rejects, jobs.TRIP_REJECTS_SQL),
    (jobs.trip_reject_summary, jobs.TRIP_REJECT_SUMMARY_SQL),
    (jobs.clean_trips_toll_range, jobs.CLEAN_TRIPS_TOLL_RANGE_SQL),
    (jobs.clean_trips_fare_cap, jobs.CLEAN_TRIPS_FARE_CAP_SQL),
    (jobs.regression_inputs, jobs.REGRESSION_INPUTS_SQL),
    (jobs.regression_sums, jobs.REGRESSION_SUMS_SQL),
    (jobs.fare_distance_closed_form, jobs.FARE_DISTANCE_CLOSED_FORM_SQL),
    (jobs.fare_distance_gradient_descent, jobs.FARE_DISTANCE_GRADIENT_DESCENT_SQL),
    (jobs.total_multi_gradient_descent, jobs.TOTAL_MULTI_GRADIENT_DESCENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trip_jobs_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), run_sql(folder, sql), rel=1e-7)


def test_ingest_writes_valid_and_quarantine(spark, odd, tmp_out):
    valid = jobs.ingest_trips(spark, odd, out_dir=tmp_out)
    assert_same_rows(valid, run_sql(odd, jobs.VALID_TRIPS_SQL))
    rejected = jobs.quarantined_trips(spark, f"{tmp_out}/checked")
    total = spark.read.parquet(f"{odd}/taxi_trips.parquet").count()
    assert valid.count() + rejected.count() == total
    assert rejected.filter(F.col("reason").isNull()).count() == 0


def test_taxi_rankings_writes_two_files(spark, sf001, tmp_out):
    result = jobs.taxi_rankings(spark, sf001, out_dir=tmp_out)
    assert_same_rows(result, run_sql(sf001, jobs.TAXI_RANKINGS_SQL))
    import glob

    for name in ("taxis", "drivers"):
        parts = glob.glob(f"{tmp_out}/{name}/part-*")
        assert len(parts) == 1
        lines = open(parts[0]).read().splitlines()
        assert len(lines) == 10
        assert all(line.startswith("('") and line.endswith(")") for line in lines)


# Hand-built trips; rows 6-9 break one rule each. Values chosen by hand for this test.
WORKED = [
    ("T1", "A", "2023-01-01 00:00:01", "120", "1", "5", "0", "6"),
    ("T1", "B", "2023-01-01 00:00:02", "300", "2", "7", "0", "10"),
    ("T1", "A", "2023-01-01 00:00:03", "600", "3", "9", "1", "10"),
    ("T2", "A", "2023-01-01 00:00:04", "180", "4", "11", "1", "15"),
    ("T2", "C", "2023-01-01 00:00:05", "6000", "8", "19", "681", "700"),
    ("T3", "D", "2023-01-01 00:00:06", "60", "1", "5", "0", "6"),
    ("T3", "D", "2023-01-01 00:00:07", "120", "0", "5", "0", "6"),
    ("T3", "D", "2023-01-01 00:00:08", "120", "abc", "5", "0", "6"),
    ("T3", "D", "2023-01-01 00:00:09", "120", " NaN ", "5", "0", "6"),
]


@pytest.fixture()
def worked(spark):
    rows = [(m, d, t, None, s, dist, None, None, None, None, "CSH", f, 0.5, 0.5, 0.0, tl, tot) for m, d, t, s, dist, f, tl, tot in WORKED]
    from quarry.sources.trips import TRIP_SCHEMA

    df = spark.createDataFrame(
        [(*r[:2], __import__("datetime").datetime.fromisoformat(r[2]), *r[3:]) for r in rows], TRIP_SCHEMA
    )
    return df


def test_worked_case(spark, worked):
    valid = ops.valid_trips(worked)
    assert valid.count() == 5
    assert ops.clean_trips_fare_cap(worked).count() == 4
    assert ops.clean_trips_toll_range(worked).count() == 2
    taxis = [tuple(r) for r in ops.top_taxis(valid).collect()]
    assert taxis[:2] == [(1, "T1", 2), (2, "T2", 2)]
    drivers = {r.hack_license: r.rate for r in ops.driver_rates(valid).collect()}
    assert drivers == pytest.approx({"C": 7.0, "A": 3.0, "B": 2.0})
    halving = {r.hack_license: r.rate for r in ops.driver_rates_halving(valid).collect()}
    assert halving["A"] == pytest.approx(3.5)
    reasons = sorted(r.reason for r in ops.trip_rejects(worked).collect())
    assert reasons == ["distance", "short", "unparsable", "unparsable"]


def test_halving_matches_fold_with_copies(spark):
    # Made-up trips of one driver, including exact copies and equal pickup times.
    import datetime

    from quarry.sources.trips import TRIP_SCHEMA

    base = datetime.datetime(2023, 1, 1)
    spec = [(0, 120, 10), (1, 120, 10), (1, 120, 10), (2, 300, 40), (2, 240, 12), (5, 61, 3), (5, 61, 3), (5, 61, 3)]
    rows = [
        ("T", "X", base + datetime.timedelta(minutes=m), None, str(s), "1", None, None, None, None, "CSH", "5", 0.0, 0.0, 0.0, "0", str(t))
        for m, s, t in spec
    ]
    df = ops.valid_trips(spark.createDataFrame(rows, TRIP_SCHEMA))
    trips_sorted = sorted((base + datetime.timedelta(minutes=m), t / (s / 60.0)) for m, s, t in spec)
    acc = None
    for _, r in trips_sorted:
        acc = r if acc is None else (acc + r) / 2
    got = ops.driver_rates_halving(df).collect()
    assert got[0].n_trips == len(spec)
    assert got[0].rate == pytest.approx(acc, rel=1e-12)


def _row_by_row_multi(rows, iters=50, lr=1e-8):
    import numpy as np

    X = np.array([r[:4] for r in rows], dtype=float)
    y = np.array([r[4] for r in rows], dtype=float)
    n = len(y)
    theta = np.zeros(4)
    b = 0.0
    prev = 0.0
    out = []
    for i in range(iters + 1):
        r = y - (X @ theta + b)
        cost = float(r @ r) / (2 * n)
        out.append((i, *theta.tolist(), b, lr, cost))
        if i < iters:
            theta = theta + lr / n * (X.T @ r)
            b = b + lr * 2 / n * r.sum()
            lr = lr * (1.05 if cost > prev else 0.95 if cost < prev else 1.0)
            prev = cost
    return out


def test_multi_gd_matches_row_by_row(spark, sf001):
    rows = [tuple(r) for r in jobs.regression_inputs(spark, sf001).collect()]
    expected = _row_by_row_multi(rows)
    got = [tuple(r) for r in jobs.total_multi_gradient_descent(spark, sf001).orderBy("iteration").collect()]
    assert len(got) == 51
    for a, b in zip(got, expected):
        assert a[0] == b[0]
        assert a[1:] == pytest.approx(b[1:], rel=1e-9, abs=1e-300)


def test_linear_gd_matches_row_by_row_with_large_step(spark, worked):
    from quarry.operators import regression

    rows = ops.clean_trips_fare_cap(worked)
    got = [tuple(r) for r in regression.fit_linear_gd(rows, "distance", "fare", lr=0.01, iters=5).orderBy("iteration").collect()]
    assert got[0][3] == pytest.approx(276.0)
    assert got[1][1:] == pytest.approx((0.45, 0.16, 192.3774), rel=1e-9)


def test_approx_drivers_within_bounds(spark, odd):
    exact = {r.medallion: r.n_drivers for r in jobs.drivers_per_taxi(spark, odd).collect()}
    approx = {r.medallion: r.n_drivers for r in jobs.approx_drivers_per_taxi(spark, odd).collect()}
    assert set(exact) == set(approx)
    for m, n in exact.items():
        if n < 20:
            assert approx[m] == n
        else:
            assert abs(approx[m] - n) <= 0.05 * n


def test_skewed_driver_beyond_fold_depth(spark):
    """One driver with far more trips than the fold keeps, many exact copies and one hot taxi."""
    import datetime

    from quarry.sources.trips import TRIP_SCHEMA

    base = datetime.datetime(2023, 3, 1)
    rows = []
    # Made-up trips: driver HOT drives 2,600 distinct trips plus 400 copies of one trip.
    for i in range(2600):
        secs = 61 + (i * 37) % 900
        total = 3 + (i * 13) % 50
        rows.append(("TAXI0", "HOT", base + datetime.timedelta(minutes=i), secs, total))
    rows += [("TAXI0", "HOT", base + datetime.timedelta(minutes=10), 120, 9)] * 400
    rows += [("TAXI0", f"D{i % 40}", base + datetime.timedelta(hours=i), 300, 10 + i % 7) for i in range(200)]
    rows += [(f"T{i}", "SOLO", base + datetime.timedelta(days=i % 20), 100, 5) for i in range(30)]
    df = spark.createDataFrame(
        [
            (m, d, t, None, str(s), "1.0", None, None, None, None, "CSH", "5", 0.0, 0.0, 0.0, "0", str(tot))
            for m, d, t, s, tot in rows
        ],
        TRIP_SCHEMA,
    ).repartition(6)
    valid = ops.valid_trips(df)
    got = {r.hack_license: (r.n_trips, r.rate) for r in ops.driver_rates_halving(valid).collect()}
    by_driver = {}
    for m, d, t, s, tot in rows:
        by_driver.setdefault(d, []).append((t, tot / (s / 60.0)))
    for d, trips in by_driver.items():
        acc = None
        for _, r in sorted(trips):
            acc = r if acc is None else (acc + r) / 2
        n, rate = got[d]
        assert n == len(trips)
        assert rate == pytest.approx(acc, rel=1e-12)
    taxis = {r.medallion: r.n_drivers for r in ops.drivers_per_taxi(valid).collect()}
    assert taxis["TAXI0"] == 41 and taxis["T3"] == 1


def test_driver_rates_methods(spark, worked):
    valid = ops.valid_trips(worked)
    assert {r.hack_license: r.rate for r in ops.driver_rates(valid, "halving").collect()}["A"] == pytest.approx(3.5)
    with pytest.raises(ValueError):
        ops.driver_rates(valid, "median")


def test_ranked_lines_use_shortest_round_trip_decimals(spark, sf001, tmp_out):
    import ast
    import glob

    lines = jobs.ranked_text_lines(spark, sf001, out_dir=tmp_out)
    rankings = {(r.ranking, r.rank): (r.id, r.value) for r in jobs.taxi_rankings(spark, sf001).collect()}
    for r in lines.collect():
        key, value = ast.literal_eval(r.line)
        expected_id, expected_value = rankings[(r.output, r.rank)]
        assert key == expected_id and value == expected_value
        if r.output == "drivers":
            assert r.line.endswith(f"{expected_value!r})")
        else:
            assert isinstance(value, int)
    for name in ("taxis", "drivers"):
        parts = glob.glob(f"{tmp_out}/{name}/part-*")
        assert len(parts) == 1
        written = open(parts[0]).read().splitlines()
        assert written == [r.line for r in sorted(lines.filter(lines.output == name).collect(), key=lambda r: r.rank)]
