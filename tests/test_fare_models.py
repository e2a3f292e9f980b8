"""Fare models against NumPy's least squares on the same trips."""

import datetime

import numpy as np
import pytest

from quarry.operators import regression
from quarry.plans import trips
from quarry.sources.trips import TRIP_SCHEMA
from tests.oracle import run_sql


def expected(folder):
    rows = run_sql(folder, f"SELECT * FROM ({trips.VALID_TRIPS_SQL}) t WHERE tolls IS NOT NULL AND pickup_datetime IS NOT NULL")
    days = rows.pickup_datetime.map(lambda t: t.date())
    test = (days > days.max() - datetime.timedelta(days=7)).to_numpy()
    fare, distance, seconds = (rows[c].to_numpy(float) for c in ("fare", "distance", "seconds"))
    ones = np.ones(len(rows))
    models = {"mean": ([ones], ~test), "distance": ([ones, distance], ~test), "distance_capped": ([ones, distance], ~test & (fare <= 15)), "distance_time": ([ones, distance, seconds], ~test)}
    out = {}
    for name, (columns, train) in models.items():
        x = np.stack(columns, 1)
        error = fare[test] - x[test] @ np.linalg.lstsq(x[train], fare[train])[0]
        out[name] = (int(train.sum()), int(test.sum()), np.sqrt((error**2).mean()), np.abs(error).mean())
    return out


def test_scores_match_numpy(spark, sf001, odd):
    for folder in (sf001, odd):
        got = {r.model: tuple(r)[1:] for r in trips.fare_model_scores(spark, folder).collect()}
        want = expected(folder)
        assert set(got) == set(want)
        for name in want:
            assert got[name] == pytest.approx(want[name], rel=1e-8), name


def test_four_rows_without_a_unique_fit(spark, tmp_out):
    def trip(day, distance, seconds, fare):
        row = dict.fromkeys(TRIP_SCHEMA.names) | {"medallion": "m", "trip_time_in_secs": seconds, "trip_distance": distance, "fare_amount": fare, "tolls_amount": "0", "total_amount": fare}
        return row | {"pickup_datetime": datetime.datetime(2023, 1, day)}

    # Duration is always a hundred times the distance, so the two together have no unique fit.
    cases = {
        "none": ([], [(0, 0, None, None)] * 4),
        "late": ([trip(9, "1", "100", "5")], [(0, 1, None, None)] * 4),
        "line": ([trip(1, "1", "100", "5"), trip(1, "2", "200", "7"), trip(9, "3", "300", "10")], [(2, 1, 1, 1), (2, 1, 1, 1), (2, 1, None, None), (2, 1, 4, 4)]),
    }
    for name, (rows, want) in cases.items():
        spark.createDataFrame([tuple(r[c] for c in TRIP_SCHEMA.names) for r in rows], TRIP_SCHEMA).write.parquet(f"{tmp_out}/{name}/taxi_trips.parquet")
        got = sorted(trips.fare_model_scores(spark, f"{tmp_out}/{name}").collect())
        assert [r.model for r in got] == ["distance", "distance_capped", "distance_time", "mean"]
        assert [tuple(r)[1:] for r in got] == [pytest.approx(w, abs=1e-9) if w[2] is not None else w for w in want], name


def test_redundant_feature_is_noticed():
    x = np.array([[1.0, 3.0], [2.0, 6.0], [4.0, 12.0]])
    centred, y = x - x.mean(0), np.array([1.0, 2.0, 5.0])
    moments = {"n": 3, "mean_x": x.mean(0), "mean_y": y.mean(), "sxx": centred.T @ centred, "sxy": centred.T @ (y - y.mean())}
    assert regression.solve_least_squares(moments, [0, 1]) is None
    assert regression.solve_least_squares(moments, [1]) is not None
