"""Shifts against a walk through each driver's trips in order."""

import datetime
import random

import pytest

from quarry.operators.trips import driver_shifts
from quarry.sources.tables import read_table
from quarry.sources.trips import TRIP_SCHEMA


def walked(rows, gap=datetime.timedelta(hours=4)):
    """{(driver, start): [end, trips, earned]} from (driver, pickup, dropoff, total)."""
    shifts, latest, start = {}, {}, {}
    for driver in {r[0] for r in rows}:
        own = sorted(r for r in rows if r[0] == driver)
        for pickup in sorted({r[1] for r in own}):
            if driver not in latest or pickup > latest[driver] + gap:
                start[driver] = pickup
            for _, _, dropoff, total in (r for r in own if r[1] == pickup):
                shift = shifts.setdefault((driver, start[driver]), [dropoff, 0, 0.0])
                shift[:] = max(shift[0], dropoff), shift[1] + 1, shift[2] + total
                latest[driver] = max(latest.get(driver, dropoff), dropoff)
    return shifts


def check(df, rows):
    want = walked(rows)
    got = df.collect()
    assert len(got) == len(want)
    for r in got:
        end, n, earned = want[r.hack_license, r.shift_start]
        hours = (end - r.shift_start).total_seconds() / 3600
        assert (r.shift_end, r.n_trips) == (end, n)
        assert (r.earned, r.per_hour) == (pytest.approx(earned), pytest.approx(earned / hours))


def test_made_up_trips(spark):
    rng, first = random.Random(4), datetime.datetime(2023, 3, 11, 20)
    rows, at = [], {"a": first, "b": first, "c": first}
    for _ in range(400):
        driver = rng.choice("abc")
        # Some trips begin together, some last for days, and some gaps are exactly four hours.
        at[driver] += datetime.timedelta(minutes=rng.choice([0, 0, 20, 90, 240, 250, 2000]))
        rows.append((driver, at[driver], at[driver] + datetime.timedelta(minutes=rng.choice([5, 30, 240, 6000] if rng.random() < 0.1 else [5, 20])), float(rng.randrange(5, 50))))
    raw = [dict.fromkeys(TRIP_SCHEMA.names) | {"medallion": "m", "hack_license": d, "pickup_datetime": a, "dropoff_datetime": b, "trip_time_in_secs": "100", "trip_distance": "1", "fare_amount": "5", "total_amount": str(t)} for d, a, b, t in rows]
    raw += [raw[0] | {"hack_license": None}, raw[0] | {"dropoff_datetime": raw[0]["pickup_datetime"]}, raw[0] | {"pickup_datetime": None}]
    check(driver_shifts(spark.createDataFrame([tuple(r[c] for c in TRIP_SCHEMA.names) for r in raw], TRIP_SCHEMA)), rows)


def test_all_trips(spark, sf0001):
    from quarry.operators.trips import check_trips

    raw = read_table(spark, sf0001, "taxi_trips", TRIP_SCHEMA)
    good = check_trips(raw).where("reason is null and hack_license is not null and dropoff_datetime > pickup_datetime")
    check(driver_shifts(raw), [tuple(r) for r in good.select("hack_license", "pickup_datetime", "dropoff_datetime", "total").collect()])
