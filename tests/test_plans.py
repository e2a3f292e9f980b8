"""Checks on the physical plans: broadcasts where a side is bounded, bounded top-k, no row-at-a-time Python."""

import io
from contextlib import redirect_stdout

from quarry.operators import text as text_ops
from quarry.plans import flights as flight_jobs
from quarry.plans import text as text_jobs
from quarry.plans import trips as trip_jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_vocabulary_joins_are_broadcast(spark, sf001):
    plan = _plan(text_jobs.encode_tokens(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_bounded(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(trip_jobs.top_taxis(spark, sf001))
    assert "WindowGroupLimit" in _plan(text_jobs.nearest_documents(spark, sf001))


def test_distinct_drivers_aggregate_before_counting(spark, sf001):
    plan = _plan(trip_jobs.drivers_per_taxi(spark, sf001))
    assert "hashpartitioning(medallion" in plan and "partial_count(distinct" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(trip_jobs.drivers_per_taxi(spark, sf001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "payment_type" not in schema and "tip_amount" not in schema
    plan = _plan(flight_jobs.prepare_flights(spark, sf001))
    assert "Airline" not in plan.split("ReadSchema: ")[1].split("\n")[0]


def test_weather_side_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in _plan(flight_jobs.join_flight_weather(spark, sf001))


def test_quoted_category_links_keep_commas(spark):
    # Made-up category lines.
    lines = spark.createDataFrame([('"7","Courts, Appellate"',), ('"8","Law"',), ("no comma",)], "line string")
    plain = sorted(tuple(r) for r in text_ops.parse_category_links(lines).collect())
    quoted = sorted(tuple(r) for r in text_ops.parse_category_links(lines, quoted=True).collect())
    assert plain == [("7", "Courts"), ("8", "Law")]
    assert quoted == [("7", "Courts, Appellate"), ("8", "Law")]


def test_results_do_not_depend_on_partitioning(spark, odd):
    from quarry.operators import trips as ops
    from quarry.sources.trips import read_trips

    raw = read_trips(spark, odd)
    a = sorted(tuple(r) for r in ops.drivers_per_taxi(ops.valid_trips(raw)).collect())
    b = sorted(tuple(r) for r in ops.drivers_per_taxi(ops.valid_trips(raw.repartition(13))).collect())
    assert a == b
    h1 = {r.hack_license: r.rate for r in ops.driver_rates_halving(ops.valid_trips(raw)).collect()}
    h2 = {r.hack_license: r.rate for r in ops.driver_rates_halving(ops.valid_trips(raw.repartition(5))).collect()}
    assert h1.keys() == h2.keys()
    assert all(abs(h1[k] - h2[k]) <= 1e-9 * max(1.0, abs(h1[k])) for k in h1)
