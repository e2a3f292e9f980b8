"""Trip validation, per-taxi and per-driver aggregates, and the trip rankings.

A trip is valid when its duration, distance, fare and total each parse as a finite
number and duration > 60 s, distance > 0, fare > 0 and total > 0. Other fields are not
tested. Invalid rows are never dropped silently: :func:`check_trips` tags each row with
the first rule it breaks so that callers can quarantine them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import parse_finite
from quarry.operators.ranking import top_k
from quarry.session import cut_lineage

VALID_COLUMNS = [
    "medallion",
    "hack_license",
    "pickup_datetime",
    "seconds",
    "distance",
    "fare",
    "tolls",
    "total",
]

REJECT_COLUMNS = [
    "medallion",
    "hack_license",
    "pickup_datetime",
    "trip_time_in_secs",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "reason",
]


def check_trips(raw: DataFrame) -> DataFrame:
    """Every raw row with its typed measures and ``reason`` (null when the trip is valid).

    Measures are parsed from text with surrounding spaces ignored; null, other text, NaN
    and infinities give null. Reasons, in the order they are tried: ``unparsable``,
    ``short`` (seconds <= 60), ``distance``, ``fare`` and ``total`` (each <= 0).
    """
    typed = raw.select(
        *[F.col(c) for c in raw.columns],
        parse_finite("trip_time_in_secs").alias("seconds"),
        parse_finite("trip_distance").alias("distance"),
        parse_finite("fare_amount").alias("fare"),
        parse_finite("tolls_amount").alias("tolls"),
        parse_finite("total_amount").alias("total"),
    )
    s, d, f, t = F.col("seconds"), F.col("distance"), F.col("fare"), F.col("total")
    reason = (
        F.when(s.isNull() | d.isNull() | f.isNull() | t.isNull(), F.lit("unparsable"))
        .when(s <= 60, F.lit("short"))
        .when(d <= 0, F.lit("distance"))
        .when(f <= 0, F.lit("fare"))
        .when(t <= 0, F.lit("total"))
    )
    return typed.withColumn("reason", reason)


def _valid_condition() -> Column:
    s, d, f, t = F.col("seconds"), F.col("distance"), F.col("fare"), F.col("total")
    return (s > 60) & (d > 0) & (f > 0) & (t > 0)


def valid_trips(raw: DataFrame) -> DataFrame:
    """Valid trips with typed measures; repeated rows stay repeated."""
    return check_trips(raw).filter(_valid_condition()).select(*VALID_COLUMNS)


def trip_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows that fail validation, with the first rule each one breaks."""
    return check_trips(raw).filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def reject_summary(raw: DataFrame) -> DataFrame:
    """(day, reason, n): rejected trips per pickup day and first broken rule.

    day is the pickup date (null when the pickup time is missing). The count is a
    partially aggregated group-by, so a bad day or a bad source does not gather its
    rows in one task.
    """
    rejects = trip_rejects(raw)
    return rejects.groupBy(F.to_date("pickup_datetime").alias("day"), "reason").agg(F.count(F.lit(1)).alias("n"))


def trips_with_tolls(raw: DataFrame) -> DataFrame:
    """Valid trips whose tolls are a finite number (the rows the regressions use)."""
    return valid_trips(raw).filter(F.col("tolls").isNotNull())


def clean_trips_toll_range(raw: DataFrame, lo: float = 1.0, hi: float = 600.0) -> DataFrame:
    """Valid trips with lo <= tolls < hi; toll-free trips are dropped by the default."""
    t = F.col("tolls")
    return trips_with_tolls(raw).filter((t >= lo) & (t < hi))


def clean_trips_fare_cap(raw: DataFrame, max_fare: float = 15.0) -> DataFrame:
    """Valid trips with numeric tolls and fare <= max_fare (the gradient-descent rows)."""
    return trips_with_tolls(raw).filter(F.col("fare") <= max_fare)


def regression_inputs(raw: DataFrame, max_fare: float = 15.0) -> DataFrame:
    """Features (seconds, distance, fare, tolls) and target (total) of the total model."""
    return clean_trips_fare_cap(raw, max_fare).select("seconds", "distance", "fare", "tolls", "total")


def drivers_per_taxi(valid: DataFrame) -> DataFrame:
    """Exact number of distinct non-null drivers of every taxi with a valid trip.

    The distinct count plans as an aggregate on (medallion, hack_license) followed by a
    count per medallion, so a taxi with a tenth of all trips is spread over its drivers
    in the first shuffle and contributes one partial count per task to the second.
    """
    return valid.groupBy("medallion").agg(F.count_distinct("hack_license").alias("n_drivers"))


def driver_hash(driver: str) -> Column:
    """What sketches count for a driver id: they would skip an empty text, but not its hash."""
    return F.when(F.col(driver).isNotNull(), F.xxhash64(driver))


def approx_drivers_per_taxi(valid: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct drivers per taxi estimated with a HyperLogLog sketch of 2^lg_k buckets.

    Each taxi holds one fixed-size sketch whatever its trip volume, and partial sketches
    merge before the shuffle. Small counts are held as exact coupon lists; with
    lg_k = 14 the relative standard error of large counts is about 0.8%.
    """
    return valid.groupBy("medallion").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(driver_hash("hack_license"), lg_k)).alias("n_drivers")
    )


def trip_rates(valid: DataFrame) -> DataFrame:
    """Earnings per minute of each valid trip with a known driver."""
    return valid.filter(F.col("hack_license").isNotNull()).select(
        "hack_license",
        "pickup_datetime",
        (F.col("total") / (F.col("seconds") / 60.0)).alias("rate"),
    )


def driver_rates(valid: DataFrame, method: str = "mean") -> DataFrame:
    """Earnings per minute and trip count of every known driver.

    ``method="mean"`` averages the per-trip rates; ``method="halving"`` folds them by
    repeated pairwise averaging in pickup order (:func:`driver_rates_halving`).
    """
    if method == "halving":
        return driver_rates_halving(valid)
    if method != "mean":
        raise ValueError(f"unknown method {method!r}; expected 'mean' or 'halving'")
    return trip_rates(valid).groupBy("hack_license").agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg("rate").alias("rate")
    )


def driver_hourly_rates(valid: DataFrame) -> DataFrame:
    """(hack_license, hour, n_trips, rate): mean dollars per minute per driver and pickup hour.

    hour is the hour of day of the pickup (0-23; null when the pickup time is missing).
    A partially aggregated group-by, so a driver with most of the trips is spread over
    every task before the shuffle.
    """
    rates = trip_rates(valid).withColumn("hour", F.hour("pickup_datetime"))
    return rates.groupBy("hack_license", "hour").agg(F.count(F.lit(1)).alias("n_trips"), F.avg("rate").alias("rate"))


def driver_shifts(raw: DataFrame, gap_hours: int = 4) -> DataFrame:
    """(hack_license, shift_start, shift_end, n_trips, earned, per_hour) of every driver's shifts.

    Uses valid trips of known drivers that end after they begin. A shift starts at a
    driver's first pickup, and wherever a pickup lies more than ``gap_hours`` after the
    latest dropoff of all trips picked up before it. ``per_hour`` counts waiting time.

    A driver's trips are ordered within each day only. What later days need of earlier
    ones, their latest dropoff and their last shift start, is one row per day, so no task
    holds all trips of a driver.
    """
    trips = check_trips(raw).where(_valid_condition() & (F.col("dropoff_datetime") > F.col("pickup_datetime")))
    trips = trips.where("hack_license is not null").groupBy("hack_license", F.to_date("pickup_datetime").alias("day"), "pickup_datetime")
    trips = trips.agg(F.max("dropoff_datetime").alias("dropoff"), F.count("*").alias("n"), F.sum("total").alias("earned"))
    trips = cut_lineage(trips, "driver_pickups")
    before = (Window.unboundedPreceding, -1)
    within = Window.partitionBy("hack_license", "day").orderBy("pickup_datetime")

    def with_earlier_days(df: DataFrame, value: str, name: str) -> DataFrame:
        days = df.groupBy("hack_license", "day").agg(F.max(value).alias(value))
        carried = F.max(value).over(Window.partitionBy("hack_license").orderBy("day").rowsBetween(*before)).alias(name)
        return df.join(days.select("hack_license", "day", carried), ["hack_license", "day"])

    trips = with_earlier_days(trips, "dropoff", "earlier")
    latest = F.greatest("earlier", F.max("dropoff").over(within.rowsBetween(*before)))
    trips = trips.withColumn("latest", latest)
    starts = F.col("latest").isNull() | (F.col("pickup_datetime") > F.col("latest") + F.make_dt_interval(hours=F.lit(gap_hours)))
    trips = trips.withColumn("start", F.when(starts, F.col("pickup_datetime")))
    trips = cut_lineage(trips.withColumn("start", F.max("start").over(within)).drop("earlier", "latest"), "driver_shift_starts")
    trips = with_earlier_days(trips, "start", "earlier").withColumn("shift_start", F.coalesce("start", "earlier"))
    shifts = trips.groupBy("hack_license", "shift_start").agg(
        F.max("dropoff").alias("shift_end"), F.sum("n").alias("n_trips"), F.sum("earned").alias("earned")
    )
    seconds = F.expr("cast(cast(shift_end - shift_start as interval second) as decimal(20, 6))").cast("double")
    return shifts.select("*", (F.col("earned") / (seconds / 3600)).alias("per_hour"))


def driver_rates_halving(valid: DataFrame) -> DataFrame:
    """Per-driver rate folded by repeated pairwise averaging in pickup order.

    Folding ``(a + b) / 2`` over a driver's n trips in (pickup_datetime, rate) order
    gives the j-th latest trip the weight 2^-min(j, n-1). The positions are found without
    sorting any driver in one task:

    1. identical (driver, pickup, rate) trips are counted once, with their multiplicity c;
    2. trips are summed per driver and day, and a running sum over the days gives the
       number of trips after each day; trips without a pickup time come last and are
       divided by whole dollars per minute instead;
    3. within a day, a running sum of c gives each distinct trip its positions a..b, whose
       weights add up to 2^-(a-1) - 2^-b, plus 2^-n when the range ends at the earliest trip.
    """
    rates = trip_rates(valid)
    distinct = rates.groupBy("hack_license", "pickup_datetime", "rate").agg(F.count(F.lit(1)).alias("c"))
    day = F.coalesce(F.unix_date(F.to_date("pickup_datetime")), F.lit(-(1 << 31)).cast("int"))
    span = F.when(F.col("pickup_datetime").isNull(), F.floor("rate")).otherwise(F.lit(0))
    distinct = distinct.withColumns({"day": day, "span": span})
    driver = Window.partitionBy("hack_license")
    newest_first = driver.orderBy(F.col("day").desc(), F.col("span").desc())
    blocks = distinct.groupBy("hack_license", "day", "span").agg(F.sum("c").alias("trips"))
    blocks = blocks.select(
        "hack_license",
        "day",
        "span",
        (F.sum("trips").over(newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("trips")).alias("later"),
        F.sum("trips").over(driver).alias("n_trips"),
    )
    block = Window.partitionBy("hack_license", "day", "span")
    ordered = block.orderBy(F.col("pickup_datetime").desc(), F.col("rate").desc())
    running = F.sum("c").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = distinct.join(blocks, ["hack_license", "day", "span"]).withColumn("b", F.col("later") + running)
    two = F.lit(2.0)
    n = F.col("n_trips")
    a = F.col("b") - F.col("c") + 1
    weight = (
        F.pow(two, -(a - 1).cast("double"))
        - F.pow(two, -F.col("b").cast("double"))
        + F.when(F.col("b") == n, F.pow(two, -n.cast("double"))).otherwise(F.lit(0.0))
    )
    return placed.groupBy("hack_license", "n_trips").agg(F.sum(weight * F.col("rate")).alias("rate"))


def taxi_occupancy(raw: DataFrame) -> DataFrame:
    """(medallion, day, occupied_seconds, span_seconds, share): how busy a taxi was on a day.

    Of the span from the day's first pickup to its last dropoff, the time covered by at
    least one valid trip. A trip belongs to the day of its pickup; time that trips share
    counts once. Trips without both times, or that end before they begin, are left out.
    """
    trips = check_trips(raw).where("reason is null and dropoff_datetime > pickup_datetime")
    trips = trips.select("medallion", F.to_date("pickup_datetime").alias("day"), "pickup_datetime", "dropoff_datetime").distinct()
    earlier = Window.partitionBy("medallion", "day").orderBy("pickup_datetime", "dropoff_datetime")
    reached = F.max("dropoff_datetime").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    # What a trip adds starts where all earlier ones have ended.
    trips = trips.withColumn("start", F.greatest("pickup_datetime", reached))
    added = F.greatest(F.expr("timestampdiff(MICROSECOND, start, dropoff_datetime)"), F.lit(0).cast("long"))
    days = trips.groupBy("medallion", "day").agg(
        (F.sum(added) / 1e6).alias("occupied_seconds"),
        (F.expr("timestampdiff(MICROSECOND, min(pickup_datetime), max(dropoff_datetime))") / 1e6).alias("span_seconds"),
    )
    return days.withColumn("share", F.col("occupied_seconds") / F.col("span_seconds"))


def top_taxis(valid: DataFrame, k: int = 10) -> DataFrame:
    """The k taxis with the most distinct drivers, ties by medallion; rank from 1."""
    ranked = top_k(drivers_per_taxi(valid), k, [F.col("n_drivers").desc(), F.col("medallion").asc()])
    return ranked.select("rank", "medallion", "n_drivers")


def top_drivers(valid: DataFrame, k: int = 10) -> DataFrame:
    """The k drivers with the highest mean rate, ties by hack_license; rank from 1."""
    ranked = top_k(driver_rates(valid), k, [F.col("rate").desc(), F.col("hack_license").asc()])
    return ranked.select("rank", "hack_license", "rate")


def taxi_rankings(valid: DataFrame, k: int = 10) -> DataFrame:
    """Both rankings in one table: ranking, rank, id, value."""
    taxis = top_taxis(valid, k).select(
        F.lit("taxis").alias("ranking"), "rank", F.col("medallion").alias("id"), F.col("n_drivers").cast("double").alias("value")
    )
    drivers = top_drivers(valid, k).select(
        F.lit("drivers").alias("ranking"), "rank", F.col("hack_license").alias("id"), F.col("rate").alias("value")
    )
    return taxis.unionByName(drivers)
