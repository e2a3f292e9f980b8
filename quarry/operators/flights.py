"""Departures joined with that day's weather at the origin airport.

Flights are keyed by (airport, day) with the day read strictly as ``MM/dd/yyyy``;
weather readings are cleaned, keyed the same way and made distinct once the time of
day is dropped. Each flight then meets every distinct reading of its day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import parse_float32
from quarry.session import is_small
from quarry.sources.flights import MEASURES

FEATURES = [*MEASURES, "delay"]


def _date(text: str | Column, pattern: str, form: str) -> Column:
    """The date in ``text``, or null; the pattern keeps out signed and longer years, which ``form`` alone takes."""
    value = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(F.when(value.rlike(pattern), value), form)


def prepare_flights(raw: DataFrame, origin: str = "HIX", keep: Sequence[str] = ()) -> DataFrame:
    """(airport, day, delay, *keep) for departures from ``origin`` (exact match).

    day is FlightDate read strictly as ``MM/dd/yyyy`` (else null); delay is
    Departure_Delay_Minutes as a 32-bit float (else null), reported as double.
    """
    return raw.filter(F.col("Origin_Airport") == origin).select(
        F.lit(origin).alias("airport"),
        _date("FlightDate", r"^\d{2}/\d{2}/\d{4}\z", "MM/dd/yyyy").alias("day"),
        parse_float32("Departure_Delay_Minutes").alias("delay"),
        *keep,
    )


def flight_rejects(raw: DataFrame, origin: str = "HIX") -> DataFrame:
    """Departures from ``origin`` whose day ('date', tested first) or delay ('delay') is unusable."""
    keep = ["Flight_Number", "FlightDate", "Departure_Delay_Minutes"]
    prepared = prepare_flights(raw, origin, keep)
    reason = F.when(F.col("day").isNull(), F.lit("date")).when(F.col("delay").isNull(), F.lit("delay"))
    return prepared.select(*keep, reason.alias("reason")).filter(F.col("reason").isNotNull())


def prepare_weather(raw: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """(airport, day, *13 measures) per usable reading.

    In order: alias whole airport values (``Highland`` becomes ``HIX``); drop readings with
    a null airport, time, precipIntensity or measure; key by the date before the first
    space of time, read as ``yyyy-MM-dd`` (readings where that fails are dropped); parse
    the measures as 32-bit floats, non-numbers becoming null.
    """
    aliases = {"Highland": "HIX"} if aliases is None else aliases
    airport = F.col("airport")
    for old, new in aliases.items():
        airport = F.when(airport == old, F.lit(new)).otherwise(airport)
    required = ["airport", "time", "precipIntensity", *MEASURES]
    present = F.lit(True)
    for c in required:
        present = present & F.col(c).isNotNull()
    day = _date(F.split(F.col("time"), " ", 2).getItem(0), r"^\d{4}-\d{2}-\d{2}\z", "yyyy-MM-dd")
    cleaned = raw.filter(present).select(
        airport.alias("airport"), day.alias("day"), *[parse_float32(m).alias(m) for m in MEASURES]
    )
    return cleaned.filter(F.col("day").isNotNull())


def distinct_weather(prepared: DataFrame) -> DataFrame:
    """One row per distinct (airport, day, measures); null measures compare equal."""
    return prepared.distinct()


def join_flight_weather(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Every flight with a day paired with every distinct reading of its airport and day.

    The readings side (one row per airport, day and distinct reading) is broadcast when
    its row count is within the checked bound; otherwise both sides shuffle on the key.
    """
    w = F.broadcast(weather) if is_small(weather) else weather
    joined = flights.filter(F.col("day").isNotNull()).join(w, ["airport", "day"])
    extra = [c for c in flights.columns if c not in ("airport", "day", "delay")]
    return joined.select("airport", "day", *MEASURES, "delay", *extra)


def complete_rows(joined: DataFrame) -> DataFrame:
    """Joined rows with no null among the 13 measures and the delay."""
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return joined.filter(cond)


def split_rows(rows: DataFrame, row_key: Sequence[str] = (), weights=(0.66, 0.34), seed: int = 17) -> DataFrame:
    """Adds side 'train' or 'test', drawn per row from a hash of (seed, row_key).

    ``row_key`` should identify a row (a source row id plus the reading's values), so
    repeated rows draw independently and the same seed and input give the same split
    whatever the partitioning. Without a key, a seeded uniform draw per row is used,
    which repeats only for the same input partitioning.
    """
    if row_key:
        u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in row_key]), F.lit(1 << 30)) / float(1 << 30)
    else:
        u = F.rand(seed)
    train = weights[0] / float(sum(weights))
    return rows.withColumn("side", F.when(u < train, F.lit("train")).otherwise(F.lit("test")))
