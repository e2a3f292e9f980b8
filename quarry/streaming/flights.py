"""Streaming flight-weather join: arriving departures meet the prepared daily weather table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import flights as ops
from quarry.plans.flights import ORIGIN, distinct_weather
from quarry.session import cut_lineage, new_work_dir
from quarry.sources.flights import FLIGHT_SCHEMA
from quarry.streaming.runner import run_available, stream_table


def flight_weather_stream(flights: DataFrame, weather: DataFrame, out: str) -> None:
    """Append every arriving departure's weather rows to ``out``/joined through the file sink.

    The weather side is a static table, so a flight arriving weeks late still meets its
    day's readings; the file sink commits each batch exactly once.
    """
    prepared = ops.prepare_flights(flights, ORIGIN)
    joined = ops.join_flight_weather(prepared, weather)
    writer = joined.writeStream.format("parquet").option("path", f"{out}/joined").outputMode("append")
    run_available(writer, f"{out}/checkpoint")


def streaming_flight_weather(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream ``flight_records`` through the weather join; returns the rows appended."""
    out = out_dir or new_work_dir(spark, "streaming_flight_weather")
    weather = cut_lineage(distinct_weather(spark, folder), "weather")
    flight_weather_stream(stream_table(spark, folder, "flight_records", FLIGHT_SCHEMA), weather, out)
    return spark.read.parquet(f"{out}/joined")
