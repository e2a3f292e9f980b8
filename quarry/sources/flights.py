"""Flight departures and airport weather readings: all-text tables addressed by header name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from quarry.sources.tables import read_table

FLIGHT_COLUMNS = [
    "Airline",
    "Flight_Number",
    "Plane_ID",
    "Origin_Airport",
    "Destination_Airport",
    "FlightDate",
    "Flight_Distance",
    "Scheduled_Departure_Time",
    "Actual_Departure_Time",
    "Departure_Delay_Minutes",
    "Departure_Taxi",
    "Departure_WheelsOff",
    "Scheduled_Arrival_Time",
    "Actual_Arrival_Time",
    "Arrival_Taxi",
    "Arrival_WheelsOn",
    "Arrival_Delay_Minutes",
    "Delay_Reason",
]

# The 13 weather measures, in feature-vector order.
MEASURES = [
    "precipProbability",
    "temperature",
    "apparentTemperature",
    "dewPoint",
    "humidity",
    "pressure",
    "windSpeed",
    "windGust",
    "windBearing",
    "cloudCover",
    "uvIndex",
    "visibility",
    "ozone",
]

WEATHER_COLUMNS = ["_c0", "airport", "time", "summary", "precipIntensity", "precipType", "precipAccumulation", *MEASURES, "time2"]

FLIGHT_SCHEMA = StructType([StructField(c, StringType()) for c in FLIGHT_COLUMNS])
WEATHER_SCHEMA = StructType([StructField(c, StringType()) for c in WEATHER_COLUMNS])


def read_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The ``flight_records`` table; every column is text."""
    return read_table(spark, folder, "flight_records", FLIGHT_SCHEMA)


def read_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The ``weather_readings`` table; every column is text."""
    return read_table(spark, folder, "weather_readings", WEATHER_SCHEMA)


def read_header_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header row, every column read as text and addressed by name."""
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path)
