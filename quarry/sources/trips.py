"""Trip records: 17 positional fields, read under a declared schema.

Measures that arrive as text (duration, distance, fare, tolls, total) are kept as
strings here and typed by ``quarry.operators.trips.check_trips``, so that a bad cell
rejects one row instead of turning a whole column into text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quarry.sources.tables import read_table

# The 17 trip fields in source order.
TRIP_SCHEMA = StructType(
    [
        StructField("medallion", StringType()),
        StructField("hack_license", StringType()),
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("trip_time_in_secs", StringType()),
        StructField("trip_distance", StringType()),
        StructField("pickup_longitude", DoubleType()),
        StructField("pickup_latitude", DoubleType()),
        StructField("dropoff_longitude", DoubleType()),
        StructField("dropoff_latitude", DoubleType()),
        StructField("payment_type", StringType()),
        StructField("fare_amount", StringType()),
        StructField("surcharge", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", StringType()),
        StructField("total_amount", StringType()),
    ]
)

TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]


def read_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The ``taxi_trips`` table of ``folder`` under the declared 17-field schema."""
    return read_table(spark, folder, "taxi_trips", TRIP_SCHEMA)


def read_trip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless comma-separated trip files under the declared 17-field schema.

    Rows with fewer fields are padded with nulls and extra fields are ignored, so the
    validation rules decide what is kept.
    """
    return (
        spark.read.schema(TRIP_SCHEMA)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
