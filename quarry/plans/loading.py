"""Load raw CSV and text files into the tables of a data folder, and profile what was loaded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from quarry.session import new_work_dir
from quarry.sources.flights import FLIGHT_SCHEMA, WEATHER_SCHEMA
from quarry.sources.lines import LINE_SCHEMA
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table, table_path
from quarry.sources.trips import TRIP_SCHEMA

# The columns of each table that raw files can be loaded into.
TABLES = {
    "taxi_trips": TRIP_SCHEMA,
    "flight_records": FLIGHT_SCHEMA,
    "weather_readings": WEATHER_SCHEMA,
    "doc_lines": LINE_SCHEMA,
    "holdout_lines": LINE_SCHEMA,
    "category_lines": LINE_SCHEMA,
}

# The tables whose CSV files name their columns in a first line.
WITH_HEADER = ("flight_records", "weather_readings")

# Stands for an empty field without quotes while a file is read; no text holds a NUL character.
ABSENT = "\x00"


def read_raw_csv(spark: SparkSession, path: str, schema: StructType, header: bool) -> DataFrame:
    """CSV files under a declared schema, with every value as it was written.

    Quoted values keep commas, line breaks, outer spaces and doubled quotes. A field that
    is empty is null without quotes and an empty text with them. Fields are matched by
    position without a header, and by name with one, where a missing column is null. A
    value that does not fit its column's type is null. As values may hold line breaks, a
    file is read by one task; many files are read side by side.
    """
    reader = spark.read.option("multiLine", True).option("lineSep", "\n").option("quote", '"').option("escape", '"')
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    reader = reader.option("nullValue", ABSENT).option("emptyValue", "").option("header", header)
    if header:
        raw = reader.option("inferSchema", False).csv(path)
        found = {name: F.col(f"`{name}`") for name in raw.columns}
        return raw.select(*[found.get(f.name, F.lit(None)).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    raw = reader.schema(StructType([StructField(f.name, StringType()) for f in schema.fields])).csv(path)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files, one row per line; only a line feed ends a line, so empty lines and carriage returns stay."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def profile_columns(df: DataFrame) -> DataFrame:
    """(field, n_rows, n_nulls, n_distinct) for every column, in one pass.

    Values are counted per column first, so a value that fills most rows is one partial
    count per task. Columns go by their position until the end, as it travels with every
    value. Texts compare by their characters, numbers by their value.
    """
    def text(field: StructField):
        value = F.col(f"`{field.name}`")
        # Adding zero makes the two zeros of floating-point numbers one.
        return (value + F.lit(0.0) if isinstance(field.dataType, (DoubleType, FloatType)) else value).cast("string")

    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("at"), text(f).alias("value")) for i, f in enumerate(df.schema.fields)]))
    values = df.select(cells.alias("cell")).groupBy("cell.at", "cell.value").agg(F.count("*").alias("n"))
    # A column without rows has no values; a count of zero keeps it in the result.
    none = df.sparkSession.range(0, len(df.columns), 1, 1).select(F.col("id").cast("int").alias("at"), F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n"))
    counts = values.unionByName(none).groupBy("at").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_nulls"), F.count("value").alias("n_distinct")
    )
    return counts.select(F.array(*[F.lit(c) for c in df.columns])[F.col("at")].alias("field"), "n_rows", "n_nulls", "n_distinct")


def load_raw_files(spark: SparkSession, paths: Mapping[str, str], out_dir: str | None = None) -> DataFrame:
    """Load the files at ``paths`` (table name to path), write the tables and profile their columns.

    The tables go into ``out_dir``, or into a new folder below the checkpoint folder; all
    other jobs run on that folder. Returns a row per table (source) and column (field).
    """
    out = out_dir or new_work_dir(spark, "loaded_tables")
    profiles = []
    for name, path in paths.items():
        schema = TABLES[name]
        loaded = read_raw_lines(spark, path) if schema is LINE_SCHEMA else read_raw_csv(spark, path, schema, name in WITH_HEADER)
        write_table(loaded, table_path(out, name))
        profile = profile_columns(read_table(spark, out, name, schema))
        profiles.append(profile.select(F.lit(name).alias("source"), "*"))
    result = profiles[0]
    for profile in profiles[1:]:
        result = result.unionByName(profile)
    return result
