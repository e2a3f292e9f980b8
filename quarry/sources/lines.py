"""Line-oriented inputs: corpus lines, category lines, query texts and probe words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.sources.tables import read_table

LINE_SCHEMA = StructType([StructField("line", StringType())])
QUERY_SCHEMA = StructType([StructField("query_id", LongType()), StructField("text", StringType())])
WORD_SCHEMA = StructType([StructField("word", StringType())])


def read_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of raw text lines (``doc_lines``, ``holdout_lines``, ``category_lines``)."""
    return read_table(spark, folder, name, LINE_SCHEMA)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files, one row per line, as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_queries(spark: SparkSession, folder: str) -> DataFrame:
    """The ``query_texts`` table (query_id, text)."""
    return read_table(spark, folder, "query_texts", QUERY_SCHEMA)


def read_probe_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ``probe_words`` table (word)."""
    return read_table(spark, folder, "probe_words", WORD_SCHEMA)
