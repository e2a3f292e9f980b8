"""Pieces the training-data operators share: column expressions, size-checked joins, carried rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import is_small

# The white space that separates words and is stripped from lines: space, tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A join side is broadcast only below this many (estimated) bytes; beyond it the join shuffles.
BROADCAST_BYTES = 32 * 1024 * 1024


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    # lower() treats pure ASCII the same way and is much faster than translate().
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if its counted size allows it, else unchanged."""
    return F.broadcast(df) if is_small(df, BROADCAST_BYTES) else df


def carried(docs: DataFrame, **needed: str) -> DataFrame:
    """Each row of ``docs`` packed into one column ``row``, beside the ``needed`` columns under fixed names.

    Operators work on the fixed names, so a further column of ``docs`` can never clash
    with one of theirs; ``unpacked`` brings the row back.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return docs.select(whole, *[F.col(f"`{c}`").alias(name) for name, c in needed.items()])


def unpacked(df: DataFrame, **results: Column) -> DataFrame:
    """The columns packed in ``row``, with ``results`` added; a result replaces a column of its name."""
    names = df.schema["row"].dataType.names
    kept = [results.pop(c).alias(c) if c in results else F.col("row").getField(c).alias(c) for c in names]
    return df.select(*kept, *[value.alias(name) for name, value in results.items()])
