"""Writers for job outputs: Parquet tables, quarantines and small ranked text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a Parquet table at ``path``, which must not exist yet."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_single_text(df: DataFrame, path: str, line_col: str, order_by: Sequence[str]) -> None:
    """Write a small, bounded result as one text file, one line per row in ``order_by`` order.

    Only for outputs whose size is fixed by a parameter (a top-k list): the rows are
    gathered into one partition so that the file reads in rank order.
    """
    (
        df.select(*order_by, line_col)
        .coalesce(1)
        .sortWithinPartitions(*order_by)
        .select(line_col)
        .write.text(path)
    )


def write_text_folder(df: DataFrame, path: str, line_col: str) -> None:
    """Write one text line per row, as many part files as ``df`` has partitions."""
    df.select(line_col).write.text(path)
