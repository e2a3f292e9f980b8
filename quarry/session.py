"""Session-level helpers: where jobs may write, and how big a side may be to broadcast."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# A side is broadcast only when its counted rows, times an estimate of the row width,
# stay below this many bytes.
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs write their tables, quarantines and streaming checkpoints below it, so the
    location is shared by every executor. The setting is read from the session; it is
    never replaced here.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their outputs"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage", file_rows: int = 0) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    Jobs that read an intermediate table several times (iterative training, an index
    used by many steps) call this so that the table is computed once, later plans start
    from a short scan, and a lost executor does not force recomputation from the raw
    input. Parquet keeps the table columnar and compressed, unlike an RDD checkpoint,
    and is written in a single pass. With ``file_rows`` no file holds more rows than that:
    scans deal out bytes, and rows that compress well would otherwise all meet in one task.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return spark.read.parquet(path)


def row_width(df: DataFrame) -> int:
    """A generous estimate of the bytes one row of ``df`` takes in a broadcast table."""
    from pyspark.sql.types import ArrayType, BooleanType, DateType, MapType, StringType, StructType

    width = 16
    for field in df.schema.fields:
        t = field.dataType
        if isinstance(t, StringType):
            width += 48
        elif isinstance(t, (ArrayType, MapType, StructType)):
            width += 256
        elif isinstance(t, (BooleanType, DateType)):
            width += 8
        else:
            width += 16
    return width


def is_small(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """True when ``df`` fits in ``max_bytes`` by counted rows times estimated row width.

    Counting stops once past the bound, so a large side costs only a partial scan.
    """
    limit = max(1, max_bytes // row_width(df))
    return df.limit(limit + 1).count() <= limit


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over every core when its scan yields fewer partitions than cores.

    A table stored as one large row group is read by a single task; costly per-row work
    (tokenizing long texts) then runs serially. Large inputs, split into many files or
    row groups, are left as they are, so their raw rows are never shuffled.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
