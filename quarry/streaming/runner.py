"""Shared pieces of the streaming jobs: sources, idempotent batch writes, changelog tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def stream_table(
    spark: SparkSession, folder: str, name: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder`` as they arrive.

    The table is either a directory of Parquet files (new files are picked up as they
    land) or a single ``name.parquet`` file in ``folder``.
    """
    table = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_directory(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream every file arriving in directory ``path`` under a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt).options(**(options or {}))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source allows, then stop.

    Progress is kept in ``checkpoint``; running again with the same checkpoint resumes
    after the last committed batch.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


# Below a streaming output: one empty file per complete write, named after its batch and folder.
WRITTEN = "_written"


def _marks(spark: SparkSession, path: str):
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{WRITTEN}")
    return marks, marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_version(path: str, batch_id: int) -> str:
    """A folder of its own below ``path`` for one attempt to write batch ``batch_id``."""
    return f"{path}/batch_id={int(batch_id)}/attempt=try-{uuid.uuid4().hex[:12]}"


def record_version(spark: SparkSession, path: str, version: str) -> None:
    """Make a folder from :func:`new_version` valid, once all of it is written.

    Creating one empty file is all it takes, so readers see a write whole or not at all.
    """
    batch, attempt = (part.split("=")[1] for part in version.split("/")[-2:])
    marks, fs = _marks(spark, path)
    fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(marks, f"{int(batch):012d}.{attempt}"), False).close()


def written_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """The valid folder of every batch written to ``path``, in order of the batches.

    A batch that was replayed after a crash can have several complete folders with the
    same rows; one of them counts.
    """
    marks, fs = _marks(spark, path)
    if not fs.exists(marks):
        return {}
    names = sorted(status.getPath().getName() for status in fs.listStatus(marks))
    found = (name.split(".") for name in names)
    return {int(batch): f"{path}/batch_id={int(batch)}/attempt={attempt}" for batch, attempt in found}


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch below ``path``; a replayed batch counts once.

    Every attempt gets a folder of its own and nothing is replaced or removed, so a reader
    never meets a half-written batch, also when a write is cut short.
    """
    version = new_version(path, batch_id)
    df.write.partitionBy(*partition_by).parquet(version)
    record_version(df.sparkSession, path, version)


def read_batches(spark: SparkSession, path: str, after: int | None = None, schema: StructType | None = None) -> DataFrame:
    """All rows written by :func:`write_batch`, with their ``batch_id``; only later batches than ``after``, if given.

    With a ``schema``, only its columns are returned, and none written yet is an empty table.
    """
    folders = [folder for batch, folder in written_versions(spark, path).items() if after is None or batch > after]
    if schema is not None and not folders:
        return spark.createDataFrame([], schema)
    if not folders:
        raise FileNotFoundError(f"no batch has been written to {path}")
    reader = spark.read.option("basePath", path)
    if schema is not None:
        return reader.schema(schema).parquet(*folders).select(*schema.fieldNames())
    return reader.parquet(*folders).drop("attempt")


def read_newest(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of the newest batch alone, for results that each batch writes anew; empty before the first."""
    versions = written_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(versions[max(versions)])


def latest_per_key(changes: DataFrame, key: Sequence[str], values: Sequence[str], keep_batch: bool = False) -> DataFrame:
    """The newest row of every key in a changelog written by :func:`write_batch`."""
    newest = F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("v")
    cols = [*values, "batch_id"] if keep_batch else list(values)
    return changes.groupBy(*key).agg(newest).select(*key, *[F.col(f"v.{c}").alias(c) for c in cols])


def _changes(spark: SparkSession, out: str, columns: Sequence[str]) -> DataFrame:
    """The newest snapshot and the batches written after it."""
    snapshots = written_versions(spark, f"{out}/snapshots")
    if not snapshots:
        return read_batches(spark, f"{out}/updates").select(*columns)
    upto = max(snapshots)
    snapshot = spark.read.parquet(snapshots[upto]).select(*columns)
    if max(written_versions(spark, f"{out}/updates")) <= upto:
        return snapshot
    return read_batches(spark, f"{out}/updates", after=upto).select(*columns).unionByName(snapshot)


def current_state(spark: SparkSession, out: str, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest row of every key: the newest snapshot plus the batches written after it.

    Reading the state therefore costs one snapshot and the recent batches, however long
    the stream has run, once :func:`compact_changelog` is called now and then.
    """
    return latest_per_key(_changes(spark, out, [*key, *values, "batch_id"]), key, values)


def compact_changelog(spark: SparkSession, out: str, key: Sequence[str], values: Sequence[str]) -> int | None:
    """Write the current state as a new snapshot; returns the batch it covers.

    Nothing is removed, so a reader sees either the old or the new snapshot. Call it from
    the stream's own batches or between runs, not while a batch is being written.
    """
    upto = max(written_versions(spark, f"{out}/updates"), default=None)
    if upto is not None and upto not in written_versions(spark, f"{out}/snapshots"):
        state = latest_per_key(_changes(spark, out, [*key, *values, "batch_id"]), key, values, keep_batch=True)
        write_batch(state, f"{out}/snapshots", upto)
    return upto
