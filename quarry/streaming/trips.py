"""Streaming trip jobs: validated ingest, running per-taxi and per-driver aggregates, live top drivers.

Aggregates keep no watermark: every trip counts whenever it arrives, so the final
result equals the batch job over the same rows whatever the arrival order. Their state
holds one entry per (taxi, driver) pair or per driver, or one fixed-size sketch per
taxi, never one per trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from quarry.operators import trips as ops
from quarry.session import new_work_dir
from quarry.sources.trips import TRIP_SCHEMA
from quarry.streaming.runner import (
    compact_changelog,
    current_state,
    read_batches,
    read_newest,
    run_available,
    stream_files,
    stream_table,
    write_batch,
)


def trip_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """``taxi_trips`` files of ``folder`` as a stream under the declared schema."""
    return stream_table(spark, folder, "taxi_trips", TRIP_SCHEMA, max_files)


# Reader options of headerless trip CSV files.
TRIP_CSV_OPTIONS = {"header": "false", "mode": "PERMISSIVE", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}


def trip_csv_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Headerless trip CSV files arriving in ``path``, under the declared 17-field schema."""
    return stream_files(spark, path, TRIP_SCHEMA, "csv", max_files, TRIP_CSV_OPTIONS)


def ingest_trip_stream(raw: DataFrame, out: str) -> None:
    """Validate arriving trips; append valid trips and the quarantine under ``out``.

    Each micro-batch is written once, partitioned by batch and outcome, and counts once
    also when it is replayed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = ops.check_trips(batch).withColumn(
            "outcome", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
        )
        write_batch(checked, f"{out}/checked", batch_id, ["outcome"])

    run_available(raw.writeStream.foreachBatch(write), f"{out}/checkpoint")


def ingested_trips(spark: SparkSession, out: str) -> DataFrame:
    """Valid trips appended so far by :func:`ingest_trip_stream`."""
    checked = read_batches(spark, f"{out}/checked")
    return checked.filter(F.col("outcome") == "valid").select(*ops.VALID_COLUMNS)


def streaming_trip_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Ingest ``taxi_trips`` as a stream; returns the valid trips appended."""
    out = out_dir or new_work_dir(spark, "streaming_trip_ingest")
    ingest_trip_stream(trip_stream(spark, folder), out)
    return ingested_trips(spark, out)


# Micro-batches between two snapshots of a running result's changelog.
COMPACT_EVERY = 50


def _write_update(out: str, key: list[str], values: list[str], compact_every: int | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/updates", batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_changelog(batch.sparkSession, out, key, values)

    return write


def drivers_per_taxi_stream(
    raw: DataFrame, out: str, approx: bool = False, lg_k: int = 14, compact_every: int | None = COMPACT_EVERY
) -> None:
    """Running distinct-driver count per taxi, written as a changelog of updated taxis.

    Exact by default: the state holds every distinct (taxi, driver) pair. With
    ``approx=True`` the state holds one fixed-size HyperLogLog sketch per taxi instead,
    bounded whatever the number of drivers.
    """
    valid = ops.valid_trips(raw).select("medallion", "hack_license")
    if approx:
        sketches = valid.groupBy("medallion").agg(F.hll_sketch_agg(ops.driver_hash("hack_license"), lg_k).alias("sketch"))
        counts = sketches.select("medallion", F.hll_sketch_estimate("sketch").alias("n_drivers"))
    else:
        pairs = valid.dropDuplicates(["medallion", "hack_license"])
        counts = pairs.groupBy("medallion").agg(F.count("hack_license").alias("n_drivers"))
    write = _write_update(out, ["medallion"], ["n_drivers"], compact_every)
    run_available(counts.writeStream.outputMode("update").foreachBatch(write), f"{out}/checkpoint")


def current_drivers_per_taxi(spark: SparkSession, out: str) -> DataFrame:
    """The latest distinct-driver count of every taxi in the changelog."""
    return current_state(spark, out, ["medallion"], ["n_drivers"])


def streaming_drivers_per_taxi(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Running distinct drivers per taxi over ``taxi_trips`` as a stream."""
    out = out_dir or new_work_dir(spark, "streaming_drivers_per_taxi")
    drivers_per_taxi_stream(trip_stream(spark, folder), out)
    return current_drivers_per_taxi(spark, out)


def _rate_sums(raw: DataFrame) -> DataFrame:
    rates = ops.trip_rates(ops.valid_trips(raw))
    return rates.groupBy("hack_license").agg(F.count(F.lit(1)).alias("n_trips"), F.sum("rate").alias("rate_sum"))


def driver_rates_stream(raw: DataFrame, out: str, compact_every: int | None = COMPACT_EVERY) -> None:
    """Running trip count and rate sum per driver, written as a changelog of updated drivers.

    Every ``compact_every`` batches the changelog is snapshotted, so reading the current
    rates does not grow with the stream's age.
    """
    write = _write_update(out, ["hack_license"], ["n_trips", "rate_sum"], compact_every)
    run_available(_rate_sums(raw).writeStream.outputMode("update").foreachBatch(write), f"{out}/checkpoint")


def current_driver_rates(spark: SparkSession, out: str) -> DataFrame:
    """The latest trip count and mean rate of every driver in the changelog."""
    latest = current_state(spark, out, ["hack_license"], ["n_trips", "rate_sum"])
    return latest.select("hack_license", "n_trips", (F.col("rate_sum") / F.col("n_trips")).alias("rate"))


def streaming_driver_rates(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Running mean dollars per minute per driver over ``taxi_trips`` as a stream."""
    out = out_dir or new_work_dir(spark, "streaming_driver_rates")
    driver_rates_stream(trip_stream(spark, folder), out)
    return current_driver_rates(spark, out)


TOP_SCHEMA = StructType(
    [StructField("rank", IntegerType()), StructField("hack_license", StringType()), StructField("rate", DoubleType())]
)


def top_drivers_stream(raw: DataFrame, out: str, k: int = 10) -> None:
    """Keep the current top-k drivers by mean rate; every batch writes a new list beside the old ones.

    The per-driver sums live in the streaming state; each trigger ranks them with a
    top-k sort and writes only the k winners. ``current_top_drivers`` reads the newest
    complete list, whatever is being written meanwhile.
    """
    sums = _rate_sums(raw).select("hack_license", (F.col("rate_sum") / F.col("n_trips")).alias("rate"))
    best = sums.orderBy(F.col("rate").desc(), F.col("hack_license").asc()).limit(k)

    def write(batch: DataFrame, batch_id: int) -> None:
        order = [F.col("rate").desc(), F.col("hack_license").asc()]
        ranked = batch.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        write_batch(ranked.select("rank", "hack_license", "rate"), f"{out}/top", batch_id)

    run_available(best.writeStream.outputMode("complete").foreachBatch(write), f"{out}/checkpoint")


def current_top_drivers(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete list of top drivers; empty before the first batch."""
    return read_newest(spark, f"{out}/top", TOP_SCHEMA)


def streaming_top_drivers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Live top-10 drivers over ``taxi_trips`` as a stream; returns the final list."""
    out = out_dir or new_work_dir(spark, "streaming_top_drivers")
    top_drivers_stream(trip_stream(spark, folder), out)
    return current_top_drivers(spark, out)
