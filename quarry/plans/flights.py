"""Flight jobs over ``flight_records`` and ``weather_readings``.

Departures from HIX meet that day's distinct weather readings; the joined rows are
split 66/34, clustered with 3-means and used to regress the departure delay. The
``*_SQL`` constants state the deterministic steps in portable SQL over views named
after the tables; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import flightmodels as models
from quarry.operators import flights as ops
from quarry.session import cut_lineage, new_work_dir
from quarry.sources.flights import MEASURES, read_flights, read_weather
from quarry.sources.sinks import write_table

ORIGIN = "HIX"
SPLIT_SEED = 17
# Joined rows repeat the readings of their day and take a byte or two each on disk, but over 100 in a fit.
FILE_ROWS = 25_000
FEATURES = ops.FEATURES


def prepare_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Departures from HIX keyed by (airport, day), with the delay typed."""
    return ops.prepare_flights(read_flights(spark, folder), ORIGIN)


def flight_rejects(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """HIX departures with an unusable date or delay, written to a quarantine table."""
    out = out_dir or new_work_dir(spark, "flight_rejects")
    write_table(ops.flight_rejects(read_flights(spark, folder), ORIGIN), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def prepare_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Usable weather readings keyed by (airport, day), with the 13 measures typed."""
    return ops.prepare_weather(read_weather(spark, folder))


def distinct_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (airport, day, measures) weather rows."""
    return ops.distinct_weather(prepare_weather(spark, folder))


def _joined(spark: SparkSession, folder: str, with_row_id: bool = False) -> DataFrame:
    raw = read_flights(spark, folder)
    if with_row_id:
        # A row's place in its file stays the same however the scan is divided into tasks.
        raw = raw.select("*", F.struct("_metadata.file_name", "_metadata.row_index").alias("row_id"))
    flights = ops.prepare_flights(raw, ORIGIN, ["row_id"] if with_row_id else [])
    return ops.join_flight_weather(flights, distinct_weather(spark, folder))


def join_flight_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Every HIX departure paired with every distinct reading of its day."""
    return _joined(spark, folder)


def _split(spark: SparkSession, folder: str) -> DataFrame:
    """Complete joined rows with their side, checkpointed so every model reads the same split."""
    rows = ops.complete_rows(_joined(spark, folder, with_row_id=True))
    split = ops.split_rows(rows, ["row_id", *MEASURES], seed=SPLIT_SEED).drop("row_id")
    return cut_lineage(split.select("side", "airport", "day", *FEATURES), "flight-rows", FILE_ROWS)


def split_flight_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Complete joined rows, each marked 'train' or 'test' (66/34, seeded)."""
    return _split(spark, folder)


@dataclass
class FlightModels:
    train: DataFrame
    test: DataFrame
    kmeans: object
    net: object


def fit_models(spark: SparkSession, folder: str, fit_net: bool = True, fit_kmeans: bool = True) -> FlightModels:
    """The split plus the fitted 3-means and elastic-net models (either may be skipped)."""
    split = _split(spark, folder)
    train = split.filter(F.col("side") == "train").drop("side")
    test = split.filter(F.col("side") == "test").drop("side")
    # The two fits are independent; submitted from two threads their jobs overlap.
    with ThreadPoolExecutor(max_workers=2) as pool:
        km = pool.submit(models.fit_kmeans, train, FEATURES) if fit_kmeans else None
        net = pool.submit(models.fit_elastic_net, train, FEATURES) if fit_net else None
        return FlightModels(train, test, km.result() if km else None, net.result() if net else None)


def fit_kmeans_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Centres and sizes of the three clusters fitted on the training rows."""
    m = fit_models(spark, folder, fit_net=False)
    return models.kmeans_centres(m.kmeans, FEATURES, spark)


def assign_weather_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest fitted centre of every held-out row."""
    m = fit_models(spark, folder, fit_net=False)
    return models.assign_clusters(m.kmeans, m.test, FEATURES).select("airport", "day", "delay", "cluster")


def silhouette_score(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared-Euclidean silhouette of the held-out rows under the fitted clusters."""
    m = fit_models(spark, folder, fit_net=False)
    return models.silhouette(models.assign_clusters(m.kmeans, m.test, FEATURES), FEATURES)


def delay_by_weather_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out departures per weather cluster: count, mean and spread of the delay.

    Shows which weather regime goes with longer delays, using the clusters fitted on
    the training rows and assigned to the test rows.
    """
    m = fit_models(spark, folder, fit_net=False)
    assigned = models.assign_clusters(m.kmeans, m.test, FEATURES)
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("delay").alias("mean_delay"),
        F.stddev_samp("delay").alias("stddev_delay"),
    )


def fit_elastic_net_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients and intercept of the elastic-net delay regression (delay among its features)."""
    m = fit_models(spark, folder, fit_kmeans=False)
    return models.coefficients(m.net, FEATURES, spark)


def elastic_net_history(spark: SparkSession, folder: str) -> DataFrame:
    """Objective value of the elastic-net fit at every recorded iteration."""
    m = fit_models(spark, folder, fit_kmeans=False)
    return models.objective_history(m.net, spark)


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Training RMSE and R² of the delay regression that uses the delay among its features."""
    m = fit_models(spark, folder, fit_kmeans=False)
    return models.regression_scores(models.predict(m.net, m.train, FEATURES))


def delay_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """(day, delay, prediction, residual) of every training row under the delay regression."""
    m = fit_models(spark, folder, fit_kmeans=False)
    predicted = models.predict(m.net, m.train, FEATURES)
    return predicted.select("day", "delay", "prediction", (F.col("delay") - F.col("prediction")).alias("residual"))


def daily_delay_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """(day, n_flights, actual, predicted): each day's mean delay next to what its weather predicts.

    The prediction is the mean of the weather-only model's over the day's complete readings.
    """
    train = _split(spark, folder).filter(F.col("side") == "train")
    net = models.fit_elastic_net(train, MEASURES)
    readings = distinct_weather(spark, folder).where(F.col("airport") == ORIGIN).dropna(subset=list(MEASURES))
    predicted = models.predict(net, readings, MEASURES).groupBy("day").agg(F.avg("prediction").alias("predicted"))
    flights = ops.prepare_flights(read_flights(spark, folder), ORIGIN).where("day is not null and delay is not null")
    actual = flights.groupBy("day").agg(F.count(F.lit(1)).alias("n_flights"), F.avg("delay").alias("actual"))
    return actual.join(predicted, "day").select("day", "n_flights", "actual", "predicted")


def delay_regression_weather_only(spark: SparkSession, folder: str) -> DataFrame:
    """Delay predicted from the 13 weather measures only, scored on held-out rows."""
    split = _split(spark, folder)
    train = split.filter(F.col("side") == "train")
    test = split.filter(F.col("side") == "test")
    net = models.fit_elastic_net(train, MEASURES)
    return models.regression_scores(models.predict(net, test, MEASURES), n_name="n_test")


def flight_weather_models(spark: SparkSession, folder: str) -> DataFrame:
    """Whole flight job: split sizes, test silhouette, training RMSE and R², iterations used."""
    m = fit_models(spark, folder)
    sil = models.silhouette(models.assign_clusters(m.kmeans, m.test, FEATURES), FEATURES).first()["silhouette"]
    scores = models.regression_scores(models.predict(m.net, m.train, FEATURES)).first()
    n_test = m.test.count()
    schema = "n_train bigint, n_test bigint, silhouette double, rmse double, r2 double, iterations int"
    row = (int(scores["n"]), int(n_test), sil, scores["rmse"], scores["r2"], int(m.net.summary.totalIterations))
    return spark.createDataFrame([row], schema)


# --- The same results in portable SQL, over the views flight_records and weather_readings ---

_MEASURE_CASTS = ",\n         ".join(f"CAST(TRY_CAST(trim({m}) AS FLOAT) AS DOUBLE) AS {m}" for m in MEASURES)
_MEASURE_NOT_NULL = " AND ".join(f"{m} IS NOT NULL" for m in MEASURES)
_MEASURE_LIST = ", ".join(MEASURES)

PREPARE_FLIGHTS_SQL = """
SELECT 'HIX' AS airport,
       CASE WHEN regexp_full_match(FlightDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(FlightDate, '%m/%d/%Y') AS DATE) END AS day,
       CAST(TRY_CAST(trim(Departure_Delay_Minutes) AS FLOAT) AS DOUBLE) AS delay
FROM flight_records WHERE Origin_Airport = 'HIX'
"""

FLIGHT_REJECTS_SQL = """
SELECT Flight_Number, FlightDate, Departure_Delay_Minutes,
       CASE WHEN day IS NULL THEN 'date' ELSE 'delay' END AS reason
FROM (SELECT Flight_Number, FlightDate, Departure_Delay_Minutes,
             CASE WHEN regexp_full_match(FlightDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                  THEN CAST(try_strptime(FlightDate, '%m/%d/%Y') AS DATE) END AS day,
             CAST(TRY_CAST(trim(Departure_Delay_Minutes) AS FLOAT) AS DOUBLE) AS delay
      FROM flight_records WHERE Origin_Airport = 'HIX') f
WHERE day IS NULL OR delay IS NULL
"""

PREPARE_WEATHER_SQL = f"""
SELECT airport, day, {_MEASURE_LIST} FROM (
  SELECT CASE WHEN airport = 'Highland' THEN 'HIX' ELSE airport END AS airport,
         CASE WHEN regexp_full_match(split_part(time, ' ', 1), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(split_part(time, ' ', 1), '%Y-%m-%d') AS DATE) END AS day,
         {_MEASURE_CASTS}
  FROM weather_readings
  WHERE airport IS NOT NULL AND time IS NOT NULL AND precipIntensity IS NOT NULL AND {_MEASURE_NOT_NULL}
) w WHERE day IS NOT NULL
"""

DISTINCT_WEATHER_SQL = f"SELECT DISTINCT * FROM ({PREPARE_WEATHER_SQL}) p"

JOIN_FLIGHT_WEATHER_SQL = f"""
SELECT f.airport, f.day, {", ".join("w." + m for m in MEASURES)}, f.delay
FROM ({PREPARE_FLIGHTS_SQL}) f JOIN ({DISTINCT_WEATHER_SQL}) w ON f.airport = w.airport AND f.day = w.day
"""
