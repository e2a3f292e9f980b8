"""Trip jobs over the ``taxi_trips`` table: validation, rankings and regressions.

The ``*_SQL`` constants state the same results in portable SQL over a view named
``taxi_trips``; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import regression, trips
from quarry.session import cut_lineage, new_work_dir
from quarry.sources.sinks import write_single_text, write_table
from quarry.sources.trips import TRIP_SCHEMA, read_trips


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return trips.valid_trips(read_trips(spark, folder))


def ingest_trips(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw trips in one pass; write valid trips and the quarantine; return the valid table.

    One write, partitioned by outcome, produces both tables (``outcome=valid`` and
    ``outcome=rejected``), so the raw input is read once. The quarantine keeps every
    original field plus the reason.
    """
    out = out_dir or new_work_dir(spark, "ingest_trips")
    checked = trips.check_trips(read_trips(spark, folder)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    )
    write_table(checked, f"{out}/checked", partition_by=["outcome"])
    # The schema is declared, since an outcome without rows has no folder of its own.
    written = spark.read.schema(checked.schema).parquet(f"{out}/checked")
    return written.where(F.col("outcome") == "valid").select(*trips.VALID_COLUMNS)


def quarantined_trips(spark: SparkSession, checked_dir: str) -> DataFrame:
    """The quarantine written by :func:`ingest_trips` (original fields and reason)."""
    schema = trips.check_trips(spark.createDataFrame([], TRIP_SCHEMA)).schema.add("outcome", "string")
    return spark.read.schema(schema).parquet(checked_dir).where(F.col("outcome") == "rejected").drop("outcome")


def trip_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trip rows that fail validation, with the first rule each one breaks."""
    return trips.trip_rejects(read_trips(spark, folder))


def trip_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected trips per pickup day and reason, to watch the quality of arriving trip data."""
    return trips.reject_summary(read_trips(spark, folder))


def taxi_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Per taxi and day, the share of the span from first pickup to last dropoff spent with a passenger."""
    return trips.taxi_occupancy(read_trips(spark, folder))


def clean_trips_toll_range(spark: SparkSession, folder: str, lo: float = 1.0, hi: float = 600.0) -> DataFrame:
    """Valid trips with lo <= tolls < hi."""
    return trips.clean_trips_toll_range(read_trips(spark, folder), lo, hi)


def clean_trips_fare_cap(spark: SparkSession, folder: str, max_fare: float = 15.0) -> DataFrame:
    """Valid trips with numeric tolls and fare <= max_fare."""
    return trips.clean_trips_fare_cap(read_trips(spark, folder), max_fare)


def regression_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Features and target of the four-feature regression."""
    return trips.regression_inputs(read_trips(spark, folder))


def drivers_per_taxi(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct drivers per taxi over valid trips."""
    return trips.drivers_per_taxi(_valid(spark, folder))


def approx_drivers_per_taxi(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct drivers per taxi estimated with fixed-size sketches."""
    return trips.approx_drivers_per_taxi(_valid(spark, folder))


def driver_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Trip count and mean dollars per minute of every known driver."""
    return trips.driver_rates(_valid(spark, folder))


def driver_earnings_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean dollars per minute of every known driver by hour of pickup, to see when drivers earn most."""
    return trips.driver_hourly_rates(_valid(spark, folder))


def driver_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Every driver's shifts and what each earns per hour, waiting time included."""
    return trips.driver_shifts(read_trips(spark, folder))


def driver_rates_halving(spark: SparkSession, folder: str) -> DataFrame:
    """Dollars per minute of every known driver by pairwise halving in pickup order."""
    return trips.driver_rates_halving(_valid(spark, folder))


def top_taxis(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k taxis with the most distinct drivers."""
    return trips.top_taxis(_valid(spark, folder), k)


def top_drivers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k drivers with the highest mean dollars per minute."""
    return trips.top_drivers(_valid(spark, folder), k)


def _tuple_text(key: str, value) -> str:
    """``('KEY', VALUE)`` with VALUE an integer or the shortest decimal that reads back exactly."""
    return f"({key!r}, {value!r})"


def _ranked_lines(spark: SparkSession, rankings: list) -> DataFrame:
    """(output, rank, line) for the rows of both rankings (at most 2k rows)."""
    rows = []
    for r in rankings:
        value = int(r.value) if r.ranking == "taxis" else float(r.value)
        rows.append((r.ranking, r.rank, _tuple_text(r.id, value)))
    return spark.createDataFrame(rows, "output string, rank int, line string")


def _write_rankings(lines: DataFrame, out: str) -> None:
    for name in ("taxis", "drivers"):
        write_single_text(lines.filter(F.col("output") == name), f"{out}/{name}", "line", ["rank"])


def ranked_text_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Both rankings as ``('ID', VALUE)`` text lines, each ranking written as a single file in rank order.

    The rankings are bounded by k, so their few rows are rendered on the driver, where
    a rate is written as the shortest decimal that reads back as the same double.
    """
    out = out_dir or new_work_dir(spark, "ranked_text_lines")
    lines = _ranked_lines(spark, trips.taxi_rankings(_valid(spark, folder)).collect())
    _write_rankings(lines, out)
    return lines


def taxi_rankings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whole ranking job: top 10 taxis by distinct drivers, top 10 drivers by dollars per minute.

    Both rankings are computed in one job over the valid trips, then written as one text
    file each, one ``('ID', VALUE)`` line per rank; the returned table holds ranking,
    rank, id and value.
    """
    out = out_dir or new_work_dir(spark, "taxi_rankings")
    rows = trips.taxi_rankings(_valid(spark, folder)).collect()
    _write_rankings(_ranked_lines(spark, rows), out)
    schema = "ranking string, rank int, id string, value double"
    return spark.createDataFrame([(r.ranking, r.rank, r.id, float(r.value)) for r in rows], schema)


def regression_sums(spark: SparkSession, folder: str) -> DataFrame:
    """n, Σx, Σy, Σx², Σxy of fare on distance over valid trips with numeric tolls."""
    return regression.regression_sums(trips.trips_with_tolls(read_trips(spark, folder)), "distance", "fare")


def fare_distance_closed_form(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of fare on distance over valid trips with numeric tolls."""
    return regression.fit_ols(trips.trips_with_tolls(read_trips(spark, folder)), "distance", "fare")


def fare_model_scores(spark: SparkSession, folder: str, test_days: int = 7, max_fare: float = 15.0) -> DataFrame:
    """Whole comparison job: four fare models fitted on earlier trips and scored on the last days.

    (model, n_train, n_test, rmse, mae) for the mean fare, a line on distance, the same
    line fitted on fares up to ``max_fare`` only, and distance with duration. Test trips
    are those of the ``test_days`` days that end with the latest pickup. Errors are null
    where a fit is not unique or there are no test trips.
    """
    rows = trips.trips_with_tolls(read_trips(spark, folder)).where("pickup_datetime is not null")
    rows = cut_lineage(rows.select(F.to_date("pickup_datetime").alias("day"), "distance", "seconds", "fare"), "fare_trips")
    first = F.date_sub(F.lit(rows.agg(F.max("day")).first()[0]).cast("date"), test_days - 1)
    train, test = rows.where(F.col("day") < first), rows.where(F.col("day") >= first)
    features = ["distance", "seconds"]
    moments = regression.centred_moments(train, features, "fare")
    capped = regression.centred_moments(train.where(F.col("fare") <= max_fare), features, "fare")
    models = {"mean": (moments, []), "distance": (moments, [0]), "distance_capped": (capped, [0]), "distance_time": (moments, [0, 1])}
    predictions = {}
    for name, (fitted_on, use) in models.items():
        fit = regression.solve_least_squares(fitted_on, use)
        if fit:
            predictions[name] = sum((F.col(features[i]) * float(c) for i, c in zip(use, fit[1])), F.lit(fit[0]))
    errors = regression.prediction_errors(test, "fare", predictions)
    n_test = test.count()
    scores = [(name, m["n"], n_test, *errors.get(name, (None, None))) for name, (m, _) in models.items()]
    return spark.createDataFrame(scores, "model string, n_train long, n_test long, rmse double, mae double")


def fare_distance_gradient_descent(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-descent fit of fare on distance (fares up to 15), with its cost history."""
    rows = trips.clean_trips_fare_cap(read_trips(spark, folder))
    return regression.fit_linear_gd(rows, "distance", "fare")


def total_multi_gradient_descent(spark: SparkSession, folder: str) -> DataFrame:
    """Adaptive-step gradient descent of the total on duration, distance, fare and tolls."""
    rows = trips.regression_inputs(read_trips(spark, folder))
    return regression.fit_multi_gd(rows, ["seconds", "distance", "fare", "tolls"], "total")


# Valid trips with typed measures, as portable SQL over the view taxi_trips.
VALID_TRIPS_SQL = """
WITH parsed AS (
  SELECT medallion, hack_license, pickup_datetime,
         TRY_CAST(trim(trip_time_in_secs) AS DOUBLE) AS s0,
         TRY_CAST(trim(trip_distance) AS DOUBLE) AS d0,
         TRY_CAST(trim(fare_amount) AS DOUBLE) AS f0,
         TRY_CAST(trim(tolls_amount) AS DOUBLE) AS l0,
         TRY_CAST(trim(total_amount) AS DOUBLE) AS t0
  FROM taxi_trips
), typed AS (
  SELECT medallion, hack_license, pickup_datetime,
         CASE WHEN isfinite(s0) THEN s0 END AS seconds,
         CASE WHEN isfinite(d0) THEN d0 END AS distance,
         CASE WHEN isfinite(f0) THEN f0 END AS fare,
         CASE WHEN isfinite(l0) THEN l0 END AS tolls,
         CASE WHEN isfinite(t0) THEN t0 END AS total
  FROM parsed
)
SELECT medallion, hack_license, pickup_datetime, seconds, distance, fare, tolls, total
FROM typed
WHERE seconds > 60 AND distance > 0 AND fare > 0 AND total > 0
"""

TRIP_REJECTS_SQL = """
WITH typed AS (
  SELECT medallion, hack_license, pickup_datetime, trip_time_in_secs, trip_distance, fare_amount, total_amount,
         CASE WHEN isfinite(TRY_CAST(trim(trip_time_in_secs) AS DOUBLE)) THEN TRY_CAST(trim(trip_time_in_secs) AS DOUBLE) END AS s,
         CASE WHEN isfinite(TRY_CAST(trim(trip_distance) AS DOUBLE)) THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END AS d,
         CASE WHEN isfinite(TRY_CAST(trim(fare_amount) AS DOUBLE)) THEN TRY_CAST(trim(fare_amount) AS DOUBLE) END AS f,
         CASE WHEN isfinite(TRY_CAST(trim(total_amount) AS DOUBLE)) THEN TRY_CAST(trim(total_amount) AS DOUBLE) END AS t
  FROM taxi_trips
)
SELECT medallion, hack_license, pickup_datetime, trip_time_in_secs, trip_distance, fare_amount, total_amount,
       CASE WHEN s IS NULL OR d IS NULL OR f IS NULL OR t IS NULL THEN 'unparsable'
            WHEN s <= 60 THEN 'short' WHEN d <= 0 THEN 'distance'
            WHEN f <= 0 THEN 'fare' ELSE 'total' END AS reason
FROM typed
WHERE s IS NULL OR d IS NULL OR f IS NULL OR t IS NULL OR s <= 60 OR d <= 0 OR f <= 0 OR t <= 0
"""

TRIP_REJECT_SUMMARY_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS day, reason, CAST(count(*) AS BIGINT) AS n
FROM ({TRIP_REJECTS_SQL}) r GROUP BY ALL
"""

CLEAN_TRIPS_TOLL_RANGE_SQL = f"SELECT * FROM ({VALID_TRIPS_SQL}) v WHERE tolls >= 1 AND tolls < 600"

CLEAN_TRIPS_FARE_CAP_SQL = f"SELECT * FROM ({VALID_TRIPS_SQL}) v WHERE tolls IS NOT NULL AND fare <= 15"

REGRESSION_INPUTS_SQL = f"SELECT seconds, distance, fare, tolls, total FROM ({CLEAN_TRIPS_FARE_CAP_SQL}) c"

DRIVERS_PER_TAXI_SQL = f"""
SELECT medallion, CAST(count(DISTINCT hack_license) AS BIGINT) AS n_drivers
FROM ({VALID_TRIPS_SQL}) v GROUP BY medallion
"""

DRIVER_RATES_SQL = f"""
SELECT hack_license, CAST(count(*) AS BIGINT) AS n_trips, avg(total / (seconds / 60.0)) AS rate
FROM ({VALID_TRIPS_SQL}) v WHERE hack_license IS NOT NULL GROUP BY hack_license
"""

DRIVER_EARNINGS_BY_HOUR_SQL = f"""
SELECT hack_license, CAST(hour(pickup_datetime) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n_trips,
       avg(total / (seconds / 60.0)) AS rate
FROM ({VALID_TRIPS_SQL}) v WHERE hack_license IS NOT NULL GROUP BY ALL
"""

DRIVER_RATES_HALVING_SQL = f"""
WITH r AS (
  SELECT hack_license, total / (seconds / 60.0) AS rate,
         row_number() OVER (PARTITION BY hack_license
                            ORDER BY pickup_datetime DESC NULLS LAST, total / (seconds / 60.0) DESC) AS j,
         count(*) OVER (PARTITION BY hack_license) AS n
  FROM ({VALID_TRIPS_SQL}) v WHERE hack_license IS NOT NULL
)
SELECT hack_license, CAST(max(n) AS BIGINT) AS n_trips,
       sum(rate * pow(2.0, -least(j, n - 1))) AS rate
FROM r GROUP BY hack_license
"""

TOP_TAXIS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_drivers DESC, medallion) AS INTEGER) AS rank, medallion, n_drivers
FROM ({DRIVERS_PER_TAXI_SQL}) d ORDER BY n_drivers DESC, medallion LIMIT 10
"""

TOP_DRIVERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rate DESC, hack_license) AS INTEGER) AS rank, hack_license, rate
FROM ({DRIVER_RATES_SQL}) d ORDER BY rate DESC, hack_license LIMIT 10
"""

TAXI_RANKINGS_SQL = f"""
SELECT 'taxis' AS ranking, rank, medallion AS id, CAST(n_drivers AS DOUBLE) AS value FROM ({TOP_TAXIS_SQL}) a
UNION ALL
SELECT 'drivers' AS ranking, rank, hack_license AS id, rate AS value FROM ({TOP_DRIVERS_SQL}) b
"""

REGRESSION_SUMS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n, coalesce(sum(distance), 0) AS sx, coalesce(sum(fare), 0) AS sy,
       coalesce(sum(distance * distance), 0) AS sxx, coalesce(sum(distance * fare), 0) AS sxy
FROM ({VALID_TRIPS_SQL}) v WHERE tolls IS NOT NULL
"""

FARE_DISTANCE_CLOSED_FORM_SQL = f"""
SELECT n,
       CASE WHEN n > 0 AND n * sxx - sx * sx <> 0 THEN (n * sxy - sx * sy) / (n * sxx - sx * sx) END AS slope,
       CASE WHEN n > 0 AND n * sxx - sx * sx <> 0 THEN (sxx * sy - sx * sxy) / (n * sxx - sx * sx) END AS intercept
FROM ({REGRESSION_SUMS_SQL}) s
"""

FARE_DISTANCE_GRADIENT_DESCENT_SQL = f"""
WITH RECURSIVE s AS (
  SELECT count(*)::DOUBLE AS n, sum(distance) AS sx, sum(fare) AS sy, sum(distance * distance) AS sxx,
         sum(distance * fare) AS sxy, sum(fare * fare) AS syy
  FROM ({CLEAN_TRIPS_FARE_CAP_SQL}) c
), h(iteration, slope, intercept) AS (
  SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE
  UNION ALL
  SELECT iteration + 1,
         slope + 1e-8 * (2.0 / n) * (sxy - slope * sxx - intercept * sx),
         intercept + 1e-8 * (2.0 / n) * (sy - slope * sx - n * intercept)
  FROM h, s WHERE iteration < 50
)
SELECT CAST(iteration AS INTEGER) AS iteration, slope, intercept,
       syy - 2 * slope * sxy - 2 * intercept * sy + slope * slope * sxx + 2 * slope * intercept * sx
         + n * intercept * intercept AS cost
FROM h, s
"""


def _multi_gd_sql() -> str:
    """Adaptive-step four-feature gradient descent as a recursive query over raw moments."""
    xs = ["seconds", "distance", "fare", "tolls"]
    p = len(xs)
    moments = ["count(*)::DOUBLE AS n", "sum(total) AS sy", "sum(total * total) AS syy"]
    moments += [f"sum({x}) AS s{i}" for i, x in enumerate(xs)]
    moments += [f"sum({x} * total) AS s{i}y" for i, x in enumerate(xs)]
    moments += [f"sum({xs[i]} * {xs[j]}) AS s{i}_{j}" for i in range(p) for j in range(p)]
    theta = [f"t{i}" for i in range(p)]
    ssr = (
        "syy - 2 * b * sy + n * b * b"
        + "".join(f" - 2 * t{i} * s{i}y + 2 * b * t{i} * s{i}" for i in range(p))
        + "".join(f" + t{i} * t{j} * s{i}_{j}" for i in range(p) for j in range(p))
    )
    grads = [f"s{j}y - b * s{j}" + "".join(f" - t{k} * s{j}_{k}" for k in range(p)) for j in range(p)]
    sum_r = "sy - n * b" + "".join(f" - t{j} * s{j}" for j in range(p))
    state = ", ".join(theta)
    step = ", ".join(f"t{j} + lr / n * ({grads[j]})" for j in range(p))
    return f"""
WITH RECURSIVE m AS (
  SELECT {", ".join(moments)} FROM ({REGRESSION_INPUTS_SQL}) r
), h(iteration, {state}, b, lr, prev) AS (
  SELECT 0, {", ".join("0.0::DOUBLE" for _ in theta)}, 0.0::DOUBLE, 1e-8::DOUBLE, 0.0::DOUBLE
  UNION ALL
  SELECT iteration + 1, {step}, b + lr * 2.0 / n * ({sum_r}),
         lr * CASE WHEN ({ssr}) / (2 * n) > prev THEN 1.05 WHEN ({ssr}) / (2 * n) < prev THEN 0.95 ELSE 1.0 END,
         ({ssr}) / (2 * n)
  FROM h, m WHERE iteration < 50
)
SELECT CAST(iteration AS INTEGER) AS iteration, {", ".join(f"t{i} AS theta_{x}" for i, x in enumerate(xs))},
       b AS intercept, lr AS step, ({ssr}) / (2 * n) AS cost
FROM h, m
"""


TOTAL_MULTI_GRADIENT_DESCENT_SQL = _multi_gd_sql()
