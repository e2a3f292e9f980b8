import glob

from pyspark.sql import functions as F

from quarry.operators import flights as flight_ops
from quarry.operators import text as text_ops
from quarry.operators import trips as trip_ops
from quarry.sources.flights import read_flights, read_header_csv, read_weather
from quarry.sources.lines import read_text_lines
from quarry.sources.sinks import write_single_text
from quarry.sources.trips import TRIP_COLUMNS, read_trip_csv, read_trips
from tests.oracle import assert_same_rows


def test_trip_csv_round_trip(spark, odd, tmp_out):
    raw = read_trips(spark, odd)
    path = f"{tmp_out}/trips_csv"
    raw.write.option("header", "false").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path)
    back = read_trip_csv(spark, path)
    assert back.columns == TRIP_COLUMNS
    assert_same_rows(trip_ops.valid_trips(back), trip_ops.valid_trips(raw))
    assert trip_ops.trip_rejects(back).count() == trip_ops.trip_rejects(raw).count()


def test_ragged_trip_csv(spark, tmp_out):
    # Made-up CSV lines: a short row, a long row, and a row with text in a double field.
    path = f"{tmp_out}/ragged"
    import os

    os.makedirs(path)
    good = "M1,D1,2023-03-01 10:00:00,2023-03-01 10:10:00,600,2.5,-71.1,42.0,-71.2,42.1,CSH,9.5,0.5,0.5,0.0,0,10.5"
    with open(f"{path}/part.csv", "w") as f:
        f.write(good + "\n")
        f.write("M2,D2,2023-03-01 11:00:00\n")
        f.write(good.replace("M1", "M3") + ",extra,fields\n")
        f.write(good.replace("-71.1", "oops").replace("M1", "M4") + "\n")
    rows = read_trip_csv(spark, path)
    assert rows.count() == 4
    valid = {r.medallion for r in trip_ops.valid_trips(rows).collect()}
    assert valid == {"M1", "M3", "M4"}
    assert [r.reason for r in trip_ops.trip_rejects(rows).collect()] == ["unparsable"]


def test_header_csv_round_trip(spark, odd, tmp_out):
    for table, reader in (("flights", read_flights), ("weather", read_weather)):
        raw = reader(spark, odd)
        path = f"{tmp_out}/{table}"
        raw.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)
        back = read_header_csv(spark, path)
        assert set(back.columns) == set(raw.columns)
        if table == "flights":
            assert_same_rows(flight_ops.prepare_flights(back), flight_ops.prepare_flights(raw))
        else:
            # CSV cannot tell an empty string from a null, so compare against blanks read as nulls.
            blank_as_null = raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in raw.columns])
            assert_same_rows(flight_ops.prepare_weather(back.select(*raw.columns)), flight_ops.prepare_weather(blank_as_null))


def test_corpus_text_round_trip(spark, odd, tmp_out):
    lines = spark.read.parquet(f"{odd}/doc_lines.parquet").filter(~F.col("line").contains("\n"))
    path = f"{tmp_out}/corpus"
    lines.write.text(path)
    back = read_text_lines(spark, path)
    assert_same_rows(text_ops.parse_documents(back), text_ops.parse_documents(lines))
    cats = spark.read.parquet(f"{odd}/category_lines.parquet")
    cats.write.text(f"{tmp_out}/cats")
    assert_same_rows(
        text_ops.parse_category_links(read_text_lines(spark, f"{tmp_out}/cats")), text_ops.parse_category_links(cats).toPandas()
    )


def test_single_text_file_in_rank_order(spark, tmp_out):
    df = spark.range(100).select((99 - F.col("id")).alias("rank"), F.format_string("line %d", 99 - F.col("id")).alias("line"))
    write_single_text(df.repartition(7), f"{tmp_out}/ranked", "line", ["rank"])
    parts = glob.glob(f"{tmp_out}/ranked/part-*")
    assert len(parts) == 1
    assert open(parts[0]).read().splitlines() == [f"line {i}" for i in range(100)]
