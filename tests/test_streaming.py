import glob
import os

import pyarrow.parquet as pq
import pytest

from quarry.operators import trips as trip_ops
from quarry.plans import flights as flight_jobs
from quarry.plans import text as text_jobs
from quarry.plans import trips as trip_jobs
from quarry.sources.flights import FLIGHT_SCHEMA
from quarry.sources.lines import LINE_SCHEMA, QUERY_SCHEMA
from quarry.sources.trips import TRIP_SCHEMA
from quarry.streaming import flights as sflights
from quarry.streaming import retrieval as sretrieval
from quarry.streaming import trips as strips
from quarry.streaming.runner import new_version, read_batches, stream_files, written_versions
from tests.oracle import assert_same_rows


def _split_into(src: str, dest: str, parts: int, first: int) -> list[str]:
    """Write ``src`` as ``parts`` Parquet files; only the first ``first`` go into ``dest`` now."""
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(dest, exist_ok=True)
    staged = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        staged.append((path, chunk))
    for path, chunk in staged[:first]:
        pq.write_table(chunk, path)
    return staged[first:]


def _arrive(rest):
    for path, chunk in rest:
        pq.write_table(chunk, path)


def _drop_last_commit(out: str) -> None:
    commits = sorted(glob.glob(f"{out}/checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_ingest_resumes_and_replays_without_duplicates(spark, odd, tmp_out):
    src = f"{tmp_out}/src"
    rest = _split_into(f"{odd}/taxi_trips.parquet", src, 4, 2)
    out = f"{tmp_out}/run"
    strips.ingest_trip_stream(stream_files(spark, src, TRIP_SCHEMA, max_files=1), out)
    _arrive(rest)
    _drop_last_commit(out)
    strips.ingest_trip_stream(stream_files(spark, src, TRIP_SCHEMA, max_files=1), out)
    got = strips.ingested_trips(spark, out)
    expected = trip_ops.valid_trips(spark.read.parquet(f"{odd}/taxi_trips.parquet"))
    assert_same_rows(got, expected)
    checked = read_batches(spark, f"{out}/checked")
    assert checked.count() == spark.read.parquet(f"{odd}/taxi_trips.parquet").count()


def test_running_aggregates_survive_restart(spark, odd, tmp_out):
    src = f"{tmp_out}/src"
    rest = _split_into(f"{odd}/taxi_trips.parquet", src, 5, 2)
    outs = {name: f"{tmp_out}/{name}" for name in ("taxis", "rates", "top")}
    runs = [
        (strips.drivers_per_taxi_stream, outs["taxis"]),
        (strips.driver_rates_stream, outs["rates"]),
        (strips.top_drivers_stream, outs["top"]),
    ]
    for fn, out in runs:
        fn(stream_files(spark, src, TRIP_SCHEMA, max_files=1), out)
    _arrive(rest)
    for fn, out in runs:
        fn(stream_files(spark, src, TRIP_SCHEMA, max_files=2), out)
    assert_same_rows(strips.current_drivers_per_taxi(spark, outs["taxis"]), trip_jobs.drivers_per_taxi(spark, odd))
    assert_same_rows(strips.current_driver_rates(spark, outs["rates"]), trip_jobs.driver_rates(spark, odd))
    # A write that was cut short leaves files behind, but no reader takes them for a list.
    spark.range(3).write.parquet(new_version(f"{outs['top']}/top", 99))
    assert_same_rows(strips.current_top_drivers(spark, outs["top"]), trip_jobs.top_drivers(spark, odd))


def test_a_live_list_stays_readable_while_it_is_replaced(spark, odd, tmp_out):
    src = f"{tmp_out}/src"
    rest = _split_into(f"{odd}/taxi_trips.parquet", src, 2, 1)
    assert strips.current_top_drivers(spark, tmp_out).count() == 0
    strips.top_drivers_stream(stream_files(spark, src, TRIP_SCHEMA), tmp_out)
    before = strips.current_top_drivers(spark, tmp_out)
    first = before.collect()
    _arrive(rest)
    strips.top_drivers_stream(stream_files(spark, src, TRIP_SCHEMA), tmp_out)
    assert before.collect() == first
    assert strips.current_top_drivers(spark, tmp_out).collect() != first


def test_registered_trip_streams(spark, sf0001):
    assert_same_rows(strips.streaming_trip_ingest(spark, sf0001), trip_ops.valid_trips(spark.read.parquet(f"{sf0001}/taxi_trips.parquet")))
    assert_same_rows(strips.streaming_top_drivers(spark, sf0001), trip_jobs.top_drivers(spark, sf0001))


def test_running_rates_skip_odd_trips(spark, tmp_out):
    def trip(driver, seconds="120", distance="1", fare="5", total="8"):
        given = {"medallion": "m", "hack_license": driver, "trip_time_in_secs": seconds, "trip_distance": distance, "fare_amount": fare, "total_amount": total}
        return tuple(given.get(f.name) for f in TRIP_SCHEMA.fields)

    odd_measures = [None, "", "NaN", "1e999", "-1e999", "5d", "0", "-1", "x"]
    rows = [trip("a"), trip("a"), trip("a", total=" 4 "), trip("", total="6"), trip(None), trip("short", seconds="60")]
    rows += [trip("bad", **{name: text}) for name in ("seconds", "distance", "fare", "total") for text in odd_measures]
    spark.createDataFrame(rows, TRIP_SCHEMA).write.parquet(f"{tmp_out}/src")
    strips.driver_rates_stream(stream_files(spark, f"{tmp_out}/src", TRIP_SCHEMA), f"{tmp_out}/rates")
    strips.top_drivers_stream(stream_files(spark, f"{tmp_out}/src", TRIP_SCHEMA), f"{tmp_out}/top")
    assert sorted(map(tuple, strips.current_driver_rates(spark, f"{tmp_out}/rates").collect())) == [("", 1, 3.0), ("a", 3, 10 / 3)]
    assert sorted(map(tuple, strips.current_top_drivers(spark, f"{tmp_out}/top").collect())) == [(1, "a", 10 / 3), (2, "", 3.0)]


def test_running_rates_parse_measures_no_more_often_than_the_batch_job(spark):
    def patterns(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("RLIKE")

    raw = spark.createDataFrame([], TRIP_SCHEMA).repartition(2)
    assert 0 < patterns(strips._rate_sums(raw)) <= patterns(trip_ops.driver_rates(trip_ops.valid_trips(raw)))


def test_query_stream_matches_batch(spark, sf001, tmp_out):
    src = f"{tmp_out}/queries"
    rest = _split_into(f"{sf001}/query_texts.parquet", src, 3, 1)
    out = f"{tmp_out}/run"
    index = sretrieval.store_index(spark, sf001, out)
    sretrieval.query_stream_answers(stream_files(spark, src, QUERY_SCHEMA, max_files=1), index, out)
    _arrive(rest)
    _drop_last_commit(out)
    sretrieval.query_stream_answers(stream_files(spark, src, QUERY_SCHEMA, max_files=1), index, out)
    got = read_batches(spark, f"{out}/answers").select("query_id", "rank", "category", "votes")
    assert_same_rows(got, text_jobs.tfidf_category_prediction(spark, sf001))


def test_flight_stream_matches_batch(spark, odd, tmp_out):
    src = f"{tmp_out}/flights"
    rest = _split_into(f"{odd}/flight_records.parquet", src, 3, 1)
    out = f"{tmp_out}/run"
    weather = flight_jobs.distinct_weather(spark, odd)
    sflights.flight_weather_stream(stream_files(spark, src, FLIGHT_SCHEMA, max_files=1), weather, out)
    _arrive(rest)
    sflights.flight_weather_stream(stream_files(spark, src, FLIGHT_SCHEMA, max_files=1), weather, out)
    got = spark.read.parquet(f"{out}/joined")
    assert_same_rows(got, flight_jobs.join_flight_weather(spark, odd))


@pytest.mark.parametrize("mode", ["merge", "replace"])
def test_index_upsert(spark, sf0001, tmp_out, mode):
    src = f"{tmp_out}/lines"
    rest = _split_into(f"{sf0001}/doc_lines.parquet", src, 3, 1)
    out = f"{tmp_out}/run"
    sretrieval.index_line_stream(stream_files(spark, src, LINE_SCHEMA, max_files=1), out)
    _arrive(rest)
    sretrieval.index_line_stream(stream_files(spark, src, LINE_SCHEMA, max_files=1), out)
    got = sretrieval.current_index(spark, out, mode)
    if mode == "merge":
        assert_same_rows(got, text_jobs.tfidf_vectors(spark, sf0001))
    else:
        assert got.count() > 0


def test_index_replace_keeps_newest_lines(spark, tmp_out):
    out = f"{tmp_out}/run"
    src = f"{tmp_out}/lines"
    os.makedirs(src)
    import pyarrow as pa

    # Made-up corpus lines: id 1 arrives twice with different text.
    pq.write_table(pa.table({"line": ['<doc id="1" url="u" title="t">alpha beta</doc>', '<doc id="2" url="u" title="t">beta</doc>']}), f"{src}/a.parquet")
    sretrieval.index_line_stream(stream_files(spark, src, LINE_SCHEMA, max_files=1), out)
    pq.write_table(pa.table({"line": ['<doc id="1" url="u" title="t">gamma</doc>']}), f"{src}/b.parquet")
    sretrieval.index_line_stream(stream_files(spark, src, LINE_SCHEMA, max_files=1), out)
    replaced = {(r.doc_id, r.word) for r in sretrieval.current_terms(spark, out, "replace").collect()}
    assert replaced == {("1", "gamma"), ("2", "beta")}
    merged = {(r.doc_id, r.word) for r in sretrieval.current_terms(spark, out, "merge").collect()}
    assert merged == {("1", "alpha"), ("1", "beta"), ("1", "gamma"), ("2", "beta")}


def test_ingest_from_arriving_csv_files(spark, odd, tmp_out):
    raw = spark.read.parquet(f"{odd}/taxi_trips.parquet")
    src = f"{tmp_out}/csv"
    for i, part in enumerate(raw.randomSplit([1.0, 1.0, 1.0], seed=3)):
        part.write.option("header", "false").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(f"{tmp_out}/stage{i}")
    import shutil

    os.makedirs(src)
    for i in range(3):
        for f in glob.glob(f"{tmp_out}/stage{i}/part-*.csv"):
            shutil.copy(f, f"{src}/{i}-{os.path.basename(f)}")
        strips.ingest_trip_stream(strips.trip_csv_stream(spark, src, max_files=2), f"{tmp_out}/run")
    got = strips.ingested_trips(spark, f"{tmp_out}/run")
    assert_same_rows(got, trip_ops.valid_trips(raw))


def test_sketch_state_stream(spark, odd, tmp_out):
    src = f"{tmp_out}/src"
    rest = _split_into(f"{odd}/taxi_trips.parquet", src, 4, 2)
    out = f"{tmp_out}/run"
    strips.drivers_per_taxi_stream(stream_files(spark, src, TRIP_SCHEMA, max_files=1), out, approx=True)
    _arrive(rest)
    strips.drivers_per_taxi_stream(stream_files(spark, src, TRIP_SCHEMA, max_files=1), out, approx=True)
    got = {r.medallion: r.n_drivers for r in strips.current_drivers_per_taxi(spark, out).collect()}
    exact = {r.medallion: r.n_drivers for r in trip_jobs.drivers_per_taxi(spark, odd).collect()}
    assert got.keys() == exact.keys()
    for m, n in exact.items():
        assert got[m] == n if n < 20 else abs(got[m] - n) <= 0.05 * n


def test_changelog_compaction(spark, odd, tmp_out):
    from quarry.streaming.runner import compact_changelog

    src = f"{tmp_out}/src"
    rest = _split_into(f"{odd}/taxi_trips.parquet", src, 6, 2)
    out = f"{tmp_out}/run"
    strips.driver_rates_stream(stream_files(spark, src, TRIP_SCHEMA, max_files=1), out)
    first = compact_changelog(spark, out, ["hack_license"], ["n_trips", "rate_sum"])
    _arrive(rest[:2])
    strips.driver_rates_stream(stream_files(spark, src, TRIP_SCHEMA, max_files=1), out)
    second = compact_changelog(spark, out, ["hack_license"], ["n_trips", "rate_sum"])
    assert second > first
    _arrive(rest[2:])
    strips.driver_rates_stream(stream_files(spark, src, TRIP_SCHEMA, max_files=1), out)
    assert_same_rows(strips.current_driver_rates(spark, out), trip_jobs.driver_rates(spark, odd))


def test_periodic_snapshots(spark, odd, tmp_out):
    src = f"{tmp_out}/src"
    _split_into(f"{odd}/taxi_trips.parquet", src, 7, 7)
    out = f"{tmp_out}/run"
    strips.drivers_per_taxi_stream(stream_files(spark, src, TRIP_SCHEMA, max_files=1), out, compact_every=3)
    assert list(written_versions(spark, f"{out}/snapshots")) == [3, 6]
    assert_same_rows(strips.current_drivers_per_taxi(spark, out), trip_jobs.drivers_per_taxi(spark, odd))


def test_stream_table_reads_a_directory_table(spark, odd, tmp_out):
    from quarry.streaming.runner import stream_table

    folder = f"{tmp_out}/tables"
    spark.read.parquet(f"{odd}/taxi_trips.parquet").repartition(3).write.parquet(f"{folder}/taxi_trips.parquet")
    out = f"{tmp_out}/run"
    strips.ingest_trip_stream(stream_table(spark, folder, "taxi_trips", TRIP_SCHEMA), out)
    assert_same_rows(strips.ingested_trips(spark, out), trip_ops.valid_trips(spark.read.parquet(f"{odd}/taxi_trips.parquet")))


def test_whole_streams_resume_in_the_same_folder(spark, sf0001, tmp_out):
    for name, job in (("q", sretrieval.streaming_query_categories), ("f", sflights.streaming_flight_weather)):
        first = job(spark, sf0001, out_dir=f"{tmp_out}/{name}").count()
        assert job(spark, sf0001, out_dir=f"{tmp_out}/{name}").count() == first > 0


def test_a_restarted_query_stream_keeps_its_index(spark, sf0001, odd, tmp_out):
    built = sretrieval.store_index(spark, sf0001, tmp_out)
    again = sretrieval.store_index(spark, odd, tmp_out)
    assert again.tfidf.inputFiles() == built.tfidf.inputFiles()
