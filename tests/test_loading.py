"""Raw files written by hand, loaded value by value."""

import datetime

from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from quarry.plans import loading, text
from quarry.sources.tables import read_table


def write(folder, name, content):
    path = f"{folder}/{name}"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(content)
    return path


def test_every_csv_value_survives(spark, tmp_out):
    schema = StructType([StructField("a", StringType()), StructField("n", DoubleType()), StructField("t", TimestampNTZType())])
    content = '"x, ""y""\nz",1.5,2023-01-02 03:04:05\n  pad  ,-0.0,2023-01-02 03:04:05.25\n"",,\n,NaN,soon\r\n"a\rb\r\nc",1e400,\n'
    rows = loading.read_raw_csv(spark, write(tmp_out, "plain.csv", content), schema, header=False).collect()
    at = datetime.datetime(2023, 1, 2, 3, 4, 5)
    assert [r.a for r in rows] == ['x, "y"\nz', "  pad  ", "", None, "a\rb\r\nc"]
    assert [str(r.n) for r in rows] == ["1.5", "-0.0", "None", "nan", "inf"]
    assert [r.t for r in rows] == [at, at.replace(microsecond=250000), None, None, None]
    named = loading.read_raw_csv(spark, write(tmp_out, "named.csv", 't,extra,a\n2023-01-02 03:04:05,1,"q"\n'), schema, header=True)
    assert [tuple(r) for r in named.collect()] == [("q", None, at)]


def test_lines_end_at_line_feeds_only(spark, tmp_out):
    rows = loading.read_raw_lines(spark, write(tmp_out, "lines.txt", "a\r\n\nb\rc\n\x0b\n")).collect()
    assert [r.line for r in rows] == ["a\r", "", "b\rc", "\x0b"]


def test_profile(spark):
    df = spark.createDataFrame([("a", 0.0), ("A", -0.0), ("a ", float("nan")), ("", None), ("", float("nan"))], "text string, value double")
    got = {tuple(r) for r in loading.profile_columns(df).collect()}
    assert got == {("text", 5, 0, 4), ("value", 5, 1, 2)}
    assert {tuple(r) for r in loading.profile_columns(df.limit(0)).collect()} == {("text", 0, 0, 0), ("value", 0, 0, 0)}


def test_profile_of_repeated_and_missing_rows(spark):
    df = spark.createDataFrame([(None, None, "x"), (None, None, "x"), ("", 1, "x")], "`a.b` string, n int, only string")
    got = {tuple(r) for r in loading.profile_columns(df).collect()}
    assert got == {("a.b", 3, 2, 1), ("n", 3, 2, 1), ("only", 3, 0, 1)}


def test_profile_needs_no_join(spark):
    """A profile is one pass and two counts; looking up the columns' names takes no table of its own."""
    plan = loading.profile_columns(spark.range(3))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2 and "Join" not in plan


def test_other_jobs_run_on_loaded_tables(spark, tmp_out):
    lines = write(tmp_out, "docs.txt", '<doc id="1" url="u" title="t">Red red fox</doc>\nno document\n')
    profile = loading.load_raw_files(spark, {"doc_lines": lines}, f"{tmp_out}/tables").collect()
    assert [tuple(r) for r in profile] == [("doc_lines", "line", 2, 0, 2)]
    assert read_table(spark, f"{tmp_out}/tables", "doc_lines").count() == 2
    assert {(r.word, r.n) for r in text.word_counts(spark, f"{tmp_out}/tables").collect()} == {("red", 2), ("fox", 1)}
