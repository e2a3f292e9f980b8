"""Property tests: the column expressions against direct Python statements of the same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions.numbers import parse_finite
from quarry.operators import text as ops

FRAGMENTS = ['<doc ', 'id="', '" url=', '">', "</doc>", "ab", "Zé", " ", "\t", "\r", ",", '"', "7", "AU", "'s"]
lines_strategy = st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1, max_size=25)


def _parse(line):
    if 'id="' not in line or '" url=' not in line or '">' not in line:
        return None
    start = line.index('id="') + 4
    end = line.find('" url=', start)
    doc_id = line[start:end] if end >= 0 else ""
    gt = line.index('">')
    return doc_id, line[gt + 2 : len(line) - 6] if len(line) - 6 > gt + 2 else ""


def _links(line):
    if "," not in line:
        return None
    parts = line.split(",")
    return parts[0].replace('"', ""), parts[1].replace('"', "")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=lines_strategy)
def test_parsing_matches_rules(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = sorted(tuple(r) for r in ops.parse_documents(df).collect())
    expected = sorted(p for p in map(_parse, lines) if p is not None)
    assert got == expected
    got_links = sorted(tuple(r) for r in ops.parse_category_links(df).collect())
    assert got_links == sorted(p for p in map(_links, lines) if p is not None)
    words = sorted((r.doc_id, tuple(r.words)) for r in ops.tokenize_letters(ops.parse_documents(df)).collect())
    expected_words = sorted((d, tuple(w.lower() for w in re.findall("[a-zA-Z]+", t))) for d, t in expected)
    assert words == expected_words


NUMBER_TEXT = st.one_of(
    st.none(),
    st.sampled_from(["abc", "n/a", "NaN", "Infinity", "-inf", "", " ", "0", "0.00", "-1"]),
    st.floats(min_value=-100, max_value=5000, allow_nan=False).map(lambda v: f"{v:.2f}"),
    st.integers(min_value=-5, max_value=4000).map(lambda v: f" {v} "),
)


def _finite(text):
    if text is None:
        return None
    try:
        v = float(text.strip())
    except ValueError:
        return None
    return v if v == v and abs(v) != float("inf") else None


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(NUMBER_TEXT, NUMBER_TEXT, NUMBER_TEXT, NUMBER_TEXT, NUMBER_TEXT), min_size=1, max_size=30))
def test_trip_validation_matches_rules(spark, rows):
    from quarry.operators import trips
    from quarry.sources.trips import TRIP_SCHEMA

    # Made-up trip rows built from generated measure texts.
    data = [("M", "D", None, None, s, d, None, None, None, None, "CSH", f, 0.0, 0.0, 0.0, tl, t) for s, d, f, tl, t in rows]
    df = spark.createDataFrame(data, TRIP_SCHEMA)
    got = sorted(r.reason or "" for r in trips.check_trips(df).collect())
    expected = []
    for s, d, f, _, t in rows:
        s, d, f, t = (_finite(x) for x in (s, d, f, t))
        if None in (s, d, f, t):
            expected.append("unparsable")
        elif s <= 60:
            expected.append("short")
        elif d <= 0:
            expected.append("distance")
        elif f <= 0:
            expected.append("fare")
        elif t <= 0:
            expected.append("total")
        else:
            expected.append("")
    assert got == sorted(expected)


def test_only_spaces_may_surround_a_number(spark):
    texts = [" 1.5 ", "-2e1", ".5", "5.", "1\n", "1\t", "\n1", "1e999", "-1e999", "NaN", "Infinity", "1d", "0x1", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_finite("t").alias("v")).collect()
    assert [r.v for r in rows] == [1.5, -20.0, 0.5, 5.0] + [None] * 11
