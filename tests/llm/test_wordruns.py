"""Runs against trying every start and period, and suffix orders against sorting."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.llm import wordruns
from tests.llm.helpers import documents


def plain_runs(words, min_length, min_exponent):
    found, n = {}, len(words)
    for p in range(1, n // min_exponent + 1):
        i = 0
        while i + p < n:
            end = i
            while end + p < n and words[end] == words[end + p]:
                end += 1
            if end - i + p >= max(min_length, min_exponent * p):
                found.setdefault((i, end + p), p)
            i = max(end, i + 1) if end > i else i + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.sampled_from([(6, 4), (2, 2), (5, 3)]))
def test_runs_match_every_period_tried(words, limits):
    assert sorted(wordruns.word_runs(words, *limits)) == plain_runs(words, *limits)


def test_runs_in_texts_made_of_repeats():
    rng = random.Random(2)
    for _ in range(300):
        words = []
        while len(words) < 150:
            root = [rng.randrange(5) for _ in range(rng.randrange(1, 12))]
            words += (root * rng.randrange(1, 9))[: rng.randrange(1, 90)]
        assert sorted(wordruns.word_runs(words)) == plain_runs(words, 6, 4)


@given(st.lists(st.integers(0, 3), max_size=40))
def test_leaves_are_the_sorted_suffixes(text):
    text = [*text, 9]
    order, back = wordruns.suffix_leaves(text)
    assert order == sorted(range(len(text)), key=lambda i: text[i:])
    for a, b, depth in zip(order, order[1:], back[1:]):
        same = [x == y for x, y in zip(text[a:], text[b:])]
        assert depth == same.index(False)


def test_texts(spark):
    long = " ".join(f"w{i % 700}" for i in range(5000))
    data = [(0, None), (1, ""), (2, " \n\t"), (3, "a a a a a"), (4, "x a\na  a a\ta a b"), (5, long), (6, "A a A a A a A a"), (6, "é é é é é é\x1c")]
    df = documents(spark, data, extra=True).select("doc_id", wordruns.periodic_runs(F.col("text")).alias("found"))
    got = sorted((r.doc_id, [tuple(x) for x in r.found.runs], r.found.collapsed) for r in df.collect())
    assert got == sorted([
        (0, [], ""), (1, [], ""), (2, [], ""), (3, [], "a a a a a"), (4, [(1, 6, 1)], "x a b"),
        (5, [(0, 5000, 700)], " ".join(f"w{i}" for i in range(700))), (6, [(0, 8, 2)], "A a"), (6, [], "é é é é é é\x1c"),
    ])
    assert documents(spark, []).select(wordruns.periodic_runs(F.col("text"))).count() == 0
