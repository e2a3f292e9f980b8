"""Bounded-memory frequency summaries.

:func:`frequent_words` finds heavy hitters with mergeable Misra-Gries summaries.
Every task keeps at most ``capacity`` counters (plus one input batch): whenever it
holds more, it subtracts the (capacity+1)-th largest count from all counters, drops
those that reach zero and remembers how much it subtracted. Task summaries are merged
by an ordinary distributed aggregate and reduced once more the same way. Each
reduction removes at least (capacity+1)·δ occurrences, so the total subtracted, Δ,
is at most T/(capacity+1), and a word's summary count plus Δ never falls below its
true count and exceeds it by at most Δ.
"""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

SUMMARY_SCHEMA = StructType(
    [
        StructField("word", StringType()),
        StructField("cnt", LongType()),
        StructField("kind", StringType()),
    ]
)


def _reduce(counter: Counter, capacity: int) -> int:
    """Misra-Gries reduction to at most ``capacity`` counters; returns the amount subtracted."""
    if len(counter) <= capacity:
        return 0
    delta = sorted(counter.values(), reverse=True)[capacity]
    for w in [w for w, c in counter.items() if c <= delta]:
        del counter[w]
    for w in counter:
        counter[w] -= delta
    return delta


def _summaries(capacity: int):
    def summarise(batches):
        counter: Counter = Counter()
        total = 0
        subtracted = 0
        for batch in batches:
            for words in batch["words"]:
                if words is None:
                    continue
                counter.update(words)
                total += len(words)
            if len(counter) > 4 * capacity:
                subtracted += _reduce(counter, capacity)
        subtracted += _reduce(counter, capacity)
        rows = [(w, int(c), "word") for w, c in counter.items()]
        rows.append((None, int(total), "total"))
        rows.append((None, int(subtracted), "subtracted"))
        yield pd.DataFrame(rows, columns=["word", "cnt", "kind"])

    return summarise


def frequent_words(words: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """(word, n) for every word occurring more than ``support``·T times, T the total.

    ``words`` has one array of words per row. n never falls below the true count and
    exceeds it by at most ``error``·T; words below (support - error)·T never appear.
    """
    capacity = max(1, math.ceil(1.0 / error) - 1)
    summaries = words.select("words").mapInPandas(_summaries(capacity), SUMMARY_SCHEMA)
    merged = summaries.groupBy("kind", "word").agg(F.sum("cnt").alias("cnt")).cache()
    try:
        totals = {r.kind: r.cnt for r in merged.filter(F.col("kind") != "word").groupBy("kind").agg(F.sum("cnt").alias("cnt")).collect()}
        total = int(totals.get("total") or 0)
        subtracted = int(totals.get("subtracted") or 0)
        counters = merged.filter(F.col("kind") == "word")
        over = counters.orderBy(F.col("cnt").desc()).limit(capacity + 1).collect()
        last = int(over[capacity].cnt) if len(over) > capacity else 0
        delta = subtracted + last
        threshold = support * total
        rows = [
            (r.word, int(r.cnt) - last + delta)
            for r in counters.filter(F.col("cnt") > last).filter(F.col("cnt") - last + delta > threshold).collect()
        ]
    finally:
        merged.unpersist()
    schema = StructType([StructField("word", StringType()), StructField("n", LongType())])
    return words.sparkSession.createDataFrame(rows, schema)
