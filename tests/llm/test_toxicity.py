"""Held-out accuracy on texts made up for the test, with a few wrong labels among them."""

import random
import zlib

from quarry.llm.toxicity import drop_toxic, held_out, score_toxicity
from tests.llm.helpers import documents


def test_held_out_accuracy(spark):
    rng = random.Random(9)
    plain = ["tree", "house", "river", "walk", "green", "sun", "paper", "table", "cloud", "stone"]
    rows, truth = [], {}
    for i in range(900):
        toxic = i % 5 == 0
        words = [rng.choice(plain) + rng.choice(["", "s", "ly"]) for _ in range(rng.randrange(10, 60))]
        if toxic:
            # "grukk" is an insult no lexicon knows; only its endings vary.
            words += rng.choice([["idiot", "scum"], ["grukken", "grukkla"], ["grukkos", "stupid"]])
        rows.append((i, " ".join(words)))
        truth[i] = toxic
    labels = spark.createDataFrame([(i, int(t != (i % 97 == 0))) for i, t in truth.items()], "doc_id long, toxic int")
    docs = documents(spark, [*rows, (5000, None), (5001, "")], extra=True)
    got = docs.select("doc_id", held_out("doc_id").alias("held"), score_toxicity(docs, labels).alias("score_of")).collect()
    assert all(r.held == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)
    judged = [r for r in got if r.held and r.doc_id in truth]
    assert sum((r.score_of >= 0.3) == truth[r.doc_id] for r in judged) >= 0.97 * len(judged)
    assert all(0 <= r.score_of < 0.3 for r in got if r.doc_id >= 5000)


def test_without_labels_nothing_is_dropped(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert drop_toxic(documents(spark, [(1, "a"), (None, None)]), none).count() == 2
    assert drop_toxic(documents(spark, []), none).count() == 0
