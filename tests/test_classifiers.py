import pytest

# Spark's default English stop list has 181 words.
STOP_COUNT = 181


def test_stop_list_size(spark):
    from pyspark.ml.feature import StopWordsRemover

    words = StopWordsRemover.loadDefaultStopWords("english")
    assert len(words) == STOP_COUNT
    assert "shall" not in words and "the" in words


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def _as_lists(df):
    return sorted((r[0], tuple(r[1])) for r in df)
