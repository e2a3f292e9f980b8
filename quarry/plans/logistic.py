"""The hand-built text classifier: class-weighted logistic regression on term frequencies.

Documents are the parsed ``doc_lines``; features are term frequencies over the
10,000 most frequent letter words; the label is 1 for ids starting with ``AU``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import logistic, text
from quarry.plans.text import CLASSIFIER_SIZE, documents, index_sql_prefix
from quarry.session import cut_lineage

MOMENTUM_STEP = 0.001


def _postings(spark: SparkSession, folder: str):
    """Labelled term-frequency postings over the 10,000-word vocabulary; texts are tokenized once."""
    terms = cut_lineage(text.doc_word_counts(documents(spark, folder)), "terms")
    vocab = text.vocabulary_from_terms(terms, CLASSIFIER_SIZE)
    return logistic.labelled_postings(text.term_frequency_from_terms(terms, vocab)), vocab


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Class sizes and balancing weights over documents with a term-frequency vector."""
    postings, _ = _postings(spark, folder)
    return logistic.class_weights(postings)


def sample_minibatch(spark: SparkSession, folder: str, iteration: int = 0, seed: int = 7) -> DataFrame:
    """The documents drawn into one iteration's mini-batch."""
    postings, _ = _postings(spark, folder)
    return logistic.sample_minibatch(postings, 50000, iteration, seed)


def logistic_loss_gradient(spark: SparkSession, folder: str) -> DataFrame:
    """Full-batch cost and gradient at zero weights, one row per vocabulary position."""
    postings, vocab = _postings(spark, folder)
    prepared, _, _ = logistic.prepare_postings(postings)
    return logistic.gradient_at_zero(prepared, vocab)


def train(spark: SparkSession, folder: str, rule: str, lr: float = 0.01):
    """Train the hand-built classifier with ``rule``; returns the result and the vocabulary."""
    postings, vocab = _postings(spark, folder)
    prepared, n_docs, _ = logistic.prepare_postings(postings)
    settings = logistic.Training(rule=rule, lr=lr)
    return logistic.fit_logistic(prepared, n_docs, vocab.count(), settings), vocab


def _history(spark: SparkSession, folder: str, rule: str, lr: float = 0.01) -> DataFrame:
    result, _ = train(spark, folder, rule, lr)
    return logistic.history_frame(spark, result)


def logistic_sgd(spark: SparkSession, folder: str) -> DataFrame:
    """Cost history of training with plain gradient steps."""
    return _history(spark, folder, "sgd")


def logistic_nesterov(spark: SparkSession, folder: str) -> DataFrame:
    """Cost history of training with the Nesterov-style rule."""
    return _history(spark, folder, "nesterov")


def logistic_adam(spark: SparkSession, folder: str) -> DataFrame:
    """Cost history of training with the Adam-style rule."""
    return _history(spark, folder, "adam")


def logistic_adagrad(spark: SparkSession, folder: str) -> DataFrame:
    """Cost history of training with per-word adaptive steps."""
    return _history(spark, folder, "adagrad")


def logistic_rmsprop(spark: SparkSession, folder: str) -> DataFrame:
    """Cost history of training with the RMSprop-style rule."""
    return _history(spark, folder, "rmsprop")


def text_logistic_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Whole hand-built classifier job: momentum training (step 0.001) and its cost history."""
    return _history(spark, folder, "momentum", MOMENTUM_STEP)


def top_coefficient_words(spark: SparkSession, folder: str) -> DataFrame:
    """The five words with the largest weights after momentum training."""
    result, vocab = train(spark, folder, "momentum", MOMENTUM_STEP)
    return logistic.top_coefficient_words(logistic.weights_frame(spark, result.weights), vocab, 5)


# Class weights, as portable SQL over the view doc_lines.
CLASS_WEIGHTS_SQL = index_sql_prefix(CLASSIFIER_SIZE) + """
, docs_l AS (SELECT DISTINCT doc_id, CAST(starts_with(doc_id, 'AU') AS INTEGER) AS label FROM tf),
per AS (SELECT label, CAST(count(*) AS BIGINT) AS n FROM docs_l GROUP BY label)
SELECT label, n, (SELECT sum(n) FROM per) / (2.0 * n) AS weight FROM per
"""

# Full-batch cost and gradient at zero weights (σ(0) = 1/2), as portable SQL over the view doc_lines.
LOGISTIC_LOSS_GRADIENT_SQL = index_sql_prefix(CLASSIFIER_SIZE) + """
, docs_l AS (SELECT DISTINCT doc_id, CAST(starts_with(doc_id, 'AU') AS INTEGER) AS label FROM tf),
per AS (SELECT label, count(*) AS n FROM docs_l GROUP BY label),
tot AS (SELECT sum(n)::DOUBLE AS d FROM per),
cw AS (SELECT label, d / (2.0 * n) AS c FROM per, tot),
g AS (
  SELECT t.pos, sum(cw.c * (0.5 - l.label) * t.tf) AS gsum
  FROM tf t JOIN docs_l l USING (doc_id) JOIN cw USING (label) GROUP BY t.pos
),
loss AS (SELECT ln(2) * sum(cw.c) AS total FROM docs_l JOIN cw USING (label))
SELECT v.pos, v.word, coalesce(g.gsum, 0) / tot.d AS gradient, loss.total / tot.d AS cost
FROM vocab v LEFT JOIN g USING (pos), tot, loss
"""
