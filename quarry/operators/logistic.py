"""Class-weighted logistic regression on term frequencies, trained with a choice of update rules.

Training data starts as a long table of postings ``(doc_id, pos, tf)``. It is gathered
once into one row per document (its postings as two arrays, bounded by the vocabulary
size) and checkpointed to the shared checkpoint folder, so every iteration starts from
the same short plan and survives the loss of an executor.

One iteration is one Spark job:

* the weight vector (one value per vocabulary position) is a broadcast variable;
* every task computes its documents' margins z = w·x and its partial gradient
  Σ c·(σ(z) - y)·x with NumPy over Arrow batches, emitting at most one row per
  position;
* the partial sums are merged by position in one small shuffle.

Only the gradient (one number per vocabulary position) and the cost reach the driver,
where the update rule is applied, as in Spark ML's own optimisers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from quarry.operators.ranking import top_k
from quarry.session import cut_lineage, new_work_dir

RULES = ("sgd", "momentum", "nesterov", "adam", "adagrad", "rmsprop")

HISTORY_SCHEMA = StructType([StructField("iteration", IntegerType()), StructField("cost", DoubleType())])
WEIGHT_SCHEMA = StructType([StructField("pos", IntegerType()), StructField("w", DoubleType())])


def labelled_postings(tf: DataFrame, prefix: str = "AU") -> DataFrame:
    """(doc_id, pos, tf, label): label 1 when doc_id starts with ``prefix``."""
    return tf.withColumn("label", F.col("doc_id").startswith(prefix).cast("int"))


def class_weights(postings: DataFrame) -> DataFrame:
    """(label, n, weight) with weight = D / (2·n), D the number of documents."""
    docs = postings.select("doc_id", "label").distinct()
    counts = docs.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("label", "n", (total / (2.0 * F.col("n"))).alias("weight"))


def batch_filter(fraction: float, seed: int | Column, iteration: int | Column) -> Column:
    """Keep a document when its hash under (seed, iteration) falls below ``fraction``.

    Documents are kept or dropped whole and independently; the same seed and iteration
    give the same batch, other iterations independent ones.
    """
    if fraction >= 1.0:
        return F.lit(True)
    u = F.pmod(F.xxhash64(F.lit(seed), F.lit(iteration), F.col("doc_id")), F.lit(1 << 30)) / float(1 << 30)
    return u < fraction


def sample_minibatch(postings: DataFrame, size: int = 50000, iteration: int = 0, seed: int = 7) -> DataFrame:
    """(doc_id, label) of one iteration's batch: each document kept with p = min(1, size/D)."""
    docs = postings.select("doc_id", "label").distinct()
    n_docs = docs.count()
    fraction = min(1.0, size / n_docs) if n_docs else 1.0
    return docs.filter(batch_filter(fraction, seed + 1 + iteration, iteration))


@dataclass
class Training:
    """Settings of :func:`fit_logistic`; defaults are those of the hand-built classifier."""

    rule: str = "sgd"
    iters: int = 50
    lr: float = 0.01
    reg: float = 0.01
    batch_size: int = 50000
    tol: float = 1e-7
    eps: float = 1e-7
    beta2: float = 0.999
    decay: str | float = "weights"
    seed: int = 7


@dataclass
class TrainingResult:
    history: list[tuple[int, float]]
    weights: np.ndarray
    n_docs: int


def prepare_postings(postings: DataFrame) -> tuple[DataFrame, int, dict[int, int]]:
    """One row per document with its postings as arrays, class weight and label; written once.

    Returns the prepared table (doc_id, label, c, pos, tf), the number of documents and
    the class sizes. Raises when only one class is present. A document row holds at
    most one entry per vocabulary word, whatever the document's length. The postings
    are shuffled once, to gather documents; the class sizes are then counted over the
    written document rows.
    """
    entries = F.array_sort(F.collect_list(F.struct("pos", "tf")))
    documents = cut_lineage(
        postings.groupBy("doc_id", "label")
        .agg(entries.alias("e"))
        .select("doc_id", "label", F.col("e.pos").alias("pos"), F.col("e.tf").alias("tf")),
        "training_documents",
    )
    counts = {int(r.label): int(r.n) for r in documents.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2 or min(counts.values()) == 0:
        raise ValueError(f"training needs documents of both classes, found {counts}")
    n_docs = sum(counts.values())
    c = F.when(F.col("label") == 1, F.lit(n_docs / (2.0 * counts[1]))).otherwise(F.lit(n_docs / (2.0 * counts[0])))
    return documents.select("doc_id", "label", c.alias("c"), "pos", "tf"), n_docs, counts


PARTIAL_SCHEMA = StructType(
    [
        StructField("pos", IntegerType()),
        StructField("g", DoubleType()),
        StructField("loss", DoubleType()),
        StructField("docs", LongType()),
    ]
)


def _partial_sums(weights_bc, size: int):
    """Per-task partial gradient and loss of a batch of documents (arrays in, sums out)."""

    def run(batches):
        w = weights_bc.value
        grad = np.zeros(size)
        loss = 0.0
        docs = 0
        for pdf in batches:
            if pdf.empty:
                continue
            lengths = pdf["pos"].map(len).to_numpy()
            pos = np.concatenate([np.asarray(a, dtype=np.int64) for a in pdf["pos"]]) if lengths.sum() else np.zeros(0, np.int64)
            tf = np.concatenate([np.asarray(a, dtype=float) for a in pdf["tf"]]) if lengths.sum() else np.zeros(0)
            owner = np.repeat(np.arange(len(pdf)), lengths)
            z = np.bincount(owner, weights=tf * w[pos], minlength=len(pdf))
            y = pdf["label"].to_numpy(dtype=float)
            c = pdf["c"].to_numpy(dtype=float)
            softplus = np.logaddexp(0.0, z)
            sigma = np.exp(-np.logaddexp(0.0, -z))
            loss += float(np.sum(c * (softplus - y * z)))
            coef = c * (sigma - y)
            grad += np.bincount(pos, weights=coef[owner] * tf, minlength=size)
            docs += len(pdf)
        nz = np.nonzero(grad)[0]
        out = pd.DataFrame({"pos": nz.astype(np.int32), "g": grad[nz], "loss": 0.0, "docs": 0})
        out = pd.concat(
            [out, pd.DataFrame({"pos": [-1], "g": [0.0], "loss": [loss], "docs": [docs]})], ignore_index=True
        )
        yield out.astype({"pos": "int32", "g": "float64", "loss": "float64", "docs": "int64"})

    return run


def loss_and_gradient(documents: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, int]:
    """Σ c·(softplus(z) - y·z), Σ c·(σ(z) - y)·x per position, and the batch size, in one job.

    The weights travel as a broadcast variable; each task reduces its documents to at
    most one partial sum per position, and those are merged by position.
    """
    spark = documents.sparkSession
    bc = spark.sparkContext.broadcast(np.asarray(weights, dtype=float))
    try:
        partial = documents.select("label", "c", "pos", "tf").mapInPandas(
            _partial_sums(bc, len(weights)), PARTIAL_SCHEMA
        )
        agg = partial.groupBy("pos").agg(F.sum("g").alias("g"), F.sum("loss").alias("loss"), F.sum("docs").alias("docs"))
        grad = np.zeros(len(weights))
        loss = 0.0
        batch = 0
        for r in agg.collect():
            if r.pos >= 0:
                grad[r.pos] = r.g
            else:
                loss = float(r.loss)
                batch = int(r.docs)
    finally:
        bc.destroy()
    return loss, grad, batch


def draw_batches(prepared: DataFrame, fraction: float, seed: int, iters: int) -> DataFrame:
    """The mini-batches of all iterations, drawn in one pass and written by ``iteration``.

    A document is written once for each iteration that draws it, so training reads only
    drawn documents, however many there are in all.
    """
    path = new_work_dir(prepared.sparkSession, "batches")
    drawn = F.filter(F.sequence(F.lit(0), F.lit(iters - 1)), lambda i: batch_filter(fraction, F.lit(seed + 1) + i, i))
    batches = prepared.withColumn("iteration", F.explode(drawn))
    batches.write.partitionBy("iteration").parquet(path)
    return prepared.sparkSession.read.schema(batches.schema).parquet(path)


def fit_logistic(prepared: DataFrame, n_docs: int, vocab_size: int, settings: Training) -> TrainingResult:
    """Train from zero weights (no intercept) with the rule in ``settings``.

    Per iteration i (from 0): draw the batch, compute cost = Σc·loss/B + reg·‖w‖² and
    g = Σc·(σ(z) - y)·x/B + 2·reg·w, apply the rule, then stop when the cost moved by
    less than ``tol`` from the previous one (which starts at 0); the stopping cost is
    not reported. With ``decay="weights"`` the rules that take a decay use the weight
    vector from before the step, element-wise; a number gives a scalar decay.
    """
    if settings.rule not in RULES:
        raise ValueError(f"unknown update rule {settings.rule!r}; expected one of {RULES}")
    V = vocab_size
    w = np.zeros(V)
    m = np.zeros(V)
    p = np.zeros(V)
    G = np.zeros(V)
    scalar_decay = not isinstance(settings.decay, str)
    v = np.zeros(V) if scalar_decay else np.full(V, float(V))
    fraction = min(1.0, settings.batch_size / n_docs) if n_docs else 1.0
    batches = draw_batches(prepared, fraction, settings.seed, settings.iters) if fraction < 1.0 and settings.iters else None
    prev = 0.0
    history: list[tuple[int, float]] = []
    lr, eps, b2 = settings.lr, settings.eps, settings.beta2
    for i in range(settings.iters):
        drawn = prepared if batches is None else batches.where(F.col("iteration") == i)
        loss, grad, batch = loss_and_gradient(drawn, w)
        if batch == 0:
            continue
        cost = loss / batch + settings.reg * float(w @ w)
        g = grad / batch + 2.0 * settings.reg * w
        beta = np.full(V, float(settings.decay)) if scalar_decay else w.copy()
        rule = settings.rule
        with np.errstate(all="ignore"):
            if rule == "sgd":
                w = w - lr * g
            elif rule == "momentum":
                m = beta * m + lr * g
                w = w - m
            elif rule == "nesterov":
                w = w - (beta * p + lr * g)
                p = m
                m = beta * m + lr * g
            elif rule == "adam":
                m = beta * m + (1.0 - beta) * g
                v = b2 * v + (1.0 - b2) * g * g
                m_hat = m / (1.0 - beta ** (i + 1))
                v_hat = v / (1.0 - b2 ** (i + 1))
                w = w - lr * m_hat / (np.sqrt(v_hat) + eps)
            elif rule == "adagrad":
                G = G + g * g
                w = w - lr * g / (np.sqrt(G) + eps)
            elif rule == "rmsprop":
                e = beta * G / (i + 1) + (1.0 - beta) * g * g
                w = w - lr * g / np.sqrt(e + eps)
                G = G + g * g
        if abs(cost - prev) < settings.tol:
            break
        history.append((i, float(cost)))
        prev = cost
    return TrainingResult(history, w, n_docs)


def history_frame(spark: SparkSession, result: TrainingResult) -> DataFrame:
    """(iteration, cost) rows of a training run."""
    return spark.createDataFrame(result.history, HISTORY_SCHEMA)


def weights_frame(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    """(pos, w): the weight vector as a table, one row per vocabulary position."""
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(weights)], WEIGHT_SCHEMA)


def top_coefficient_words(weights: DataFrame, vocab: DataFrame, k: int = 5) -> DataFrame:
    """(rank, word, weight): the k largest signed weights, ties by word."""
    named = weights.join(F.broadcast(vocab), "pos").select("word", F.col("w").alias("weight"))
    return top_k(named, k, [F.col("weight").desc(), F.col("word").asc()]).select("rank", "word", "weight")


def gradient_at_zero(prepared: DataFrame, vocab: DataFrame, reg: float = 0.01) -> DataFrame:
    """(pos, word, gradient, cost) of the full-batch cost at w = 0."""
    V = vocab.count()
    loss, grad, batch = loss_and_gradient(prepared, np.zeros(V))
    cost = loss / batch if batch else 0.0
    g = grad / batch if batch else grad
    spark = prepared.sparkSession
    schema = StructType(
        [StructField("pos", IntegerType()), StructField("gradient", DoubleType()), StructField("cost", DoubleType())]
    )
    grads = spark.createDataFrame([(i, float(x), float(cost)) for i, x in enumerate(g)], schema)
    return grads.join(F.broadcast(vocab), "pos").select("pos", "word", "gradient", "cost")

