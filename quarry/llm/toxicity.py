"""Score texts for toxicity with a linear classifier that learns from many weak voters.

Voters are single cues: a word of an insult lexicon, or a word or word beginning that the
labelled texts show to be telling, dense enough in a text. A generative model estimates
how often each voter fires on toxic and clean texts and which voters merely repeat each
other. Its posterior, not the noisy label, is what the linear classifier is fitted to.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import broadcast_if_small
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

# Common insults in English, German, French and Spanish.
INSULTS = (
    "idiot idiots moron morons stupid dumb loser losers scum trash garbage worthless pathetic disgusting clown "
    "bastard bitch asshole jerk imbecile retard "
    "idioten dumm trottel arschloch abschaum wertlos "
    "imbécile stupide connard salope ordure minable "
    "idiota estúpido imbécil basura escoria inútil"
).split()

WORD = re.compile(r"\w+")
PREFIXES = range(3, 8)
# Occurrences per word of text from which a voter fires; the best one is chosen per voter.
DENSITIES = (0.0, 0.002, 0.005, 0.01)
PRIOR = 0.1
# A cue votes only if at least this share of the texts it fires on are labelled toxic.
MIN_PRECISION = 0.5
# Among a million cues, hardly one reaches this by chance (natural logarithm of the odds).
MIN_EVIDENCE = 13.0


def cues(word: str) -> list[str]:
    """What a word can be recognised by: itself, and its beginnings (marked with ``*``)."""
    return [word, *[word[:k] + "*" for k in PREFIXES if k <= len(word)]]


@dataclass
class Toxicity:
    """A fitted classifier: cues, their weights when present and per density, and the bias."""

    cues: list[str]
    present: np.ndarray
    dense: np.ndarray
    bias: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        rows, places, counts, words = cue_counts(texts, self.cues)
        rate = density(counts, words[rows])
        linear = np.bincount(rows, self.present[places] + self.dense[places] * rate, len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(linear, -30, 30)))


def density(counts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Occurrences per hundred words; short texts count as fifty words."""
    return np.minimum(100 * counts / np.maximum(words, 50), 5.0)


def cue_counts(texts: pd.Series, known: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each text and known cue in it: row, place in ``known``, occurrences; and the words per text."""
    place = {cue: i for i, cue in enumerate(known)}
    seen: dict[str, list[int]] = {}
    rows, places, counts, words = [], [], [], np.zeros(len(texts))
    for row, text in enumerate(texts):
        found = Counter(WORD.findall((text or "").lower()))
        words[row] = found.total()
        own: dict[int, int] = {}
        for word, n in found.items():
            hits = seen.get(word)
            if hits is None:
                if len(seen) > 500_000:
                    seen.clear()
                hits = seen[word] = [place[c] for c in cues(word) if c in place]
            for hit in hits:
                own[hit] = own.get(hit, 0) + n
        rows += [row] * len(own)
        places += own
        counts += own.values()
    return np.array(rows, int), np.array(places, int), np.array(counts, float), words


def _count_cues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per batch, the toxic and clean texts each cue occurs in."""
    for batch in batches:
        found = [Counter(), Counter()]
        for text, label in zip(batch["text"], batch["label"]):
            found[label].update({c for w in set(WORD.findall((text or "").lower())) for c in cues(w)})
        names = list(found[0].keys() | found[1].keys())
        yield pd.DataFrame({"cue": names, "clean": [found[0][c] for c in names], "toxic": [found[1][c] for c in names]})


def label_posteriors(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic, from the votes; labels only set the prior rates.

    Expectation-maximisation of a two-class model with one firing rate per voter and
    class. A voter that stays silent abstains: an English insult missing from a French
    text says nothing. Only silence of all counts, as one more voter. Voters whose votes still correlate within the classes share one voice: each
    one's evidence is divided by the sum of its correlations.
    """
    v = np.c_[votes, ~votes.any(1)].astype(float)
    n, m = v.shape
    strength = 50.0
    start = np.stack([(v[labels == c].sum(0) + (0.05, 0.2)[c]) / ((labels == c).sum() + 1) for c in (0, 1)])
    posterior = labels.astype(float)
    rates, voice = start, np.ones(m)
    share = (labels.sum() + strength * PRIOR) / (n + strength)
    for _ in range(rounds):
        rates = np.clip(rates, 1e-4, 1 - 1e-4)
        odds = np.log(rates[1] / rates[0]) * voice
        logit = np.log(share / (1 - share)) + v @ odds
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        weight = np.stack([1 - posterior, posterior])
        rates = (weight @ v + strength * start) / (weight.sum(1)[:, None] + strength)
        left = v - weight.T @ rates
        spread = np.sqrt((left**2).mean(0)) + 1e-6
        alike = np.abs((left.T @ left) / n / np.outer(spread, spread))
        # Weak correlations are noise, and many of them would silence every voter.
        voice = 1 / np.maximum(1, np.where(alike > 0.3, alike, 0)[:, :-1].sum(1))
        voice[-1] = 1.0
    return posterior


def _fit_linear(rows, places, rate, targets, size, rounds: int = 400):
    """Logistic regression on presence and density of the cues, by gradient steps with momentum."""
    n = len(targets)
    w, bias = np.zeros(2 * size), np.log(PRIOR / (1 - PRIOR))
    first, second, b1, b2 = np.zeros(2 * size + 1), np.zeros(2 * size + 1), 0.9, 0.999
    for step in range(1, rounds + 1):
        linear = np.bincount(rows, w[places] + w[size + places] * rate, n) + bias
        miss = 1 / (1 + np.exp(-np.clip(linear, -30, 30))) - targets
        grad = np.r_[np.bincount(places, miss[rows], size), np.bincount(places, miss[rows] * rate, size), miss.sum()] / n
        grad[:-1] += 2e-5 * w
        first, second = b1 * first + (1 - b1) * grad, b2 * second + (1 - b2) * grad**2
        change = 0.1 * (first / (1 - b1**step)) / (np.sqrt(second / (1 - b2**step)) + 1e-8)
        w, bias = w - change[:-1], bias - change[-1]
    return w[:size], w[size:], float(bias)


def fit_toxicity(labelled: DataFrame, max_rows: int = 20_000, max_cues: int = 1_000, max_voters: int = 200) -> Toxicity:
    """Fit a classifier on ``labelled`` (``id``, ``text`` and a 0/1 ``label``).

    It learns from about ``max_rows`` rows, chosen by a hash of their ids. Of the cues in
    them, the ``max_cues`` most telling ones and the insult lexicon become features, and
    the best ``max_voters`` of these vote. Only counts per cue of that sample reach the
    driver. Without rows every text gets the prior score.
    """
    share = max_rows / max(labelled.count(), 1)
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / F.lit(1e6)
    sample = cut_lineage(labelled.where(draw < share).select("text", F.col("label").cast("int").alias("label")), "labelled")
    totals = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    counted = sample.mapInPandas(_count_cues, "cue string, clean long, toxic long").groupBy("cue")
    counted = counted.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic >= 3")
    base, share = F.lit(toxic / max(clean + toxic, 1)), F.col("toxic") / (F.col("toxic") + F.col("clean"))
    # Log-odds against chance (a Chernoff bound): the texts with the cue are toxic this much more often.
    chance = (F.col("toxic") + F.col("clean")) * (
        share * F.log(share / base) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    )
    counted = counted.where(share > base).withColumn("evidence", chance).where(F.col("evidence") >= MIN_EVIDENCE)
    best = [r.cue for r in counted.orderBy(F.desc("evidence"), "cue").limit(max_cues).collect()] if clean and toxic else []
    known = list(dict.fromkeys(best + INSULTS))

    @F.pandas_udf("struct<words:double, places:array<int>, counts:array<double>>")
    def vector(texts: pd.Series) -> pd.DataFrame:
        rows, places, counts, words = cue_counts(texts, known)
        cuts = np.searchsorted(rows, np.arange(1, len(texts)))
        return pd.DataFrame({"words": words, "places": np.split(places, cuts), "counts": np.split(counts, cuts)})

    data = sample.select("label", vector("text").alias("v")).select("label", "v.*").toPandas()
    if not len(data):
        return Toxicity([], np.zeros(0), np.zeros(0), float(np.log(PRIOR / (1 - PRIOR))))
    rows = np.repeat(np.arange(len(data)), data["places"].map(len))
    places, counts = np.concatenate(data["places"]).astype(int), np.concatenate(data["counts"])
    labels, words = data["label"].to_numpy(), data["words"].to_numpy()
    votes = _votes(rows, places, counts / np.maximum(words, 50)[rows], labels, len(known), max_voters)
    rate = density(counts, words[rows])
    present, dense, bias = _fit_linear(rows, places, rate, label_posteriors(votes, labels), len(known))
    return Toxicity(known, present, dense, bias)


def _votes(rows, places, rates, labels, size, max_voters) -> np.ndarray:
    """The votes of the best cues, each at the density that tells the labels apart best."""
    toxic = max(labels.sum(), 1)
    scores = []
    for least in DENSITIES:
        fires = rates > least
        hit = np.bincount(places[fires], labels[rows[fires]], size)
        all_hits = np.bincount(places[fires], minlength=size)
        precision = hit / (all_hits + 1)
        scores.append(np.where(precision >= MIN_PRECISION, hit / toxic * precision, 0))
    scores = np.array(scores)
    voters = np.argsort(-scores.max(0), kind="stable")[:max_voters]
    voters = voters[scores.max(0)[voters] > 0]
    column = np.full(size, -1)
    column[voters] = np.arange(len(voters))
    fires = (column[places] >= 0) & (rates > np.array(DENSITIES)[scores.argmax(0)][places])
    votes = np.zeros((len(labels), len(voters)), bool)
    votes[rows[fires], column[places[fires]]] = True
    return votes


def held_out(id_col: str):
    """True for the quarter of ids whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(f"`{id_col}`").cast("string")) % 4 == 2, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text"):
    """A column with the toxicity of ``text_col``, 0 to 1, learnt from ``labels`` (id and ``toxic`` 0/1).

    Labels of held-out ids are not used. Defined cases: null and empty texts get the score
    of a text without any cue; rows without id or label teach nothing; labels that repeat
    an id count once, as toxic if any says so; an empty label table gives every text the
    same prior score. Only text enters a score.
    """
    known = labels.select(F.col(f"`{id_col}`").alias("id"), "toxic").where("id is not null and toxic is not null")
    known = known.where(~held_out("id")).groupBy("id").agg(F.max("toxic").cast("int").alias("label"))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    model = fit_toxicity(texts.join(broadcast_if_small(known), "id"))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return score(F.col(f"`{text_col}`"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` whose toxicity is below ``threshold``."""
    return docs.where(score_toxicity(docs, labels, id_col, text_col) < threshold)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, folder, "documents")
    scored = docs.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        score_toxicity(docs, read_table(spark, folder, "labels")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
