"""Judge documents by rules on their text and by how their host's documents fare.

A host with few documents says little by its own failure rate, so each rate is shrunk
towards the rates of all hosts, as far as those agree with each other. The more of a
host's documents are bad in some way, the less of it is tolerated in each of them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import WHITE_SPACE, broadcast_if_small
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Rules on one text: too few words, or too many of them in repeated five-word windows.
RULES = {"short": "n_words < 10", "repetitive": "100 * n_repeat_words > 20 * n_words"}

# Limits that tighten with the host's failure rate: the part, the whole, and the largest share of it.
# One line said twice is no sign of a bad short text, so three more lines are assumed.
LIMITS = {"symbols": ("n_symbols", "word_chars", 0.1), "repeated_lines": ("n_dup_lines", "n_lines + 3", 0.3)}


def text_signals(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated five-word windows."""
    text = text or ""
    words = text.encode().split()
    chars = len(text) - sum(text.count(c) for c in WHITE_SPACE)
    symbols = sum(text.count(c) for c in SYMBOLS)
    seen, repeats = set(), 0
    for line in text.split("\n"):
        if line in seen:
            repeats += 1
        elif line.strip(WHITE_SPACE):
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:], words[3:], words[4:]))
    covered = 0
    if len(set(windows)) < len(windows):
        first: dict[tuple, int] = {}
        again = set()
        for at, window in enumerate(windows):
            if first.setdefault(window, at) != at:
                again.add(window)
        end = 0
        for at, window in enumerate(windows):
            if window in again:
                covered += at + 5 - max(at, end)
                end = at + 5
    return len(words), chars, symbols, repeats, covered


def _text_lines(text: str | None) -> int:
    """Lines that are not blank."""
    return sum(1 for line in (text or "").split("\n") if line.strip(WHITE_SPACE))


def _signals():
    names = [*SIGNALS, "n_lines"]

    @F.pandas_udf(", ".join(f"{name} long" for name in names))
    def signals(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(*text_signals(t), _text_lines(t)) for t in texts], columns=names)

    return signals


def host_failure_rates(judged: DataFrame, rules: list[str]) -> DataFrame:
    """Per ``host`` its documents and, for each rule column, the shrunk share that fails it.

    The prior of a rule is the beta distribution with the mean and spread of the hosts'
    own rates, each host weighted by its documents and the chance part of the spread
    taken off. Hosts that agree get a strong prior, hosts that differ a weak one.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n_docs"), *[F.sum(F.col(r).cast("long")).alias(r) for r in rules])
    hosts = cut_lineage(hosts, "hosts")
    n = F.col("n_docs")
    totals = hosts.agg(
        F.sum(n).alias("docs"), F.count("*").alias("hosts"), *[F.sum(r).alias(r) for r in rules],
        *[F.sum(F.col(r) * F.col(r) / n).alias(f"{r}_square") for r in rules],
    ).first()
    shrunk = []
    for rule in rules:
        mean = (totals[rule] or 0) / max(totals["docs"] or 0, 1)
        spread = (totals[f"{rule}_square"] or 0) / max(totals["docs"] or 0, 1) - mean**2
        chance = mean * (1 - mean) * totals["hosts"] / max(totals["docs"] or 0, 1)
        between = max(spread - chance, 1e-6)
        strength = min(max(mean * (1 - mean) / between - 1, 1.0), 1000.0)
        shrunk.append(((F.col(rule) + mean * strength) / (n + strength)).alias(rule))
    return hosts.select("host", "n_docs", *shrunk)


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_host_rate: float = 0.5
) -> DataFrame:
    """Per row of ``docs`` its id, text signals, ``base_failed`` and ``kept``.

    A document fails on its own by any of ``RULES`` (``base_failed``). Its shares of symbols
    and repeated lines must stay within ``LIMITS``, each lowered by the shrunk share of the
    host's documents that exceed it: in full where no document does, down to nothing at
    ``max_host_rate``. If more than ``max_host_rate`` of the host's documents, after
    shrinking, break one rule or limit, all of them are dropped (``host_failed``).

    Defined cases: a null, empty or blank text has no words and fails; a document without
    host is judged on its own; repeated rows count as often as they occur; an empty table
    gives an empty result; further columns play no part.
    """
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{host_col}`").alias("host"), _signals()(F.col(f"`{text_col}`")).alias("signals")
    ).select("id", "host", "signals.*")
    exceeded = {name: F.expr(f"{part} > {limit}D * ({whole})") for name, (part, whole, limit) in LIMITS.items()}
    rows = cut_lineage(rows.withColumns({name: F.expr(rule) for name, rule in RULES.items()} | exceeded), "signals")
    rates = host_failure_rates(rows.where("host is not null"), [*RULES, *LIMITS])
    host_failed = F.greatest(*[F.col(name) for name in [*RULES, *LIMITS]]) > max_host_rate
    hosts = cut_lineage(rates.select("host", host_failed.alias("host_failed"), *[F.col(name).alias(f"{name}_rate") for name in LIMITS]), "host-verdicts")
    judged = rows.join(broadcast_if_small(hosts), "host", "left").withColumn("host_failed", F.coalesce("host_failed", F.lit(False)))
    failed = F.greatest(*[F.col(name) for name in RULES])
    beyond = F.lit(False)
    for name, (part, whole, limit) in LIMITS.items():
        tolerance = F.greatest(1 - F.coalesce(f"{name}_rate", F.lit(0.0)) / max_host_rate, F.lit(0.0))
        beyond = beyond | (F.col(part) > limit * tolerance * F.expr(whole))
    return judged.select(
        F.col("id").alias(id_col), *SIGNALS, failed.alias("base_failed"), (~failed & ~beyond & ~F.col("host_failed")).alias("kept"), "host_failed"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text signals and the verdict of every document, its source taken as its host."""
    return judge_documents(read_table(spark, folder, "documents"))
