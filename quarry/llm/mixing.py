"""Sample documents so that their tokens meet target shares by source, language and topic.

Iterative proportional fitting works on cells, one per combination of values, which the
documents are summed into first: each round scales the cells' weights to one target after
the other until all hold at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import broadcast_if_small, carried, unpacked
from quarry.session import cut_lineage
from quarry.sources.tables import read_table


# Rounds of raking that may pass without progress.
PATIENCE = 3


def layout_topic(text: Column) -> Column:
    """A stand-in topic for texts that carry none: what kind of text the layout suggests."""
    size = F.char_length(text)
    marks = size - F.char_length(F.regexp_replace(text, "[|#*$%&<>!]", ""))
    return (
        F.when(F.coalesce(size, F.lit(0)) == 0, "empty")
        .when(marks * 50 > size, "markup")
        .when(size < 500, "note")
        .when(size < 5000, "article")
        .otherwise("long read")
    )


def target_shares(cells: DataFrame, exponents: dict[str, float]) -> dict[str, DataFrame]:
    """Per margin its values with their ``target`` share of all tokens: their own share raised to the margin's exponent and normalised."""
    targets = {}
    for margin, exponent in exponents.items():
        share = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("target"))
        total = share.agg(F.sum("target")).first()[0]
        targets[margin] = cut_lineage(share.withColumn("target", F.col("target") / F.lit(total)), "margin-target")
    return targets


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.001) -> DataFrame:
    """``cells`` (one column per margin, and ``tokens``) with ``weight``, their target share of all tokens.

    Rounds end when every margin is within ``tolerance`` of its target, or when
    ``PATIENCE`` rounds have brought the largest error down by less than a hundredth:
    targets that contradict each other cannot all be met. ``target_errors`` tells how far
    off each value then is. Cells must have tokens.
    """
    weights = cells.withColumn("weight", F.col("tokens").cast("double"))
    errors: list[float] = []
    while True:
        off = F.lit(0.0)
        for margin, target in targets.items():
            scale = weights.groupBy(margin).agg(F.sum("weight").alias("held")).join(target, margin)
            scale = scale.select(margin, (F.col("target") / F.col("held")).alias("scale"))
            weights = weights.join(scale, margin).withColumn("weight", F.col("weight") * F.col("scale"))
            off = F.greatest(off, F.abs(F.col("scale") - 1))
            weights = weights.withColumn("off", off).drop("scale")
            off = F.col("off")
        weights = cut_lineage(weights, "raked")
        errors.append(weights.agg(F.max("off")).first()[0] or 0.0)
        weights = weights.drop("off")
        if errors[-1] <= tolerance or (len(errors) > PATIENCE + 1 and errors[-1] > 0.99 * errors[-1 - PATIENCE]):
            return weights


def target_errors(cells: DataFrame, targets: dict[str, DataFrame], held: str = "weight") -> DataFrame:
    """How well ``cells`` meet the targets: per ``margin`` and ``value`` the ``target`` share, the ``share`` of column ``held`` and the relative ``error``."""
    total = cells.agg(F.sum(held)).first()[0]
    report = None
    for margin, target in targets.items():
        share = cells.groupBy(margin).agg((F.sum(held) / F.lit(total)).alias("share")).join(target, margin)
        part = share.select(F.lit(margin).alias("margin"), F.col(margin).alias("value"), "target", "share", (F.col("share") / F.col("target") - 1).alias("error"))
        report = part if report is None else report.unionByName(part)
    return report


def _probabilities(cells: DataFrame, budget: float) -> DataFrame:
    """``cells`` with the ``probability`` that keeps ``budget`` of all tokens, in proportion to ``weight``.

    A cell that should hold more tokens than it has is kept whole; the others share what is left.
    """
    wanted = budget * (cells.agg(F.sum("tokens")).first()[0] or 0)
    rate = F.col("weight") / F.col("tokens")
    scale = 0.0
    while True:
        whole = rate * scale >= 1
        spent, open_weight = cells.agg(
            F.coalesce(F.sum(F.when(whole, F.col("tokens"))), F.lit(0)), F.sum(F.when(~whole, F.col("weight")))
        ).first()
        new = (wanted - spent) / open_weight if open_weight else scale
        if new <= scale * (1 + 1e-9):
            return cells.withColumn("probability", F.least(F.lit(1.0), rate * scale))
        scale = new


def mix_documents(
    docs: DataFrame,
    margins: dict[str, tuple[Column, float]] | None = None,
    budget: float = 0.5,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """A sample of ``docs`` that holds about ``budget`` of all tokens at the target shares.

    ``margins`` names each margin with its column and an exponent; by default source 0.7,
    language 0.7 and layout topic 0.8. The target share of a value is its share of tokens
    raised to the exponent and normalised: 1 keeps the shares, 0 makes them equal, between
    them small values gain. A text's tokens
    are its white-space separated words. Each document is kept with its cell's
    probability, decided by a hash of its id, so the same table gives the same sample.
    Adds ``tokens`` and ``probability``; the inverse of the latter weights a kept document.

    Targets can be out of reach: they may contradict each other, or ask for more of a
    value than there is. ``target_error`` therefore says how far the expected sample is
    from the targets of the document's own values: the relative error of the worst one,
    0.1 for a source that gets 10% more than its target.

    Defined cases: null counts as the empty value of a margin; a null, empty or blank text
    counts as one token; rows that repeat an id share its decision; an empty table gives
    an empty result; a column named like a result is replaced.
    """
    if margins is None:
        text = F.col(f"`{text_col}`")
        margins = {"source": (F.col("source"), 0.7), "lang": (F.col("lang"), 0.7), "topic": (layout_topic(text), 0.8)}
    names = {name: f"margin_{i}" for i, name in enumerate(margins)}
    keys = list(names.values())
    values = docs.select(
        *[F.coalesce(column.cast("string"), F.lit("")).alias(names[name]) for name, (column, _) in margins.items()],
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
    )
    words = F.size(F.split(F.trim(F.coalesce(F.col("row").getField(text_col), F.lit(""))), r"\s+"))
    rows = values.withColumn("tokens", words.cast("long"))
    cells = cut_lineage(rows.groupBy(*keys).agg(F.sum("tokens").alias("tokens")), "cells")
    targets = target_shares(cells, {names[n]: e for n, (_, e) in margins.items()})
    drawn = _probabilities(rake(cells, targets), budget).withColumn("held", F.col("tokens") * F.col("probability"))
    drawn = cut_lineage(drawn.select(*keys, "probability", "held"), "probabilities")
    errors = cut_lineage(target_errors(drawn, targets, "held"), "target-errors")
    drawn = drawn.drop("held").withColumn("target_error", F.lit(0.0))
    for key in keys:
        own = errors.where(F.col("margin") == key).select(F.col("value").alias(key), "error")
        worse = F.abs("error") > F.abs("target_error")
        drawn = drawn.join(own, key).withColumn("target_error", F.when(worse, F.col("error")).otherwise(F.col("target_error"))).drop("error")
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("row").getField(id_col)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    kept = rows.join(broadcast_if_small(cut_lineage(drawn, "cell-plan")), keys).where(draw < F.col("probability"))
    return unpacked(kept, tokens=F.col("tokens"), probability=F.col("probability"), target_error=F.col("target_error"))


def weighted_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents sampled to the default target shares, with their tokens, probability and distance from the targets."""
    mixed = mix_documents(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "lang", "tokens", "probability", "target_error")
