"""Group documents whose sets of word shingles overlap by a given part of their union.

Two similar sets differ in few shingles. The universe of shingles is cut into more
segments than that, so similar sets agree in some segment, and every set is filed under
the shingles it has in each. In some segments a set is also filed with each one shingle
left out, which finds sets that differ by one there. Such a segment counts twice, so there
are more chances to meet than needed, and each set gives up those where it would meet the
most others. What still meets is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import lgamma, log

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from quarry.llm.common import broadcast_if_small
from quarry.llm.components import connected_components
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

WORDS = 5

# Sets link when 100 * intersection >= PERCENT * union.
PERCENT = 80

# One segment in this many is also filed with one shingle left out.
DOUBLED = 16

# Parts of the universe for which a set remembers whether it holds an odd number of shingles.
PARITY_BITS = 1024

# Members of a group that one task compares at a time.
GROUP_LIMIT = 20_000

# Word hashes a task remembers at most.
REMEMBERED = 500_000

MIXERS = np.random.default_rng(7).integers(1, 2**63, 2 * WORDS, np.uint64) * np.uint64(2) + np.uint64(1)

# What a filed row holds: all shingles of a segment, all but one, or all where leaving one out is filed too.
WHOLE, ONE_LESS, WHOLE_DOUBLED = 0, 1, 2


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _shingles():
    """A function from a text to the sorted distinct 64-bit hashes of its shingles."""
    known: dict[bytes, int] = {}

    def of(text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        if len(known) > REMEMBERED:
            known.clear()
        for w in set(words).difference(known):
            known[w] = xxhash.xxh64_intdigest(w)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        width = min(WORDS, len(words))
        if not width:
            return hashes
        total = np.full(len(words) - width + 1, width, np.uint64)
        for k in range(width):
            total += _mixed(hashes[k : k + len(total)] * MIXERS[k])
        return np.unique(_mixed(total))

    return of


def most_different(size: int) -> int:
    """How many shingles a set of ``size`` and a linked set at least as large can differ in."""
    largest = 100 * size // PERCENT
    return (100 - PERCENT) * (size + largest) // (100 + PERCENT)


@cache
def segments(band: int) -> int:
    """Segments for sets of ``2**band`` to ``2**(band+1) - 1`` shingles.

    So many that a set, which must reach one segment more than it may differ in, fails to
    with a chance below 2**-64, the chance at which two shingles share a hash.
    """
    sizes = {int(n) for n in np.linspace(2**band, 2 ** (band + 1) - 1, min(2**band, 64))}

    def enough(m: int) -> bool:
        for n in sizes:
            most = most_different(n)
            if most and (m <= most or lgamma(m + 1) - lgamma(most + 1) - lgamma(m - most + 1) + n * log(most / m) > -44.4):
                return False
        return True

    m = 1
    while not enough(m):
        m = max(m + 1, m * 33 // 32)
    return m


def _filed(found: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys and parts (4 * segment + kind) under which a set is filed for a band, and its chances to meet others."""
    count = segments(band)
    segment = ((found >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    starts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
    sizes = np.diff(np.r_[starts, len(found)])
    each = _mixed(found * MIXERS[-1])
    totals, numbers = np.add.reduceat(each, starts), segment[starts]
    doubled = (numbers % np.uint64(DOUBLED) == 0) & (sizes > 1)
    inside = np.repeat(doubled, sizes)
    less = np.repeat(totals, sizes)[inside] - each[inside]
    place = np.concatenate([numbers, segment[inside]])
    keys = _mixed(np.concatenate([totals, less]) + _mixed((place * np.uint64(64) + np.uint64(band)) * MIXERS[-2]))
    kinds = np.concatenate([np.where(doubled, WHOLE_DOUBLED, WHOLE), np.full(len(less), ONE_LESS)])
    return keys, place.astype(np.int64) * 4 + kinds, len(starts) + int(doubled.sum())


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, ref, part, spare) of every text; the row with part -1 holds the set's size instead.

    A set looks for partners of its size and above in its own band, where it may give up
    ``spare`` chances. Where smaller partners can lie one band below, it is filed there too
    (spare -1) for them to find.
    """
    of, names = _shingles(), ["key", "ref", "part", "spare"]
    for batch in batches:
        for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            out: list[list[np.ndarray]] = []

            def add(ref: int, keys: np.ndarray, parts: np.ndarray, spare: int) -> None:
                out.append([keys.view(np.int64), np.full(len(keys), ref), parts, np.full(len(keys), spare)])

            for ref, text in zip(rows.column(0).to_pylist(), rows.column(1)):
                found = of(text.as_py())
                size = len(found)
                add(ref, np.array([ref]), np.array([-1]), size)
                if not size:
                    continue
                band = size.bit_length() - 1
                keys, parts, chances = _filed(found, band)
                add(ref, keys, parts, max(chances - most_different(size) - 1, 0))
                if band and PERCENT * size <= 100 * (2**band - 1):
                    keys, parts, _ = _filed(found, band - 1)
                    add(ref, keys, parts, -1)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names)


def _met(filed: DataFrame) -> DataFrame:
    """The filed rows that meet a possible partner, each with how many it meets whole (``whole``) and in all (``n``)."""
    same = Window.partitionBy("key")
    counted = filed.select(
        "*",
        F.count("*").over(same).alias("n"),
        F.count(F.expr(f"if(part % 4 != {ONE_LESS}, 1, null)")).over(same).alias("whole"),
        F.max("spare").over(same).alias("seeking"),
    )
    return counted.where("part = -1 or (n > 1 and whole > 0 and seeking >= 0)").drop("seeking")


def _allocated(met: DataFrame) -> DataFrame:
    """Per set and segment the ``level`` at which it looks for partners there: 1 for equal segments, 2 for one shingle more or less.

    Every level is a chance, and what a set meets at it is its cost. The costliest are given up.
    """
    own = met.where("part >= 0 and spare >= 0").withColumn("segment", F.expr("part div 4"))
    points = own.groupBy("ref", "segment").agg(
        F.max("spare").alias("spare"),
        F.sum(F.expr(f"if(part % 4 = {ONE_LESS}, 0, whole - 1)")).alias("equal"),
        F.sum(F.expr(f"if(part % 4 = {ONE_LESS}, whole, n - whole)")).alias("close"),
        F.max(F.expr("part % 4 > 0")).alias("doubled"),
    )
    levels = "array(struct(1 as level, equal as cost), if(doubled, struct(2 as level, greatest(equal, close) as cost), null))"
    levels = points.select("ref", "segment", "spare", F.explode(F.expr(f"filter({levels}, x -> x.cost > 0)")).alias("at"))
    costliest = Window.partitionBy("ref").orderBy(F.desc("at.cost"), F.desc("at.level"), "segment")
    kept = levels.withColumn("given_up", F.row_number().over(costliest)).where("given_up > spare")
    return kept.groupBy("ref", "segment").agg(F.max("at.level").alias("level"))


def _groups(met: DataFrame) -> DataFrame:
    """Rows that share a key some set looks under, numbered (``pos``) from those that look and meet the most."""
    places = met.where("part >= 0").withColumn("segment", F.expr("part div 4"))
    level = F.when(F.col("spare") >= 0, F.col("level"))
    rows = places.join(_allocated(met), ["ref", "segment"], "left").withColumn("level", F.coalesce(level, F.lit(0)))
    meets = rows.groupBy("ref").agg(F.count("*").alias("meets"))
    rows = rows.join(meets, "ref").select("key", "ref", "meets", "level", F.expr(f"part % 4 = {ONE_LESS}").alias("less"))
    rows = rows.withColumn("most", F.max("level").over(Window.partitionBy("key"))).where("most > 0")
    order = Window.partitionBy("key").orderBy(F.desc("level"), F.desc("meets"), "ref")
    return rows.select("key", "ref", "level", "less", (F.row_number().over(order) - 1).alias("pos"))


SET = StructType([StructField("hashes", ArrayType(LongType())), StructField("parity", BinaryType())])


@F.pandas_udf(SET)
def _sets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """The hashes of a text's shingles, and which of ``PARITY_BITS`` parts of the universe hold an odd number of them."""
    of = _shingles()
    for texts in batches:
        found = [of(t) for t in texts]
        parity = [np.packbits(np.bincount(h % np.uint64(PARITY_BITS), minlength=PARITY_BITS) & 1).tobytes() for h in found]
        yield pd.DataFrame({"hashes": pd.Series([h.view(np.int64) for h in found], dtype=object), "parity": pd.Series(parity, dtype=object)})


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets overlap enough."""
    a, b = (sets.select(F.col("ref").alias(x), F.col("hashes").alias(f"{x}_hashes")) for x in "ab")
    both = pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = both.join(a, "a").join(b, "b")
    shared = both.select("a", "b", F.expr("size(array_intersect(a_hashes, b_hashes))").alias("i"), F.expr("size(a_hashes) + size(b_hashes)").alias("total"))
    return shared.where(f"100 * i >= {PERCENT} * (total - i)").select("a", "b")


def _close(most: int):
    """Pairs of sets in the same group that may be linked and are still apart.

    Sets whose parities differ in more parts than linked sets can differ in shingles are
    no pair. Of the others, each seeking set gets the ``most`` closest ones; a pair of
    nulls says that there are more.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def pairs(group: dict[str, np.ndarray]) -> Iterator[np.ndarray]:
        seek = group["seek"]
        there = {name: column[~seek] for name, column in group.items()}
        for x in np.flatnonzero(seek):
            differ = np.bitwise_count(there["parity"] ^ group["parity"][x]).sum(1, dtype=np.int64)
            less = there["less"].astype(int) + group["less"][x]
            level = np.maximum(there["level"], group["level"][x])
            near = (100 + PERCENT) * differ <= (100 - PERCENT) * (there["size"] + group["size"][x])
            near &= (less < 2) & (level > less) & ~(there["apart"] & (there["pos"] <= group["pos"][x]))
            near = np.flatnonzero(near & (there["root"] != group["root"][x]))
            found = there["ref"][near[np.argsort(differ[near], kind="stable")[:most]]]
            yield np.stack([np.full(len(found), group["ref"][x]), found], 1)
            if len(near) > most:
                yield np.zeros((0, 0))

    def batch(group: dict[str, np.ndarray]) -> pa.RecordBatch:
        found = list(pairs(group))
        links = np.concatenate([np.zeros((0, 2), np.int64), *[f for f in found if f.shape[1]]])
        more = [None] * any(not f.shape[1] for f in found)
        return pa.RecordBatch.from_arrays([pa.array([*links[:, i].tolist(), *more], pa.int64()) for i in range(2)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for rows in batches:
            now = {name: rows.column(name).to_numpy(zero_copy_only=False) for name in rows.schema.names if name != "parity"}
            now["parity"] = np.frombuffer(b"".join(rows.column("parity").to_pylist()), np.uint64).reshape(-1, PARITY_BITS // 64)
            held = {name: np.concatenate([held[name], column]) for name, column in now.items()} if held else now
            new = np.flatnonzero((held["key"][1:] != held["key"][:-1]) | (held["block"][1:] != held["block"][:-1])) + 1
            for start, end in zip([0, *new[:-1]], new):
                yield batch({name: column[start:end] for name, column in held.items()})
            if len(new):
                held = {name: column[new[-1] :] for name, column in held.items()}
        if held:
            yield batch(held)

    return run


def _apart(groups: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows of groups that hold several components: seeking ones outside the group's largest component, and all members.

    Members of a very large group are dealt into blocks, and each seeking row goes to every block.
    """
    named = groups.where("pos > 0").join(broadcast_if_small(roots.withColumnRenamed("node", "ref")), "ref", "left")
    named = named.withColumn("root", F.coalesce("root", "ref"))
    named = named.withColumn("many", F.count("*").over(Window.partitionBy("key", "root")))
    group = Window.partitionBy("key")
    named = named.withColumn("main", F.max(F.struct("many", "root")).over(group)).withColumn("size", F.count("*").over(group))
    named = named.where("many < size").withColumn("apart", F.expr("root != main.root"))
    named = named.withColumn("blocks", F.ceil(F.col("size") / GROUP_LIMIT).cast("int")).drop("many", "main", "size")
    named = named.join(sets.select("ref", "parity", F.size("hashes").alias("size")), "ref")
    members = named.withColumn("block", F.expr("pmod(hash(ref), blocks)")).withColumn("seek", F.lit(False))
    seeking = named.where("apart").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumn("seek", F.lit(True))
    return members.unionByName(seeking).drop("blocks")


def _components(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Per linked set (``node``) the smallest one in reach (``root``).

    First every group is compared with one of its members, which joins most copies. Then
    members that are still apart are compared with those closest to them, with more of
    them in each round, until none are left.
    """
    first = groups.where("pos = 0").alias("x").join(groups.where("pos > 0").alias("y"), "key")
    first = first.where("not (x.less and y.less) and greatest(x.level, y.level) > int(x.less or y.less)")
    links = cut_lineage(_linked(first.select(F.col("x.ref").alias("a"), F.col("y.ref").alias("b")), sets), "set-links")
    roots, most = connected_components(links, "a", "b"), 256
    while True:
        rows = _apart(groups, roots, sets).repartition("key", "block").sortWithinPartitions("key", "block")
        close = cut_lineage(rows.mapInArrow(_close(most), "a long, b long").distinct(), "close-sets")
        found = cut_lineage(_linked(close, sets), "set-links")
        if not found.isEmpty():
            links = links.unionByName(found)
            roots = connected_components(links, "a", "b")
        if close.where("a is null").isEmpty():
            # Every pair that was still apart has been compared in this round.
            return roots
        most *= 16


def group_overlapping(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` its id, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Words are separated by ASCII white space and compared with A-Z lower-cased; a set holds
    each five consecutive words once, or the whole text where it is shorter. Equal texts
    are one set, known by a 64-bit hash as the shingles are.

    Defined cases: null, empty and blank texts have no shingles and link with nothing, so
    their ``component_id`` is their own id; a group without any id has none; rows that
    repeat an id are rows of their own; further columns of ``docs`` play no part.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))).alias("ref"), F.col(f"`{text_col}`").alias("text"))
    ids = cut_lineage(rows.select("id", "ref"), "set-ids")
    copies = ids.groupBy("ref").agg(F.min("id").alias("id"), F.count("*").alias("n")).where("n > 1").select("ref", F.col("id").alias("first"))
    # Of equal texts one is enough; a few more do no harm.
    single = rows.join(broadcast_if_small(cut_lineage(copies, "set-copies")), "ref", "left").where("first is null or id = first")
    filed = single.select("ref", "text").mapInArrow(_file, "key long, ref long, part long, spare long")
    met = cut_lineage(_met(filed), "sets-met")
    sizes = met.where("part = -1").select("ref", F.col("spare").alias("n_shingles")).distinct()
    groups = cut_lineage(_groups(met), "set-groups")
    wanted = cut_lineage(groups.select("ref").distinct(), "sets-wanted")
    sets = single.select("ref", "text").join(broadcast_if_small(wanted), "ref", "left_semi").select("ref", _sets("text").alias("set")).select("ref", "set.*")
    roots = _components(groups, cut_lineage(sets.dropDuplicates(["ref"]), "sets"))
    named = ids.join(sizes, "ref").join(roots.withColumnRenamed("node", "ref"), "ref", "left").withColumn("root", F.coalesce("root", "ref"))
    named = cut_lineage(named.select("id", "root", "n_shingles"), "sets-named")
    least = named.where("n_shingles > 0").groupBy("root").agg(F.min("id").alias("component_id"))
    named = named.join(least, "root", "left").withColumn("component_id", F.expr("if(n_shingles = 0, id, component_id)"))
    return named.select(F.col("id").alias(id_col), "n_shingles", "component_id")


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and group of every document."""
    return group_overlapping(read_table(spark, folder, "documents"))
