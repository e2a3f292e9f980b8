"""Group documents whose SimHash fingerprints differ in few bits.

Two 64-bit fingerprints within three bits of each other differ in at most one bit of one
of their two halves. So every fingerprint is filed under both halves as they are and looks
up each half with up to one bit changed; what meets under a half is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import broadcast_if_small, carried, unpacked
from quarry.llm.components import connected_components
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

# Fingerprints filed under one half before their group is divided among tasks.
GROUP_LIMIT = 20_000


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """The unsigned SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [words[i:] for i in range(min(words_per_shingle, len(words)))]
    counts, n = np.zeros(64, np.int64), 0
    hashes = (xxhash.xxh64_intdigest(b" ".join(s), 42) for s in zip(*shingles))
    while True:
        part = np.fromiter((h for _, h in zip(range(65536), hashes)), np.dtype("<u8"))
        if not len(part):
            break
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        n += len(part)
    return sum(1 << i for i in np.flatnonzero(2 * counts > n).tolist())


def _fingerprints(words_per_shingle: int):
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = [fingerprint(t, words_per_shingle) for t in texts]
        return pd.Series(np.array(found, np.uint64).astype(np.int64))

    return of


def _group_links(prints: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Links that connect ``prints`` as all pairs within ``max_bits`` would, at most one per print."""
    left = prints
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            one, reached = reached[0], reached[1:]
            near = np.bitwise_count(left ^ one) <= max_bits
            if near.any():
                new = left[near]
                yield np.stack([np.full(len(new), one), new], 1)
                reached, left = np.concatenate([reached, new]), left[~near]


def _links(max_bits: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def within(group: np.ndarray, prints: np.ndarray, filed: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        sizes = np.diff(np.r_[starts, len(group)])
        # A group needs a filed fingerprint; probes that only meet each other meet elsewhere too.
        useful = (sizes > 1) & np.logical_or.reduceat(filed, starts)
        twos = starts[useful & (sizes == 2)]
        pairs = np.stack([prints[twos], prints[twos + 1]], 1)
        found = [pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= max_bits]]
        for start, size in zip(starts[useful & (sizes > 2)], sizes[useful & (sizes > 2)]):
            found.extend(_group_links(prints[start : start + size], max_bits))
        links = np.concatenate(found).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            now = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = now if held is None else [np.concatenate(x) for x in zip(held, now)]
            if len(held[0]) and held[0][0] != held[0][-1]:
                last = int(np.searchsorted(held[0], held[0][-1]))
                yield within(held[0][:last], held[1][:last].view(np.uint64), held[2][:last])
                held = [x[last:] for x in held]
        if held is not None and len(held[0]):
            yield within(held[0], held[1].view(np.uint64), held[2])

    return run


def near_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints ``fp`` as all pairs within ``max_bits`` would.

    Each half of a fingerprint is a filing key (its value, marked with the half it is).
    A lookup clears one set bit: of two halves that differ in one bit, one has it set, so
    every pair meets exactly once. ``max_bits`` may be 0 to 3. Where more than
    ``GROUP_LIMIT`` fingerprints share a half, they are dealt into blocks and every pair
    of blocks becomes a group of its own, so no task holds them all.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one changed bit find distances of at most 3")
    half = "array(fp & 4294967295L, shiftrightunsigned(fp, 32) | 4294967296L)"
    near = "filter(transform(sequence(0, 31), b -> k & ~shiftleft(1L, b)), x -> x != k)"
    filed = prints.select("fp", F.explode_outer(F.expr(half)).alias("k"))
    crowded = (
        filed.groupBy("k").count().where(F.col("count") > GROUP_LIMIT)
        .select("count", F.explode_outer(F.expr(f"array_append({near}, k)")).alias("k"))
        .groupBy("k").agg(F.ceil(F.sum("count") / GROUP_LIMIT).cast("int").alias("blocks"))
    )
    crowded = cut_lineage(crowded, "crowded-halves")
    met = filed.select("fp", F.explode_outer(F.expr(f"array_append(transform({near}, x -> struct(x as k, false as filed)), struct(k, true as filed))")).alias("at"))
    met = met.select("fp", "at.k", "at.filed").join(broadcast_if_small(crowded), "k", "left")
    own = "pmod(xxhash64(fp), blocks)"
    blocks = f"if(blocks is null, array(0L), transform(sequence(0L, blocks - 1L), j -> least(j, {own}) * blocks + greatest(j, {own}) + 1))"
    met = met.select("k", "fp", "filed", F.explode_outer(F.expr(blocks)).alias("block"))
    group = F.when(F.col("block") == 0, F.col("k")).otherwise(F.xxhash64("k", "block"))
    met = met.select(group.alias("k"), "fp", "filed")
    found = met.repartition("k").sortWithinPartitions("k").mapInArrow(_links(max_bits), "a long, b long")
    return found.distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Per row of ``docs`` its ``id``, ``text_hash``, fingerprint ``fp``, group ``root`` and the group's smallest id."""
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.xxhash64(f"`{text_col}`").alias("text_hash"),
        _fingerprints(words_per_shingle)(F.col(f"`{text_col}`")).alias("fp"),
    )
    rows = cut_lineage(rows, "fingerprints")
    prints = cut_lineage(rows.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    groups = connected_components(near_fingerprints(prints, max_bits), "a", "b")
    members = prints.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = members.groupBy("root").agg(F.min("first").alias("component_id"))
    named = cut_lineage(members.join(least, "root").select("fp", "root", "component_id"), "groups")
    return rows.join(broadcast_if_small(named), "fp")


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_per_shingle: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """Per row of ``docs`` its id, ``fingerprint`` and ``component_id``, the smallest id in reach.

    Words are separated by ASCII white space and compared with A-Z lower-cased; a text
    shorter than a shingle is one shingle. Documents link when their fingerprints differ
    in at most ``max_bits`` bits, and a group is all that links reach. ``text_hash`` tells
    apart rows that repeat an id. The texts themselves are read once and not carried.

    Defined cases: null, empty and blank texts have fingerprint zero and link like any
    other; equal fingerprints always share a group; a group whose rows all lack an id has
    a null ``component_id``; an empty table gives an empty result; further columns of
    ``docs`` play no part, whatever their names.
    """
    return _grouped(docs, id_col, text_col, words_per_shingle, max_bits).select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        "component_id",
        "text_hash",
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the smallest id, then the smallest text hash.

    Rows without id come last. Of rows that agree in id and text any one stays.
    """
    rows = _grouped(docs, id_col, text_col, **options)
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")
    best = rows.groupBy("root").agg(F.min(order).alias("best"), F.count("*").alias("n")).where("n > 1").select("root", "best")
    copies = rows.join(broadcast_if_small(cut_lineage(best, "best-copies")), "root").groupBy("id", "text_hash")
    copies = copies.agg(F.first(order.eqNullSafe(F.col("best"))).alias("best"), F.count("*").alias("n"))
    copies = cut_lineage(copies.where("not best or n > 1"), "extra-copies")

    def same(other: DataFrame) -> Column:
        return F.col(f"`{id_col}`").eqNullSafe(other["id"]) & (F.xxhash64(f"`{text_col}`") == other["text_hash"])

    kept = docs.join(broadcast_if_small(copies), same(copies), "left_anti")
    repeated = copies.where("best")
    if repeated.isEmpty():
        return kept
    again = carried(docs.join(broadcast_if_small(repeated), same(repeated), "left_semi"), id=id_col, text=text_col)
    one = again.withColumn("text_hash", F.xxhash64("text")).dropDuplicates(["id", "text_hash"])
    return kept.unionByName(unpacked(one))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = group_near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "fingerprint", "component_id")
