"""Find windows that repeat across documents, without one row per window.

Documents are dealt into packs of a few megabytes. For each pack the fingerprints of its
windows are sorted, made unique and sent, many to a row, to the part of the fingerprint
space they belong to; each part answers with one bit per fingerprint. A first exchange of
the same kind on a thin sample of shorter strings leaves out all windows that cannot
repeat. Equality is that of 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

PACK_BYTES = 16 * 1024 * 1024
MIX, MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

REPLY = "pack long, kind long, part long, keys binary"


def window_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of all windows of ``length`` units, each made of two of about half the length."""
    hashes, size = units, 1
    while size < length and len(hashes):
        step = min(size, length - size)
        if len(hashes) <= step:
            return hashes[:0]
        joined = hashes[:-step] * MIX2 + hashes[step:]
        hashes = (joined ^ (joined >> np.uint64(31))) * MIX
        hashes ^= hashes >> np.uint64(29)
        size += step
    return hashes


@dataclass(frozen=True)
class Search:
    """How an operator looks for repeats.

    ``units`` turns a text into one number per unit (byte or word). ``sample`` gives
    positions and fingerprints of sampled shorter strings, ``candidates`` the window
    starts that remain when only some sampled positions are shared, and ``windows`` the
    fingerprints of the windows at given starts. With ``keep_first``
    a window only counts as repeated in documents that come after the smallest id.
    """

    units: Callable[[str], np.ndarray]
    sample: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    candidates: Callable[[np.ndarray, np.ndarray], np.ndarray]
    windows: Callable[[np.ndarray, np.ndarray], np.ndarray]
    keep_first: bool
    result: Callable[[str, np.ndarray], tuple]
    result_schema: str


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def _short(keys: np.ndarray, parts: int) -> np.ndarray:
    """A key's part and its last 32 bits: enough to leave windows out, as parts do not grow with the input."""
    return _part(keys, parts) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)


def _members(pool: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A test of which keys are in the sorted ``pool``.

    Each key of the pool has a slot; the few that share one with a later key are searched for.
    """
    bits = len(pool).bit_length() + 2
    shift = np.uint64(64 - bits)
    slots = np.zeros(1 << bits, np.uint64)
    own = (pool * MIX) >> shift
    slots[own] = pool
    crowded = pool[slots[own] != pool]

    def test(keys: np.ndarray) -> np.ndarray:
        held = slots[(keys * MIX) >> shift]
        hit = held == keys
        if len(crowded):
            left = np.flatnonzero(~hit & (held != 0))
            hit[left] = crowded[np.minimum(np.searchsorted(crowded, keys[left]), len(crowded) - 1)] == keys[left]
        return hit

    return test


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys as steps from one to the next, equal bytes side by side, so that they compress."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


def _split(owner: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct value of ``owner`` with the places that hold it, in order."""
    order = np.argsort(owner, kind="stable")
    cuts = np.flatnonzero(np.diff(owner[order])) + 1
    for places in np.split(order, cuts) if len(order) else []:
        yield int(owner[places[0]]), places


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table({f.name: pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)}, schema=schema)


def _sampled(search: Search, parts: int):
    """Sampled fingerprints of scanned documents, by part; those shared within a batch are known at once."""
    schema = pa.schema([("part", pa.int64()), ("keys", pa.binary()), ("packs", pa.binary()), ("pack", pa.int64())])

    def send(keys: list[np.ndarray], packs: list[int]) -> pa.RecordBatch:
        owner = np.repeat(np.array(packs, np.int64), [len(k) for k in keys])
        every = np.concatenate(keys)
        found, inverse, count = np.unique(every, return_inverse=True, return_counts=True)
        rows = []
        shared = count[inverse] > 1
        for pack, places in _split(owner[shared]):
            rows.append((pack, _packed(np.unique(every[shared][places])), None, pack))
        # A shared key goes out once, without a pack, so that a common string stays small.
        target = np.full(len(found), -1)
        target[inverse] = np.where(shared, -1, owner)
        for part, places in _split(found >> np.uint64(32)):
            places = places[np.argsort(target[places], kind="stable")]  # runs of one pack compress well
            rows.append((part, found[places].astype(np.uint32).tobytes(), target[places].astype(np.int32).tobytes(), None))
        return _table(rows, schema).combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, packs, size = [], [], 0
        for batch in batches:
            for pack, text in zip(batch["pack"].to_pylist(), batch["text"]):
                own = _short(search.sample(search.units(text.as_py()))[1], parts)
                if search.keep_first:
                    own = np.unique(own)  # repeats within a document do not count
                if len(own):
                    keys.append(own)
                    packs.append(pack)
                    size += len(own)
                if size > 2_000_000:
                    yield from send(keys, packs)
                    keys, packs, size = [], [], 0
        if size:
            yield from send(keys, packs)

    return run, "part long, keys binary, packs binary, pack long"


def _shared_samples(group: pa.Table) -> pa.Table:
    """For one part of the fingerprint space: the keys found more than once, by pack; what a pack knows already passes."""
    sent, part = group.filter(pc.is_null(group["pack"])), group["part"][0].as_py()
    known_to = group.filter(pc.is_valid(group["pack"]))
    passed = [(pack, 0, 0, keys) for pack, keys in zip(known_to["pack"].to_pylist(), known_to["keys"].to_pylist())]
    keys = np.concatenate([np.zeros(0, np.uint32), *[np.frombuffer(k, np.uint32) for k in sent["keys"].to_pylist()]])
    packs = np.concatenate([np.zeros(0, np.int32), *[np.frombuffer(p, np.int32) for p in sent["packs"].to_pylist()]])
    found, inverse, count = np.unique(keys, return_inverse=True, return_counts=True)
    known = np.zeros(len(found), bool)
    known[inverse[packs < 0]] = True
    told = (packs >= 0) & (known | (count > 1))[inverse]
    whole = keys[told].astype(np.uint64) | np.uint64(part << 32)
    rows = [(pack, 0, 0, _packed(np.unique(whole[places]))) for pack, places in _split(packs[told])]
    return _table(passed + rows, pa.schema([("pack", pa.int64()), ("kind", pa.int64()), ("part", pa.int64()), ("keys", pa.binary())]))


def _pack_windows(search: Search, parts: int, docs: pa.Table, replies: pa.Table):
    """The candidate windows of one pack: per text its starts and fingerprints, and the ids."""
    told = [_unpacked(k) for k, kind in zip(replies["keys"].to_pylist(), replies["kind"].to_pylist()) if kind == 0]
    shared = _members(np.unique(np.concatenate([np.zeros(0, np.uint64), *told])))
    starts, keys, ids = [], [], []
    for number, text in zip(docs["id"].to_pylist(), docs["text"]):
        units = search.units(text.as_py())
        at, sampled = search.sample(units)
        hit = shared(_short(sampled, parts))
        own = np.zeros(0, np.int64)
        if hit.any() and not (number is None and search.keep_first):
            own = np.flatnonzero(search.candidates(units, at[hit]))
        starts.append(own)
        keys.append(search.windows(units, own) if len(own) else np.zeros(0, np.uint64))
        ids.append(0 if number is None else number)
    return starts, keys, np.array(ids, np.int64)


def _summary(search: Search, keys: list[np.ndarray], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct fingerprints of a pack in order, each with its smallest id, or whether it repeats within the pack."""
    every = np.concatenate([np.zeros(0, np.uint64), *keys])
    if not search.keep_first:
        found, count = np.unique(every, return_counts=True)
        return found, (count > 1).astype(np.int8)
    found, inverse = np.unique(every, return_inverse=True)
    value = np.full(len(found), np.iinfo(np.int64).max)
    np.minimum.at(value, inverse, np.repeat(ids, [len(k) for k in keys]))
    return found, value


def _offered(search: Search, parts: int):
    schema = pa.schema([("part", pa.int64()), ("pack", pa.int64()), ("keys", pa.binary()), ("first", pa.binary())])

    def run(docs: pa.Table, replies: pa.Table) -> pa.Table:
        _, keys, ids = _pack_windows(search, parts, docs, replies)
        found, value = _summary(search, keys, ids)
        pack = docs["pack"][0].as_py() if len(docs) else None
        rows = [(part, pack, _packed(found[p]), value[p].tobytes()) for part, p in _split(_part(found, parts))]
        return _table(rows, schema)

    return run, "part long, pack long, keys binary, first binary"


def _answered(keep_first: bool):
    """For one part of the fingerprint space, one bit for every key of every pack: does it repeat elsewhere?"""
    schema = pa.schema([("pack", pa.int64()), ("kind", pa.int64()), ("part", pa.int64()), ("keys", pa.binary())])

    def run(group: pa.Table) -> pa.Table:
        sent = [_unpacked(k) for k in group["keys"].to_pylist()]
        value = np.concatenate([np.frombuffer(f, np.int64 if keep_first else np.int8) for f in group["first"].to_pylist()])
        keys = np.concatenate(sent)
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])
        sizes = np.diff(np.r_[starts, len(keys)])
        if keep_first:
            repeats = value[order] > np.repeat(np.minimum.reduceat(value[order], starts), sizes)
        else:
            repeats = np.repeat((sizes > 1) | (np.maximum.reduceat(value[order], starts) > 0), sizes)
        answer = np.empty(len(keys), bool)
        answer[order] = repeats
        cuts = np.cumsum([len(s) for s in sent])[:-1]
        bits = [np.packbits(a).tobytes() for a in np.split(answer, cuts)]
        return _table([(p, 1, part, b) for p, part, b in zip(group["pack"].to_pylist(), group["part"].to_pylist(), bits)], schema)

    return run


def _finished(search: Search, parts: int, schema: pa.Schema):
    def run(docs: pa.Table, replies: pa.Table) -> pa.Table:
        starts, keys, ids = _pack_windows(search, parts, docs, replies)
        found, value = _summary(search, keys, ids)
        repeats = np.zeros(len(found), bool)
        answers = {p: k for p, k, kind in zip(*(replies[c].to_pylist() for c in ("part", "keys", "kind"))) if kind == 1}
        for part, places in _split(_part(found, parts)):
            repeats[places] = np.unpackbits(np.frombuffer(answers[part], np.uint8), count=len(places)).astype(bool)
        again = _members(found[repeats])
        rows = []
        for number, text, at, own, smallest in zip(docs["id"].to_pylist(), docs["text"], starts, keys, ids):
            hit = again(own)
            if search.keep_first and len(own):
                hit |= smallest > value[np.searchsorted(found, own)]
            rows.append((number, *search.result(text.as_py(), at[hit])))
        return _table(rows, schema)

    return run


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` units lie in a window of ``length`` from one of ``starts``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0


def search_repeats(docs: DataFrame, search: Search, id_col: str, text_col: str) -> DataFrame:
    """One row per row of ``docs``: its id as ``id``, and what ``search.result`` makes of its repeated windows."""
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = int(size // PACK_BYTES + 1)
    rows = rows.withColumn("pack", F.pmod(F.xxhash64("id", "text"), F.lit(parts)))
    sampled, schema = _sampled(search, parts)
    samples = rows.mapInArrow(sampled, schema)
    shared = cut_lineage(samples.groupBy("part").applyInArrow(_shared_samples, REPLY), "shared-samples")
    offered, schema = _offered(search, parts)
    offers = rows.groupBy("pack").cogroup(shared.groupBy("pack")).applyInArrow(offered, schema)
    answers = offers.groupBy("part").applyInArrow(_answered(search.keep_first), REPLY)
    fields = [("id", pa.int64())]
    for field in search.result_schema.split(", "):
        name, kind = field.split()
        fields.append((name, {"long": pa.int64(), "string": pa.string()}[kind]))
    finish = _finished(search, parts, pa.schema(fields))
    replies = shared.unionByName(answers)
    return rows.groupBy("pack").cogroup(replies.groupBy("pack")).applyInArrow(finish, f"id long, {search.result_schema}")
