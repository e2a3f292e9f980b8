"""Repeated passages and byte strings against plain statements of the rules."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from quarry.llm import repeats
from quarry.llm.substrings import remove_repeated_passages
from quarry.llm.suffixes import difference_cover, remove_repeated_bytes
from tests.llm.helpers import documents


def rows():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["é"]
    shared = [[rng.choice(words) for _ in range(n)] for n in (5, 12, 13, 14, 20, 45, 60)]
    out = []
    for i in range(70):
        text = []
        for _ in range(rng.randrange(0, 5)):
            text += rng.choice(shared) if rng.random() < 0.6 else [rng.choice(words) for _ in range(rng.randrange(1, 30))]
        out.append((i, rng.choice([" ", "\n", "  "]).join(text)))
    return [*out, (90, None), (91, ""), (None, " ".join(shared[6])), (5, out[5][1]), (92, "ab" * 300), (93, "x " * 40)]


def plain_passages(data, window=13):
    first = {}
    texts = [(i, (t or "").encode().split()) for i, t in data]
    for i, w in texts:
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            if i is not None:
                first[key] = min(first.get(key, i), i)
    out = []
    for i, w in texts:
        gone = set()
        for k in range(len(w) - window + 1):
            if i is not None and first[tuple(w[k : k + window])] < i:
                gone |= set(range(k, k + window))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def plain_bytes(data, length):
    texts = [(i, (t or "").encode()) for i, t in data]
    count = Counter(b[k : k + length] for _, b in texts for k in range(len(b) - length + 1))
    out = []
    for i, b in texts:
        gone = set()
        for k in range(len(b) - length + 1):
            if count[b[k : k + length]] > 1:
                gone |= set(range(k, k + length))
        spans = sum(k - 1 not in gone for k in gone)
        out.append((i, len(b), len(gone), spans, hashlib.sha256(bytes(x for k, x in enumerate(b) if k not in gone)).hexdigest()))
    return sorted(out, key=str)


def test_passages_and_bytes(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PACK_BYTES", 3000)
    data = rows()
    got = remove_repeated_passages(documents(spark, data, extra=True)).collect()
    assert sorted(map(tuple, got), key=str) == plain_passages(data)
    got = remove_repeated_bytes(documents(spark, data), length=40).collect()
    assert sorted(map(tuple, got), key=str) == plain_bytes(data, 40)
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_difference_cover():
    for period in (2, 7, 133):
        cover = difference_cover(period).tolist()
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
        assert len(cover) <= 1 + 2 * period**0.5


def test_shared_samples_are_sent_in_few_bytes():
    keys = np.random.default_rng(3).integers(0, 2**32, 200_000, np.uint64).astype(np.uint32)
    packs = np.repeat(np.arange(2, dtype=np.int32), len(keys))
    schema = pa.schema([("part", pa.int64()), ("keys", pa.binary()), ("packs", pa.binary()), ("pack", pa.int64())])
    group = repeats._table([(5, np.r_[keys, keys].tobytes(), packs.tobytes(), None)], schema)
    replies = repeats._shared_samples(group)["keys"].to_pylist()
    assert sum(len(pa.compress(r, codec="lz4", asbytes=True)) for r in replies) < 4 * 2 * len(keys)
    assert all((repeats._unpacked(r) == np.unique(keys) + np.uint64(5 << 32)).all() for r in replies)
