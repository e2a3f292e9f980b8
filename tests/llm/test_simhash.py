"""Fingerprint groups against all pairs compared one by one."""

import random

import xxhash

from quarry.llm import simhash
from quarry.llm.components import connected_components
from tests.llm.helpers import documents


def plain_print(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """{id: smallest id reachable} for a list of (id, fingerprint)."""
    root = {i: i for i, _ in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in prints:
        for j, b in prints:
            if i < j and (a ^ b).bit_count() <= 3:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i, _ in prints}


def rows():
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    out = []
    for i in range(40):
        base = [rng.choice(words) for _ in range(rng.choice([1, 2, 3, 80, 200]))]
        for _ in range(rng.randrange(1, 6)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append((len(out), " ".join(copy)))
    return [*out, (900, None), (901, ""), (902, " \n"), (903, "É w1 W2\x1cx"), (904, "é w1 W2\x1cx")]


def test_groups_match_all_pairs(spark):
    data = rows()
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.group_near_duplicates(documents(spark, data)).collect()}
    prints = [(i, plain_print(t)) for i, t in data]
    groups = plain_groups(prints)
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in prints}
    kept = simhash.keep_one_per_group(documents(spark, data, extra=True))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_crowded_halves_are_divided(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_LIMIT", 16)
    rng = random.Random(7)
    low = {sum(1 << b for b in rng.sample(range(14), rng.randrange(0, 6))) for _ in range(300)}
    prints = sorted({(9 << 40) | v for v in low} | {rng.getrandbits(62) for _ in range(50)})
    df = spark.createDataFrame([(p,) for p in prints], "fp long")
    found = connected_components(simhash.near_fingerprints(df), "a", "b").collect()
    groups = plain_groups([(p, p) for p in prints])
    got = {r.node: r.root for r in found}
    assert {p: got.get(p, p) for p in prints} == groups


def test_odd_tables(spark):
    assert simhash.group_near_duplicates(documents(spark, [])).count() == 0
    twice = simhash.group_near_duplicates(documents(spark, [(1, "a b c d"), (1, "a b c d"), (None, "z y x")])).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in twice) == [("1", "1"), ("1", "1"), ("None", "None")]


def test_one_row_stays_of_repeated_or_missing_ids(spark):
    long = " ".join(f"w{k}" for k in range(300))
    data = [(1, "a b c d"), (1, "a b c d"), (1, long), (1, long.upper()), (None, "z y x"), (None, "z y x"), (None, "Z y x"), (None, "a b c d"), (2, "q r s")]
    kept = simhash.keep_one_per_group(documents(spark, data, extra=True)).collect()
    assert sorted((str(r.doc_id), r.text.lower()) for r in kept) == [("1", "a b c d"), ("1", long), ("2", "q r s"), ("None", "z y x")]


def test_chain_of_links_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(1, 201)}, 501: 500}
