"""Groups of overlapping shingle sets against all pairs compared one by one."""

import random

import pytest

from quarry.llm import overlap
from tests.llm.helpers import documents


def plain_set(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(rows):
    sets, root = [plain_set(t) for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[find(i)] = min(key, least.get(find(i), key))
    return sorted((key, len(sets[i]), least[find(i)]) for i, (key, _) in enumerate(rows))


def rows(seed, sizes, passage=0):
    """Texts with copies that differ in a few words; many also hold the same passage."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    common = [f"c{k}" for k in range(passage)]
    out = []
    for _ in range(60):
        base = [rng.choice(words) for _ in range(rng.choice(sizes))]
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            if rng.random() < 0.4:
                copy = copy[: len(copy) - rng.randrange(1 + len(copy) // 4)]
            if passage and rng.random() < 0.7:
                at = rng.randrange(len(copy) + 1)
                copy[at:at] = common
            out.append((len(out), " ".join(copy)))
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("seed, sizes, passage", [(1, [1, 2, 4, 5, 6, 7, 8, 9, 10, 13], 0), (2, [15, 30, 31, 36, 70, 140], 30), (3, [200, 500, 900], 60)])
def test_groups_match_all_pairs(spark, seed, sizes, passage):
    data = rows(seed, sizes, passage)
    got = overlap.group_overlapping(documents(spark, data, extra=True)).collect()
    assert sorted(map(tuple, got)) == plain_groups(data)


def test_large_group_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(overlap, "GROUP_LIMIT", 90)
    rng = random.Random(9)
    base = [f"w{k}" for k in range(60)]
    data = []
    for i in range(400):
        copy = list(base)
        for _ in range(rng.randrange(0, 7)):
            copy[rng.randrange(60)] = f"x{rng.randrange(1000)}"
        data.append((i, " ".join(copy)))
    assert sorted(map(tuple, overlap.group_overlapping(documents(spark, data)).collect())) == plain_groups(data)


def test_odd_rows(spark):
    data = [(1, None), (2, ""), (3, " \n"), (4, "A b"), (5, "a\tB"), (6, "a b c"), (7, "x y z u v w"), (7, "x y z u v w"), (None, "q r"), (None, "q R"), (9, None)]
    got = sorted(tuple(map(str, r)) for r in overlap.group_overlapping(documents(spark, data)).collect())
    assert got == sorted([
        ("1", "0", "1"), ("2", "0", "2"), ("3", "0", "3"), ("4", "1", "4"), ("5", "1", "4"), ("6", "1", "6"),
        ("7", "2", "7"), ("7", "2", "7"), ("None", "1", "None"), ("None", "1", "None"), ("9", "0", "9"),
    ])
    assert overlap.group_overlapping(documents(spark, [])).count() == 0
