"""Shared-line removal against a plain statement of its rule."""

import random
from collections import defaultdict

from quarry.llm.linededup import drop_shared_lines
from tests.llm.helpers import WHITE, documents


def plain(rows):
    """What the rule says, on lists: {(id, text): (lines, dropped, kept text)}."""

    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(WHITE))

    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            if i is not None and len(key(line)) >= 20:
                holders[key(line)].add(i)
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if i is None or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def result(df):
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in df.collect()), key=str)


def test_matches_plain_rule(spark):
    rng = random.Random(3)
    pool = [f"line number {k} of the shared pool É" for k in range(12)] + ["short", "", "  "]
    rows = []
    for i in range(60):
        lines = [rng.choice(pool) for _ in range(rng.randrange(0, 9))]
        lines = [rng.choice([x, x.upper().replace("É", "É"), f"\t{x} \r"]) for x in lines]
        rows.append((i, "\n".join([*lines, f"a line only document {i} holds"])))
    rows += [(100, None), (101, ""), (102, "\n"), (None, "line number 1 of the shared pool É"), rows[5]]
    rows.append((103, "\n".join(pool[:3] * 400)))
    assert result(drop_shared_lines(documents(spark, rows))) == plain(rows)
    assert result(drop_shared_lines(documents(spark, rows), batches=1)) == plain(rows)


def test_clashing_columns_and_empty_table(spark):
    text = "a line that several documents share"
    df = drop_shared_lines(documents(spark, [(i, text) for i in range(4)], extra=True))
    assert result(df) == [(0, 1, 1, ""), (1, 1, 1, ""), (2, 1, 1, ""), (3, 1, 0, text)]
    assert df.first()["pos"] == "x"
    assert drop_shared_lines(documents(spark, [])).count() == 0
