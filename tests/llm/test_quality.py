"""Text signals against a plain statement, and host verdicts on hosts that clearly differ."""

import random
import re

from quarry.llm.quality import judge_documents, text_signals
from tests.llm.helpers import documents


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = (text or "").split("\n")
    repeats = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(inside)


def test_signals():
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice(["a ", "b ", "É#", "\n", "c d e f g ", "\x85", "\t", "|x|\n"]) for _ in range(rng.randrange(60)))
        assert text_signals(text) == plain(text)
    assert text_signals(None) == (0, 0, 0, 0, 0)


def test_host_verdicts(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(h * 1000 + i, "too short" if i % 10 < bad else good, "en", f"h{h}", 0) for h, bad in ((1, 9), (2, 1), (3, 0), (4, 1)) for i in range(100)]
    # One bad document of a new host does not condemn the host.
    rows += [(9000, "too short", "en", "new", 0), (9001, good, "en", "new", 0), (9002, good, "en", None, 0), (None, None, "en", "h2", 0)]
    got = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")).collect()
    assert len(got) == len(rows)
    assert {r.doc_id // 1000 for r in got if r.doc_id and r.host_failed} == {1}
    assert all(r.kept == (not r.base_failed and not r.host_failed) for r in got)
    assert {r.doc_id for r in got if r.kept} >= {9001, 9002}
    assert judge_documents(documents(spark, [])).count() == 0
    assert judge_documents(documents(spark, [(1, good)], extra=True)).first()["kept"]


def test_symbols_and_repeated_lines(spark):
    words = [f"word{i}" for i in range(40)]
    clean = " ".join(words)
    marked = " ".join(w + "###" for w in words)
    some = clean + " " + "#" * 16  # 7% symbols: within the limit, unless the host has many beyond it
    lines = "\n".join(f"{w}\nagain" for w in words[:10])
    rows = [(h * 1000 + i, marked if i % 10 < bad else clean, "en", f"h{h}", 0) for h, bad in ((1, 0), (2, 4), (3, 9)) for i in range(100)]
    rows += [(1500, marked, "en", "h1", 0), (1501, some, "en", "h1", 0), (2501, some, "en", "h2", 0), (1502, lines, "en", "h1", 0), (5000, marked, "en", None, 0)]
    got = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")).collect()
    kept = {r.doc_id for r in got if r.kept}
    # h3 fails as a whole, by its symbols alone.
    assert kept == {i for i, text, *_ in rows if text == clean and i < 3000} | {1501}
    assert {r.doc_id // 1000 for r in got if r.host_failed} == {3}
    assert not any(r.base_failed for r in got)
