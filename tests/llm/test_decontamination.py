"""Planted benchmark questions, copied and re-parameterised, among clean texts."""

import random
import re

from quarry.llm.decontamination import drop_leaks, find_leaks
from tests.llm.helpers import documents

ITEM = "A train leaves the station at 9 and travels 120 km in 3 hours before it meets Anna near the bridge. How fast does it go if 120 km took longer?"
OTHER = "What is the capital of the country that lies between two seas and has five large rivers in it?"


def table(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def pairs(df):
    return sorted((r.doc_id, r.item_id, r.exact) for r in df.collect())


def test_copies_and_changed_values_are_found(spark):
    rng = random.Random(4)
    prose = [" ".join(rng.choice("the a of train river sea large it 12 km Anna has".split()) for _ in range(80)) for _ in range(30)]
    changed = ITEM.replace("120", "75").replace("Anna", "Otto").replace("9", "11").replace("km", "miles")
    # One value answered by two different ones: the same words, but not the same question.
    mixed = "they said it travels 55 km in 3 hours before it meets; and if 99 km took longer then how"
    rows = list(enumerate(prose))
    rows += [(100, f"{prose[0]} {ITEM} {prose[1]}"), (101, f"{prose[2]}\n{changed}\nend")]
    rows += [(102, mixed), (103, None), (104, ""), (105, OTHER.lower()), (None, ITEM), (100, f"{prose[0]} {ITEM} {prose[1]}")]
    items = table(spark, [(1, ITEM), (2, OTHER), (3, None), (4, ""), (None, ITEM)])
    found = find_leaks(documents(spark, rows, extra=True), items)
    assert pairs(found) == [(100, 1, True), (101, 1, False), (105, 2, True)]
    left = drop_leaks(documents(spark, rows), items)
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(str(i) for i, _ in rows if i not in (100, 101, 105, None))


def test_slots_must_agree(spark):
    item = "add 5 to 7 and then take 5 from the sum of 7 and 5 again"
    same = item.replace("5", "8")
    broken = "add 1 to 2 and then take 3 from the sum of 4 and 6 again"
    docs = documents(spark, [(1, item), (2, same), (3, broken)])
    assert pairs(find_leaks(docs, table(spark, [(1, item)]))) == [(1, 1, True), (2, 1, False)]


def test_names_that_open_sentences(spark):
    item = "Tom has 5 apples. Anna has 3 apples. Ben has 4 apples. How many apples are there?"
    other = "Otto has 9 apples. Eva has 2 apples. Max has 6 apples. How many apples are there?"
    mixed = "Otto has 9 pears. Eva had some apples. Max sold 6 plums. How many people are there?"
    docs = documents(spark, [(1, item), (2, other), (3, mixed), (4, item.lower())])
    assert pairs(find_leaks(docs, table(spark, [(1, item)]))) == [(1, 1, True), (2, 1, False), (4, 1, True)]


def test_lists_of_numbers_match_only_the_same_numbers(spark):
    rng = random.Random(8)
    asked = " ".join(str(rng.randrange(100)) for _ in range(40))
    item = f"Sort these numbers: {asked}"
    table_text = "\n".join(" ".join(str(rng.randrange(100)) for _ in range(10)) for _ in range(10_000))
    docs = documents(spark, [(1, " ".join(map(str, range(300)))), (2, table_text), (3, f"{table_text}\n{asked} end"), (4, "7 of 9 " * 500)])
    assert pairs(find_leaks(docs, table(spark, [(1, item)]))) == [(3, 1, True)]


def test_regular_text_is_judged_by_its_values(spark):
    """A long table whose rows all read like the question, with values of their own."""
    rng = random.Random(9)

    def row() -> str:
        return f"row {rng.randrange(1000)} holds value {rng.randrange(1000)} today;"

    item = " ".join(row() for _ in range(8))
    long = " ".join(row() for _ in range(5_000))
    found = find_leaks(documents(spark, [(1, long), (2, f"{long} {item}")]), table(spark, [(1, item)]))
    assert (2, 1, True) in pairs(found)


def test_rows_are_dropped_by_their_text(spark):
    docs = documents(spark, [(None, ITEM), (None, "a clean text"), (7, ITEM), (7, "another clean text"), (8, None)])
    left = drop_leaks(docs, table(spark, [(1, ITEM)]))
    assert sorted(str(r.text) for r in left.collect()) == ["None", "a clean text", "another clean text"]


def test_short_items_and_empty_tables(spark):
    docs = documents(spark, [(1, "well, who wrote Faust then"), (2, "who wrote it")])
    items = table(spark, [(1, "Who wrote Faust?"), (2, "Why?")])
    assert [i for i, *_ in pairs(find_leaks(docs, items))] == [1]
    assert find_leaks(documents(spark, []), items).count() == 0
    assert find_leaks(docs, table(spark, [])).count() == 0


def test_copies_and_repeated_ids_count_once(spark):
    """Many copies of a text, one id for two texts, and an item that resembles itself."""
    item = "take 5 from the bowl and take 7 from the bowl and take 5 from the bowl again"
    rows = [(i, item) for i in range(20)] + [(3, item), (3, f"now {item.replace('5', '6')}"), (4, None), (None, item)]
    found = {r.doc_id: (r.item_id, r.n_windows, r.share, r.exact) for r in find_leaks(documents(spark, rows), table(spark, [(1, item), (1, item)])).collect()}
    assert found == {i: (1, 11, 1.0, True) for i in range(20)}


def test_windows_of_an_alignment_stay_together(spark):
    """Matches are dealt out by text and item, so what is shuffled grows with the alignments, not with their windows."""
    found = find_leaks(documents(spark, [(1, ITEM)]), table(spark, [(1, ITEM)]))
    dealt = re.findall(r"hashpartitioning\((.*)", found._jdf.queryExecution().executedPlan().toString())
    assert dealt and not [keys for keys in dealt if "item_at" in keys]
