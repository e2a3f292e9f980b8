"""Find documents that contain benchmark questions, also with other numbers, names or units.

Texts are reduced to templates in which numbers, units and names are typed placeholders.
Template windows of documents are hash-joined with those of the benchmark, and what fills
the placeholders is compared afterwards: a question asked with other values replaces each
value by the same other value throughout, a chance match does not.

A capital that opens a sentence may or may not open a name, so there are two templates of
each text: one keeps such words, the other replaces them like names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import broadcast_if_small
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

# Units that count as such after a number, as written in questions.
UNITS = (
    "mm cm m km in ft yd mi inches foot feet yards mile miles meter meters metre metres kilometers kilometres "
    "mg g kg oz lb lbs gram grams kilogram kilograms pound pounds ounce ounces ton tons "
    "ml l liter liters litre litres gallon gallons cup cups "
    "s sec secs second seconds min mins minute minutes h hr hrs hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros eur usd percent degree degrees mph kmh km/h"
)

# Placeholders. All are letters, so they survive the removal of punctuation; capitals
# cannot clash with text, which is lower-cased before they go in.
NUMBER, UNIT, NAME = "N", "U", "ǃ"

# Share of an item's values that must be answered consistently for an alignment to count.
MIN_AGREEMENT = 0.66

# Different words beside its values that a window needs to be matched as a template.
MIN_LITERALS = 2

# What windows on one diagonal share: ``offset`` is the distance between the two positions.
ALIGNMENT = ["text_hash", "item", "offset"]

# The places in the item that a window covers.
PLACES = "sequence(item_at, item_at + length - 1)"

PUNCTUATION = r"[^\s\p{L}\p{N}]++"


def _words(text: Column) -> Column:
    """The words of a lower-cased text without punctuation."""
    return F.filter(F.split(F.regexp_replace(text, PUNCTUATION, ""), r"\s"), lambda w: w != "")


def _template_words(text: Column, openers: bool = False) -> Column:
    """The words of ``text``, lower-cased, with typed placeholders for numbers, units and names.

    A capital opens a name; where a sentence, line or text begins, only with ``openers``.
    """
    before = r"(?<!\S.)" if openers else r"(?<=[\p{L}\p{N},;]\s.)"
    text = F.regexp_replace(text, rf"\p{{Lu}}{before}[^\s\d]*+(?!\S)", NAME)
    text = F.regexp_replace(F.lower(text), r"\d\S*+", NUMBER)
    units = "|".join(UNITS.split())
    return _words(F.regexp_replace(text, rf"{NUMBER}\s(?:{units})(?![\p{{L}}\p{{N}}])", f"{NUMBER} {UNIT}"))


def _raw_words(text: Column) -> Column:
    """The words that ``_template_words`` starts from, in the same order and number."""
    return _words(F.lower(text))


def _windows(rows: DataFrame, window: int, *keep: str) -> DataFrame:
    """One row per template window: its first word's position ``at`` (from 0) and 64-bit ``hash``.

    Hashes of twice the length come from two neighbouring ones; the last step overlaps them.
    """
    rows = rows.where(F.size("words") >= window).select(*keep, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    length = 1
    while length < window:
        step = min(length, window - length)
        size = F.greatest(F.size("hashes") - step, F.lit(0))
        paired = F.zip_with(F.slice("hashes", 1, size), F.slice("hashes", step + 1, size), lambda x, y: F.xxhash64(x, y))
        rows = rows.select(*keep, paired.alias("hashes"))
        length += step
    # A plain posexplode() lets the optimizer test the array's size first, which computes it twice.
    return rows.select(*keep, F.posexplode_outer("hashes").alias("at", "hash")).where("hash is not null")


def _asked_windows(items: DataFrame, lengths: list[int], window: int) -> DataFrame:
    """The windows to look for: ``item``, ``item_at``, ``length``, ``hash``, ``openers`` and ``exact``.

    A window with fewer than ``MIN_LITERALS`` different words beside its values would match
    any list of values, so it is looked for word by word instead (``exact``).
    """
    asked = None
    literals = F.size(F.array_distinct(F.filter(F.slice("words", F.col("at") + 1, F.col("length")), lambda w: ~w.isin(NUMBER, UNIT, NAME))))
    for length in lengths:
        whole = items if length == window else items.where(F.size("words") == length)
        for openers, words in ((False, "words"), (True, "opener_words")):
            part = _windows(whole.select("item", F.col(words).alias("words")), length, "item", "words")
            part = part.withColumns({"length": F.lit(length), "openers": F.lit(openers)}).withColumn("exact", literals < MIN_LITERALS).drop("words")
            if not openers:
                plain = _windows(whole.select("item", F.col("item_words").alias("words")), length, "item").withColumnRenamed("hash", "plain")
                part = part.join(plain, ["item", "at"]).withColumn("hash", F.when(F.col("exact"), F.col("plain")).otherwise(F.col("hash"))).drop("plain")
            else:
                part = part.where("not exact")
            asked = part if asked is None else asked.unionByName(part)
    # Where no sentence opens in a window, both templates give the same one.
    return asked.groupBy("item", F.col("at").alias("item_at"), "hash", "length").agg(F.min("openers").alias("openers"), F.max("exact").alias("exact"))


def _answers(aligned: DataFrame, items: DataFrame, rows: DataFrame) -> DataFrame:
    """Per alignment its ``agreement``, and the places in the item that are answered otherwise (``broken``) or by another value (``changed``).

    Only the words that answer a value leave their text, each as a row of its own.
    """
    kinds = F.explode(F.array(F.struct(F.lit(False).alias("openers"), F.col("words")), F.struct(F.lit(True).alias("openers"), F.col("opener_words").alias("words"))))
    slots = items.select("item", "item_words", kinds.alias("kind")).select("item", "item_words", "kind.openers", F.posexplode("kind.words").alias("place", "word"))
    slots = slots.where(F.col("word").isin(NUMBER, UNIT, NAME)).select("item", "openers", "place", F.expr("item_words[place]").alias("asked"))
    places = aligned.select(*ALIGNMENT, F.inline("windows")).select(*ALIGNMENT, "openers", F.explode(F.expr(PLACES)).alias("place"))
    # Most places hold no value; the join drops them before anything is shuffled.
    pairs = places.join(broadcast_if_small(slots), ["item", "openers", "place"]).drop("openers").distinct()
    pairs = cut_lineage(pairs.withColumn("pos", F.col("place") + F.col("offset")), "slots")

    matched = pairs.select("text_hash").distinct()
    texts = rows.join(broadcast_if_small(matched), "text_hash", "left_semi").dropDuplicates(["text_hash"])
    wanted = pairs.groupBy("text_hash").agg(F.collect_set("pos").alias("wanted"))
    given = texts.select("text_hash", _raw_words(F.col("text")).alias("words")).join(wanted, "text_hash")
    given = given.select("text_hash", F.explode(F.expr("transform(wanted, p -> struct(p as pos, words[p] as given))")).alias("at")).select("text_hash", "at.*")
    pairs = cut_lineage(pairs.join(given, ["text_hash", "pos"]).drop("pos"), "answers")

    # The answer an alignment gives most often to a value is the one its windows must keep to.
    counted = pairs.groupBy(*ALIGNMENT, "asked", "given").count()
    usual = counted.groupBy(*ALIGNMENT, "asked").agg(
        F.max_by("given", F.struct("count", "given")).alias("usual"), F.max("count").alias("agree"), F.sum("count").alias("all")
    )
    agreement = usual.groupBy(*ALIGNMENT).agg((F.sum("agree") / F.sum("all")).alias("agreement"))
    places = pairs.join(usual.drop("agree", "all"), [*ALIGNMENT, "asked"]).groupBy(*ALIGNMENT).agg(
        F.collect_set(F.expr("if(given != usual, place, null)")).alias("broken"), F.collect_set(F.expr("if(given != asked, place, null)")).alias("changed")
    )
    return agreement.join(places, ALIGNMENT)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 8,
    min_share: float = 0.5,
) -> DataFrame:
    """Documents that repeat a benchmark item: one row per document and item.

    A document matches an item where ``window`` consecutive template words agree; where an
    item has hardly any words beside its values, the values themselves must. Matches
    on one diagonal (the same distance between the two positions) form an alignment; a
    value of the item, such as a number, must be answered by one value throughout the
    alignment. Windows that break this do not count, and an alignment that mostly does
    counts for nothing. The pair is returned when the
    windows left cover at least ``min_share`` of the item's words. Returns the ids,
    ``n_windows`` (the windows left), ``share`` (of the item's words covered) and
    ``exact`` (no value differs).

    Defined cases: null or empty texts match nothing; an item shorter than a window is
    compared as a whole, if it has at least three words; a list of values, however long,
    matches only an item that lists the same ones; rows without id are left out;
    of rows that repeat an id, the document that covers most of the item counts, and one
    of the items; an empty table on either side
    gives an empty result; further columns play no part. Only the benchmark may be
    broadcast, and only if its counted size allows it.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("id is not null and text is not null")
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    items = benchmark.select(F.col(f"`{item_col}`").alias("item"), F.col(f"`{item_text_col}`").alias("item_text"))
    items = items.where("item is not null and item_text is not null").dropDuplicates(["item"])
    items = items.select(
        "item",
        _template_words(F.col("item_text")).alias("words"),
        _template_words(F.col("item_text"), openers=True).alias("opener_words"),
        _raw_words(F.col("item_text")).alias("item_words"),
    )
    items = cut_lineage(items.where(F.size("words") >= 3), "benchmark-templates")
    short = [r[0] for r in items.where(F.size("words") < window).select(F.size("words")).distinct().collect()]
    lengths = [window, *sorted(short)]
    asked = cut_lineage(_asked_windows(items, lengths, window), "benchmark-windows")

    readings = [_template_words(F.col("text")), _template_words(F.col("text"), openers=True)]
    if not asked.where("exact").isEmpty():
        readings.append(_raw_words(F.col("text")))
    templates = rows.select("id", "text_hash", F.explode_outer(F.array_distinct(F.array(*readings))).alias("words"))
    found = None
    for length in lengths:
        own = broadcast_if_small(asked.where(F.col("length") == length).drop("exact"))
        part = _windows(templates, length, "id", "text_hash").join(own, "hash").drop("hash")
        found = part if found is None else found.unionByName(part)
    found = cut_lineage(found, "template-matches")

    # Copies of a text are judged once. An alignment has at most a few windows per word of its item.
    windows = F.collect_set(F.struct("item_at", "length", "openers")).alias("windows")
    aligned = found.withColumn("offset", F.col("at") - F.col("item_at")).groupBy(*ALIGNMENT).agg(windows)
    aligned = cut_lineage(aligned, "alignments")
    steady = aligned.join(_answers(aligned, items, rows), ALIGNMENT, "left")
    steady = steady.select(*ALIGNMENT, "agreement", "broken", "changed", F.inline("windows")).withColumn("places", F.expr(PLACES))
    steady = steady.where(f"agreement is null or (agreement >= {MIN_AGREEMENT} and not arrays_overlap(places, broken))")

    def n_covered(places: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_set(places))))

    same = F.expr("if(agreement is null or not arrays_overlap(places, changed), places, null)")
    covered = steady.groupBy("text_hash", "item").agg(
        F.size(F.collect_set("item_at")).cast("long").alias("n_windows"),
        n_covered(F.col("places")).alias("covered"),
        # An item that resembles itself also matches a copy shifted, with other values.
        (n_covered(same) == n_covered(F.col("places"))).alias("exact"),
    )
    covered = covered.join(broadcast_if_small(items.select("item", F.size("words").alias("n_words"))), "item")
    covered = covered.withColumn("share", F.col("covered") / F.col("n_words")).where(F.col("share") >= min_share)
    named = found.select("id", "text_hash").distinct().join(covered, "text_hash")
    best = named.groupBy("id", "item").agg(F.max(F.struct("share", "exact", "n_windows")).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.n_windows", "best.share", "best.exact")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark item; every row is judged by its text."""
    text_hash = F.xxhash64(f"`{text_col}`")
    texts = docs.select(text_hash.alias("leaked"), F.col(f"`{text_col}`").alias("text"))
    leaks = cut_lineage(find_leaks(texts, benchmark, id_col="leaked", **options).select("leaked").distinct(), "leaks")
    return docs.join(broadcast_if_small(leaks), text_hash == leaks["leaked"], "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item and how much of it."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
