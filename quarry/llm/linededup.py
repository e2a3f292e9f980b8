"""Remove lines that many documents share, keeping each in one document.

The keys of all lines seen so far live in sorted runs on shared storage. Documents arrive
in batches, newest (largest id) first. A batch is merge-joined with the runs: keys they do
not hold form a new run, so every key lies in exactly one run, together with its newest
document; keys they do hold only add to the key's document count. When a level has
gathered enough runs, they are merged into one run of the next level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import WHITE_SPACE, ascii_lower, broadcast_if_small, carried, unpacked
from quarry.session import cut_lineage, new_work_dir
from quarry.sources.tables import read_table

KEY = ["h1", "h2"]

# Bits of the filter that tells most documents that lose no line, in rows of as many bits as Spark's bitmaps hold.
FILTER_BITS = 2**24
BITMAP_BITS = 32768


class LineRuns:
    """Levelled, sorted runs of line keys: ``h1``, ``h2``, the newest document and the document count."""

    def __init__(self, spark: SparkSession, merge_at: int = 2):
        self.spark = spark
        self.merge_at = merge_at
        self.levels: list[list[DataFrame]] = [[]]
        self.repeats: list[DataFrame] = []

    def _union(self, parts: list[DataFrame]) -> DataFrame:
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.unionByName(part)
        return whole

    def add(self, keys: DataFrame) -> None:
        """Take in one batch: its keys must be unique and its documents older than all before."""
        runs = [run for level in self.levels for run in level]
        if runs:
            held = self._union(runs).select(*KEY, F.lit(True).alias("held"))
            keys = keys.join(held.hint("merge"), KEY, "left").withColumn("held", F.coalesce("held", F.lit(False)))
        else:
            keys = keys.withColumn("held", F.lit(False))
        path = new_work_dir(self.spark, "line-run")
        keys.sortWithinPartitions(*KEY).write.partitionBy("held").parquet(path)
        # A declared schema also reads a run whose batch had no key of one kind.
        batch = self.spark.read.schema(keys.schema).parquet(path)
        self.levels[0].append(batch.where("not held").drop("held"))
        self.repeats.append(batch.where("held").drop("held"))
        self._merge()

    def _merge(self) -> None:
        for depth, level in enumerate(self.levels):
            if len(level) >= self.merge_at:
                merged = self._union(level).repartition(*KEY).sortWithinPartitions(*KEY)
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(cut_lineage(merged, "line-run"))
                level.clear()

    def counts(self) -> DataFrame:
        """Per key its newest document (``keeper``) and the number of documents that hold it."""
        parts = [run for level in self.levels for run in level] + self.repeats
        return self._union(parts).groupBy(*KEY).agg(F.max("keeper").alias("keeper"), F.sum("n_docs").alias("n_docs"))


def _line_table(rows: DataFrame, min_chars: int) -> DataFrame:
    """One row per line long enough to be compared: document, text, position and 128-bit key."""
    lines = F.split(ascii_lower(F.coalesce("text", F.lit(""))), "\n", -1)
    key = F.btrim("line", F.lit(WHITE_SPACE))
    # split() never gives an empty array; a plain posexplode() would test that and split twice.
    return (
        rows.where("id is not null")
        .select("id", F.xxhash64("text").alias("text_key"), F.posexplode_outer(lines).alias("pos", "line"))
        .select("id", "text_key", "pos", key.alias("line"))
        .where(F.char_length("line") >= min_chars)
        # Two hashes with independent seeds, since 64 bits collide among trillions of lines.
        .select("id", "text_key", "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit("line"), "line").alias("h2"))
    )


def _with_flags(rows: DataFrame, flags: DataFrame) -> DataFrame:
    """``rows`` with their dropped positions (``blocks``); only texts that may lose a line are shuffled.

    A bitmap of fixed size, marked at the hashes of the ids in ``flags``, is sent to every
    task. A row whose bit is not set has no flags; the others are joined with them.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bucket, bit = F.floor(place / BITMAP_BITS).cast("int"), place % BITMAP_BITS
    marks = flags.select(bucket.alias("bucket"), bit.alias("bit")).groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("marks"))
    looked = rows.withColumn("bucket", bucket).join(F.broadcast(cut_lineage(marks, "line-filter")), "bucket", "left").drop("bucket")
    byte = F.conv(F.hex(F.substring("marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    looked = looked.withColumn("marked", marked).drop("marks")
    clean = looked.where("not marked").withColumn("blocks", F.lit(None).cast(flags.schema["blocks"].dataType))
    changed = looked.where("marked").join(flags.hint("merge"), ["id", "text_key"], "left")
    return changed.unionByName(clean).drop("marked")


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 20,
    min_docs: int = 3,
    batches: int = 4,
) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold, except in the newest of them.

    Lines are split at line feeds and compared without surrounding white space and with
    A-Z lower-cased; only keys of at least ``min_chars`` characters count. The document
    with the largest id keeps all its lines with the key. Adds ``n_lines`` (before) and
    ``n_dropped``; all other columns stay.

    Defined cases: a null text counts as empty and comes back empty, with one empty line;
    a row without id keeps its text and counts for no line; rows that repeat an id count
    as one document; an empty table gives an empty result; a column named like a result
    is replaced. ``batches`` sets how many parts of about equal size take turns at the
    runs; it does not change the result.
    """
    rows = carried(docs, id=id_col, text=text_col)
    lines = cut_lineage(_line_table(rows, min_chars), "lines")
    shares = [i / batches for i in range(1, batches)]
    cuts = lines.agg(F.percentile_approx("id", shares)).first()[0] if shares else None
    runs = LineRuns(docs.sparkSession)
    upper = None
    for lower in [*sorted(set(cuts or []), reverse=True), None]:
        batch = lines
        if upper is not None:
            batch = batch.where(F.col("id") < upper)
        if lower is not None:
            batch = batch.where(F.col("id") >= lower)
        held = batch.select(*KEY, "id").distinct().groupBy(*KEY)
        runs.add(held.agg(F.max("id").alias("keeper"), F.count("*").alias("n_docs")))
        upper = lower
    shared = cut_lineage(runs.counts().where(F.col("n_docs") >= min_docs).select(*KEY, "keeper"), "shared-lines")

    # The dropped positions of a document, 64 to a word, so that testing a line is one lookup.
    block = F.expr("cast(pos div 64 as int)")
    flags = (
        lines.join(broadcast_if_small(shared), KEY)
        .where("id != keeper")
        .groupBy("id", "text_key", block.alias("block"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(pos % 64 as int)))").alias("bits"))
        .groupBy("id", "text_key")
        .agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("blocks"))
    )
    flags = cut_lineage(flags, "dropped-lines")
    joined = (
        _with_flags(rows.withColumn("text_key", F.xxhash64("text")), flags)
        .withColumn("lines", F.split(F.coalesce("text", F.lit("")), "\n", -1))
        .withColumn(
            "words",
            F.expr("transform(sequence(0, cast(size(lines) div 64 as int)), b -> coalesce(blocks[b], 0L))"),
        )
    )
    kept = F.expr("filter(lines, (l, i) -> getbit(words[cast(i div 64 as int)], i % 64) = 0)")
    return unpacked(
        joined.withColumn("kept", F.when(F.col("blocks").isNotNull(), kept)),
        **{
            text_col: F.coalesce(F.array_join("kept", "\n"), "text", F.lit("")),
            "n_lines": F.size("lines").cast("long"),
            "n_dropped": F.coalesce(F.size("lines") - F.when(F.col("kept").isNotNull(), F.size("kept")), F.lit(0)).cast("long"),
        },
    )


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its line count, the lines dropped as shared, and a digest of the text that stays."""
    kept = drop_shared_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def without_shared_lines(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars", **options) -> DataFrame:
    """``docs`` with its own columns only: the text that stays, and its length in ``length_col``."""
    kept = drop_shared_lines(docs, text_col=text_col, **options)
    size = F.char_length(text_col).cast(docs.schema[length_col].dataType)
    return kept.withColumn(length_col, size).select(*[F.col(f"`{c}`") for c in docs.columns])
