"""Streaming retrieval: answer arriving query texts from a fixed TF-IDF index, and keep an
index current as corpus lines arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from quarry.operators import retrieval, text
from quarry.plans.text import INDEX_SIZE, build_index
from quarry.session import new_work_dir
from quarry.sources.lines import LINE_SCHEMA, QUERY_SCHEMA, read_lines
from quarry.sources.sinks import write_table
from quarry.streaming.runner import (
    new_version,
    read_batches,
    record_version,
    run_available,
    stream_table,
    write_batch,
    written_versions,
)

ANSWER_SCHEMA = StructType(
    [
        StructField("query_id", LongType()),
        StructField("rank", IntegerType()),
        StructField("category", StringType()),
        StructField("votes", LongType()),
    ]
)


@dataclass
class StoredIndex:
    vocab: DataFrame
    idf: DataFrame
    tfidf: DataFrame
    links: DataFrame
    first_ids: list[str]


# Vocabulary positions per folder of the stored postings.
POSITIONS_PER_BLOCK = 50


def posting_block(pos: Column) -> Column:
    """The folder that holds the postings of a vocabulary position."""
    return F.floor(pos / POSITIONS_PER_BLOCK).cast("int")


def store_index(spark: SparkSession, folder: str, out: str, k: int = 10) -> StoredIndex:
    """The index below ``out``, built from ``doc_lines`` and ``category_lines`` if there is none yet.

    A stream that goes on after a stop thus answers from the same corpus as before.

    The postings lie in one folder per block of positions, so a batch of queries lists
    and reads only the blocks of its own words. They are dealt to writers by ranges of
    (pos, doc_id), which spreads a very common word over several files.
    """
    names = ("vocab", "idf", "tfidf", "links")
    stored = written_versions(spark, f"{out}/index")
    root = stored[0] if stored else new_version(f"{out}/index", 0)
    if not stored:
        index = build_index(spark, folder)
        links = text.parse_category_links(read_lines(spark, folder, "category_lines"))
        postings = index.tfidf.withColumn("block", posting_block(F.col("pos")))
        postings = postings.repartitionByRange("pos", "doc_id").sortWithinPartitions("block", "pos", "doc_id")
        write_table(postings, f"{root}/tfidf", partition_by=["block"])
        for name, df in (("vocab", index.vocab), ("idf", index.idf), ("links", links)):
            write_table(df, f"{root}/{name}")
        record_version(spark, f"{out}/index", root)
    read = {n: spark.read.parquet(f"{root}/{n}") for n in names}
    first_ids = retrieval.first_eligible_ids(read["tfidf"], k)
    return StoredIndex(read["vocab"], read["idf"], read["tfidf"], read["links"], first_ids)


def write_answers(queries: DataFrame, index: StoredIndex, path: str, batch_id: int, k: int = 10) -> None:
    """Answer one batch of queries against a stored index and write the answers for ``batch_id``.

    Only the blocks that hold postings of the batch's own vocabulary positions are read
    (a filter on the partition column); the set is bounded by the vocabulary size. The batch's
    query vectors and neighbours are kept in memory for the duration of the batch only,
    so a long-running stream leaves no per-batch tables behind.
    """
    qv = retrieval.vectorize_queries(queries, index.vocab, index.idf).persist()
    near = None
    try:
        positions = [r.pos for r in qv.select("pos").distinct().collect()]
        blocks = sorted({pos // POSITIONS_PER_BLOCK for pos in positions})
        postings = index.tfidf.filter(F.col("block").isin(blocks) & F.col("pos").isin(positions)).drop("block")
        near = retrieval.nearest_documents(qv, postings, k, index.first_ids).persist()
        votes = retrieval.category_votes(retrieval.neighbor_categories(near, index.links))
        write_batch(retrieval.predict_categories(votes, k), path, batch_id)
    finally:
        if near is not None:
            near.unpersist()
        qv.unpersist()


def query_stream_answers(queries: DataFrame, index: StoredIndex, out: str) -> None:
    """Answer every micro-batch of queries; a replayed batch is answered once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_answers(batch, index, f"{out}/answers", batch_id)

    run_available(queries.writeStream.foreachBatch(write), f"{out}/checkpoint")


def streaming_query_categories(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build the index unless ``out_dir`` holds one, then answer ``query_texts`` as a stream; returns all answers."""
    out = out_dir or new_work_dir(spark, "streaming_query_categories")
    index = store_index(spark, folder, out)
    query_stream_answers(stream_table(spark, folder, "query_texts", QUERY_SCHEMA), index, out)
    return read_batches(spark, f"{out}/answers", schema=ANSWER_SCHEMA)


def index_line_stream(lines: DataFrame, out: str) -> None:
    """Record arriving corpus lines as per-document word counts and line counts, per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        docs = text.parse_documents(batch)
        write_batch(text.doc_word_counts(docs), f"{out}/terms", batch_id)
        # Every arriving id, also those without words, so that a replaced text is known to be gone.
        write_batch(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_lines")), f"{out}/ids", batch_id)
        write_batch(batch.agg(F.count(F.lit(1)).alias("n_lines")), f"{out}/lines", batch_id)

    run_available(lines.writeStream.foreachBatch(write), f"{out}/checkpoint")


def newest_batches(spark: SparkSession, out: str) -> DataFrame:
    """The newest batch that contained each document id."""
    return read_batches(spark, f"{out}/ids").groupBy("doc_id").agg(F.max("batch_id").alias("batch_id"))


def current_terms(spark: SparkSession, out: str, mode: str = "merge") -> DataFrame:
    """Per-document word counts of the corpus as it stands.

    ``merge`` pools every line of an id, whenever it arrived; ``replace`` keeps, for each
    id, only the lines of the newest batch that contained it.
    """
    terms = read_batches(spark, f"{out}/terms")
    if mode == "merge":
        return terms.groupBy("doc_id", "word").agg(F.sum("cnt").alias("cnt"))
    if mode == "replace":
        return terms.join(newest_batches(spark, out), ["doc_id", "batch_id"]).select("doc_id", "word", "cnt")
    raise ValueError(f"unknown mode {mode!r}; expected 'merge' or 'replace'")


def current_index(spark: SparkSession, out: str, mode: str = "merge", size: int = INDEX_SIZE) -> DataFrame:
    """(doc_id, pos, tfidf) of the corpus as it stands; N counts every line that still stands."""
    n_lines = read_batches(spark, f"{out}/lines").agg(F.sum("n_lines")).first()[0] or 0
    if mode == "replace":
        ids = read_batches(spark, f"{out}/ids")
        replaced = ids.join(newest_batches(spark, out), ["doc_id", "batch_id"], "left_anti")
        n_lines -= replaced.agg(F.sum("n_lines")).first()[0] or 0
    _, _, _, vectors = text.index_from_terms(current_terms(spark, out, mode), int(n_lines), size)
    return vectors


def tfidf_index_upsert(spark: SparkSession, folder: str, out_dir: str | None = None, mode: str = "merge") -> DataFrame:
    """Keep a TF-IDF index current as ``doc_lines`` files arrive; returns the index as it stands."""
    out = out_dir or new_work_dir(spark, "tfidf_index_upsert")
    index_line_stream(stream_table(spark, folder, "doc_lines", LINE_SCHEMA), out)
    return current_index(spark, out, mode)
