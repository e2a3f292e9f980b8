"""Corpus parsing, letter tokenization, vocabulary and the TF-IDF index.

The index is a long table ``(doc_id, pos, value)``: one row per vocabulary word that
occurs in a document, never a dense vector. Per-document work (term totals, norms) is
bounded by the vocabulary size, and the vocabulary itself is bounded by its ``size``
parameter, so it and the IDF table (one row per vocabulary word) are the tables that
are broadcast to every task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.functions.text import doc_id_of, doc_text_of, letter_words, missing_marker
from quarry.operators.ranking import top_k, top_k_per_group
from quarry.session import cut_lineage

def valid_doc_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry all three document markers (the lines :func:`parse_documents` keeps)."""
    line = F.col("line")
    return lines.filter(line.isNotNull() & missing_marker(line).isNull())


def parse_documents(lines: DataFrame) -> DataFrame:
    """Document lines to (doc_id, text); lines lacking a marker are left out."""
    line = F.col("line")
    return valid_doc_lines(lines).select(doc_id_of(line).alias("doc_id"), doc_text_of(line).alias("text"))


def doc_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not documents, with the first marker each one lacks."""
    line = F.col("line")
    reason = F.when(line.isNull(), F.lit("id")).otherwise(missing_marker(line))
    return lines.select("line", reason.alias("reason")).filter(F.col("reason").isNotNull())


def label_documents(docs: DataFrame, prefix: str = "AU") -> DataFrame:
    """(doc_id, label, text): label 1 when doc_id starts with ``prefix`` (case-sensitive)."""
    return docs.select(
        "doc_id", F.col("doc_id").startswith(prefix).cast("int").alias("label"), "text"
    )


def parse_category_links(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """``"ID","CATEGORY"`` lines to (doc_id, category).

    Each line is split at every comma; the first two fields, with double quotes
    removed, are the id and the category. Lines without a comma are dropped, so a
    quoted category containing a comma is cut at it and a space after a comma stays.
    With ``quoted=True`` the line is read as a CSV record instead, so a quoted category
    keeps its commas.
    """
    line = F.col("line")
    if quoted:
        record = F.from_csv(line, "doc_id string, category string")
        return (
            lines.filter(line.contains(","))
            .select(record.alias("r"))
            .select(F.col("r.doc_id").alias("doc_id"), F.col("r.category").alias("category"))
        )
    fields = F.split(line, ",")
    return lines.filter(line.contains(",")).select(
        F.translate(F.get(fields, 0), '"', "").alias("doc_id"),
        F.translate(F.get(fields, 1), '"', "").alias("category"),
    )


def corpus_size(lines: DataFrame) -> DataFrame:
    """One row: n_docs, every line counted (invalid, empty and repeated ones too)."""
    return lines.agg(F.count(F.lit(1)).alias("n_docs"))


def tokenize_letters(docs: DataFrame) -> DataFrame:
    """(doc_id, words): lower-cased runs of ASCII letters of each document."""
    return docs.select("doc_id", letter_words(F.col("text")).alias("words"))


def word_occurrences(docs: DataFrame) -> DataFrame:
    """One row per word occurrence: (doc_id, word)."""
    return docs.select("doc_id", F.explode(letter_words(F.col("text"))).alias("word"))


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): occurrences of each word over the corpus (partial counts merge map-side)."""
    return word_occurrences(docs).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(docs: DataFrame, k: int = 10) -> DataFrame:
    """(rank, word, n): the k most frequent words, ties by word."""
    return top_k(word_counts(docs), k, [F.col("n").desc(), F.col("word").asc()]).select("rank", "word", "n")


def rank_vocabulary(counts: DataFrame, size: int = 20000) -> DataFrame:
    """The ``size`` most frequent words (ties by word), numbered from 0 in ``pos`` (lazy)."""
    order = [F.col("n").desc(), F.col("word").asc()]
    best = counts.orderBy(*order).limit(size)
    return best.select("word", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("pos"))


def build_vocabulary(counts: DataFrame, size: int = 20000) -> DataFrame:
    """The ``size`` most frequent words (ties by word), numbered from 0 in ``pos``.

    The vocabulary is model state bounded by ``size`` and every later step joins against
    it, so it is written once as a small table below the checkpoint folder; its bound
    is what allows those joins to broadcast it.
    """
    return cut_lineage(rank_vocabulary(counts, size), "vocabulary")


def vocabulary_tail(vocab: DataFrame, k: int = 20) -> DataFrame:
    """The k vocabulary words with the highest positions, in descending position."""
    return vocab.orderBy(F.col("pos").desc()).limit(k)


def lookup_words(vocab: DataFrame, words: DataFrame) -> DataFrame:
    """(word, pos) for every probe row; pos is -1 when the word is not in the vocabulary."""
    return words.join(F.broadcast(vocab), "word", "left").select(
        "word", F.coalesce(F.col("pos"), F.lit(-1)).cast("int").alias("pos")
    )


def encode_tokens(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """(doc_id, pos) per occurrence of a vocabulary word; other words are dropped."""
    return word_occurrences(docs).join(F.broadcast(vocab), "word").select("doc_id", "pos")


def term_counts(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """(doc_id, pos, cnt): occurrences of each vocabulary word per doc_id (ids pooled)."""
    return encode_tokens(docs, vocab).groupBy("doc_id", "pos").agg(F.count(F.lit(1)).alias("cnt"))


def term_frequency(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """(doc_id, pos, tf): count over the document's in-vocabulary word total.

    The total is a window over one doc_id, which holds at most one row per vocabulary
    word whatever the document length.
    """
    counts = term_counts(docs, vocab)
    total = F.sum("cnt").over(Window.partitionBy("doc_id"))
    return counts.select("doc_id", "pos", (F.col("cnt") / total).alias("tf"))


def term_presence(encoded: DataFrame) -> DataFrame:
    """(doc_id, pos): one row per vocabulary word that occurs in a doc_id."""
    return encoded.select("doc_id", "pos").distinct()


def document_frequency(tf: DataFrame, vocab: DataFrame) -> DataFrame:
    """(pos, word, df): number of doc_ids containing each vocabulary word.

    ``tf`` (or any table from :func:`term_presence`) has one row per doc_id and word.
    """
    df = tf.groupBy("pos").agg(F.count(F.lit(1)).alias("df"))
    return df.join(F.broadcast(vocab), "pos").select("pos", "word", "df")


def inverse_document_frequency(doc_freq: DataFrame, n_docs: int) -> DataFrame:
    """(pos, idf) with idf = ln(N / df), unsmoothed."""
    return doc_freq.select("pos", F.log(F.lit(float(n_docs)) / F.col("df")).alias("idf"))


def tfidf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """(doc_id, pos, tfidf) = tf × idf; zero weights are kept."""
    return tf.join(F.broadcast(idf), "pos").select("doc_id", "pos", (F.col("tf") * F.col("idf")).alias("tfidf"))


def category_keywords(vectors: DataFrame, links: DataFrame, vocab: DataFrame, k: int = 10) -> DataFrame:
    """(category, rank, word, score): the k words with the highest mean weight above the corpus mean.

    A category's mean runs over its distinct documents with a vector, the corpus mean over
    all of them, and a document without the word counts as 0. So both are sums of the
    weights that exist, divided by a count of documents. Only words above the corpus mean
    at 12 decimals are listed; ties go by word.
    """
    corpus = vectors.select("doc_id").distinct()
    members = links.select("category", "doc_id").distinct().join(corpus, "doc_id", "left_semi")
    sizes = members.groupBy("category").agg(F.count("*").alias("n"))
    overall = vectors.groupBy("pos").agg((F.sum("tfidf") / F.lit(corpus.count())).alias("mean"))
    sums = members.join(vectors, "doc_id").groupBy("category", "pos").agg(F.sum("tfidf").alias("total"))
    scored = sums.join(sizes, "category").join(F.broadcast(overall), "pos").join(F.broadcast(vocab), "pos")
    scored = scored.select("category", "word", (F.col("total") / F.col("n") - F.col("mean")).alias("score"))
    order = [F.round("score", 12).desc(), F.asc("word")]
    best = top_k_per_group(scored.where(F.round("score", 12) > 0), ["category"], k, order)
    return best.select("category", "rank", "word", "score")


# Documents per output batch of dense lines: a line can hold tens of thousands of numbers.
DENSE_BATCH_ROWS = 64


def _dense_line_writer(size: int, id_col: str):
    """Per-task builder of dense lines from each document's sorted entries."""

    schema = pa.schema([(id_col, pa.string()), ("line", pa.string())])

    def run(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, DENSE_BATCH_ROWS):
                part = batch.slice(begin, DENSE_BATCH_ROWS)
                ids, lines = part[id_col].to_pylist(), []
                for doc_id, entries in zip(ids, part["e"]):
                    values = ["0"] * size
                    for p, v in zip(*(field.to_pylist() for field in entries.values.flatten())):
                        values[p] = "0" if v == 0 else repr(v)
                    lines.append(f"{doc_id},{','.join(values)}" if size else str(doc_id))
                yield pa.RecordBatch.from_pydict({id_col: ids, "line": lines}, schema=schema)

    return run


def dense_lines(vectors: DataFrame, size: int, id_col: str = "doc_id", pos_col: str = "pos", value_col: str = "tfidf") -> DataFrame:
    """(id, line): ``id,v0,...,v{size-1}`` with 0 where a position is absent.

    Each document's entries (at most ``size``) are gathered by a group-by; every task
    then writes its documents' lines, each value as the shortest decimal that reads back
    as the same double (zero as ``0``). Only the sparse entries are shuffled; the dense
    text is produced in the task that writes it, a few documents at a time.
    """
    entries = vectors.groupBy(id_col).agg(
        F.collect_list(F.struct(F.col(pos_col).cast("int").alias("p"), F.col(value_col).cast("double").alias("v"))).alias("e")
    )
    schema = StructType([StructField(id_col, StringType()), StructField("line", StringType())])
    return entries.mapInArrow(_dense_line_writer(size, id_col), schema)


def doc_word_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, word, cnt): occurrences of every word per doc_id, repeated ids pooled."""
    return word_occurrences(docs).groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("cnt"))


def index_from_terms(terms: DataFrame, n_docs: int, size: int = 20000) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Vocabulary, TF, IDF and TF-IDF from per-document word counts (doc_id, word, cnt).

    Gives the same index as building it from the documents, and lets an index be kept
    current from a table of counts that new lines are merged into.
    """
    vocab = vocabulary_from_terms(terms, size)
    counts = terms.join(F.broadcast(vocab), "word").select("doc_id", "pos", "cnt")
    doc_freq = counts.groupBy("pos").agg(F.count(F.lit(1)).alias("df"))
    idf = cut_lineage(inverse_document_frequency(doc_freq, n_docs), "idf")
    tf = term_frequency_from_terms(terms, vocab)
    return vocab, tf, idf, tfidf(tf, idf)


def vocabulary_from_terms(terms: DataFrame, size: int = 20000) -> DataFrame:
    """The vocabulary from per-document word counts (doc_id, word, cnt)."""
    return build_vocabulary(terms.groupBy("word").agg(F.sum("cnt").alias("n")), size)


def term_frequency_from_terms(terms: DataFrame, vocab: DataFrame) -> DataFrame:
    """(doc_id, pos, tf) from per-document word counts, without reading the text again."""
    counts = terms.join(F.broadcast(vocab), "word").select("doc_id", "pos", "cnt")
    total = F.sum("cnt").over(Window.partitionBy("doc_id"))
    return counts.select("doc_id", "pos", (F.col("cnt") / total).alias("tf"))
