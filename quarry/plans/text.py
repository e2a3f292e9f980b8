"""Text retrieval jobs over ``doc_lines``, ``category_lines``, ``query_texts`` and ``probe_words``.

The ``*_SQL`` constants state the same results in portable SQL over views named after
the tables; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import neighbors, retrieval, sketches, text
from quarry.session import cut_lineage, new_work_dir, spread
from quarry.sources.lines import read_lines, read_probe_words, read_queries
from quarry.sources.sinks import write_table, write_text_folder

INDEX_SIZE = 20000
CLASSIFIER_SIZE = 10000


@dataclass
class TextIndex:
    """The TF-IDF index of a corpus and the tables it is built from."""

    lines: DataFrame
    docs: DataFrame
    vocab: DataFrame
    n_docs: int
    tf: DataFrame
    idf: DataFrame
    tfidf: DataFrame


def documents(spark: SparkSession, folder: str, name: str = "doc_lines") -> DataFrame:
    """Parsed documents of a corpus table, spread over all cores before tokenizing."""
    return text.parse_documents(spread(read_lines(spark, folder, name)))


def vocabulary(spark: SparkSession, folder: str, size: int = INDEX_SIZE) -> DataFrame:
    """The ``size`` most frequent letter words of ``doc_lines``, numbered from 0."""
    return text.build_vocabulary(text.word_counts(documents(spark, folder)), size)


def build_index(spark: SparkSession, folder: str, size: int = INDEX_SIZE) -> TextIndex:
    """Vocabulary, TF, IDF and TF-IDF of ``doc_lines``; N counts every line.

    Texts are tokenized once: the per-document word counts are written once and every
    later step (vocabulary, frequencies, weights) reads them instead of the text. The
    finished TF-IDF table is written too, with each document's norm and a first-row
    flag, since every batch of queries reads it.
    """
    lines = read_lines(spark, folder, "doc_lines")
    docs = text.parse_documents(spread(lines))
    terms = cut_lineage(text.doc_word_counts(docs), "terms")
    n_docs = lines.count()
    vocab, tf, idf, vectors = text.index_from_terms(terms, n_docs, size)
    return TextIndex(lines, docs, vocab, n_docs, tf, idf, cut_lineage(retrieval.with_norms(vectors), "tfidf"))


def parse_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, text) of every document line; other lines are left out."""
    return documents(spark, folder)


def doc_line_rejects(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Lines that are not documents; also written to a quarantine table."""
    out = out_dir or new_work_dir(spark, "doc_line_rejects")
    rejects = text.doc_line_rejects(read_lines(spark, folder, "doc_lines"))
    write_table(rejects, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def label_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed documents with label 1 for ids starting with ``AU``."""
    return text.label_documents(documents(spark, folder))


def parse_category_links(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, category) of every category line with a comma."""
    return text.parse_category_links(read_lines(spark, folder, "category_lines"))


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """N for the inverse document frequency: every line of ``doc_lines``."""
    return text.corpus_size(read_lines(spark, folder, "doc_lines"))


def tokenize_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased ASCII-letter words of every parsed document."""
    return text.tokenize_letters(documents(spark, folder))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word over the corpus."""
    return text.word_counts(documents(spark, folder))


def approx_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words above 0.1% of all occurrences, counted with bounded-memory summaries."""
    return sketches.frequent_words(text.tokenize_letters(documents(spark, folder)))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most frequent words of the corpus."""
    return text.top_words(documents(spark, folder))


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The 20,000-word vocabulary, numbered from 0."""
    return vocabulary(spark, folder, INDEX_SIZE)


def vocabulary_tail(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vocabulary words with the highest positions."""
    return text.vocabulary_tail(vocabulary(spark, folder, INDEX_SIZE))


def lookup_words(spark: SparkSession, folder: str) -> DataFrame:
    """Positions of the probe words in the 10,000-word vocabulary, -1 when absent."""
    return text.lookup_words(vocabulary(spark, folder, CLASSIFIER_SIZE), read_probe_words(spark, folder))


def encode_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, pos) for every occurrence of a vocabulary word."""
    docs = documents(spark, folder)
    return text.encode_tokens(docs, text.build_vocabulary(text.word_counts(docs), INDEX_SIZE))


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Relative frequency of every vocabulary word per doc_id."""
    docs = documents(spark, folder)
    return text.term_frequency(docs, text.build_vocabulary(text.word_counts(docs), INDEX_SIZE))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Number of doc_ids containing every vocabulary word."""
    docs = documents(spark, folder)
    vocab = text.build_vocabulary(text.word_counts(docs), INDEX_SIZE)
    return text.document_frequency(text.term_frequency(docs, vocab), vocab)


def inverse_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Unsmoothed ln(N / df) of every vocabulary word."""
    return build_index(spark, folder).idf


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The TF-IDF index: (doc_id, pos, tfidf)."""
    return build_index(spark, folder).tfidf.select("doc_id", "pos", "tfidf")


def export_tfidf_vectors(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every document's TF-IDF vector as one dense comma-separated line, written as a text folder."""
    out = out_dir or new_work_dir(spark, "export_tfidf_vectors")
    index = build_index(spark, folder)
    size = index.vocab.count()
    lines = cut_lineage(text.dense_lines(index.tfidf, size), "dense_lines")
    write_text_folder(lines, f"{out}/vectors", "line")
    return lines


def vectorize_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Query term frequencies weighted by the corpus IDF."""
    index = build_index(spark, folder)
    return retrieval.vectorize_queries(read_queries(spark, folder), index.vocab, index.idf)


def cosine_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine similarity of every query and document sharing a weighted word."""
    index = build_index(spark, folder)
    qv = retrieval.vectorize_queries(read_queries(spark, folder), index.vocab, index.idf)
    return retrieval.cosine_scores(qv, index.tfidf)


def _neighbors(spark: SparkSession, folder: str, index: TextIndex, k: int = 10, written: bool = False) -> DataFrame:
    """The k nearest documents of every query text.

    The query vectors are written once: the search reads them several times (postings,
    norms, the queries that need fillers, the broadcast size check).
    """
    qv = cut_lineage(retrieval.vectorize_queries(read_queries(spark, folder), index.vocab, index.idf), "query_vectors")
    near = retrieval.nearest_documents(qv, index.tfidf, k)
    # Written once when later steps join against it: its size is then known without
    # recomputing the search.
    return cut_lineage(near, "neighbors") if written else near


def nearest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest documents of every query."""
    return _neighbors(spark, folder, build_index(spark, folder))


def neighbor_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Every category link of every query's nearest documents."""
    index = build_index(spark, folder)
    links = text.parse_category_links(read_lines(spark, folder, "category_lines"))
    return retrieval.neighbor_categories(_neighbors(spark, folder, index, written=True), links)


def category_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Votes per query and category from the nearest documents' links."""
    index = build_index(spark, folder)
    links = text.parse_category_links(read_lines(spark, folder, "category_lines"))
    return retrieval.category_votes(retrieval.neighbor_categories(_neighbors(spark, folder, index, written=True), links))


def tfidf_category_prediction(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whole retrieval job: index the corpus, find 10 neighbours per query, vote categories.

    Writes the vocabulary (Parquet) and each query's ranked categories (text lines
    ``QUERY_ID<TAB>RANK<TAB>('CATEGORY', VOTES)``) below the output folder.
    """
    out = out_dir or new_work_dir(spark, "tfidf_category_prediction")
    index = build_index(spark, folder)
    write_table(index.vocab, f"{out}/vocabulary")
    links = text.parse_category_links(read_lines(spark, folder, "category_lines"))
    votes = retrieval.category_votes(retrieval.neighbor_categories(_neighbors(spark, folder, index, written=True), links))
    predicted = retrieval.predict_categories(votes, 10)
    write_table(predicted, f"{out}/predictions")
    result = spark.read.parquet(f"{out}/predictions")
    lines = result.orderBy("query_id", "rank").select(
        F.format_string("%d\t%d\t('%s', %d)", "query_id", "rank", "category", "votes").alias("line")
    )
    write_text_folder(lines, f"{out}/categories", "line")
    return result


def category_prediction_quality(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Whole evaluation job: precision and recall per category when neighbours vote for every document's category.

    Each document with links is predicted from its k nearest other documents, as query
    texts are, and compared with the categories it carries.
    """
    index = build_index(spark, folder)
    links = cut_lineage(text.parse_category_links(read_lines(spark, folder, "category_lines")), "category_links")
    near = neighbors.similar_documents(index.tfidf, k)
    near = near.join(links.select("doc_id").distinct(), "doc_id", "left_semi")
    near = near.select(F.col("doc_id").alias("query_id"), F.col("neighbor").alias("doc_id"))
    votes = retrieval.category_votes(retrieval.neighbor_categories(cut_lineage(near, "neighbors"), links))
    predicted = retrieval.predict_categories(votes, 1).select(F.col("query_id").alias("doc_id"), "category")
    scored = index.tfidf.where("lead and norm > 0").select("doc_id")
    return neighbors.category_scores(predicted, links.join(scored, "doc_id", "left_semi"))


def category_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k words that set each category's documents apart from the rest of the corpus."""
    index = build_index(spark, folder)
    links = text.parse_category_links(read_lines(spark, folder, "category_lines"))
    return text.category_keywords(index.tfidf, links, index.vocab, k)


# --- The same results in portable SQL, over the views doc_lines, category_lines, query_texts, probe_words ---

_DOCS = """
docs AS (
  SELECT CASE WHEN instr(substring(line, instr(line, 'id="') + 4), '" url=') > 0
              THEN substring(line, instr(line, 'id="') + 4,
                             instr(substring(line, instr(line, 'id="') + 4), '" url=') - 1)
              ELSE '' END AS doc_id,
         substring(line, instr(line, '">') + 2, greatest(length(line) - instr(line, '">') - 7, 0)) AS text
  FROM doc_lines
  WHERE contains(line, 'id="') AND contains(line, '" url=') AND contains(line, '">')
),
words AS (
  SELECT doc_id, list_transform(regexp_extract_all(coalesce(text, ''), '[a-zA-Z]+'), lambda x: lower(x)) AS words FROM docs
),
occ AS (SELECT doc_id, unnest(words) AS word FROM words),
word_counts AS (SELECT word, CAST(count(*) AS BIGINT) AS n FROM occ GROUP BY word)
"""


def index_sql_prefix(size: int) -> str:
    """The WITH clause that builds the retrieval index in SQL, for a vocabulary of ``size`` words."""
    return f"""WITH {_DOCS},
vocab AS (
  SELECT word, CAST(row_number() OVER (ORDER BY n DESC, word) - 1 AS INTEGER) AS pos
  FROM word_counts ORDER BY n DESC, word LIMIT {size}
),
encoded AS (SELECT o.doc_id, v.pos FROM occ o JOIN vocab v USING (word)),
counts AS (SELECT doc_id, pos, count(*) AS cnt FROM encoded GROUP BY doc_id, pos),
tf AS (SELECT doc_id, pos, cnt / sum(cnt) OVER (PARTITION BY doc_id) AS tf FROM counts),
dfreq AS (SELECT pos, CAST(count(*) AS BIGINT) AS df FROM tf GROUP BY pos),
n_lines AS (SELECT count(*)::DOUBLE AS n FROM doc_lines),
idf AS (SELECT pos, ln(n / df) AS idf FROM dfreq, n_lines),
tfidf AS (SELECT doc_id, pos, tf * idf AS tfidf FROM tf JOIN idf USING (pos)),
qwords AS (
  SELECT query_id, unnest(list_transform(regexp_extract_all(coalesce(text, ''), '[a-zA-Z]+'), lambda x: lower(x))) AS word
  FROM query_texts
),
qcounts AS (SELECT query_id, pos, count(*) AS cnt FROM qwords JOIN vocab USING (word) GROUP BY query_id, pos),
qv AS (
  SELECT query_id, pos, cnt / sum(cnt) OVER (PARTITION BY query_id) * idf AS weight
  FROM qcounts JOIN idf USING (pos)
),
qn AS (SELECT query_id, sqrt(sum(weight * weight)) AS qn FROM qv GROUP BY query_id HAVING sqrt(sum(weight * weight)) > 0),
dn AS (SELECT doc_id, sqrt(sum(tfidf * tfidf)) AS dn FROM tfidf GROUP BY doc_id HAVING sqrt(sum(tfidf * tfidf)) > 0),
dots AS (
  SELECT q.query_id, d.doc_id, sum(q.weight * d.tfidf) AS dot
  FROM qv q JOIN tfidf d USING (pos) GROUP BY q.query_id, d.doc_id HAVING sum(q.weight * d.tfidf) > 0
),
scores AS (SELECT query_id, doc_id, dot / (qn * dn) AS score FROM dots JOIN qn USING (query_id) JOIN dn USING (doc_id)),
pairs AS (
  SELECT qn.query_id, dn.doc_id, coalesce(s.score, 0.0) AS score
  FROM qn CROSS JOIN dn LEFT JOIN scores s ON s.query_id = qn.query_id AND s.doc_id = dn.doc_id
),
nearest AS (
  SELECT * FROM (
    SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(score, 12) DESC, doc_id) AS INTEGER) AS rank,
           doc_id, score
    FROM pairs) r
  WHERE rank <= 10
),
links AS (
  SELECT replace(string_split(line, ',')[1], '"', '') AS doc_id, replace(string_split(line, ',')[2], '"', '') AS category
  FROM category_lines WHERE contains(line, ',')
),
ncats AS (SELECT n.query_id, n.doc_id, l.category FROM nearest n JOIN links l USING (doc_id)),
votes AS (SELECT query_id, category, CAST(count(*) AS BIGINT) AS votes FROM ncats GROUP BY query_id, category)
"""


_I = index_sql_prefix(INDEX_SIZE)

PARSE_DOCUMENTS_SQL = f"WITH {_DOCS} SELECT doc_id, text FROM docs"
TOKENIZE_LETTERS_SQL = f"WITH {_DOCS} SELECT doc_id, words FROM words"
DOC_LINE_REJECTS_SQL = """
SELECT line, CASE WHEN NOT contains(line, 'id="') THEN 'id' WHEN NOT contains(line, '" url=') THEN 'url' ELSE 'text' END AS reason
FROM doc_lines WHERE NOT (contains(line, 'id="') AND contains(line, '" url=') AND contains(line, '">'))
"""
LABEL_DOCUMENTS_SQL = f"WITH {_DOCS} SELECT doc_id, CAST(starts_with(doc_id, 'AU') AS INTEGER) AS label, text FROM docs"
PARSE_CATEGORY_LINKS_SQL = _I + "SELECT doc_id, category FROM links"
CORPUS_SIZE_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_docs FROM doc_lines"
WORD_COUNTS_SQL = f"WITH {_DOCS} SELECT word, n FROM word_counts"
TOP_WORDS_SQL = f"""WITH {_DOCS}
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM word_counts
ORDER BY n DESC, word LIMIT 10"""
BUILD_VOCABULARY_SQL = _I + "SELECT word, pos FROM vocab"
VOCABULARY_TAIL_SQL = _I + "SELECT word, pos FROM vocab ORDER BY pos DESC LIMIT 20"
LOOKUP_WORDS_SQL = (
    index_sql_prefix(CLASSIFIER_SIZE)
    + "SELECT p.word, CAST(coalesce(v.pos, -1) AS INTEGER) AS pos FROM probe_words p LEFT JOIN vocab v ON p.word = v.word"
)
ENCODE_TOKENS_SQL = _I + "SELECT doc_id, pos FROM encoded"
TERM_FREQUENCY_SQL = _I + "SELECT doc_id, pos, tf FROM tf"
DOCUMENT_FREQUENCY_SQL = _I + "SELECT pos, word, df FROM dfreq JOIN vocab USING (pos)"
INVERSE_DOCUMENT_FREQUENCY_SQL = _I + "SELECT pos, idf FROM idf"
TFIDF_VECTORS_SQL = _I + "SELECT doc_id, pos, tfidf FROM tfidf"
VECTORIZE_QUERIES_SQL = _I + "SELECT query_id, pos, weight FROM qv"
COSINE_SCORES_SQL = _I + "SELECT query_id, doc_id, score FROM scores"
NEAREST_DOCUMENTS_SQL = _I + "SELECT query_id, rank, doc_id, score FROM nearest"
NEIGHBOR_CATEGORIES_SQL = _I + "SELECT query_id, doc_id, category FROM ncats"
CATEGORY_VOTES_SQL = _I + "SELECT query_id, category, votes FROM votes"
TFIDF_CATEGORY_PREDICTION_SQL = _I + """
SELECT query_id, rank, category, votes FROM (
  SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, category) AS INTEGER) AS rank,
         category, votes
  FROM votes) r
WHERE rank <= 10
"""
CATEGORY_PREDICTION_QUALITY_SQL = _I + """,
scored AS (SELECT doc_id, dn FROM dn WHERE doc_id IN (SELECT doc_id FROM links)),
near_dots AS (
  SELECT a.doc_id AS query, b.doc_id, sum(a.tfidf * b.tfidf) AS dot
  FROM tfidf a JOIN tfidf b USING (pos) WHERE a.doc_id IN (SELECT doc_id FROM scored) GROUP BY ALL
),
near AS (
  SELECT s.doc_id AS query, d.doc_id, coalesce(n.dot, 0) / (s.dn * d.dn) AS score
  FROM scored s CROSS JOIN dn d LEFT JOIN near_dots n ON n.query = s.doc_id AND n.doc_id = d.doc_id
  WHERE s.doc_id <> d.doc_id
  QUALIFY row_number() OVER (PARTITION BY s.doc_id ORDER BY round(coalesce(n.dot, 0) / (s.dn * d.dn), 12) DESC, d.doc_id) <= 10
),
predicted AS (
  SELECT query AS doc_id, category FROM (SELECT query, category, count(*) AS n FROM near JOIN links USING (doc_id) GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY query ORDER BY n DESC, category) = 1
),
actual AS (SELECT DISTINCT doc_id, category FROM links WHERE doc_id IN (SELECT doc_id FROM scored)),
both_sides AS (
  SELECT coalesce(a.category, p.category) AS category, a.doc_id AS a, p.doc_id AS p
  FROM actual a FULL JOIN predicted p ON a.doc_id = p.doc_id AND a.category = p.category
)
SELECT category, count(a) AS n_documents, count(p) AS n_predicted, count(a || p) AS n_correct,
       count(a || p) / nullif(count(p), 0) AS precision, count(a || p) / nullif(count(a), 0) AS recall
FROM both_sides GROUP BY category
"""
CATEGORY_KEYWORDS_SQL = _I + """,
members AS (SELECT DISTINCT category, doc_id FROM links WHERE doc_id IN (SELECT doc_id FROM tfidf)),
sizes AS (SELECT category, count(*) AS n FROM members GROUP BY category),
overall AS (SELECT pos, sum(tfidf) / (SELECT count(DISTINCT doc_id) FROM tfidf) AS mean FROM tfidf GROUP BY pos),
scored AS (
  SELECT category, word, sum(tfidf) / any_value(n) - any_value(mean) AS score
  FROM members JOIN sizes USING (category) JOIN tfidf USING (doc_id) JOIN overall USING (pos) JOIN vocab USING (pos)
  GROUP BY category, word
)
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY round(score, 12) DESC, word) AS INTEGER) AS rank, word, score
FROM scored WHERE round(score, 12) > 0 QUALIFY rank <= 10
"""
