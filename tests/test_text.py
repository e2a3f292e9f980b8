import pytest

from quarry.operators import text as ops
from quarry.plans import text as jobs
from tests.oracle import assert_same_rows, run_sql

CASES = [
    (jobs.parse_documents, jobs.PARSE_DOCUMENTS_SQL),
    (jobs.doc_line_rejects, jobs.DOC_LINE_REJECTS_SQL),
    (jobs.label_documents, jobs.LABEL_DOCUMENTS_SQL),
    (jobs.parse_category_links, jobs.PARSE_CATEGORY_LINKS_SQL),
    (jobs.corpus_size, jobs.CORPUS_SIZE_SQL),
    (jobs.word_counts, jobs.WORD_COUNTS_SQL),
    (jobs.top_words, jobs.TOP_WORDS_SQL),
    (jobs.build_vocabulary, jobs.BUILD_VOCABULARY_SQL),
    (jobs.vocabulary_tail, jobs.VOCABULARY_TAIL_SQL),
    (jobs.lookup_words, jobs.LOOKUP_WORDS_SQL),
    (jobs.encode_tokens, jobs.ENCODE_TOKENS_SQL),
    (jobs.term_frequency, jobs.TERM_FREQUENCY_SQL),
    (jobs.document_frequency, jobs.DOCUMENT_FREQUENCY_SQL),
    (jobs.inverse_document_frequency, jobs.INVERSE_DOCUMENT_FREQUENCY_SQL),
    (jobs.tfidf_vectors, jobs.TFIDF_VECTORS_SQL),
    (jobs.vectorize_queries, jobs.VECTORIZE_QUERIES_SQL),
    (jobs.cosine_scores, jobs.COSINE_SCORES_SQL),
    (jobs.nearest_documents, jobs.NEAREST_DOCUMENTS_SQL),
    (jobs.neighbor_categories, jobs.NEIGHBOR_CATEGORIES_SQL),
    (jobs.category_votes, jobs.CATEGORY_VOTES_SQL),
    (jobs.tfidf_category_prediction, jobs.TFIDF_CATEGORY_PREDICTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_text_jobs_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), run_sql(folder, sql), rel=1e-9)


def test_tokenize_letters(spark, odd):
    got = jobs.tokenize_letters(spark, odd)
    expected = run_sql(odd, jobs.TOKENIZE_LETTERS_SQL)
    a = sorted((r.doc_id, tuple(r.words)) for r in got.collect())
    b = sorted((r.doc_id, tuple(r.words)) for r in expected.itertuples())
    assert a == b


# Made-up corpus for the worked example.
WORKED_LINES = [
    '<doc id="AU1" url="u" title="t">Court court, law!</doc>',
    '<doc id="AU2" url="u" title="t">law appeal</doc>',
    '<doc id="10" url="u" title="t">goal goal goal law</doc>',
    '<doc id="11" url="u" title="t">123</doc>',
    "broken record",
]


def test_dense_export_round_trip(spark, sf0001, tmp_out):
    lines = jobs.export_tfidf_vectors(spark, sf0001, out_dir=tmp_out)
    index = jobs.build_index(spark, sf0001)
    size = index.vocab.count()
    sparse = {}
    for r in index.tfidf.collect():
        sparse.setdefault(r.doc_id, {})[r.pos] = r.tfidf
    written = spark.read.text(f"{tmp_out}/vectors").collect()
    assert len(written) == len(sparse) == lines.count()
    for row in written:
        parts = row.value.split(",")
        values = [float(x) for x in parts[-size:]]
        doc_id = ",".join(parts[:-size])
        expect = sparse[doc_id]
        assert all(values[p] == v for p, v in expect.items())
        assert sum(1 for v in values if v != 0) <= len(expect)


def test_frequent_words_bounds(spark, sf001):
    got = {r.word: r.n for r in jobs.approx_word_counts(spark, sf001).collect()}
    exact = {r.word: r.n for r in jobs.word_counts(spark, sf001).collect()}
    total = sum(exact.values())
    for w, n in exact.items():
        if n > 0.001 * total:
            assert w in got
    for w, n in got.items():
        assert exact[w] > 0.0005 * total
        assert exact[w] <= n <= exact[w] + 0.0005 * total


def test_frequent_words_small_capacity(spark):
    from quarry.operators.sketches import frequent_words

    # Made-up word lists, spread over several partitions, with a long tail.
    rows = [(["a"] * 50 + ["b"] * 20 + [f"w{i}" for i in range(j * 30, j * 30 + 30)],) for j in range(8)]
    df = spark.createDataFrame(rows, "words array<string>").repartition(4)
    got = {r.word: r.n for r in frequent_words(df, support=0.05, error=0.02).collect()}
    total = 8 * 100
    assert 400 <= got["a"] <= 400 + 0.02 * total
    assert 160 <= got["b"] <= 160 + 0.02 * total
    assert set(got) == {"a", "b"}


def test_dense_lines_edges(spark):
    vectors = spark.createDataFrame(
        [("a", 0, 1.5), ("a", 3, 0.25), ("b", 4, 2.0), ("c", 2, 0.0), ("c", 1, 1e-05)],
        "doc_id string, pos int, tfidf double",
    )
    got = {r.doc_id: r.line for r in ops.dense_lines(vectors, 5).collect()}
    assert got["a"] == "a,1.5,0,0,0.25,0"
    assert got["b"] == "b,0,0,0,0,2.0"
    assert got["c"].split(",")[0:4] == ["c", "0", "1e-05", "0"] and got["c"].count(",") == 5
    assert [float(x) for x in got["c"].split(",")[1:]] == [0.0, 1e-05, 0.0, 0.0, 0.0]


def test_dense_lines_hold_few_documents_at_once():
    import tracemalloc

    import pyarrow as pa

    entries = pa.StructArray.from_arrays([pa.array(list(range(100)) * 5000, pa.int32()), pa.array([0.5] * 500_000)], ["p", "v"])
    lists = pa.ListArray.from_arrays(pa.array(range(0, 500_001, 100), pa.int32()), entries)
    batch = pa.RecordBatch.from_arrays([pa.array([str(i) for i in range(5000)]), lists], ["doc_id", "e"])
    tracemalloc.start()
    lines = sum(len(part) for part in ops._dense_line_writer(120, "doc_id")(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert lines == 5000 and peak < 5_000_000


def test_index_invariants(spark, sf001):
    from pyspark.sql import functions as F

    tf = jobs.term_frequency(spark, sf001)
    sums = tf.groupBy("doc_id").agg(F.sum("tf").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-12 for r in sums)
    scores = jobs.cosine_scores(spark, sf001).agg(F.min("score"), F.max("score")).first()
    assert scores[0] > 0 and scores[1] <= 1 + 1e-12
    docs = jobs.documents(spark, sf001)
    vocab = ops.build_vocabulary(ops.word_counts(docs), 500)
    presence = ops.term_presence(ops.encode_tokens(docs, vocab))
    a = sorted(tuple(r) for r in ops.document_frequency(presence, vocab).collect())
    b = sorted(tuple(r) for r in ops.document_frequency(ops.term_frequency(docs, vocab), vocab).collect())
    assert a == b
    lines = spark.read.parquet(f"{sf001}/doc_lines.parquet")
    assert ops.valid_doc_lines(lines).count() + ops.doc_line_rejects(lines).count() == lines.count()
