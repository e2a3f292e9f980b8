"""The stages of the corpus pipeline on the smallest tables."""

import corpus_pipeline


def test_stages_keep_the_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for at, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = spark.read.parquet(_written(stage(spark, docs, sf0001)))
        assert 0 < docs.count() <= rows
        rows = docs.count()
        if at + 1 < len(corpus_pipeline.STAGES):
            assert docs.columns == columns
    assert docs.count() == docs.select("doc_id").distinct().count()


def _written(df):
    from quarry.session import new_work_dir

    path = new_work_dir(df.sparkSession, "stage")
    df.write.parquet(path)
    return path
