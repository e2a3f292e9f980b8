from pyspark.sql import functions as F

from quarry import session


def test_work_dirs_are_fresh_and_below_the_checkpoint_root(spark):
    root = session.checkpoint_root(spark)
    a, b = session.new_work_dir(spark, "x"), session.new_work_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_cut_lineage_round_trips(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id"))
    stored = session.cut_lineage(df, "probe")
    assert sorted(tuple(r) for r in stored.collect()) == sorted(tuple(r) for r in df.collect())
    assert session.checkpoint_root(spark).replace("file:", "") in stored.inputFiles()[0].replace("file:", "")


def test_is_small_counts_against_a_byte_bound(spark):
    df = spark.range(10000).select("id", F.lit("x").alias("s"))
    assert session.is_small(df)
    assert not session.is_small(df, max_bytes=1000)


def test_spread_only_widens_narrow_scans(spark):
    narrow = spark.range(100).coalesce(1)
    assert session.spread(narrow).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    wide = spark.range(100).repartition(spark.sparkContext.defaultParallelism * 2)
    assert session.spread(wide).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism * 2
