import os

from pyspark.sql import functions as F

from shelfmark.operators.keys import cluster_by, number_by_position, number_rows, with_file_order
from shelfmark.session import INPUT_BYTES_PER_PARTITION, apply_recommended_conf


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k")).repartition(13)
    numbered = number_rows(df, ["k"], "n", partitions=5).orderBy("k").collect()
    assert [r["n"] for r in numbered] == list(range(1, 5001))


def test_number_rows_independent_of_partitions(spark):
    df = spark.createDataFrame([(f"name{i % 97:03d}-{i}",) for i in range(700)], "s string")
    a = {r["s"]: r["n"] for r in number_rows(df.repartition(3), ["s"], "n", partitions=2).collect()}
    b = {r["s"]: r["n"] for r in number_rows(df.repartition(11), ["s"], "n", partitions=9).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 701))


def test_number_by_position_skips_gaps(spark):
    places = [i for i in range(1, 400) if i % 7 and not 100 <= i < 180] + [10**12]
    df = spark.createDataFrame([(i,) for i in places], "place long").repartition(5)
    for block in (1, 10, 1 << 16):
        assert sorted(map(tuple, number_by_position(df, "place", "n", block).collect())) == list(zip(places, range(1, len(places) + 1)))
    assert number_by_position(df.limit(0), "place", "n").collect() == []


def test_file_order_spans_files(spark, scratch):
    first = os.path.join(scratch, "t", "part-a.parquet")
    second = os.path.join(scratch, "t", "part-b.parquet")
    spark.createDataFrame([(f"a{i}",) for i in range(300)], "v string").coalesce(1).write.parquet(first)
    spark.createDataFrame([(f"b{i}",) for i in range(200)], "v string").coalesce(1).write.parquet(second)
    df = with_file_order(spark.read.parquet(first, second))
    got = sorted((r["record_no"], r["v"]) for r in df.collect())
    expected = [(i + 1, f"a{i}") for i in range(300)] + [(301 + i, f"b{i}") for i in range(200)]
    assert got == expected


def test_cluster_by_gives_disjoint_sorted_ranges(spark):
    # A hot key (a third of the rows) next to many small ones.
    rows_in = [(7, i) for i in range(300)] + [(k, i) for k in range(600) for i in range(1)]
    df = spark.createDataFrame(rows_in, "author_id long, article_id long").repartition(5)
    # These few rows would be coalesced into one partition; real bridges are
    # far larger than the coalescing target.
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        _check_clustered(cluster_by(df, "author_id", "article_id").withColumn("_p", F.spark_partition_id()), len(rows_in))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def _check_clustered(clustered, total):
    parts = clustered.groupBy("_p").agg(
        F.min(F.struct("author_id", "article_id")).alias("lo"), F.max(F.struct("author_id", "article_id")).alias("hi"),
        F.count(F.lit(1)).alias("n"),
    ).orderBy("lo").collect()
    assert sum(p["n"] for p in parts) == total
    for a, b in zip(parts, parts[1:]):
        assert tuple(a["hi"]) < tuple(b["lo"])
    # The hot key spreads over more than one partition.
    hot = clustered.filter(F.col("author_id") == 7).select("_p").distinct().count()
    assert hot > 1
    # Rows are sorted inside each partition.
    local = clustered.rdd.mapPartitions(lambda it: [[(r["author_id"], r["article_id"]) for r in it]]).collect()
    assert all(chunk == sorted(chunk) for chunk in local)


def test_shuffles_start_with_more_partitions_for_larger_inputs(spark):
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(name, None)
    try:
        apply_recommended_conf(spark, 40 * INPUT_BYTES_PER_PARTITION)
        assert "rangepartitioning" in (plan := clustered_plan(spark)) and ", 40)" in plan
        apply_recommended_conf(spark)
        assert ", 8)" in clustered_plan(spark)
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
    assert [r["n"] for r in number_rows(spark.range(500).repartition(7), ["id"], "n").orderBy("id").collect()] == list(range(1, 501))


def clustered_plan(spark):
    return cluster_by(spark.range(100), "id")._jdf.queryExecution().executedPlan().toString()


def test_tasks_read_a_bounded_part_of_a_shuffle(spark):
    name = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    before = spark.conf.get(name, None)
    try:
        apply_recommended_conf(spark)
        spark.conf.set(name, "false")
        # About 40 MB that don't compress.
        drawn = spark.range(4_000_000).select(F.xxhash64("id").alias("x")).groupBy("x").count()
        assert drawn.rdd.getNumPartitions() > 3
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
