"""Positions over many partitions."""

from pyspark.sql import functions as F

from riffle.operators.ordering import global_rank


def test_ranks_are_complete_over_many_partitions(spark):
    keys = spark.range(0, 500_000, 1, 16).select(F.sha1(F.col("id").cast("string")).alias("site"))
    ranked = global_rank(keys.repartition(32), F.col("site"))
    row = ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(row) == (500_000, 1, 500_000)
    ahead = ranked.withColumnRenamed("site", "next").withColumn("rank", F.col("rank") - 1)
    assert ranked.join(ahead, "rank").where("site >= next").count() == 0


def test_rows_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def site(n):
        computed.add(1)
        return (f"s{n:03d}",)

    sites = spark.createDataFrame(spark.sparkContext.parallelize(range(50), 4).map(site), "site string")
    assert global_rank(sites, F.col("site")).count() == 50
    assert computed.value == 50
