"""Global ordering without gathering a table into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffle.session import materialize


def global_rank(df: DataFrame, key: Column, name: str = "rank") -> DataFrame:
    """Add a 1-based position of each row in ascending ``key`` order.

    Rows are range-partitioned and sorted by ``key``; each partition numbers
    its rows locally, and a per-partition row count (one small row per
    partition, broadcast) gives every partition its offset.  Keys must be
    unique for the positions to be repeatable.
    """
    # Range boundaries take a pass of their own, which must not compute `df` a second time.
    ranged = materialize(df.withColumn("_key", key)).repartitionByRange("_key").withColumn("_part", F.spark_partition_id())
    # Range boundaries are sampled anew on every run, so both uses below need the same copy.
    local = materialize(ranged).withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy("_key")))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce("_offset", F.lit(0)) + F.col("_local")).cast("int"))
        .drop("_key", "_part", "_local", "_offset")
    )
