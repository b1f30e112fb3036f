"""Tables and files that one run keeps in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riffle.session import checkpoint_dir


def new_folder(spark: SparkSession) -> str:
    """URI of a folder of its own below ``spark.checkpoint.dir``, which all executors share."""
    return f"{checkpoint_dir(spark)}/riffle-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet into the shared folder and continue from the files.

    Unlike a checkpoint of rows, the files are compressed, give later plans
    their size and let them read single columns.
    """
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
