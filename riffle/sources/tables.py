"""The stored tables of a monitoring data folder.

A folder holds one Parquet table per name: ``activities``,
``monitoring_locations``, ``api_requests`` and ``raw_responses``.  Stored
activities are read with the declared schema so that a folder written by
another tool cannot change column types under the library.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riffle.schemas import ACTIVITY
from riffle.sinks import latest_version


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of ``folder`` by name."""
    return spark.read.parquet(table_path(folder, name))


def read_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Stored activities with their nested results, declared schema.

    Of a table that a job published, the newest complete version is read.
    """
    path = table_path(folder, "activities")
    return spark.read.schema(ACTIVITY).parquet(latest_version(spark, path) or path)


def read_locations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "monitoring_locations")


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_requests")


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_responses")
