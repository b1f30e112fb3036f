"""Writing tables: atomic versioned publication and plain exports.

``publish_table`` never overwrites in place.  Each run writes a new version
folder ``<path>/v=<number>-<id>``, numbered above every existing version
(nanosecond clock, 20 digits); Spark's job commit leaves ``_SUCCESS`` in it
only when every task has finished.  Readers take the newest version that has
``_SUCCESS``, so a stopped run is invisible and a rerun simply publishes the
next complete version: the table is replaced atomically, with nothing deleted.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riffle.session import checkpoint_dir

VERSION_PREFIX = "v="


def default_output(spark: SparkSession, job: str) -> str:
    """A fresh output folder for ``job`` under the session's checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "riffle-output", job, uuid.uuid4().hex)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def list_folder(spark: SparkSession, path: str) -> dict[str, bool]:
    """Names in a folder and whether each is a folder itself; none if it does not exist."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return {}
    return {s.getPath().getName(): s.isDirectory() for s in fs.listStatus(root)}


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files in a folder."""
    fs, root = _fs(spark, path)
    return fs.getContentSummary(root).getLength()


def _versions(spark: SparkSession, path: str, complete_only: bool) -> list[tuple[int, str]]:
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    jvm = spark._jvm
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(VERSION_PREFIX)):
            continue
        number = name[len(VERSION_PREFIX):].split("-", 1)[0]
        if not number.isdigit():
            continue
        if complete_only and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        found.append((int(number), status.getPath().toString()))
    return sorted(found)


def _complete_versions(spark: SparkSession, path: str) -> list[str]:
    return [folder for _, folder in _versions(spark, path, complete_only=True)]


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of a published table."""
    versions = _complete_versions(spark, path)
    return versions[-1] if versions else None


def publish_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> str:
    """Write ``df`` as a new complete version of the table at ``path``."""
    existing = _versions(df.sparkSession, path, complete_only=False)
    number = max([time.time_ns()] + [n + 1 for n, _ in existing])
    folder = f"{path.rstrip('/')}/{VERSION_PREFIX}{number:020d}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    return folder


def site_from_folder(table: DataFrame) -> DataFrame:
    """Restore the empty site of a table with one folder per site, which is read as null."""
    return table.withColumn("site", F.coalesce("site", F.lit("")))


def read_published(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None
) -> DataFrame:
    """The newest complete version of a published table.

    Give the ``schema`` of a table with partition folders: their names alone
    would turn a site such as '007' into a number.
    """
    folder = latest_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete version published at {path}")
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema else reader).load(folder)


def export_csv(df: DataFrame, path: str) -> None:
    """Delimited text with a header line per file, replacing the folder's
    previous export (the caller asked for an overwrite of ``path``).

    Text is written exactly: Spark's CSV writer trims blanks around values by
    default, which would change ids that carry a trailing blank.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """One folder per partition value, replacing the previous publication."""
    df.write.mode("overwrite").partitionBy(*partition_by).format(fmt).save(path)
