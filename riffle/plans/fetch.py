"""Section one: send signed requests for each site batch and water year,
and land every response body unchanged."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riffle.sinks import default_output, publish_table, read_published
from riffle.sources import service as SV
from riffle.sources.tables import read_locations, read_requests

# Where the results service answers, and the days a first download covers.
SERVICE = "https://wq-api.example.invalid"
FIRST_DAY = dt.date(2009, 10, 1)
LAST_DAY = dt.date(2023, 9, 30)


def requests_for_sites(
    sites: DataFrame,
    first_day: dt.date = FIRST_DAY,
    last_day: dt.date = LAST_DAY,
    batch_size: int = 10,
    base: str = SERVICE,
) -> DataFrame:
    """One request per batch of an organisation's sites and water year.

    ``sites`` has org_id and location_id.  A batch holds up to ``batch_size``
    sites in code-point order.  The first and last water year (October to
    September) are cut to the range, so each site and day is asked for once.
    """
    in_order = Window.partitionBy("org_id").orderBy("location_id")
    batches = (
        sites.select("org_id", "location_id", F.floor((F.row_number().over(in_order) - 1) / batch_size).alias("batch"))
        .groupBy("org_id", "batch")
        .agg(F.array_join(F.sort_array(F.collect_list("location_id")), ",").alias("location_ids"))
    )
    opening = dt.date(first_day.year - (first_day.month < 10), 10, 1)
    years = F.sequence(F.lit(opening), F.lit(last_day), F.expr("interval 1 year"))
    year_end = F.date_sub(F.add_months("year_start", 12), 1)
    day = "MM-dd-yyyy"
    return (
        batches.withColumn("year_start", F.explode(years))
        .select(
            "org_id",
            "location_ids",
            F.date_format(F.greatest("year_start", F.lit(first_day)), day).alias("min_date"),
            F.date_format(F.least(year_end, F.lit(last_day)), day).alias("max_date"),
        )
        .withColumn("uri", SV.request_uri(base, *map(F.col, ("org_id", "location_ids", "min_date", "max_date"))))
    )


def build_fetch_requests(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Publish the requests of a first full download of all registered sites."""
    output = output or default_output(spark, "build_fetch_requests")
    publish_table(requests_for_sites(read_locations(spark, folder)), output)
    return read_published(spark, output)


def request_batches(requests: DataFrame) -> DataFrame:
    """Distinct request parameter sets of a call log, with their URI."""
    keys = ["org_id", "location_ids", "min_date", "max_date"]
    return requests.groupBy(*keys).agg(F.min("uri").alias("uri"))


def sign_requests(spark: SparkSession, folder: str, secret: SV.SecretProvider) -> DataFrame:
    """Rebuild the authentication headers of every logged call."""
    return SV.sign_requests(read_requests(spark, folder), secret)


def fetch_with_retries(
    spark: SparkSession,
    folder: str,
    transport: SV.Transport,
    secret: SV.SecretProvider,
    user: str,
    max_attempts: int = 3,
    retry_wait: float = 1.0,
) -> DataFrame:
    """One signed call per parameter set of the log, with bounded retries.

    The few short rows of the log would end up in one task, which would then
    send all calls in turn; they are dealt out to all cores instead.
    """
    batches = request_batches(read_requests(spark, folder)).repartition(4 * spark.sparkContext.defaultParallelism)
    return SV.fetch_batches(batches, transport, secret, user, max_attempts, retry_wait)


def fetch_and_store_responses(
    spark: SparkSession,
    folder: str,
    transport: SV.Transport,
    secret: SV.SecretProvider,
    user: str,
    output: str,
    max_attempts: int = 3,
    retry_wait: float = 1.0,
) -> DataFrame:
    """Fetch every batch and publish all attempts, bodies unchanged.

    The fetched rows are written once (a new complete version) and read
    back, so later scans never call the service again.
    """
    attempts = fetch_with_retries(spark, folder, transport, secret, user, max_attempts, retry_wait)
    publish_table(attempts, os.path.join(output, "responses"))
    return read_published(spark, os.path.join(output, "responses"))
