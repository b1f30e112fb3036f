"""Landing service responses as tables: parsing, quarantine and repeats."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.operators import results as R
from riffle.schemas import RESULT_FIELDS
from riffle.sinks import default_output, publish_table, read_published
from riffle.sources import responses as RS
from riffle.sources.tables import read_activities, read_requests, read_responses


def parse_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Activities of every usable body, fields as written (dates as text)."""
    parsed = RS.parse_bodies(read_responses(spark, folder))
    return parsed.drop("activity_no")


def number_activities(spark: SparkSession, folder: str) -> DataFrame:
    parsed = RS.parse_bodies(read_responses(spark, folder))
    return parsed.select("response_id", "activity_no", "ActivityIdentifier")


def quarantine_bad_responses(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The quarantine table that :func:`ingest_responses` publishes beside the activities."""
    output = output or default_output(spark, "quarantine_bad_responses")
    ingest_responses(spark, folder, output)
    return read_published(spark, os.path.join(output, "quarantine"))


def response_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Typed activities of usable bodies, keyed by (response_id, activity_no)."""
    return RS.typed_activities(RS.parse_bodies(read_responses(spark, folder)))


def ingest_responses(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Land bodies as a typed activities table and a quarantine table.

    Both are published under ``output`` (``activities`` and ``quarantine``);
    each publication is a complete new version, so a rerun after a stop
    neither loses nor repeats rows.  Returns the activities.
    """
    output = output or default_output(spark, "ingest_responses")
    responses = read_responses(spark, folder)
    activities = RS.typed_activities(RS.parse_bodies(responses))
    publish_table(activities, os.path.join(output, "activities"))
    publish_table(RS.quarantine(responses), os.path.join(output, "quarantine"))
    return read_published(spark, os.path.join(output, "activities"))


def dedupe_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One response per request parameters and identical body, with copies.

    Bodies (up to hundreds of kB) are grouped by their SHA-256 digest and
    length instead of their text, so the shuffle moves 40 bytes per body.
    A null body is one group.
    """
    ok = read_responses(spark, folder).where(F.col("status_code") == 200)
    calls = read_requests(spark, folder).select("request_id", "org_id", "location_ids", "min_date", "max_date")
    keys = ["org_id", "location_ids", "min_date", "max_date", "digest", "size"]
    joined = ok.join(calls, "request_id").select(
        "response_id",
        "received_at",
        "org_id",
        "location_ids",
        "min_date",
        "max_date",
        F.sha2("body", 256).alias("digest"),
        F.length("body").alias("size"),
    )
    first = F.min(F.struct("received_at", "response_id"))
    return (
        joined.groupBy(*keys)
        .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
        .select(
            F.col("first.response_id").alias("response_id"),
            "org_id",
            "location_ids",
            "min_date",
            "max_date",
            "copies",
        )
    )


def align_results(spark: SparkSession, folder: str) -> DataFrame:
    """Results of stored activities and of re-fetched bodies in one table."""
    stored = R.select_results(read_activities(spark, folder)).withColumn("source", F.lit("stored"))
    fetched = R.select_results(RS.parse_bodies(read_responses(spark, folder))).withColumn(
        "source", F.lit("response")
    )
    cols = ["source", "ActivityIdentifier", "result_no", *RESULT_FIELDS]
    return stored.select(*cols).unionByName(fetched.select(*cols), allowMissingColumns=True)


def request_attempt_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per request parameter set: calls, statuses and the first usable body."""
    calls = read_requests(spark, folder)
    keys = ["org_id", "location_ids", "min_date", "max_date"]
    responses = read_responses(spark, folder)
    usable = responses.where(
        (F.col("status_code") == 200) & RS.is_json_array(F.col("body"))
    ).select("request_id", "received_at")
    first_usable = (
        usable.join(calls.select("request_id", *keys), "request_id")
        .groupBy(*keys)
        .agg(F.min("received_at").alias("first_usable_at"))
    )
    status = F.col("status_code")
    per_set = calls.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(status == 200).alias("n_200"),
        F.count_if(status == 403).alias("n_403"),
        F.count_if(status == 500).alias("n_500"),
        F.count_if(status.isNull()).alias("n_no_response"),
    )
    return per_set.join(first_usable, keys, "left").select(
        *keys,
        "n_calls",
        "n_200",
        "n_403",
        "n_500",
        "n_no_response",
        "first_usable_at",
        (F.col("n_200") > 1).alias("repeated_200"),
    )


def resume_fetch_after_stop(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Request parameter sets that still lack a usable response.

    The list is published at ``output`` for the restarted fetch.
    """
    output = output or default_output(spark, "resume_fetch_after_stop")
    calls = read_requests(spark, folder)
    keys = ["org_id", "location_ids", "min_date", "max_date"]
    usable = RS.usable(read_responses(spark, folder)).select("request_id").distinct()
    done = calls.join(usable, "request_id", "left_semi").select(*keys).distinct()
    latest = F.max_by("status_code", F.struct("requested_at", "request_id"))
    pending = (
        calls.join(done, keys, "left_anti")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("attempts"), latest.alias("last_status"))
    )
    publish_table(pending, output)
    return read_published(spark, output)
