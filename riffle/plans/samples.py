"""Queries over lab results and cleaned samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.constants import ECOLI
from riffle.functions.text import parse_sample_date, parse_value, strip_qualifiers
from riffle.operators import results as R
from riffle.operators import summaries as S
from riffle.operators import trends as T
from riffle.sinks import default_output, publish_table, read_published
from riffle.sources.tables import read_activities, read_locations

# Site charted on its own and kept apart in audits: the shared lake beach.
BEACH_SITE = "LWB-LK-BEACH1"


def samples_of(spark: SparkSession, folder: str, analyte: str = ECOLI) -> DataFrame:
    """Cleaned samples (site, date, value) of one analyte."""
    return R.clean_samples(read_activities(spark, folder), analyte)


def clean_samples(spark: SparkSession, folder: str) -> DataFrame:
    return samples_of(spark, folder)


def unnest_results(spark: SparkSession, folder: str) -> DataFrame:
    return R.unnest_results(read_activities(spark, folder))


def attach_activity(spark: SparkSession, folder: str) -> DataFrame:
    return R.attach_activity(read_activities(spark, folder))


def flatten_results_view(spark: SparkSession, folder: str) -> DataFrame:
    return R.flatten_results(read_activities(spark, folder))


def filter_characteristic(spark: SparkSession, folder: str, name: str = ECOLI) -> DataFrame:
    return R.filter_characteristic(read_activities(spark, folder), name)


def raw_ecoli(spark: SparkSession, folder: str) -> DataFrame:
    """Raw E. coli results (precomputed means dropped) with their activity."""
    return R.raw_results(read_activities(spark, folder), ECOLI).select(
        "ActivityIdentifier",
        "result_no",
        "MonitoringLocationIdentifier",
        "StartDate",
        "StatisticalBaseCode",
        "ResultValue",
    )


def drop_precomputed(spark: SparkSession, folder: str) -> DataFrame:
    return raw_ecoli(spark, folder)


def project_samples(spark: SparkSession, folder: str) -> DataFrame:
    return R.project_samples(raw_ecoli(spark, folder))


def strip_qualifiers_view(spark: SparkSession, folder: str) -> DataFrame:
    return raw_ecoli(spark, folder).select(
        "ActivityIdentifier",
        "result_no",
        F.col("ResultValue").alias("value_text"),
        strip_qualifiers("ResultValue").alias("stripped"),
    )


def parse_values_view(spark: SparkSession, folder: str) -> DataFrame:
    stripped = strip_qualifiers_view(spark, folder)
    return stripped.select("ActivityIdentifier", "result_no", "stripped", parse_value("stripped").alias("value"))


def parse_dates_view(spark: SparkSession, folder: str) -> DataFrame:
    return read_activities(spark, folder).select(
        "ActivityIdentifier", "StartDate", parse_sample_date("StartDate").alias("date")
    )


def sort_samples(spark: SparkSession, folder: str) -> DataFrame:
    raw = R.project_samples(raw_ecoli(spark, folder))
    typed = raw.select(
        "site",
        "date_text",
        parse_sample_date("date_text").alias("date"),
        parse_value(strip_qualifiers("value_text")).alias("value"),
    )
    return R.sort_samples(typed).select("site", "date", "value")


def site_samples(spark: SparkSession, folder: str, site: str = BEACH_SITE) -> DataFrame:
    return samples_of(spark, folder).where(F.col("site") == F.lit(site))


def unparseable_values(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Raw E. coli results whose value or date cannot be read, with the text.

    They are published as a quarantine table at ``output``; the samples keep them.
    """
    output = output or default_output(spark, "unparseable_values")
    raw = raw_ecoli(spark, folder).select(
        "ActivityIdentifier",
        "result_no",
        F.col("MonitoringLocationIdentifier").alias("site"),
        F.col("StartDate").alias("date_text"),
        F.col("ResultValue").alias("value_text"),
    )
    bad_value = parse_value(strip_qualifiers("value_text")).isNull()
    bad_date = parse_sample_date("date_text").isNull()
    problem = (
        F.when(bad_value & bad_date, "both").when(bad_value, "value").when(bad_date, "date")
    )
    publish_table(raw.withColumn("problem", problem).where(F.col("problem").isNotNull()), output)
    return read_published(spark, output)


def distinct_characteristics(spark: SparkSession, folder: str) -> DataFrame:
    results = R.select_results(read_activities(spark, folder), parent=(), fields=("CharacteristicName",))
    return S.distinct_characteristics(results)


def distinct_dates(spark: SparkSession, folder: str) -> DataFrame:
    return S.distinct_dates(samples_of(spark, folder))


def distinct_sites(spark: SparkSession, folder: str) -> DataFrame:
    return S.distinct_sites(samples_of(spark, folder))


def duplicate_dates(spark: SparkSession, folder: str) -> DataFrame:
    return S.duplicate_dates(samples_of(spark, folder))


def earliest_duplicate(spark: SparkSession, folder: str) -> DataFrame:
    return S.earliest_duplicate(samples_of(spark, folder))


def lowest_duplicate(spark: SparkSession, folder: str) -> DataFrame:
    return S.lowest_duplicate(samples_of(spark, folder))


def characteristic_inventory(spark: SparkSession, folder: str) -> DataFrame:
    results = R.select_results(
        read_activities(spark, folder),
        parent=("ActivityIdentifier", "MonitoringLocationIdentifier", "StartDate"),
        fields=("CharacteristicName",),
    )
    return S.characteristic_inventory(results)


def site_sampling_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.site_sampling_summary(samples_of(spark, folder))


def monthly_sampling_counts(spark: SparkSession, folder: str) -> DataFrame:
    return S.monthly_sampling_counts(samples_of(spark, folder))


def censored_share(spark: SparkSession, folder: str) -> DataFrame:
    return S.censored_share(raw_ecoli(spark, folder))


def unit_consistency(spark: SparkSession, folder: str) -> DataFrame:
    raw = R.raw_results(
        read_activities(spark, folder),
        ECOLI,
        fields=("ResultMeasureUnit",),
        parent=("MonitoringLocationIdentifier",),
    )
    return S.unit_consistency(raw)


def orphan_samples(spark: SparkSession, folder: str) -> DataFrame:
    return S.orphan_samples(samples_of(spark, folder), read_locations(spark, folder))


def approx_distinct_dates(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_distinct_dates(samples_of(spark, folder))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_value_quantiles(samples_of(spark, folder))


def site_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Whether E. coli levels rise or fall at each site, and how fast."""
    return T.site_trends(samples_of(spark, folder))


def geometric_mean(spark: SparkSession, folder: str) -> DataFrame:
    return S.geometric_mean_by_year(samples_of(spark, folder))


def round_geomean(spark: SparkSession, folder: str, digits: int = 1) -> DataFrame:
    yearly = geometric_mean(spark, folder)
    return yearly.select("site", "year", F.round("gmean", digits).alias("gmean"))


def scoped_scan(
    spark: SparkSession,
    folder: str,
    org: str = "LWB",
    sites: tuple[str, ...] = (BEACH_SITE,),
    start: str = "2021-10-01",
    end: str = "2023-09-30",
) -> DataFrame:
    """Activities of one organisation, a site list and a date range.

    Organisation and site predicates are plain comparisons that reach the
    Parquet scan as pushed filters; the date text is parsed after them.
    """
    activities = read_activities(spark, folder)
    day = parse_sample_date("StartDate")
    return activities.where(
        (F.col("OrganizationIdentifier") == F.lit(org))
        & F.col("MonitoringLocationIdentifier").isin(list(sites))
        & day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
