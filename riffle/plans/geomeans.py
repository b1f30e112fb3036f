"""Queries over the trailing 30-day geometric mean and its report datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle import constants as C
from riffle.functions.text import parse_sample_date, parse_value, strip_qualifiers
from riffle.operators import merge as M
from riffle.operators import reports as V
from riffle.operators import rolling as W
from riffle.operators.results import clean_samples, is_characteristic, select_results
from riffle.plans.samples import BEACH_SITE, samples_of
from riffle.session import counted_small, materialize
from riffle.sources.tables import read_activities

# Sites left out of the static geometric-mean chart: the shared beach and two
# stormwater ponds, which are reported separately.
REPORT_EXCLUDED = ("LWB-LK-BEACH1", "WQ000AA-PD-2", "WQ000AA-PD-7")


def prepared_samples(spark: SparkSession, folder: str, analyte: str = C.ECOLI) -> DataFrame:
    """Cleaned samples computed once and checkpointed.

    The nested feed is read and parsed a single time; the daily counts, the
    daily top values, the sites and the dates of the rolling mean all read
    this narrow table and shuffle only their partial aggregates.  (A checkpoint
    does not keep a hash partitioning for later plans, so repartitioning it
    first would only add a full shuffle of the samples.)
    """
    return materialize(samples_of(spark, folder, analyte))


def rolling_geomean(spark: SparkSession, folder: str, analyte: str = C.ECOLI) -> DataFrame:
    """Trailing 30-day five-sample geometric mean per site and sampled date."""
    return W.rolling_geomean(prepared_samples(spark, folder, analyte))


def rolling_geomean_enterococcus(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_geomean(spark, folder, C.ENTEROCOCCUS)


def rolling_geomean_by_org(spark: SparkSession, folder: str) -> DataFrame:
    """The rolling mean per organisation, on its own sites and sampling dates."""
    samples = clean_samples(read_activities(spark, folder), carry=("OrganizationIdentifier",))
    return W.rolling_geomean_by(materialize(samples.withColumnRenamed("OrganizationIdentifier", "org")), "org")


def null_code_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling means that change if results without a statistic code count as samples.

    Both versions are evaluated only at cells that such a result can reach.
    """
    activities = read_activities(spark, folder)
    default = materialize(clean_samples(activities))
    kept = materialize(clean_samples(activities, keep_null=True))
    cells = materialize(M.affected_cells(default, kept, M.changed_days(default, kept)))
    before, after = (
        W.rolling_geomean(M.samples_near(samples, at), cells=at.select("site", "date"))
        for samples, at in ((default, cells.where("reason = 'window_changed'")), (kept, cells))
    )
    return M.change_log(before, after).select(
        "site",
        "date",
        F.col("old_gmean").alias("gmean"),
        F.col("old_status").alias("status"),
        F.col("new_gmean").alias("kept_gmean"),
        F.col("new_status").alias("kept_status"),
    )


def append_geomeans(spark: SparkSession, folder: str, site: str = BEACH_SITE) -> DataFrame:
    """Means computed in two batches -- one site, then all others -- and unioned.

    Each batch runs the rolling mean on its own sites' samples but on the
    shared grid of dates from all sites, so the union has exactly the rows of
    a single computation, with a fixed schema and no duplicate cells.  This
    is also how a site far larger than the others can be processed apart.
    """
    samples = prepared_samples(spark, folder)
    dates = W.sample_dates(samples)
    one = W.rolling_geomean(samples.where(F.col("site") == F.lit(site)), grid_dates=dates)
    rest = W.rolling_geomean(samples.where(F.col("site") != F.lit(site)), grid_dates=dates)
    return one.unionByName(rest)


def site_date_grid(spark: SparkSession, folder: str) -> DataFrame:
    return W.site_date_grid(prepared_samples(spark, folder))


def window_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return W.window_bounds(site_date_grid(spark, folder))


def window_members(spark: SparkSession, folder: str) -> DataFrame:
    return W.window_members(prepared_samples(spark, folder))


def trailing_count(spark: SparkSession, folder: str) -> DataFrame:
    return W.trailing_count(prepared_samples(spark, folder))


def sample_sufficiency(spark: SparkSession, folder: str) -> DataFrame:
    return W.sample_sufficiency(trailing_count(spark, folder))


def remove_one_duplicate(spark: SparkSession, folder: str) -> DataFrame:
    return W.remove_one_duplicate(W.over_full_members(prepared_samples(spark, folder)))


def trim_window(spark: SparkSession, folder: str) -> DataFrame:
    return W.trim_window(prepared_samples(spark, folder))


def _means(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_geomean(spark, folder)


def exclude_sites(spark: SparkSession, folder: str, excluded: Sequence[str] = REPORT_EXCLUDED) -> DataFrame:
    return V.exclude_sites(_means(spark, folder), excluded)


def clip_dates(spark: SparkSession, folder: str) -> DataFrame:
    return V.clip_dates(_means(spark, folder))


def clip_values(spark: SparkSession, folder: str) -> DataFrame:
    return V.clip_values(_means(spark, folder))


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    return V.drop_missing(_means(spark, folder))


def compare_to_standard(spark: SparkSession, folder: str) -> DataFrame:
    return V.compare_to_standard(_means(spark, folder)).select("site", "date", "gmean", "standard", "exceeds")


def month_labels(spark: SparkSession, folder: str) -> DataFrame:
    return V.month_labels(V.drop_missing(_means(spark, folder))).select(
        "site", "date", "gmean", "month_start", "month_label"
    )


def geomean_report(spark: SparkSession, folder: str, excluded: Sequence[str] = REPORT_EXCLUDED) -> DataFrame:
    return V.geomean_report(_means(spark, folder), excluded)


def site_legend(spark: SparkSession, folder: str) -> DataFrame:
    return V.site_legend(geomean_report(spark, folder))


def geomean_series(spark: SparkSession, folder: str) -> DataFrame:
    return V.geomean_series(_means(spark, folder))


def sample_series(spark: SparkSession, folder: str) -> DataFrame:
    return V.sample_series(samples_of(spark, folder))


def sample_report(spark: SparkSession, folder: str) -> DataFrame:
    return V.sample_report(samples_of(spark, folder))


def geomean_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return V.geomean_status_counts(_means(spark, folder))


def exceedance_by_water_year(spark: SparkSession, folder: str) -> DataFrame:
    return V.exceedance_by_water_year(_means(spark, folder))


def latest_site_status(spark: SparkSession, folder: str) -> DataFrame:
    return V.latest_site_status(_means(spark, folder))


def top_exceeding_sites(spark: SparkSession, folder: str) -> DataFrame:
    return V.top_exceeding_sites(_means(spark, folder))


def exceedance_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return V.exceedance_streaks(_means(spark, folder))


def geomean_vs_precomputed(spark: SparkSession, folder: str) -> DataFrame:
    """Lab-stored geometric means next to the computed rolling mean of that day.

    Windows are evaluated only where a lab stored a mean, not on the whole grid.
    """
    named = is_characteristic(C.ECOLI)
    stored = select_results(
        read_activities(spark, folder),
        parent=("ActivityIdentifier", "MonitoringLocationIdentifier", "StartDate"),
        fields=("ResultValue",),
        where=lambda r: named(r) & (r["StatisticalBaseCode"] == F.lit(C.PRECOMPUTED_CODE)),
    ).select(
        "ActivityIdentifier",
        F.col("MonitoringLocationIdentifier").alias("site"),
        parse_sample_date("StartDate").alias("date"),
        parse_value(strip_qualifiers("ResultValue")).alias("lab_gmean"),
    )
    stored, samples = materialize(stored), prepared_samples(spark, folder)
    cells = (
        stored.select("site", "date")
        .distinct()
        .join(counted_small(W.sample_sites(samples)), "site", "left_semi")
        .join(counted_small(W.sample_dates(samples)), "date", "left_semi")
        .select("site", "date")
    )
    return stored.join(W.rolling_geomean(samples, cells=cells), ["site", "date"], "left").select(
        "ActivityIdentifier",
        "site",
        "date",
        "lab_gmean",
        "gmean",
        "status",
        (F.col("lab_gmean") - F.col("gmean")).alias("difference"),
    )
