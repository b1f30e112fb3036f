"""Sample and result summaries: repeats, inventories, audits and sketches.

All of these are partial (map-side) aggregations keyed by site, day,
analyte or unit, so a site holding a large share of the rows is reduced in
every map task before its rows meet in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.constants import EXPECTED_UNIT
from riffle.functions.text import month_start, parse_sample_date


def distinct_characteristics(results: DataFrame) -> DataFrame:
    """Analytes present in the results, exact text; a null name is one row."""
    return results.select(F.col("CharacteristicName").alias("characteristic")).distinct()


def distinct_dates(samples: DataFrame) -> DataFrame:
    """Dates sampled at any site, including dates whose samples have no value."""
    return samples.select("date").distinct()


def distinct_sites(samples: DataFrame) -> DataFrame:
    """Sites that have samples, exact text; a null site is one row."""
    return samples.select("site").distinct()


def _site_days(samples: DataFrame) -> DataFrame:
    return samples.where(F.col("site").isNotNull() & F.col("date").isNotNull())


def duplicate_dates(samples: DataFrame) -> DataFrame:
    """Site days with more than one sample row, with their row count ``n``."""
    return (
        _site_days(samples)
        .groupBy("site", "date")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def earliest_duplicate(samples: DataFrame) -> DataFrame:
    """Per site, the earliest day with more than one sample."""
    return duplicate_dates(samples).groupBy("site").agg(F.min("date").alias("date"))


def lowest_duplicate(samples: DataFrame) -> DataFrame:
    """Per site, the lowest value on its earliest repeated day; null if any
    value that day is missing."""
    per_day = (
        _site_days(samples)
        .groupBy("site", "date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("value").isNull()).alias("n_null"),
            F.min("value").alias("low"),
        )
        .where(F.col("n") > 1)
    )
    first = per_day.groupBy("site").agg(F.min(F.struct("date", "n_null", "low")).alias("d"))
    return first.select(
        "site",
        F.col("d.date").alias("date"),
        F.when(F.col("d.n_null") == 0, F.col("d.low")).alias("value"),
    )


def characteristic_inventory(results: DataFrame) -> DataFrame:
    """Per analyte: results, distinct activities and sites, first and last day.

    Input columns: ActivityIdentifier, MonitoringLocationIdentifier,
    StartDate, CharacteristicName.

    Nearly every activity is distinct, so reducing them before the shuffle would
    only fill the memory of the tasks that read: they are dealt by identifier
    first, and each task then holds its share of them.  Sites are few and are
    reduced where they are read.
    """
    named = results.withColumnRenamed("CharacteristicName", "characteristic")
    day = parse_sample_date("StartDate")
    per_site = named.groupBy("characteristic", "MonitoringLocationIdentifier").agg(
        F.count(F.lit(1)).alias("n"), F.min(day).alias("first"), F.max(day).alias("last")
    )
    totals = per_site.groupBy("characteristic").agg(
        F.sum("n").alias("n_results"),
        F.count("MonitoringLocationIdentifier").alias("n_sites"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )
    dealt = named.select("characteristic", "ActivityIdentifier").repartition("ActivityIdentifier")
    activities = dealt.distinct().groupBy(F.col("characteristic").alias("of")).agg(F.count("ActivityIdentifier").alias("n_activities"))
    return totals.join(activities, F.col("characteristic").eqNullSafe(F.col("of"))).select(
        "characteristic", "n_results", "n_activities", "n_sites", "first_date", "last_date"
    )


def site_sampling_summary(samples: DataFrame) -> DataFrame:
    """Per site: samples, sampled days, span and missing values."""
    return samples.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_distinct("date").alias("n_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("value").isNull()).alias("n_null_value"),
        F.count_if(F.col("date").isNull()).alias("n_null_date"),
    )


def monthly_sampling_counts(samples: DataFrame) -> DataFrame:
    """Samples and sampled days per site and calendar month."""
    return (
        _site_days(samples)
        .groupBy("site", month_start("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_samples"), F.count_distinct("date").alias("n_days"))
    )


def censored_share(raw: DataFrame) -> DataFrame:
    """Per site: results censored below ('<') or above ('>') a method limit."""
    below = F.col("ResultValue").contains("<")
    above = F.col("ResultValue").contains(">")
    return (
        raw.groupBy(F.col("MonitoringLocationIdentifier").alias("site"))
        .agg(
            F.count(F.lit(1)).alias("n_results"),
            F.count_if(below).alias("n_below"),
            F.count_if(above).alias("n_above"),
            F.count_if(below | above).alias("n_censored"),
        )
        .select(
            "site",
            "n_results",
            "n_below",
            "n_above",
            (F.col("n_censored") / F.col("n_results")).alias("share_censored"),
        )
    )


def unit_consistency(raw: DataFrame, expected: str = EXPECTED_UNIT) -> DataFrame:
    """Per unit text: results and sites using it, and whether it is the one
    the geometric mean assumes."""
    return raw.groupBy(F.col("ResultMeasureUnit").alias("unit")).agg(
        F.count(F.lit(1)).alias("n_results"),
        F.count_distinct("MonitoringLocationIdentifier").alias("n_sites"),
    ).withColumn("expected", F.coalesce(F.col("unit") == F.lit(expected), F.lit(False)))


def orphan_samples(samples: DataFrame, locations: DataFrame) -> DataFrame:
    """Sample sites missing from the site registry, with a near match.

    The registry is joined twice: exactly (anti join) and by the normalised
    id (trimmed, lower case).  A near match is reported only when exactly one
    registry id normalises the same way.
    """
    per_site = samples.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    registry = locations.select(F.col("location_id"))
    orphans = per_site.join(registry, per_site["site"] == registry["location_id"], "left_anti")
    normalised = (
        registry.groupBy(F.lower(F.trim("location_id")).alias("norm"))
        .agg(F.count(F.lit(1)).alias("ids"), F.first("location_id").alias("near_match"))
        .where(F.col("ids") == 1)
        .drop("ids")
    )
    return orphans.join(
        normalised, F.lower(F.trim(orphans["site"])) == normalised["norm"], "left"
    ).select("site", "n_samples", "first_date", "last_date", "near_match")


def approx_distinct_dates(samples: DataFrame) -> DataFrame:
    """Per site: sample count and number of sampled days.

    Both are exact: days are counted after a partial aggregation on (site,
    date), which leaves at most one row per calendar day and site, so a sketch
    would save nothing.
    """
    return (
        _site_days(samples)
        .groupBy("site")
        .agg(F.count(F.lit(1)).alias("n_samples"), F.count_distinct("date").alias("n_dates_approx"))
    )


def approx_value_quantiles(samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per site: exact value count and approximate median and 90th percentile.

    ``percentile_approx`` keeps a bounded sketch per site (relative rank
    error ``1 / accuracy``) and merges partial sketches across map tasks, so
    a very large site is never gathered into one list.
    """
    valued = samples.where(F.col("site").isNotNull() & F.col("value").isNotNull())
    return valued.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("q"),
    ).select("site", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def geometric_mean_by_year(samples: DataFrame) -> DataFrame:
    """Per site and calendar year: rows and the unrounded geometric mean,
    null when any value is null or not positive."""
    year = F.year("date").cast("int")
    positive = F.col("value") > 0
    return (
        _site_days(samples)
        .groupBy("site", year.alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(positive).alias("n_positive"),
            F.avg(F.when(positive, F.ln("value"))).alias("mean_log"),
        )
        .select(
            "site",
            "year",
            "n",
            F.when(F.col("n_positive") == F.col("n"), F.exp("mean_log")).alias("gmean"),
        )
    )
