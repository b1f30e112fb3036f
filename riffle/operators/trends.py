"""Trends of bacteria levels over the years: the seasonal Kendall test."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two-sided 5 % limit of the standard normal distribution.
SIGNIFICANT = 1.96


def lower_median(value: str) -> Column:
    """The middle value, the lower one of an even count; exact, from counts of distinct values."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value})")


def monthly_levels(samples: DataFrame) -> DataFrame:
    """One level per site, year and calendar month: the median of the month's values."""
    return (
        samples.where("site IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL")
        .groupBy("site", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(lower_median("value").alias("level"))
    )


def level_steps(levels: DataFrame) -> DataFrame:
    """The yearly change between any two levels of a site in the same calendar month.

    A site and month has one level per year, so the pairs are bounded by the
    calendar, however many samples there are.
    """
    later = levels.select("site", "month", F.col("year").alias("later_year"), F.col("level").alias("later_level"))
    return levels.join(later, ["site", "month"]).where("later_year > year").select(
        "site", ((F.col("later_level") - F.col("level")) / (F.col("later_year") - F.col("year"))).alias("step")
    )


def score_variance(levels: DataFrame) -> DataFrame:
    """Per site the variance of the test's score under no trend, reduced by ties, summed over the months."""
    def pairs(n: Column) -> Column:
        return n * (n - 1) * (2 * n + 5)

    ties = levels.groupBy("site", "month", "level").agg(F.count("*").alias("t"))
    months = ties.groupBy("site", "month").agg(F.sum("t").alias("m"), F.sum(pairs(F.col("t"))).alias("tied"))
    return months.groupBy("site").agg((F.sum(pairs(F.col("m")) - F.col("tied")) / 18).alias("v"))


def site_trends(samples: DataFrame) -> DataFrame:
    """Whether each site's levels rise or fall over the years, and how fast.

    Levels are compared only within a calendar month, so the season plays no
    part.  ``s`` counts rising minus falling pairs, ``slope`` is the median
    yearly change, and ``z`` is the score with continuity correction.  Sites
    without two levels in one calendar month are left out.
    """
    levels = monthly_levels(samples)
    steps = level_steps(levels).groupBy("site").agg(
        F.count("*").alias("n_pairs"), F.sum(F.signum("step")).cast("long").alias("s"), lower_median("step").alias("slope")
    )
    z = F.when(F.col("s") == 0, F.lit(0.0)).otherwise((F.col("s") - F.signum("s")) / F.sqrt("v"))
    trend = F.when(F.col("z") > SIGNIFICANT, "rising").when(F.col("z") < -SIGNIFICANT, "falling").otherwise("none")
    return steps.join(score_variance(levels), "site").withColumn("z", z).select("site", "n_pairs", "s", "slope", "z", trend.alias("trend"))
