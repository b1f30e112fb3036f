"""Report datasets: the tables behind the geometric-mean and sample charts.

Charts are drawn elsewhere; these operators produce exactly the rows each
chart shows.  Every filter here runs *after* the means are computed: dropping
sites or dates first would remove evaluation dates from the grid and the
29 days of look-back at the start of a period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riffle import constants as C
from riffle.functions.text import month_label, month_start, water_year
from riffle.operators.ordering import global_rank


def compare_to_standard(df: DataFrame, column: str = "gmean", limit: float = C.STANDARD_MPN) -> DataFrame:
    """Add ``standard`` and ``exceeds`` (strictly above; null for null)."""
    return df.withColumn("standard", F.lit(float(limit))).withColumn("exceeds", F.col(column) > F.lit(limit))


def exclude_sites(df: DataFrame, sites: Sequence[str]) -> DataFrame:
    """Drop named sites (exact text) from already computed rows."""
    return df.where(~F.col("site").isin(list(sites)))


def clip_dates(df: DataFrame, start: str = C.REPORT_START, end: str = C.REPORT_END) -> DataFrame:
    """Keep rows dated within the report period, both ends included."""
    return df.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def clip_values(df: DataFrame, column: str = "gmean", low: float = 0.0, high: float | None = C.GEOMEAN_CHART_MAX) -> DataFrame:
    """Keep rows whose value lies in the chart range; nulls are dropped."""
    c = F.col(column)
    cond = c >= low if high is None else c.between(low, high)
    return df.where(cond)


def drop_missing(df: DataFrame, column: str = "gmean") -> DataFrame:
    """Drop rows without a value, as charts omit them."""
    return df.where(F.col(column).isNotNull())


def month_labels(df: DataFrame) -> DataFrame:
    """Add the monthly axis position and its 'MM/dd/yy' label."""
    return df.withColumn("month_start", month_start("date")).withColumn("month_label", month_label("date"))


def site_legend(df: DataFrame, styles: int = C.LEGEND_STYLES) -> DataFrame:
    """Legend position of each charted site: i-th site in code-point order.

    Sites are ordered by their UTF-8 bytes, which is code-point order.  The
    ranking is distributed (:func:`riffle.operators.ordering.global_rank`).
    """
    sites = df.select("site").distinct()
    return global_rank(sites, F.col("site").cast("binary"), "legend_order").withColumn(
        "style_slot", ((F.col("legend_order") - 1) % styles + 1).cast("int")
    )


def geomean_report(
    geomeans: DataFrame,
    excluded: Sequence[str],
    start: str = C.REPORT_START,
    end: str = C.REPORT_END,
    high: float | None = C.GEOMEAN_CHART_MAX,
    limit: float = C.STANDARD_MPN,
) -> DataFrame:
    """Static geometric-mean chart: sites excluded, dates and values clipped."""
    rows = (
        geomeans.transform(lambda d: exclude_sites(d, excluded))
        .transform(lambda d: clip_dates(d, start, end))
        .transform(drop_missing)
        .transform(lambda d: clip_values(d, "gmean", 0.0, high))
    )
    return rows.select(
        "site",
        "date",
        "gmean",
        (F.col("gmean") > F.lit(limit)).alias("exceeds"),
        month_label("date").alias("month_label"),
    )


def geomean_series(geomeans: DataFrame, view_max: float = C.INTERACTIVE_VIEW_MAX, limit: float = C.STANDARD_MPN) -> DataFrame:
    """Interactive geometric-mean chart: every site, every non-null mean."""
    return (
        drop_missing(geomeans)
        .transform(lambda d: compare_to_standard(d, "gmean", limit))
        .select(
            "site",
            "date",
            "gmean",
            "standard",
            "exceeds",
            F.col("gmean").between(0.0, view_max).alias("in_view"),
        )
    )


def sample_series(samples: DataFrame, limit: float = C.STANDARD_MPN) -> DataFrame:
    """Interactive sample chart: every cleaned sample with site, date and value."""
    rows = samples.where(F.col("site").isNotNull() & F.col("date").isNotNull() & F.col("value").isNotNull())
    return compare_to_standard(rows, "value", limit).select("site", "date", "value", "standard", "exceeds")


def sample_report(
    samples: DataFrame,
    start: str = C.REPORT_START,
    end: str = C.REPORT_END,
    high: float = C.SAMPLE_CHART_MAX,
    limit: float = C.STANDARD_MPN,
) -> DataFrame:
    """Static sample chart: samples in the period and the 0..high range."""
    rows = (
        samples.where(F.col("site").isNotNull())
        .transform(lambda d: clip_dates(d, start, end))
        .transform(lambda d: clip_values(d, "value", 0.0, high))
    )
    return rows.select(
        "site",
        "date",
        "value",
        (F.col("value") > F.lit(limit)).alias("exceeds"),
        month_label("date").alias("month_label"),
    )


def geomean_status_counts(geomeans: DataFrame) -> DataFrame:
    """Grid cells per site and status."""
    return geomeans.groupBy("site", "status").agg(F.count(F.lit(1)).alias("n_cells"))


def exceedance_by_water_year(geomeans: DataFrame, limit: float = C.STANDARD_MPN) -> DataFrame:
    """Per site and water year: means, exceedances and the highest mean."""
    return (
        drop_missing(geomeans)
        .groupBy("site", water_year("date").alias("water_year"))
        .agg(
            F.count(F.lit(1)).alias("n_means"),
            F.count_if(F.col("gmean") > limit).alias("n_exceed"),
            F.max("gmean").alias("max_gmean"),
        )
    )


def latest_site_status(geomeans: DataFrame, limit: float = C.STANDARD_MPN) -> DataFrame:
    """Per site: its newest non-null mean, and the status at its last grid date.

    ``max_by`` keeps one row per site in a partial aggregate; no window.
    """
    per_site = geomeans.groupBy("site").agg(
        F.max(F.when(F.col("gmean").isNotNull(), F.struct("date", "gmean"))).alias("latest"),
        F.max_by("status", "date").alias("last_grid_status"),
    )
    return per_site.select(
        "site",
        F.col("latest.date").alias("date"),
        F.col("latest.gmean").alias("gmean"),
        (F.col("latest.gmean") > limit).alias("exceeds"),
        "last_grid_status",
    )


def top_exceeding_sites(geomeans: DataFrame, top: int = 10, limit: float = C.STANDARD_MPN) -> DataFrame:
    """The ``top`` sites whose means exceed the standard most often.

    One row per site after a partial aggregate; ``orderBy(...).limit(top)``
    runs as a per-partition top-k merged once, and only those ``top`` rows
    are numbered.
    """
    per_site = (
        drop_missing(geomeans)
        .groupBy("site")
        .agg(F.count(F.lit(1)).alias("n_means"), F.count_if(F.col("gmean") > limit).alias("n_exceed"))
        .where(F.col("n_exceed") > 0)
        .withColumn("share", F.col("n_exceed") / F.col("n_means"))
    )
    keys = [F.desc("n_exceed"), F.desc("share"), F.col("site").cast("binary")]
    leaders = per_site.orderBy(*keys).limit(top)
    return leaders.withColumn("rank", F.row_number().over(Window.orderBy(*keys)).cast("int")).select(
        "rank", "site", "n_means", "n_exceed", "share"
    )


def exceedance_streaks(geomeans: DataFrame, limit: float = C.STANDARD_MPN) -> DataFrame:
    """Maximal runs of consecutive grid dates with a mean above the standard.

    Gaps-and-islands: within a site, the difference between a cell's grid
    position and its position among hot cells is constant along a run.
    Windows are partitioned by site and hold one row per grid date.
    """
    by_site = Window.partitionBy("site").orderBy("date")
    hot = F.coalesce(F.col("gmean") > limit, F.lit(False))
    cells = geomeans.select("site", "date", "gmean", hot.alias("hot")).withColumn(
        "pos", F.row_number().over(by_site)
    )
    hot_cells = cells.where("hot").withColumn("hot_pos", F.row_number().over(by_site))
    return (
        hot_cells.groupBy("site", (F.col("pos") - F.col("hot_pos")).alias("run"))
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).alias("n_dates"),
            F.max("gmean").alias("max_gmean"),
        )
        .drop("run")
    )
