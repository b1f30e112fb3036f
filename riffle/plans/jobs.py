"""Jobs that publish tables: the three sections of the monitoring workflow.

Section one lands service responses (see :mod:`riffle.plans.fetch`); section
two computes the rolling means; section three writes the report datasets.
Every job writes new complete versions (:func:`riffle.sinks.publish_table`),
so a stopped run leaves no partial table behind and a rerun gives the same
rows.  When no output folder is given, jobs publish under the session's
checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riffle.operators import reports as V
from riffle.operators import rolling as W
from riffle.operators import results as R
from riffle.operators.results import clean_samples
from riffle.plans.geomeans import REPORT_EXCLUDED
from riffle.sinks import (
    default_output,
    export_csv,
    publish_table,
    read_published,
    site_from_folder,
    write_partitioned,
)
from riffle.sources.tables import read_activities


def compute_site_geomeans(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Section two: write cleaned samples, then the rolling means from them.

    The samples table is written and read back, so the feed is parsed once
    and the means start from stored data.
    Returns the published means.
    """
    output = output or default_output(spark, "compute_site_geomeans")
    samples = clean_samples(read_activities(spark, folder))
    publish_table(samples, os.path.join(output, "samples"))
    stored = read_published(spark, os.path.join(output, "samples"))
    publish_table(W.rolling_geomean(stored), os.path.join(output, "geomeans"))
    return read_published(spark, os.path.join(output, "geomeans"))


def build_report_tables(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Section three: the static geomean chart, the interactive geomean chart
    and the interactive sample chart, each published as a table.

    Returns the static chart's rows with each site's legend position.
    """
    output = output or default_output(spark, "build_report_tables")
    geomeans = compute_site_geomeans(spark, folder, os.path.join(output, "section2"))
    samples = read_published(spark, os.path.join(output, "section2", "samples"))
    report = V.geomean_report(geomeans, REPORT_EXCLUDED)
    legend = V.site_legend(report).select("site", "legend_order")
    publish_table(report.join(legend, "site"), os.path.join(output, "geomean_report"))
    publish_table(V.geomean_series(geomeans), os.path.join(output, "geomean_series"))
    publish_table(V.sample_series(samples), os.path.join(output, "sample_series"))
    return read_published(spark, os.path.join(output, "geomean_report")).select(
        "site", "date", "gmean", "exceeds", "month_label", "legend_order"
    )


def export_samples(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write cleaned samples as CSV with a header, for a spreadsheet check."""
    output = output or default_output(spark, "export_samples")
    samples = clean_samples(read_activities(spark, folder))
    export_csv(samples, output)
    return samples


def publish_series(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the interactive geomean series as one folder per site."""
    from riffle.plans.geomeans import geomean_series

    output = output or default_output(spark, "publish_series")
    series = geomean_series(spark, folder)
    write_partitioned(series, output, ["site"])
    return site_from_folder(spark.read.schema(series.schema).parquet(output)).select(series.columns)


def flatten_results(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the flat results table: activity columns next to result fields."""
    output = output or default_output(spark, "flatten_results")
    publish_table(R.flatten_results(read_activities(spark, folder)), output)
    return read_published(spark, output)
