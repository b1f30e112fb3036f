"""Jobs that write tables: reruns, round trips and atomic versions."""

import os

from pyspark.sql import functions as F

from riffle.plans import geomeans as G
from riffle.plans import jobs as J
from riffle.plans import samples as P
from riffle.sinks import latest_version, publish_table, read_published
from tests.helpers import normalise


def rows(df, cols):
    return normalise(tuple(r) for r in df.select(*cols).collect())


def test_compute_site_geomeans_rerun_gives_same_rows(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    first = J.compute_site_geomeans(spark, folder, scratch)
    second = J.compute_site_geomeans(spark, folder, scratch)
    cols = ["site", "date", "gmean", "status"]
    assert rows(first, cols) == rows(second, cols) == rows(G.rolling_geomean(spark, folder), cols)
    samples = read_published(spark, os.path.join(scratch, "samples"))
    assert rows(samples, ["site", "date", "value"]) == rows(P.clean_samples(spark, folder), ["site", "date", "value"])


def test_export_samples_round_trip(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "export")
    returned = J.export_samples(spark, folder, out)
    J.export_samples(spark, folder, out)
    back = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema("site string, date date, value double")
        .csv(out)
    )
    assert rows(back, ["site", "date", "value"]) == rows(returned, ["site", "date", "value"])
    with open([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".csv")][0]) as handle:
        assert handle.readline().strip() == "site,date,value"


def test_publish_series_reads_back(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "series")
    returned = J.publish_series(spark, folder, out)
    back = spark.read.parquet(out)
    cols = ["site", "date", "gmean", "standard", "exceeds", "in_view"]
    assert rows(back, cols) == rows(returned, cols)
    assert all(name.startswith("site=") for name in os.listdir(out) if not name.startswith(("_", ".")))


def test_build_report_tables_writes_three_datasets(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    report = J.build_report_tables(spark, folder, scratch)
    for name in ("geomean_report", "geomean_series", "sample_series"):
        assert latest_version(spark, os.path.join(scratch, name)) is not None
    expected = G.geomean_report(spark, folder)
    assert rows(report, ["site", "date", "gmean", "exceeds", "month_label"]) == rows(
        expected, ["site", "date", "gmean", "exceeds", "month_label"]
    )
    orders = sorted({(r.site, r.legend_order) for r in report.collect()}, key=lambda x: x[1])
    assert [s for s, _ in orders] == sorted({s for s, _ in orders}, key=lambda s: s.encode())


def test_unfinished_version_is_invisible(spark, scratch):
    table = os.path.join(scratch, "t")
    publish_table(spark.range(3), table)
    # A version folder without a commit marker, as a stopped run leaves it.
    os.makedirs(os.path.join(table, "v=99999999999999999999-unfinished"))
    assert read_published(spark, table).count() == 3
    for size in (5, 7, 2):
        publish_table(spark.range(size).withColumn("x", F.lit(1)), table)
        assert read_published(spark, table).count() == size
