"""Physical plan properties that matter at scale."""

import os

from riffle.operators.results import clean_samples
from riffle.plans import geomeans as G
from riffle.plans import samples as P
from riffle.sources.tables import read_activities


def executed(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_reads_only_needed_result_fields(spark, data_root):
    plan = clean_samples(read_activities(spark, os.path.join(data_root, "sf0.001")))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line]
    assert scans
    assert all("ResultComment" not in line and "ResultMeasureUnit" not in line for line in scans)
    assert "Python" not in plan


def test_filters_on_means_do_not_repeat_their_computation(spark, data_root):
    plan = G.clip_values(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("forall(") == 1


def test_inventory_does_not_multiply_results(spark, data_root):
    plan = P.characteristic_inventory(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
