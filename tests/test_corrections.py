"""Corrected results, corrected site ids and the means they change."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from riffle.operators import rolling as W
from riffle.operators.results import clean_samples
from riffle.operators.sites import repair_site_ids
from riffle.plans import geomeans as G
from riffle.schemas import ACTIVITY, ACTIVITY_COLUMNS
from tests.helpers import day, normalise

EARLY, LATE = dt.datetime(2023, 5, 1), dt.datetime(2023, 6, 1)


def result(value, status="Final", unit="MPN/100ml", name="Escherichia coli"):
    return (name, "", value, unit, None, status, None)


def activity(key, changed, results, site="S-1"):
    return (key, "ORG", site, "Sample-Routine", "2023-04-01", None, changed, results)


def test_site_repair(spark):
    # Made-up registry: one id in a single spelling, two that differ only in case.
    registry = spark.createDataFrame([("LWB-1",), ("Twin-2",), ("TWIN-2",), ("É-3",)], "location_id string")
    sites = ["LWB-1", "lwb-1 ", " Lwb-1", "twin-2", "TWIN-2", "gone", None, "é-3", "lwb-1\t", ""]
    activities = spark.createDataFrame([activity(str(i), EARLY, [], s) for i, s in enumerate(sites)] * 2, ACTIVITY)
    once = repair_site_ids(activities, registry)
    assert once.columns == [*ACTIVITY_COLUMNS, "reported_site", "match"] and once.count() == 20
    found = {r.reported_site: (r.MonitoringLocationIdentifier, r.match) for r in once.collect()}
    assert found == {
        "LWB-1": ("LWB-1", "exact"), "lwb-1 ": ("LWB-1", "repaired"), " Lwb-1": ("LWB-1", "repaired"), "twin-2": ("twin-2", "unknown"),
        "TWIN-2": ("TWIN-2", "exact"), "gone": ("gone", "unknown"), None: (None, "missing"), "é-3": ("É-3", "repaired"), "lwb-1\t": ("lwb-1\t", "unknown"), "": ("", "unknown"),
    }
    twice = repair_site_ids(once.select(*ACTIVITY_COLUMNS), registry)
    assert twice.where("NOT MonitoringLocationIdentifier <=> reported_site").count() == 0


def test_means_by_organisation_stand_alone(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["X", "Y", None]), rng.choice(["S", "T", None]), day(rng.randrange(1, 60)), rng.choice([5.0, 80.0, 300.0])) for _ in range(150)]
    rows += [("Y", "only null dates", None, 1.0), ("X", None, day(99), 1.0)]
    samples = spark.createDataFrame(rows, "org string, site string, date date, value double")
    expected = []
    for org in ("X", "Y", None):
        alone = samples.where(F.col("org").eqNullSafe(F.lit(org))).drop("org")
        expected += [(org, *r) for r in W.rolling_geomean(alone).collect()]
    assert normalise(map(tuple, W.rolling_geomean_by(samples, "org").collect())) == normalise(expected)


def test_activities_of_a_frequent_site_are_not_gathered(spark):
    activities = spark.createDataFrame([("a", "S-1 "), ("b", "S-1")], "id string, MonitoringLocationIdentifier string")
    registry = spark.createDataFrame([("S-1",)], "location_id string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = repair_site_ids(activities, registry)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.fixture
def evaluated(monkeypatch):
    """Whether each rolling mean was asked for at given cells only."""
    calls, compute = [], W.rolling_geomean

    def asked(samples, *args, **options):
        calls.append(options.get("cells") is not None)
        return compute(samples, *args, **options)

    monkeypatch.setattr(W, "rolling_geomean", asked)
    return calls


def test_lab_means_are_compared_without_the_whole_grid(spark, data_root, evaluated):
    assert G.geomean_vs_precomputed(spark, os.path.join(data_root, "odd")).where("status IS NOT NULL").count() > 0
    assert evaluated == [True]
