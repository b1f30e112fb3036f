"""Spark plans against reference SQL run by DuckDB over the same tables."""

import os

import pytest

from riffle.plans import geomeans as G
from riffle.plans import reference_sql as Q
from riffle.plans import samples as P
from tests.conftest import duck_for
from tests.helpers import normalise

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", FOLDERS)
def test_clean_samples_matches_sql(spark, data_root, name):
    folder = os.path.join(data_root, name)
    got = normalise(tuple(r) for r in P.clean_samples(spark, folder).collect())
    expected = normalise(duck_for(folder).execute(Q.CLEAN_SAMPLES_SQL).fetchall())
    assert got == expected


@pytest.mark.parametrize("name", FOLDERS)
def test_rolling_geomean_matches_sql(spark, data_root, name):
    folder = os.path.join(data_root, name)
    got = normalise(tuple(r) for r in G.rolling_geomean(spark, folder).collect())
    expected = normalise(duck_for(folder).execute(Q.ROLLING_GEOMEAN_SQL).fetchall())
    assert len(got) == len(expected)
    assert got == expected


def test_enterococcus_matches_sql(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = normalise(tuple(r) for r in G.rolling_geomean_enterococcus(spark, folder).collect())
    expected = normalise(duck_for(folder).execute(Q.ROLLING_GEOMEAN_ENTEROCOCCUS_SQL).fetchall())
    assert got == expected


def test_scoped_scan_matches_sql(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = sorted((r.ActivityIdentifier, r.StartDate) for r in P.scoped_scan(spark, folder).collect())
    rows = duck_for(folder).execute(Q.SCOPED_SCAN_SQL).fetchall()
    assert got == sorted((r[0], r[4]) for r in rows)


def test_sort_samples_order(spark, data_root):
    folder = os.path.join(data_root, "odd")
    sites = [r.site for r in P.sort_samples(spark, folder).collect()]
    present = [s for s in sites if s is not None]
    assert present == sorted(present, key=lambda s: s.encode())
    assert sites[len(present):] == [None] * (len(sites) - len(present))


def test_append_geomeans_equals_single_computation(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = normalise(tuple(r) for r in G.append_geomeans(spark, folder).collect())
    assert got == normalise(tuple(r) for r in G.rolling_geomean(spark, folder).collect())
    assert len(got) == len({(r[0], r[1]) for r in got})
