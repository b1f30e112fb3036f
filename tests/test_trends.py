"""Site trends against plain Python, on made-up samples with ties, gaps and even counts."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from riffle.operators.trends import site_trends
from tests.helpers import SAMPLE_SCHEMA, normalise


def lower_middle(values):
    return sorted(values)[(len(values) - 1) // 2]


def expected_trends(rows):
    months = defaultdict(list)
    for site, date, value in rows:
        if None not in (site, date, value):
            months[site, date.month, date.year].append(value)
    levels = defaultdict(lambda: defaultdict(dict))
    for (site, month, year), values in months.items():
        levels[site][month][year] = lower_middle(values)
    out = []
    for site, by_month in levels.items():
        steps = [(b - a) / (y - x) for m in by_month.values() for x, a in m.items() for y, b in m.items() if y > x]
        if not steps:
            continue
        s = sum((d > 0) - (d < 0) for d in steps)
        v = sum(
            len(m) * (len(m) - 1) * (2 * len(m) + 5) - sum(t * (t - 1) * (2 * t + 5) for t in Counter(m.values()).values())
            for m in by_month.values()
        ) / 18
        z = (s - (s > 0) + (s < 0)) / math.sqrt(v) if s else 0.0
        out.append((site, len(steps), s, lower_middle(steps), z, "rising" if z > 1.96 else "falling" if z < -1.96 else "none"))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_plain_python(spark, seed):
    rng, rows = random.Random(seed), []
    for site, drift in [("A", 0), ("B", 3), ("b ", -3), ("C", 1), ("", 0), ("one", 0)]:
        for _ in range(1 if site == "one" else rng.choice([120, 150, 151])):
            date = dt.date(rng.randrange(2009, 2024), rng.choice([1, 6, 7, 8]), rng.randrange(1, 28))
            rows.append((site, date, rng.choice([None, *[float(rng.randrange(4) + drift * (date.year - 2009))] * 4])))
    rows += [(None, dt.date(2020, 6, 1), 5.0), ("A", None, 5.0), ("flat", dt.date(2010, 6, 1), 4.0), ("flat", dt.date(2014, 6, 1), 4.0)]
    found = site_trends(spark.createDataFrame(rows, SAMPLE_SCHEMA)).collect()
    assert normalise(map(tuple, found)) == normalise(expected_trends(rows))
    assert {r.trend for r in found} == {"rising", "falling", "none"}


def test_no_samples(spark):
    assert site_trends(spark.createDataFrame([], SAMPLE_SCHEMA)).count() == 0
