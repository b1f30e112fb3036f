"""Approximate per-site statistics against exact brute force."""

import math
import os

from riffle.plans import samples as P


def test_quantiles_within_rank_band(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {r.site: r for r in P.approx_value_quantiles(spark, folder).collect()}
    values = {}
    for r in P.clean_samples(spark, folder).where("site IS NOT NULL AND value IS NOT NULL").collect():
        values.setdefault(r.site, []).append(r.value)
    assert set(got) == set(values)
    for site, v in values.items():
        v.sort()
        n = len(v)
        assert got[site].n_values == n
        for q, x in ((0.5, got[site].p50), (0.9, got[site].p90)):
            target = math.ceil(q * n)
            band = 0.01 * n
            if band < 1:
                assert v[target - 1] == x, site
            else:
                assert any(abs(i + 1 - target) <= band and v[i] == x for i in range(n)), site


def test_distinct_dates_exact_when_small(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {r.site: (r.n_samples, r.n_dates_approx) for r in P.approx_distinct_dates(spark, folder).collect()}
    exact = {}
    for r in P.clean_samples(spark, folder).where("site IS NOT NULL AND date IS NOT NULL").collect():
        rows, dates = exact.setdefault(r.site, [0, set()])
        exact[r.site][0] = rows + 1
        dates.add(r.date)
    for site, (rows, dates) in exact.items():
        n_samples, estimate = got[site]
        assert n_samples == rows
        if len(dates) < 100:
            assert estimate == len(dates)
        else:
            assert abs(estimate - len(dates)) <= 0.05 * len(dates)
