import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riffle.operators import rolling as W
from tests.helpers import SAMPLE_SCHEMA, day, normalise, stepwise_status, stepwise_trim

# Golden windows evaluated on 2023-01-31 (window 2023-01-02 .. 2023-01-31).
# Each case is a made-up site; "3:10" means value 10 on 2023-01-03.
GOLDEN = {
    "four": ("10:10 17:20 24:40 31:80", None, "too_few"),
    "exact": ("3:10 10:20 17:40 24:80 31:160", 40.0, "exact"),
    "edge_in": ("2:10 10:20 17:40 24:80 31:160", 40.0, "exact"),
    "edge_out": ("1:10 10:20 17:40 24:80 31:160", None, "too_few"),
    "borrowed": ("2:10 9:20 16:40 23:80 30:160", 40.0, "exact"),
    "five_dup": ("10:10 10:20 17:40 24:80 31:160", 40.0, "exact"),
    "one_dup": ("3:5 3:10 10:20 17:40 24:80 31:160", 40.0, "trimmed"),
    "earliest": ("10:100 10:200 17:50 24:1 24:400 31:80", 50.2, "trimmed"),
    "drain": ("10:10 10:20 10:30 17:1 17:2 24:50 31:60", 11.2, "trimmed"),
    "tie": ("3:10 3:10 10:20 17:40 24:80 31:160", 40.0, "trimmed"),
    "one_day": ("31:1 31:2 31:10 31:20 31:40 31:80 31:160", 40.0, "trimmed"),
    "six_dates": ("3:10 10:20 17:40 24:80 28:100 31:160", None, "too_many_dates"),
    "missing": ("3:null 10:20 17:40 24:80 31:160", None, "missing_value"),
    "missing_dup": ("3:null 3:10 10:20 17:40 24:80 31:160", None, "missing_value"),
    "zero": ("3:0 10:20 17:40 24:80 31:160", None, "non_positive"),
    "zero_dup": ("3:0 3:10 10:20 17:40 24:80 31:160", 40.0, "trimmed"),
    "censored": ("3:1 10:2419.6 17:100 24:100 31:100", 75.3, "exact"),
    "at_limit": ("3:126 10:126 17:126 24:126 31:126", 126.0, "exact"),
    "off_chart": ("3:600 10:600 17:600 24:600 31:600", 600.0, "exact"),
}


def golden_rows():
    rows = []
    for site, (spec, _, _) in GOLDEN.items():
        for item in spec.split():
            d, v = item.split(":")
            rows.append((site, day(int(d)), None if v == "null" else float(v)))
    return rows


def test_golden_windows(spark):
    samples = spark.createDataFrame(golden_rows(), SAMPLE_SCHEMA)
    result = W.rolling_geomean(samples)
    assert samples.count() == 104
    assert result.count() == 228
    got = {r.site: (r.gmean, r.status) for r in result.where("date = DATE'2023-01-31'").collect()}
    for site, (_, gmean, status) in GOLDEN.items():
        assert got[site] == (gmean, status), site


def test_golden_windows_match_stepwise_model(spark):
    rows = golden_rows()
    samples = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    result = {(r.site, r.date): (r.gmean, r.status) for r in W.rolling_geomean(samples).collect()}
    dates = sorted({d for _, d, _ in rows})
    for site in GOLDEN:
        for d in dates:
            window = [(x, v) for s, x, v in rows if s == site and d - dt.timedelta(days=29) <= x <= d]
            assert result[(site, d)] == stepwise_status(window), (site, d)


def test_grid_takes_sites_and_dates_separately(spark):
    rows = [("a", day(1), 1.0), (None, day(2), 2.0), ("b", None, 3.0), ("a", day(3), None)]
    samples = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    cells = [(site, day(d)) for site in "ab" for d in (1, 2, 3)]
    assert sorted((r.site, r.date) for r in W.site_date_grid(samples).collect()) == cells
    assert sorted((r.site, r.date) for r in W.rolling_geomean(samples).collect()) == cells


def test_one_trimming_step_leaves_small_windows_out(spark):
    rows = [("a", day(9), day(1 + i // 2), float(i)) for i in range(6)] + [("b", day(9), day(1), 1.0), ("b", day(9), day(1), 2.0)]
    members = spark.createDataFrame(rows, "site string, eval_date date, date date, value double")
    assert sorted((r.site, r.value) for r in W.remove_one_duplicate(members).collect()) == [("a", float(i)) for i in range(1, 6)]


window_rows = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=8),
        st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, 10.0, 10.0, 40.0, 126.0, 600.0])),
    ),
    min_size=0,
    max_size=14,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cells=st.lists(window_rows, min_size=1, max_size=12))
def test_rolling_matches_stepwise_model(spark, cells):
    rows = []
    for i, cell in enumerate(cells):
        rows += [(f"s{i}", day(1 + d * 4), v) for d, v in cell]
    rows.append(("anchor", day(31), 1.0))
    random.Random(7).shuffle(rows)
    result = {(r.site, r.date): (r.gmean, r.status) for r in W.rolling_geomean(spark.createDataFrame(rows, SAMPLE_SCHEMA)).collect()}
    dates = sorted({d for _, d, _ in rows})
    for site in {s for s, _, _ in rows}:
        for d in dates:
            window = [(x, v) for s, x, v in rows if s == site and d - dt.timedelta(days=29) <= x <= d]
            assert result[(site, d)] == stepwise_status(window), (site, d, window)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cells=st.lists(window_rows, min_size=1, max_size=12))
def test_trim_window_matches_stepwise_model(spark, cells):
    rows = []
    for i, cell in enumerate(cells):
        rows += [(f"s{i}", day(1 + d * 3), v) for d, v in cell]
    samples = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    got = normalise((r.site, r.eval_date, r.date, r.value) for r in W.trim_window(samples).collect())
    expected = []
    dates = sorted({d for _, d, _ in rows})
    for site in {s for s, _, _ in rows}:
        for d in dates:
            window = [(x, v) for s, x, v in rows if s == site and d - dt.timedelta(days=29) <= x <= d]
            expected += [(site, d, x, v) for x, v in stepwise_trim(window)]
    assert got == normalise(expected)


def test_remove_one_duplicate_one_step(spark):
    rows = [("s", day(d), v) for d, v in [(3, 5.0), (3, 10.0), (10, 20.0), (10, 1.0), (17, 40.0), (24, 80.0), (31, 160.0)]]
    rows += [("t", day(d), v) for d, v in [(3, None), (3, 10.0), (10, 20.0), (17, 40.0), (24, 80.0), (31, 160.0)]]
    samples = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    members = W.window_members(samples).where("eval_date = DATE'2023-01-31'")
    got = normalise((r.site, r.date, r.value) for r in W.remove_one_duplicate(members).collect())
    expected = [(s, d, v) for s, d, v in rows if not (s == "s" and d == day(3) and v == 5.0)]
    assert got == normalise(expected)


def test_marked_members_give_the_same_trimming_step(spark):
    rng = random.Random(11)
    rows = [(f"s{rng.randrange(3)}", day(1) + dt.timedelta(days=rng.randrange(90)), rng.choice([None, *map(float, range(9))])) for _ in range(150)]
    # A site without any over-full window adds dates to the grid, here also days on which no other site was sampled.
    rows = [r for r in rows if r[1].day % 5] + [("seldom", day(d), 1.0) for d in (10, 20)]
    samples = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    marked = W.remove_one_duplicate(W.over_full_members(samples))
    plain = W.remove_one_duplicate(W.window_members(samples))
    assert normalise(map(tuple, marked.collect())) == normalise(map(tuple, plain.collect())) != []


def test_members_of_windows_are_not_shuffled(spark):
    samples = spark.createDataFrame(golden_rows(), SAMPLE_SCHEMA)
    plan = W.remove_one_duplicate(W.over_full_members(samples))._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "eval_date" in line]


def test_window_members_edges(spark):
    rows = [("s", day(1), 1.0), ("s", day(2), 2.0), ("s", day(2), 2.0), ("o", day(31), 9.0)]
    members = W.window_members(spark.createDataFrame(rows, SAMPLE_SCHEMA))
    at_31 = sorted((r.date, r.value) for r in members.where("site = 's' AND eval_date = DATE'2023-01-31'").collect())
    assert at_31 == [(day(2), 2.0), (day(2), 2.0)]


def test_rolling_plan_is_jvm_only_and_partitioned(spark):
    samples = spark.createDataFrame(golden_rows(), SAMPLE_SCHEMA)
    plan = W.rolling_geomean(samples)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WindowGroupLimit" in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(site" in line, line


def test_windows_are_evaluated_once_per_change(spark):
    rows = [("often", day(d), 1.0) for d in range(1, 29)] + [("once", day(10), 5.0)]
    states = W.window_states(spark.createDataFrame(rows, SAMPLE_SCHEMA)).where("site = 'once'").collect()
    assert [s.n for s in sorted(states, key=lambda s: s.day or 0)] == [0, 1, 0]


def test_window_members_are_not_shuffled(spark):
    samples = spark.createDataFrame(golden_rows(), SAMPLE_SCHEMA)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = W.window_members(samples)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
