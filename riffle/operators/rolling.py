"""The trailing 30-day, five-sample geometric mean per site, and its parts.

For every site and every date sampled at *any* site, take that site's samples
dated ``d - 29`` through ``d``.  With ``n`` rows and ``k`` distinct dates the
first matching rule gives the status:

* ``n < 5``: too_few
* ``k > 5``: too_many_dates (trimming repeats can never bring it to five)
* any null value: missing_value
* otherwise five survivors are kept: each date's largest value, plus the
  first ``5 - k`` remaining rows ordered by date, then value, descending.
  A survivor ``<= 0`` gives non_positive; else exact (n = 5) or trimmed.

The survivors are exactly what repeated "drop the lowest value on the earliest
repeated date" steps leave behind, computed without a loop.

Physical plan, chosen for skew and scale:

1. Per (site, day): row count, null count and only the five largest values.
   The count is a partial (map-side) aggregate; the top five use
   ``row_number() <= 5``, which Spark executes as a map-side partial group
   limit, so no site-day ever ships more than five values per map task.
   A site holding a third of all rows is thus reduced before any shuffle.
2. A site's window changes only when a sampled day enters or leaves it.  A
   range window (``RANGE 29 PRECEDING``) over these days gathers at most 30
   daily entries of at most five values: a bounded frame however dense the
   input.
3. Array expressions pick the survivors and the mean, once per such state; no
   Python runs.
4. Each state is repeated over the grid dates (site x sampled date) on which it
   holds, without a sort or shuffle of the grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffle import constants as C


def _keyed(samples: DataFrame) -> DataFrame:
    return samples.where(F.col("site").isNotNull() & F.col("date").isNotNull())


def daily_profile(samples: DataFrame, top: int = C.WINDOW_SAMPLES) -> DataFrame:
    """One row per sampled (site, date): ``n`` rows, ``n_null`` null values and
    ``top`` -- the ``top`` largest non-null values, descending.

    No value outside a day's five largest can survive trimming, so this is all
    the window needs from the raw samples.
    """
    keyed = _keyed(samples)
    counts = keyed.groupBy("site", "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
    )
    by_day = Window.partitionBy("site", "date").orderBy(F.col("value").desc())
    largest = (
        keyed.where(F.col("value").isNotNull())
        .withColumn("rank", F.row_number().over(by_day))
        .where(F.col("rank") <= top)
        .groupBy("site", "date")
        .agg(F.sort_array(F.collect_list("value"), asc=False).alias("top"))
    )
    return counts.join(largest, ["site", "date"], "left").withColumn(
        "top", F.coalesce("top", F.array().cast("array<double>"))
    )


def sample_sites(samples: DataFrame) -> DataFrame:
    """Distinct non-null sites among samples, exact text."""
    return samples.where(F.col("site").isNotNull()).select("site").distinct()


def sample_dates(samples: DataFrame) -> DataFrame:
    """Distinct non-null sample dates at any site, null-valued samples included."""
    return samples.where(F.col("date").isNotNull()).select("date").distinct()


def site_date_grid(samples: DataFrame) -> DataFrame:
    """Every sampled site paired with every date sampled at any site.

    The grid *is* the specified output (one mean per site and date), so its
    size is sites x dates by definition.  The date side is bounded by the
    calendar span of the data (one row per day at most); Spark's adaptive
    execution broadcasts it once its measured size is under the broadcast
    threshold and otherwise falls back to a partitioned product.

    Sites and dates are taken separately: a date sampled only at an unnamed
    site, and a site without a readable date, are both part of the grid.
    """
    return sample_sites(samples).join(sample_dates(samples), how="cross")


def window_states(
    samples: DataFrame, days: int = C.WINDOW_DAYS, top: int = C.WINDOW_SAMPLES, min_rows: int = 1
) -> DataFrame:
    """Every content that the trailing window of a site ever has, with the days it lasts.

    The window changes only on a sampled day and ``days`` days after one, so a
    site has at most two states per sampled day, however many dates it is
    evaluated on.  A state holds from ``day`` (null: from the beginning) until
    before ``until`` (null: to the end).

    ``days_desc`` holds one struct (day, n, n_null, top) per sampled day of
    the window, newest first; windows with fewer than ``min_rows`` rows get
    none.  Columns: site, day, until, n, k, n_null, days_desc.
    """
    daily = daily_profile(samples, top).withColumn("day", F.unix_date("date"))
    entered = daily.select("site", "day", F.struct("day", "n", "n_null", "top").alias("entry"))
    left = daily.select("site", (F.col("day") + days).alias("day"))
    empty = sample_sites(samples).select("site", F.lit(None).cast("int").alias("day"))
    changes = entered.unionByName(left.unionByName(empty), allowMissingColumns=True)
    in_order = Window.partitionBy("site").orderBy("day")
    frame = in_order.rangeBetween(-(days - 1), 0)
    states = changes.select(
        "site",
        "day",
        F.lead("day").over(in_order).alias("until"),
        *(F.coalesce(F.sum(f"entry.{c}").over(frame), F.lit(0).cast("long")).alias(c) for c in ("n", "n_null")),
        F.count("entry").over(frame).cast("int").alias("k"),
        F.collect_list("entry").over(frame).alias("recent"),
    ).where("until IS NULL OR day IS NULL OR day < until")
    return states.select(
        "site", "day", "until", "n", "k", "n_null", F.when(F.col("n") >= min_rows, F.reverse("recent")).alias("days_desc")
    )


def at_dates(states: DataFrame, samples: DataFrame, days: int = C.WINDOW_DAYS, grid_dates: DataFrame | None = None) -> DataFrame:
    """The rows of ``states`` once per grid date on which they hold, as ``date`` in place of day and until.

    ``grid_dates`` (a ``date`` column) replaces the dates of ``samples``.  Dates
    are numbered in order, and a state is repeated over the numbers between its
    two ends: nothing is sorted or shuffled per cell.  The numbered dates are
    bounded by the calendar, so they are broadcast.
    """
    dates = sample_dates(samples)
    if grid_dates is not None:
        dates = dates.unionByName(grid_dates.where("date IS NOT NULL").select("date")).distinct()
    listed = dates.agg(F.sort_array(F.collect_list(F.unix_date("date"))).alias("all"))
    numbered = listed.select("all", F.posexplode("all").alias("number", "day"))
    # A window changes on a sampled day, or within `days` days after one: these days get the number of the next date.
    previous = F.coalesce(F.get("all", F.col("number") - 1), F.col("day") - 1)
    numbers = numbered.select(
        "number", F.explode(F.sequence(previous + 1, F.least(F.col("day"), previous + days))).alias("at")
    ).unionByName(numbered.select("number", F.col("day").alias("at"))).distinct()
    first, after = (F.broadcast(numbers.select(F.col("at").alias(c), F.col("number").alias(n))) for c, n in (("day", "first"), ("until", "after")))
    last = F.broadcast(listed.select(F.size("all").alias("end")))
    held = states.join(first, "day", "left").join(after, "until", "left").crossJoin(last)
    start = F.when(F.col("day").isNull(), 0).otherwise(F.coalesce("first", "end"))
    stop = F.coalesce("after", "end")
    kept = [c for c in states.columns if c not in ("day", "until")]
    spread = held.where(start < stop).select(*kept, F.explode(F.sequence(start, stop - 1)).alias("number"))
    named = numbered.select("number", F.date_from_unix_date("day").alias("date"))
    if grid_dates is not None:
        named = named.join(grid_dates.select("date"), "date", "left_semi")
    return spread.join(F.broadcast(named), "number").drop("number")


def at_cells(states: DataFrame, cells: DataFrame) -> DataFrame:
    """The row of ``states`` that holds at each of ``cells`` (site, date); null columns where a site has none."""
    kept = [c for c in states.columns if c not in ("site", "day", "until")]
    changes = states.select("site", "day", F.lit(False).alias("is_cell"), F.struct(*kept).alias("state"))
    asked = cells.select("site", F.unix_date("date").alias("day"), F.lit(True).alias("is_cell"))
    # A state sorts before the cell of the same day.
    so_far = Window.partitionBy("site").orderBy("day", "is_cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = changes.unionByName(asked, allowMissingColumns=True).select(
        "site", F.date_from_unix_date(F.when(F.col("is_cell"), F.col("day"))).alias("date"), "is_cell",
        F.last("state", ignorenulls=True).over(so_far).alias("state"),
    )
    return found.where("is_cell").select("site", "date", *(F.col("state")[c].alias(c) for c in kept))


def survivors(days_desc: Column, k: Column, keep: int = C.WINDOW_SAMPLES) -> Column:
    """Values left after trimming: each day's maximum, then the first
    ``keep - k`` remaining values by (date desc, value desc)."""
    maxima = F.transform(days_desc, lambda d: F.get(d["top"], 0))
    rest = F.flatten(F.transform(days_desc, lambda d: F.slice(d["top"], 2, keep)))
    n_rest = F.greatest(F.lit(keep) - k, F.lit(0)).cast("int")
    return F.concat(maxima, F.slice(rest, F.lit(1), n_rest))


def geometric_mean_of(values: Column) -> Column:
    """exp of the mean natural log of an array of positive values."""
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + F.ln(v))
    return F.exp(total / F.size(values))


def status_and_mean(
    summary: DataFrame, keep: int = C.WINDOW_SAMPLES, digits: int = 1, key: tuple[str, ...] = ("site", "date")
) -> DataFrame:
    """Apply the gating rules to window summaries: the ``key`` columns, gmean, status.

    The survivor array is computed once as a column; the status and the mean
    read it (Catalyst does not inline a non-trivial column used three times).
    """
    kept = F.col("kept")
    status = (
        F.when(F.col("n") < keep, C.TOO_FEW)
        .when(F.col("k") > keep, C.TOO_MANY_DATES)
        .when(F.col("n_null") > 0, C.MISSING_VALUE)
        .when(~F.forall(kept, lambda v: v > 0), C.NON_POSITIVE)
        .when(F.col("n") == keep, C.EXACT)
        .otherwise(C.TRIMMED)
    )
    gated = summary.select(
        *key,
        "n",
        "k",
        "n_null",
        F.when(
            (F.col("n") >= keep) & (F.col("k") <= keep) & (F.col("n_null") == 0), survivors(F.col("days_desc"), F.col("k"), keep)
        ).alias("kept"),
    ).withColumn("status", status)
    gmean = F.when(F.col("status").isin(C.EXACT, C.TRIMMED), F.round(geometric_mean_of(kept), digits))
    # Filters on a generated column read it; on a plain one they would repeat the whole computation.
    return gated.select(*key, F.inline(F.array(F.struct(gmean.alias("gmean"), "status"))))


def rolling_geomean(
    samples: DataFrame,
    days: int = C.WINDOW_DAYS,
    keep: int = C.WINDOW_SAMPLES,
    digits: int = 1,
    grid_dates: DataFrame | None = None,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Trailing ``days``-day, ``keep``-sample geometric mean for every grid cell.

    Input: samples (site, date, value).  Output: (site, date, gmean, status),
    one row per site x sampled date (or x ``grid_dates`` when given), or per
    row of ``cells`` (site, date).
    """
    states = status_and_mean(window_states(samples, days, keep, min_rows=keep), keep, digits, key=("site", "day", "until"))
    if cells is None:
        return at_dates(states, samples, days, grid_dates).select("site", "date", "gmean", "status")
    return at_cells(states, cells).withColumn("status", F.coalesce("status", F.lit(C.TOO_FEW)))


def rolling_geomean_by(samples: DataFrame, group: str) -> DataFrame:
    """The rolling mean of every group as if no other group had samples.

    ``samples`` has the ``group`` column, site, date and value.  A site is
    known by its group and name, and each group's sites meet only the dates
    that the group sampled itself.  A null group is a group of its own.
    """
    grouped = samples.select(
        group, F.when(F.col("site").isNotNull(), F.struct(F.col(group).alias("group"), "site")).alias("site"), "date", "value"
    )
    dates = grouped.where("date IS NOT NULL").select(F.col(group).alias("of"), "date").distinct()
    sites = sample_sites(grouped)
    cells = sites.join(dates, F.col("site.group").eqNullSafe(F.col("of"))).select("site", "date")
    means = rolling_geomean(grouped.select("site", "date", "value"), cells=cells)
    return means.select(F.col("site.group").alias(group), F.col("site.site").alias("site"), "date", "gmean", "status")


# --- Window audit: the same windows, opened up row by row --------------------


def window_bounds(grid: DataFrame, days: int = C.WINDOW_DAYS) -> DataFrame:
    """Exclusive window start of each grid cell: ``date - days``."""
    return grid.select("site", "date", F.date_sub("date", days).alias("window_start"))


def window_members(
    samples: DataFrame, days: int = C.WINDOW_DAYS, reached: Column | None = None, grid_dates: DataFrame | None = None
) -> DataFrame:
    """Interval join of grid cells to their site's samples in the window.

    One row per (cell, sample) with ``eval_date - days < date <= eval_date``.
    Each sample fans out to the at most ``days`` evaluation dates it can fall
    in; a semi join against the sampled dates keeps the grid dates.  These are
    bounded by the calendar and broadcast, so the fanned rows are not shuffled.
    ``reached`` (an array of dates) narrows the dates to which a sample fans
    out, ``grid_dates`` replaces the dates of ``samples``.  Further columns of
    ``samples`` are kept.
    """
    keyed = _keyed(samples)
    others = [c for c in samples.columns if c not in ("site", "date", "value")]
    if reached is None:
        reached = F.sequence(F.col("date"), F.date_add("date", days - 1))
    dates = (sample_dates(samples) if grid_dates is None else grid_dates).withColumnRenamed("date", "eval_date")
    fanned = keyed.select(
        "site",
        F.explode(reached).alias("eval_date"),
        "date",
        "value",
        *others,
    )
    return fanned.join(F.broadcast(dates), "eval_date", "left_semi").select("site", "eval_date", "date", "value", *others)


def trailing_count(samples: DataFrame, days: int = C.WINDOW_DAYS) -> DataFrame:
    """Sample rows (repeats and null values included) in each cell's window."""
    states = window_states(samples, days, min_rows=2**31 - 1).select("site", "day", "until", F.col("n").alias("n_samples"))
    return at_dates(states, samples, days).select("site", "date", "n_samples")


def sample_sufficiency(counts: DataFrame, keep: int = C.WINDOW_SAMPLES) -> DataFrame:
    """Classify each window as under, at or over ``keep`` samples."""
    n = F.col("n_samples")
    return counts.withColumn(
        "sufficiency",
        F.when(n < keep, "under").when(n == keep, "at").otherwise("over"),
    )


def over_full_members(samples: DataFrame, days: int = C.WINDOW_DAYS, keep: int = C.WINDOW_SAMPLES) -> DataFrame:
    """Members of the windows of more than ``keep`` rows, equal ones as one row with ``copies``.

    ``chosen`` marks the row that the window's trimming step takes a copy of.
    Both follow from the sampled days of a site: a repeated day is the earliest
    of a window once the repeated day before it has left.  So only samples and
    days are shuffled, not the members, of which each sample has up to ``days``.
    """
    full = window_states(samples, days, top=1, min_rows=keep + 1).where(F.col("n") > keep)
    spans = full.select("site", F.explode("days_desc.day").alias("of"), F.sequence("day", F.col("until") - 1).alias("span"))
    reached = spans.groupBy("site", F.date_from_unix_date("of").alias("date")).agg(F.flatten(F.collect_list("span")).alias("reached"))
    daily = _keyed(samples).groupBy("site", "date").agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col("value").isNull()).alias("c_null"), F.min("value").alias("low")
    )
    earlier = Window.partitionBy("site").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    repeated = F.max(F.when(F.col("c") >= 2, F.col("date"))).over(earlier)
    # The first evaluation date on which the day is the earliest repeated one; null if nothing is removed from it.
    first = F.when((F.col("c") >= 2) & (F.col("c_null") == 0), F.coalesce(F.date_add(repeated, days), F.col("date")))
    picks = daily.select("site", "date", "low", first.alias("first")).join(reached, ["site", "date"])
    rows = _keyed(samples).groupBy("site", "date", "value").agg(F.count(F.lit(1)).alias("copies"))
    marked = rows.join(picks, ["site", "date"]).select(
        "site", "date", "value", "copies", "reached", F.when(F.col("value") == F.col("low"), F.col("first")).alias("first")
    )
    # Dates sampled in smaller windows only are part of the grid too.
    members = window_members(marked, days, F.transform("reached", lambda d: F.date_from_unix_date(d)), sample_dates(samples))
    chosen = F.coalesce(F.col("eval_date") >= F.col("first"), F.lit(False))
    return members.select("site", "eval_date", "date", "value", "copies", chosen.alias("chosen"))


def _chosen_members(members: DataFrame, keep: int) -> DataFrame:
    """As ``over_full_members``, from the members of any windows."""
    cell = ["site", "eval_date"]
    per_day = members.groupBy(*cell, "date").agg(
        F.count(F.lit(1)).alias("c"),
        F.count_if(F.col("value").isNull()).alias("c_null"),
        F.min("value").alias("low"),
    )
    windows = (
        per_day.groupBy(*cell)
        .agg(
            F.sum("c").alias("n"),
            F.min(F.when(F.col("c") >= 2, F.struct("date", "c_null", "low"))).alias("pick"),
        )
        .where(F.col("n") > keep)
        .select(*cell, "pick")
    )
    chosen = F.coalesce(
        (F.col("pick.c_null") == 0) & (F.col("pick.date") == F.col("date")) & (F.col("pick.low") == F.col("value")),
        F.lit(False),
    )
    rows = members.groupBy(*cell, "date", "value").agg(F.count(F.lit(1)).alias("copies"))
    return rows.join(windows, cell).select(*cell, "date", "value", "copies", chosen.alias("chosen"))


def remove_one_duplicate(members: DataFrame, keep: int = C.WINDOW_SAMPLES) -> DataFrame:
    """One trimming step on every window of more than ``keep`` rows; smaller windows are left out.

    The chosen date is the window's earliest date with two or more rows; one
    row with the lowest value on it is removed.  A window is unchanged when no
    date repeats or a value on the chosen date is null.  Rows are handled as
    (row, multiplicity) so that no window or repeated row is ever gathered
    into one group.  ``members`` come from ``window_members``, or with the
    chosen rows already marked from ``over_full_members``.
    """
    marked = members if "chosen" in members.columns else _chosen_members(members, keep)
    kept = marked.withColumn("copies", (F.col("copies") - F.col("chosen").cast("int")).cast("int")).where("copies > 0")
    return kept.select("site", "eval_date", "date", "value", F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).drop("_copy")


def trimmed_days(days_desc: Column, n: Column, keep: int = C.WINDOW_SAMPLES) -> Column:
    """Survivors of repeated one-duplicate removal, as (day, value) structs.

    Days are processed oldest first; each repeated day gives up its lowest
    values until ``keep`` rows remain.  A day that must give up a row while
    holding a null, or running out of repeated days, empties the window
    (an empty array).  Windows of at most ``keep`` rows pass unchanged.
    """
    asc = F.reverse(days_desc)
    need = n - keep

    def excess(d: Column) -> Column:
        return F.greatest(d["n"] - 1, F.lit(0))

    before = F.transform(
        asc,
        lambda d, i: F.aggregate(F.slice(asc, 1, i), F.lit(0).cast("long"), lambda acc, x: acc + excess(x)),
    )
    removed = F.transform(
        F.arrays_zip(asc.alias("d"), before.alias("b")),
        lambda z: F.when(
            (z["d"]["n"] >= 2) & (z["b"] < need),
            F.least(excess(z["d"]), need - z["b"]),
        ).otherwise(F.lit(0).cast("long")),
    )
    plan = F.arrays_zip(asc.alias("d"), removed.alias("r"))
    total_excess = F.aggregate(asc, F.lit(0).cast("long"), lambda acc, x: acc + excess(x))
    blocked = F.exists(plan, lambda z: (z["r"] > 0) & (z["d"]["n_null"] > 0))
    valid = (n <= keep) | ((total_excess >= need) & ~blocked)

    def day_values(z: Column) -> Column:
        d = z["d"]
        untouched = F.concat(d["top"], F.array_repeat(F.lit(None).cast("double"), d["n_null"].cast("int")))
        values = F.when(z["r"] > 0, F.slice(d["top"], F.lit(1), (d["n"] - z["r"]).cast("int"))).otherwise(untouched)
        return F.transform(values, lambda v: F.struct(d["day"].alias("day"), v.alias("value")))

    kept = F.flatten(F.transform(plan, day_values))
    return F.when(valid, kept).otherwise(F.array().cast("array<struct<day:int,value:double>>"))


def trim_window(samples: DataFrame, days: int = C.WINDOW_DAYS, keep: int = C.WINDOW_SAMPLES) -> DataFrame:
    """Survivors of each window's trimming, one row per surviving sample.

    A window with more than ``keep`` dates runs out of repeated days, so nothing
    of it survives: its days are not looked at.
    """
    states = window_states(samples, days, keep).where((F.col("n") > 0) & (F.col("k") <= keep))
    kept = states.select("site", "day", "until", F.explode(trimmed_days(F.col("days_desc"), F.col("n"), keep)).alias("s"))
    return at_dates(kept, samples, days).select(
        "site", F.col("date").alias("eval_date"), F.date_from_unix_date("s.day").alias("date"), F.col("s.value").alias("value")
    )
