import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import types as T

SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def day(d):
    """Day ``d`` counted from 2023-01-01 (day 1), as the golden windows use it."""
    return dt.date(2022, 12, 31) + dt.timedelta(days=d)


def normalise(rows):
    """Sortable tuples with floats rounded and None kept comparable."""
    out = []
    for r in rows:
        t = []
        for v in r:
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            if isinstance(v, float):
                v = None if math.isnan(v) else round(v, 6)
            t.append(v)
        out.append(tuple(t))
    return sorted(out, key=lambda x: tuple((v is None, str(v)) for v in x))


def stepwise_trim(rows, keep=5):
    """Model of the trimming loop: remove the lowest value on the earliest
    repeated date until ``keep`` rows remain.  ``rows`` are (date, value).
    Returns the survivors, or [] when the loop cannot proceed."""
    window = list(rows)
    if len(window) <= keep:
        return window
    while len(window) > keep:
        counts = {}
        for d, _ in window:
            counts[d] = counts.get(d, 0) + 1
        repeated = [d for d, c in counts.items() if c > 1]
        if not repeated:
            return []
        chosen = min(repeated)
        values = [v for d, v in window if d == chosen]
        if any(v is None for v in values):
            return []
        low = min(values)
        window.remove((chosen, low))
    return window


def stepwise_status(rows, keep=5):
    """Model of one grid cell: (gmean rounded, status) from (date, value) rows."""
    n = len(rows)
    k = len({d for d, _ in rows})
    if n < keep:
        return None, "too_few"
    if k > keep:
        return None, "too_many_dates"
    if any(v is None for _, v in rows):
        return None, "missing_value"
    survivors = stepwise_trim(rows, keep)
    if any(v <= 0 for _, v in survivors):
        return None, "non_positive"
    mean = math.exp(sum(math.log(v) for _, v in survivors) / keep)
    rounded = float(Decimal(repr(mean)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
    return rounded, ("exact" if n == keep else "trimmed")
