"""Nested lab results: unnesting, analyte filters and the sample cleaning chain.

Results stay nested in ``activities`` until they are needed.  Every operator
here selects the individual result fields it uses as arrays
(``Results.<field>``) and zips them, so the Parquet scan reads only those
nested columns; the long free-text ``ResultComment`` is never read unless a
caller asks for it.  The zipped array is exploded with ``posexplode`` and
filtered by plain column predicates, which whole-stage code generation
compiles (higher-order array filters would be interpreted per element).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffle.constants import ECOLI, PRECOMPUTED_CODE
from riffle.functions.text import parse_sample_date, parse_value, strip_qualifiers
from riffle.schemas import ACTIVITY_COLUMNS, RESULT_FIELDS


# Result fields the analyte predicates read.
_PREDICATE_FIELDS = ("CharacteristicName", "StatisticalBaseCode")


def select_results(
    activities: DataFrame,
    parent: Sequence[str] = ("ActivityIdentifier",),
    fields: Sequence[str] = RESULT_FIELDS,
    where: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """One row per nested result: parent columns, result_no, then result fields.

    ``where`` is a predicate on the result struct, applied right after the
    explode in the same code-generated stage.  Activities with a null or empty
    ``Results`` give no rows; repeated activity rows give their results again.
    """
    read = list(fields)
    if where is not None:
        read += [f for f in _PREDICATE_FIELDS if f not in read]
    zipped = F.arrays_zip(*[F.col(f"Results.{f}").alias(f) for f in read])
    exploded = activities.select(*parent, F.posexplode(zipped).alias("pos", "r"))
    if where is not None:
        exploded = exploded.where(where(F.col("r")))
    return exploded.select(
        *parent,
        (F.col("pos") + 1).cast("int").alias("result_no"),
        *[F.col("r")[f].alias(f) for f in fields],
    )


def unnest_results(activities: DataFrame) -> DataFrame:
    """Stack all nested results, tagged with their activity and 1-based position."""
    return select_results(activities)


def attach_activity(activities: DataFrame) -> DataFrame:
    """The wide results table: each result next to its activity's site and start date."""
    return select_results(
        activities,
        parent=("ActivityIdentifier", "MonitoringLocationIdentifier", "StartDate"),
        fields=("CharacteristicName", "StatisticalBaseCode", "ResultValue"),
    ).select(
        "ActivityIdentifier",
        "result_no",
        "MonitoringLocationIdentifier",
        "StartDate",
        "CharacteristicName",
        "StatisticalBaseCode",
        "ResultValue",
    )


def flatten_results(activities: DataFrame) -> DataFrame:
    """Every activity column (but Results) next to every field of each result."""
    parent = [c for c in ACTIVITY_COLUMNS if c != "Results"]
    return select_results(activities, parent=parent)


def is_characteristic(name: str) -> Callable[[Column], Column]:
    """Predicate on a nested result: exact analyte name (case and blanks matter)."""
    return lambda r: r["CharacteristicName"] == F.lit(name)


def is_raw_measurement(code: str = PRECOMPUTED_CODE, keep_null: bool = False) -> Callable[[Column], Column]:
    """Predicate on a nested result: not a lab-stored mean; a null code fails too, unless ``keep_null``."""
    return lambda r: F.coalesce(r["StatisticalBaseCode"] != F.lit(code), F.lit(keep_null))


def raw_characteristic(name: str, keep_null: bool = False) -> Callable[[Column], Column]:
    """Predicate: raw (not precomputed) results of one analyte."""
    named, raw = is_characteristic(name), is_raw_measurement(keep_null=keep_null)
    return lambda r: named(r) & raw(r)


_SAMPLE_PARENT = ("ActivityIdentifier", "MonitoringLocationIdentifier", "StartDate")


def filter_characteristic(activities: DataFrame, name: str = ECOLI) -> DataFrame:
    """Results of one analyte, matched exactly by name, with their activity."""
    return select_results(
        activities,
        parent=_SAMPLE_PARENT,
        fields=("StatisticalBaseCode", "ResultValue"),
        where=is_characteristic(name),
    ).select(
        "ActivityIdentifier",
        "result_no",
        "MonitoringLocationIdentifier",
        "StartDate",
        "StatisticalBaseCode",
        "ResultValue",
    )


def drop_precomputed(results: DataFrame, code: str = PRECOMPUTED_CODE) -> DataFrame:
    """Drop lab-stored geometric means; a null statistic code is dropped as well."""
    return results.where(
        F.col("StatisticalBaseCode").isNotNull() & (F.col("StatisticalBaseCode") != code)
    )


def raw_results(
    activities: DataFrame,
    name: str = ECOLI,
    fields: Sequence[str] = ("StatisticalBaseCode", "ResultValue"),
    parent: Sequence[str] = _SAMPLE_PARENT,
    keep_null: bool = False,
) -> DataFrame:
    """Raw results of one analyte: the filter and the precomputed-mean drop, fused.

    Both predicates run on the nested array before it is exploded.  Results
    without a statistic code count as raw only with ``keep_null``.
    """
    return select_results(
        activities, parent=parent, fields=fields, where=raw_characteristic(name, keep_null)
    )


def project_samples(results: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Narrow results to site, date text and value text, renamed, unchanged; ``carry`` columns stay too."""
    return results.select(
        *carry,
        F.col("MonitoringLocationIdentifier").alias("site"),
        F.col("StartDate").alias("date_text"),
        F.col("ResultValue").alias("value_text"),
    )


def type_samples(projected: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Parse date and value text into a typed sample; unreadable text becomes null."""
    return projected.select(
        *carry,
        "site",
        parse_sample_date("date_text").alias("date"),
        parse_value(strip_qualifiers("value_text")).alias("value"),
    )


def clean_samples(activities: DataFrame, name: str = ECOLI, keep_null: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """The whole cleaning chain: raw results of one analyte as (site, date, value).

    Every activities row counts, repeated rows again; rows whose site, date or
    value cannot be read are kept with nulls.  ``carry`` names activity columns
    to keep in front.  No shuffle: this is one pipelined scan-and-project stage.
    """
    parent = (*carry, "MonitoringLocationIdentifier", "StartDate")
    raw = raw_results(activities, name, fields=("ResultValue",), parent=parent, keep_null=keep_null)
    return type_samples(project_samples(raw, carry), carry)


def sort_samples(samples_with_text: DataFrame) -> DataFrame:
    """Order samples by site, then by the date text they came from, nulls last."""
    return samples_with_text.orderBy(
        F.col("site").asc_nulls_last(), F.col("date_text").asc_nulls_last()
    )
