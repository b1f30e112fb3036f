"""Response bodies of the results service: validity, parsing and numbering.

A body is *usable* when its status is 200 and it is a JSON array.  Bodies are
parsed on the executors with ``from_json`` against a declared schema (never an
inferred one): absent fields become null, unknown fields are ignored, and a
JSON number in a text field arrives as text (1.50 as 1.5).  Activities are numbered by
their 1-based position in the body, which makes ``(response_id,
activity_no)`` a repeatable key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffle.schemas import ACTIVITY_TEXT_FIELDS, RESPONSE_ACTIVITY, RESULT

# JSON as RFC 8259 defines it; by default the parser also takes 'text' and NaN.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_TEXTS = "array<string>"
_END = "end of body"


def is_json(body: Column) -> Column:
    """True when ``body`` is exactly one JSON value (RFC 8259); null is false.

    The body is read as the first element of an array whose second element is
    a fixed text.  Anything after the body's own value would come before it.
    """
    wrapped = F.concat(F.lit("["), body, F.lit(f',"{_END}"]'))
    rest = F.slice(F.from_json(wrapped, _TEXTS, _STRICT), 2, 2**31 - 1)
    return rest.eqNullSafe(F.array(F.lit(_END)))


def elements_of(body: Column) -> Column:
    """The elements of a body that is one complete JSON array, each as text; else null.

    Splits and validates in one parse, by the same closing element as :func:`is_json`.
    """
    wrapped = F.concat(F.lit("["), body, F.lit(f',["{_END}"]]'))
    parts = F.array(F.from_json(wrapped, f"array<{_TEXTS}>", _STRICT))
    # The parse is an argument here, so that it runs once however often it is looked at.
    return F.transform(parts, lambda p: F.when((F.size(p) == 2) & (F.get(p, F.lit(1)) == F.array(F.lit(_END))), F.get(p, F.lit(0))))[0]


def is_json_array(body: Column) -> Column:
    """True when ``body`` is a complete JSON text whose top level is an array."""
    return elements_of(body).isNotNull()


def rejection_reason(status: Column, body: Column) -> Column:
    """Why a response cannot be parsed: status, invalid_json, not_array; else null."""
    return (
        F.when(F.coalesce(status != 200, F.lit(True)), F.lit("status"))
        .when(is_json_array(body), F.lit(None))
        .when(is_json(body), F.lit("not_array"))
        .otherwise(F.lit("invalid_json"))
    )


def usable(responses: DataFrame) -> DataFrame:
    """Responses whose body can be parsed into activities."""
    return responses.where((F.col("status_code") == 200) & is_json_array(F.col("body")))


def quarantine(responses: DataFrame) -> DataFrame:
    """Every response that cannot be parsed, with its reason and body length."""
    reason = rejection_reason(F.col("status_code"), F.col("body"))
    return (
        responses.select(
            "response_id",
            "request_id",
            "status_code",
            reason.alias("reason"),
            F.char_length("body").cast("long").alias("body_chars"),
        )
        .where(F.col("reason").isNotNull())
    )


def _results_one_by_one(activity: Column) -> Column:
    """The results array of an activity's text, null for each element that is no object."""
    text = F.from_json(activity, "Results string")["Results"]
    return F.transform(F.from_json(text, _TEXTS), lambda element: F.from_json(element, RESULT))


def parse_bodies(responses: DataFrame, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """One row per element of each usable body: ``keep`` columns,
    ``activity_no`` (1-based position) and the activity fields as text.

    Elements are split first and parsed one by one, so an element that is no
    object costs only its own fields (null), never its neighbours.  Results are
    parsed along with their activity, and one by one only if that gives none.
    """
    ok = responses.where("status_code = 200")
    elements = ok.select(*keep, F.posexplode(elements_of(F.col("body"))).alias("pos", "element"))
    parsed = elements.select(*keep, "pos", "element", F.from_json("element", RESPONSE_ACTIVITY).alias("a"))
    return parsed.select(
        *keep,
        (F.col("pos") + 1).cast("long").alias("activity_no"),
        *[F.col("a")[f].alias(f) for f in ACTIVITY_TEXT_FIELDS],
        F.col("a.LastChangeDate").alias("LastChangeDate"),
        F.coalesce("a.Results", _results_one_by_one(F.col("element"))).alias("Results"),
    )


def parse_change_date(text: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss' read as that UTC instant, else null.

    The zone is appended explicitly so the session time zone plays no part.
    """
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))


def typed_activities(parsed: DataFrame) -> DataFrame:
    """Parsed activities with ``LastChangeDate`` as a timestamp."""
    return parsed.withColumn("LastChangeDate", parse_change_date(F.col("LastChangeDate")))
