"""Column expressions: pure, JVM-side functions of columns, no Python UDFs."""

from riffle.functions.text import (
    month_label,
    month_start,
    parse_sample_date,
    parse_value,
    strip_qualifiers,
    water_year,
)

__all__ = [
    "month_label",
    "month_start",
    "parse_sample_date",
    "parse_value",
    "strip_qualifiers",
    "water_year",
]
