"""Column-level helpers built from Spark's built-in functions (they stay inside codegen)."""

from lakeworks.functions.time import (
    parse_date_exact,
    parse_utc_timestamp,
    seconds_to_timestamp,
    utc_date,
    utc_date_from_millis,
    utc_date_from_seconds,
    whole_years_between,
)

__all__ = [
    "parse_date_exact",
    "parse_utc_timestamp",
    "seconds_to_timestamp",
    "utc_date",
    "utc_date_from_millis",
    "utc_date_from_seconds",
    "whole_years_between",
]
