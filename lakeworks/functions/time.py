"""Time conversions that give the same answer whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp column."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / MICROS_PER_DAY).cast("int"))


def utc_date_from_seconds(epoch_seconds) -> Column:
    return F.date_from_unix_date(F.floor(_col(epoch_seconds) / 86_400).cast("int"))


def utc_date_from_millis(epoch_millis) -> Column:
    return F.date_from_unix_date(F.floor(_col(epoch_millis) / 86_400_000).cast("int"))


def seconds_to_timestamp(epoch_seconds) -> Column:
    """Epoch seconds (integer, decimal or double) to a timestamp, truncated to microseconds."""
    c = _col(epoch_seconds).cast("decimal(38,12)")
    return F.timestamp_micros(F.floor(c * F.lit(1_000_000)).cast("long"))


def parse_utc_timestamp(text, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse wall-clock text that is known to be UTC; unparsable text gives NULL."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("+0000")), F.lit(fmt + "Z"))


def parse_date_exact(text, fmt: str, regex: str) -> Column:
    """Parse a date only when the text matches ``regex`` in full, else NULL."""
    c = _col(text)
    parsed = F.to_date(F.try_to_timestamp(c, F.lit(fmt)))
    return F.when(c.rlike(regex), parsed)


def whole_years_between(start_date, end_date) -> Column:
    """Completed years from ``start_date`` to ``end_date`` (a person's age on ``end_date``)."""
    s, e = _col(start_date), _col(end_date)
    before_birthday = (F.month(e) < F.month(s)) | (
        (F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s)))
    return F.year(e) - F.year(s) - F.when(before_birthday, 1).otherwise(0)
