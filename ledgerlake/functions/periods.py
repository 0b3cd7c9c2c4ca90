"""Month keys, calendar days and partition labels as Spark column expressions.

Month keys are integers ``yyyyMM``. All arithmetic is integer arithmetic on the
key, so it stays inside whole-stage code generation and never depends on the
session time zone or on ANSI parsing rules.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_month(month: Column | str) -> Column:
    """True when the key is a real ``yyyyMM`` month (year 1..9999, month 01..12).

    NULL keys give false, so the result can be counted directly.
    """
    m = _col(month)
    valid = (m >= 101) & (m <= 999912) & ((m % 100) >= 1) & ((m % 100) <= 12)
    return F.coalesce(valid, F.lit(False))


def prior_month_key(month: Column | str) -> Column:
    """The ``yyyyMM`` key of the calendar month before; 202201 gives 202112.

    A key that is not a real month gives NULL.
    """
    m = _col(month)
    prior = F.when((m % 100) == 1, m - 89).otherwise(m - 1)
    return F.when(is_valid_month(m) & (m >= 201), prior).cast("int")


def month_year_label(month: Column | str) -> Column:
    """Four-digit year of a ``yyyyMM`` key as text, NULL when the key is not a month."""
    m = _col(month)
    return F.when(is_valid_month(m), F.lpad(F.floor(m / 100).cast("string"), 4, "0"))


def month_number_label(month: Column | str) -> Column:
    """Two-digit, zero-padded month of a ``yyyyMM`` key, NULL when the key is not a month."""
    m = _col(month)
    return F.when(is_valid_month(m), F.lpad((m % 100).cast("string"), 2, "0"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def snapshot_labels(run_time: datetime) -> dict[str, str]:
    """Partition labels of a run: year, month, day and ``snapshot_id`` in UTC.

    The run time is a job parameter, so the labels are computed once here and
    attached to the rows as literals. A naive time is taken to be UTC.
    """
    t = run_time if run_time.tzinfo else run_time.replace(tzinfo=timezone.utc)
    t = t.astimezone(timezone.utc)
    return {
        "year": f"{t.year:04d}",
        "month": f"{t.month:02d}",
        "day": f"{t.day:02d}",
        "snapshot_id": t.strftime("%Y%m%dT%H%M%SZ"),
    }
