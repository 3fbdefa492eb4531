"""Timestamp rules: strict ISO instants, loose calendar reading, run ids."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestack.functions.text import trim_spaces

# Open end of a current version's validity interval.
END_OF_TIME = datetime(2300, 1, 1, 0, 0, 0, tzinfo=timezone.utc)
END_OF_TIME_SQL = "TIMESTAMP '2300-01-01 00:00:00'"

_ISO_EXACT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
# A year, a year-month or a day, a day optionally followed by a time.
_LOOSE_SHAPE = r"^\d{4}(-\d{2}(-\d{2}([ T].*)?)?)?$"

# Zone of the run-folder names: UTC+05:30.
RUN_ID_OFFSET = timedelta(hours=5, minutes=30)
RUN_ID_FORMAT = "%Y%m%d_%H%M%S"


def iso_instant(c: Column) -> Column:
    """A cell exactly ``yyyy-MM-ddTHH:mm:ssZ`` (after trimming spaces) as its
    UTC instant; any other cell, or an impossible date, gives NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(_ISO_EXACT), F.try_to_timestamp(t, F.lit(_ISO_FORMAT)))


def loose_timestamp(c: Column) -> Column:
    """Loose reading of a day: ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd`` with an
    optional time, missing parts at their start, read in UTC; else NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(_LOOSE_SHAPE), t.try_cast("timestamp"))


def as_utc(ts: datetime) -> datetime:
    """Treat a naive datetime as UTC."""
    return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def run_id_for(run_ts: datetime) -> str:
    """Folder name of a run: its time in UTC+05:30 as ``yyyyMMdd_HHmmss``."""
    return (as_utc(run_ts).astimezone(timezone.utc) + RUN_ID_OFFSET).strftime(RUN_ID_FORMAT)


def run_time_of(run_id: Column) -> Column:
    """The instant that a run folder's name stands for."""
    return F.to_timestamp(F.concat(run_id, F.lit("+0530")), "yyyyMMdd_HHmmssZ")


def ts_literal(ts: datetime) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    return F.lit(as_utc(ts)).cast("timestamp")
