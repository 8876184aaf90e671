"""Time conversions that do not depend on the session time zone.

Order times arrive as UTC epoch seconds and change times as ISO-8601 text with
an offset.  Every conversion here works on the instant itself, so the same
input gives the same result whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# ISO-8601 with an explicit offset ("Z", "+01:00", "-05:00"); fraction optional.
CHANGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_instant(epoch: Column | str) -> Column:
    """Epoch seconds to a timestamp (null stays null)."""
    return F.timestamp_seconds(_col(epoch))


def epoch_utc_midnight(epoch: Column | str) -> Column:
    """Epoch seconds truncated to UTC midnight, as a timestamp."""
    e = _col(epoch)
    return F.timestamp_seconds(e - F.pmod(e, F.lit(SECONDS_PER_DAY)))


def instant_utc_midnight(ts: Column | str) -> Column:
    """A timestamp truncated to UTC midnight, independent of the session zone."""
    return epoch_utc_midnight(F.unix_seconds(_col(ts)))


def change_instant(text: Column | str) -> Column:
    """Parse a change time such as ``2026-01-03T05:20:34.745+01:00``.

    The offset is honoured, so text order and time order may differ.  Text
    that is not a valid time with an offset gives null (the row is ignored by
    the change-data-capture operators).
    """
    return F.try_to_timestamp(_col(text), F.lit(CHANGE_TIME_FORMAT))


def file_window_start(landing_file: Column | str) -> Column:
    """Window start of a landing file named ``.../yyyyMMddTHHmmss-...``.

    The 15 characters after the last ``/`` are read as a UTC time.
    """
    stem = F.substring(F.substring_index(_col(landing_file), "/", -1), 1, 15)
    return F.try_to_timestamp(F.concat(stem, F.lit("Z")), F.lit("yyyyMMdd'T'HHmmssX"))
