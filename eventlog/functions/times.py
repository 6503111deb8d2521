"""Time parsing and calendar keys.  All keys are UTC (see ``session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with seconds, an optional fraction, and Z or a numeric
# offset.  Spark's own cast also accepts dates, spaces and missing zones,
# which the event archives must not.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)\z"

# Hourly archive names: YYYY-MM-DD-H.json.gz, the hour not zero-padded.
ARCHIVE_NAME = r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz\z"


def is_iso_datetime(col: Column) -> Column:
    return F.coalesce(col.rlike(ISO_DATETIME), F.lit(False))


def parse_iso_datetime(col: Column) -> Column:
    """The instant an ISO-8601 text names, or null when it is not one.

    The shape check rejects what the cast would wrongly accept; the ``try_``
    cast rejects impossible dates such as 2015-02-30.
    """
    return F.when(is_iso_datetime(col), F.try_to_timestamp(col))


def month_key(ts: Column) -> Column:
    """yyyyMM of a timestamp as an integer, e.g. 201506."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def month_end(ts: Column) -> Column:
    """Last day of the month of a timestamp, as a date."""
    return F.last_day(F.to_date(ts))


def month_label(ts: Column) -> Column:
    """yyyy.MM label, as used to name monthly indexes."""
    return F.date_format(ts, "yyyy.MM")


def chunk_start(ts: Column, seconds: int) -> Column:
    """Start of the fixed-length chunk holding ``ts``, aligned to the epoch."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


def utc_iso_seconds(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SSZ', any fraction of a second dropped."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def archive_name(hour_ts: Column) -> Column:
    """Archive name of the hour starting at ``hour_ts``."""
    return F.concat(F.date_format(hour_ts, "yyyy-MM-dd"), F.lit("-"), F.hour(hour_ts).cast("string"), F.lit(".json.gz"))


def archive_day(archive: Column) -> Column:
    return F.try_to_date(F.regexp_extract(archive, ARCHIVE_NAME, 1), "yyyy-MM-dd")


def archive_hour(archive: Column) -> Column:
    """Start of the hour an archive name denotes, or null for other names."""
    day = F.regexp_extract(archive, ARCHIVE_NAME, 1)
    hour = F.regexp_extract(archive, ARCHIVE_NAME, 2)
    return F.when(
        (day != "") & (hour.cast("int") < 24),
        F.try_to_timestamp(F.concat(day, F.lit(" "), F.lpad(hour, 2, "0"), F.lit(":00:00"))),
    )
