"""Calendar of hourly archives: which hours a selection covers, which are on
hand.  Rows are generated by Spark (``sequence`` + ``explode``) from the
selection bounds, so their number is fixed by the calendar, not by data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlog.functions.times import archive_name

FIRST_YEAR = 2015


def _bounds(year: int | None, month: int | None, day: int | None, today: dt.date) -> tuple[dt.date, dt.date] | None:
    """First and last date of a selection (None when it selects nothing)."""
    years = [year] if year is not None else list(range(FIRST_YEAR, today.year + 1))
    lo_y, hi_y = min(years), max(years)
    lo_m, hi_m = (month, month) if month is not None else (1, 12)
    if not 1 <= lo_m <= 12:
        return None
    lo = dt.date(lo_y, lo_m, 1)
    hi_next = dt.date(hi_y + (hi_m == 12), hi_m % 12 + 1, 1)
    return lo, hi_next - dt.timedelta(days=1)


def selected_days(
    spark: SparkSession, year: int | None = None, month: int | None = None, day: int | None = None,
    today: dt.date | None = None,
) -> DataFrame:
    """One row per valid calendar date in the selection (column ``day``).

    Omitted parts mean all of them; years default to 2015 through the
    current year.  Dates are generated over the bounding range and then
    filtered on each given part, so an impossible date (2015-02-30) is
    simply never generated.
    """
    today = today or dt.date.today()
    bounds = _bounds(year, month, day, today)
    if bounds is None:
        return spark.createDataFrame([], "day date")
    lo, hi = bounds
    days = spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("interval 1 day"))).alias("day"))
    if month is not None:
        days = days.where(F.month("day") == month)
    if day is not None:
        days = days.where(F.dayofmonth("day") == day)
    return days


def hourly_manifest(days: DataFrame) -> DataFrame:
    """Every UTC hour of the given days with its archive name."""
    hours = days.select("day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    start = F.to_timestamp(F.col("day")) + F.make_dt_interval(hours=F.col("hour"))
    return hours.select(archive_name(start).alias("archive"), "day", F.col("hour").cast("int").alias("hour"))


def mark_present(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Add ``present``: the listing holds an archive of that exact name.

    A left join on the archive name; both sides are bounded by the
    calendar (one row per hour), so the planner may broadcast either.
    """
    names = listing.select("archive").distinct().withColumn("_on_hand", F.lit(True))
    return manifest.join(names, "archive", "left").select(
        "archive", "day", "hour", F.coalesce(F.col("_on_hand"), F.lit(False)).alias("present")
    )


def missing_gaps(spark: SparkSession, listing: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Maximal runs of consecutive hours in ``first``..``last`` with no
    archive: gap_start, gap_end (exclusive), hours, days_affected.

    Gaps-and-islands over the missing hours: an hour's index minus its rank
    is constant along a run.  The rows are the missing hours of a fixed
    calendar range (at most 24 per day), never data rows.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))).alias("day")
    )
    manifest = mark_present(hourly_manifest(days), listing)
    missing = manifest.where(~F.col("present")).select(
        (F.to_timestamp(F.col("day")) + F.make_dt_interval(hours=F.col("hour"))).alias("h")
    )
    idx = (F.unix_seconds(F.col("h")) / 3600).cast("bigint")
    w = Window.orderBy("h")
    runs = missing.withColumn("_grp", idx - F.row_number().over(w))
    return runs.groupBy("_grp").agg(
        F.min("h").alias("gap_start"),
        (F.max("h") + F.expr("interval 1 hour")).alias("gap_end"),
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.countDistinct(F.to_date("h")).cast("int").alias("days_affected"),
    ).drop("_grp")
