"""Time text checks, zone conversion and formatting.

All functions return Column expressions, so they run inside Spark's generated
code. Zone-less times are ``TIMESTAMP_NTZ`` and every helper here avoids the
session time zone, which would otherwise shift wall times on output.
"""

from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import pairwise
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCE_ZONE = "America/Chicago"
TARGET_ZONE = "America/New_York"

# An ISO local date-time: date, 'T' or space, time, optional fraction.
ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
# The same followed by 'Z' or a numeric offset such as +00:00, -0500 or +01.
ISO_ZONED = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)\z"
)
# Export files: space-separated, fraction of 1 to 9 digits.
EXPORT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"


def parse_local(text: Column) -> Column:
    """ISO local text to TIMESTAMP_NTZ; null when the text is not a real ISO local time."""
    return F.when(
        text.rlike(ISO_LOCAL),
        F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"),
    )


def parse_export_time(text: Column) -> Column:
    """Export-file time text to TIMESTAMP_NTZ; null unless it is 'yyyy-MM-dd HH:mm:ss[.f{1,9}]'."""
    return F.when(text.rlike(EXPORT_TIME), text.try_cast("timestamp_ntz"))


@cache
def change_hours(zone: str) -> list[int]:
    """The hours of the day in which clocks in ``zone`` were or will be changed since 1900, with the hours next to them."""
    step, hours = timedelta(hours=6), set()
    moments = [datetime(1900, 1, 1, tzinfo=UTC) + step * k for k in range(200 * 1461)]
    clocks = [m.astimezone(ZoneInfo(zone)).replace(tzinfo=None) for m in moments]
    for moment, (before, after) in zip(moments, pairwise(clocks)):
        if after - before != step:
            walls = [(moment + timedelta(hours=k)).astimezone(ZoneInfo(zone)).replace(tzinfo=None) for k in range(7)]
            for first, last in pairwise(walls):
                if last - first != timedelta(hours=1):
                    low, high = sorted((first, last))
                    hours |= {(low + timedelta(hours=k)).hour for k in range(-1, int((high - low) / timedelta(hours=1)) + 2)}
    return sorted(hours)


def utc_near_changes(local: Column, zone: str) -> Column:
    """``local`` read in ``zone`` as UTC, or null at hours of the day in which clocks are never changed.

    Spark looks a zone up for each row, which takes longer than parsing the time.
    """
    near = F.hour(local).isin(change_hours(zone)) | (F.year(local) <= 1900)
    return F.when(near, F.convert_timezone(F.lit(zone), F.lit("UTC"), local))


def classify_time(text: Column, local: Column, utc: Column, zone: str = SOURCE_ZONE) -> Column:
    """Problem of a time text given its parsed wall time ``local`` and ``utc_near_changes`` of it.

    A wall time is skipped when converting it to UTC and back does not return
    it, and repeated when the instant an hour earlier or later shows the same
    wall time. Null text gives null.
    """
    hour = F.make_dt_interval(hours=F.lit(1))

    def back(u: Column) -> Column:
        return F.convert_timezone(F.lit("UTC"), F.lit(zone), u)

    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(local.isNull() & parse_local(F.regexp_extract(text, ISO_ZONED, 1)).isNotNull(), F.lit("has_zone"))
        .when(local.isNull(), F.lit("unparseable"))
        .when(back(utc) != local, F.lit("skipped"))
        .when((back(utc + hour) == local) | (back(utc - hour) == local), F.lit("repeated"))
        .otherwise(F.lit("ok"))
    )


def time_problem(text: Column, zone: str = SOURCE_ZONE) -> Column:
    """Classify a fill time text: has_zone, unparseable, skipped, repeated or ok (null for null)."""
    local = parse_local(text)
    return classify_time(text, local, utc_near_changes(local, zone), zone)


def with_time_check(
    df: DataFrame, text: str = "timeStamp", zone: str = SOURCE_ZONE, problem: str = "time_problem"
) -> DataFrame:
    """Add ``_local`` (the parsed wall time) and ``problem`` to ``df``.

    The parsed and UTC times are projected once as columns, so the checks in
    the classification reuse them instead of parsing the text in every branch.
    """
    with_local = df.withColumn("_local", parse_local(F.col(text)))
    with_utc = with_local.withColumn("_utc", utc_near_changes(F.col("_local"), zone))
    return with_utc.withColumn(
        problem, classify_time(F.col(text), F.col("_local"), F.col("_utc"), zone)
    ).drop("_utc")


def convert_zone(local: Column, source: str = SOURCE_ZONE, target: str = TARGET_ZONE) -> Column:
    """Wall time in ``source`` to wall time in ``target``, both zone-less."""
    return F.convert_timezone(F.lit(source), F.lit(target), local)


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less time, independent of the session zone."""
    return (
        F.unix_date(ts.cast("date")).cast("long") * F.lit(86_400_000_000)
        + F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    )


def instant_micros(local: Column, zone: str = SOURCE_ZONE) -> Column:
    """Microseconds since the epoch of a wall time read in ``zone``."""
    return ntz_micros(F.convert_timezone(F.lit(zone), F.lit("UTC"), local))


def format_us_time(ts: Column) -> Column:
    """'MM/dd/yyyy HH:mm:ss' with the fraction dropped, built from the zone-free text of ts."""
    s = ts.cast("string")
    return F.concat(
        F.substring(s, 6, 2),
        F.lit("/"),
        F.substring(s, 9, 2),
        F.lit("/"),
        F.substring(s, 1, 4),
        F.lit(" "),
        F.substring(s, 12, 8),
    )


def minute_index(ts: Column) -> Column:
    """Whole minutes since 1970 of a zone-less time; monotone in ts."""
    return (
        F.unix_date(ts.cast("date")).cast("long") * F.lit(1440)
        + F.hour(ts).cast("long") * F.lit(60)
        + F.minute(ts).cast("long")
    )


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    """The first day of a date's month."""
    return F.trunc(day, "month")
