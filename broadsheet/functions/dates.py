"""Date and ``timestamp_ntz`` expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_YEAR = r"(?!0000)\d{4}"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?"
_ZONE = r"(?: *(?:Z|UT|[A-Z]{3,4}|[+-]\d\d:?\d\d))?"
_ISO_8601 = rf"(?i)\A *({_YEAR}-\d\d-\d\d)(?:[T ]({_TIME}){_ZONE})? *\z"
_RFC_822 = (
    rf"(?i)\A *(?:[A-Z]{{3}}, +)?(\d\d?) +([A-Z]{{3}}) +({_YEAR}) +({_TIME}){_ZONE} *\z"
)


def parse_feed_date(text: Column) -> Column:
    """Parse an ISO 8601 or RFC 822 date as ``timestamp_ntz``, returning null for any other input.

    A time zone is accepted but ignored, so articles keep the publisher's local date.
    """
    month = F.find_in_set(F.lower(F.regexp_extract(text, _RFC_822, 2)), F.lit(_MONTHS))
    iso_replacement = F.concat(F.lit("$3-"), month.cast("string"), F.lit("-$1 $4"))
    return (
        F.when(text.rlike(_RFC_822), F.regexp_replace(text, _RFC_822, iso_replacement))
        .when(text.rlike(_ISO_8601), F.regexp_replace(text, _ISO_8601, "$1 $2"))
        .try_cast("timestamp_ntz")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return F.floor((end - start).cast("decimal(20,6)")).cast("long")


def epoch_seconds(time: Column) -> Column:
    """Return the whole seconds since the Unix epoch."""
    return seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), time)


def to_day(time: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return (F.col(time) if isinstance(time, str) else time).cast("date")


def format_date(time: Column | str) -> Column:
    """Format as ``yyyy-MM-dd``, omitting the plus sign that Spark adds to five-digit years."""
    return F.replace(to_day(time).cast("string"), F.lit("+"), F.lit(""))


def month_start(time: Column | str) -> Column:
    """Truncate to the first day of the month."""
    return F.trunc(to_day(time), "month")


def week_start(time: Column | str) -> Column:
    """Truncate to the first day of the week (Monday)."""
    return F.trunc(to_day(time), "week")


def hour_of(time: Column | str) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return to_day(time).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))


def iso_text(time: Column | str) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss.ffffff``, always with six fractional digits."""
    second = F.extract(F.lit("second"), time).cast("string")
    return F.format_string(
        "%sT%02d:%02d:%s",
        format_date(time),
        F.hour(time),
        F.minute(time),
        F.lpad(second, 9, "0"),
    )
