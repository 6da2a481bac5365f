"""Date and time expressions that are independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightcast.settings import LOCAL_TIMEZONE

WEEKDAY_LABELS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")
_SECONDS_PER_DAY = 86_400


def utc_date(instant: Column) -> Column:
    """Return the date of a timestamp in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def local_date(instant: Column, zone: str = LOCAL_TIMEZONE) -> Column:
    """Return the date of a timestamp in ``zone``."""
    return utc_date(F.from_utc_timestamp(instant, zone))


def format_local_time(instant: Column, zone: str = LOCAL_TIMEZONE) -> Column:
    """An instant on the 12-hour clock of ``zone``, like ``2023-11-15 09:05 AM``."""
    second_of_day = F.pmod(
        F.unix_seconds(F.from_utc_timestamp(instant, zone)), F.lit(_SECONDS_PER_DAY)
    )
    hour = F.floor(second_of_day / 3600)
    return F.concat(
        local_date(instant, zone).cast("string"),
        F.lit(" "),
        _pad_two_digits((hour + 11) % 12 + 1),
        F.lit(":"),
        _pad_two_digits(F.floor(second_of_day / 60) % 60),
        F.when(hour < 12, " AM").otherwise(" PM"),
    )


def _pad_two_digits(number: Column) -> Column:
    return F.lpad(number.cast("string"), 2, "0")


def weekday_label(day: Column) -> Column:
    """Return the abbreviated weekday name, ``Sun`` to ``Sat``."""
    return F.get(F.lit(list(WEEKDAY_LABELS)), F.dayofweek(day) - 1)
