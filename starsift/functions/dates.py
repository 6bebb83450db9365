"""UTC date functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds

from starsift.functions.columns import ColumnOrName

_SECONDS_PER_DAY = 24 * 60 * 60


def time_bucket(instant: ColumnOrName, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket, ``seconds`` wide, containing ``instant``."""
    return floor(unix_seconds(instant) / seconds)


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, _SECONDS_PER_DAY).cast("int"))


def utc_month(instant: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(instant), "month")
