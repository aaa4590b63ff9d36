"""Arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_clock_time(text: Column) -> Column:
    """Strictly parse `YYYY-MM-DD HH:MM:SS`. Return null for other formats and invalid timestamps."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def start_of_hour(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return moment - F.make_dt_interval(
        mins=F.minute(moment), secs=F.extract(F.lit("SECOND"), moment)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from `start` to `end`, rounded towards negative infinity."""
    return F.floor((end - start).cast("decimal(20,6)")).cast("bigint")


def load_timestamp(moment: datetime | None = None) -> Column:
    """Return a timestamp literal for all rows in a load: `moment` or the current time, truncated to seconds."""
    return F.lit((moment or datetime.now(UTC)).replace(microsecond=0))
