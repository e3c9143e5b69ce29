"""Column expressions for event timestamps delivered as text.

Operational systems deliver ``transaction_timestamp`` as text in a few UTC
spellings.  Readable forms are ``YYYY-MM-DD HH:MM:SS`` with an optional
fraction of up to six digits, a space or ``T`` between date and time, and an
optional ``Z`` or ``+00:00`` suffix.  Everything else (day-first dates,
``N/A``, empty text, impossible dates) is unreadable and yields NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The readable spellings: date, separator, time, optional fraction, optional UTC suffix.
READABLE_TS_PATTERN = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.(\d{1,6}))?(Z|\+00:00)?$"


def parse_event_timestamp(text: Column) -> Column:
    """Parse a text timestamp to a UTC instant, NULL when unreadable.

    The session time zone must be UTC (see ``fraudlake.session.use_utc``).
    Fractions are right-padded to microseconds before parsing, and
    ``try_to_timestamp`` turns impossible calendar values into NULL.
    """
    matches = text.rlike(READABLE_TS_PATTERN)
    day = F.regexp_extract(text, READABLE_TS_PATTERN, 1)
    clock = F.regexp_extract(text, READABLE_TS_PATTERN, 2)
    frac = F.rpad(F.regexp_extract(text, READABLE_TS_PATTERN, 4), 6, "0")
    normalized = F.concat(day, F.lit(" "), clock, F.lit("."), frac)
    parsed = F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return F.when(matches, parsed)


def as_utc(moment: dt.datetime | None) -> dt.datetime | None:
    """A Python datetime as a UTC instant; one without a zone is taken to be in UTC.

    Spark reads zoneless datetimes in the zone of the machine that plans the job.
    """
    return moment.replace(tzinfo=dt.timezone.utc) if moment is not None and moment.tzinfo is None else moment


def instant(moment: dt.datetime | None) -> Column:
    """A timestamp literal that doesn't depend on the machine's zone."""
    return F.lit(as_utc(moment)).cast("timestamp")


def from_micros(micros: int | None) -> dt.datetime | None:
    """Microseconds since the epoch as a zoneless UTC datetime."""
    return None if micros is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)


def minute_of_day_key(ts: Column) -> Column:
    """UTC time of day truncated to the minute, as ``HH:mm:00`` text."""
    return F.date_format(ts, "HH:mm:00")

