"""Parsing of the raw text columns of the payment feed.

Every parser is a native column expression (no Python per row): a strict regular
expression decides whether the text has an accepted form, and a ``try_cast`` reads it.
Anything else becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time forms: ISO date and time with an optional fraction of up to six
# digits and a zone (Z or +HH:MM / -HH:MM), or date and time separated by a space with no
# zone, which means UTC.
ISO_ZONED = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})\z"
PLAIN_UTC = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})\z"

# Accepted amount form after trimming white space: optional sign, digits, optional point
# followed by digits. Leading zeros are allowed.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

_WHITE_SPACE = " \t\n\r\f\v"
_EPOCH = "1970-01-01 00:00:00"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Turn a floating NaN into SQL NULL (NaN compares as a value in Spark)."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def utc_wall_clock(c: str | Column) -> Column:
    """An instant (``timestamp``) as zone-less UTC wall-clock time, whatever the
    session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_of(c)), F.lit(_EPOCH).cast("timestamp_ntz"))


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(utc_wall_clock(c))


def parse_event_time(c: str | Column) -> Column:
    """Parse event-time text to a zone-less UTC ``timestamp_ntz``.

    A zoned ISO text is validated by pattern and read as an instant (its own offset
    applies, impossible dates give null); the instant becomes UTC wall-clock time through
    its epoch microseconds, so the result does not depend on the session time zone.
    ``2018-11-15T05:18:49+03:00`` gives ``2018-11-15 02:18:49``. Zone-less text is UTC.
    """
    s = col_of(c)
    zoned = utc_wall_clock(s.try_cast("timestamp"))
    return (F.when(s.rlike(ISO_ZONED), zoned)
            .when(s.rlike(PLAIN_UTC), s.try_cast("timestamp_ntz"))
            .cast("timestamp_ntz"))


def parse_amount(c: str | Column) -> Column:
    """Parse signed amount text to a double; text that is not a plain decimal is null."""
    trimmed = F.btrim(col_of(c), F.lit(_WHITE_SPACE))
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double")).cast("double")
