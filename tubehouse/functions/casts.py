"""Typed views of text fields: 64-bit counters and zoneless timestamps.

Each conversion gives null both for null input and for text that does not
convert; the ``is_bad_*`` predicates tell the two apart, so that a hidden
(null) counter stays valid while unreadable text is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits; the 64-bit range is checked by the cast.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# YYYY-MM-DDTHH:MM:SS, an optional fraction and an optional zone suffix.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bigint_text(text: Column | str) -> Column:
    """Counter text to BIGINT; null when null, not an integer, or beyond 64 bits."""
    s = _c(text).cast("string")
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("bigint"))


def is_bad_bigint(text: Column | str) -> Column:
    """True for non-null counter text that is not a 64-bit integer."""
    s = _c(text).cast("string")
    return s.isNotNull() & bigint_text(s).isNull()


def zoneless_timestamp(text: Column | str) -> Column:
    """``2022-03-01T10:00:00Z`` to TIMESTAMP_NTZ, with the zone suffix ignored.

    The written date-time is kept as is, so no session time zone can move it.
    A fraction is kept to microseconds.  Invalid text or dates give null.
    """
    s = _c(text)
    local = F.concat(
        F.substring(s, 1, 10),
        F.lit(" "),
        F.substring(s, 12, 8),
        F.regexp_extract(s, r"^.{19}(\.[0-9]{1,6})", 1),
    )
    return F.when(s.rlike(TIMESTAMP_TEXT), local.try_cast("timestamp_ntz"))


def is_bad_timestamp(text: Column | str) -> Column:
    """True for non-null time text that does not give a zoneless timestamp."""
    s = _c(text)
    return s.isNotNull() & zoneless_timestamp(s).isNull()
