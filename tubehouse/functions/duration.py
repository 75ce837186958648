"""ISO 8601 video durations to whole seconds, as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# P, optional weeks, optional days, a required T, optional hours, minutes and
# seconds; upper case, ASCII digits.  Only the start of the text must match, so
# the pattern is anchored at the start and left open at the end.
DURATION_PATTERN = r"^P(?:([0-9]+)W)?(?:([0-9]+)D)?T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?"

# Seconds per week, day, hour, minute and second, in group order.
UNIT_SECONDS = (604800, 86400, 3600, 60, 1)


# Longer times than this are not representable as a duration.
MAX_DAYS = 1_000_000_000


def duration_seconds(text: Column | str) -> Column:
    """Seconds in a duration such as ``PT1H2M3S``, or null where it does not convert.

    Exactly ``P0D`` is 0.  Otherwise the start of the text must match
    ``P[nW][nD]T[nH][nM][nS]``; absent parts count as zero and anything after
    the matched prefix is ignored (``PT1M30.5S`` is 60).  No match, null,
    empty text or a total of ``MAX_DAYS`` days or more gives null.
    """
    s = F.col(text) if isinstance(text, str) else text
    total = F.lit(0).cast("bigint")
    for group, unit in enumerate(UNIT_SECONDS, start=1):
        digits = F.regexp_extract(s, DURATION_PATTERN, group)
        part = F.when(digits == "", F.lit(0).cast("bigint")).otherwise(digits.try_cast("bigint"))
        total = F.try_add(total, F.try_multiply(part, F.lit(unit).cast("bigint")))
    return (
        F.when(s == "P0D", F.lit(0).cast("bigint"))
        .when(s.rlike(DURATION_PATTERN) & (total < MAX_DAYS * 86400), total)
        .otherwise(F.lit(None).cast("bigint"))
    )
