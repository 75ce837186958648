"""A tag list as the array text a relational text column receives."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An element is quoted when it is empty, spells NULL in any case, or holds
# white space, a comma, a double quote, a backslash or a brace.
NEEDS_QUOTES = r'[\s,"\\{}]'


def _element(x: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.regexp_replace(x, r'(["\\])', r'\\$1'), F.lit('"'))
    return (
        F.when(x.isNull(), F.lit("NULL"))
        .when((x == "") | (F.lower(x) == "null") | x.rlike(NEEDS_QUOTES), quoted)
        .otherwise(x)
    )


def tags_as_text(tags: Column | str) -> Column:
    """``['a', 'b c']`` to ``{a,"b c"}``; an empty list is ``{}``, null stays null.

    A null element is written as an unquoted NULL, as an array literal does.
    """
    arr = F.col(tags) if isinstance(tags, str) else tags
    return F.when(
        arr.isNotNull(),
        F.concat(F.lit("{"), F.array_join(F.transform(arr, _element), ","), F.lit("}")),
    )
