"""Text normalisation shared by name and tag comparisons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, including the Unicode separators.
EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def simple_lower(text: Column | str) -> Column:
    """Lower case letter by letter: a final capital sigma and a dotted capital I too map to one plain letter."""
    return F.lower(F.translate(_c(text), "Σİ", "σi"))


def name_key(text: Column | str) -> Column:
    """A comparison key: surrounding white space removed, then lower-cased."""
    return simple_lower(F.regexp_replace(_c(text), EDGE_SPACE, ""))


def normalized_tags(tags: Column | str) -> Column:
    """Distinct normalised tags of a list; empty ones dropped, null list gives []."""
    arr = F.coalesce(_c(tags), F.array().cast("array<string>"))
    keys = F.transform(arr, lambda t: name_key(t))
    return F.array_distinct(F.filter(keys, lambda t: t.isNotNull() & (t != "")))
