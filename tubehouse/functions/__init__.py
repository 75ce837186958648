"""Column functions: pure Spark expressions, evaluated inside whole-stage codegen."""

from tubehouse.functions.casts import bigint_text, is_bad_bigint, is_bad_timestamp, zoneless_timestamp
from tubehouse.functions.duration import duration_seconds
from tubehouse.functions.tags import tags_as_text
from tubehouse.functions.text import name_key, normalized_tags

__all__ = [
    "bigint_text",
    "duration_seconds",
    "is_bad_bigint",
    "is_bad_timestamp",
    "name_key",
    "normalized_tags",
    "tags_as_text",
    "zoneless_timestamp",
]
