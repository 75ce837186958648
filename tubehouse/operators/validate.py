"""Typing and validation of extracted records against the warehouse columns.

A record keeps its raw text fields next to the typed ones, and gets a
``reject_reason``: the first rule that fails, in this order —
``null_key``, ``missing_required``, ``bad_integer``, ``bad_timestamp``,
``too_long``, ``bad_duration`` — or null when it is valid.  Validation runs
before deduplication, so an invalid early record never blocks a later valid
one of the same key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubehouse.functions.casts import bigint_text, is_bad_bigint, is_bad_timestamp, zoneless_timestamp
from tubehouse.functions.duration import duration_seconds
from tubehouse.schemas import WAREHOUSE

# Columns limited to 255 characters wherever an entity has them.
LIMITED = (
    "channel_id", "channel_name", "playlist_id", "title", "video_id",
    "video_name", "thumbnail", "caption_status", "comment_id", "comment_author",
)
MAX_CHARS = 255

REASONS = ("null_key", "missing_required", "bad_integer", "bad_timestamp", "too_long", "bad_duration")


@dataclass(frozen=True)
class Entity:
    name: str
    table: str
    key: str
    fields: tuple
    optional: tuple = ()
    counters: tuple = ()
    times: tuple = ()
    duration: str | None = None

    @property
    def required(self) -> tuple:
        return tuple(f for f in self.fields if f not in self.optional)

    @property
    def limited(self) -> tuple:
        return tuple(f for f in self.fields if f in LIMITED)

    @property
    def columns(self) -> tuple:
        return tuple(f.name for f in WAREHOUSE[self.table].fields)


CHANNEL = Entity(
    "channel", "channel", "channel_id",
    ("channel_id", "channel_name", "channel_description", "channel_views", "total_videos", "playlist_id"),
    counters=("channel_views", "total_videos"),
)
PLAYLIST = Entity(
    "playlist", "playlists", "playlist_id",
    ("playlist_id", "title", "channel_id", "channel_name", "published_at", "video_count"),
    counters=("video_count",),
    times=("published_at",),
)
VIDEO = Entity(
    "video", "videos", "video_id",
    ("video_id", "channel_id", "video_name", "video_description", "tags", "published_at", "view_count",
     "like_count", "favorite_count", "comment_count", "duration", "thumbnail", "caption_status"),
    optional=("tags", "like_count", "favorite_count", "comment_count"),
    counters=("view_count", "like_count", "favorite_count", "comment_count"),
    times=("published_at",),
    duration="duration",
)
COMMENT = Entity(
    "comment", "comments", "comment_id",
    ("comment_id", "comment_text", "comment_author", "comment_published_at", "video_id"),
    optional=("comment_text",),
    times=("comment_published_at",),
)

ENTITIES = {e.name: e for e in (CHANNEL, PLAYLIST, VIDEO, COMMENT)}
BY_TABLE = {e.table: e for e in ENTITIES.values()}


def _any(conds) -> Column:
    conds = list(conds)
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def reject_reason(entity: Entity) -> Column:
    """The first failing rule for a record of raw text fields, or null."""
    raw = {f: F.col(f) for f in entity.fields}
    checks = [
        ("null_key", raw[entity.key].isNull()),
        ("missing_required", _any(raw[f].isNull() for f in entity.required)),
        ("bad_integer", _any(is_bad_bigint(raw[f]) for f in entity.counters)),
        ("bad_timestamp", _any(is_bad_timestamp(raw[f]) for f in entity.times)),
        ("too_long", _any(F.length(raw[f].cast("string")) > MAX_CHARS for f in entity.limited)),
    ]
    if entity.duration:
        checks.append(("bad_duration", duration_seconds(raw[entity.duration]).isNull()))
    out = F.lit(None).cast("string")
    for reason, cond in reversed(checks):
        out = F.when(cond, F.lit(reason)).otherwise(out)
    return out


def typed_value(entity: Entity, name: str) -> Column:
    """A warehouse column computed from the raw field of the same name."""
    col = F.col(name)
    if name in entity.counters:
        return bigint_text(col)
    if name in entity.times:
        return zoneless_timestamp(col)
    if name == entity.duration:
        return duration_seconds(col)
    return col


def validate(records: DataFrame, entity: Entity, carry: tuple = ()) -> DataFrame:
    """Typed warehouse columns, ``reject_reason``, ``raw_json`` (rejects only) and ``carry`` columns.

    ``raw_json`` is the record's own text where it came with one, else the
    extracted record as JSON. Only rejected records have it.
    """
    dtypes = {f.name: f.dataType for f in WAREHOUSE[entity.table].fields}
    reason = reject_reason(entity)
    raw = F.col("raw_json") if "raw_json" in records.columns else F.to_json(F.struct(*[F.col(f) for f in entity.fields]))
    return records.select(
        *carry,
        *[typed_value(entity, c).cast(dtypes[c]).alias(c) for c in entity.columns],
        reason.alias("reject_reason"),
        F.when(reason.isNotNull(), raw).alias("raw_json"),
        F.col(entity.key).cast("string").alias("record_key"),
    )
