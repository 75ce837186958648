"""Explicit schemas: landed pages, warehouse tables, rejects and bundles.

Pages are always read with these schemas, never inferred, so a new or missing
field in a landing cannot silently change a job's types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _s(*fields: StructField) -> StructType:
    return StructType(list(fields))


def _f(name: str, dtype=None, nullable: bool = True) -> StructField:
    return StructField(name, dtype if dtype is not None else StringType(), nullable)


# ---------------------------------------------------------------- page items

CHANNEL_ITEM = _s(
    _f("kind"),
    _f("id"),
    _f("snippet", _s(_f("title"), _f("description"), _f("customUrl"), _f("publishedAt"), _f("country"))),
    _f("contentDetails", _s(_f("relatedPlaylists", _s(_f("likes"), _f("uploads"))))),
    _f(
        "statistics",
        _s(_f("viewCount"), _f("subscriberCount"), _f("hiddenSubscriberCount", BooleanType()), _f("videoCount")),
    ),
)

UPLOAD_ITEM = _s(
    _f("kind"),
    _f("id"),
    _f(
        "snippet",
        _s(
            _f("publishedAt"),
            _f("channelId"),
            _f("title"),
            _f("playlistId"),
            _f("position", LongType()),
            _f("resourceId", _s(_f("kind"), _f("videoId"))),
        ),
    ),
)

VIDEO_ITEM = _s(
    _f("kind"),
    _f("id"),
    _f(
        "snippet",
        _s(
            _f("publishedAt"),
            _f("channelId"),
            _f("title"),
            _f("description"),
            _f("thumbnails", _s(_f("default", _s(_f("url"), _f("width", LongType()), _f("height", LongType()))))),
            _f("channelTitle"),
            _f("tags", ArrayType(StringType())),
            _f("categoryId"),
            _f("liveBroadcastContent"),
            _f("defaultAudioLanguage"),
        ),
    ),
    _f("contentDetails", _s(_f("duration"), _f("definition"), _f("caption"), _f("licensedContent", BooleanType()))),
    _f("statistics", _s(_f("viewCount"), _f("likeCount"), _f("favoriteCount"), _f("commentCount"))),
)

COMMENT_ITEM = _s(
    _f("kind"),
    _f("id"),
    _f(
        "snippet",
        _s(
            _f("channelId"),
            _f("videoId"),
            _f(
                "topLevelComment",
                _s(
                    _f("id"),
                    _f(
                        "snippet",
                        _s(
                            _f("videoId"),
                            _f("textDisplay"),
                            _f("textOriginal"),
                            _f("authorDisplayName"),
                            _f("authorChannelId", _s(_f("value"))),
                            _f("likeCount", LongType()),
                            _f("publishedAt"),
                            _f("updatedAt"),
                            _f("moderationStatus"),
                        ),
                    ),
                ),
            ),
            _f("totalReplyCount", LongType()),
            _f("isPublic", BooleanType()),
        ),
    ),
)

PLAYLIST_ITEM = _s(
    _f("kind"),
    _f("id"),
    _f("snippet", _s(_f("publishedAt"), _f("channelId"), _f("title"), _f("description"), _f("channelTitle"))),
    _f("contentDetails", _s(_f("itemCount", LongType()))),
    _f("status", _s(_f("privacyStatus"))),
)


def page_schema(item: StructType) -> StructType:
    """The landing envelope shared by all page tables, around one item type."""
    return _s(
        _f("page_id", LongType()),
        _f("harvest_id", LongType()),
        _f("harvested_at", TimestampType()),
        _f("landed_at", TimestampType()),
        _f("request_id"),
        _f("page_no", IntegerType()),
        _f("nextPageToken"),
        _f("items", ArrayType(item)),
    )


PAGE_KINDS = {
    "channel_pages": CHANNEL_ITEM,
    "upload_pages": UPLOAD_ITEM,
    "video_pages": VIDEO_ITEM,
    "comment_pages": COMMENT_ITEM,
    "playlist_pages": PLAYLIST_ITEM,
}

PAGE_SCHEMAS = {name: page_schema(item) for name, item in PAGE_KINDS.items()}
PAGE_SCHEMAS["channel_revisits"] = PAGE_SCHEMAS["channel_pages"]  # later looks at the channel alone

LEGACY_BUNDLES = _s(_f("doc_id"), _f("stored_at", TimestampType()), _f("doc"))

HARVEST_REQUESTS = _s(
    _f("ticket_id", LongType()),
    _f("requested_at", TimestampType()),
    _f("channel_ref"),
    _f("requested_by"),
    _f("source"),
)

# ----------------------------------------------------------- warehouse tables
# Column order follows the warehouse definitions: key first.

CHANNEL = _s(
    _f("channel_id", nullable=False),
    _f("channel_name"),
    _f("channel_views", LongType()),
    _f("channel_description"),
    _f("total_videos", LongType()),
    _f("playlist_id"),
)

PLAYLISTS = _s(
    _f("playlist_id", nullable=False),
    _f("title"),
    _f("channel_id"),
    _f("channel_name"),
    _f("published_at", TimestampNTZType()),
    _f("video_count", LongType()),
)

VIDEOS = _s(
    _f("video_id", nullable=False),
    _f("channel_id"),
    _f("video_name"),
    _f("video_description"),
    _f("tags", ArrayType(StringType())),
    _f("published_at", TimestampNTZType()),
    _f("view_count", LongType()),
    _f("like_count", LongType()),
    _f("favorite_count", LongType()),
    _f("comment_count", LongType()),
    _f("duration", LongType()),
    _f("thumbnail"),
    _f("caption_status"),
)

COMMENTS = _s(
    _f("comment_id", nullable=False),
    _f("comment_text"),
    _f("comment_author"),
    _f("comment_published_at", TimestampNTZType()),
    _f("video_id"),
)

WAREHOUSE = {"channel": CHANNEL, "playlists": PLAYLISTS, "videos": VIDEOS, "comments": COMMENTS}

# As stored, a row also says which harvest its values are from. Videos lie in
# folders by year of publication.
LINEAGE = [_f("harvested_at", TimestampType()), _f("harvest_id", LongType())]
STORED = {name: _s(*schema.fields, *LINEAGE) for name, schema in WAREHOUSE.items()}
STORED["videos"].add(_f("published_year", IntegerType()))
FOLDERS = {"videos": ("published_year",)}

KEYS = {"channel": "channel_id", "playlists": "playlist_id", "videos": "video_id", "comments": "comment_id"}

# Rejected records: where they came from, why, and the record as extracted.
REJECTS = _s(
    _f("source"),
    _f("entity"),
    _f("harvest_id", LongType()),
    _f("doc_id"),
    _f("record_key"),
    _f("reject_reason"),
    _f("raw_json"),
)

# Records of legacy bundle sections, all fields as stored text.
LEGACY_CHANNEL = _s(*[_f(n) for n in (
    "channel_id", "channel_name", "channel_description", "channel_views", "total_videos", "playlist_id")])
LEGACY_PLAYLIST = _s(*[_f(n) for n in (
    "playlist_id", "title", "channel_id", "channel_name", "published_at", "video_count")])
LEGACY_VIDEO = _s(*[_f(n) for n in (
    "video_id", "channel_id", "video_name", "video_description", "tags", "published_at", "view_count",
    "like_count", "favorite_count", "comment_count", "duration", "thumbnail", "caption_status")])
LEGACY_COMMENT = _s(*[_f(n) for n in (
    "comment_id", "comment_text", "comment_author", "comment_published_at", "video_id")])
