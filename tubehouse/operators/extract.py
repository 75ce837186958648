"""Records extracted from landed response pages.

Each extractor keeps the arrival order the API implied as plain columns
(``page_no``, ``pos`` or ``list_pos``) because Spark rows have no order.
Redelivered pages (same ``page_id``) count once.  Where the job has to shuffle
on a record key anyway, the copies are dropped inside that same shuffle
instead of in an extra one on ``page_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubehouse.sources.pages import distinct_pages

ENVELOPE = ("harvest_id", "harvested_at", "request_id", "page_id", "page_no")


def _items(pages: DataFrame) -> DataFrame:
    """Envelope plus ``pos`` and ``item``, one row per item; empty pages give none."""
    return pages.select(*ENVELOPE, F.posexplode("items").alias("pos", "item"))


def item_fields(pages: DataFrame, fields: dict[str, str], envelope=ENVELOPE) -> DataFrame:
    """Envelope, ``pos`` and the named item fields, one row per item.

    Each field is first taken as an array over the page's items
    (``items.snippet.title``), which Parquet prunes to that leaf, and the
    arrays are then zipped and exploded; exploding whole items would read
    every field of every item.
    """
    arrays = [F.col(f"items.{path}").alias(name) for name, path in fields.items()]
    staged = pages.select(*envelope, *arrays)
    zipped = F.arrays_zip(*[F.col(name) for name in fields])
    return staged.select(*envelope, F.posexplode(zipped).alias("pos", "_f")).select(
        *envelope, "pos", *[F.col(f"_f.{name}").alias(name) for name in fields]
    )


def extract_channels(channel_pages: DataFrame) -> DataFrame:
    """The six channel fields of each channel item, as unconverted text.

    ``channel_id`` is the requested id (the page's ``request_id``), not the
    item's own id.  Order columns: ``page_no, pos``.
    """
    it = _items(distinct_pages(channel_pages))
    return it.select(
        "harvest_id",
        "harvested_at",
        "page_id",
        "page_no",
        "pos",
        F.col("request_id").alias("channel_id"),
        F.col("item.snippet.title").alias("channel_name"),
        F.col("item.snippet.description").alias("channel_description"),
        F.col("item.statistics.viewCount").alias("channel_views"),
        F.col("item.statistics.videoCount").alias("total_videos"),
        F.col("item.contentDetails.relatedPlaylists.uploads").alias("playlist_id"),
    )


def extract_playlists(playlist_pages: DataFrame) -> DataFrame:
    """The six playlist fields of every playlist item, over all pages of each harvest."""
    it = _items(distinct_pages(playlist_pages))
    return it.select(
        "harvest_id",
        "harvested_at",
        "page_id",
        "page_no",
        "pos",
        F.col("item.id").alias("playlist_id"),
        F.col("item.snippet.title").alias("title"),
        F.col("item.snippet.channelId").alias("channel_id"),
        F.col("item.snippet.channelTitle").alias("channel_name"),
        F.col("item.snippet.publishedAt").alias("published_at"),
        F.col("item.contentDetails.itemCount").alias("video_count"),
    )


def extract_upload_ids(upload_pages: DataFrame) -> DataFrame:
    """Each harvest's listed video ids in listing order, duplicates kept.

    ``list_pos`` is the 0-based place in the harvest's listing, counting the
    items of its pages in ``page_no`` order.  The running offset is computed
    over one small row per page and joined back on ``page_id``, so no single
    task ever sorts a whole (possibly huge) listing.
    """
    pages = distinct_pages(upload_pages).select(
        *ENVELOPE, F.col("items.snippet.resourceId.videoId").alias("video_ids")
    )
    per_page = pages.select("harvest_id", "page_id", "page_no", F.coalesce(F.size("video_ids"), F.lit(0)).alias("n"))
    before = Window.partitionBy("harvest_id").orderBy("page_no", "page_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_page.select("page_id", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return (
        pages.join(offsets, "page_id")
        .select(
            "harvest_id",
            "harvested_at",
            "offset",
            F.col("page_id").alias("upload_page_id"),
            F.col("request_id").alias("playlist_id"),
            F.posexplode("video_ids").alias("pos", "video_id"),
        )
        .select(
            "harvest_id",
            "harvested_at",
            "upload_page_id",
            "playlist_id",
            "video_id",
            (F.col("offset") + F.col("pos")).cast("bigint").alias("list_pos"),
        )
    )


VIDEO_FIELDS = (
    ("video_id", "item.id"),
    ("channel_id", "item.snippet.channelId"),
    ("video_name", "item.snippet.title"),
    ("video_description", "item.snippet.description"),
    ("tags", "item.snippet.tags"),
    ("published_at", "item.snippet.publishedAt"),
    ("view_count", "item.statistics.viewCount"),
    ("like_count", "item.statistics.likeCount"),
    ("favorite_count", "item.statistics.favoriteCount"),
    ("comment_count", "item.statistics.commentCount"),
    ("duration", "item.contentDetails.duration"),
    ("thumbnail", "item.snippet.thumbnails.default.url"),
    ("caption_status", "item.contentDetails.caption"),
)


def video_items(video_pages: DataFrame) -> DataFrame:
    """Every video item with its thirteen fields, unconverted, copies of pages included."""
    it = _items(video_pages)
    return it.select(
        "harvest_id", "harvested_at", "page_id", "page_no", "pos",
        *[F.col(path).alias(name) for name, path in VIDEO_FIELDS],
    )


def extract_videos(video_pages: DataFrame) -> DataFrame:
    """One row per harvest and video id: the video item's thirteen fields, unconverted.

    Copies of a page, and any second item for the same id in one harvest,
    are dropped by a per-(harvest, video) first-row window, which keeps at
    most one row per key before the shuffle and leaves the output
    partitioned for the lookup join on the same key.
    """
    items = video_items(video_pages)
    first = Window.partitionBy("harvest_id", "video_id").orderBy("page_no", "page_id", "pos")
    return items.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).drop("_n")


def lookup_by_upload_ids(listing: DataFrame, videos: DataFrame) -> DataFrame:
    """Listing entries joined to the same harvest's video items on the exact id.

    An entry listed twice yields two rows; an entry without an item (a deleted
    video) yields none; items not listed in their harvest are dropped.
    """
    return listing.join(videos.drop("harvested_at"), ["harvest_id", "video_id"], "inner")


COMMENT_FIELDS = {
    "comment_id": "snippet.topLevelComment.id",
    "comment_text": "snippet.topLevelComment.snippet.textDisplay",
    "comment_author": "snippet.topLevelComment.snippet.authorDisplayName",
    "comment_published_at": "snippet.topLevelComment.snippet.publishedAt",
    "video_id": "snippet.topLevelComment.snippet.videoId",
}


def cap_threads(comment_pages: DataFrame, n: int = 50, fields: dict[str, str] = COMMENT_FIELDS) -> DataFrame:
    """The first ``n`` comment threads of each (harvest, video) in API order, with ``fields``.

    Threads are ordered by ``page_no`` then item position; ``rank`` is the
    1-based place.  A dense rank over ``(page_no, page_id, pos)`` gives every
    copy of a redelivered page the same place, and Spark applies the limit
    on each map task before the shuffle, so even a video holding a large
    share of all threads sends at most ``n`` rows per task.  The copies are
    then dropped inside the same partitioning.
    """
    threads = item_fields(comment_pages, fields)
    order = Window.partitionBy("harvest_id", "request_id").orderBy("page_no", "page_id", "pos")
    ranked = threads.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= n)
    return ranked.dropDuplicates(["harvest_id", "request_id", "page_id", "pos"])


def extract_comments(comment_pages: DataFrame, n: int = 50) -> DataFrame:
    """The five fields of the kept top-level comments (at most ``n`` per harvest and video)."""
    return cap_threads(comment_pages, n).select(
        "harvest_id",
        "harvested_at",
        "request_id",
        "page_id",
        "page_no",
        "pos",
        F.col("rank").cast("int").alias("rank"),
        *COMMENT_FIELDS,
    )


THREAD_FIELDS = {
    "channel_id": "snippet.channelId",
    "video_id": "snippet.topLevelComment.snippet.videoId",
    "comment_id": "snippet.topLevelComment.id",
    "commenter": "snippet.topLevelComment.snippet.authorChannelId.value",
    "comment_author": "snippet.topLevelComment.snippet.authorDisplayName",
    "text_original": "snippet.topLevelComment.snippet.textOriginal",
    "text_display": "snippet.topLevelComment.snippet.textDisplay",
    "like_count": "snippet.topLevelComment.snippet.likeCount",
    "published_at": "snippet.topLevelComment.snippet.publishedAt",
    "moderation_status": "snippet.topLevelComment.snippet.moderationStatus",
    "reply_count": "snippet.totalReplyCount",
}


def comment_threads(comment_pages: DataFrame, fields=None) -> DataFrame:
    """All thread items with the named fields (default all of ``THREAD_FIELDS``); page copies included.

    Pass only the names a job needs so the scan reads only those leaves.
    """
    wanted = THREAD_FIELDS if fields is None else {k: THREAD_FIELDS[k] for k in fields}
    return item_fields(comment_pages, wanted)
