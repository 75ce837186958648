"""Channel, video and comment reports over the stored warehouse tables.

Every report aggregates before it joins where it can, so a channel with a
very large share of videos or comments is reduced to one partial row per
task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubehouse.functions.text import name_key, normalized_tags, simple_lower
from tubehouse.plans.warehouse_load import Stored


def _count() -> Column:
    return F.count(F.lit(1))


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def _top_k(df: DataFrame, group: str, order: list, k: int) -> DataFrame:
    """The first ``k`` rows per group with a 1-based ``rank``; limited per task before the shuffle."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def _comment_channels(stored: Stored) -> DataFrame:
    """Stored comments with the channel id of their (stored) video."""
    return stored.comments.join(stored.videos.select("video_id", "channel_id"), "video_id")


def channel_summary(stored: Stored) -> DataFrame:
    """One overview row per stored channel."""
    comments = stored.comments.groupBy("video_id").agg(_count().alias("comments"))
    v = stored.videos.join(comments, "video_id", "left").groupBy("channel_id").agg(
        _count().alias("videos"),
        F.sum("view_count").alias("views"),
        F.sum("like_count").alias("likes"),
        F.sum("comments").alias("comments"),
        F.avg("duration").alias("avg_duration"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
    )
    return (
        stored.channel.select("channel_id", "channel_name")
        .join(v, "channel_id", "left")
        .select(
            "channel_id",
            "channel_name",
            _zero("videos").alias("videos"),
            _zero("views").alias("views"),
            _zero("likes").alias("likes"),
            _zero("comments").alias("comments"),
            "avg_duration",
            "first_published",
            "last_published",
        )
    )


def monthly_uploads(stored: Stored) -> DataFrame:
    """Stored videos per channel and calendar month (first day of the month)."""
    month = F.trunc(F.to_date("published_at"), "month").alias("month")
    return stored.videos.groupBy("channel_id", month).agg(_count().alias("videos"))


def top_videos_per_channel(stored: Stored, k: int = 3) -> DataFrame:
    """Each channel's ``k`` most viewed stored videos."""
    v = stored.videos.select("channel_id", "video_id", "view_count").where(F.col("view_count").isNotNull())
    ranked = _top_k(v, "channel_id", [F.col("view_count").desc(), F.col("video_id")], k)
    return ranked.select("channel_id", "rank", "video_id", "view_count")


def video_engagement(stored: Stored) -> DataFrame:
    """Likes and comments per view for each stored video with views."""
    v = stored.videos.where(F.col("view_count") > 0)
    views = F.col("view_count").cast("double")
    return v.select(
        "video_id",
        (F.col("like_count") / views).alias("like_rate"),
        (F.col("comment_count") / views).alias("comment_rate"),
    )


def _video_tags(stored: Stored) -> DataFrame:
    """One row per (video, normalised tag), a tag repeated in a video counted once."""
    return stored.videos.select(
        "video_id", "channel_id", F.explode(normalized_tags("tags")).alias("tag")
    )


def tag_counts(stored: Stored) -> DataFrame:
    """How many stored videos and channels use each normalised tag."""
    return _video_tags(stored).groupBy("tag").agg(
        F.countDistinct("video_id").alias("videos"), F.countDistinct("channel_id").alias("channels")
    )


def top_tags_per_channel(stored: Stored, k: int = 5) -> DataFrame:
    """Each channel's ``k`` most used normalised tags."""
    per = _video_tags(stored).groupBy("channel_id", "tag").agg(F.countDistinct("video_id").alias("videos"))
    ranked = _top_k(per, "channel_id", [F.col("videos").desc(), F.col("tag")], k)
    return ranked.select("channel_id", "rank", "tag", "videos")


def comments_per_day(stored: Stored) -> DataFrame:
    """Stored comments per channel and day of the comment."""
    per_video_day = stored.comments.groupBy("video_id", F.to_date("comment_published_at").alias("day")).agg(
        _count().alias("n")
    )
    return (
        per_video_day.join(stored.videos.select("video_id", "channel_id"), "video_id")
        .groupBy("channel_id", "day")
        .agg(F.sum("n").cast("bigint").alias("comments"))
    )


def top_commenters_per_channel(stored: Stored, k: int = 5) -> DataFrame:
    """Each channel's ``k`` most frequent comment authors (exact names, empty ones ignored)."""
    per_video = (
        stored.comments.where(F.col("comment_author") != "")
        .groupBy("video_id", "comment_author")
        .agg(_count().alias("n"))
    )
    per = (
        per_video.join(stored.videos.select("video_id", "channel_id"), "video_id")
        .groupBy("channel_id", "comment_author")
        .agg(F.sum("n").cast("bigint").alias("comments"))
    )
    ranked = _top_k(per, "channel_id", [F.col("comments").desc(), F.col("comment_author")], k)
    return ranked.select("channel_id", "rank", "comment_author", "comments")


def caption_share_per_channel(stored: Stored) -> DataFrame:
    """Share of each channel's stored videos whose caption flag is exactly 'true'."""
    agg = stored.videos.groupBy("channel_id").agg(
        _count().alias("videos"),
        F.count(F.when(F.col("caption_status") == "true", True)).alias("captioned"),
    )
    return agg.select("channel_id", "videos", "captioned", (F.col("captioned") / F.col("videos")).alias("share"))


DURATION_BUCKETS = (("live", 0, 1), ("short", 1, 60), ("medium", 60, 1200), ("long", 1200, 3600))


def duration_bucket(d: Column) -> Column:
    """'live' (0 s), 'short' (under a minute), 'medium' (under 20 min), 'long' (under an hour), 'very_long'."""
    out = F.lit("very_long")
    for name, lo, hi in reversed(DURATION_BUCKETS):
        out = F.when((d >= lo) & (d < hi), F.lit(name)).otherwise(out)
    return F.when(d.isNotNull(), out)


def duration_histogram(stored: Stored) -> DataFrame:
    """Stored videos per channel and duration bucket."""
    return stored.videos.groupBy("channel_id", duration_bucket(F.col("duration")).alias("bucket")).agg(
        _count().alias("videos")
    )


def playlist_summary(stored: Stored) -> DataFrame:
    """Stored playlists and their listed items per channel."""
    return stored.playlists.groupBy("channel_id").agg(
        _count().alias("playlists"), F.coalesce(F.sum("video_count"), F.lit(0)).cast("bigint").alias("listed_items")
    )


def upload_hour_weekday(stored: Stored) -> DataFrame:
    """Stored videos per weekday (1 = Monday … 7 = Sunday) and hour of publication."""
    return stored.videos.groupBy(
        (F.weekday("published_at") + 1).cast("int").alias("weekday"), F.hour("published_at").cast("int").alias("hour")
    ).agg(_count().alias("videos"))


def search_comments(stored: Stored, term: str = "free") -> DataFrame:
    """Stored comments whose text contains ``term``, case-insensitively."""
    hit = simple_lower("comment_text").contains(simple_lower(F.lit(term)))
    return stored.comments.where(hit).select("comment_id", "video_id")


def orphan_report(stored: Stored) -> DataFrame:
    """Stored videos whose channel is not stored, and comments whose video is not stored."""
    videos = stored.videos.select("video_id", "channel_id")
    lone_videos = videos.join(stored.channel.select("channel_id"), "channel_id", "left_anti").select(
        F.lit("video").alias("entity"), F.col("video_id").alias("record_key"), F.col("channel_id").alias("parent_key")
    )
    lone_comments = stored.comments.select("comment_id", "video_id").join(
        videos.select("video_id"), "video_id", "left_anti"
    ).select(
        F.lit("comment").alias("entity"), F.col("comment_id").alias("record_key"), F.col("video_id").alias("parent_key")
    )
    return lone_videos.unionByName(lone_comments)


def comments_before_video(stored: Stored) -> DataFrame:
    """Stored comments dated before their video was published, with how many seconds early."""
    joined = stored.comments.select("comment_id", "video_id", "comment_published_at").join(
        stored.videos.select("video_id", "published_at"), "video_id"
    )
    early = joined.where(F.col("comment_published_at") < F.col("published_at"))
    return early.select(
        "comment_id",
        "video_id",
        F.timestamp_diff("SECOND", "comment_published_at", "published_at").cast("bigint").alias("seconds_early"),
    )


def counter_reconciliation(stored: Stored) -> DataFrame:
    """Each channel's API video counter against the number of its stored videos."""
    n = stored.videos.groupBy("channel_id").agg(_count().alias("n"))
    return stored.channel.select("channel_id", "total_videos").join(n, "channel_id", "left").select(
        "channel_id",
        "total_videos",
        _zero("n").alias("stored_videos"),
        (F.col("total_videos") - _zero("n")).alias("difference"),
    )


def channel_name_collisions(stored: Stored) -> DataFrame:
    """Names shared by different stored channels, compared trimmed and lower-cased."""
    named = stored.channel.where(F.col("channel_name").isNotNull()).select(
        "channel_id", "channel_name", name_key("channel_name").alias("name_key")
    )
    return (
        named.groupBy("name_key")
        .agg(F.countDistinct("channel_id").alias("channels"), F.countDistinct("channel_name").alias("spellings"))
        .where(F.col("channels") >= 2)
    )
