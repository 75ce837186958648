"""The ten fixed questions over the warehouse tables, and the five they were meant to ask.

The first group answers each question exactly as it is defined, including
its quirks (a channel id shown under a name header, a list where a count is
promised).  The second group answers what the questions' labels ask for.
Ties at a limit are broken by a key so every run returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubehouse.plans.warehouse_load import Stored


def _names(stored: Stored) -> DataFrame:
    return stored.channel.select("channel_id", "channel_name")


def year_range(year: int):
    """``published_at`` in calendar ``year`` as a half-open range, which Parquet scans can push down."""
    lo = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    col = F.col("published_at")
    return (col >= lo) & (col < hi)


def _published_in(stored: Stored, year: int) -> DataFrame:
    """Videos of a year; a loaded warehouse keeps them in a folder of their own."""
    videos = stored.videos.where(year_range(year))
    return videos.where(F.col("published_year") == year) if "published_year" in videos.columns else videos


def video_channel_ids(stored: Stored) -> DataFrame:
    """Every stored video with its channel *id*, shown where the question's label says name; orphans included."""
    return stored.videos.select(F.col("video_name").alias("video_title"), "channel_id")


def channels_by_video_count(stored: Stored) -> DataFrame:
    """All channels by the API's video counter, descending with nulls first, no limit."""
    return stored.channel.orderBy(F.col("total_videos").desc_nulls_first(), F.col("channel_id")).select(
        "channel_name", "total_videos"
    )


def top_by_channel_views(stored: Stored, k: int = 10) -> DataFrame:
    """``k`` videos ranked by their channel's view counter; the video's own views are unused."""
    ch = stored.channel.select("channel_id", "channel_name", "channel_views").where(
        F.col("channel_views").isNotNull()
    )
    joined = stored.videos.select("video_id", "channel_id", "video_name").join(ch, "channel_id")
    return (
        joined.orderBy(F.col("channel_views").desc(), F.col("video_id"))
        .limit(k)
        .select("channel_views", "channel_name", F.col("video_name").alias("video_title"))
    )


def comments_with_context(stored: Stored) -> DataFrame:
    """One row per stored comment with text, with its video title and channel name."""
    c = stored.comments.select("video_id", "comment_text").where(F.col("comment_text").isNotNull())
    v = stored.videos.select("video_id", "channel_id", "video_name").join(_names(stored), "channel_id")  # comments are shuffled once, by video
    return c.join(v, "video_id").select("channel_name", F.col("video_name").alias("video_title"), "comment_text")


def videos_by_likes(stored: Stored) -> DataFrame:
    """All videos with a like count and their channel name, by likes descending."""
    v = stored.videos.select("video_id", "channel_id", "video_name", "like_count").where(
        F.col("like_count").isNotNull()
    )
    return (
        v.join(_names(stored), "channel_id")
        .orderBy(F.col("like_count").desc(), F.col("video_id"))
        .select(F.col("video_name").alias("video_title"), "channel_name", "like_count")
    )


def video_likes(stored: Stored) -> DataFrame:
    """Like count of every stored video, nulls kept, no sort and no channel."""
    return stored.videos.select("like_count", F.col("video_name").alias("video_title"))


def channel_views(stored: Stored) -> DataFrame:
    """Each stored channel's API view counter."""
    return stored.channel.select("channel_name", F.col("channel_views").alias("total_views"))


def videos_in_year(stored: Stored, year: int = 2022) -> DataFrame:
    """One row per video published in ``year`` (zoneless time), with its channel name."""
    v = _published_in(stored, year).select("channel_id", "video_name", "published_at")
    return v.join(_names(stored), "channel_id").select(
        F.col("video_name").alias("video_title"), "published_at", "channel_name"
    )


def mean_text(total: F.Column, n: F.Column):
    """Exact mean rounded half-up to six decimals, as (double, plain text)."""
    mean = total.cast("decimal(38,0)") / n.cast("decimal(20,0)")
    fixed = mean.cast("decimal(38,6)")
    return fixed.cast("double"), fixed.cast("string")


def avg_duration(stored: Stored) -> DataFrame:
    """Mean duration in seconds per channel *name* (channels sharing a name merge)."""
    v = stored.videos.select("channel_id", "duration")
    agg = v.join(_names(stored), "channel_id").groupBy("channel_name").agg(
        F.sum(F.col("duration").cast("decimal(38,0)")).alias("_total"), F.count("duration").alias("_n")
    )
    as_double, as_text = mean_text(F.col("_total"), F.col("_n"))
    return agg.select("channel_name", as_double.alias("avg_duration"), as_text.alias("avg_duration_text"))


def most_commented_channel(stored: Stored) -> DataFrame:
    """The channel name with the most stored comments; ties go to the smallest name."""
    per_video = stored.comments.groupBy("video_id").agg(F.count("comment_id").alias("n"))
    v = stored.videos.select("video_id", "channel_id").join(_names(stored), "channel_id")
    counts = per_video.join(v, "video_id").groupBy("channel_name").agg(F.sum("n").alias("num_comments"))
    return counts.orderBy(F.col("num_comments").desc(), F.col("channel_name")).limit(1)


# ------------------------------------------------ what the labels ask for


def video_channel_names(stored: Stored) -> DataFrame:
    """Every video with its real channel name; orphans drop out."""
    return (
        stored.videos.select("channel_id", "video_name")
        .join(_names(stored), "channel_id")
        .select(F.col("video_name").alias("video_title"), "channel_name")
    )


def most_viewed_videos(stored: Stored, k: int = 10) -> DataFrame:
    """The ``k`` most viewed videos by their own view count, with channel names."""
    v = stored.videos.select("video_id", "channel_id", "video_name", "view_count").where(
        F.col("view_count").isNotNull()
    )
    return (
        v.join(_names(stored), "channel_id")
        .orderBy(F.col("view_count").desc(), F.col("video_id"))
        .limit(k)
        .select(F.col("video_name").alias("video_title"), "channel_name", "view_count")
    )


def comments_per_video(stored: Stored) -> DataFrame:
    """Stored comments per video (zeros included), for videos with a stored channel."""
    counts = stored.comments.groupBy("video_id").agg(F.count(F.lit(1)).alias("n"))
    v = stored.videos.select("video_id", "channel_id").join(_names(stored), "channel_id")
    return v.join(counts, "video_id", "left").select(
        "video_id", "channel_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("num_comments")
    )


def likes_per_channel(stored: Stored) -> DataFrame:
    """Total likes per channel id over its stored videos (null when all are hidden)."""
    v = stored.videos.select("channel_id", "like_count")
    return (
        v.join(_names(stored), "channel_id")
        .groupBy("channel_id", "channel_name")
        .agg(F.sum("like_count").alias("total_likes"))
    )


def channels_active_in_year(stored: Stored, year: int = 2022) -> DataFrame:
    """Channels with at least one stored video published in ``year``."""
    active = _published_in(stored, year).select("channel_id")
    return _names(stored).join(active, "channel_id", "left_semi")
