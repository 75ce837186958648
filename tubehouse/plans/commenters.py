"""What commenters do over time, from all landed threads. Copies of a thread change nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubehouse.functions.casts import zoneless_timestamp
from tubehouse.operators.extract import comment_threads


def _threads(comment_pages: DataFrame) -> DataFrame:
    found = comment_threads(comment_pages, ("commenter", "channel_id", "video_id", "published_at")).where(F.col("commenter").isNotNull())
    return found.select("commenter", "channel_id", "video_id", zoneless_timestamp("published_at").alias("at"))


def commenter_activity(comment_pages: DataFrame) -> DataFrame:
    """Per commenter: distinct channels and videos commented on, first and last comment.

    Threads are first reduced per commenter and video, so that one very active
    commenter costs a row per video.
    """
    per_video = _threads(comment_pages).groupBy("commenter", "channel_id", "video_id").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    return per_video.groupBy(F.col("commenter").alias("commenter_id")).agg(
        F.count_distinct("channel_id").alias("channels"), F.count_distinct("video_id").alias("videos"),
        F.min("first").alias("first_comment"), F.max("last").alias("last_comment"),
    )


def audience_retention(comment_pages: DataFrame) -> DataFrame:
    """Per channel and month of people's first comment there, how many commented again months later."""
    month = (F.year("at") * 12 + F.month("at") - 1).alias("month")
    active = _threads(comment_pages).where("channel_id IS NOT NULL AND at IS NOT NULL").select("channel_id", "commenter", month).distinct()
    people = active.groupBy("channel_id", "commenter").agg(F.collect_set("month").alias("months"))  # at most one entry a month
    cohorts = people.select("channel_id", F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    counts = cohorts.groupBy("channel_id", "cohort", (F.col("month") - F.col("cohort")).alias("months_after")).agg(F.count(F.lit(1)).alias("commenters"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("commenters"))).over(Window.partitionBy("channel_id", "cohort"))
    return counts.select(
        "channel_id", F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        F.col("months_after").cast("int").alias("months_after"), "commenters", (F.col("commenters") / size).alias("share"),
    )
