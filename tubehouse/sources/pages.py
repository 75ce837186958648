"""Landed API response pages, one row per page, read with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tubehouse.schemas import PAGE_SCHEMAS


def read_page_table(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read one page table (``channel_pages`` … ``playlist_pages``) at ``path``."""
    return spark.read.schema(PAGE_SCHEMAS[kind]).parquet(path)


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per ``page_id``: a redelivered page is an exact copy, so any copy will do.

    This shuffles on ``page_id``, which spreads evenly however skewed the
    harvests are.  Jobs that only need sets of items (distinct ids, distinct
    commenters) skip it and deduplicate at the item level instead.
    """
    return pages.dropDuplicates(["page_id"])


@dataclass(frozen=True)
class PageTables:
    """The five page tables of one landing area, as raw (not deduplicated) frames."""

    channel: DataFrame
    upload: DataFrame
    video: DataFrame
    comment: DataFrame
    playlist: DataFrame

    def items(self):
        return {
            "channel_pages": self.channel,
            "upload_pages": self.upload,
            "video_pages": self.video,
            "comment_pages": self.comment,
            "playlist_pages": self.playlist,
        }.items()

    def map(self, fn) -> "PageTables":
        """Apply ``fn`` to each table, e.g. to select a landing window."""
        return PageTables(*(fn(df) for df in (self.channel, self.upload, self.video, self.comment, self.playlist)))


def read_pages(spark: SparkSession, folder: str) -> PageTables:
    """Read the five page tables stored as ``<folder>/<kind>.parquet``."""
    folder = folder.rstrip("/")
    return PageTables(
        channel=read_page_table(spark, f"{folder}/channel_pages.parquet", "channel_pages"),
        upload=read_page_table(spark, f"{folder}/upload_pages.parquet", "upload_pages"),
        video=read_page_table(spark, f"{folder}/video_pages.parquet", "video_pages"),
        comment=read_page_table(spark, f"{folder}/comment_pages.parquet", "comment_pages"),
        playlist=read_page_table(spark, f"{folder}/playlist_pages.parquet", "playlist_pages"),
    )
