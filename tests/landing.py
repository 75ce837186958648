"""A small landing, made up for the tests: two channels, one harvested twice, one gone at the end."""

from __future__ import annotations

import datetime as dt

from tubehouse.schemas import PAGE_SCHEMAS
from tubehouse.sources.pages import PageTables


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2026, 9, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=day - 1)


def page(harvest: int, day: int, request: str, items: list, no: int = 1, landed: int | None = None) -> dict:
    number = hash((harvest, request, no, str(items))) % 10**12
    return {"page_id": number, "harvest_id": harvest, "harvested_at": at(day), "landed_at": at(landed or day), "request_id": request, "page_no": no, "items": items}


def channel(name: str, views: str = "100", videos: str = "2", about: str = "about") -> dict:
    return {"snippet": {"title": name, "description": about}, "statistics": {"viewCount": views, "videoCount": videos}, "contentDetails": {"relatedPlaylists": {"uploads": "UU1"}}}


def video(video_id: str, channel_id: str, published: str, views: str = "10", likes: str | None = "1") -> dict:
    return {
        "id": video_id, "snippet": {"channelId": channel_id, "title": f"title {video_id}", "description": "", "publishedAt": published, "thumbnails": {"default": {"url": "u"}}},
        "contentDetails": {"duration": "PT1M", "caption": "false"}, "statistics": {"viewCount": views, "likeCount": likes, "favoriteCount": "0", "commentCount": "2"}}


def comment(comment_id: str, video_id: str, text: str | None, author: str = "@someone") -> dict:
    return {"snippet": {"channelId": "UCa", "videoId": video_id, "topLevelComment": {"id": comment_id, "snippet": {
        "videoId": video_id, "textDisplay": text, "authorDisplayName": author, "authorChannelId": {"value": author}, "publishedAt": "2026-08-01T00:00:00Z"}}}}


def listed(*ids: str) -> list:
    return [{"snippet": {"resourceId": {"videoId": i}}} for i in ids]


def frame(spark, kind: str, rows: list):
    return spark.createDataFrame(rows, PAGE_SCHEMAS[kind])


def landing(spark) -> PageTables:
    """Channel UCa (harvests 1 and 3) with videos v1 and v2, channel UCb (harvest 2) with v3, and harvest 4 without a channel."""
    v1, v2, v3 = video("v1", "UCa", "2022-05-01T00:00:00Z"), video("v2", "UCa", "2023-05-01T00:00:00Z", likes=None), video("v3", "UCb", "2022-12-31T23:59:59Z", likes="7")
    return PageTables(
        channel=frame(spark, "channel_pages", [page(1, 1, "UCa", [channel("Alpha")]), page(2, 2, "UCb", [channel("Beta", "900", "5")]), page(3, 20, "UCa", [channel("Alpha", "150")])]),
        upload=frame(spark, "upload_pages", [page(1, 1, "UU1", listed("v1", "v2", "lost")), page(2, 2, "UU2", listed("v3", "v3")), page(3, 20, "UU1", listed("v1")), page(4, 21, "UU4", listed("v4"))]),
        video=frame(spark, "video_pages", [
            page(1, 1, "v1", [v1]), page(1, 1, "v2", [v2]), page(1, 1, "lost", []), page(2, 2, "v3", [v3]), page(3, 20, "v1", [video("v1", "UCa", "2022-05-01T00:00:00Z", "55", "9")]),
            page(4, 21, "v4", [video("v4", "UCz", "2022-01-01T00:00:00Z")])]),
        comment=frame(spark, "comment_pages", [
            page(1, 1, "v1", [comment("k1", "v1", "hi"), comment("k2", "v1", None), comment("k2", "v1", None)]), page(2, 2, "v3", [comment("k3", "v3", "yo", "@b")]),
            page(3, 20, "v1", [comment("k1", "v1", "hi, edited"), comment("k4", "v1", None)])]),
        playlist=frame(spark, "playlist_pages", [page(1, 1, "UCa", []), page(2, 2, "UCb", [{
            "id": "PL1", "snippet": {"channelId": "UCb", "title": "list", "channelTitle": "Beta", "publishedAt": "2021-01-01T00:00:00Z"}, "contentDetails": {"itemCount": 3}}])]))
