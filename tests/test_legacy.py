"""Legacy bundle documents in every stored shape."""

from __future__ import annotations

import json

import pytest

from tubehouse.plans import legacy as L

# Made-up bundle documents for the test: key spellings, a lone-object
# section, null and absent sections, bad counters and a repeated comment id.
CH = {"channel_id": "UCa", "channel_name": "Alpha", "channel_description": "d", "channel_views": "3000000000",
      "total_videos": "2", "playlist_id": "UUa"}
VID = {"video_id": "v1", "channel_id": "UCa", "video_name": "one", "video_description": "x", "tags": ["a", "b c"],
       "published_at": "2022-12-31T23:30:00Z", "view_count": "10", "like_count": None, "favorite_count": "0",
       "comment_count": "N/A", "duration": "PT1M", "thumbnail": "t", "caption_status": "false"}
VID2 = dict(VID, video_id="v2", comment_count="12", duration="P1D", tags=[])
VID3 = dict(VID, video_id="v3", comment_count="1", tags=None)
COM = {"comment_id": "k1", "comment_text": "hi", "comment_author": "@u", "comment_published_at": "2023-01-01T00:00:00Z",
       "video_id": "v1"}
DOCS = [
    ("d1", "2023-01-01 00:00:00", {"Channel_information": [CH], "Playlist_Information": [],
                                   "Video_Details": [VID, VID2, VID3], "Comment_Details": [COM, dict(COM, comment_text="edited")]}),
    ("d2", "2024-01-01 00:00:00", {"channel_information": dict(CH, channel_views="12,345"), "video_details": None}),
    ("d3", "2025-01-01 00:00:00", {"playlist_information": [{"playlist_id": "PL1", "title": "t", "channel_id": "UCa",
                                                             "channel_name": "Alpha", "published_at": "2021-02-03T04:05:06Z",
                                                             "video_count": 7}]}),
    ("d4", "2025-02-01 00:00:00", {}),
]


@pytest.fixture(scope="module")
def bundles(spark):
    rows = [(d, ts, json.dumps(doc)) for d, ts, doc in DOCS]
    return spark.createDataFrame(rows, "doc_id string, stored_at string, doc string").selectExpr(
        "doc_id", "cast(stored_at as timestamp) as stored_at", "doc"
    )


def test_normalize_counts_every_shape(bundles):
    got = {r.doc_id: tuple(r)[1:] for r in L.normalize_bundles(bundles).collect()}
    assert got == {
        "d1": ("capitalised", 1, 0, 3, 2),
        "d2": ("lower", 1, 0, 0, 0),
        "d3": ("lower", 0, 1, 0, 0),
        "d4": ("lower", 0, 0, 0, 0),
    }


def test_browse_keeps_values_as_stored(bundles):
    ch = {(r.doc_id, r.position): r for r in L.browse(bundles, "channel").collect()}
    assert ch[("d2", 0)].channel_views == "12,345"
    vids = {r.video_id: r for r in L.browse(bundles, "video").collect()}
    assert vids["v1"].tags == ["a", "b c"] and vids["v2"].tags == [] and vids["v3"].tags is None
    assert vids["v2"].duration == "P1D"
    pl = L.browse(bundles, "playlist").collect()
    assert pl[0].video_count == 7
    assert L.browse(bundles, "comment").count() == 2
    assert sorted(r.channel_name for r in L.channel_names(bundles).collect()) == ["Alpha", "Alpha"]


def test_load_status_reasons(bundles):
    got = {(r.doc_id, r.entity, r.position): r.status for r in L.load_status(bundles).collect()}
    assert got[("d1", "channel", 0)] == "valid"
    assert got[("d2", "channel", 0)] == "bad_integer"
    assert got[("d1", "video", 0)] == "bad_integer"
    assert got[("d1", "video", 1)] == "bad_duration"
    assert got[("d1", "video", 2)] == "valid"
    assert got[("d3", "playlist", 0)] == "valid"


def test_select_by_name_matches_exactly(spark, bundles):
    names = spark.createDataFrame([("Alpha",), ("alpha",)], "channel_name string")
    got = sorted(tuple(r) for r in L.select_bundles_by_name(bundles, names).collect())
    assert got == [("d1", "Alpha"), ("d2", "Alpha")]
    assert sorted(tuple(r) for r in L.select_bundles_by_name(bundles).collect()) == got[:2]


def test_migrate_first_valid_wins_and_rerun_inserts_nothing(spark, bundles):
    from tubehouse.session import fresh_dir

    wh = fresh_dir(spark, "test-legacy")
    first = {r.table_name: tuple(r)[1:] for r in L.migrate(spark, bundles, wh).collect()}
    assert first["channel"] == (2, 1, 0, 1)
    assert first["comments"] == (2, 1, 1, 0)
    assert first["videos"] == (3, 1, 0, 2)
    second = {r.table_name: tuple(r)[1:] for r in L.migrate(spark, bundles, wh).collect()}
    assert all(v[1] == 0 for v in second.values())
