"""Stored tables: answers from them, removals, updates, history, page store and round trip, on hand-made pages."""

from __future__ import annotations

import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.landing import at, channel, frame, landing, page, video
from tubehouse.functions.duration import duration_seconds
from tubehouse.operators.warehouse import live_paths, read_table
from tubehouse.plans import channels as CH
from tubehouse.plans import current as CU
from tubehouse.plans import loads as LD
from tubehouse.plans import migration as M
from tubehouse.plans import questions as Q
from tubehouse.plans.bundles import build_bundles
from tubehouse.plans.requests import serve_requests
from tubehouse.plans.warehouse_load import Warehouse, load_pages, read_stored, stored_table, stored_tables
from tubehouse.schemas import KEYS, REJECTS
from tubehouse.session import fresh_dir
from tubehouse.sources import page_store as PS
from tubehouse.sources.pages import PageTables


@pytest.fixture(scope="module")
def pages(spark):
    return landing(spark)


@pytest.fixture()
def loaded(spark, pages):
    warehouse = fresh_dir(spark, "stored")
    load_pages(spark, pages, warehouse)
    return warehouse


def contents(spark, warehouse):
    return {t: sorted(map(str, stored_table(spark, warehouse, t).collect())) for t in KEYS}


def files(spark, warehouse, table):
    return set(read_stored(spark, warehouse, table).select("_metadata.file_path").distinct().toPandas()["file_path"]) if live_paths(spark, warehouse, table) else set()


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# ------------------------------------------------------------ rules and order


def test_comments_without_text_are_stored_and_counted(spark, pages, loaded):
    assert {r.comment_id: r.comment_text for r in stored_table(spark, loaded, "comments").collect()} == {"k1": "hi", "k2": None, "k3": "yo", "k4": None}
    for stored in (stored_tables(pages), Warehouse(spark, loaded)):
        assert [tuple(r) for r in Q.most_commented_channel(stored).collect()] == [("Alpha", 3)]
        assert {r.video_id: r.num_comments for r in Q.comments_per_video(stored).collect()} == {"v1": 3, "v2": 0, "v3": 1}


def test_longest_duration(spark):
    texts = [("P999999999DT86399S".replace("86399S", "23H59M59S"),), ("P1000000000DT",), ("PT86400000000000S",), ("PT1M",)]
    assert [r[0] for r in spark.createDataFrame(texts, "d string").select(duration_seconds("d")).collect()] == [86_399_999_999_999, None, None, 60]


def test_sorted_answers_keep_their_order(spark):
    channels = spark.createDataFrame([("b", "B", 5), ("a", "A", 5), ("c", "C", None), ("d", "D", 9)], "channel_id string, channel_name string, total_videos long").repartition(3)
    videos = spark.createDataFrame([("v2", "a", "x", 3), ("v1", "b", "y", 3), ("v3", "a", "z", 8), ("v4", "a", "hidden", None), ("v5", "gone", "w", 9)],
                                   "video_id string, channel_id string, video_name string, like_count long").repartition(3)
    stored = SimpleNamespace(channel=channels, videos=videos)
    assert [r.channel_name for r in Q.channels_by_video_count(stored).collect()] == ["C", "D", "A", "B"]
    assert [tuple(r) for r in Q.videos_by_likes(stored).collect()] == [("z", "A", 8), ("y", "B", 3), ("x", "A", 3)]
    numbered = M.numbered(Q.videos_by_likes(stored), fresh_dir(spark, "numbered"))
    assert {r.video_title: r.position for r in numbered.collect()} == {"z": 1, "y": 2, "x": 3}


# --------------------------------------------------------- bundles to answers


def test_answers_come_from_migrated_bundles(spark, pages):
    store, warehouse, seen = fresh_dir(spark, "bundles"), fresh_dir(spark, "stored"), []
    for _ in range(2):
        rows = M.harvest_migrate_answer(spark, pages, store, warehouse, fresh_dir(spark, "answers")).collect()
        seen.append((sorted(map(str, rows)), contents(spark, warehouse), read_table(spark, store, "headers", M.ANSWERS).count()))
    assert seen[0] == seen[1]
    by = lambda q, *names: sorted((tuple(r[n] for n in names) for r in rows if r.question == q), key=str)
    assert by("q01", "video_title", "channel_id") == [("title v1", "UCa"), ("title v2", "UCa"), ("title v3", "UCb")]  # harvest 4 names no channel
    assert by("q02", "position", "channel_name", "total_videos") == [(1, "Beta", 5), (2, "Alpha", 2)]
    assert by("q03", "position", "channel_views", "video_title") == [(1, 900, "title v3"), (2, 100, "title v1"), (3, 100, "title v2")]
    assert by("q04", "channel_name", "video_title", "comment_text") == [("Alpha", "title v1", "hi"), ("Beta", "title v3", "yo")]
    assert by("q05", "position", "like_count") == [(1, 7), (2, 1)]
    assert by("q06", "like_count") == [(1,), (7,), (None,)] and by("q07", "total_views") == [(100,), (900,)]
    assert [n for _, n in by("q08", "position", "channel_name")] == ["Alpha", "Beta"]
    assert by("q09", "channel_name", "avg_duration_text") == [("Alpha", "60.000000"), ("Beta", "60.000000")]
    assert by("q10", "channel_name", "num_comments") == [("Alpha", 3)]


def test_year_filter_reaches_the_scan(spark, loaded):
    found = plan(Q.videos_in_year(Warehouse(spark, loaded), 2022))
    scan = next(line for line in found.splitlines() if "published_year" in line and "FileScan" in line)
    assert "published_year#" in scan.split("PartitionFilters:")[1].split("]")[0] and "GreaterThanOrEqual(published_at" in scan
    assert {r.video_title for r in Q.videos_in_year(Warehouse(spark, loaded), 2022).collect()} == {"title v1", "title v3"}


def test_round_trip_finds_a_lost_record(spark, pages):
    assert {r.found_in for r in M.bundle_round_trip(spark, pages, fresh_dir(spark, "bundles")).collect()} == {"both"}
    store = fresh_dir(spark, "bundles")
    less = PageTables(pages.channel, pages.upload, pages.video, pages.comment.where("harvest_id <> 2"), pages.playlist)
    build_bundles(spark, less, store)
    assert [(r.comment_id, r.found_in) for r in M.bundle_round_trip(spark, pages, store).where("found_in <> 'both'").collect()] == [("k3", "pages")]


def test_rows_are_compared_by_occurrence(spark):
    rows = lambda *r: spark.createDataFrame(r, "a int, b array<string>")
    got = M.compare_rows(rows((1, None), (1, None), (2, []), (3, ["x"])), rows((1, None), (2, None), (3, ["x"]), (3, ["x"])), ("left", "right")).collect()
    assert sorted((r.a, str(r.b), r.found_in) for r in got) == [
        (1, "None", "both"), (1, "None", "left"), (2, "None", "right"), (2, "[]", "left"), (3, "['x']", "both"), (3, "['x']", "right")]


# ---------------------------------------------------------------- two sources


def test_first_record_of_either_source_wins(spark, pages):
    old = {"channel_id": "UCa", "channel_name": "Old Alpha", "channel_description": "d", "channel_views": "1", "total_videos": "1", "playlist_id": "p"}
    later = dict(old, channel_id="UCb", channel_name="Late Beta")
    docs = [("d1", at(1), {"Channel_information": [old]}), ("d2", at(3), {"channel_information": later}), ("d3", at(1, 1), {"channel_information": [dict(old, channel_id="UCb", channel_views="N/A")]})]
    bundles = spark.createDataFrame([(i, t, json.dumps(d)) for i, t, d in docs], "doc_id string, stored_at timestamp, doc string")
    warehouse = fresh_dir(spark, "both")
    first = {(r.table_name, r.source): tuple(r)[2:] for r in M.load_both(spark, bundles, pages, warehouse).collect()}
    assert len(first) == 8 and first["channel", "legacy"] == (3, 1, 1, 1) and first["channel", "pages"] == (3, 1, 2, 0) and first["videos", "legacy"] == (0, 0, 0, 0)
    assert {r.channel_id: r.channel_name for r in stored_table(spark, warehouse, "channel").collect()} == {"UCa": "Old Alpha", "UCb": "Beta"}
    reject = read_table(spark, warehouse, "rejects", REJECTS).collect()
    assert [(r.source, r.doc_id, r.reject_reason, json.loads(r.raw_json)["channel_views"]) for r in reject] == [("legacy", "d3", "bad_integer", "N/A")]
    before = contents(spark, warehouse)
    assert sum(r.inserted for r in M.load_both(spark, bundles, pages, warehouse).collect()) == 0 and contents(spark, warehouse) == before


# ------------------------------------------------------- removals and updates


def test_gone_channels_leave_with_all_that_is_theirs(spark, pages, loaded):
    visits = frame(spark, "channel_revisits", [
        page(11, 25, "UCa", []), page(12, 26, "UCa", [channel("Alpha")]), page(13, 24, "UCb", [channel("Beta")]), page(14, 25, "UCb", []), page(15, 9, "UCx", [])])
    gone = CH.gone_channels(pages.channel, visits)
    assert {r.channel_id for r in gone.collect()} == {"UCb", "UCx"}
    load_pages(spark, PageTables(*(df.where("harvest_id = 0") for df in (pages.channel, pages.upload, pages.video, pages.comment, pages.playlist))), loaded)
    before, kept = contents(spark, loaded), {t: files(spark, loaded, t) for t in KEYS}
    removed = CH.purge_channels(spark, loaded, gone)
    assert sorted(map(tuple, removed.collect())) == [("UCb", 1, 1, 1, 1), ("UCx", 0, 0, 0, 0)]
    after = contents(spark, loaded)
    mine = lambda row: any(f"='{i}'" in row for i in ("UCb", "k3"))
    assert after == {t: [r for r in rows if not mine(r)] for t, rows in before.items()}
    held = read_stored(spark, loaded, "videos").select("video_id", "_metadata.file_path").collect()
    assert {r.file_path for r in held if r.video_id == "v2"} <= kept["videos"]  # its year holds no removed video
    assert all(r[1:] == (0, 0, 0, 0) for r in map(tuple, CH.purge_channels(spark, loaded, gone).collect())) and contents(spark, loaded) == after


def test_stored_videos_take_over_later_counters_only(spark, pages, loaded):
    kept = files(spark, loaded, "videos")
    for _ in range(2):
        got = {r.video_id: (r.view_count, r.like_count, r.last_harvested_at.day) for r in LD.refresh_latest_counters(spark, pages, loaded).collect()}
        assert got == {"v1": (55, 9, 20), "v2": (10, None, 1), "v3": (10, 7, 2), "v4": (10, 1, 21)}
        now = files(spark, loaded, "videos")
        assert now & kept  # files without a changed video stay
        kept = now
    fresh = fresh_dir(spark, "stored")
    for days in ("harvest_id = 3", "harvest_id <> 3"):  # later harvests first
        LD.merge_counters(spark, pages.map(lambda df: df.where(days)), fresh)
    assert {r.video_id: (r.view_count, r.like_count, r.last_harvested_at.day) for r in LD.current_counters(spark, fresh).collect()} == got


def test_history_is_corrected_by_late_pages(spark, pages):
    visits = [page(20, 22, "UCa", [channel("Alpha 2")]), page(21, 23, "UCa", []), page(22, 24, "UCa", [channel("Alpha 2", "999")]), page(23, 26, "UCa", [channel("Alpha")])]
    late, warehouse = page(24, 25, "UCa", [channel("Alpha 2", about="new")]), fresh_dir(spark, "history")
    history = lambda rows, target: sorted(map(tuple, CH.update_history(spark, CH.channel_records(pages.channel, frame(spark, "channel_revisits", rows)), target).collect()))
    first = history(visits, warehouse)
    assert [(r[0], r[1], r[2], r[5].day, r[6] and r[6].day) for r in first] == [
        ("UCa", 1, "Alpha", 1, 22), ("UCa", 2, "Alpha 2", 22, 26), ("UCa", 3, "Alpha", 26, None), ("UCb", 1, "Beta", 2, None)]
    corrected = history([*visits, late, late], warehouse)
    assert len(corrected) == 5 and corrected == history([late, *visits], fresh_dir(spark, "history"))


# ------------------------------------------------------------ pages by date


def test_page_store_holds_each_page_once_by_date(spark, pages):
    store, tables = fresh_dir(spark, "pages"), dict(pages.items())
    tables["video_pages"] = tables["video_pages"].union(tables["video_pages"].where("harvest_id = 2"))
    PS.store_pages(spark, {k: df.where("harvest_id = 3") for k, df in tables.items()}, store)
    for _ in range(2):
        PS.store_pages(spark, tables, store)
        rows = {(r.table_name, r.harvest_date.day): tuple(r)[2:] for r in PS.describe_store(spark, tables, store).collect()}
        assert rows["video_pages", 1] == (3, 0, 2) and rows["video_pages", 2] == (1, 1, 1) and rows["playlist_pages", 1] == (1, 0, 0)
        assert sum(p + c for (t, _), (p, c, _) in rows.items() if t == "video_pages") == 7
    day = PS.read_dates(spark, store, "video_pages", [at(20).date()])
    assert "harvest_date" in plan(day).split("PartitionFilters:")[1].split("]")[0] and len({r[0] for r in day.select("_metadata.file_path").collect()}) == 1
    assert sorted(map(str, PS.read_dates(spark, store, "video_pages").drop("harvest_date").collect())) == sorted(map(str, pages.video.collect()))


def test_increments_read_only_their_dates(spark, pages, loaded, monkeypatch):
    store, warehouse, read = fresh_dir(spark, "pages"), fresh_dir(spark, "stored"), []
    LD.load_by_date(spark, pages.map(lambda df: df.where("harvest_id <> 3")), store, warehouse)
    records = LD.page_records
    monkeypatch.setattr(LD, "page_records", lambda given, cap: read.append({r[0].day for _, df in given.items() for r in df.select("harvest_date").distinct().collect()}) or records(given, cap))
    LD.load_by_date(spark, pages, store, warehouse)
    assert read == [{20}]
    assert {t: stored_table(spark, warehouse, t).count() for t in KEYS} == {t: stored_table(spark, loaded, t).count() for t in KEYS}


def test_growth_and_daily_counters(spark, pages):
    visits = frame(spark, "channel_revisits", [page(30, 3, "UCb", [channel("Beta", None)]), page(31, 5, "UCb", [channel("Beta", "880", "6")]), page(32, 6, "UCb", [])])
    records = CH.valid_records(pages.channel, visits)
    assert sorted(map(tuple, CH.channel_growth(records).collect())) == [("UCa", 2, 100, 150, 50, 2, 2, 0, 19), ("UCb", 2, 900, 880, -20, 5, 6, 1, 3)]
    days = [(r.day.day, r.channel_views, r.total_videos, r.measured) for r in CH.daily_counters(records).where("channel_id = 'UCb'").orderBy("day").collect()]
    assert days == [(2, 900, 5, True), (3, 900, 5, False), (4, 900, 5, False), (5, 880, 6, True)]


# --------------------------------------------------------- scheduled jobs


def test_runs_keep_the_tables_current(spark, pages):
    visits = frame(spark, "channel_revisits", [page(40, 22, "UCb", []), page(41, 23, "UCa", [channel("Alpha", "170")]), page(42, 24, "UCb", [channel("Beta 2", "950")])])
    warehouse, days = fresh_dir(spark, "current"), [f"2026-09-{d:02d}T23:00:00Z" for d in (2, 22)]
    runs = lambda: {(r.run, r.table_name): tuple(r)[2:] for r in CU.keep_current(spark, pages, visits, warehouse, (*days, None)).collect()}
    got = runs()
    assert {k: v for k, v in got.items() if k[1] == "channel"} == {(1, "channel"): (2, 0, 0, 2), (2, "channel"): (0, 1, 1, 1), (3, "channel"): (1, 1, 0, 2)}
    assert {k: v for k, v in got.items() if k[1] == "videos"} == {(1, "videos"): (3, 0, 0, 3), (2, "videos"): (1, 1, 1, 3), (3, "videos"): (1, 0, 0, 4)}
    assert {k: v for k, v in got.items() if k[1] == "comments"} == {(1, "comments"): (3, 0, 0, 3), (2, "comments"): (1, 1, 1, 3), (3, "comments"): (1, 0, 0, 4)}
    assert {k: v for k, v in got.items() if k[1] == "playlists"} == {(1, "playlists"): (1, 0, 0, 1), (2, "playlists"): (0, 0, 1, 0), (3, "playlists"): (1, 0, 0, 1)}
    assert {r.channel_id: (r.channel_name, r.channel_views) for r in stored_table(spark, warehouse, "channel").collect()} == {"UCa": ("Alpha", 170), "UCb": ("Beta 2", 950)}
    assert {r.comment_id: r.comment_text for r in stored_table(spark, warehouse, "comments").collect()}["k1"] == "hi, edited"
    before = contents(spark, warehouse)
    assert runs() == got and contents(spark, warehouse) == before


def test_requests_are_served_once(spark, pages):
    asked = [(5, 3, "UCa"), (4, 1, "UCa"), (1, 2, "UCb"), (2, 2, " "), (3, 2, None), (6, 4, "UCold"), (7, 4, "uca"), (8, 4, "UCb ")]
    requests = spark.createDataFrame([(t, at(d), ref) for t, d, ref in asked], "ticket_id long, requested_at timestamp, channel_ref string")
    bundles = spark.createDataFrame([("d1", at(1), json.dumps({"channel_information": {"channel_id": "UCold"}}))], "doc_id string, stored_at timestamp, doc string")
    store, warehouse = fresh_dir(spark, "bundles"), fresh_dir(spark, "stored")
    serve = lambda: {r.ticket_id: tuple(r)[1:] for r in serve_requests(spark, requests, bundles, pages, store, warehouse).collect()}
    none = (None, None, None, None)
    first = serve()
    assert first == {4: ("stored", 1, 0, 2, 3), 5: ("exists", *none), 1: ("stored", 2, 1, 2, 1), 2: ("empty", *none), 3: ("empty", *none),
                     6: ("exists", *none), 7: ("no_data", *none), 8: ("no_data", *none)}
    before = contents(spark, warehouse)
    assert len(before["comments"]) == 3 and len(before["channel"]) == 2
    assert {t: o[0] for t, o in serve().items()} == {t: "exists" if o[0] == "stored" else o[0] for t, o in first.items()}
    assert contents(spark, warehouse) == before
