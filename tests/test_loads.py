"""Keyed loads: counts reconcile, reruns insert nothing, stopped runs recover, streams agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import folder
from tubehouse import jobs
from tubehouse.operators import warehouse as W
from tubehouse.plans import loads as LD
from tubehouse.plans.warehouse_load import load_pages, stored_table
from tubehouse.session import fresh_dir
from tubehouse.sources.pages import read_pages

TABLES = ("channel", "videos", "comments", "playlists")


def _keys(spark, warehouse, table):
    from tubehouse.schemas import KEYS

    return {r[0] for r in stored_table(spark, warehouse, table).select(KEYS[table]).collect()}


@pytest.fixture(scope="module")
def odd(spark):
    return read_pages(spark, folder("odd"))


def test_load_counts_reconcile_and_rerun_inserts_nothing(spark, odd):
    wh = fresh_dir(spark, "test-wh")
    first = {r.table_name: r for r in load_pages(spark, odd, wh).collect()}
    stored = jobs.stored(spark, folder("odd"))
    for t in TABLES:
        r = first[t]
        assert r.records == r.inserted + r.duplicates + r.rejected
        assert r.inserted == stored.table(t).count() == stored_table(spark, wh, t).count()
    second = {r.table_name: r for r in load_pages(spark, odd, wh).collect()}
    for t in TABLES:
        assert second[t].inserted == 0
        assert second[t].records == first[t].records
        assert stored_table(spark, wh, t).count() == first[t].inserted


def test_rejects_table_holds_each_rejected_record(spark, odd):
    wh = fresh_dir(spark, "test-wh")
    counts = {r.table_name: r.rejected for r in load_pages(spark, odd, wh).collect()}
    rejects = jobs.quarantine_rejects(spark, folder("odd"), warehouse=fresh_dir(spark, "test-wh"))
    assert rejects.count() == sum(counts.values())
    assert rejects.where(F.col("raw_json").isNull() | F.col("reject_reason").isNull()).count() == 0


def test_stopped_load_is_invisible_and_rerun_completes(spark, odd, monkeypatch):
    wh = fresh_dir(spark, "test-wh")
    real_append = W.append_rows
    calls = {"n": 0}

    def failing_append(rows, path, schema, batch, *by):
        calls["n"] += 1
        real_append(rows, path, schema, batch, *by)
        if calls["n"] == 3:
            raise RuntimeError("stop after the channel table was written")

    import tubehouse.plans.warehouse_load as WL

    monkeypatch.setattr(WL, "append_rows", failing_append)
    with pytest.raises(RuntimeError):
        load_pages(spark, odd, wh)
    monkeypatch.setattr(WL, "append_rows", real_append)
    for t in TABLES:
        assert stored_table(spark, wh, t).count() == 0
    clean = fresh_dir(spark, "test-wh")
    load_pages(spark, odd, clean)
    load_pages(spark, odd, wh)
    for t in TABLES:
        assert _keys(spark, wh, t) == _keys(spark, clean, t)
        assert stored_table(spark, wh, t).count() == stored_table(spark, clean, t).count()


def test_incremental_runs_store_the_full_load_keys(spark, odd):
    full = fresh_dir(spark, "test-wh")
    load_pages(spark, odd, full)
    inc = fresh_dir(spark, "test-wh")
    LD.incremental_load(spark, odd, inc)
    LD.incremental_load(spark, odd, inc)
    for t in TABLES:
        assert _keys(spark, inc, t) == _keys(spark, full, t)
    rej = W.read_table(spark, inc, "rejects", __import__("tubehouse.schemas", fromlist=["REJECTS"]).REJECTS)
    rej_full = W.read_table(spark, full, "rejects", __import__("tubehouse.schemas", fromlist=["REJECTS"]).REJECTS)
    assert rej.count() == rej_full.count()


def test_stream_load_stores_the_full_load_keys(spark, odd):
    full = fresh_dir(spark, "test-wh")
    counts = {r.table_name: r.inserted for r in load_pages(spark, odd, full).collect()}
    rows = {r.table_name: r.rows for r in jobs.stream_load_pages(spark, folder("odd")).collect()}
    assert rows == counts


def test_insert_if_absent_second_append_is_empty(spark):
    wh = fresh_dir(spark, "test-wh")
    appended = jobs.insert_if_absent(spark, folder("odd"), warehouse=wh)
    ids = [r.video_id for r in appended.collect()]
    assert len(ids) == len(set(ids))
    per_run = {r.run_key: r.rows for r in LD.appends_per_attempt(spark, wh).collect()}
    assert per_run["append-1"] == 0 and per_run["append-0"] == len(ids)


def test_refresh_counters_independent_of_batches(spark, odd):
    once = fresh_dir(spark, "test-counters")
    LD.merge_counters(spark, odd, once)
    a = {tuple(r) for r in LD.current_counters(spark, once).collect()}
    split = fresh_dir(spark, "test-counters")
    got = {tuple(r) for r in LD.refresh_latest_counters(spark, odd, split).collect()}
    assert got == {r[:5] for r in a}


def test_bundles_are_not_appended_twice(spark):
    store = fresh_dir(spark, "test-bundles")
    first = {r.harvest_id: r for r in jobs.build_channel_bundles(spark, folder("odd"), store=store).collect()}
    again = {r.harvest_id: r for r in jobs.build_channel_bundles(spark, folder("odd"), store=store).collect()}
    assert first == again
    from tubehouse.plans.bundles import read_bundle_section

    videos = read_bundle_section(spark, store, "video").count()
    assert videos == sum(r.n_videos for r in first.values())
