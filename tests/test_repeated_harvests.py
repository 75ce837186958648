"""Jobs that need a channel harvested twice, on a second harvest the test builds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import folder
from tubehouse.plans import loads as LD
from tubehouse.plans import page_reports as PR
from tubehouse.session import fresh_dir
from tubehouse.sources.pages import PageTables, read_pages

SHIFT = 10  # days between the two harvests


def _doubled_views(items):
    def bump(it):
        views = it["statistics"]["viewCount"]
        doubled = F.when(views.rlike("^[0-9]+$"), (views.cast("bigint") * 2).cast("string")).otherwise(views)
        return it.withField("statistics.viewCount", doubled)

    return F.transform(items, bump)


@pytest.fixture(scope="module")
def twice(spark):
    """The odd pages plus a copy harvested ten days later with doubled video views."""
    base = read_pages(spark, folder("odd"))

    def later(df, videos=False):
        out = df.withColumn("harvest_id", F.col("harvest_id") + F.lit(1_000_000_000)).withColumn(
            "page_id", F.col("page_id") + F.lit(10**15)
        )
        for c in ("harvested_at", "landed_at"):
            out = out.withColumn(c, F.col(c) + F.expr(f"INTERVAL {SHIFT} DAYS"))
        if videos:
            out = out.withColumn("items", _doubled_views(F.col("items")))
        return df.unionByName(out)

    return PageTables(
        later(base.channel), later(base.upload), later(base.video, videos=True), later(base.comment), later(base.playlist)
    )


def test_counter_growth_sees_both_harvests(twice):
    rows = PR.counter_growth(twice).collect()
    assert rows
    for r in rows:
        assert r.days == SHIFT
        assert r.last_views == 2 * r.first_views
        assert r.views_gained == r.first_views


def test_conflicting_duplicates_counts_versions(twice):
    rows = PR.conflicting_duplicates(twice).collect()
    assert rows and all(r.versions == 2 and r.records >= 2 for r in rows)
    growth = {r.video_id for r in PR.counter_growth(twice).collect()}
    # Only view counts differ between the harvests, so every conflict is a grown video.
    assert {r.video_id for r in rows} <= growth


def test_latest_counters_take_the_later_harvest(spark, twice):
    table = fresh_dir(spark, "test-counters")
    got = {r.video_id: r for r in LD.refresh_latest_counters(spark, twice, table).collect()}
    first = {r.video_id: r.view_count for r in PR.first_valid_videos(twice).collect()}
    assert got and all(got[v].view_count == 2 * first[v] for v in first)
