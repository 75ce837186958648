"""Harvest requests against what is already held: only unknown channels are harvested."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tubehouse.operators.warehouse import read_table
from tubehouse.plans.bundles import HEADERS, build_bundles, read_bundle_section
from tubehouse.plans.legacy import records
from tubehouse.plans.migration import migrate_bundles, named_harvests
from tubehouse.session import fresh_dir
from tubehouse.sources.legacy import section_elements
from tubehouse.sources.pages import PageTables

BLANK = r"^\s*$"


def known_channel_ids(channel_pages: DataFrame, bundles: DataFrame) -> DataFrame:
    """Channel ids held already: requested by a channel page with an item, or in any bundle's channel section."""
    harvested = channel_pages.where(F.size("items") > 0).select(F.col("request_id").alias("channel_id"))
    exported = records(section_elements(bundles), "channel").select("channel_id")
    return harvested.unionByName(exported).where(F.col("channel_id").isNotNull()).distinct()


def _is_blank(c) -> F.Column:
    return c.isNull() | c.rlike(BLANK)


def new_channels(requests: DataFrame, known: DataFrame) -> DataFrame:
    """Distinct requested refs, compared exactly, that no harvest or bundle holds yet."""
    asked = requests.where(F.col("channel_ref") != "")
    fresh = asked.join(known, asked["channel_ref"] == known["channel_id"], "left_anti")
    return fresh.groupBy("channel_ref").agg(
        F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_requested_at")
    )


def request_status(requests: DataFrame, known: DataFrame) -> DataFrame:
    """Each ticket as 'empty', 'known' (exact id match) or 'pending'."""
    flagged = requests.join(
        known.select(F.col("channel_id").alias("channel_ref"), F.lit(True).alias("_known")), "channel_ref", "left"
    )
    status = (
        F.when(_is_blank(F.col("channel_ref")), "empty")
        .when(F.col("_known").isNotNull(), "known")
        .otherwise("pending")
    )
    return flagged.select("ticket_id", status.alias("status"))


def serve_requests(spark: SparkSession, requests: DataFrame, bundles: DataFrame, pages: PageTables, store: str, warehouse: str) -> DataFrame:
    """Serve every ticket in order of request: store and migrate the bundles of channels not held yet.

    Landed pages stand for the platform's answers; of a channel harvested
    several times, the earliest harvest is stored. Returns each ticket's
    outcome: ``empty``, ``exists``, ``stored`` with its bundle's size, or
    ``no_data``. Serving again adds nothing.
    """
    exported = records(section_elements(bundles), "channel").select("channel_id")
    held = read_bundle_section(spark, store, "channel").select("record.channel_id")  # as stored before this run
    known = exported.unionByName(held).where("channel_id IS NOT NULL").distinct().select(F.col("channel_id").alias("channel_ref"), F.lit(True).alias("known"))
    answers = pages.channel.where(F.size("items") > 0).groupBy(F.col("request_id").alias("channel_ref")).agg(
        F.min(F.struct("harvested_at", "harvest_id"))["harvest_id"].alias("harvest_id"))
    asked = requests.where(~_is_blank(F.col("channel_ref")))
    first = asked.groupBy("channel_ref").agg(F.min(F.struct("requested_at", "ticket_id"))["ticket_id"].alias("first_ticket"))
    path = fresh_dir(spark, "served")
    first.join(known, "channel_ref", "left").join(answers, "channel_ref", "left").write.parquet(path)  # used for every table of pages
    refs = spark.read.parquet(path)

    new = refs.where("known IS NULL AND harvest_id IS NOT NULL").select("harvest_id").distinct()
    build_bundles(spark, pages.map(lambda df: df.join(new, "harvest_id", "left_semi")), store)
    migrate_bundles(spark, store, warehouse, named_harvests(spark, store).join(new, "harvest_id", "left_semi"))

    outcome = (
        F.when(_is_blank(F.col("channel_ref")), "empty").when(F.col("known"), "exists").when(F.col("harvest_id").isNull(), "no_data")
        .when(F.col("ticket_id") == F.col("first_ticket"), "stored").otherwise("exists")
    )
    served = requests.join(refs, "channel_ref", "left").select("ticket_id", outcome.alias("outcome"), F.when(outcome == "stored", F.col("harvest_id")).alias("harvest_id"))
    sizes = read_table(spark, store, "headers", HEADERS).select("harvest_id", "n_playlists", "n_videos", "n_comments")
    return served.join(sizes, "harvest_id", "left").select("ticket_id", "outcome", "harvest_id", "n_playlists", "n_videos", "n_comments")
