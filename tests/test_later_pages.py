"""Pages that land after a run are loaded by the next one, and reruns add nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import folder
from tubehouse import jobs
from tubehouse.operators.components import connected_components
from tubehouse.operators.warehouse import read_table
from tubehouse.plans.warehouse_load import load_pages, stored_table
from tubehouse.schemas import KEYS, PAGE_SCHEMAS, REJECTS
from tubehouse.session import fresh_dir
from tubehouse.sources.pages import read_pages
from tubehouse.streaming.pages import run_comment_counts, run_warehouse_stream, read_comment_counts


def _keys(spark, warehouse):
    return {t: {r[0] for r in stored_table(spark, warehouse, t).select(KEYS[t]).collect()} for t in KEYS}


def _land(spark, target, later: bool) -> None:
    """Half of the harvests' pages, as part files of table folders."""
    for kind, df in read_pages(spark, folder("sf0.001")).items():
        half = df.where((F.col("harvest_id") % 2 == 1) == F.lit(later)).coalesce(1)
        half.write.mode("append").parquet(f"{target}/{kind}.parquet")


def test_pages_that_land_later_are_loaded(spark):
    landing, full, batch, stream = (fresh_dir(spark, "later") for _ in range(4))
    for later in (False, True):
        _land(spark, landing, later)
        jobs.incremental_load_new_harvests(spark, landing, boundaries=(None,), warehouse=batch)
        # the second run of the stream starts from a new checkpoint
        run_warehouse_stream(spark, landing, f"{stream}/tables", f"{stream}/checkpoint-{later}")
        run_comment_counts(spark, landing, f"{stream}/counts", f"{stream}/counts-checkpoint")
    load_pages(spark, read_pages(spark, folder("sf0.001")), full)
    assert _keys(spark, batch) == _keys(spark, f"{stream}/tables") == _keys(spark, full)
    once = spark.read.schema(PAGE_SCHEMAS["comment_pages"]).parquet(f"{landing}/comment_pages.parquet").dropDuplicates(["page_id"])
    threads = once.agg(F.sum(F.size("items"))).first()[0]
    assert read_comment_counts(spark, f"{stream}/counts").agg(F.sum("threads")).first()[0] == threads


def test_reruns_add_nothing(spark):
    warehouse = fresh_dir(spark, "rerun")
    seen = []
    for _ in range(2):
        jobs.load_warehouse_from_pages(spark, folder("odd"), warehouse=warehouse)
        jobs.insert_if_absent(spark, folder("odd"), warehouse=warehouse)
        seen.append([stored_table(spark, warehouse, t).count() for t in KEYS] + [read_table(spark, warehouse, "rejects", REJECTS).count()])
    assert seen[0] == seen[1] and seen[0][-1] > 0


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(300).selectExpr("id * 7 % 307 AS a", "(id + 1) * 7 % 307 AS b").unionByName(spark.createDataFrame([(900, 901), (5, 5)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert {c for n, c in found.items() if n < 900} == {0} and len(found) == 303 and found[901] == 900


def test_lower_case_maps_letter_by_letter(spark):
    from tubehouse.functions.text import simple_lower

    assert spark.sql("SELECT 'ΟΔΟΣ İX' AS t").select(simple_lower("t")).first()[0] == "οδοσ ix"


def test_refs_of_white_space_are_new_channels(spark):
    from tubehouse.plans.requests import new_channels

    asked = spark.createDataFrame([(" ",), ("",), (None,), ("UC1",), ("UC2",)], "channel_ref string").withColumn("requested_at", F.current_timestamp())
    known = spark.createDataFrame([("UC2",)], "channel_id string")
    assert {r.channel_ref for r in new_channels(asked, known).collect()} == {" ", "UC1"}
