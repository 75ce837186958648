"""From stored bundles to a loaded warehouse, and answers from there.

Bundles are what a harvest leaves behind. They are migrated into the typed
tables, once, and every question is then asked of the stored tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from tubehouse.operators.validate import ENTITIES, validate
from tubehouse.plans import legacy as L
from tubehouse.plans import questions as Q
from tubehouse.plans.bundles import RECORDS, build_bundles, read_bundle_section, section_records
from tubehouse.plans.warehouse_load import ARRIVAL, TABLE_ORDER, Warehouse, load_records, table_counts, validated_entity
from tubehouse.sources.legacy import section_elements
from tubehouse.sources.pages import PageTables

# ------------------------------------------------------------ stored bundles

#: Order in which a section's records arrived. A comment's place within its
#: video comes before the video, as the pages of all videos were fetched alike.
BUNDLE_ORDER = {s: ["harvested_at", "harvest_id", "part", "pos_in_part"] for s in ("channel", "playlist", "video")} | {
    "comment": ["harvested_at", "harvest_id", "pos_in_part", "part"]
}


def named_harvests(spark: SparkSession, store: str) -> DataFrame:
    """Harvests whose stored bundle holds a channel with a name."""
    return read_bundle_section(spark, store, "channel").where("record.channel_name IS NOT NULL").select("harvest_id").distinct()


def migrate_bundles(spark: SparkSession, store: str, warehouse: str, harvests: DataFrame | None = None) -> DataFrame:
    """Load the stored bundles of ``harvests`` (default: all with a named channel) into the warehouse; counts per table."""
    harvests = named_harvests(spark, store) if harvests is None else harvests
    records = {}
    for section, order in BUNDLE_ORDER.items():
        rows = read_bundle_section(spark, store, section).join(harvests, "harvest_id", "left_semi")
        rows = rows.select("harvest_id", "harvested_at", "part", "pos_in_part", "record.*")
        entity = ENTITIES[section]
        records[entity.table] = (validate(rows, entity, carry=tuple(order)), order)
    return table_counts(spark, load_records(spark, records, warehouse))


# ------------------------------------------------------------------- answers

ANSWERS = StructType([
    StructField("question", StringType()), StructField("position", LongType()), StructField("video_title", StringType()),
    StructField("channel_id", StringType()), StructField("channel_name", StringType()), StructField("total_videos", LongType()),
    StructField("channel_views", LongType()), StructField("comment_text", StringType()), StructField("like_count", LongType()),
    StructField("total_views", LongType()), StructField("published_at", TimestampNTZType()), StructField("avg_duration", DoubleType()),
    StructField("avg_duration_text", StringType()), StructField("num_comments", LongType()),
])

QUESTIONS = {
    "q01": Q.video_channel_ids, "q02": Q.channels_by_video_count, "q03": Q.top_by_channel_views, "q04": Q.comments_with_context,
    "q05": Q.videos_by_likes, "q06": Q.video_likes, "q07": Q.channel_views, "q08": Q.videos_in_year, "q09": Q.avg_duration,
    "q10": Q.most_commented_channel,
}
ORDERED = ("q02", "q03", "q05")


def numbered(ordered: DataFrame, path: str) -> DataFrame:
    """``ordered`` with the 1-based ``position`` of each row, by way of a table at ``path``.

    Every task of the sorted result numbers its own rows; what comes before a
    task follows from one count per task. No single task sees all rows.
    """
    part, at = F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("at")
    ordered.select("*", part, at).write.parquet(path)
    rows = ordered.sparkSession.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    return rows.join(parts, "part").withColumn("position", F.col("before") + F.col("at") + 1).drop("part", "at", "before")


def answer_all(spark: SparkSession, warehouse: str, target: str) -> DataFrame:
    """All ten questions answered from the stored tables, one row per row of an answer; sorted ones pass through ``target``."""
    stored, parts = Warehouse(spark, warehouse), []
    for name, ask in QUESTIONS.items():
        answer = ask(stored)
        if name in ORDERED:
            answer = numbered(answer, f"{target}/{name}")
        answer = answer.withColumn("question", F.lit(name))
        parts.append(answer.select([(F.col(f.name) if f.name in answer.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in ANSWERS]))
    return reduce(DataFrame.unionByName, parts)


def harvest_migrate_answer(spark: SparkSession, pages: PageTables, store: str, warehouse: str, target: str) -> DataFrame:
    """Store the pages' bundles, migrate all stored ones and answer the questions; a rerun adds nothing."""
    build_bundles(spark, pages, store)
    migrate_bundles(spark, store, warehouse)
    return answer_all(spark, warehouse, target)


# ---------------------------------------------------------------- round trip

FLAT = StructType(list({f.name: f for record in RECORDS.values() for f in record}.values()))


def _flat(records: DataFrame, section: str) -> DataFrame:
    has = RECORDS[section].fieldNames()
    fields = [(F.col(f"record.{f.name}") if f.name in has else F.lit(None).cast(f.dataType)).alias(f.name) for f in FLAT]
    return records.select("harvest_id", F.lit(section).alias("section"), *fields)


def compare_rows(a: DataFrame, b: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Two tables as multisets: every occurrence of a row, and whether it is in ``both`` or just the named one.

    Null equals null. Rows are counted per side in one grouping, so neither table is joined.
    """
    columns = a.columns
    sides = a.withColumn("_a", F.lit(1)).unionByName(b.withColumn("_a", F.lit(0)))
    counts = sides.groupBy(*columns).agg(F.sum("_a").cast("int").alias("_n"), F.sum(1 - F.col("_a")).cast("int").alias("_m"))
    times = lambda name, n: F.array_repeat(F.lit(name), F.greatest(n, F.lit(0)))
    both = F.concat(times("both", F.least("_n", "_m")), times(names[0], F.col("_n") - F.col("_m")), times(names[1], F.col("_m") - F.col("_n")))
    return counts.select(*columns, F.explode(both).alias("found_in"))


def moved_records(spark: SparkSession, pages: PageTables, store: str) -> DataFrame:
    """Records that are not at the place in their section that the pages gave them."""
    parts = []
    for section, rows in section_records(pages).items():
        place = F.row_number().over(Window.partitionBy("harvest_id", "part").orderBy("order")) - 1
        given = rows.select("harvest_id", "part", place.alias("place"), F.xxhash64("record").alias("record"))
        held = read_bundle_section(spark, store, section).select("harvest_id", "part", F.col("pos_in_part").alias("place"), F.xxhash64("record").alias("record"))
        parts.append(compare_rows(given, held, ("pages", "bundles")).where("found_in <> 'both'").withColumn("section", F.lit(section)))
    return reduce(DataFrame.unionByName, parts)


def bundle_round_trip(spark: SparkSession, pages: PageTables, store: str) -> DataFrame:
    """Every record of the pages and of their stored bundles, and which of the two have it.

    Fails if a section's records are all there but not in their order.
    """
    build_bundles(spark, pages, store)
    sides = [
        reduce(DataFrame.unionByName, [_flat(rows, section) for section, rows in found.items()])
        for found in (section_records(pages), {s: read_bundle_section(spark, store, s) for s in RECORDS})
    ]
    compared = compare_rows(*sides, ("pages", "bundles"))
    if moved_records(spark, pages, store).limit(1).count() and not compared.where("found_in <> 'both'").limit(1).count():
        raise ValueError("stored bundles hold their records in another order than the pages")
    return compared


# --------------------------------------------------------------- two sources


def load_both(spark: SparkSession, bundles: DataFrame, pages: PageTables, warehouse: str) -> DataFrame:
    """Load exported documents and landed pages into one warehouse; counts per table and source.

    The earliest valid record of a key wins, whichever source it is from; at
    the same time, documents come first.
    """
    elements, records = section_elements(bundles), {}
    for name, entity in ENTITIES.items():
        old = L.validated(elements, name).withColumns({"source": F.lit("legacy"), "arrived_at": F.col("stored_at")})
        new = validated_entity(pages, name).withColumns({"source": F.lit("pages"), "arrived_at": F.col("harvested_at")})
        records[entity.table] = (
            old.unionByName(new, allowMissingColumns=True), ["arrived_at", "source", "doc_id", "position", *ARRIVAL[name]])
    held = {(table, source): numbers for table, source, *numbers in load_records(spark, records, warehouse)}
    return spark.createDataFrame(
        [(t, s, *held.get((t, s), (0, 0, 0, 0))) for t in TABLE_ORDER for s in ("legacy", "pages")],
        "table_name string, source string, records long, inserted long, duplicates long, rejected long")
