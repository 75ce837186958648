"""How document filters interact, whatever order they run in.

Each filter's failing documents are stored as a table of row numbers. One
filter after another, a left-semi join with its table picks the documents that
it fails and a left-anti join those that it passes. What the joins leave is
counted per part, set of failed filters and label. Those few counts give, for
every prefix of every order, the survivors, and for the filter that comes next
what it removes, what was removed before it, and the labelled documents lost.

The documents' texts are read once. Every later step handles row numbers only,
which spread evenly whatever texts, ids or sources repeat, and is written
before the next one reads it.

Cases: a null text is empty, a null part the empty string. Of documents with
equal texts, the smallest id passes the copy filter; rows without an id have no
smaller ones than others without an id. Rows that repeat are documents of
their own. A document with several labels has each of them. An empty table
gives no rows; further columns are ignored.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tubehouse.llm.tables import read_table
from tubehouse.session import fresh_dir

#: A word is a run of characters other than these.
SPACES = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_filters() -> dict[str, Column]:
    """Filters on ``text``: true where a document fails. Copies (E) need the whole table."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def find_copies(rows: DataFrame) -> DataFrame:
    """Rows ``(row_no, doc_id, content)`` whose content a row with a smaller id has too."""
    first = rows.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    same = rows["content"].eqNullSafe(first["content"]) & rows["doc_id"].eqNullSafe(first["doc_id"])
    return rows.join(first, same, "left_anti")


def split_by_filters(rows: DataFrame, failing: dict[str, DataFrame], target: str) -> DataFrame:
    """``rows`` with ``failed``, the filters that each fails as a sum of powers of two, in the order of ``failing``."""
    rows = rows.withColumn("failed", F.lit(0))
    for k, (name, ids) in enumerate(failing.items()):
        caught = rows.join(ids, "row_no", "left_semi").withColumn("failed", F.col("failed") + F.lit(1 << k))
        caught.unionByName(rows.join(ids, "row_no", "left_anti")).write.parquet(f"{target}/{name}")
        rows = rows.sparkSession.read.schema(rows.schema).parquet(f"{target}/{name}")
    return rows


def _steps(n: int) -> Column:
    """Every pair of a set of filters and one that is not in it, with the number of orders that begin so."""
    return F.array(*[
        F.struct(F.lit(before).alias("before"), F.lit(k).alias("filter"), F.lit(1 << k).alias("bit"), F.lit(factorial(m) * factorial(n - 1 - m)).alias("orders"))
        for before in range(1 << n) for m in [before.bit_count()] for k in range(n) if not before >> k & 1])


def order_effects(counts: DataFrame, names: str) -> DataFrame:
    """Each step of each order of the filters, from counts ``(part, failed, n, good, toxic)``."""
    spark, bit = counts.sparkSession, F.col("step.bit")
    fails, reached = F.col("failed").bitwiseAND(bit) != 0, F.col("failed").bitwiseAND(F.col("step.before")) == 0
    total = lambda condition, value="n": F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")
    effects = counts.withColumn("step", F.explode(_steps(len(names)))).groupBy("part", "step.before", "step.filter", "step.orders").agg(
        total(reached & ~fails).alias("kept"), total(reached & fails).alias("removed"), total(~reached & fails).alias("redundant"),
        total(F.col("failed") == bit).alias("unique_fails"), total(reached & fails, "good").alias("good_lost"),
        total(reached & fails, "toxic").alias("toxic_lost"))
    share = effects.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    orders = spark.createDataFrame(
        [("".join(names[k] for k in order), at + 1, sum(1 << k for k in order[:at]), order[at]) for order in permutations(range(len(names))) for at in range(len(names))],
        "filter_order string, step int, before int, filter int")
    return effects.join(share, ["part", "filter"]).join(F.broadcast(orders), ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], copies: str = "E", part: str = "lang") -> DataFrame:
    """The effect of every step of every order of ``filters`` and of a last one, ``copies``, that fails repeated texts.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``. Returns, per value of
    the column ``part``, ``filter_order`` and ``step``: documents ``kept`` and
    ``removed``, ``redundant`` ones that fail but went earlier, ``unique_fails``
    of this filter alone, labelled ones lost, and ``shapley``, the removals
    summed over all orders.
    """
    spark, target = docs.sparkSession, fresh_dir(docs.sparkSession, "filter-audit")
    facts = docs.select(
        F.monotonically_increasing_id().alias("row_no"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("content"), *[fails.alias(name) for name, fails in filters.items()])
    facts.write.parquet(f"{target}/facts")
    facts = spark.read.schema(facts.schema).parquet(f"{target}/facts")
    failing = {name: facts.where(name) for name in filters} | {copies: find_copies(facts.select("row_no", "doc_id", "content"))}
    for name, rows in failing.items():
        rows.select("row_no").write.parquet(f"{target}/failing/{name}")
        failing[name] = spark.read.schema("row_no long").parquet(f"{target}/failing/{name}")
    marked = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = facts.select("row_no", "doc_id", "part").join(marked, "doc_id", "left").drop("doc_id")
    split = split_by_filters(rows, failing, f"{target}/split")
    counts = split.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    return order_effects(counts.na.fill(0), "".join(failing))


def document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the five text filters over all documents of a folder, per language."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), text_filters())
