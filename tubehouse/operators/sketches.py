"""Approximate aggregates: distinct counts, quantiles and heavy-hitter tags.

All three keep a bounded summary per group on the map side and merge
summaries after the shuffle, so a channel or tag holding a large share of
the rows costs one small summary per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 1% keeps every channel well
# inside a 5% error bound.
DISTINCT_RSD = 0.01

# Rank accuracy of percentile_approx: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Items that a summary of frequent ones tracks; an estimate is off by at most
# 3.5 / HEAVY_HITTERS_TRACKED of all occurrences.
HEAVY_HITTERS_TRACKED = 100_000


def approx_distinct(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Estimated distinct non-null ``value`` per ``group`` (HyperLogLog++)."""
    return df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.approx_count_distinct(value, rsd=DISTINCT_RSD).cast("bigint").alias(out)
    )


def approx_quantiles(df: DataFrame, group: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """``n`` and approximate quantiles of ``value`` per group; each result is an actual value."""
    aggs = [F.count(value).alias("n")] + [
        F.percentile_approx(value, q, QUANTILE_ACCURACY).alias(name) for name, q in quantiles.items()
    ]
    return df.where(F.col(value).isNotNull()).groupBy(group).agg(*aggs)


def heavy_hitters(items: DataFrame, column: str, min_share: float) -> DataFrame:
    """Items that make up ``min_share`` of all occurrences or more, with estimated counts.

    An estimate is off by a small fraction of ``min_share``, so every such item
    is reported and none with less than half of that share.
    """
    top = F.expr(f"approx_top_k({column}, {int(2 / min_share)}, {HEAVY_HITTERS_TRACKED})").alias("top")
    found = items.where(F.col(column).isNotNull()).agg(top, F.count(column).alias("total"))
    return found.select("total", F.inline("top")).where(F.col("count") >= 0.75 * min_share * F.col("total")).select(
        F.col("item").alias(column), F.col("count").cast("bigint").alias("estimate")
    )
