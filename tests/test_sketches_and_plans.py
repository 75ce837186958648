"""Approximate jobs against exact answers, and the shape of the physical plans."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import folder
from tubehouse import jobs
from tubehouse.operators import sketches as SK
from tubehouse.operators.near_duplicates import near_duplicate_pairs, shingles


def test_heavy_hitters_bounds(spark):
    rng = random.Random(3)
    items = [f"hot{i}" for i in range(5) for _ in range(400)] + [f"t{rng.randrange(50000)}" for _ in range(60000)]
    df = spark.createDataFrame([(x,) for x in items], "tag string").repartition(7)
    n = len(items)
    got = {r.tag: r.estimate for r in SK.heavy_hitters(df, "tag", 0.001).collect()}
    exact = Counter(items)
    assert {tag for tag, c in exact.items() if c >= 0.001 * n} <= set(got)
    for tag, estimate in got.items():
        assert exact[tag] >= 0.0005 * n and abs(estimate - exact[tag]) <= 0.0005 * n


def test_approx_distinct_close_to_exact(spark):
    p = jobs.pages(spark, folder("sf0.1"))
    approx = {r.channel_id: r.commenters for r in jobs.approx_distinct_commenters(spark, folder("sf0.1")).collect()}
    from tubehouse.operators.extract import comment_threads

    exact = {
        r.channel_id: r.n
        for r in comment_threads(p.comment).where(F.col("commenter").isNotNull())
        .groupBy("channel_id").agg(F.countDistinct("commenter").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for ch, n in exact.items():
        assert abs(approx[ch] - n) <= (0.05 if n >= 1000 else 0.10) * n


def test_duration_quantiles_are_actual_values_with_bounded_rank(spark):
    stored = jobs.stored(spark, folder("sf0.1"))
    q = {r.channel_id: r for r in jobs.approx_duration_quantiles(spark, folder("sf0.1")).collect()}
    durations = {}
    for r in stored.videos.select("channel_id", "duration").collect():
        durations.setdefault(r.channel_id, []).append(r.duration)
    for ch, ds in durations.items():
        ds.sort()
        n = len(ds)
        assert q[ch].videos == n
        for value, share in ((q[ch].p50, 0.5), (q[ch].p90, 0.9)):
            ranks = [i + 1 for i, d in enumerate(ds) if d == value]
            assert ranks and min(abs(r - share * n) for r in ranks) <= 0.01 * n + 1


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_near_duplicates_against_brute_force(spark):
    # Made-up comment texts for the test: pasted promotions, light edits and unrelated text.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = " ".join(rng.choice(words) for _ in range(60))
    rows = [("c%03d" % i, base) for i in range(6)]
    rows += [("e%03d" % i, base.replace(base.split()[i * 7], "EDIT", 1)) for i in range(5)]
    rows += [("u%03d" % i, " ".join(rng.choice(words) for _ in range(40))) for i in range(40)]
    rows += [("s001", "too short"), ("n001", None)]
    df = spark.createDataFrame(rows, "comment_id string, text_original string")
    got = {(r.comment_a, r.comment_b) for r in near_duplicate_pairs(df).collect()}
    sets = {}
    for cid, text in rows:
        if text and len(text.lower().split()) >= 3:
            w = text.lower().split()
            sets[cid] = {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}
    ids = sorted(sets)
    truth_high = {(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if _jaccard(sets[a], sets[b]) >= 0.9}
    assert truth_high and len(truth_high & got) >= 0.9 * len(truth_high)
    for a, b in got:
        assert _jaccard(sets[a], sets[b]) >= 0.5


def test_shingles_of_long_text_are_linear(spark):
    text = " ".join(f"w{i}" for i in range(2000))
    got = spark.createDataFrame([(text,)], "t string").select(F.size(shingles(F.col("t"))).alias("n")).first().n
    assert got == 1998


def test_a_text_is_split_once_for_its_shingles(spark):
    df = spark.range(1).select(shingles(F.col("id").cast("string")).alias("sh"))
    assert df._jdf.queryExecution().analyzed().toString().count("split(") == 1


def test_copies_of_texts_with_the_same_shingles_all_pair(spark):
    # Made-up comment texts for the test: two orders of the same three words, each pasted several times, in either case.
    rows = [("a1", "x y z x y z x"), ("b2", "y z x y z x y"), ("c3", " X  y z x y z\tx"), ("d4", "Y z x y z x y"), ("e5", "y z x y z x y"), ("f6", "p q r s")]
    got = near_duplicate_pairs(spark.createDataFrame(rows, "comment_id string, text_original string")).collect()
    ids = [r[0] for r in rows[:5]]
    assert sorted(map(tuple, got)) == [(a, b) for a in ids for b in ids if a < b]


def test_spam_model_heldout_auc(spark, tmp_path):
    from tubehouse.operators.extract import comment_threads
    from tubehouse.operators.models import train_spam_model

    p = jobs.pages(spark, folder("sf0.1"))
    scores, _, auc = train_spam_model(comment_threads(p.comment), str(tmp_path / "model"))
    assert auc >= 0.90
    assert scores.where((F.col("spam_score") < 0) | (F.col("spam_score") > 1)).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_limit_early(spark):
    path = folder("sf0.01")
    top = jobs.top_by_channel_views(spark, path)
    plan = _plan(top)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    top.collect()
    assert "TakeOrderedAndProject" in _plan(top) or "TakeOrderedAndProject" in top._jdf.queryExecution().toString()
    capped = jobs.extract_comments(spark, path)
    assert "WindowGroupLimit" in capped._jdf.queryExecution().toString()


@pytest.mark.parametrize("partitions", ["3", "17"])
def test_results_do_not_depend_on_partition_count(spark, partitions):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = sorted(tuple(r) for r in jobs.avg_duration(spark, folder("odd")).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    base = sorted(tuple(r) for r in jobs.avg_duration(spark, folder("odd")).collect())
    assert got == base
