"""Near-copy comment threads: MinHash LSH over word 3-shingles, verified exactly.

Texts are lower-cased and split on white space; a text's shingles are its
distinct runs of three consecutive words (texts under three words are
skipped).  Texts of the same words are first collapsed into one cluster, so
a promotion pasted ten thousand times is hashed once.  LSH bands over the
clusters' MinHash signatures propose candidate cluster pairs: band keys are
counted first, and only clusters with a key that another one has are paired.
Each pair is kept only if its exact Jaccard similarity reaches
``min_jaccard``.  Thread pairs are then expanded from clusters, so the work
after verification is proportional to the pairs reported.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

# Tasks receive this module's functions by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HASHES = 100       # MinHash functions
ROWS_PER_BAND = 5  # 20 bands: a pair at J = 0.9 becomes a candidate with probability > 0.9999
MIN_JACCARD = 0.7  # reported pairs are verified to be at least this similar

# Fixed coefficients of the multiply-shift hash family, so signatures are stable across runs.
_COEF = np.random.default_rng(7).integers(1, 2**63, size=(3, HASHES), dtype=np.uint64) | np.uint64(1)
_BAND_MIX = np.random.default_rng(11).integers(1, 2**63, size=ROWS_PER_BAND, dtype=np.uint64) | np.uint64(1)

SPACE = r"[\s\p{Z}\x1c-\x1f\x85]+"


def split_words(text: Column) -> Column:
    """The words of a text, in lower case."""
    return F.split(F.regexp_replace(F.lower(text), f"^{SPACE}|{SPACE}$", ""), SPACE)


def _runs_of_three(words: Column) -> Column:
    n = F.size(words)
    pairs = F.zip_with(words, F.slice(words, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))
    triples = F.zip_with(pairs, F.slice(words, 3, n), lambda ab, c: F.concat(ab, F.lit(" "), c))
    return F.when(n >= 3, F.array_distinct(F.slice(triples, 1, n - 2)))


def shingles(text: Column) -> Column:
    """Distinct word 3-shingles of a text (lower-cased, split on white space).

    Built with ``zip_with`` over the word list and its shifted slices. The
    list is an element of an array, so the text is split once per row.
    """
    return F.transform(F.array(split_words(text)), _runs_of_three)[0]


@F.pandas_udf(ArrayType(LongType()))
def band_keys(hashes: pd.Series) -> pd.Series:
    """Per row: the band keys of the MinHash signature of its shingle hashes (one 64-bit hash or more)."""
    if hashes.empty:
        return pd.Series([], dtype=object)
    x = np.concatenate(hashes.to_list()).astype(np.int64).view(np.uint64)
    first = np.concatenate(([0], np.cumsum(hashes.map(len))[:-1])).astype(np.int64)
    keys = np.zeros((HASHES // ROWS_PER_BAND, len(hashes)), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(HASHES):
            least = np.minimum.reduceat(_COEF[0][k] * x + _COEF[1][k], first) >> np.uint64(32)
            keys[k // ROWS_PER_BAND] += least * _BAND_MIX[k % ROWS_PER_BAND]
    return pd.Series(list(keys.T.copy().view(np.int64)))


def near_duplicate_pairs(threads: DataFrame, min_jaccard: float = MIN_JACCARD) -> DataFrame:
    """Pairs ``comment_a < comment_b`` of distinct threads whose texts are near copies."""
    texts = (
        threads.where(F.col("comment_id").isNotNull() & F.col("text_original").isNotNull())
        .groupBy("comment_id")
        .agg(F.min("text_original").alias("text"))
        .select("comment_id", F.array_join(split_words(F.col("text")), " ").alias("text"))
        .where(F.col("text").like("% % %"))
    )
    # A cluster is one sequence of words, named by its smallest thread id.
    clusters = (
        texts.groupBy("text")
        .agg(F.min("comment_id").alias("cluster"), F.count("*").alias("n"))
        .withColumn("keys", band_keys(F.transform(shingles(F.col("text")), lambda t: F.xxhash64(t))))
        .checkpoint()
    )
    bands = clusters.select("cluster", F.explode("keys").alias("key"))
    shared = bands.groupBy("key").count().where("count > 1").select("key")
    met = bands.join(shared, "key")
    a, b = met.withColumnRenamed("cluster", "ca"), met.withColumnRenamed("cluster", "cb")
    candidates = a.join(b, "key").where(F.col("ca") < F.col("cb")).select("ca", "cb").distinct().checkpoint()
    ends = candidates.select(F.explode(F.array("ca", "cb")).alias("cluster")).distinct()
    sets = clusters.join(ends, "cluster").select("cluster", shingles(F.col("text")).alias("sh"))
    sets_a = sets.select(F.col("cluster").alias("ca"), F.col("sh").alias("sa"))
    sets_b = sets.select(F.col("cluster").alias("cb"), F.col("sh").alias("sb"))
    inter = F.size(F.array_intersect("sa", "sb"))
    jac = inter / (F.size("sa") + F.size("sb") - inter)
    similar = candidates.join(sets_a, "ca").join(sets_b, "cb").where(jac >= min_jaccard).select("ca", "cb")

    # Only clusters of several threads have members besides the one that names them.
    members = texts.join(clusters.where("n > 1").select("text", "cluster"), "text")
    ma = members.select(F.col("cluster").alias("ca"), F.col("comment_id").alias("x"))
    mb = members.select(F.col("cluster").alias("cb"), F.col("comment_id").alias("y"))
    across = similar.join(ma, "ca", "left").join(mb, "cb", "left").select(F.coalesce("x", "ca").alias("x"), F.coalesce("y", "cb").alias("y"))
    within = ma.join(mb.withColumnRenamed("cb", "ca"), "ca").where(F.col("x") < F.col("y")).select("x", "y")
    return across.unionByName(within).select(F.least("x", "y").alias("comment_a"), F.greatest("x", "y").alias("comment_b"))
