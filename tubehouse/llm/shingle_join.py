"""Exact Jaccard join of documents on word shingles, by vertical partitioning.

A document is its set of distinct five-word shingles. Two documents link when
their sets' Jaccard similarity reaches the threshold. The result is one row
per document with its component of links.

All shingles have one global order: those that are frequent in a sample last,
else by fingerprint. Two similar sets share a shingle among the first quarter
of each, so only those first parts are grouped to find candidate pairs. For
the candidates, the global order is cut into fragments: each fragment counts
the overlap of its part of both sets, and the sums per pair decide.

Groups of copies do not multiply. Equal sets are joined to one representative
first. A shingle that many documents share pairs them with one leader only.
Each document is then compared with its likeliest partner, and after that only
with those that still lie in another component. Pairs are left out only where
their sizes and first parts rule a link out. So no link between different texts
is lost, and crowds of copies stay linear.

Words are runs without space, tab, line breaks, vertical tab or form feed, A to
Z in lower case. Cases: a text with one to four words is one shingle; a null or
empty text has none and links with nothing; rows with equal ``doc_id`` count as
separate texts of one document; an empty table gives no rows; further columns
are ignored. A null ``doc_id`` counts as the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tubehouse.llm.fingerprints import RunHashes, mix, regroup, text_blocks
from tubehouse.llm.tables import NO_ID, pick_texts, read_table, return_memory, text_bytes, with_ids
from tubehouse.operators.components import connected_components

WIDTH = 5
_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\r\x0b\x0c")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.array([pow(0xD6E8FEB86659FD93, k, 2**64) for k in range(1, WIDTH + 1)], np.uint64)
TOP = np.uint64(1 << 63)
SLOT_BITS = 26


def shingle_sets(batch: pa.RecordBatch, frequent: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's id and its distinct shingles, in the global order.

    A shingle's top bit says whether its slot in ``frequent`` is marked.
    """
    for ids, data, start in text_blocks(batch, 1 << 20):
        data = _LOWER[data]
        edge = np.diff(np.concatenate(([True], _SPACE[data], [True])).astype(np.int8))
        first, last = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        words = RunHashes(data).runs(first, last)
        place = np.searchsorted(first, start)
        n = max(0, len(words) - WIDTH + 1)
        every = np.zeros(n, np.uint64)
        for k in range(WIDTH):
            every += words[k : k + n] * _STEP[k]
        every = _ordered(mix(every), frequent)
        for doc_id, a, b in zip(ids.tolist(), place[:-1].tolist(), place[1:].tolist()):
            if b - a >= WIDTH:
                yield doc_id, np.unique(every[a : b - WIDTH + 1])
            else:
                yield doc_id, _ordered(mix(np.sum(words[a:b] * _STEP[: b - a], keepdims=True) + np.uint64(b - a)), frequent) if b > a else every[:0]


def _slots(shingles: np.ndarray) -> np.ndarray:
    return shingles >> np.uint64(63 - SLOT_BITS)


def _ordered(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    shingles = shingles >> np.uint64(1)
    if frequent.size:
        slot = _slots(shingles)
        shingles |= (frequent[slot >> np.uint64(6)] >> (slot & np.uint64(63))) << np.uint64(63)
    return shingles


def frequent_shingles(docs: DataFrame, buckets: int, share: float = 0.125, least: int = 3) -> np.ndarray:
    """A bit for each of 2**26 slots: whether ``least`` texts or more of a ``share`` of all hold one of its shingles.

    The bits only set the global order, which may be any; the join is exact with all.
    """
    def pack(batch):
        yield np.concatenate([s for _, s in shingle_sets(batch, np.empty(0, np.uint64))]), {}

    def merge(x):
        key = np.sort(x["key"])
        return {"slot": np.unique(_slots(key[least - 1 :][key[least - 1 :] == key[: len(key) - least + 1]])).astype(np.int64)}

    slots = regroup(docs.select("doc_id", "text").sample(share, seed=5), pack, {}, merge, "slot long", buckets)
    words = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, CAST(slot & 63 AS INT)))").alias("bits")).toPandas()
    marked = np.zeros(2**SLOT_BITS // 64, np.uint64)
    marked[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return marked


def first_parts(docs: DataFrame, frequent: np.ndarray, percent: int) -> DataFrame:
    """``(doc_id, n, same, part)`` per text: set size, the whole set's fingerprint, and its first part."""
    def run(batches):
        import xxhash

        return_memory()
        for b in batches:
            rows = [(i, len(s), xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63, s[: len(s) - -(-percent * len(s) // 100) + 1].tobytes()) for i, s in shingle_sets(b, frequent)]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=["doc_id", "n", "same", "part"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, same long, part binary")


def candidate_pairs(sets: DataFrame, percent: int, buckets: int, crowd: int) -> DataFrame:
    """``(a, b, same, crowd)``: pairs of representatives and how many shingles of their first parts they share.

    A shingle with more than ``crowd`` documents pairs them, the smallest one
    too, with the smallest one only, and those rows carry the group's size and
    fingerprint in ``crowd``, so that smaller groups sort first. How many such
    shingles a document has stands in a row that pairs it with itself and has no
    ``crowd``.
    """
    def pack(batch):
        part = [np.frombuffer(p, np.uint64) for p in batch["part"].to_pylist()]
        lengths = [len(p) for p in part]
        yield np.concatenate(part), {"doc": np.repeat(batch["doc_id"].to_numpy(), lengths), "n": np.repeat(batch["n"].to_numpy(), lengths)}

    def merge(x):
        order = np.lexsort((x["doc"], x["key"]))
        key, doc, n = x["key"][order], x["doc"][order], x["n"][order].astype(np.int64)
        cut = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
        size = np.diff(cut)
        pairs, found = [np.empty((0, 2), np.int64)], [np.empty((0, 4), np.int64)]
        for k in np.unique(size[(size > 1) & (size <= crowd)]):  # all groups of one size together
            rows = cut[:-1][size == k][:, None] + np.arange(k)
            a, b = np.triu_indices(k, 1)
            a, b = rows[:, a].ravel(), rows[:, b].ravel()
            near = 100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b])
            pairs.append(np.stack((doc[a[near]], doc[b[near]]), 1))
        pairs, same = np.unique(np.concatenate(pairs), axis=0, return_counts=True)
        found.append(np.column_stack((pairs, same, np.zeros(len(same), np.int64))))
        crowds = {}
        for i in np.flatnonzero(size > crowd):
            members = doc[cut[i] : cut[i + 1]]
            group = min(len(members), 2**23 - 1) << 40 | hash(members.tobytes()) % 2**40
            crowds.setdefault(group, [members, 0])[1] += 1
        found += [np.column_stack((np.full(len(m), m[0]), m, np.full(len(m), times), np.full(len(m), group))) for group, (m, times) in crowds.items()]
        own, times = np.unique(doc[np.repeat(size > crowd, size)], return_counts=True)
        found.append(np.column_stack((own, own, times, np.zeros(len(own), np.int64))))
        a, b, same, g = np.concatenate(found).T
        return {"a": a, "b": b, "same": same, "crowd": g}

    return regroup(sets.select("doc_id", "n", "part"), pack, {"doc": np.int64, "n": np.int32}, merge, "a long, b long, same long, crowd long", buckets)


def first_part_counts(found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Per representative: set size, crowded shingles in its first part, and shingles after that part."""
    crowded = found.where("a = b AND crowd = 0").groupBy(F.col("a").alias("doc_id")).agg(F.sum("same").alias("crowded"))
    return sets.select("doc_id", "n").join(crowded, "doc_id", "left").select(
        "doc_id", "n", F.coalesce("crowded", F.lit(0)).alias("crowded"), (F.ceil(F.col("n") * percent / 100) - 1).alias("rest"))


def can_link(percent: int, same: str) -> Column:
    """Whether the first parts of a and b share enough for the whole sets to link.

    Of two first parts, one ends earlier in the global order. What the sets
    share up to there lies in both parts, and beyond it that set has only its
    rest.
    """
    return F.expr(f"{100 + percent} * ({same} + greatest(a.rest, b.rest)) >= {percent} * (a.n + b.n)")


def likely_pairs(shared: DataFrame, about: DataFrame, percent: int, same: str = "same") -> DataFrame:
    """The pairs ``(a, b, same)`` of ``shared`` that can link; ``same`` is summed per pair."""
    pairs = shared.where("a <> b").groupBy(F.col("a").alias("x"), F.col("b").alias("y")).agg(F.sum("same").alias("same"))
    both = pairs.join(about.alias("a"), F.col("x") == F.col("a.doc_id")).join(about.alias("b"), F.col("y") == F.col("b.doc_id"))
    return both.where(can_link(percent, same)).select(F.col("x").alias("a"), F.col("y").alias("b"), "same")


def likeliest_partners(found: DataFrame, about: DataFrame, percent: int) -> DataFrame:
    """For each document the smaller one ``(a, b)`` that shares most of its first part, if the two can link."""
    pairs = likely_pairs(found, about, percent, "same + least(a.crowded, b.crowded)")
    return pairs.groupBy("b").agg(F.max_by("a", F.struct("same", -F.col("a"))).alias("a")).select("a", "b")


def similarities(pairs: DataFrame, docs: DataFrame, frequent: np.ndarray, fragments: int = 4) -> DataFrame:
    """``(a, b, same, union)`` of distinct pairs: overlaps counted per fragment of the global order, then summed.

    Both sides are cut from the texts again, which costs less than storing them.
    """
    def cut(batches, names):
        return_memory()
        edges = np.arange(1, fragments, dtype=np.uint64) * np.uint64(2**63 // fragments)
        for b in batches:
            out = []
            for doc_id, s in shingle_sets(b, frequent):
                s = np.sort(s & ~TOP)
                which = int(s.sum()) - 2**63  # tells texts with one id apart
                out += [(doc_id, which, k, len(s), part.tobytes()) for k, part in enumerate(np.split(s, np.searchsorted(s, edges)))]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()))], names=names)

    def overlap(batches):
        for b in batches:
            same = [len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True)) for x, y in zip(b["x"].to_pylist(), b["y"].to_pylist())]
            yield pa.record_batch([b["a"], b["b"], b["u"], b["v"], b["n"], pa.array(same, pa.int64())], names=["a", "b", "u", "v", "n", "same"])

    def parts(side: str, which: str, n: str, part: str) -> DataFrame:
        cutting = pick_texts(docs, pairs.select(F.col(side).alias("doc_id")).distinct()).select("doc_id", "text")
        return cutting.mapInArrow(lambda batches: cut(batches, [side, which, "fragment", n, part]), f"{side} long, {which} long, fragment int, {n} long, {part} binary")

    both = pairs.select("a", "b").join(parts("a", "u", "na", "x"), "a").join(parts("b", "v", "nb", "y"), ["b", "fragment"]).select("a", "b", "u", "v", (F.col("na") + F.col("nb")).alias("n"), "x", "y")
    counted = both.mapInArrow(overlap, "a long, b long, u long, v long, n long, same long").groupBy("a", "b", "u", "v").agg(
        F.first("n").alias("n"), F.expr(f"sum(same) * {fragments} DIV count(*)").alias("same"))  # a repeated row repeats every fragment
    return counted.select("a", "b", "same", (F.col("n") - F.col("same")).alias("union"))


def shingle_components(docs: DataFrame, percent: int = 75, crowd: int = 50, small: int = 1_000_000) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every row.

    Up to ``small`` copies are taken out by a broadcast join, more by a shuffled one.
    """
    docs = with_ids(docs).select("doc_id", "text")
    buckets = max(docs.sparkSession.sparkContext.defaultParallelism * 4, text_bytes(docs) // (4 << 20))
    frequent = frequent_shingles(docs, buckets)
    sets = first_parts(docs, frequent, percent).checkpoint()
    copies = sets.where("n > 0").groupBy("same", "n").agg(F.min("doc_id").alias("a"))
    equal = sets.where("n > 0").join(copies, ["same", "n"]).select("a", F.col("doc_id").alias("b"), "same").where("a <> b").checkpoint()
    others = equal.select(F.col("b").alias("doc_id"), "same")
    ones = sets.where("n > 0").join(F.broadcast(others) if others.count() <= small else others, ["doc_id", "same"], "left_anti")
    found = candidate_pairs(ones, percent, buckets, crowd).checkpoint()

    def linked(pairs: DataFrame) -> DataFrame:
        return similarities(pairs.checkpoint(), docs, frequent).where(f"100 * same >= {percent} * union").select("a", "b")

    about = first_part_counts(found, ones, percent).checkpoint()
    links = equal.select("a", "b").unionByName(linked(likeliest_partners(found, about, percent))).checkpoint()
    components = connected_components(links).checkpoint()
    apart = pairs_apart(found, about, components, percent).checkpoint()
    if not apart.isEmpty():
        components = connected_components(components.select(F.col("component").alias("a"), F.col("node").alias("b")).unionByName(linked(apart))).checkpoint()
    return sets.select("doc_id", F.col("n").alias("n_shingles")).join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_shingles", F.nullif(F.coalesce("component", "doc_id"), F.lit(NO_ID)).alias("component_id"))


def pairs_apart(found: DataFrame, about: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` that can link but do not lie in one component yet.

    Members of a crowd that are in its leader's component need no comparison
    among themselves, so a crowd of copies gives no pairs. Others meet only in
    crowds from which on both have enough shingles ``ahead`` to link: the first
    crowd that two similar documents share, smallest crowds first, is one.
    """
    placed = about.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")).checkpoint()
    place = placed.select("doc_id", "component")
    member = found.where("crowd <> 0").groupBy("crowd", F.col("a").alias("leader"), F.col("b").alias("doc_id")).agg(F.sum("same").alias("same"))
    member = member.withColumn("ahead", F.sum("same").over(Window.partitionBy("doc_id").orderBy(F.desc("crowd"))))
    member = member.join(placed, "doc_id").join(place.toDF("leader", "main"), "leader").checkpoint()
    once = (F.col("b.component") == F.col("b.main")) | (F.col("a.doc_id") < F.col("b.doc_id"))
    other = (F.col("a.crowd") == F.col("b.crowd")) & (F.col("a.component") != F.col("b.component")) & once
    met = member.where("component <> main").alias("a").join(member.alias("b"), other & can_link(percent, "least(a.ahead, b.ahead)")).select(
        F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")).distinct()
    each = F.transform(F.sequence(F.lit(1), F.col("same")), lambda k: F.xxhash64("crowd", k))  # one entry per shingle
    entries = member.groupBy("doc_id").agg(F.flatten(F.collect_list(each)).alias("crowds"))
    x, y = entries.toDF("a", "x"), entries.toDF("b", "y")
    crowded = met.join(x, "a").join(y, "b").select("a", "b", F.size(F.array_intersect("x", "y")).cast("long").alias("same"))
    single = found.where("crowd = 0").join(place.toDF("a", "x"), "a").join(place.toDF("b", "y"), "b").where("x <> y")
    pairs = likely_pairs(crowded, about, percent).unionByName(likely_pairs(single, about, percent, "same + least(a.crowded, b.crowded)"))
    return pairs.select("a", "b").distinct()


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy components of all documents of a folder."""
    return shingle_components(read_table(spark, folder, "documents"))
