"""Ranked lexical search over all documents, skipping with bounds on term pairs.

The searched terms are known before the documents are read, so one pass over
the texts writes an index of just their occurrences, in blocks of documents,
and the counts that the scores need. A second pass searches each block:

* Every term's largest score in the block is known, as in MaxScore. For the
  block's most frequent terms, which score low one by one but add up, the
  documents that hold both terms of a pair are gone through beforehand, and
  the pair's largest joint score is kept.
* A set of terms is bounded by pairing its frequent terms where that saves
  most. Terms whose bound together stays below the score that an item's last
  result has so far are essential to no result: documents that hold only these
  are never scored.
* The other documents get the remaining terms one by one, and drop out as soon
  as the bound on what is left cannot lift them to that score.

A task keeps each item's best results over its blocks, so each sends at most
``k`` rows an item, and results are exact.

Cases: texts and items without a term match nothing; items that share an id
are one item with all their terms; documents that repeat are results of their
own; those without an id come first among equal scores; empty tables give no
rows; further columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tubehouse.llm.tables import NO_ID, read_table
from tubehouse.session import fresh_dir

#: Bytes as terms see them: letters and digits, A-Z in lower case, and all of a
#: character beyond ASCII. Everything else separates terms.
FOLDED = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)

INDEX = "docs binary, lengths binary, terms binary, places binary, counts binary"


def split_terms(texts: pa.Array, part: int = 8 << 20) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Terms of many texts, ``part`` bytes at a time: for each the number of its text, and the term."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    start = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = FOLDED[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[start[0] : start[-1]]]
    start = start - start[0]
    at = 0
    while at < len(data):
        end = at + part
        while end < len(data) and not (data[end : end + 4096] == 32).any():
            end += 4096
        end = end + int((data[end : end + 4096] == 32).argmax()) if end < len(data) else len(data)  # at a gap
        first, last = np.searchsorted(start, at, "right") - 1, np.searchsorted(start, end, "left")
        cuts = np.clip(start[first : last + 1], at, end) - at
        words = pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data[at:end])))
        flat, owner = words.flatten(), np.repeat(np.arange(first, last), np.diff(words.offsets.to_numpy()))
        real = pc.not_equal(flat, "")
        yield owner[real.to_numpy(zero_copy_only=False)], flat.filter(real)
        at = end


def index_documents(docs: DataFrame, terms: list[str], block: int = 1 << 14) -> DataFrame:
    """Occurrences of ``terms``, in blocks of about ``block`` documents.

    A row holds arrays: the documents' ids and lengths, and for each
    occurrence, sorted by term, the number of the term, the document's place
    and how often it has the term.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched, held, size = pa.array(terms, pa.string()), [], 0

        def row() -> pa.RecordBatch:
            ids, lengths, keys, counts = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(keys % len(terms), kind="stable")
            values = [ids, lengths, (keys % len(terms)).astype(np.int32)[order], (keys // len(terms)).astype(np.int32)[order], counts.astype(np.int32)[order]]
            return pa.record_batch([pa.array([v.tobytes()], pa.binary()) for v in values], names=["docs", "lengths", "terms", "places", "counts"])

        for b in batches:
            lengths, keys = np.zeros(b.num_rows, np.int64), []
            for owner, words in split_terms(b[1]):
                lengths += np.bincount(owner, minlength=b.num_rows)
                term = pc.index_in(words, searched)
                known = pc.is_valid(term).to_numpy(zero_copy_only=False)
                keys.append(np.unique((size + owner[known]) * len(terms) + term.drop_null().to_numpy(), return_counts=True))
            found = np.concatenate([k for k, _ in keys] or [np.zeros(0, np.int64)])
            found, which = np.unique(found, return_inverse=True)  # a long text comes in parts
            counts = np.bincount(which, np.concatenate([n for _, n in keys] or [[]]), len(found)).astype(np.int64)
            held.append((pc.fill_null(b[0], NO_ID).to_numpy(), lengths, found, counts))
            size += b.num_rows
            if size >= block:
                yield row()
                held, size = [], 0
        if size:
            yield row()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX)


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """The arrays of each row of an index."""
    for b in batches:
        for row in zip(*(c for c in b.columns)):
            yield tuple(np.frombuffer(v.as_buffer(), t) for v, t in zip(row, (np.int64, np.int64, np.int32, np.int32, np.int32)))


def corpus_counts(index: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """How many documents have a term, how many terms they have, and how many documents have each searched term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms + 2, np.int64)
        for _, lengths, term, _, _ in _arrays(batches):
            total[:n_terms] += np.bincount(term, minlength=n_terms)
            total[n_terms:] += np.count_nonzero(lengths), lengths.sum()
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], names=["what", "n"])

    totals = np.zeros(n_terms + 2, np.int64)
    for what, n in index.mapInArrow(count, "what long, n long").groupBy("what").agg(F.sum("n")).collect():  # a row per searched term
        totals[what] = n
    return int(totals[n_terms]), int(totals[n_terms + 1]), totals[:n_terms]


class Block:
    """The scores of a block of documents, with bounds for terms and for pairs of frequent terms."""

    def __init__(self, arrays: tuple[np.ndarray, ...], weights: np.ndarray, n: int, total: int, frequent: int = 64):
        self.docs, lengths, term, self.places, counts = arrays
        norm = 50 + 50 * lengths * n // max(total, 1)
        self.scores = weights[term] * (1_000_000_000 * counts.astype(np.int64) // (1000 * counts.astype(np.int64) + 20 * norm[self.places]))
        self.cut = np.searchsorted(term, np.arange(len(weights) + 1))
        held = np.diff(self.cut)
        self.most = np.zeros(len(weights), np.int64)
        if len(term):
            self.most[held > 0] = np.maximum.reduceat(self.scores, self.cut[:-1][held > 0])
        self.head = {int(t): i for i, t in enumerate(np.argsort(-held, kind="stable")[:frequent]) if held[t]}
        own = np.zeros((len(self.head), len(self.docs)), np.int64)
        for t, i in self.head.items():
            places, scores = self.of(t)
            own[i, places] = scores
        self.joint = np.zeros((len(self.head), len(self.head)), np.int64)
        for t, i in self.head.items():
            places, scores = self.of(t)
            both = own[: i + 1, places]  # the documents that this term shares with each earlier one
            self.joint[i, : i + 1] = self.joint[: i + 1, i] = np.where(both > 0, both + scores, 0).max(1)

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The places of the documents that hold a term, and their scores for it."""
        at = slice(self.cut[term], self.cut[term + 1])
        return self.places[at], self.scores[at]

    def bounds(self, terms: list[int]) -> list[int]:
        """For each number of first terms, the most that a document can score with them."""
        out, free = [0], []
        for t in terms:
            saved, partner, i = 0, None, self.head.get(t)
            if i is not None:
                for u, j in free:
                    alone = int(self.most[t] + self.most[u])
                    less = alone - max(int(self.joint[i, j]), int(self.most[t]), int(self.most[u]))
                    if less > saved:
                        saved, partner = less, (u, j)
                free.append((t, i)) if partner is None else free.remove(partner)
            out.append(out[-1] + int(self.most[t]) - saved)
        return out

    def search(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents that can be among the best ``k`` with ``least`` or more."""
        order = [int(t) for t in terms[np.argsort(self.most[terms], kind="stable")] if self.most[t]]
        bounds = self.bounds(order)
        skip = max(i for i, b in enumerate(bounds) if b < least or not i)
        score = np.zeros(len(self.docs), np.int64)
        for t in order[skip:]:
            places, scores = self.of(t)
            score[places] += scores
        found = np.flatnonzero(score)
        for i in range(skip, -1, -1):  # the first i terms are still to come
            if len(found) > k:
                least = max(least, int(np.partition(score[found], -k)[-k]))
            found = found[score[found] + bounds[i] >= least]
            if i:
                places, scores = self.of(order[i - 1])
                score[places] += scores
        return found, score[found]


def search_index(index: DataFrame, items: list[np.ndarray], weights: np.ndarray, n: int, total: int, k: int) -> DataFrame:
    """Each task's best ``k`` documents for each item, a list of term numbers: ``item, score, doc_id``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        for arrays in _arrays(batches):
            block = Block(arrays, weights, n, total)
            for i, terms in enumerate(items):
                score, doc = best[i]
                places, scores = block.search(terms, k, int(score[-1]) if len(score) == k else 1)
                if len(places):
                    score, doc = np.concatenate((score, scores)), np.concatenate((doc, block.docs[places]))
                    order = np.lexsort((doc, -score))[:k]
                    best[i] = score[order], doc[order]
        item = np.repeat(np.arange(len(items)), [len(s) for s, _ in best])
        yield pa.record_batch([pa.array(item), *(pa.array(np.concatenate([b[c] for b in best])) for c in (0, 1))], names=["item", "score", "doc_id"])

    return index.mapInArrow(search, "item long, score long, doc_id long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, at_once: int = 5000) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id, rank, doc_id, score``.

    A document's score for a term grows with its occurrences and shrinks with
    the document's length; rare terms weigh more. ``at_once`` items are
    searched together, more take further passes.
    """
    spark, parts = docs.sparkSession, []
    groups = -(-items.count() // at_once)
    for group in range(groups):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).select("item_id", "text").toArrow().combine_chunks()
        if not len(chosen):
            continue
        ids, owner = [*dict.fromkeys(chosen["item_id"].to_pylist())], chosen["item_id"].to_pylist()
        number, wanted = {i: at for at, i in enumerate(ids)}, [set() for _ in ids]
        for rows, words in split_terms(chosen["text"].combine_chunks()):
            for row, word in zip(rows.tolist(), words.to_pylist()):
                wanted[number[owner[row]]].add(word)
        terms = sorted(set().union(*wanted))
        if not terms:
            continue
        place, target = {t: i for i, t in enumerate(terms)}, fresh_dir(spark, "search-index")
        index_documents(docs, terms).write.parquet(target)
        index = spark.read.schema(INDEX).parquet(target)
        n, total, held = corpus_counts(index, len(terms))
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
        found = search_index(index, [np.array(sorted(place[t] for t in w), np.int64) for w in wanted], weights, n, total, k)
        names = spark.createDataFrame([*enumerate(ids)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        parts.append(ranked.join(F.broadcast(names), "item").select(  # at most ``at_once`` names
            "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score"))
    if not parts:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where("false")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents of a folder that match each of its benchmark items best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
