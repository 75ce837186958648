"""Benchmark decontamination by latent semantic retrieval.

1. Documents become term numbers over the benchmark's vocabulary; all other
   words share a number, but count as terms of their own with a fixed weight.
   Document frequencies over all documents give the others' TF-IDF weights.
2. Passages are overlapping windows of words. Those of all documents, and the
   items' own, form a passage-by-term matrix. Its leading singular vectors come
   from one distributed pass: tasks add up how heavily each two terms share
   passages, multiply this by a random matrix, and a small eigenproblem
   finishes the work.
3. All documents are searched. A text that shares most of an item's words has
   to hold, close together, a certain number of the item's rarest ones; this
   bound is exact and leaves few places. Their passages are compared with the
   item in the latent space, long items part by part: of a leaked item, some
   part is kept as well as the whole. For each near pair the longest common
   subsequence of words around the passage has to cover most of the item, and
   its end (the answer, if the benchmark has an ``answer`` column, else the
   item's last quarter) has to be there too. So changed, dropped or inserted
   words do not hide a leak.

The benchmark is taken in blocks of items, so that its size is not bounded
and a task's table of pairs of terms stays small.

Cases: null or empty texts and items match nothing; documents without an id
are found under a null id; repeated items each get their own rows; an empty
benchmark or table gives no rows; further columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tubehouse.llm.fingerprints import RunHashes, text_blocks
from tubehouse.llm.tables import NO_ID, read_table, return_memory, with_ids

WINDOW, STRIDE = 16, 8
#: The most words of an item that one passage is compared with; longer items are cut into equal parts.
PART = 4 * WINDOW
#: The weight of a word outside the benchmark, that of one in about a third of all documents. It is the same for
#: every size of the corpus, so that new words hide a leak no better in a large one.
UNKNOWN = 1.0
LEAKS = "doc_id long, item_id long, cosine double, overlap double"
_LETTER = np.zeros(256, bool)
_LETTER[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = True
_LETTER[128:] = True


def words_of(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's id and the fingerprints of its words, in lower case and without punctuation."""
    for ids, data, start in text_blocks(batch, size=1 << 20, fold=True):
        edge = np.diff(np.concatenate(([False], _LETTER[data], [False])).astype(np.int8))
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        words, place = RunHashes(data).runs(first, last), np.searchsorted(first, start)
        yield from zip(ids.tolist(), np.split(words, place[1:-1]))


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, a row of it per bit."""
    masks: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        masks[x] = masks.get(x, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for y in b.tolist():
        if hit := row & masks.get(y, 0):
            row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


class Benchmark:
    """A block of items as term numbers, with the vocabulary's weights once they are known."""

    def __init__(self, rows: list[tuple[int, str | None, str | None]], cosine: float):
        table = pa.record_batch([pa.array([i for i, *_ in rows], pa.int64()), pa.array([t for _, t, _ in rows], pa.string())], names=["i", "t"])
        answers = pa.record_batch([table[0], pa.array([a for *_, a in rows], pa.string())], names=["i", "t"])
        words, ends = [w for _, w in words_of(table)], [w for _, w in words_of(answers)]
        self.cosine = cosine
        self.vocabulary = np.unique(np.concatenate(words))
        kept = [k for k, w in enumerate(words) if len(w)]
        self.ids = [rows[k][0] for k in kept]
        self.items = [self.terms(words[k]) for k in kept]
        cut = [np.array_split(i, -(-len(i) // PART)) for i in self.items]
        self.parts = [p for parts in cut for p in parts]
        self.first = np.cumsum([0, *(len(parts) for parts in cut)])[:-1]  # each item's first part
        self.ends = [self.terms(ends[k]) if len(ends[k]) else i[-max(1, len(i) // 4) :] for k, i in zip(kept, self.items)]

    @property
    def unknown(self) -> int:
        return len(self.vocabulary)

    def terms(self, words: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.vocabulary, words)
        return np.where(self.vocabulary[np.minimum(at, self.unknown - 1)] == words, at, self.unknown).astype(np.int32)

    def weigh(self, frequency: np.ndarray, documents: int) -> None:
        self.frequency = frequency
        self.weight = np.append(np.log((1 + documents) / (1 + frequency)), UNKNOWN).astype(np.float32) + 0.01

    def expect(self, overlap: float) -> None:
        """For each item, its rarest terms, and how many of their places a text has to hold that shares ``overlap`` of its words.

        A text may lack the rest of the item. So of any larger part of the
        item, it holds at least what that part has more.
        """
        pairs, needed = [], []
        for k, item in enumerate(self.items):
            lacking = len(item) - math.ceil(overlap * len(item) - 1e-9)
            rare = item[np.argsort(self.frequency[item], kind="stable")[: max(-(-len(item) // 2), lacking + 1)]]
            needed.append(len(rare) - lacking)
            pairs += [(t, k) for t in np.unique(rare).tolist()]
        term, self.expecting = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
        self.cut = np.searchsorted(term, np.arange(self.unknown + 2))
        self.needed, self.length = np.array(needed, np.int64), np.array(list(map(len, self.items)), np.int64)

    def places(self, docs: list[np.ndarray]) -> Iterator[tuple[int, int, int]]:
        """``(document, item, start)`` of the passages around which enough of an item's rarest terms stand."""
        terms, lengths = np.concatenate(docs), np.array(list(map(len, docs)))
        times = (self.cut[1:] - self.cut[:-1])[terms]
        at = np.repeat(np.arange(len(terms)), times)
        item = self.expecting[np.repeat(self.cut[terms] - np.cumsum(times) + times, times) + np.arange(len(at))]
        doc = np.repeat(np.arange(len(docs)), lengths)[at]
        order = np.argsort(doc * len(self.items) + item, kind="stable")
        at, item, doc = at[order] - (np.cumsum(lengths) - lengths)[doc[order]], item[order], doc[order]
        last = np.arange(len(at)) + self.needed[item] - 1
        end = np.minimum(last, len(at) - 1)
        close = (last == end) & (doc[end] == doc) & (item[end] == item) & (at[end] - at < WINDOW + 2 * self.length[item])
        low, high = at[end] - WINDOW - self.length[item] + 1, at + self.length[item]
        before, done = (-1, -1), -1
        for d, i, a, b in zip(*(x[close].tolist() for x in (doc, item, low, high))):
            if (d, i) != before:
                before, done = (d, i), -1
            first = max(done + 1, -(-max(a, 0) // STRIDE))
            done = max(done, min(b, max(0, int(lengths[d]) - WINDOW + STRIDE - 1)) // STRIDE)
            for start in range(first, done + 1):
                yield d, i, start * STRIDE

    def unit(self, terms: np.ndarray) -> np.ndarray:
        """TF-IDF weights of the distinct terms, in order, as a vector of length 1."""
        part, n = np.unique(terms, return_counts=True)
        row = self.weight[part] * np.where(part < self.unknown, n, np.sqrt(n))  # each unknown word is a term of its own
        return row / np.linalg.norm(row)

    def windows(self, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The passages of ``docs`` with any word of an item: starts in the joined texts, terms in order (a column each), lengths of their vectors.

        A passage at the end of a text is filled up with a term without weight.
        """
        lengths = np.array(list(map(len, docs)))
        gaps = np.full(WINDOW, self.unknown + 1, np.int32)
        joined = np.concatenate([x for doc in docs for x in (doc, gaps)])
        times = np.maximum(1, -(-(lengths - WINDOW + STRIDE) // STRIDE))
        place = STRIDE * (np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times))
        before = np.repeat(np.cumsum(lengths) - lengths, times)
        terms = np.sort(joined[(before + WINDOW * np.repeat(np.arange(len(docs)), times) + place)[:, None] + np.arange(WINDOW)], axis=1).T.copy()
        power = np.append(self.weight, 0).astype(np.float64)[terms] ** 2
        known = terms < self.unknown
        some = known.any(axis=0)  # all others are empty rows of the matrix
        terms, power, known = terms[:, some], power[:, some], known[:, some]
        again, square = np.zeros(terms.shape[1], np.int64), power[0].copy()
        for k in range(1, WINDOW):  # n equal terms count n * n = 1 + 3 + 5 + ... times
            again = (again + 1) * (known[k] & (terms[k] == terms[k - 1]))
            square += (2 * again + 1) * power[k]
        return (before + place)[some], terms, np.sqrt(square)

    def passages(self, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Start, known terms and their unit-length weights of the passages of a text with any word of an item."""
        for start, passage, length in zip(*(x.T for x in self.windows([terms]))):
            part, n = np.unique(passage[passage < self.unknown], return_counts=True)
            yield int(start), part, self.weight[part] * n / length


def _pair_weights(bench: Benchmark, docs: list[np.ndarray], total: np.ndarray) -> None:
    """Add to ``total``, a flat square, how heavily each two known terms share the passages of ``docs``, before their own weights.

    Two places of a passage count once, its smaller term first, and a place with itself by half. So the
    square and its transpose add up to the whole.
    """
    _, terms, length = bench.windows(docs)
    known = (terms < bench.unknown).sum(axis=0)
    order = np.argsort(-known, kind="stable")  # so that the passages with a known term in a column come first
    terms, share = terms[:, order].astype(np.int64), (1 / length[order] ** 2).astype(total.dtype)
    for k in range(WINDOW):
        n = np.searchsorted(-known[order], -k)
        for j in range(k + 1):
            np.add.at(total, terms[j, :n] * bench.unknown + terms[k, :n], share[:n] / (2 if j == k else 1))


def _times_square(terms: DataFrame, bench: Benchmark, random: np.ndarray, words: int = 200_000) -> np.ndarray:
    """The square of the passages' matrix times ``random``, summed and merged on the executors."""
    tasks = terms.sparkSession.sparkContext.defaultParallelism

    def part(batches):
        return_memory()
        pairs, docs, held = np.zeros(bench.unknown**2, np.float32), [], 0
        for t in (t for b in batches for t in b["terms"]):
            docs.append(np.frombuffer(t.as_buffer(), np.int32))
            held += len(docs[-1])
            if held >= words:
                _pair_weights(bench, docs, pairs)
                docs, held = [], 0
        if docs:
            _pair_weights(bench, docs, pairs)
        weight = bench.weight[:-1, None]
        pairs, right = pairs.reshape(bench.unknown, -1), (weight * random).astype(np.float32)
        own = weight * (pairs @ right + pairs.T @ right)
        yield pa.record_batch([pa.array(range(tasks), pa.int32()), pa.array([x.tobytes() for x in np.array_split(own.astype(np.float64).ravel(), tasks)], pa.binary())], names=["slot", "part"])

    def merge(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.float64) for x in table["part"].to_pylist())
        return pa.table({"slot": table["slot"][:1], "part": pa.array([total.tobytes()], pa.binary())})

    rows = terms.select("terms").coalesce(tasks).mapInArrow(part, "slot int, part binary").groupBy("slot").applyInArrow(merge, "slot int, part binary").collect()
    return np.concatenate([np.frombuffer(r.part) for r in sorted(rows)] or [np.zeros(random.size)]).reshape(random.shape)


def latent_terms(terms: DataFrame, bench: Benchmark, spare: int) -> np.ndarray:
    """The leading right singular vectors of the passages' TF-IDF matrix, a row per term: ``spare`` more than parts of items.

    These parts are passages of the matrix too. The product of the matrix's square
    with a random matrix is summed over tasks; its Nyström form gives the vectors.
    """
    rank = min(len(bench.parts) + spare, bench.unknown)
    random = np.random.default_rng(7).standard_normal((bench.unknown, rank))
    product, items = _times_square(terms, bench, random), np.zeros(random.shape)
    for item in bench.parts:
        part, row = np.unique(item), bench.unit(item)
        items[part] += row[:, None] * (row @ random[part])
    # each part about as heavy as all documents, so that every part's direction is among the leading ones
    product += items * max(1.0, len(bench.parts) * np.abs(product).sum() / max(np.abs(items).sum(), 1e-9))
    values, vectors = np.linalg.eigh(random.T @ product)
    real = values > values[-1] * 1e-9
    half = product @ (vectors[:, real] / np.sqrt(values[real]))
    return np.linalg.svd(half, full_matrices=False)[0].astype(np.float32)


def _blocks(items: Iterator[Row], size: int, words: int = 8000) -> Iterator[list[tuple]]:
    """The items in blocks of about ``size`` parts and at most about ``words`` words."""
    rows, held, read = [], 0, 0
    for item in items:
        rows.append(tuple(item))
        n = len((item.text or "").split())
        held, read = held + 1 + n // PART, read + n
        if held >= size or read >= words:
            yield rows
            rows, held, read = [], 0, 0
    if rows:
        yield rows


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, cosine: float = 0.25, overlap: float = 0.7, spare: int = 100, block: int = 500
) -> DataFrame:
    """``(doc_id, item_id, cosine, overlap)``: documents that hold a benchmark item, reworded or not.

    All documents are searched, and the latent space is fitted to the passages of all.
    """
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", "text", answer.alias("answer")).toLocalIterator()
    found = [_leaks_of(with_ids(docs), Benchmark(rows, cosine), overlap, spare) for rows in _blocks(items, block) if any(t for _, t, _ in rows)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], LEAKS)


def _leaks_of(docs: DataFrame, bench: Benchmark, overlap: float, spare: int) -> DataFrame:
    def number(batches):
        return_memory()
        for b in batches:
            for doc_id, words in words_of(b):
                if len(words):
                    yield pa.record_batch([pa.array([doc_id], pa.int64()), pa.array([bench.terms(words).tobytes()], pa.binary())], names=["doc_id", "terms"])

    def count(batches):
        total = np.zeros(bench.unknown + 1, np.int64)  # the last one counts documents
        for b in batches:
            for t in b["terms"].to_pylist():
                doc = np.unique(np.frombuffer(t, np.int32))
                total[doc[doc < bench.unknown]] += 1
                total[-1] += 1
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], names=["term", "n"])

    terms = docs.select("doc_id", "text").mapInArrow(number, "doc_id long, terms binary").checkpoint()
    held = np.zeros(bench.unknown + 1, np.int64)
    for term, n in terms.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():  # a row per term of the items
        held[term] = n
    bench.weigh(held[:-1], int(held[-1]))
    bench.expect(overlap)
    basis = latent_terms(terms, bench, spare)
    known = np.stack([bench.unit(p) @ basis[np.unique(p)] for p in bench.parts])
    ends = [*bench.first[1:], len(bench.parts)]

    def search(batches):
        return_memory()
        for b in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            best: dict[tuple[int, int], tuple[float, float]] = {}
            docs, ids = [np.frombuffer(t, np.int32) for t in b["terms"].to_pylist()], b["doc_id"].to_pylist()
            for d, k, start in bench.places(docs):
                doc, item = docs[d], bench.items[k]
                passage = doc[start : start + WINDOW]
                part = np.unique(passage)
                row = bench.unit(passage)[part < bench.unknown] @ basis[part[part < bench.unknown]]
                near = float((known[bench.first[k] : ends[k]] @ row).max())  # the item's nearest part
                if near < bench.cosine:
                    continue
                around = doc[max(0, start - len(item)) : start + WINDOW + len(item)]
                share = common_words(item, around) / len(item)
                if share >= overlap and 2 * common_words(bench.ends[k], around) >= len(bench.ends[k]):
                    best[ids[d], k] = max(best.get((ids[d], k), (0.0, 0.0)), (share, near))
            yield pa.record_batch([
                pa.array([None if d == NO_ID else d for d, _ in best], pa.int64()), pa.array([bench.ids[k] for _, k in best], pa.int64()),
                pa.array([c for _, c in best.values()], pa.float64()), pa.array([s for s, _ in best.values()], pa.float64()),
            ], names=["doc_id", "item_id", "cosine", "overlap"])

    return terms.mapInArrow(search, LEAKS)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents of a folder."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
