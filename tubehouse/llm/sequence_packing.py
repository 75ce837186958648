"""Packing of token ids into sequences of equal length, by fitted length patterns.

A text longer than a sequence is cut from its end, so only its first piece can
be short. Which pieces share a sequence depends on their lengths alone:

1. Every task codes its texts, and numbers its pieces within each length.
2. Only the histogram of lengths reaches the driver, one number per possible
   length. There, patterns of up to three lengths that fill a sequence exactly
   get repeat counts by non-negative least squares. The counts are rounded,
   the rest is fitted again until no pattern repeats, and what then remains is
   packed by best fit.
3. The k-th piece of a length takes the k-th place that the plan has for it.

So no task sees more than its own pieces, however many share a length.

Cases: a null or empty text is one piece with just the end id; repeated rows
are packed each on its own; an empty table gives no rows; further columns are
ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tubehouse.llm.tables import read_table
from tubehouse.llm.text_ids import TextCoder
from tubehouse.session import fresh_dir

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"


# ------------------------------------------------------------------ the plan


def full_patterns(size: int) -> np.ndarray:
    """All ways to fill a sequence with one to three lengths, as rows; zeros stand for no piece."""
    c, b = np.meshgrid(np.arange(size // 3 + 1), np.arange(size // 2 + 1), indexing="ij")
    a = size - b - c
    rows = (b >= c) & (a >= b)
    return np.stack((a[rows], b[rows], c[rows]), axis=1)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 400, at_once: int = 512) -> np.ndarray:
    """How often to use each pattern so that the lengths' ``counts`` are met best.

    Non-negative least squares by coordinate descent: each step moves those
    repeat counts that lower the squared error most and share no length. Few
    patterns end up in use, each often, so little is lost when the counts are
    rounded.
    """
    a, b, c = patterns.T
    squares = (patterns > 0).sum(1) + 2.0 * ((a == b) & (b > 0)) + 2.0 * ((b == c) & (c > 0)) + 2.0 * ((a == c) & (c > 0))
    repeats, left = np.zeros(len(patterns)), counts.astype(float)
    left[0] = 0
    for _ in range(steps):
        slope = left[a] + left[b] + left[c]
        step = np.maximum(slope / squares, -repeats)
        gain = step * (2 * slope - step * squares)
        best = np.argpartition(-gain, min(at_once, len(gain) - 1))[:at_once]
        touched: set[int] = {0}
        if gain[best].max() < 0.5:
            break
        for p in best[np.argsort(-gain[best], kind="stable")].tolist():
            lengths = patterns[p].tolist()
            if gain[p] >= 0.5 and touched.isdisjoint(x for x in lengths if x):
                touched.update(lengths)
                repeats[p] += step[p]
                for length in lengths:
                    left[length] -= step[p]
        left[0] = 0
    return repeats


def best_fit(counts: np.ndarray) -> Iterator[tuple[list[int], int]]:
    """Pack pieces, longest first, each into the fullest sequence with room; equal sequences as one (lengths, how many)."""
    size = len(counts) - 1
    open_: dict[int, list[tuple[list[int], int]]] = {}  # by free room
    for length in range(size, 0, -1):
        left = int(counts[length])
        for room in range(length, size):
            while left and open_.get(room):
                held, n = open_[room].pop()
                take = min(left, room // length)
                if left >= n * take:  # every one of these sequences takes as many as fit
                    open_.setdefault(room - take * length, []).append((held + [length] * take, n))
                    left -= n * take
                    continue
                whole, rest = divmod(left, take)
                for more, m in ((take, whole), (rest, bool(rest)), (0, n - whole - bool(rest))):
                    if m:
                        open_.setdefault(room - more * length, []).append((held + [length] * more, int(m)))
                left = 0
        each = size // length
        for more, m in ((each, left // each), (left % each, 1)):
            if more and m:
                open_.setdefault(size - more * length, []).append(([length] * more, m))
    for groups in open_.values():
        yield from groups


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Places for all pieces: rows of (length, first piece, pieces, first sequence, offset).

    ``counts[k]`` pieces have length ``k``; the longest possible one fills a
    sequence. Pieces ``first`` to ``first + pieces`` of a length go, in turn,
    to the sequences from ``first sequence`` on, all at the same offset.
    """
    size = len(counts) - 1
    left, patterns = counts.astype(np.int64).copy(), full_patterns(size)
    groups: list[tuple[list[int], int]] = []
    while True:
        repeats, found = np.rint(fit_repeats(patterns, left)).astype(np.int64), False
        for p in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            lengths, times = np.unique(patterns[p][patterns[p] > 0], return_counts=True)
            n = min(int(repeats[p]), int((left[lengths] // times).min()))
            if n:
                left[lengths] -= n * times
                groups.append((patterns[p][patterns[p] > 0].tolist(), n))
                found = True
        if not found:
            break
    rows, used, sequence = [], np.zeros(size + 1, np.int64), 0
    for lengths, n in [*groups, *best_fit(left)]:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], n, sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


# ----------------------------------------------------------------- the pieces


def cut_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """The pieces of every row's text, with the task that cut each and its number among that task's pieces of its length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        coder, task, seen = TextCoder(tokenizer, end_id), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for rows, ids, n in coder.coded(batches):
            pieces = -(-n // size)
            doc = np.repeat(np.arange(len(n)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            end = n[doc] - size * (pieces[doc] - 1 - piece)
            start = np.maximum(end - size, 0)
            length, at = end - start, (np.cumsum(n) - n)[doc]
            data = memoryview(ids.astype("<u4", copy=False)).cast("B")
            crc = [zlib.crc32(data[4 * i : 4 * j]) for i, j in zip((at + start).tolist(), (at + end).tolist())]
            order = np.argsort(length, kind="stable")
            found, first, many = np.unique(length[order], return_index=True, return_counts=True)
            place = np.empty(len(doc), np.int64)
            place[order] = np.arange(len(doc)) - np.repeat(first - seen[found], many)
            seen[found] += many
            yield pa.record_batch(
                [rows.take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64()),
                 pa.array(np.full(len(doc), task), pa.int32()), pa.array(place)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Place every row's ids in sequences of at most ``size``; one row per piece.

    ``tokenizer`` is the JSON text of a byte-level tokenizer. Returns ``doc_id,
    piece, start, length, ids_crc32, sequence_id, offset``: ids ``start`` to
    ``start + length`` of the document lie at ``offset`` of the sequence.
    """
    spark, target = docs.sparkSession, fresh_dir(docs.sparkSession, "sequences")
    cut_pieces(docs, tokenizer, size, end_id).write.parquet(target)
    pieces = spark.read.schema(PIECES).parquet(target)
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():  # at most one row per possible length
        counts[length] = n
    plan = plan_sequences(counts)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    numbered = pieces.join(earlier, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("earlier") + F.col("place")).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.searchsorted(plan[:, 0], np.arange(size + 2))  # where each length's places start
        reach = np.cumsum(plan[:, 2])  # pieces placed up to and with each row
        skipped = np.concatenate(([0], reach))[first]
        for b in batches:
            length, number = b["length"].to_numpy(), b["number"].to_numpy()
            row = np.searchsorted(reach, skipped[length] + number, "right")
            sequence = plan[row, 3] + number - plan[row, 1]
            yield pa.record_batch([*b.columns[:5], pa.array(sequence), pa.array(plan[row, 4])], names=[*b.schema.names[:5], "sequence_id", "offset"])

    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents of a folder into sequences of 1,024 ids.

    ``tokenizers`` is the folder that holds ``byte_bpe_50k.json``, by default
    the one that TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return pack_documents(read_table(spark, folder, "documents"), f.read())
