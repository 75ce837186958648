"""Removal of long byte strings that start earlier in the corpus.

Texts are UTF-8 bytes. A byte goes if some string of ``depth`` bytes that
covers it also starts earlier: in a document with a smaller id, or earlier in
the same one. Different texts with one id are documents of their own, in the
order of their fingerprints. Strings never cross documents and are judged on the input.

A suffix array of the whole corpus would be many times its size, so suffixes
are compared only where they can tie. Every window of ``depth`` bytes has an
anchor, the smallest fingerprint of the ``width``-byte strings in it, so equal
windows have equal anchors. Neighbouring windows with one anchor form a segment.

1. Segments are brought together by anchor, one bucket at a time. A segment
   that is equal to an earlier one repeats whole. Where an anchor has different
   segments, the first of each kind stays open.
2. Only open segments are compared window by window, again in buckets.
3. Each document joins its repeats and drops the bytes they cover.

Copies thus cost one small entry per segment, however many there are, and
buckets hold about equal shares. Equality is by 64-bit fingerprints.

Cases: a null or empty text, or one shorter than ``depth``, loses nothing; rows
with equal ``doc_id`` and text are one document and are not repeats of each other; a
null ``doc_id`` counts as the smallest; an empty table gives no rows; further
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubehouse.llm.fingerprints import RunHashes, regroup, text_blocks
from tubehouse.llm.tables import NO_ID, map_rows, pick_texts, text_bytes, read_table, with_ids

PLACE = {"doc": np.int64, "copy": np.int64, "start": np.int32}
#: What tells documents apart: ``copy`` is the text's fingerprint where texts share an id, else 0.
DOCUMENT = ["doc_id", "copy"]


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def segments(batch: pa.RecordBatch, depth: int, width: int) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """Anchor, whole fingerprint, document, first window and number of windows of each segment of ``(doc_id, copy, text)``."""
    docs, copies = batch[0].to_numpy(), batch[1].to_numpy()
    for rows, data, start in text_blocks(pa.record_batch([pa.array(range(len(docs)), pa.int64()), batch[2]], names=["row", "text"]), 1 << 19):
        n = len(data) - depth + 1
        if n <= 0:
            continue
        runs = RunHashes(data)
        strings = runs.runs(slice(0, len(data) - width + 1), slice(width, None))
        low = np.uint64((1 << len(data).bit_length()) - 1)  # of equal strings in a window, the leftmost
        anchor = _sliding_min((strings & ~low) | np.arange(len(strings), dtype=np.uint64), depth - width + 1) & low
        inside = np.ones(n + 1, bool)
        for end in start[1:].tolist():  # windows that reach the break after a text
            inside[max(0, end - depth) : end] = False
        inside[n] = False
        new = inside[:n].copy()
        new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[: n - 1]
        first = np.flatnonzero(new)
        if not first.size:
            continue
        last = np.flatnonzero(inside[:n] & (np.append(new[1:], True) | ~inside[1:]))
        of = np.searchsorted(start, first, "right") - 1
        row = rows[of]
        yield strings[anchor[first]], {"whole": runs.runs(first, last + depth), "doc": docs[row], "copy": copies[row], "start": first - start[of], "count": last + 1 - first}


def compare_segments(x: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Of each bucket, the segments that repeat whole and those that stay open."""
    order = np.argsort(x["key"])
    key = x["key"][order]
    tied = np.zeros(len(key), bool)
    tied[1:] = key[1:] == key[:-1]
    tied[:-1] |= tied[1:]
    x = {c: v[order[tied]] for c, v in x.items()}  # all other anchors occur once
    order = np.lexsort((x["start"], x["copy"], x["doc"], x["whole"], x["key"]))
    x = {c: v[order] for c, v in x.items()}
    n = len(order)
    new_key = np.concatenate(([True], x["key"][1:] != x["key"][:-1]))[:n]
    new = new_key | np.concatenate(([True], x["whole"][1:] != x["whole"][:-1]))[:n]
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if n else order
    again = np.any([x[c] != x[c][first] for c in PLACE], axis=0)
    kinds = np.add.reduceat(new, np.flatnonzero(new_key))[np.cumsum(new_key) - 1] if n else order
    keep = again | (new & (kinds > 1))
    return {c: x[c][keep] for c in (*PLACE, "count")} | {"open": ~again[keep]}


def windows(batch: pa.RecordBatch, depth: int) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """Fingerprint and place of every window of the open segments ``(doc_id, copy, text, starts, counts)``, many texts at once."""
    keys, docs, copies, places, held = [], [], [], [], 0
    for doc_id, copy, text, starts, counts in zip(*(batch[k].to_pylist() for k in range(5))):
        runs = RunHashes(np.frombuffer(text.encode(), np.uint8))
        at = np.unique(np.concatenate([np.arange(s, s + c) for s, c in zip(starts, counts)]))
        at = at[at + depth < len(runs.sums)]
        keys.append(runs.runs(at, at + depth))
        docs.append(np.full(len(at), doc_id))
        copies.append(np.full(len(at), copy))
        places.append(at)
        held += len(at)
        if held > 2_000_000:
            yield np.concatenate(keys), {"doc": np.concatenate(docs), "copy": np.concatenate(copies), "start": np.concatenate(places)}
            keys, docs, copies, places, held = [], [], [], [], 0
    if held:
        yield np.concatenate(keys), {"doc": np.concatenate(docs), "copy": np.concatenate(copies), "start": np.concatenate(places)}


def compare_windows(x: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Of each bucket, the runs of windows that start earlier elsewhere."""
    order = np.lexsort((x["start"], x["copy"], x["doc"], x["key"]))
    x = {c: v[order] for c, v in x.items()}
    new = np.concatenate(([True], x["key"][1:] != x["key"][:-1]))[: len(order)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(order) else order
    again = np.any([x[c] != x[c][first] for c in PLACE], axis=0)
    doc, copy, start = (x[c][again] for c in PLACE)
    order = np.lexsort((copy, doc))
    doc, copy, start = doc[order], copy[order], start[order]
    cut = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (copy[1:] != copy[:-1]), [True]))) if len(doc) else np.zeros(1, int)
    return {"doc_id": doc[cut[:-1]], "copy": copy[cut[:-1]], "starts": pa.array([start[i:j].tobytes() for i, j in zip(cut, cut[1:])], pa.binary())}


def tell_copies_apart(docs: DataFrame, small: int = 1_000_000) -> DataFrame:
    """``docs`` with the column ``copy``."""
    shared = docs.groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("shared")).checkpoint()
    both = docs.join(F.broadcast(shared) if shared.count() <= small else shared, "doc_id", "left")
    return both.withColumn("copy", F.when(F.col("shared"), F.xxhash64("text")).otherwise(F.lit(0).cast("long"))).drop("shared")


def repeated_places(docs: DataFrame, size: int, depth: int = 100, width: int = 40) -> DataFrame:
    """``(doc_id, copy, starts, counts, singles)``: where windows start that also start earlier, in runs or packed one by one.

    ``docs`` has ``(doc_id, copy, text)``, of about ``size`` bytes.
    """
    buckets = max(docs.sparkSession.sparkContext.defaultParallelism * 4, size // (4 << 20))
    columns = {"whole": np.uint64, **PLACE, "count": np.int32}
    found = regroup(docs, lambda b: segments(b, depth, width), columns, compare_segments, "doc long, copy long, start int, count int, open boolean", buckets)
    by_doc = found.withColumnRenamed("doc", "doc_id").groupBy(*DOCUMENT, "open").agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts")).checkpoint()
    open_ = by_doc.where("open").drop("open")
    texts = pick_texts(docs, open_.select(DOCUMENT)).join(open_, DOCUMENT).select(*DOCUMENT, "text", "starts", "counts")
    single = regroup(texts, lambda b: windows(b, depth), PLACE, compare_windows, "doc_id long, copy long, starts binary", buckets)
    single = single.groupBy(DOCUMENT).agg(F.collect_list("starts").alias("singles"))
    return by_doc.where("NOT open").drop("open").join(single, DOCUMENT, "full").checkpoint()


def drop_repeats(docs: DataFrame, depth: int = 100, carry: bool = False) -> DataFrame:
    """``(doc_id, data, n_bytes, n_removed, n_spans)``: each row's kept bytes, and what was removed.

    With ``carry``, the input's other columns but ``text`` follow.
    """
    new = ("data", "n_bytes", "n_removed", "n_spans")
    more = [c for c in docs.columns if carry and c not in ("doc_id", "text", *new)]
    docs = with_ids(docs).select("doc_id", "text", F.struct(F.lit(0).alias("_"), *more).alias("more"))
    size, docs = text_bytes(docs.select("doc_id", "text")), tell_copies_apart(docs)
    places = repeated_places(docs.select(*DOCUMENT, "text"), size, depth)

    def cut(doc_id, starts, counts, singles, more, text):
        data = np.frombuffer((text or "").encode(), np.uint8)
        change = np.zeros(len(data) + depth + 1, np.int32)
        at = np.concatenate([np.array(starts or [], np.int64), *(np.frombuffer(s, np.int32) for s in singles or [])]).astype(np.int64)
        n = np.concatenate([np.array(counts or [], np.int64), np.ones(len(at) - len(starts or []), np.int64)])
        at = np.minimum(at, len(data))
        np.add.at(change, at, 1)
        np.add.at(change, np.minimum(at + n - 1 + depth, len(data)), -1)
        gone = np.cumsum(change)[: len(data)] > 0
        spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
        return doc_id, data[~gone].tobytes(), len(data), int(gone.sum()), spans, more

    schema = f"doc_id long, data binary, n_bytes long, n_removed long, n_spans long, more {docs.schema['more'].dataType.simpleString()}"
    touched = pick_texts(docs, places.select(DOCUMENT)).join(places, DOCUMENT)
    rest = pick_texts(docs, places.select(DOCUMENT), keep=False)
    length = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    same = rest.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"), length.alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), "more")
    both = map_rows(touched.select("doc_id", "starts", "counts", "singles", "more", "text"), cut, schema).unionByName(same)
    return both.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), *new, *(F.col("more")[c].alias(c) for c in more))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal leaves of every document of a folder."""
    kept = drop_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("data", 256).alias("kept_sha256"))
