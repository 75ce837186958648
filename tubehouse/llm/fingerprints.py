"""Fingerprints of byte runs, and regrouping of packed arrays by fingerprint."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tubehouse.llm.tables import KEPT, return_memory

_BASE = 0x9E3779B97F4A7C15
_SALT = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit sums evenly over all values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class RunHashes:
    """Constant-time 64-bit fingerprints of any run of bytes of a buffer."""

    powers = {b: np.ones(1, np.uint64) for b in (_BASE, pow(_BASE, -1, 2**64))}

    @classmethod
    def _powers(cls, base: int, n: int) -> np.ndarray:
        if len(cls.powers[base]) < n:
            size = n + n // 8  # blocks differ little in size, and a task keeps the powers
            cls.powers[base] = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(size - 1, base, np.uint64))))
        return cls.powers[base][:n]

    @classmethod
    def forget(cls) -> None:
        """Drop the powers; the next block makes them anew."""
        cls.powers.update({b: np.ones(1, np.uint64) for b in cls.powers})

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_SALT[data] * self._powers(_BASE, len(data)), out=self.sums[1:])
        self.back = self._powers(pow(_BASE, -1, 2**64), len(data) + 1)

    def runs(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Fingerprints of the runs from each start up to each end."""
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


KEPT.append(RunHashes.forget)


def regroup(
    df: DataFrame, pack: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]],
    columns: dict[str, type], merge: Callable[[dict[str, np.ndarray]], dict[str, np.ndarray]], schema: str, buckets: int,
) -> DataFrame:
    """Bring equal fingerprints together, as arrays instead of rows.

    ``pack`` turns a batch into fingerprints with further columns of equal
    length; they are split over ``buckets`` by fingerprint. ``merge`` sees one
    bucket at a time, its arrays joined, and returns the result's columns.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for b in batches:
            for key, values in pack(b):
                bucket = (key % np.uint64(buckets)).astype(np.uint16 if buckets <= 65536 else np.uint32)
                order = np.argsort(bucket, kind="stable")
                found, first = np.unique(bucket[order], return_index=True)
                cut = [*first.tolist(), len(order)]
                arrays = {"key": key[order]} | {c: values[c][order].astype(t) for c, t in columns.items()}
                yield pa.record_batch(
                    [pa.array(found.astype(np.int32))] + [pa.array([a[i:j].tobytes() for i, j in zip(cut, cut[1:])], pa.binary()) for a in arrays.values()],
                    names=["bucket", *arrays])

    def join(table: pa.Table) -> pa.Table:
        arrays = {c: np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in {"key": np.uint64, **columns}.items()}
        return pa.table(merge(arrays))

    packed = df.mapInArrow(split, "bucket int, " + ", ".join(f"{c} binary" for c in ("key", *columns)))
    return packed.groupBy("bucket").applyInArrow(join, schema)


def text_blocks(batch: pa.RecordBatch, size: int = 4 << 20, fold: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of about ``size`` bytes of a batch ``(doc_id, text)``: ids, all bytes, and where each text starts.

    Texts are separated by a line break; the last start is the end of the block.
    ``fold`` puts all letters in lower case.
    """
    ids, texts, held = [], [], 0
    slices = (batch.slice(at, 200) for at in range(0, batch.num_rows, 200))
    for doc_id, text in (row for b in slices for row in zip(b[0].to_pylist(), b[1].to_pylist())):
        data = ((text or "").lower() if fold else text or "").encode()
        ids.append(doc_id)
        texts.append(data)
        held += len(data) + 1
        if held >= size:
            yield _block(ids, texts)
            ids, texts, held = [], [], 0
    if ids:
        yield _block(ids, texts)


def _block(ids: list, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    return np.array(ids, np.int64), np.frombuffer(b"\n".join(texts) + b"\n", np.uint8), start
