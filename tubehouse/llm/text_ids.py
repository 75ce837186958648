"""Token ids of whole texts, with each distinct piece of text coded once a task.

A byte-level tokenizer's split pattern never matches across the edge between a
character that is not white space and a space after it. So texts are cut at
their spaces in Arrow, and only pieces that are new to the task reach the
tokenizer, many at a time as one long text. The bytes that each token stands
for tell where a piece's ids end.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tubehouse.llm.pieces import split_pieces

#: White space before a space: such texts are not simply cut at every space.
_RUNS = r"[\s\x0b\x1c-\x1f\x{85}\pZ] "
_EDGE = re.compile(r"(?<=\S)(?= \S)")


def text_parts(text: str, size: int) -> list[str]:
    """A text in parts of about ``size`` characters that are coded alike on their own."""
    parts, at = [], 0
    while len(text) - at > size and (edge := _EDGE.search(text, at + size)):
        parts.append(text[at : edge.start()])
        at = edge.start()
    return [*parts, text[at:]]


class TextCoder:
    """Codes texts with a tokenizer's JSON; keeps at most ``limit`` pieces between blocks."""

    def __init__(self, tokenizer: str, end_id: int, limit: int = 1_500_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.coder, self.limit = Tokenizer.from_str(tokenizer), limit
        self.coder.encode_special_tokens = True  # their strings in a text are ordinary text
        vocabulary = self.coder.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))  # a character stands for a byte
        self.end = np.array([end_id], np.int32)
        self._clear()

    def _clear(self) -> None:
        """Forget all pieces but number 0, the end of a text."""
        self.known = pa.array([None], pa.string())
        self.ids, self.first, self.size = self.end, np.zeros(1, np.int32), np.ones(1, np.int32)

    def _add(self, pieces: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.known = pa.concat_arrays([self.known, pieces])
        self.first = np.concatenate((self.first, len(self.ids) + np.cumsum(sizes) - sizes), dtype=np.int32)
        self.size, self.ids = np.concatenate((self.size, sizes), dtype=np.int32), np.concatenate((self.ids, ids))

    def _numbers(self, pieces: pa.Array) -> np.ndarray:
        """The numbers of distinct pieces; new ones are coded."""
        new = pieces.filter(pc.is_null(pc.index_in(pieces, self.known)))
        if len(new):
            together = pc.match_substring_regex(new, r"(?s)^ .*[^\s\x0b\x1c-\x1f\x{85}\pZ]$")
            joined, alone = new.filter(together), new.filter(pc.invert(together))
            if len(joined):
                cuts = np.append(np.arange(0, len(joined), 1000), len(joined)).astype(np.int32)
                texts = pc.binary_join(pa.ListArray.from_arrays(cuts, joined), "").to_pylist()
                ids = np.concatenate([np.array(e.ids, np.int32) for e in self.coder.encode_batch_fast(texts, add_special_tokens=False)])
                reach = np.cumsum(pc.binary_length(joined).to_numpy(), dtype=np.int64)
                ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), reach) + 1
                self._add(joined, ids, np.diff(ends, prepend=0))
            if len(alone):
                coded = [e.ids for e in self.coder.encode_batch_fast(alone.to_pylist(), add_special_tokens=False)]
                self._add(alone, np.array([i for ids in coded for i in ids], np.int32), np.array(list(map(len, coded))))
        return pc.index_in(pieces, self.known).to_numpy()

    def encode(self, texts: pa.Array, end: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has; with ``end``, its end id included."""
        if len(self.known) > self.limit:
            self._clear()
        if pc.any(pc.match_substring_regex(texts, _RUNS)).as_py():
            split = [split_pieces(t) for t in texts.to_pylist()]
            counts = np.array(list(map(len, split)), np.int64)
            words = pa.array([p for s in split for p in s], pa.string()).dictionary_encode()
            piece = self._numbers(words.dictionary)[words.indices.to_numpy()]
        else:
            split = pc.split_pattern(texts, " ")
            first = split.offsets.to_numpy()[:-1]
            counts, words = np.diff(split.offsets.to_numpy()).astype(np.int64), split.flatten().dictionary_encode()
            piece = self._numbers(pc.binary_join_element_wise("", words.dictionary, " "))[words.indices.to_numpy()]
            start = pc.list_element(split, 0).dictionary_encode()  # no space before it
            piece[first - first[0]] = self._numbers(start.dictionary)[start.indices.to_numpy()]
        if end:
            piece, counts = np.insert(piece, np.cumsum(counts), 0), counts + 1
        size = self.size[piece]
        before = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))
        at = np.repeat(self.first[piece] - before[:-1], size)
        at += np.arange(len(at))
        return self.ids[at], np.diff(before[np.concatenate(([0], np.cumsum(counts)))])

    def coded(self, batches: Iterator[pa.RecordBatch], block: int = 16 << 20) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Blocks of rows ``(first column, text)``: that column, and the texts' ids and their numbers."""
        for b in batches:
            texts, at = pc.fill_null(b[1], ""), 0
            reach = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
            while at < len(texts):
                done = int(reach[at - 1]) if at else 0
                to = max(int(np.searchsorted(reach, done + block, "right")), at + 1)
                if to == at + 1 and reach[at] - done > block:  # a long text, part by part
                    parts = text_parts(texts[at].as_py(), block)
                    ids = np.concatenate([self.encode(pa.array([p]), p is parts[-1])[0] for p in parts])
                    yield b[0].slice(at, 1), ids, np.array([len(ids)])
                else:
                    yield b[0].slice(at, to - at), *self.encode(texts.slice(at, to - at))
                at = to
