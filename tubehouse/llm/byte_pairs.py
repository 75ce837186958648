"""Byte-level BPE by recursive DuckDB queries inside each partition.

A rank file gives every token's bytes and id. From it comes a merge table:
which two tokens make which third. Each distinct word of a partition becomes
rows of (place, token); a recursive query joins neighbouring tokens with the
merge table and contracts every word's lowest-ranked pair, the leftmost first,
until no pair of any word can merge. Ordered aggregation turns ids back into
bytes.

Texts are first cut into words by the split pattern, and special tokens are
ordinary text. A task codes each distinct word once and looks up the ids and
bytes of whole blocks of texts in columns, so a text may be of any length; only
a single word without white space takes one round for each of its merges.

Cases: a null or empty text has no ids; repeated rows each get their own
result; an empty table gives no rows; further columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict
from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tubehouse.llm.tables import read_table, return_memory
from tubehouse.llm.text_ids import text_parts

#: The vocabulary's split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: One row per word and place holds its token and the next one. A pair is
#: packed as (merged id, place, next place), so the smallest is the one to merge.
#: A query ends after ROUNDS merges of a word and goes on from there.
ROUNDS = 64
MERGE = f"""
WITH RECURSIVE step(round, word, pos, tok, next_tok, next_pos) AS (
  SELECT 0, word, pos, tok, next_tok, next_pos FROM start
  UNION ALL
  (WITH best AS MATERIALIZED (
     SELECT word, min((merged::BIGINT << 46) | (pos::BIGINT << 23) | next_pos) AS pair
     FROM step JOIN merges ON tok = a AND next_tok = b WHERE round < {ROUNDS} GROUP BY word),
   change AS (
     SELECT word, (pair >> 46)::INT AS merged, (pair >> 23) & 8388607 AS kept, s.pos AS dropped, s.next_tok AS after_tok, s.next_pos AS after_pos
     FROM best JOIN step s USING (word) WHERE s.pos = pair & 8388607)
   SELECT round + 1, word, pos,
     CASE WHEN pos = kept THEN merged ELSE tok END,
     CASE WHEN pos = kept THEN after_tok WHEN next_pos = kept THEN merged ELSE next_tok END,
     CASE WHEN pos = kept THEN after_pos ELSE next_pos END
   FROM step JOIN change USING (word) WHERE pos <> dropped)
)
SELECT round, word, pos, tok FROM step JOIN (SELECT word, max(round) AS round FROM step GROUP BY word) USING (word, round)
ORDER BY word, pos
"""
DECODE = """
SELECT unhex(string_agg(hex(bytes), '' ORDER BY pos)) AS bytes FROM ids JOIN vocabulary USING (tok) GROUP BY word ORDER BY word
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: per line a token in base64 and its id."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class MergeTable:
    """Codes words through a DuckDB connection of its own, one per task."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import duckdb
        import regex

        self.ranks, self.find = ranks, regex.compile(pattern).findall
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        pairs = np.array([
            (ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        ], np.int32).reshape(-1, 3)
        self.con = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self._table("merges", a=pairs[:, 0], b=pairs[:, 1], merged=pairs[:, 2])
        self._table("vocabulary", tok=np.fromiter(ranks.values(), np.int32), bytes=pa.array(list(ranks), pa.binary()))

    def _table(self, name: str, **columns) -> None:
        self.con.register("given", pa.table(columns))
        self.con.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM given")
        self.con.unregister("given")

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The final tokens of words of two bytes or more: word number and id, in order."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), lengths)
        pos = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        tok = self.single[np.frombuffer(b"".join(words), np.uint8)]
        done: list[np.ndarray] = []
        while word.size:
            last = np.append(word[1:] != word[:-1], True)
            follow = lambda x: np.where(last, -1, np.roll(x, -1)).astype(np.int32)
            self._table("start", word=word.astype(np.int32), pos=pos.astype(np.int32), tok=tok, next_tok=follow(tok), next_pos=follow(pos))
            out = self.con.sql(MERGE).to_arrow_table()
            rounds, word, pos, tok = (out[c].to_numpy() for c in ("round", "word", "pos", "tok"))
            open_ = rounds == ROUNDS
            done.append(np.stack((word[~open_], pos[~open_], tok[~open_])))
            word, pos, tok = word[open_], pos[open_], tok[open_]
        every = np.concatenate(done, axis=1)
        if len(done) > 1:
            every = every[:, np.lexsort((every[1], every[0]))]
        return every[0], every[2]

    def encode(self, words: list[bytes], block: int = 5_000) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        whole = np.fromiter((self.ranks.get(w, -1) for w in words), np.int32, len(words))
        rest, counts, merged = np.flatnonzero(whole < 0), np.ones(len(words), np.int64), []
        for at in range(0, len(rest), block):
            part = rest[at : at + block]
            word, tok = self._merge([words[i] for i in part.tolist()])
            counts[part] = np.bincount(word)
            merged.append(tok)
        ids = np.repeat(whole, counts)
        if merged:
            ids[ids < 0] = np.concatenate(merged)
        return ids, counts

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The bytes that each run of ids stands for; none may be empty."""
        self._table("ids", word=np.repeat(np.arange(len(counts)), counts), pos=np.arange(len(ids)), tok=ids)
        return pa.concat_arrays(self.con.sql(DECODE).to_arrow_table()["bytes"].cast(pa.binary()).chunks)


class TextCodes:
    """Codes texts, each distinct word once; keeps at most ``limit`` words between blocks.

    A word is a number, its ids and bytes are rows of two columns. So a text is
    a list of numbers until both are looked up for a whole block.
    """

    def __init__(self, ranks: dict[bytes, int], limit: int):
        self.table, self.limit = MergeTable(ranks), limit
        self._clear()

    def _clear(self) -> None:
        self.known: defaultdict[str, int] = defaultdict()
        self.known.default_factory = self.known.__len__  # a new word gets the next number
        self.ids, self.data = pa.array([], pa.list_(pa.int32())), pa.array([], pa.binary())

    def _learn(self) -> None:
        """Code the words that have a number only."""
        new = [w.encode() for w in islice(self.known, len(self.ids), None)]
        for at in range(0, len(new), 50_000):
            ids, counts = self.table.encode(new[at : at + 50_000])
            runs = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), ids)
            self.ids, self.data = pa.concat_arrays([self.ids, runs]), pa.concat_arrays([self.data, self.table.decode(ids, counts)])
        return_memory()  # the queries' own, many times as much as they return

    def code(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """Each text's ids, and the bytes decoded from them."""
        if len(self.known) > self.limit:
            self._clear()
        numbers = [
            [np.fromiter(map(self.known.__getitem__, self.table.find(p)), np.int32) for p in text_parts(t, 1 << 20)] for t in texts
        ]
        self._learn()
        ends = np.cumsum([0, *(sum(map(len, n)) for n in numbers)])
        words = np.concatenate([p for n in numbers for p in n])
        ids, data = self.ids.take(pa.array(words)), self.data.take(pa.array(words))
        reach = np.frombuffer(data.buffers()[1], np.int32)[ends]
        return (
            pa.ListArray.from_arrays(ids.offsets.to_numpy()[ends], ids.values),
            pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(reach), data.buffers()[2]]),
        )


def _coded(docs: DataFrame, ranks: dict[bytes, int], finish: Callable[[pa.Array, pa.Array], list], schema: str, limit: int, block: int = 1 << 20) -> DataFrame:
    """Per row, its id and what ``finish`` makes of its ids and bytes; a task takes about ``block`` characters at a time."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches):
        return_memory()
        codes = None
        for b in batches:
            codes = codes or TextCodes(ranks, limit)
            ids = b[0].cast(pa.int64())
            texts = pc.fill_null(b[1], "")
            part = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // block
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
            for at, to in zip(cuts, cuts[1:]):
                if to > at:
                    yield pa.record_batch([ids[at:to], *finish(*codes.code(texts[at:to].to_pylist()))], names=names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], limit: int = 400_000) -> DataFrame:
    """``(doc_id, n_tokens, ids, text)``: every row's ids, and the text decoded from them."""
    def finish(ids, data):
        return [pc.list_value_length(ids).cast(pa.int64()), ids, data.cast(pa.string())]

    return _coded(docs, ranks, finish, "doc_id long, n_tokens long, ids array<int>, text string", limit)


def coding_digests(docs: DataFrame, ranks: dict[bytes, int], limit: int = 400_000) -> DataFrame:
    """Per row, the number of ids, the hash of the ids as text, and the hash of the decoded bytes."""
    def finish(ids, data):
        written = pc.binary_join(ids.cast(pa.list_(pa.string())), " ")
        return [pc.list_value_length(ids).cast(pa.int64()), *(pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in c]) for c in (written, data))]

    return _coded(docs, ranks, finish, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", limit)


def document_coding(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the encoded and decoded documents of a folder.

    ``tokenizers`` is the folder that holds ``byte_bpe_50k.tiktoken``, by
    default the one that TOKENIZER_DIR names.
    """
    import os

    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return coding_digests(read_table(spark, folder, "documents"), ranks)
