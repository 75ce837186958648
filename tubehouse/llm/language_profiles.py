"""Language identification by rank-order n-gram profiles.

A profile is a list of the most frequent letter n-grams (one to three
characters, words marked by their edges), in order. A text's own list is
compared with every language's: each n-gram adds the distance between its two
places, or the full length of the list where the language lacks it. The
smallest sum wins.

Profiles are learned from all labelled rows. Counting is merged before it is
shuffled, and only each language's top n-grams reach the driver.

Cases: a null text or one without a letter is ``und`` with score 0, as is every
text when nothing was learned; ties go to the first language by name; repeated
rows each get their own result; an empty table gives no rows; further columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tubehouse.llm.tables import map_rows, read_table, return_memory
from tubehouse.llm.text_ids import text_parts

UNKNOWN = "und"
#: About how many characters are counted at once; their arrays take many times as many bytes.
BLOCK = 500_000


def _letters() -> np.ndarray:
    """The code of every code point: itself for letters (all lie below 2**18), else 0."""
    table = np.zeros(0x110000, np.int64)
    table[[c for c in range(0x40000) if chr(c).isalpha()]] = 1
    return table * np.arange(len(table))


def ngram_counts(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 1- to 3-grams of a text, as codes, and how often each occurs."""
    c = letters[np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)]
    keep = np.empty(len(c), bool)
    keep[:1] = True
    keep[1:] = (c[1:] > 0) | (c[:-1] > 0)  # other characters in a row are one word edge
    c = np.concatenate(([0], c[keep], [0, 0]))
    codes, parts, counts = (c[:-2] << 36) | (c[1:-1] << 18) | c[2:], [], []
    codes, n = np.unique(codes, return_counts=True)
    for size, shift in ((1, 36), (2, 18), (3, 0)):  # each n-gram starts one 3-gram
        short = codes >> shift
        first = np.flatnonzero(np.concatenate(([True], short[1:] != short[:-1])))
        total, short = np.add.reduceat(n, first), short[first]
        real = (short & (2 ** (18 * (size - 1)) - 1 or 2**18 - 1) > 0) if size < 3 else (short >> 18) & (2**18 - 1) > 0
        parts.append(short[real] | (size << 54))
        counts.append(total[real])
    return np.concatenate(parts), np.concatenate(counts)


def text_counts(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text of any length, counted part by part."""
    codes, n = zip(*(ngram_counts(part, letters) for part in text_parts(text, BLOCK)))
    if len(codes) == 1:
        return codes[0], n[0]
    found, which = np.unique(np.concatenate(codes), return_inverse=True)
    return found, np.bincount(which, np.concatenate(n)).astype(np.int64)


def learn_profiles(labelled: DataFrame, size: int = 400) -> dict[str, np.ndarray]:
    """Each language's ``size`` most frequent n-grams, from ``(text, lang)`` rows."""
    letters = _letters()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        waiting: dict[str, list[str]] = {}  # texts of a language that are counted together, up to about BLOCK characters
        size: dict[str, int] = {}

        def counts(lang: str) -> pa.RecordBatch:
            codes, n = ngram_counts("\n".join(waiting.pop(lang)), letters)
            size.pop(lang)
            return pa.record_batch({"lang": [lang] * len(codes), "code": codes, "n": n})

        for b in (b.slice(at, 100) for b in batches for at in range(0, b.num_rows, 100)):
            for text, lang in zip(b[0].to_pylist(), b[1].to_pylist()):
                for part in text_parts(text, BLOCK):
                    waiting.setdefault(lang, []).append(part)
                    size[lang] = size.get(lang, 0) + len(part)
                    if size[lang] >= BLOCK:
                        yield counts(lang)
        for lang in list(waiting):
            yield counts(lang)

    counted = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang").mapInArrow(count, "lang string, code long, n long")
    top = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    rows = counted.groupBy("lang", "code").agg(F.sum("n").alias("n")).withColumn("place", F.row_number().over(top)).where(F.col("place") <= size)
    found: dict[str, list[int]] = {}
    for r in rows.orderBy("lang", "place").select("lang", "code").toLocalIterator():
        found.setdefault(r.lang, []).append(r.code)
    return {lang: np.array(codes, np.int64) for lang, codes in found.items()}


class ProfileMatcher:
    """Compares texts with the learned profiles."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = 400):
        self.langs, self.size = sorted(profiles), size
        self.codes = np.unique(np.concatenate([*profiles.values(), np.zeros(1, np.int64)]))
        self.places = np.full((len(self.langs), len(self.codes)), -1, np.int64)
        for row, lang in zip(self.places, self.langs):
            row[np.searchsorted(self.codes, profiles[lang])] = np.arange(len(profiles[lang]))
        self.letters = _letters()

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and 1 minus its distance as a share of the largest possible."""
        codes, n = text_counts(text, self.letters) if text else (np.empty(0, np.int64),) * 2
        if not codes.size or not self.langs:
            return UNKNOWN, 0.0
        own = codes[np.argsort(-n, kind="stable")[: self.size]]
        at = np.minimum(np.searchsorted(self.codes, own), len(self.codes) - 1)
        places = np.where(self.codes[at] == own, self.places[:, at], -1)
        distance = np.where(places < 0, self.size, np.abs(places - np.arange(len(own)))).sum(1)
        best = int(distance.argmin())
        return self.langs[best], float(1 - distance[best] / (self.size * len(own)))


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = 400, carry: bool = False) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row's whole ``text``; with ``carry``, after all columns of the input."""
    matcher: list[ProfileMatcher] = []

    def predict(*row):
        if not matcher:  # once a task
            matcher.append(ProfileMatcher(profiles, size))
        return (*(row if carry else row[:1]), *matcher[0].predict(row[-1]))

    if carry:
        docs = docs.select(*(c for c in docs.columns if c not in ("text", "lang_pred", "score")), "text")
    else:
        docs = docs.select(F.col("doc_id").cast("long"), "text")
    kept = docs.schema if carry else docs.select("doc_id").schema
    return map_rows(docs, predict, StructType([*kept, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def held_out(doc_id) -> F.Column:
    """True for the quarter of documents that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents of a folder, learned from those not held out."""
    docs = read_table(spark, folder, "documents")
    profiles = learn_profiles(docs.where(~held_out("doc_id")))
    return identify_languages(docs, profiles).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
