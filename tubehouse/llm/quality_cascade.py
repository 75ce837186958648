"""Quality rules as a short-circuit cascade.

Rules are plain checks on one text. Their cost (seconds a text) and
selectivity (share of texts rejected) are measured on a bounded sample, and
the rules then run in order of rejections per second, stopping at the first
that rejects. The order changes how long the work takes, never which texts are
kept. Measures that rules share are computed once per text, when first needed.

Words are runs without space, tab, line breaks, vertical tab or form feed.

Cases: a null or empty text has no words and is rejected as too short; repeated
rows each get their own verdict; an empty table gives no rows; further columns
are ignored.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tubehouse.llm.tables import map_rows, read_table

#: Characters that count as symbols, and those between words.
SYMBOLS, SPACES = b"#*$%&|<>", b" \t\n\r\x0b\x0c"
_KIND = np.zeros(256, np.uint8)
_KIND[0x80:0xC0] = 1  # a later byte of a character
_KIND[list(SPACES)] = 2
_KIND[list(SYMBOLS)] = 3
_KIND[ord("a") : ord("z") + 1] = 4
_KIND[ord("A") : ord("Z") + 1] = 5
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class Measures:
    """What the rules look at in one text, each computed on first use."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.data = self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()  # for bytes, white space is exactly SPACES

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def kinds(self) -> np.ndarray:
        return np.bincount(_KIND[np.frombuffer(self.data, np.uint8)], minlength=6)

    @property
    def word_chars(self) -> int:
        return int(len(self.data) - self.kinds[1] - self.kinds[2])

    @property
    def n_symbols(self) -> int:
        return int(self.kinds[3])

    @cached_property
    def lines(self) -> list[str]:
        return [x for x in self.data.split(b"\n") if x.strip()]

    @property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur twice or more in the text."""
        n = self.n_words
        if n < 4:
            return 0
        w = np.fromiter(map(hash, self.words), np.int64, n).view(np.uint64)
        windows = (w[:-2] * _MIX[0] + w[1:-1]) * _MIX[1] + w[2:]
        ordered = np.sort(windows)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        if not again.size:
            return 0
        inside = np.zeros(n, bool)
        at = np.flatnonzero(np.isin(windows, again))
        for k in range(3):
            inside[at + k] = True
        return int(inside.sum())


#: The rules that always hold: too short, or mostly repeated word windows.
BASE_RULES: dict[str, Callable[[Measures], bool]] = {
    "short": lambda m: m.n_words < 50,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
}

#: Further rules: symbols per word, shouting, repeated lines, word length out of proportion.
RULES: dict[str, Callable[[Measures], bool]] = {
    "symbols": lambda m: 10 * m.n_symbols > 3 * m.n_words,
    "capitals": lambda m: 2 * m.kinds[5] > m.kinds[4] + m.kinds[5] > 0,
    "repeated_lines": lambda m: 10 * m.n_dup_lines > 3 * len(m.lines),
    "word_length": lambda m: not 2 * m.n_words <= m.word_chars <= 40 * m.n_words,
}


def order_rules(docs: DataFrame, rules: dict[str, Callable], sample_rows: int = 2000) -> list[str]:
    """Rule names by rejections per second, measured on ``sample_rows`` texts at most.

    Each rule is timed with fresh measures, in the tasks that hold the sample;
    only one row per rule and task comes back.
    """
    def timed(text):
        out = []
        for rule in rules.values():
            began = time.perf_counter()
            rejected = rule(Measures(text))
            out += [time.perf_counter() - began, float(rejected)]
        return tuple(out)

    names = [f"{k}{i}" for i in range(len(rules)) for k in ("cost", "rejected")]
    measured = map_rows(docs.select("text").limit(sample_rows), timed, ", ".join(f"{n} double" for n in names))
    total = measured.groupBy().sum(*names).first()
    rate = {name: (total[2 * i + 1] or 0.0) / max(total[2 * i] or 0.0, 1e-9) for i, name in enumerate(rules)}
    return sorted(rules, key=lambda name: -rate[name])


def quality_cascade(docs: DataFrame, rules: dict[str, Callable] | None = None, sample_rows: int = 2000) -> DataFrame:
    """Every row's ``doc_id``, the reported measures, ``base_failed`` and ``kept``.

    A text is kept if neither a base rule nor one of ``rules`` rejects it.
    """
    rules = BASE_RULES | (RULES if rules is None else rules)
    ordered = [rules[name] for name in order_rules(docs, rules, sample_rows)]

    def judge(doc_id, text):
        m = Measures(text)
        kept = not any(rule(m) for rule in ordered)
        base_failed = not kept and any(rule(m) for rule in BASE_RULES.values())
        return doc_id, m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, base_failed, kept

    return map_rows(
        docs.select("doc_id", "text"), judge,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdicts for all documents of a folder."""
    return quality_cascade(read_table(spark, folder, "documents"))
