"""Licence scan by a generalised suffix automaton over licence wordings.

The automaton holds every run of words of the known wordings. A text's words
stream through it and give matching statistics: at each word, the length of
the longest run ending there that some wording contains. Long matches are
chained into spans of one wording, over a few other words where a notice was
changed; a wording whose words are covered well enough gives its label. Three short phrases are always reported, wherever
their words stand consecutively.

Cases: a null or empty text has no words and no labels; repeated rows each get
their own result; further columns are ignored.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tubehouse.llm.tables import map_rows, read_table

#: A word in lower-cased UTF-8: digits, a to z, and every character beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

#: Phrases reported wherever they occur, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Wordings of common notices, with the label that covering them gives.
WORDINGS = {
    "apache": (
        "licensed under the apache license version 2 0",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis",
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software",
    ),
    "cc-by": ("licensed under a creative commons attribution 4 0 international license",),
    "cc-by-nc": ("licensed under cc by nc 4 0",),
    "gpl": (
        "this work is licensed under the gnu general public license version 3",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    ),
    "mit": (
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "the software is provided as is without warranty of any kind express or implied",
    ),
}


class SuffixAutomaton:
    """All runs of words of several word lists, each state marked with what it belongs to."""

    def __init__(self, lists: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.owners: list[dict[int, int]] = [{}]  # word list -> place of the run's last word in it
        for k, words in enumerate(lists):
            last = 0
            for place, w in enumerate(words):
                last = self._extend(last, w)
                self.owners[last].setdefault(k, place)
        for s in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            for k, place in self.owners[s].items():
                self.owners[self.link[s]].setdefault(k, place)

    def _state(self, length: int, arcs: dict[bytes, int], link: int) -> int:
        self.next.append(dict(arcs))
        self.length.append(length)
        self.link.append(link)
        self.owners.append({})
        return len(self.next) - 1

    def _split(self, p: int, w: bytes) -> int:
        """The state of the run p + w, made its own if it is shared with longer runs."""
        q = self.next[p][w]
        if self.length[q] == self.length[p] + 1:
            return q
        clone = self._state(self.length[p] + 1, self.next[q], self.link[q])
        self.link[q] = clone
        while p >= 0 and self.next[p].get(w) == q:
            self.next[p][w] = clone
            p = self.link[p]
        return clone

    def _extend(self, last: int, w: bytes) -> int:
        if w in self.next[last]:
            return self._split(last, w)
        new = self._state(self.length[last] + 1, {}, 0)
        p = last
        while p >= 0 and w not in self.next[p]:
            self.next[p][w] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, w)
        return new

    def matches(self, words: list[bytes]):
        """For each word: the state and length of the longest known run that ends with it."""
        state = length = 0
        for w in words:
            while state and w not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(w, 0)
            length = length + 1 if state else 0
            yield state, length


class LicenceScanner:
    """Finds the phrases and wordings in one text.

    ``min_match`` is the shortest run, in words, that counts towards a
    wording; ``min_cover`` the share of a wording that has to be covered;
    ``max_gap`` the most words of the text between two matches of one span.
    """

    def __init__(self, phrases: dict[str, str], wordings: dict[str, tuple[str, ...]], min_match: int = 3, min_cover: float = 0.7, max_gap: int = 10):
        self.min_match, self.min_cover, self.max_gap = min_match, min_cover, max_gap
        self.texts = [p.encode().split() for p in phrases] + [t.encode().split() for texts in wordings.values() for t in texts]
        self.labels = [*phrases.values(), *(label for label, texts in wordings.items() for _ in texts)]
        self.n_phrases = len(phrases)
        self.automaton = a = SuffixAutomaton(self.texts)
        self.known = {w for t in self.texts for w in t}
        # phrases that end in each state: its own, then those of its suffixes
        self.ends: list[list[int]] = [[] for _ in a.next]
        for k, words in enumerate(self.texts[: self.n_phrases]):
            *_, (state, _) = a.matches(words)
            self.ends[state].append(k)
        for s in sorted(range(1, len(a.next)), key=lambda s: a.length[s]):
            self.ends[s] = self.ends[s] + self.ends[a.link[s]]

    def scan(self, text: str | None) -> tuple:
        """``(n_words, n_base, first_word, last_word, base labels, labels, score, spans)``.

        A span is ``(label, first word, last word, cover)``.
        """
        words = WORD.findall((text or "").encode().lower())  # bytes.lower() changes A to Z only
        hits: list[tuple[int, int]] = []
        matches: dict[int, list[tuple[int, int, int]]] = {}
        known = list(map(self.known.__contains__, words))
        at = 0
        while True:  # only runs of known words can match
            try:
                at = known.index(True, at)
            except ValueError:
                break
            try:
                end = known.index(False, at)
            except ValueError:
                end = len(words)
            if end - at > 1:
                self._run(words, at, end, hits, matches)
            at = end
        starts = [s for s, _ in hits]
        base = {self.labels[k] for _, k in hits}
        chains = [(self.labels[k], *c) for k, m in matches.items() for c in self._chains(m, len(self.texts[k]))]
        spans = sorted(c for c in chains if c[3] >= self.min_cover)
        found = base | {label for label, *_ in spans}
        score = 1.0 if base else max((c[3] for c in chains), default=0.0)
        return (len(words), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(found)), float(score), spans)

    def _run(self, words: list[bytes], at: int, end: int, hits: list, matches: dict) -> None:
        """Add the phrases of a run of known words, and each wording's matches: last word, its place in the wording, length."""
        a = self.automaton
        for i, (state, length) in enumerate(a.matches(words[at:end]), at):
            for k in self.ends[state]:
                if length >= len(self.texts[k]):
                    hits.append((i + 1 - len(self.texts[k]), k))
            if length >= self.min_match:
                for k, place in a.owners[state].items():
                    if k >= self.n_phrases:
                        own = matches.setdefault(k, [])
                        if own and own[-1] == (i - 1, place - 1, length - 1):
                            own.pop()  # the same match, a word longer
                        own.append((i, place, length))

    def _chains(self, matches: list[tuple[int, int, int]], size: int) -> list[tuple[int, int, float]]:
        """First word, last word and cover of the best chains of a wording's matches that do not overlap.

        A chain goes forward in the text and in the wording.
        """
        chains: list[tuple[int, int]] = []  # words covered by the best chain that ends with each match, and its first word
        spans: list[tuple[int, int, float]] = []
        for j, (end, place, length) in enumerate(matches):
            best = (length, end + 1 - length)
            for i in range(j - 1, -1, -1):
                before, reach, _ = matches[i]
                if end - length - before > self.max_gap:
                    break
                if reach < place and before < end:
                    best = max(best, (chains[i][0] + min(length, place - reach, end - before), chains[i][1]))
            chains.append(best)
            span = (best[1], end, best[0] / size)
            k = len(spans)
            while k and span[0] <= spans[k - 1][1]:
                k -= 1
            if all(span[2] > other[2] for other in spans[k:]):
                spans[k:] = [span]
        return spans


def scan_licences(docs: DataFrame, **settings) -> DataFrame:
    """Licence phrases and wordings of every row's whole ``text``, and the spans of words that hold the wordings."""
    scanner = LicenceScanner(PHRASES, WORDINGS, **settings)

    return map_rows(
        docs.select("doc_id", "text"), lambda doc_id, text: (doc_id, *scanner.scan(text)),
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
        "spans array<struct<label: string, first_word: long, last_word: long, cover: double>>",
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence scan of all documents of a folder."""
    return scan_licences(read_table(spark, folder, "documents")).drop("spans")
