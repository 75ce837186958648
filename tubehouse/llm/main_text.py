"""Main text of web pages, by markup and by what a host's pages repeat.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are left out by element name or by the words of their class, id
and role. The words that are left of all of a host's pages form one stream, and
the suffixes of that stream are sorted by their first ``min_words`` words. This
suffix array puts every place of a repeated passage together. Words that lie in
a passage found in three distinct texts or more, and in a good share of all that
the host has, are boilerplate; the other runs of words are the page's text.
Equal texts of a host count once, so an article keeps its text when a print
version or a second address repeats it.

Markup then checks the result: where a page marks its article, exactly the
article's words stay, even if other pages have them too. Such pages still show
what their host repeats on pages that mark nothing.

A large host is cut into shards with an array each. A passage with a good share
of all texts has it in some shard too, so each shard names its candidates, and
these are then counted in all shards.

Cases: a null or empty page, or one without text, gives an empty text; a host
with fewer than three distinct texts shows no boilerplate; a null address belongs to
a host of its own; an empty table gives no rows; further columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubehouse.llm.fingerprints import RunHashes
from tubehouse.llm.tables import map_rows, read_table, return_memory

#: Elements that never hold main text.
LEFT_OUT = frozenset("aside button dialog footer form head header iframe menu nav noscript script select style svg template textarea".split())
#: Words of a class, id or role that mark an element as something else than main text.
MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related share sharing sidebar social sponsor sponsored subscribe".split()
)
#: Elements inside a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements whose content is not markup.
RAW = frozenset("iframe noscript script style textarea title".split())
#: A comment, a declaration, or a tag: its slash, name and attributes. What is cut off at the end of a page counts too.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(?:[!?]|/[^>a-z])[^>]*(?:>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)""", re.I | re.S)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")


def read_page(html: str | None) -> tuple[str | None, str]:
    """The text of the article that a page marks, if it marks one, and of the whole page."""
    html = html or ""
    article_text: list[str] = []
    page_text: list[str] = []
    opened: list[tuple[str, bool, bool]] = []  # name, left out, in an article
    out = inside = marked = False
    at = 0
    while at < len(html):
        m = _TAG.search(html, at)
        if not out:
            page_text.append(html[at : m.start() if m else len(html)])
            if inside:
                article_text.append(page_text[-1])
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        inline = tag in INLINE
        if not inline and not out:
            page_text.append(" ")
            if inside:
                article_text.append(" ")
        if m[1]:
            for k in range(len(opened) - 1, -1, -1):
                if opened[k][0] == tag:
                    del opened[k:]
                    break
                if inline and opened[k][0] not in INLINE:
                    break  # an inline end never closes a block
        else:
            if not inline:  # a new block ends an open paragraph
                for k in range(len(opened) - 1, -1, -1):
                    if opened[k][0] == "p":
                        del opened[k:]
                    if k >= len(opened) or opened[k][0] not in INLINE:
                        break
                _, out, inside = opened[-1] if opened else ("", False, False)
            if tag in VOID:
                continue
            article = tag in ("article", "main")
            names = "" if tag in ("html", "body") or not m[3] else " ".join(_ATTRIBUTE.findall(m[3])).lower()
            left_out = out or (tag in LEFT_OUT and not (tag == "header" and inside)) or not MARKS.isdisjoint(_WORD.findall(names))
            marked |= article and not left_out
            opened.append((tag, left_out, inside or article))
            if tag in RAW:
                end = re.compile(f"</{tag}", re.I).search(html, at)
                at = end.start() if end else len(html)
        _, out, inside = opened[-1] if opened else ("", False, False)
    article_words, page_words = (" ".join(unescape("".join(t)).split()) for t in (article_text, page_text))
    return article_words if marked else None, page_words


def word_places(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a text with single spaces, and where its words start and end."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    gaps = np.flatnonzero(data == 32)
    return data, np.concatenate(([0], gaps + 1)), np.append(gaps, len(data))


def passages_of(text: str, min_words: int) -> np.ndarray:
    """Fingerprints of a text's runs of ``min_words`` words, by first word."""
    data, start, end = word_places(text)
    return RunHashes(data).runs(start[: max(0, len(start) - min_words + 1)], end[min_words - 1 :])


def suffix_array(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a stream in the order of their first ``depth`` words, and each one's rank; equal ones share a rank.

    Ranks by one word give those by two, these those by four, and so on.
    Only suffixes of ``depth`` words or more have a place.
    """
    rank, width = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while width < depth:
        step = min(width, depth - width)
        rank = np.unique(rank[: len(rank) - step] * (len(words) + 1) + rank[step:], return_inverse=True)[1].astype(np.int64)
        width += step
    return np.argsort(rank, kind="stable"), rank


def repeated_passages(texts: list[str], min_words: int, least: float) -> np.ndarray:
    """Fingerprints of the runs of ``min_words`` words that ``least`` of the texts have or more."""
    places = [word_places(t) for t in texts]
    words = np.concatenate([RunHashes(data).runs(start, end) for data, start, end in places])
    lengths = np.array([len(start) for _, start, _ in places])
    if len(words) < min_words:
        return np.zeros(0, np.uint64)
    text = np.repeat(np.arange(len(texts)), lengths)
    order, rank = suffix_array(words, min_words)
    order = order[text[order] == text[order + min_words - 1]]  # a passage lies in one text
    if not len(order):
        return np.zeros(0, np.uint64)
    first = np.flatnonzero(np.diff(rank[order], prepend=-1))
    other = np.diff(text[order], prepend=-1) != 0
    other[first] = True
    found = order[first[np.add.reduceat(other.astype(np.int64), first) >= least]]
    before = np.cumsum(lengths) - lengths
    runs = [(places[t], i - before[t]) for t, i in zip(text[found].tolist(), found.tolist())]
    return np.array([RunHashes(d[s[i] : e[i + min_words - 1]]).runs(np.array([0]), np.array([e[i + min_words - 1] - s[i]]))[0] for (d, s, e), i in runs], np.uint64)


def host_boilerplate(pages: DataFrame, min_words: int = 8, min_texts: int = 3, min_share: float = 0.3, shard_chars: int = 2_000_000) -> DataFrame:
    """``(host, passages)``: fingerprints of the passages in ``min_texts`` of a host's distinct texts and in ``min_share`` of them.

    ``pages`` has ``host`` and ``html``. Pages are dealt by their text, so equal ones share a shard.
    """
    large = F.broadcast(pages.groupBy("host").agg(F.ceil(F.sum(F.length("html")) / shard_chars).alias("shards")).where("shards > 1"))
    shards = F.coalesce("shards", F.lit(1).cast("long"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        seen: set[bytes] = set()  # a task sends a text that a host has many times only once
        for b in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            rows = []
            for host, n, html in zip(*(c.to_pylist() for c in b.columns)):
                text = read_page(html)[1]
                key = blake2b(f"{host} {text}".encode("utf-8", "replace"), digest_size=16).digest()
                if text and key not in seen:
                    seen.add(key)
                    rows.append((host, n, text))
            hosts, numbers, texts = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch([pa.array(hosts, pa.string()), pa.array(numbers, pa.int64()), pa.array(texts, pa.string())], names=["host", "shards", "text"])

    given = pages.join(large, "host", "left").select("host", shards.alias("shards"), "html")
    texts = given.mapInArrow(read, "host string, shards long, text string").withColumn("shard", F.pmod(F.xxhash64("text"), F.col("shards")))

    def distinct(table: pa.Table) -> list[str]:
        return [t for t in table["text"].unique().to_pylist() if t.count(" ") >= min_words - 1]

    def name(table: pa.Table) -> pa.Table:
        own = distinct(table)
        least = max(min_texts if table["shards"][0].as_py() == 1 else 1, len(own) * min_share)
        found = repeated_passages(own, min_words, least) if own else np.zeros(0, np.uint64)
        return pa.table({"host": pa.array([table["host"][0].as_py()] * len(found), pa.string()), "passage": pa.array(found.view(np.int64), pa.int64())})

    def count(table: pa.Table, named: pa.Table) -> pa.Table:
        own, wanted = distinct(table), named["passage"].to_numpy().view(np.uint64)
        met = [np.intersect1d(passages_of(t, min_words), wanted) for t in own]
        passage, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *met]), return_counts=True)
        host = (table if table.num_rows else named)["host"][0].as_py()
        return pa.table({"host": pa.array([host] * (len(n) + 1), pa.string()), "passage": pa.array([None, *passage.view(np.int64).tolist()], pa.int64()), "n": pa.array([len(own), *n.tolist()], pa.int64())})

    named = texts.groupBy("host", "shard").applyInArrow(name, "host string, passage long").distinct()
    everywhere = named.join(large, "host", "left").select("host", "passage", F.explode(F.sequence(F.lit(0).cast("long"), shards - 1)).alias("shard"))
    counted = texts.groupBy("host", "shard").cogroup(everywhere.groupBy("host", "shard")).applyInArrow(count, "host string, passage long, n long")
    sums = counted.groupBy("host", "passage").agg(F.sum("n").alias("n"))
    whole = sums.where("passage IS NULL").select("host", F.greatest(F.lit(min_texts), F.col("n") * min_share).alias("least"))
    return sums.where("passage IS NOT NULL").join(whole, "host").where("n >= least").groupBy("host").agg(F.collect_list("passage").alias("passages"))


def drop_passages(text: str, passages: list[int] | None, min_words: int) -> str:
    """``text`` without the words that lie in one of ``passages``."""
    if not passages or not text:
        return text
    begun = np.isin(passages_of(text, min_words), np.array(passages, np.int64).view(np.uint64))
    words = text.split(" ")
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, np.flatnonzero(begun), 1)
    np.add.at(change, np.flatnonzero(begun) + min_words, -1)
    return " ".join(w for w, gone in zip(words, np.cumsum(change).tolist()) if not gone)


def extract_main_text(pages: DataFrame, min_words: int = 8, small: int = 1_000_000) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every page.

    Up to ``small`` repeated passages travel by broadcast, so that pages stay
    where they are; more go through a shuffled join.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z]+://([^/?#]*)", 1), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))

    def main_text(page_id, url, html, passages):
        article, page = read_page(html)
        kept = drop_passages(page, passages, min_words)
        return page_id, url, kept if article is None else article

    repeated = host_boilerplate(rows.select("host", "html"), min_words).checkpoint()
    few = (repeated.agg(F.sum(F.size("passages"))).first()[0] or 0) <= small
    with_passages = rows.join(F.broadcast(repeated) if few else repeated, "host", "left")
    return map_rows(with_passages.select("page_id", "url", "html", "passages"), main_text, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages of a folder."""
    return extract_main_text(read_table(spark, folder, "pages"))
