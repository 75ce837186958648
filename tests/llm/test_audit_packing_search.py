"""Filter audit, sequence packing and ranked search against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.test_texts import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    texts = [prose(k, 30 * k + 5) for k in range(14)] + [prose(9, 275)] * 3
    texts += ["", None, " ", "a  b   c \n\n d", "same same " * 150, "LOUD WORDS " * 120, "one # mark", "É" * 90, "x" * 4000, "</s> <|endoftext|> ok", prose(3, 9000)]
    return [((i * 7) % 101, t, ("en", "de", None, "")[i % 4]) for i, t in enumerate(texts)] + [(None, "one # mark", "en"), (None, prose(1, 35), "en"), (5, "twice", "de"), (5, "twice", "de")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns whose names clash with those that the operators return."""
    return spark.createDataFrame([(i, t, g, 1, "z", "y") for i, t, g in rows], "doc_id long, text string, lang string, length long, part string, failed string").repartition(3)


# ------------------------------------------------------------- filter audit


def failures(rows):
    first = {}
    for i, t, _ in rows:
        first[t or ""] = min(first.get(t or "", math.inf), math.inf if i is None else i)
    for i, t, _ in rows:
        t = t or ""
        words = WORD.findall(t)
        yield {name for name, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)), "E": (math.inf if i is None else i) > first[t]}.items() if fails}


def test_audit_matches_a_run_of_every_order(spark, docs, rows):
    from tubehouse.llm.filter_audit import audit_filters, text_filters

    marks = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 101, 2)] + [(None, 1, 1), (7, None, 1), (7, 1, None)]
    got = audit_filters(docs, spark.createDataFrame(marks, "doc_id long, quality int, toxic int"), text_filters()).collect()
    good, toxic = {i for i, q, _ in marks if q and i is not None}, {i for i, _, x in marks if x and i is not None}
    want, removed = defaultdict(lambda: [0] * 6), Counter()
    for (i, _, part), failed in zip(rows, failures(rows)):
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                counts, fails = want[part or "", "".join(order), step], name in failed
                now = fails and not gone
                for k, more in enumerate((not gone and not fails, now, fails and gone, failed == {name}, now and i in good, now and i in toxic)):
                    counts[k] += more
                removed[part or "", name] += now
                gone |= fails
    assert {(r.part, r.filter_order, r.step): list(r[3:9]) for r in got} == want and len(got) == len(want)
    assert all(r.shapley == removed[r.part, r.filter_order[r.step - 1]] for r in got)


def test_audit_of_no_documents(spark, docs):
    from tubehouse.llm.filter_audit import audit_filters, text_filters

    assert audit_filters(docs.where("false"), spark.createDataFrame([], "doc_id long, quality int, toxic int"), text_filters()).count() == 0


# ---------------------------------------------------------- sequence packing


def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def plain_ids(texts):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_str(tokenizer())
    coder.encode_special_tokens = True
    return [coder.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]


def test_ids_are_those_of_the_tokenizer(rows):
    from tubehouse.llm.text_ids import TextCoder

    texts = [t for _, t, _ in rows] + ["  a b  ", "foo\n bar \n", "  x", " ", " \n", "it's  '' 's", "\n\n x\n  y"]
    for some in (texts, [t for t in texts if "  " not in (t or "")]):
        for block in (50, 1 << 20):
            coder = TextCoder(tokenizer(), 2, limit=100)
            batch = pa.record_batch([pa.array(range(len(some))), pa.array(some)], names=["doc_id", "text"])
            out = [i for _, ids, n in coder.coded([batch], block) for i in np.split(ids, np.cumsum(n)[:-1])]
            assert [i.tolist() for i in out] == plain_ids(some)


@pytest.mark.parametrize("size", [8, 1024])
def test_pieces_lie_gapless_in_few_sequences(docs, rows, size):
    from tubehouse.llm.sequence_packing import pack_documents

    got, want = pack_documents(docs, tokenizer(), size).collect(), []
    for (i, _, _), ids in zip(rows, plain_ids([t for _, t, _ in rows])):
        cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
        want += [(i, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    key = lambda r: (r[0] is None, *(x or 0 for x in r))
    assert sorted((tuple(r[:5]) for r in got), key=key) == sorted(want, key=key)
    held = defaultdict(list)
    for r in got:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= size
    assert len(held) <= 1.05 * sum(r.length for r in got) / size + 1
    assert pack_documents(docs.where("false"), tokenizer(), size).count() == 0


@pytest.mark.parametrize("hot", [(700, 50_000), (300, 90_000), (1024, 9), (513, 3)])
def test_plan_places_every_piece_once(hot):
    from tubehouse.llm.sequence_packing import plan_sequences

    counts = np.bincount(np.random.default_rng(1).integers(1, 1025, 3000), minlength=1025)
    counts[hot[0]] += hot[1]
    plan, placed = plan_sequences(counts), np.zeros(1025, np.int64)
    np.add.at(placed, plan[:, 0], plan[:, 2])
    assert (placed == counts).all()
    sequences = int((plan[:, 3] + plan[:, 2]).max())
    alone = int(counts[513:].sum())  # no two of these fit together
    assert sequences <= 1.15 * max(alone, counts @ np.arange(1025) / 1024) + 1


# -------------------------------------------------------------- ranked search


def plain_ranks(docs, items, k):
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    held = [(i, Counter(TERM.findall(fold(t)))) for i, t in docs]
    n, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df, wanted = Counter(t for _, c in held for t in c), defaultdict(set)
    for item, t in items:
        wanted[item].update(TERM.findall(fold(t)))
    for item, terms in wanted.items():
        scores = []
        for i, c in held:
            norm = 50 + 50 * c.total() * n // total
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t in terms if c[t])
            if s > 0:
                scores.append((-s, i is not None, i or 0, i))
        yield from ((item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("k,at_once", [(5, 4), (50, 5000)])
def test_ranks_match_brute_force(spark, k, at_once):
    from tubehouse.llm.ranked_search import rank_documents

    r, common = random.Random(3), [f"w{i}" for i in range(9)]
    docs = [(i, " ".join(r.choice(common) if r.random() < 0.8 else f"Rare{r.randrange(60)}" for _ in range(r.randrange(1, 90)))) for i in range(400)]
    docs += [(500 + i, "w1, w2; rare7") for i in range(70)] + [(None, "w1 rare7"), (7, None), (8, ""), (9, "?!"), (600, "É rare3-" * 3000)]
    items = [(i, " ".join([*r.sample(common, 6), f"rare{r.randrange(60)}", "é"])) for i in range(12)] + [(3, "w1 rare8"), (None, "rare9"), (50, None), (51, "unseen"), (52, "w1 W1 w1")]
    given = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score long").repartition(5)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank long")
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    got = sorted(map(tuple, rank_documents(given, asked, k, at_once).collect()), key=key)
    assert got == sorted(plain_ranks(docs, items, k), key=key)
    assert rank_documents(given.where("false"), asked).count() == rank_documents(given, asked.where("false")).count() == 0


def test_pair_bounds_hold_and_are_tighter(spark):
    from tubehouse.llm.ranked_search import Block

    r = np.random.default_rng(5)
    has = r.random((300, 12)) < 0.4
    has[:, 1] = ~has[:, 0]  # two terms that never meet
    term, place = np.nonzero(has.T)
    arrays = (np.arange(300), r.integers(5, 400, 300), term.astype(np.int32), place.astype(np.int32), r.integers(1, 9, len(term)).astype(np.int32))
    block = Block(arrays, r.integers(1, 3000, 12), 300, 60_000, frequent=8)
    scores = np.zeros((12, 300), np.int64)
    scores[term, place] = block.scores
    for terms in (list(range(12)), [0, 1], [5, 3, 11, 9]):
        bounds = block.bounds(terms)
        assert all(scores[terms[:n]].sum(0).max() <= bounds[n] <= block.most[terms[:n]].sum() for n in range(1, len(terms) + 1))
    assert block.bounds([0, 1])[2] == max(block.most[:2])
