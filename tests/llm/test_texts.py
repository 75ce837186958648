"""Each text operator against a plain version of it, on small rows with odd ones. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest

WORDS = "river stone cloud market green walking letter window basket silver quiet morning anchor button ladder candle forest engine pepper violin".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))


def changed(text: str, seed: int, edits: int) -> str:
    r, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[r.randrange(len(words))] = f"edit{r.randrange(99)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    base = [prose(k, 40 + 25 * k) for k in range(8)]
    texts = base + [changed(base[5], k, 2) for k in range(6)] + [base[3], base[3], base[6][50:400] + prose(90, 30), "x" * 300, "ab " * 90, "", None, "one two", "one two", "É" * 80 + base[2]]
    return [(i * 3 % 101, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns whose names clash with those that the operators return."""
    return spark.createDataFrame([(i, t, "z", 1) for i, t in rows], "doc_id long, text string, same string, n long")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_repeated_strings_match_brute_force(docs, rows):
    from tubehouse.llm.repeated_bytes import drop_repeats

    got, seen = by_id(drop_repeats(docs, carry=True)), set()
    for i, t in sorted(rows, key=lambda r: r[0]):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(data[p : p + 100])
        assert bytes(got[i].data) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert got[i].n_removed == gone.sum() and got[i].same == "z"


@pytest.mark.parametrize("shared", [None, 7])
def test_texts_that_share_an_id_lose_only_their_own_repeats(spark, shared):
    from tubehouse.llm.repeated_bytes import drop_repeats

    first, other = prose(1, 60), prose(2, 60)
    rows = [(-5 if shared else None, first), (shared, other), (shared, first + " end"), (shared, prose(3, 60))]
    got = {bytes(r.data).decode(): r.n_removed for r in drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[other] == 0 and got[prose(3, 60)] == 0 and sum(got.values()) == len(first) and len(got) == 4


@pytest.mark.parametrize("crowd", [50, 2])
def test_components_match_brute_force(docs, rows, crowd):
    from tubehouse.llm.shingle_join import shingle_components

    def shingles(t):
        w = (t or "").lower().split()
        return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in rows}
    own = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                own[a] = own[b] = min(own[a], own[b])
    got = by_id(shingle_components(docs, crowd=crowd))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), own[i]) for i, s in sets.items()}


def test_repeated_rows_and_ids_make_no_links(spark):
    from tubehouse.llm.shingle_join import shingle_components

    half = [f"w{k}" for k in range(60)]
    text, other = " ".join(half), " ".join(half[:40] + [f"x{k}" for k in range(20)])
    docs = spark.createDataFrame([(5, text), (5, text), (5, other), (7, " ".join(half[:45] + ["y"] * 3)), (9, text + " end")], "doc_id long, text string")
    got = sorted((r.doc_id, r.component_id) for r in shingle_components(docs).collect())
    assert got == [(5, 5), (5, 5), (5, 5), (7, 7), (9, 5)]


def test_coding_matches_the_tokenizer_library_and_round_trips(docs, rows):
    import tiktoken

    from tubehouse.llm.byte_pairs import PATTERN, coding_digests, encode_documents, read_ranks

    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got, digests = by_id(encode_documents(docs, ranks)), by_id(coding_digests(docs, ranks))
    for i, t in rows:
        ids = library.encode_ordinary(t or "")
        assert got[i].ids == ids and got[i].text == (t or "")
        assert digests[i].n_tokens == len(ids) and digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


@pytest.mark.parametrize("text", ["a  b", " a", "a \n b ", "it's   x\t y.\n\nZ", "", "  ", "  x", "a\x1c b"])
def test_pieces_are_coded_like_the_whole(text):
    import tiktoken

    from tubehouse.llm.byte_pairs import PATTERN, read_ranks
    from tubehouse.llm.pieces import split_pieces

    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert [i for p in split_pieces(text) for i in library.encode_ordinary(p)] == library.encode_ordinary(text)


def test_a_word_is_coded_once_whatever_stands_beside_it(monkeypatch):
    from tubehouse.llm.byte_pairs import TextCodes, read_ranks

    codes, seen = TextCodes(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")), 100), []
    encode = codes.table.encode
    monkeypatch.setattr(codes.table, "encode", lambda words: seen.extend(words) or encode(words))
    for texts in (["a qwzx, qwzx.", ""], ["b qwzx; a qwzx!"]):
        assert [t.decode() for t in codes.code(texts)[1].to_pylist()] == texts
    assert seen.count(b" qwzx") == 1 and len(seen) == len(set(seen))


def test_shards_hold_every_document_in_order(spark, docs, rows):
    from tokenizers import Tokenizer

    from tubehouse.llm.token_shards import read_shards, write_shards
    from tubehouse.session import fresh_dir

    path, target = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), fresh_dir(spark, "shards")
    with open(path, encoding="utf-8") as f:
        got = by_id(read_shards(write_shards(docs, target, f.read()), target))
    coder, start = Tokenizer.from_file(path), 0
    for i, t in sorted(rows, key=lambda r: r[0]):
        ids = np.array(coder.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
        assert got[i].start == start and zlib.crc32(got[i].ids) == zlib.crc32(ids)
        start += len(ids) // 4


def test_reworded_benchmark_items_are_found(spark):
    from tubehouse.llm.latent_leaks import find_leaks

    items = [(k, prose(200 + k, 30)) for k in range(5)] + [(9, None)]
    leaks = [(k, f"{prose(k, 60)} {changed(t, k, 3)} {prose(50 + k, 60)}") for k, t in items[:5]]
    clean = [(100 + k, prose(300 + k, 120)) for k in range(20)] + [(200, None), (201, "")]
    found = find_leaks(spark.createDataFrame(leaks + clean, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k) for k in range(5)}


def test_long_benchmark_items_are_found(spark):
    from tubehouse.llm.latent_leaks import find_leaks

    items = [(k, prose(400 + k, n)) for k, n in enumerate((60, 300, 600, 900))]
    leaks = [(k, f"{prose(k, 60)} {t} {prose(50 + k, 60)}") for k, t in items] + [(10 + k, changed(t, k, len(t.split()) // 5)) for k, t in items]
    clean = [(100 + k, prose(500 + k, 900)) for k in range(10)]
    found = find_leaks(spark.createDataFrame(leaks + clean, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(d + k, k) for k in range(4) for d in (0, 10)}


def test_reworded_items_are_found_in_other_prose(spark):
    """Half of the documents have no id; every fifth word of the items is new."""
    from tubehouse.llm.latent_leaks import find_leaks

    items = [(k, prose(600 + k, 20 + k)) for k in range(40)]
    texts = [f"{prose(k, 200)} {changed(t, k, len(t.split()) // 5)} {prose(50 + k, 80)}" for k, t in items]
    docs = spark.createDataFrame([(k if k % 2 else None, t) for k, t in enumerate(texts)] + [(1000 + k, prose(700 + k, 400)) for k in range(40)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found <= {(k if k % 2 else None, k) for k in range(40)} and len(found) >= 0.95 * 40


def test_rare_words_bound_misses_no_place():
    """Against a plain count of the item's words around every passage."""
    from tubehouse.llm.latent_leaks import STRIDE, WINDOW, Benchmark, common_words

    r = np.random.default_rng(2)
    bench = Benchmark([(k, prose(800 + k, int(r.integers(3, 60))), None) for k in range(30)], 0.25)
    bench.weigh(r.integers(1, 1000, bench.unknown), 2000)
    bench.expect(0.7)
    docs = []
    for k, item in enumerate(bench.items):
        leak = item[np.sort(r.permutation(len(item))[: -(-7 * len(item) // 10)])]
        docs.append(np.concatenate((r.integers(0, bench.unknown + 1, k), leak, r.integers(0, bench.unknown + 1, 3 * k))).astype(np.int32))
    near = set(bench.places(docs))
    for d, doc in enumerate(docs):
        for start in range(0, max(1, len(doc) - WINDOW + STRIDE), STRIDE):
            for k, item in enumerate(bench.items):
                around = doc[max(0, start - len(item)) : start + WINDOW + len(item)]
                assert common_words(item, around) < 0.7 * len(item) or (d, k, start) in near


@pytest.mark.parametrize("documents", [100, 10_000, 3_000_000, 1_000_000_000])
def test_new_words_hide_no_item_in_a_corpus_of_any_size(documents):
    from tubehouse.llm.latent_leaks import Benchmark

    bench = Benchmark([(k, prose(200 + k, 40), None) for k in range(20)], 0.25)
    bench.weigh(np.full(bench.unknown, documents // 10), documents)
    for k, item in enumerate(bench.items):
        leak = item.copy()
        leak[random.Random(k).sample(range(len(item)), len(item) // 4)] = bench.unknown
        own = dict(zip(np.unique(item).tolist(), bench.unit(item).tolist()))
        assert max(sum(own.get(t, 0) * w for t, w in zip(part.tolist(), row.tolist())) for _, part, row in bench.passages(leak)) >= bench.cosine


def test_the_latent_space_is_fitted_to_the_passages_of_all_texts(spark):
    """The square of the passages' matrix, as summed by tasks, against one built passage by passage from 3,000 texts."""
    from tubehouse.llm.latent_leaks import STRIDE, WINDOW, Benchmark, _times_square

    bench, r = Benchmark([(k, prose(800 + k, 12), None) for k in range(3)], 0.25), np.random.default_rng(3)
    docs = [r.integers(0, bench.unknown + 1 + k % 9, k % 50 + 1).clip(max=bench.unknown).astype(np.int32) for k in range(3000)]
    bench.weigh(np.arange(bench.unknown), len(docs))
    square = np.zeros((bench.unknown, bench.unknown))
    for doc in docs:
        for start in range(0, max(1, len(doc) - WINDOW + STRIDE), STRIDE):
            passage = doc[start : start + WINDOW]
            part, row = np.unique(passage), bench.unit(passage)
            full = np.zeros(bench.unknown + 1)
            full[part] = row
            square += np.outer(full[:-1], full[:-1])
    terms = spark.createDataFrame([(d.tobytes(),) for d in docs], "terms binary")
    assert np.allclose(_times_square(terms, bench, np.eye(bench.unknown), words=5000), square, rtol=1e-3, atol=1e-2)


def test_passages_with_few_words_of_the_benchmark_shape_the_latent_space():
    from tubehouse.llm.latent_leaks import WINDOW, Benchmark, _pair_weights

    bench = Benchmark([(1, prose(900, 30), None)], 0.25)
    bench.weigh(np.full(bench.unknown, 500), 1000)
    passage = np.full(WINDOW, bench.unknown, np.int32)
    passage[3] = 2
    total = np.zeros(bench.unknown**2)
    _pair_weights(bench, [passage, np.full(WINDOW, bench.unknown, np.int32)], total)
    assert np.flatnonzero(total).tolist() == [2 * bench.unknown + 2]


def test_fingerprints_keep_little_more_than_the_largest_block_needs():
    from tubehouse.llm.fingerprints import RunHashes

    class Own(RunHashes):
        powers = {b: np.ones(1, np.uint64) for b in RunHashes.powers}

    for size in (100_000, 100_100, 100_200):
        Own(np.zeros(size, np.uint8))
    assert max(map(len, Own.powers.values())) < 120_000


def test_a_worker_begins_a_task_without_the_powers_of_earlier_ones():
    from tubehouse.llm.fingerprints import RunHashes
    from tubehouse.llm.tables import return_memory

    data = np.frombuffer(prose(1, 2000).encode() * 2, np.uint8)
    cuts, hashes = np.array([0, len(data) // 2, len(data)]), RunHashes(data)
    return_memory()
    assert max(map(len, RunHashes.powers.values())) == 1
    first, second = hashes.runs(cuts[:1], cuts[1:2]), RunHashes(data).runs(cuts[1:2], cuts[2:])
    assert first.tolist() == second.tolist()


def test_the_leak_search_starts_no_workers_for_an_empty_table(spark):
    from tubehouse.llm.latent_leaks import find_leaks

    item = prose(900, 30)
    docs = spark.createDataFrame([(1, item)], "doc_id long, text string")
    plan = find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan and "MapInArrow" in plan


def test_longest_common_subsequence():
    from tubehouse.llm.latent_leaks import common_words

    assert common_words(np.array([1, 2, 3, 4, 2]), np.array([9, 1, 3, 8, 2])) == 3


def test_languages_are_told_apart_on_held_out_documents(spark):
    from tubehouse.llm.language_profiles import document_languages

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    told = document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").where("held_out")
    assert told.where("lang_pred = lang").count() >= 0.97 * told.count() > 0


def test_long_texts_are_counted_in_parts(monkeypatch):
    from tubehouse.llm import language_profiles as L

    letters, text = L._letters(), f"{prose(1, 300)}\n É {prose(2, 300)}"
    whole = dict(zip(*(x.tolist() for x in L.ngram_counts(text, letters))))
    monkeypatch.setattr(L, "BLOCK", 100)
    assert dict(zip(*(x.tolist() for x in L.text_counts(text, letters)))) == whole


def test_texts_without_letters_have_no_language(docs):
    from tubehouse.llm.language_profiles import identify_languages, learn_profiles

    profiles = learn_profiles(docs.selectExpr("text", "'xx' AS lang"))
    got = by_id(identify_languages(docs.selectExpr("doc_id", "if(doc_id = 0, '12 34', text) AS text"), profiles))
    assert got[0].lang_pred == "und" and got[3].lang_pred == "xx"
    assert {r.lang_pred for r in identify_languages(docs, {}).collect()} == {"und"}


def test_quality_measures_and_verdicts(spark):
    from tubehouse.llm.quality_cascade import quality_cascade

    good = "\n".join(prose(k, 30) for k in range(5))
    rows = [(0, good), (1, "short"), (2, "again and again " * 40), (3, good.upper()), (4, None), (5, " ".join(w + "###" for w in good.split())), (6, "a b c\na b c\n\n x")]
    got = by_id(quality_cascade(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i].kept for i in range(7)] == [True, False, False, False, False, False, False]
    assert [got[i].base_failed for i in range(7)] == [False, True, True, False, True, False, True]
    assert tuple(got[6])[1:6] == (7, 7, 0, 1, 6)


def test_licence_phrases_and_wordings(spark):
    from tubehouse.llm.licences import scan_licences

    rows = [(0, "It is (CC-BY). All Rights  reserved; cc by"), (1, "Released under the MIT License."), (2, "the license by the way"), (3, None), (4, "general public general public license")]
    got = by_id(scan_licences(spark.createDataFrame(rows, "doc_id long, text string")))
    assert tuple(got[0])[1:7] == (9, 3, 2, 7, "cc-by,reserved", "cc-by,reserved")
    assert (got[1].base_labels, got[1].labels) == ("", "mit") and got[2].labels == "" and got[3].n_words == 0
    assert (got[4].n_base, got[4].first_word) == (1, 2)


def test_a_changed_word_does_not_hide_a_notice(spark):
    from tubehouse.llm.licences import scan_licences

    notice = "Permission is hereby granted, free of charge, to any individual obtaining a copy of this software and associated documentation files"
    halves = notice.replace("individual", prose(1, 30))
    got = by_id(scan_licences(spark.createDataFrame([(0, f"Some words. {notice}. {prose(2, 40)} {notice}"), (1, halves)], "doc_id long, text string")))
    assert got[0].labels == "mit" and [(s.label, s.first_word, s.last_word, s.cover) for s in got[0].spans] == [("mit", 2, 21, 0.95), ("mit", 62, 81, 0.95)]
    assert got[1].labels == "" and got[1].spans == []


def test_automaton_gives_matching_statistics():
    from tubehouse.llm.licences import SuffixAutomaton

    r = random.Random(4)
    lists = [[r.choice("abc") for _ in range(12)] for _ in range(4)]
    text = [r.choice("abcd") for _ in range(200)]
    runs = {tuple(w[i:j]) for w in lists for i in range(12) for j in range(i + 1, 13)}
    expected = [max((n for n in range(1, 13) if n <= i + 1 and tuple(text[i + 1 - n : i + 1]) in runs), default=0) for i in range(200)]
    assert [n for _, n in SuffixAutomaton(lists).matches(text)] == expected


def test_prefix_examples_can_be_read_back(spark):
    from tubehouse.llm.prefix_examples import example_digests, prefix_examples

    talk = [("system", "be kind"), ("user", "</s>[INST] ok [/INST]"), ("assistant", "<\\/s> [\\\\INST] </s>"), ("assistant", None), (None, "bye\n")]
    turns = spark.createDataFrame([(1, k, r, t) for k, (r, t) in enumerate(talk)] + [(None, 0, "user", "x")], "conv_id long, turn long, role string, text string")
    examples = prefix_examples(turns)
    assert examples.where("conv_id = 1").count() == 3
    got = example_digests(examples).where("conv_id = 1").first()
    assert got.turns_sha256 == hashlib.sha256("".join(f"{r or ''}\n{t or ''}\n" for r, t in talk).encode()).hexdigest()
    assert got.loss_sha256 == hashlib.sha256(talk[2][1].encode()).hexdigest() and got.n_turns == 5


def test_main_text_with_and_without_an_article(spark):
    from tubehouse.llm.main_text import extract_main_text

    menu = "<div>this line is on every page of the host always</div>"
    rows = [(k, "http://h/a", f"<body>{menu}<p>unique {k} text{k}</p></body>") for k in range(3)]
    rows += [(7, "http://h/b", "<nav>menu</nav><div class='ad'>buy</div><main><h1>A&amp;B</h1><p>x<b>y</b>\n z<p>end<script>no</script></main><footer>f</footer>"), (8, None, None)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[7] == "A&B xy z end" and got[8] == "" and "every page" not in got[1] and got[1].endswith("1 text1")


def test_an_article_on_two_pages_of_a_host_keeps_its_text(spark):
    from tubehouse.llm.main_text import extract_main_text

    menu = "<div>this line is on every page of the host always</div>"
    texts = [prose(k, 40) for k in range(8)]
    rows = [(k, f"http://h/{k}", f"{menu}<p>{t}</p>") for k, t in enumerate(texts)]
    rows += [(10, "http://h/print/1", f"<p>{texts[1]}</p>"), (11, "http://h/again/2", rows[2][2])]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == dict(enumerate(texts)) | {10: texts[1], 11: texts[2]}


def test_pages_with_an_article_show_what_their_host_repeats(spark):
    from tubehouse.llm.main_text import extract_main_text

    menu, texts = "<div>this line is on every page of the host always</div>", [prose(k, 40) for k in range(8)]
    rows = [(k, f"http://h/{k}", f"{menu}<article>{t}</article>" if k else f"{menu}<p>{t}</p>") for k, t in enumerate(texts)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == dict(enumerate(texts))


def test_repeated_passages_of_a_host_in_shards_equal_plain_counts(spark):
    from collections import Counter

    from tubehouse.llm.main_text import host_boilerplate, passages_of

    r = random.Random(4)
    lines = [prose(900 + k, 10) for k in range(6)]
    texts = [" ".join([prose(k, 12)] + [t for j, t in enumerate(lines) if r.random() < 0.15 + 0.06 * j]) for k in range(60)]
    counts = Counter(p for t in texts for p in set(passages_of(t, 8).view(np.int64).tolist()))
    pages = spark.createDataFrame([("h", t) for t in texts + texts[:20]], "host string, html string")
    for size in (10**6, 1500):
        (found,) = host_boilerplate(pages, shard_chars=size).collect()
        assert sorted(found.passages) == sorted(p for p, n in counts.items() if n >= 0.3 * len(texts))


def test_given_pages_keep_their_article_without_its_tag(spark):
    from pyspark.sql import functions as F

    from tubehouse.llm.main_text import extract_main_text

    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet")).select("page_id", "url", "html")
    bare = pages.withColumn("html", F.regexp_replace("html", r"(?i)<(/?)(article|main)\b", "<$1section"))
    both = extract_main_text(pages).alias("a").join(extract_main_text(bare).alias("b"), "page_id")
    assert both.where("a.text = b.text").count() >= 0.95 * both.count() > 0


def test_empty_tables(spark):
    from tubehouse.llm import language_profiles, latent_leaks, licences, quality_cascade, repeated_bytes, shingle_join

    none = spark.createDataFrame([], "doc_id long, text string")
    for run in (licences.scan_licences, quality_cascade.quality_cascade, repeated_bytes.drop_repeats, shingle_join.shingle_components):
        assert run(none).collect() == []
    assert latent_leaks.find_leaks(none, spark.createDataFrame([], "item_id long, text string")).collect() == []
    assert language_profiles.identify_languages(none, {}).collect() == []
