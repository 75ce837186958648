"""The corpus pipeline on rows without an id or with a shared one. All texts are made up for the test."""

from __future__ import annotations

from tests.llm.test_texts import changed, prose


def test_rows_without_an_own_id_are_documents_of_their_own(spark, tmp_path):
    import corpus_pipeline

    item = prose(900, 30)
    texts = [(None, prose(1, 90)), (None, changed(prose(1, 90), 1, 1)), (None, prose(2, 90)), (None, f"{prose(3, 40)} {item} {prose(4, 40)}")]
    texts += [(5, prose(5, 90)), (5, prose(5, 90)), (6, prose(6, 90)), (7, prose(7, 90)), (7, prose(6, 90))]
    spark.createDataFrame([(i, t, "en", len(t)) for i, t in texts], "doc_id long, text string, lang string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
    kept = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(i or 0 for i, _ in kept) == [0, 0, 5, 6, 7]
    assert {(None, prose(2, 90)), (5, prose(5, 90)), (6, prose(6, 90)), (7, prose(7, 90))} < set(kept)


def test_further_columns_pass_through_and_unlabelled_documents_stay(spark, tmp_path):
    import corpus_pipeline

    schema = "doc_id long, text string, lang string, n_chars long, given_id string, row string, data int, score double, row_no long"
    shared = prose(11, 60)
    for lang in ("en", None):
        folder = f"{tmp_path}/{lang}"
        texts = {1: f"{shared} {prose(12, 80)}", 2: f"{shared} {prose(13, 80)}", 3: prose(14, 90)}
        spark.createDataFrame([(i, t, lang, len(t), f"g{i}", f"r{i}", i, i / 2, 77) for i, t in texts.items()], schema).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(1, prose(901, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
            stage(spark, docs, folder).write.parquet(f"{folder}/{k}")
            docs = spark.read.parquet(f"{folder}/{k}")
        got = {r.doc_id: r for r in docs.collect()}
        assert {i: (r.given_id, r.row, r.data, r.score, r.lang) for i, r in got.items()} == {i: (f"g{i}", f"r{i}", i, i / 2, lang) for i in texts}
        assert got[1].text == texts[1] and got[3].text == texts[3] and shared not in got[2].text and got[2].n_chars == len(got[2].text)
        assert len({r.row_no for r in got.values()}) == 3


def test_empty_table_gives_no_rows(spark, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([], "doc_id long, text string, lang string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(902, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_benchmark_leaks_are_judged_by_the_passages_of_all_documents(spark, tmp_path, monkeypatch):
    from corpus_pipeline import drop_benchmark_leaks
    from tubehouse.llm import latent_leaks

    fit, fitted = latent_leaks.latent_terms, []
    monkeypatch.setattr(latent_leaks, "latent_terms", lambda terms, *rest: fitted.append(terms.count()) or fit(terms, *rest))
    item = " ".join(f"word{k}" for k in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.range(4500).selectExpr("id AS row_no", "id AS doc_id", f"IF(id = 7, '{item}', concat('word1 text ', id)) AS text")
    assert drop_benchmark_leaks(spark, docs, str(tmp_path)).count() == 4499 and fitted == [4500]
