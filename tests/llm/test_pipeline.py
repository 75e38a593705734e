import corpus_pipeline
from tests.llm.rows import DOCUMENTS, documents, prose


def test_stages_take_effect(spark, tmp_path):
    passage, copied = prose(1, 60), prose(2, 200)
    texts = [copied, copied + " more", f"{prose(3, 30)} {passage}", f"{passage} {prose(4, 30)}", "?! 12", None, f"{prose(5, 20)} password=abcdefghijkl"]  # made-up credential
    docs = documents(spark, texts, ["xx"] * len(texts))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "packing":
            assert docs.columns == DOCUMENTS.names
            kept[name] = {r["doc_id"]: (r["text"], r["n_chars"]) for r in docs.collect()}
    assert set(kept["language"]) == {0, 1, 2, 3, 6}
    assert set(kept["near-duplicates"]) == {0, 2, 3, 6}
    assert kept["repeated-passages"][3] == (prose(4, 30), len(prose(4, 30)))
    assert kept["secrets"][6][0] == f"{prose(5, 20)} [secret]" and kept["secrets"][0][0] == copied
    assert {r["doc_id"] for r in docs.collect()} == {0, 2, 3, 6}


def test_run_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_missing_languages_are_filled_in(spark):
    letters = {"aa": "abcde", "bb": "vwxyz"}
    made = [(prose(i, 30).translate(str.maketrans("aeiou", letters[lang])), lang) for i in range(60) for lang in letters]
    labels = [lang if i % 4 else None for i, (_, lang) in enumerate(made)]
    docs = documents(spark, [text for text, _ in made] + ["?! 12", None], [*labels, "aa", None])
    got = corpus_pipeline.keep_known_languages(spark, docs, "").orderBy("doc_id").collect()
    assert [(r["doc_id"], r["lang"]) for r in got] == [(i, lang) for i, (_, lang) in enumerate(made)]


def test_cutting_passages_leaves_other_texts_as_they_are(spark):
    texts = [None, "", " a\t b \n", "\x00 é\r\n"]
    got = corpus_pipeline.cut_repeated_passages(spark, documents(spark, texts), "").orderBy("doc_id").collect()
    assert [(r["text"], r["n_chars"]) for r in got] == [(t, None if t is None else len(t)) for t in texts]
