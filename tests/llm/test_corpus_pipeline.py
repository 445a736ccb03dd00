"""Pipeline stages over documents with repeated and missing ids; all texts are made up for the test."""

import os

import corpus_pipeline
from fillflow.llm import piece_sampling, queries

A, B, C = (" ".join(f"{name}{k}" for k in range(30)) for name in ("ash", "birch", "cedar"))
QUESTION = "how many red apples does the farmer bring to the old market in the morning"
DOCS = [(1, A), (1, A), (None, A), (2, B), (3, B), (3, C), (None, f"so {QUESTION} then"), (4, f"{C} more"), (4, "clean text")]


def rows_after(spark, stage, docs, folder=""):
    left = stage(spark, spark.createDataFrame(docs, "doc_id long, text string"), folder)
    assert left.columns == ["doc_id", "text"]
    return sorted(map(tuple, left.collect()), key=str)


def test_each_row_is_judged_by_its_own_text(spark, tmp_path):
    exact = [(1, A), (2, B), *DOCS[5:]]
    assert rows_after(spark, corpus_pipeline.keep_one_of_each_text, DOCS) == sorted(exact, key=str)
    near = [(1, A), (2, B), (3, C), DOCS[6], DOCS[8]]
    assert rows_after(spark, corpus_pipeline.keep_one_of_each_group, DOCS) == sorted(near, key=str)
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = DOCS[:6] + DOCS[7:]
    assert rows_after(spark, corpus_pipeline.drop_benchmark_items, DOCS, str(tmp_path)) == sorted(clean, key=str)


CLASHING = "doc_id long, text string, lang string, score double, _text string, _row int, row int, document string, pieces string, _key string"


def test_clashing_columns_and_missing_labels(spark):
    texts = [A, B, "12 34", None, "", C]
    rows = [(i, t, "und" if i == 1 else None, 0.5, "t", i, i, "d", "p", "k") for i, t in enumerate(texts)]
    for labels in (rows, [(*r[:2], None, *r[3:]) for r in rows]):
        docs = spark.createDataFrame(labels, CLASHING)
        left = corpus_pipeline.keep_known_languages(spark, docs, "")
        assert left.columns == docs.columns
        assert sorted(map(tuple, left.collect())) == [r for r in labels if r[1] in (A, B, C)]
        for stage in (corpus_pipeline.keep_one_of_each_text, corpus_pipeline.keep_one_of_each_group):
            assert sorted(map(tuple, stage(spark, left, "").collect())) == sorted(map(tuple, left.collect()))
        encoded = corpus_pipeline.add_token_ids(spark, left, "")
        assert encoded.columns == [*(c for c in docs.columns if c != "pieces"), "pieces"]
        vocabulary = queries.vocabulary()
        decoded = piece_sampling.decode(encoded.select("text", "pieces"), vocabulary).collect()
        assert len(decoded) == 3 and all(r.decoded == r.text for r in decoded)


def test_all_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = {r.doc_id: r for r in queries.table(spark, folder, "documents").collect()}
    left = corpus_pipeline.run(spark, folder).collect()
    assert 0 < len(left) < len(docs)
    assert all(tuple(r)[:-1] == tuple(docs[r.doc_id]) and r.pieces for r in left)
    assert len({"".join(r.text.split()) for r in left}) == len(left)
