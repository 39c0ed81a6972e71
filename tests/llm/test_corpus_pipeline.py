import corpus_pipeline
from pyspark.sql import functions as F


def test_each_step_drops_only_what_it_should(spark, folder, texts):
    docs = corpus_pipeline.read_documents(spark, folder)
    left = [set(texts)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).persist()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r["doc_id"] for r in docs.select("doc_id").collect()})
        assert left[-1] <= left[-2]
    assert left[1] == left[0]  # all have letters
    assert len({" ".join(texts[i].split()) for i in left[1]}) == len(left[2])
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert {r["doc_id"] for r in packed.collect()} == left[-1]
    assert len(left[-1]) > 0.8 * len(texts)


def test_null_texts_go_first(spark, frame):
    odd = frame([(1, None), (2, "12"), (3, "the cat"), (None, "of it")]).selectExpr("*", "'en' lang")
    kept = corpus_pipeline.keep_known_languages(spark, odd, "").collect()
    assert {r["doc_id"] for r in kept} == {3, None}


def test_columns_of_any_name_stay_and_an_empty_table_passes(spark, folder):
    """Columns that the steps add themselves come through unchanged, and every step takes a table without rows."""
    docs = corpus_pipeline.read_documents(spark, folder).limit(300)
    own = ["score", "lang_pred", "n_words", "n_hit", "item_ids", "leaks", "fp", "key"]
    docs = docs.select("*", *[F.concat(F.lit(f"own {c} "), "doc_id").alias(c) for c in own])
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, empty = stage(spark, docs, folder), stage(spark, empty, folder)
        assert docs.columns == empty.columns and empty.count() == 0
    rows = docs.collect()
    assert rows and all(r[c] == f"own {c} {r['doc_id']}" for r in rows for c in own)
    assert corpus_pipeline.STAGES[-1][1](spark, empty, folder).count() == 0
