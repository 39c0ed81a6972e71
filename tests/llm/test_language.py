from pyspark.sql import functions as F

from crosswalk.llm import language


def test_held_out_accuracy(spark, folder):
    found = language.run_document_languages(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right, n = found.join(labels, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.98


def test_odd_texts(spark, folder, frame):
    filters = language.fit_languages(spark.read.parquet(f"{folder}/documents.parquet"))
    odd = frame([(1, None), (2, ""), (3, "12 34 !?"), (4, "the"), (5, "x"), (6, "the and of with " * 200_000), (6, "漢字"), (None, "the")])
    rows = language.identify_languages(odd, filters).collect()
    assert len(rows) == 8
    assert all(r["lang_pred"] == "und" and r["score"] == 0 for r in rows if r["doc_id"] in (1, 2, 3))
    assert {r["lang_pred"] for r in rows if r["doc_id"] in (4, 6, None) and "the" in r["text"]} == {"en"}
    assert all(0 <= r["score"] <= 1 and r["key"] is None for r in rows)
    assert language.identify_languages(odd.limit(0), filters).count() == 0


def test_without_labels(frame):
    odd = frame([(1, "some text"), (2, None)])
    filters = language.fit_languages(odd.withColumn("lang", F.lit(None).cast("string")))
    assert {r["lang_pred"] for r in language.identify_languages(odd, filters).collect()} == {"und"}


def test_counts_do_not_depend_on_block_size(monkeypatch):
    import numpy as np
    import pyarrow as pa

    table = np.random.default_rng(1).integers(0, 8, 1 << language.TABLE_BITS).astype(np.uint8)
    filters = language.LanguageFilters(["a", "b", "c"], table, np.zeros(3))
    texts = pa.array(["abc def", "", None, "x", "hello world again", "é" * 40])
    total, hits = filters.counts(texts)
    monkeypatch.setattr(language, "BLOCK", 5)
    small_total, small_hits = filters.counts(texts)
    assert (total == small_total).all() and (hits == small_hits).all()
    assert total[0] == 4 and total[3] == 0
