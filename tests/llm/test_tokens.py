import os

import pytest

from crosswalk.llm import tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def length():
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=MODEL)
    return lambda text: len(model.encode(text or ""))


def test_documents(spark, folder, texts, length):
    for r in tokens.run_token_counts(spark, folder).collect():
        n = length(texts[r["doc_id"]])
        assert tuple(r)[1:] == (len(texts[r["doc_id"]].encode()), n, n > 4096)


def test_odd_texts_and_cache(spark, frame, length, tmp_path):
    cache = str(tmp_path / "counts")
    rows = [(1, None), (2, ""), (3, "<s> a </s>\n\tb"), (3, "<s> a </s>\n\tb"), (None, "é 漢字"), (None, "é 漢字"), (4, "wo rd" * 100_000)]
    for _ in range(2):
        found = tokens.count_tokens(frame(rows), MODEL, cache).collect()
        assert sorted((str(r["doc_id"]), r["n_tokens"]) for r in found) == sorted((str(i), length(t)) for i, t in rows)
        assert spark.read.parquet(cache).count() == 4
    assert tokens.count_tokens(frame([]), MODEL, cache).count() == 0
