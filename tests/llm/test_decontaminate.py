import hashlib
import re

import pytest

from crosswalk.llm import decontaminate


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window=10):
    doc, hit, found = words(text), set(), set()
    for item, wanted in items:
        w = words(wanted)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            piece = w[i : i + window]
            for a in (a for a, first in enumerate(doc) if first == piece[0] and doc[a : a + len(piece)] == piece):
                hit.update(range(a, a + len(piece)))
                found.add(item)
    return len(doc), len(hit), found


def test_documents(spark, folder, texts):
    items = [(r["item_id"], r["text"]) for r in decontaminate.read_benchmark(spark, folder).collect()]
    found = {r["doc_id"]: r for r in decontaminate.run_benchmark_leaks(spark, folder).collect()}
    leaks = 0
    for i, t in texts.items():
        n, hit, ids = expected(t, items)
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        assert tuple(found[i])[1:] == (n, hit, len(ids), digest, hit > 0)
        leaks += hit > 0
    assert leaks


@pytest.mark.parametrize("block", [10, 8_000_000])
def test_odd_rows(spark, frame, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    items = [(1, "What is it?"), (1, "What is it?"), (2, None), (3, "..."), (None, "hello"), (10, "one two three four five six seven eight nine ten eleven"), (11, "é")]
    texts = [None, "", "say: WHAT -- is\n it, is it", "two three four five six seven eight nine ten ELEVEN! what is it", "é É" + " w" * 300_000]
    docs = list(enumerate(texts))
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = {r["doc_id"]: r for r in decontaminate.find_leaks(frame(docs), bench).collect()}
    for i, t in docs:
        n, hit, ids = expected(t, [x for x in items if x[0] is not None])
        assert (rows[i]["n_words"], rows[i]["n_hit"], set(rows[i]["item_ids"])) == (n, hit, ids)
    assert [texts[2][s["start"] : s["end"]] for s in rows[2]["leaks"]] == ["WHAT -- is\n it"]
    assert decontaminate.find_leaks(frame([]), bench).count() == 0
    assert all(r["n_hit"] == 0 for r in decontaminate.find_leaks(frame(docs), bench.limit(0)).collect())
