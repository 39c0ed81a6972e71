import hashlib
import re
from collections import defaultdict

import pytest

from crosswalk.llm import exact


def expected(pairs):
    groups = defaultdict(list)
    for i, t in pairs:
        groups[re.sub(r"[ \t\n\x0b\x0c\r]+", " ", t or "")].append(i)
    out = []
    for t, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(t.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


ODD = [(5, None), (2, ""), (9, " "), (4, "a  b"), (3, "a\t\nb"), (8, "a b "), (8, "a b "), (7, "x" * 300_000), (6, "x" * 300_000), (None, "a b"), (None, "lone")]


@pytest.mark.parametrize("bucket_keys", [1, 10_000])
def test_odd_rows(frame, bucket_keys):
    found = exact.find_copies(frame(ODD), bucket_keys=bucket_keys)
    assert sorted(map(tuple, found.collect()), key=str) == expected(ODD)


def test_documents(spark, folder, texts):
    assert sorted(map(tuple, exact.run_exact_copies(spark, folder).collect()), key=str) == expected(texts.items())


def test_empty_table_and_drop(frame):
    assert exact.find_copies(frame([])).count() == 0
    kept = exact.drop_copies(frame(ODD)).collect()
    assert sorted(str(r["doc_id"]) for r in kept) == ["2", "3", "6", "8", "8", "9", "None", "None"]


def test_unequal_texts_with_one_key_stay_apart(frame, monkeypatch):
    monkeypatch.setattr(exact.F, "xxhash64", lambda *_: exact.F.lit(7).cast("long"))
    found = exact.find_copies(frame([(1, "a"), (2, "b"), (3, "a")])).collect()
    assert {(r["doc_id"], r["keep_id"]) for r in found} == {(1, 1), (2, 2), (3, 1)}


def test_full_buckets_split(spark):
    keys = spark.range(4000).selectExpr("xxhash64(id) key").persist()
    directory, bits = exact.build_directory(keys, 100)
    rows = keys.withColumn("prefix", exact.leading_bits("key", bits)).join(directory, "prefix")
    sizes = [r["count"] for r in rows.groupBy("depth", "bucket").count().collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 100 and len(sizes) >= 40
