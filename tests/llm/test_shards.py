import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from crosswalk.llm import shards


def test_documents(spark, folder, texts):
    slots = defaultdict(list)
    for r in shards.run_document_shards(spark, folder).collect():
        text = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(text) + 8, zlib.crc32(text), "key")
        assert r["grown_shard"] in (r["shard"], 24)
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 24


def test_rows_only_move_into_appended_shards(spark):
    counts = [1, 2, 3, 10, 24, 25, 500, 501]
    keys = spark.range(20_000).select("id", *[shards.shard_of(F.col("id"), n).alias(f"s{n}") for n in counts])
    rows = keys.collect()
    for few, many in zip(counts, counts[1:]):
        assert all(r[f"s{many}"] == r[f"s{few}"] or r[f"s{many}"] >= few for r in rows)
        sizes = Counter(r[f"s{many}"] for r in rows)
        assert len(sizes) == many and max(sizes.values()) < 20_000 / many + 6 * (20_000 / many) ** 0.5


def test_numbering_in_several_runs(spark, monkeypatch):
    monkeypatch.setattr("crosswalk.llm.common.ROWS_PER_RUN", 10)
    rows = spark.range(1000).select(F.when(F.col("id") > 300, F.lit("hot")).otherwise(F.lit(None)).alias("g"), "id")
    found = defaultdict(list)
    for r in shards.numbered(rows, ["g"], ["id"], "slot").collect():
        found[r["g"]].append(r["slot"])
    assert {g: sorted(s) == list(range(len(s))) for g, s in found.items()} == {"hot": True, None: True}


def test_odd_rows(frame, tmp_path):
    rows = [(1, None), (1, None), (2, ""), (None, "é"), (None, None)]
    found = shards.assign_shards(frame(rows), 2).collect()
    assert sorted((str(r["doc_id"]), r["size"]) for r in found) == [("1", 8), ("1", 8), ("2", 8), ("None", 8), ("None", 10)]
    assert len({(r["shard"], r["slot"]) for r in found}) == 5
    assert shards.assign_shards(frame([])).count() == 0
    shards.write_shards(frame(rows), str(tmp_path / "out"), 2)
    assert sum(len(list(p.glob("*.parquet"))) > 0 for p in (tmp_path / "out").glob("shard=*")) >= 1
