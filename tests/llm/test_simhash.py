import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from crosswalk.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(fps, distance=4):
    """Smallest id of each id's group, comparing all pairs."""
    root = {i: i for i in fps}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(fps), 2):
        if (fps[a] ^ fps[b]).bit_count() <= distance:
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return {i: find(i) for i in fps}


def test_documents(spark, folder, texts):
    found = {r["doc_id"]: r for r in simhash.run_near_copies(spark, folder).collect()}
    fps = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{f:016x}" for i, f in fps.items()}
    assert {i: r["component_id"] for i, r in found.items()} == components(fps)


@pytest.mark.parametrize("node_rows", [50, 20_000])
def test_dense_groups_of_near_fingerprints(spark, monkeypatch, node_rows):
    monkeypatch.setattr(simhash, "NODE_ROWS", node_rows)
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64) * np.uint64(2)
    values = set()
    for c in centres:
        for _ in range(60):
            flips = rng.choice(64, rng.integers(0, 7), replace=False)
            values.add(int(c) ^ sum(1 << int(f) for f in flips))
    fps = dict(enumerate(sorted(values)))
    frame = spark.createDataFrame([(i, int(np.uint64(f).view(np.int64))) for i, f in fps.items()], "id long, fp long")
    links = simhash.link_fingerprints(frame).collect()
    found = simhash.connected_components(frame.select("id"), spark.createDataFrame(links, "src long, dst long"), "id").collect()
    assert {r["id"]: r["component"] for r in found} == components(fps)
    assert len(links) <= 15 * 16 * len(fps)


def test_odd_rows(frame):
    rows = [(3, None), (1, ""), (2, " \n"), (5, "One two"), (4, "one TWO"), (7, "w " * 200_000), (7, "w " * 200_000), (None, "one two"), (None, "alone here now")]
    found = simhash.group_near_copies(frame(rows)).collect()
    assert len(found) == len(rows)
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(3, 1), (1, 1), (2, 1), (5, 4), (4, 4), (7, 7), (None, 4), (None, None)}
    assert simhash.group_near_copies(frame([])).count() == 0
    assert sorted(str(r["doc_id"]) for r in simhash.drop_near_copies(frame(rows)).collect()) == ["1", "4", "7", "7", "None", "None"]
