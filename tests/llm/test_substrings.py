import hashlib

import numpy as np

from crosswalk.llm import substrings


def expected(pairs, length=50):
    """Spans to remove from each document, looking every string up."""
    first = {}
    raw = {i: (t or "").encode() for i, t in pairs}
    for i in sorted(raw):
        for a in range(len(raw[i]) - length + 1):
            first.setdefault(raw[i][a : a + length], i)
    out = {}
    for i, b in raw.items():
        gone = np.zeros(len(b) + 2, np.int8)
        for a in range(len(b) - length + 1):
            if first[b[a : a + length]] < i:
                gone[a + 1 : a + length + 1] = 1
        edge = np.flatnonzero(np.diff(gone))
        out[i] = [(int(x), int(y)) for x, y in zip(edge[::2], edge[1::2])]
    return out


def test_documents(spark, folder, texts):
    spans = expected(texts.items())
    for r in substrings.run_repeated_substrings(spark, folder).collect():
        raw, own = texts[r["doc_id"]].encode(), spans[r["doc_id"]]
        kept = b"".join(raw[a:b] for a, b in zip([0, *[b for _, b in own]], [*[a for a, _ in own], len(raw)]))
        assert tuple(r)[1:] == (len(raw), len(raw) - len(kept), len(own), hashlib.sha256(kept).hexdigest())


def test_long_texts_span_blocks(frame):
    rng = np.random.default_rng(4)
    long = bytes(rng.integers(97, 123, substrings.BLOCK + 3000, dtype=np.uint8)).decode()
    rows = [(1, long), (2, long[substrings.BLOCK - 200 : substrings.BLOCK + 300]), (3, "#" + long[-400:]), (4, long[:70])]
    found = {r["doc_id"]: [(s["start"], s["end"]) for s in r["removed"]] for r in substrings.remove_repeats(frame(rows)).collect()}
    assert found == {1: [], 2: [(0, 500)], 3: [(1, 401)], 4: [(0, 70)]}


def test_passages_cut_at_any_place(frame):
    rng = np.random.default_rng(3)
    letters = lambda n: "".join(rng.choice(list("abé \n"), n))
    base = letters(700)
    rows = [(9, base), (2, None), (3, ""), (4, base[100:149]), (5, base[100:150]), (6, "a" * 500), (7, "a" * 50), (8, "b" + "a" * 49)]
    for i in range(10, 40):
        a, n = rng.integers(0, 600), rng.integers(20, 200)
        rows.append((i, letters(30) + base[a : a + n] + letters(3) + base[a + n : a + n + 60]))
    found = {r["doc_id"]: [(s["start"], s["end"]) for s in r["removed"]] for r in substrings.remove_repeats(frame(rows)).collect()}
    assert found == expected(rows)


def test_rows_that_differ_in_the_middle_only(frame):
    table = lambda *cells: "".join("\0" * 16 + c * 9 for c in cells)
    rows = [(1, table(*"abcde")), (2, table(*"abxde")), (3, table(*"abcdefghijk")), (4, table(*"abcdeyghijk")), (5, table(*"abcdefghijk"))]
    found = {r["doc_id"]: [(s["start"], s["end"]) for s in r["removed"]] for r in substrings.remove_repeats(frame(rows)).collect()}
    assert found == expected(rows)
    assert found[2] == [(0, 66), (75, 125)]


def test_repeated_and_null_keys(frame):
    rows = [(1, "x" * 80), (1, "x" * 80), (None, "x" * 80), (2, "x" * 80), (2, "x" * 80)]
    found = substrings.remove_repeats(frame(rows)).collect()
    assert sorted((str(r["doc_id"]), len(r["kept"])) for r in found) == [("1", 80), ("1", 80), ("2", 0), ("2", 0), ("None", 80)]
    assert substrings.remove_repeats(frame([])).count() == 0
