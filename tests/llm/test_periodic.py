"""Periodic runs against a search of every period, on small made-up texts and on stored documents."""

import hashlib

import numpy as np
import pytest

from crosswalk.llm.periodic import PRIME, _backward, _forward, _search, add_runs, summarise_runs


def every_run(words):
    """(start, length, period) of all runs, trying every period."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1) if j == i else j + 1
    return sorted((i, n, q) for (i, n), q in found.items())


def collapse(words, runs):
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def made_up(rng):
    """Random words over a small alphabet, with stretches that repeat and sometimes break off by a changed word."""
    words = [str(x) for x in rng.integers(0, rng.choice([1, 2, 3, 30]), rng.integers(0, 40))]
    for _ in range(rng.integers(1, 5)):
        part = [str(x) for x in rng.integers(0, rng.choice([2, 3, 500]), rng.integers(1, 70))]
        words += (part * 8)[: int(len(part) * rng.uniform(1.5, 7))]
        if rng.random() < 0.3:
            words[rng.integers(0, len(words))] = "odd"
    return words


def test_transform_convolves():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, PRIME, (2, 3, 16))
    got = _backward(_forward(a) * _forward(b) % PRIME)
    want = [[sum(int(x[i]) * int(y[(k - i) % 16]) for i in range(16)) % PRIME for k in range(16)] for x, y in zip(a, b)]
    assert got.tolist() == want


def test_equals_a_search_of_every_period():
    import pyarrow as pa

    rng = np.random.default_rng(7)
    texts = [made_up(rng) for _ in range(300)]
    runs, collapsed = _search(pa.array([" ".join(t) for t in texts]))
    some = 0
    for words, got, short in zip(texts, runs.to_pylist(), collapsed.to_pylist()):
        want = every_run(words)
        assert [tuple(r.values()) for r in got] == want, words
        assert short == collapse(words, want)
        some += len(want)
    assert some > 300


def test_odd_rows(frame):
    long = "x y z " * 100_000
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "a" * 100_000), (5, "b " * 24), (5, "b " * 24), (6, "b " * 23), (7, long), (None, "c d " * 30)]
    got = {(r["doc_id"], r["text"]): r for r in add_runs(frame(rows)).collect()}
    runs = {k[0]: [tuple(x) for x in r["runs"]] for k, r in got.items()}
    assert runs == {1: [], 2: [], 3: [], 4: [], 5: [(0, 24, 1)], 6: [], 7: [(0, 300_000, 3)], None: [(0, 30, 1)]}
    assert got[7, long]["collapsed"] == "x y z" and got[1, None]["collapsed"] == "" and got[7, long]["score"] == "s"
    summary = summarise_runs(frame(rows))
    assert summary.count() == len(rows) and summarise_runs(frame([])).count() == 0
    one = summary.where("doc_id = 7").first()
    assert (one["n_runs"], one["start"], one["length"], one["period"], one["exponent_milli"]) == (1, 0, 300_000, 3, 100_000_000)
    assert one["runs_sha256"] == hashlib.sha256(b"0,300000,3\n").hexdigest()
    none = summary.where("doc_id = 1").first()
    assert none["start"] is None and none["runs_sha256"] == none["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("every", [50])
def test_stored_documents(texts, every):
    import pyarrow as pa

    chosen = [t or "" for i, t in sorted(texts.items()) if i % every == 0 and len(t or "") < 3_000]
    doubled = [f"{t} {t} {t}" for t in chosen]
    runs, _ = _search(pa.array(doubled))
    for text, got in zip(doubled, runs.to_pylist()):
        assert [tuple(r.values()) for r in got] == every_run(text.encode().split())
