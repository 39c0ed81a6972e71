import hashlib
import re

from crosswalk.llm import secrets

BASE = (
    ("assign", re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)


def expected(text):
    found = []
    for place, (kind, pattern, group, least) in enumerate(BASE):
        found += [(m.start(), place, m.end(), kind) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return sorted(found)


# Made up for the test; none of these is a real credential.
ODD = [
    "token: token: abcdefgh", "PassWord='aB3$ secret = x1234567 api-key=1234567", "é😀 apikey:\"abcdef\" é token=a password=ghijkl",
    "AKIA123 AKIA" + "Z9" * 8 + "AKIAX", "f" * 23 + " " + "0a" * 12, "token=" + "ab" * 20 + "\nAKIA" + "A" * 16 + "=secret=" + "c" * 30,
    "", None, "secret:secret:secret", "x" * 400_000 + " password: hunter22 " * 300, "ſecret=abcdefg toKen=abcdefg",
]


def test_documents(spark, folder, texts):
    hits = 0
    for r in secrets.run_document_secrets(spark, folder).collect():
        line = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in expected(texts[r["doc_id"]]))
        counts = tuple(line.count(f"{kind}:") for kind, *_ in BASE)
        assert tuple(r)[1:] == (*counts, hashlib.sha256(line.encode()).hexdigest(), line)
        hits += bool(line)
    assert hits


def test_odd_texts_and_a_second_run_scans_only_new_ones(spark, frame, tmp_path):
    rows = [*enumerate(ODD), (1, ODD[1]), (None, ODD[2]), (None, ODD[2]), (99, ODD[5])]
    found = secrets.scan_secrets(frame(rows[:5]), str(tmp_path / "ledger")).collect()
    assert len(found) == 5
    before = spark.read.parquet(str(tmp_path / "ledger")).count()
    found = secrets.scan_secrets(frame(rows), str(tmp_path / "ledger")).collect()
    assert sorted((str(r["doc_id"]), str([tuple(s) for s in r["found"]])) for r in found) == sorted((str(i), str(expected(t))) for i, t in rows)
    assert before == 5 and spark.read.parquet(str(tmp_path / "ledger")).count() == len({t or "" for t in ODD})
    assert secrets.scan_secrets(frame([]), str(tmp_path / "ledger")).count() == 0
