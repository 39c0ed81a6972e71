import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from crosswalk.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def places(plan, capacity):
    """Every planned piece as (length, number) -> (sequence, offset)."""
    found = {}
    for length, first, n, per, sequence, offset in plan.itertuples(index=False):
        for i in range(n):
            assert (length, first + i) not in found
            found[length, first + i] = sequence + i // per, offset + i % per * length
    return found


def longest_first(counts, capacity=2048):
    """Sequences that best fit uses, longest piece first."""
    rooms = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            i = bisect_left(rooms, length)
            room = rooms.pop(i) if i < len(rooms) else capacity
            insort(rooms, room - length)
    return len(rooms)


@pytest.mark.parametrize("seed", range(8))
def test_plan_uses_every_piece_once_and_leaves_no_gap(seed):
    rng = np.random.default_rng(seed)
    counts = {int(x): int(n) for x, n in zip(rng.integers(1, 2049, rng.integers(1, 400)), rng.integers(1, 60, 400))}
    found = places(packing.plan_places(counts), 2048)
    assert set(found) == {(x, i) for x, n in counts.items() for i in range(n)}
    sequences = defaultdict(list)
    for (length, _), (sequence, offset) in found.items():
        sequences[sequence].append((offset, length))
    for parts in sequences.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and sum(parts[-1]) <= 2048
    assert len(sequences) <= longest_first(counts) * 1.005 + 1


def test_word_by_word_ids_equal_whole_text_ids(tokenizer, texts):
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = [  # made up for the test
        "", " \n", "It's DON'T I'll.", "a.b, c,d ... x., !!'s 's. 'S", "é. ñ, ≠ a̸.", "ΟΔΟΣ. İstanbul ß ﬁ x y, z.",
        "<|endoftext|> a<|startoftext|>b", "<|ENDOFTEXT|>", "漢字, かな. 123 4a5.", "tab\tx.\r\ny,\x0bz\x0c\x1c\x85w", "a\x00b. ﻿c", "ÀÉ. ÷× ªº. µ, ß. Ÿ, ŉ.", "  lead. ", "😀. x😀, ",
        "J\u030c H\u0331 T\u0308 W\u030a Y\u030a", "Al-H\u0331alil, j\u030c.", "J\u0323\u030c E\u0301 e\u0301",
    ]
    every = [*odd, None, *list(texts.values())[:300]]
    for text, ids in zip(every, encoder.encode(pa.array(every)), strict=True):
        assert bytes(ids) == np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes(), text[:80]


def test_documents(spark, folder, texts, tokenizer):
    rows = packing.run_packed_documents(spark, folder).collect()
    parts, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        parts[r["doc_id"]][r["piece"]] = r
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(parts) == set(texts)
    for i in list(texts)[::9]:
        ids = [*tokenizer.encode(texts[i], add_special_tokens=False).ids, 0]
        assert len(parts[i]) == -(-len(ids) // 2048)
        for p, r in parts[i].items():
            own = np.array(ids[2048 * p : 2048 * (p + 1)], "<u4")
            assert (r["start"], r["length"], r["ids_crc32"]) == (2048 * p, len(own), zlib.crc32(own.tobytes()))
    for members in sequences.values():
        members.sort()
        assert members[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(members, members[1:])) and sum(members[-1]) <= 2048
    assert len(sequences) <= sum(r["length"] for r in rows) / 2048 * 1.02 + 1


def test_odd_rows(frame):
    rows = packing.pack_documents(frame([(1, None), (1, None), (2, ""), (None, "a b"), (3, "w " * 5000)])).collect()
    assert sorted((str(r["doc_id"]), r["piece"], r["length"]) for r in rows) == [
        ("1", 0, 1), ("1", 0, 1), ("2", 0, 1), ("3", 0, 2048), ("3", 1, 2048), ("3", 2, 905), ("None", 0, 3),
    ]
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == 7
    assert packing.pack_documents(frame([])).count() == 0
