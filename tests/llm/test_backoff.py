"""The backoff model against one written out in plain Python, its sums, and its gain on held-out documents."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crosswalk.llm import backoff

TEXTS = ["the cat sat on the mat", "the dog sat on the cat", "A cat\tand a DOG", "the the the", "", None, " \n ", "the cat sat", "É é ÉÉ the cat"]


def tokens(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


class Plain:
    """The same model with dictionaries."""

    def __init__(self, texts):
        self.words, self.pairs, self.after = Counter(), Counter(), defaultdict(set)
        for text in texts:
            before = "<"
            for t in tokens(text):
                self.words[t] += 1
                self.pairs[before, t] += 1
                self.after[before].add(t)
                before = t
        self.n = sum(self.words.values())
        self.word_values, self.pair_values = (backoff.good_turing(Counter(c.values())) for c in (self.words, self.pairs))

    @staticmethod
    def adjusted(n, values):
        return values[n - 1] if n <= 5 else n - (5 - values[4])

    def word(self, t):
        if t in self.words:
            return self.adjusted(self.words[t], self.word_values) / self.n
        return 1 - sum(self.adjusted(c, self.word_values) for c in self.words.values()) / self.n

    def next(self, before, t):
        followers = self.after.get(before)
        if followers is None:
            return self.word(t)
        total = sum(self.pairs[before, f] for f in followers)
        share = {f: self.adjusted(self.pairs[before, f], self.pair_values) / total for f in followers}
        return share[t] if t in share else (1 - sum(share.values())) / (1 - sum(self.word(f) for f in followers)) * self.word(t)

    def score(self, text):
        return sum(math.log10(self.next(b, t)) for b, t in zip(["<", *tokens(text)], tokens(text)))


def test_equals_the_written_out_model(frame):
    learned = Plain(TEXTS)
    asked = [*TEXTS, "the cat flew", "unseen words only", "dog mat on the " * 3_000]
    model = backoff.fit_backoff(frame(list(enumerate(TEXTS))))
    rows = {r["doc_id"]: r for r in backoff.score_texts(frame(list(enumerate(asked))), model).collect()}
    assert len(rows) == len(asked) and (model.tokens, model.types) == (learned.n, len(learned.words))
    for k, text in enumerate(asked):
        own = tokens(text)
        assert (rows[k]["n_tokens"], rows[k]["n_known"]) == (len(own), sum(t in learned.words for t in own))
        assert rows[k]["score"] == pytest.approx(learned.score(text), rel=1e-9)
        base = sum(math.log10((learned.words[t] + 1) / (learned.n + len(learned.words) + 1)) for t in own)
        assert rows[k]["base_score"] == pytest.approx(base, rel=1e-9)


def test_probabilities_of_what_comes_next_add_up_to_one():
    learned = Plain(TEXTS)
    for before in [*learned.after, "never seen"]:
        assert sum(learned.next(before, t) for t in [*learned.words, "anything else"]) == pytest.approx(1, abs=1e-12)


def test_nothing_to_learn_from_and_nothing_to_score(frame):
    model = backoff.fit_backoff(frame([]))
    row = backoff.score_texts(frame([(1, "some words"), (2, None)]), model).orderBy("doc_id").collect()
    assert [(r["n_tokens"], r["n_known"], r["score"], r["base_score"]) for r in row] == [(3, 0, 0, 0), (1, 0, 0, 0)]
    assert backoff.score_texts(frame([]), model).count() == 0


def test_held_out_documents_are_more_likely_than_by_single_words(spark, folder, texts):
    rows = backoff.run_text_scores(spark, folder)
    assert rows.count() == len(texts)
    assert {r["doc_id"] for r in rows.where("held_out").collect()} == {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    sums = rows.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > 0.9 * sums[1]


def test_different_words_have_different_hashes():
    words = [f"{a}{i}{b}" for i in range(20_000) for a, b in (("", ""), ("a", ""), ("", "a"), ("é", "b"))] + ["\0", "\0\0", "ab", "ba"]
    found = backoff._hashes(pa.array(words)) | np.uint64(2)
    assert len(np.unique(found)) == len(set(words))
    assert backoff._hashes(pa.array(words)[7:9]).tolist() == [backoff._hashes(pa.array([w]))[0] for w in words[7:9]]
