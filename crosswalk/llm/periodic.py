"""Passages that repeat themselves: runs of words with a period, found by block convolution.

A run is a stretch of words in which words one period apart are the same, at least
three periods and 24 words long. Such stretches come from broken crawlers, templates
and models stuck in a loop.

Runs are searched at dyadic scales. For periods from ``B`` to ``2B`` the text is cut
into blocks of ``B`` words; a run of three periods holds at least one whole block
together with its copy one period later. Words are numbers, and the sum of squared
differences between a block and a stretch of equal length is zero just where they are
the same. A number-theoretic transform gives these sums for all distances at once, in
exact integer arithmetic modulo a prime. Each distance with sum zero seeds a run, which
is then extended word by word to both sides. The extension compares the words
themselves, so a sum that is zero only modulo the prime does no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosswalk.llm.common import add_columns, map_batches, split_words, text_slices, with_arrays

#: Shortest run in words and in periods.
MIN_WORDS, MIN_PERIODS = 24, 3
#: Words per block at the finest scale; with it every run of 24 words and a period under 16 holds a block and its copy.
FINEST = 8
#: A prime with roots of unity for all powers of two up to 2^27, and a generator of its roots. Products fit 64 bits.
PRIME, GENERATOR = 2013265921, 31
#: Numbers transformed, or compared while extending, at a time.
CELLS = 1 << 18
#: Bytes of text searched at a time; a longer text is searched whole.
SLICE_BYTES = 8_000_000

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
FIELDS = [T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())]


@lru_cache(maxsize=64)
def _powers(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root, out = pow(root, -1, PRIME) if inverse else root, np.ones(1, np.int64)
    while len(out) < size // 2:
        out = np.concatenate([out, out * pow(root, len(out), PRIME) % PRIME])
    return out


def _forward(rows: np.ndarray) -> np.ndarray:
    """Transform of each row; the frequencies come in bit-reversed order, which :func:`_backward` expects."""
    size = rows.shape[1]
    while size > 1:
        pair = rows.reshape(len(rows), -1, 2, size // 2)
        low, high = pair[:, :, 0], pair[:, :, 1]
        rows = np.stack([(low + high) % PRIME, (low - high) % PRIME * _powers(size, False) % PRIME], axis=2).reshape(len(rows), -1)
        size //= 2
    return rows


def _backward(rows: np.ndarray) -> np.ndarray:
    n, size = rows.shape[1], 2
    while size <= n:
        pair = rows.reshape(len(rows), -1, 2, size // 2)
        low, high = pair[:, :, 0], pair[:, :, 1] * _powers(size, True) % PRIME
        rows = np.stack([(low + high) % PRIME, (low - high) % PRIME], axis=2).reshape(len(rows), -1)
        size *= 2
    return rows * pow(n, -1, PRIME) % PRIME


def _squares(words: np.ndarray) -> np.ndarray:
    """Running sums of the squared numbers, each square taken modulo the prime."""
    return np.concatenate([[0], np.cumsum(words * words % PRIME)])


def block_matches(words: np.ndarray, squares: np.ndarray, blocks: np.ndarray, size: int, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """(block start, distance) wherever a block of ``size`` words recurs ``offset`` to ``offset + size - 1`` words later."""
    starts, distances = [], []
    inner, outer, last = np.arange(size), np.arange(2 * size), len(words) - 1
    for a in range(0, len(blocks), max(1, CELLS // (2 * size))):
        b = blocks[a : a + max(1, CELLS // (2 * size))]
        turned = np.zeros((len(b), 2 * size), np.int64)
        turned[:, -inner] = words[b[:, None] + inner]
        window = words[np.minimum(b[:, None] + offset + outer, last)]
        products = _backward(_forward(turned) * _forward(window) % PRIME)[:, :size]
        at = b[:, None] + offset + inner
        inside = at + size <= len(words)
        at = np.where(inside, at, 0)
        own = squares[b + size] - squares[b]
        apart = (own[:, None] + squares[at + size] - squares[at] - 2 * products) % PRIME
        row, lag = np.nonzero((apart == 0) & inside)
        starts.append(b[row])
        distances.append(lag + offset)
    return (np.concatenate(starts), np.concatenate(distances)) if starts else (blocks[:0], blocks[:0])


def _agreeing(words: np.ndarray, i: np.ndarray, j: np.ndarray, step: int) -> np.ndarray:
    """For each pair of places, how many words in a row are the same from there on, forwards or backwards."""
    out, open_, width = np.zeros(len(i), np.int64), np.arange(len(i)), 16
    while len(open_):
        now = open_[: max(1, CELLS // width)]
        ahead = step * (out[now][:, None] + np.arange(width))
        p, q = i[now][:, None] + ahead, j[now][:, None] + ahead
        inside = (p >= 0) & (q < len(words))
        same = inside & (words[np.where(inside, p, 0)] == words[np.where(inside, q, 0)])
        full = same.all(axis=1)
        out[now] += np.where(full, width, same.argmin(axis=1))
        open_ = np.concatenate([open_[len(now) :], now[full]])
        width = min(2 * width, CELLS) if len(open_) * width < CELLS else width
    return out


def _next_gap(words: np.ndarray) -> np.ndarray:
    """Distance from each word to its next occurrence."""
    order = np.argsort(words, kind="stable")
    gap = np.full(len(words), len(words), np.int64)
    again = words[order[1:]] == words[order[:-1]]
    gap[order[:-1][again]] = (order[1:] - order[:-1])[again]
    return gap


def _outside(runs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which stretches no single run covers."""
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    reach = np.concatenate([[0], np.maximum.accumulate(runs[:, 1])])
    return reach[np.searchsorted(runs[:, 0], starts, side="right")] < ends


def _extended(words: np.ndarray, starts: np.ndarray, distances: np.ndarray, size: int) -> np.ndarray:
    """The runs that contain a block and its copy, as (start, end, period)."""
    order = np.lexsort((starts, distances))
    starts, distances = starts[order], distances[order]
    # Of neighbouring blocks with the same distance, the first is enough.
    first = np.ones(len(starts), bool)
    first[1:] = (np.diff(distances) != 0) | (np.diff(starts) != size)
    starts, distances = starts[first], distances[first]
    end = starts + distances + _agreeing(words, starts, starts + distances, 1)
    start = starts - _agreeing(words, starts - 1, starts - 1 + distances, -1)
    runs = np.stack([start, end, distances], axis=1)
    return np.unique(runs[end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * distances)], axis=0)


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """(start, end, period) of every run among numbered words, by start and period; no text has over ``longest`` words.

    Texts follow one another in ``words``, each ended by a number that occurs nowhere else.
    A seed inside a known run is passed over, as the run's period then divides its distance.
    """
    gap, squares = _next_gap(words), _squares(words)
    found = np.zeros((0, 3), np.int64)
    size, offset = FINEST, 0
    while MIN_PERIODS * max(offset, 1) <= longest:
        # A block can only recur in reach if each of its words does.
        whole = len(words) // size
        blocks = np.flatnonzero(gap[: whole * size].reshape(whole, size).max(axis=1, initial=0) < offset + size) * size
        blocks = blocks[_outside(found, blocks, blocks + offset + 2 * size)]
        starts, distances = block_matches(words, squares, blocks, size, offset)
        # Among the distances below the finest block some are multiples of others, so they go one by one.
        for part in [distances >= size] if offset else [distances == d for d in range(1, size)]:
            s, d = starts[part], distances[part]
            new = _outside(found, s, s + d + size)
            found = np.concatenate([found, _extended(words, s[new], d[new], size)])
        size, offset = (2 * size if offset else size), (2 * offset or size)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _search(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and the text without what its runs repeat."""
    words, starts = split_words(texts)
    codes = words.dictionary_encode()
    rows = np.arange(len(texts))
    of_word = np.repeat(rows, np.diff(starts))
    line = np.empty(len(words) + len(texts), np.int64)
    line[np.arange(len(words)) + of_word] = codes.indices.to_numpy()
    line[starts[1:] + rows] = len(codes.dictionary) + rows
    runs = find_runs(line, int(np.diff(starts).max(initial=0)))

    base = starts[:-1] + rows
    row = np.searchsorted(base, runs[:, 0], side="right") - 1
    change = np.zeros(len(line) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    keep = (np.cumsum(change[:-1]) == 0)[np.arange(len(words)) + of_word]
    kept = np.concatenate([[0], np.cumsum(keep)])[starts]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept, pa.int32()), words.filter(pa.array(keep))), " ")
    values = [runs[:, 0] - base[row], runs[:, 1] - runs[:, 0], runs[:, 2]]
    structs = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], names=RUN.names)
    per_row = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(texts)))])
    return pa.ListArray.from_arrays(pa.array(per_row, pa.int32()), structs), collapsed


def add_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """Add each text's ``runs`` (start and length in words, period) and ``collapsed``, the text with each run cut to one period.

    Runs come by start, then period. ``collapsed`` has single spaces between words. A word that
    several runs hold stays only if each of them keeps it. A null or empty text has no runs and an
    empty ``collapsed``. Existing columns of these names are replaced. Each text is searched whole.
    """
    df, schema = add_columns(df, FIELDS)
    at = df.columns.index(text)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, at, SLICE_BYTES):
                yield with_arrays(part, list(zip(("runs", "collapsed"), _search(part.column(at)))))

    return map_batches(df, search, schema)


def summarise_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of runs, its most repetitive run, and digests of all runs and of the collapsed text.

    The most repetitive run has the largest ratio of length to period, compared exactly; of equal
    ones the first counts.
    """
    found = add_runs(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))).drop("text")
    more = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    best = F.aggregate("runs", F.get("runs", F.lit(0)), more)
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.inline(F.array(F.struct(best.alias("best")))),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
