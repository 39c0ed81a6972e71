"""Remove text that an earlier document already has, down to any run of 50 bytes.

A byte goes if some 50-byte string over it also starts in a document with a smaller
id. The search works like the construction of a suffix array by prefix doubling:
positions are ranked by a short prefix, positions whose rank no other document has
are dropped, and the rest are ranked again by pairs of ranks at a growing offset,
until the prefixes are 50 bytes long. Three things keep it small:

* The first ranking looks at a sample. Every 50-byte window is represented by the
  16 bytes in it with the smallest hash, which are the same 16 bytes wherever the
  window occurs. Neighbouring windows mostly share them and form a run
  of at most 51 windows, so that its first and last window hold all its bytes.
* Runs whose 16 bytes occur in one document only are left out. A bit table
  (``Sieve``) tells which ones to look at again, so they never leave their task.
  Its size is bounded; when it is too full, more runs than needed are compared.
* Equal runs are merged before the shuffle, so a passage in very many documents
  stays small. Where all runs with the same 16 bytes are equal, as inside a copied
  passage, the first and last document that have them tell enough, and no bytes are
  sent. The last ranking pairs the ranks of 25 bytes at offset 25, inside the task
  that has all differing runs with the same 16 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.llm.common import map_batches, read_documents, saved, text_bytes

LENGTH = 50
SAMPLED = 16
#: Bytes of text handled at a time.
BLOCK = 1 << 21
#: Bits of a sieve for each of its keys, and the most a sieve has altogether (64 MB).
BITS_PER_KEY, SIEVE_BITS = 16, 29

_MIX = np.uint64(0x9E3779B97F4A7C15)


def ranks(raw: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit number for the ``length`` bytes at every position, equal for equal bytes."""
    n = len(raw) - length + 1
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(raw, 8)).view("<u8").ravel()
    out = np.zeros(n, np.uint64)
    for at in [*range(0, length - 8, 8), length - 8]:
        out = (out ^ words[at : at + n]) * _MIX
        out ^= out >> np.uint64(31)
    return out


class Sieve:
    """A bit table of 64-bit keys: it never denies a key it holds, and rarely confirms another."""

    def __init__(self, keys: DataFrame, key: str):
        n = max(1, keys.count())
        self.bits = int(min(SIEVE_BITS, max(10, np.ceil(np.log2(n * BITS_PER_KEY)))))
        slot = F.shiftrightunsigned(F.col(key), 64 - self.bits)
        word, bit = F.shiftright(slot, 6), F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
        rows = keys.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
        table = np.zeros(1 << (self.bits - 6), np.int64)
        table[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
        self.table = table.view(np.uint64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        slot = keys >> np.uint64(64 - self.bits)
        return (self.table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with the same 16 bytes, per block of text: the block, the run's start in it, its windows, its rank and its row."""
    raw, starts = text_bytes(texts)
    wide = LENGTH - SAMPLED + 1
    for a in range(0, max(0, len(raw) - LENGTH + 1), BLOCK):
        block = raw[a : a + BLOCK + LENGTH - 1]
        least, reach = ranks(block, SAMPLED), 1
        while reach * 2 <= wide:
            least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
        if reach < wide:
            least = np.minimum(least[: reach - wide], least[wide - reach :])
        least = least * _MIX  # the smallest hashes all begin with zeros, and a sieve goes by the first bits
        # Runs also end where a text does, and where the windows begin that reach beyond it.
        bounds = np.concatenate([starts, np.maximum(starts[1:] - LENGTH + 1, starts[:-1])]) - a
        change = np.concatenate([[True], least[1:] != least[:-1]])
        change[bounds[(bounds >= 0) & (bounds < len(least))]] = True
        first = np.flatnonzero(change)
        windows = np.diff(np.append(first, len(least)))
        row = np.searchsorted(starts, first + a, side="right") - 1
        keep = starts[row + 1] - (first + a) >= LENGTH
        first, windows, row = first[keep], windows[keep], row[keep]
        parts = -(-windows // (LENGTH + 1))
        before = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * (LENGTH + 1)
        first, windows, row = np.repeat(first, parts) + before, np.minimum(np.repeat(windows, parts) - before, LENGTH + 1), np.repeat(row, parts)
        yield block, first, windows, least[first], row, first + a - starts[row]


def _run_rank(block: np.ndarray, first: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """One number for a run's whole bytes: from its first and last window, which overlap or meet, and its length."""
    own = ranks(block, LENGTH)
    return ((own[first] * _MIX) ^ own[first + windows - 1]) * _MIX + windows.astype(np.uint64)


def _strings(block: np.ndarray, first: np.ndarray, size: np.ndarray) -> pa.Array:
    """The bytes of each run as a binary column."""
    ends = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(ends[-1]) + np.repeat(first - ends[:-1], size)
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(block[at])])


def _sampled_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ranks of the runs in each block of text, with the number of texts in the block that have them."""
    for batch in batches:
        for _, _, _, rank, row, _ in _runs(batch.column("text")):
            order = np.argsort(rank, kind="stable")  # rows stay in order within a rank
            rank, row = rank[order], row[order]
            new = np.flatnonzero(np.concatenate([[True], rank[1:] != rank[:-1]])) if len(rank) else order
            first = np.concatenate([[True], (rank[1:] != rank[:-1]) | (row[1:] != row[:-1])]) if len(rank) else order
            texts = np.add.reduceat(first.astype(np.int64), new) if len(rank) else order
            yield pa.RecordBatch.from_pydict({"rank": rank[new].view(np.int64), "texts": texts})


def _shared_runs(batches: Iterator[pa.RecordBatch], shared: Sieve, wanted: Sieve | None = None, texts: bool = False) -> Iterator[pa.RecordBatch]:
    """Runs whose rank ``shared`` holds.

    Without ``wanted``, each different run once with the smallest and largest id that
    has it, and its bytes if ``texts``; with it, every place of the runs it holds.
    """
    for batch in batches:
        ids = batch.column("id").to_numpy()
        for block, first, windows, rank, row, start in _runs(batch.column("text")):
            at = np.flatnonzero(shared.holds(rank))
            first, windows, rank, doc, start = first[at], windows[at], rank[at], ids[row[at]], start[at]
            run = (rank * _MIX) ^ _run_rank(block, first, windows) if len(at) else rank
            if wanted is not None:
                at = np.flatnonzero(wanted.holds(run))
                yield pa.RecordBatch.from_pydict({"run": run[at].view(np.int64), "id": doc[at], "start": start[at], "size": windows[at] + LENGTH - 1})
            elif len(at):
                order = np.lexsort((doc, run))
                new = np.flatnonzero(np.concatenate([[True], run[order][1:] != run[order][:-1]]))
                one, last = order[new], order[np.append(new[1:], len(order)) - 1]
                columns = {"rank": rank[one].view(np.int64), "run": run[one].view(np.int64), "low": doc[one], "high": doc[last]}
                yield pa.RecordBatch.from_pydict(columns | ({"text": _strings(block, first[one], windows[one] + LENGTH - 1)} if texts else {}))


def _earlier_windows(runs: pa.Table) -> pa.RecordBatch:
    """For different runs with all of their ranks' runs at hand: which windows also start in a smaller id than the run's smallest."""
    run, low, high = (runs.column(c).to_numpy() for c in ("run", "low", "high"))
    order = np.lexsort((low, run))
    new = np.flatnonzero(np.concatenate([[True], run[order][1:] != run[order][:-1]]))
    low, high, run = low[order[new]], np.maximum.reduceat(high[order], new), run[order[new]]
    raw, starts = text_bytes(runs.column("text").take(pa.array(order[new])).combine_chunks())
    half = LENGTH // 2
    rank = ranks(raw, half)
    windows = np.diff(starts) - LENGTH + 1
    begin = np.concatenate([[0], np.cumsum(windows)])
    owner = np.repeat(np.arange(len(run)), windows)
    place = np.arange(begin[-1]) - begin[:-1][owner]
    at = starts[:-1][owner] + place
    pair = np.lexsort((rank[at + half], rank[at]))  # positions in the order of their pairs of ranks
    a, b = rank[at][pair], rank[at + half][pair]
    same = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
    smallest = np.repeat(np.minimum.reduceat(low[owner][pair], same), np.diff(np.append(same, len(pair))))
    earlier = np.empty(len(pair), bool)
    earlier[pair] = smallest < low[owner][pair]
    apart = owner[1:] != owner[:-1]
    begins = np.flatnonzero(earlier & np.concatenate([[True], ~earlier[:-1] | apart]))
    stops = np.flatnonzero(earlier & np.concatenate([~earlier[1:] | apart, [True]]))
    spans = np.concatenate([[0], np.cumsum(np.bincount(owner[begins], minlength=len(run)))]).astype(np.int32)
    lists = [pa.ListArray.from_arrays(pa.array(spans), pa.array(x)) for x in (place[begins], place[stops] + LENGTH)]
    keep = pa.array((high > low) | (np.diff(spans) > 0))
    return pa.RecordBatch.from_arrays([pa.array(run), pa.array(low), *lists], names=["run", "low", "starts", "ends"]).filter(keep)


def _resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hand over runs sorted by rank, a few thousand at a time, without parting those of one rank."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        runs = pa.Table.from_batches(held)
        rank = runs.column("rank").to_numpy()
        whole = int(np.searchsorted(rank, rank[-1])) if len(rank) else 0
        if whole:
            yield _earlier_windows(runs.slice(0, whole))
            held = runs.slice(whole).to_batches()
    if held and (runs := pa.Table.from_batches(held)).num_rows:
        yield _earlier_windows(runs)


def find_repeats(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(``id``, ``start``, ``end``) in bytes for text that a row with a smaller key has too; spans may overlap."""
    docs = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    ranked = map_batches(docs, _sampled_ranks, "rank long, texts long").groupBy("rank").agg(F.sum("texts").alias("texts"))
    context = df.sparkSession.sparkContext
    shared = context.broadcast(Sieve(saved(ranked.where("texts > 1").select("rank")), "rank"))
    schema = "rank long, run long, low long, high long"
    runs = map_batches(docs, lambda b: _shared_runs(b, shared.value), schema).groupBy("rank")
    runs = runs.agg(F.min("run").alias("run"), F.max("run").alias("other"), F.min("low").alias("low"), F.max("high").alias("high"))
    runs = saved(runs.where("run != other or low < high"))
    none = F.array().cast("array<long>")
    alone = runs.where("run = other").select("run", "low", none.alias("starts"), none.alias("ends"))
    mixed = context.broadcast(Sieve(runs.where("run != other").select("rank"), "rank"))
    runs = map_batches(docs, lambda b: _shared_runs(b, mixed.value, texts=True), f"{schema}, text binary")
    runs = runs.repartition("rank").sortWithinPartitions("rank")
    found = saved(alone.unionByName(map_batches(runs, _resolved, "run long, low long, starts array<long>, ends array<long>")))
    wanted = context.broadcast(Sieve(found, "run"))
    places = map_batches(docs, lambda b: _shared_runs(b, shared.value, wanted.value), "run long, id long, start long, size long")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("starts"), F.col("size").alias("ends")))
    spans = F.when(F.col("id") > F.col("low"), whole).otherwise(F.arrays_zip("starts", "ends"))
    return places.join(found, "run").select("id", "start", F.explode(spans).alias("s")).select("id", (F.col("start") + F.col("s.starts")).alias("start"), (F.col("start") + F.col("s.ends")).alias("end"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, removed, kept = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            raw = (text.as_py() or "").encode("utf-8", "surrogatepass")
            merged: list[list[int]] = []
            for s in sorted(spans.as_py() or (), key=lambda s: s["start"]):
                if merged and s["start"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], s["end"])
                else:
                    merged.append([s["start"], s["end"]])
            size.append(len(raw))
            removed.append([{"start": a, "end": b} for a, b in merged])
            kept.append(b"".join(raw[a:b] for a, b in zip([0, *[b for _, b in merged]], [*[a for a, _ in merged], len(raw)])))
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(size, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())], names=["id", "n_bytes", "removed", "kept"])


def remove_repeats(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row: ``key``, ``n_bytes``, ``removed`` (spans in bytes, apart from each other) and ``kept``, the bytes that are left.

    ``key`` is an integer column that tells texts apart: rows which repeat it must
    repeat the text. A row with a null key keeps all its text and takes none from
    others. Null counts as an empty text. A cut may fall inside a character, so what
    is left is binary.
    """
    spans = find_repeats(df, text, key).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    docs = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return map_batches(docs.join(spans, "id", "left"), _cut, "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary").withColumnRenamed("id", key)


def run_repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the text that documents before it have."""
    found = remove_repeats(read_documents(spark, folder, "doc_id", "text"))
    lengths = F.transform("removed", lambda s: s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
