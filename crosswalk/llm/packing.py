"""Pack tokenised documents into as few fixed-length sequences as possible.

Only lengths matter for packing, and there are at most ``capacity`` different
ones. So Spark counts pieces by length, the plan is made from those counts alone
(its size does not depend on the number of documents), and Spark then puts the
documents into the planned places.

The plan follows the linear grouping scheme for bin packing:

1. Large lengths, sorted, are cut into groups of equal numbers of pieces, and each
   length is rounded up to the largest of its group. That leaves few sizes.
2. For those sizes a linear program over whole fillings of a sequence is solved by
   column generation, with a knapsack search for the next filling.
3. Actual pieces take the places of their group, which leaves them some room.
4. The small pieces go, longest first, into the sequence with the least room that
   still holds them, and new sequences are opened only when none does.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosswalk.llm.common import map_batches, numbered, read_documents, saved, with_arrays

CAPACITY = 2048
#: Lengths above this part of the capacity count as large.
LARGE = 1 / 3
#: Groups of large lengths. More of them waste less room by rounding and make the linear program larger.
GROUPS = 400
#: Words that a worker remembers with their ids; beyond it the memory starts afresh.
WORDS_KEPT = 1_000_000
#: Bytes of text that are tokenised together, besides a text that is longer itself.
TEXT_BYTES = 16_000_000


class WordEncoder:
    """Token ids of texts, encoding each different word once.

    The tokenizer never joins anything across white space, nor a letter with a
    full stop or comma that ends a word, so a text's ids are its words' ids in a
    row. A word of nothing but Latin letters is one unit to the tokenizer and goes
    to its model directly. Texts with a special token's string are encoded whole,
    and so are those with a capital before a combining mark: the tokenizer composes
    characters before it lowers them, and some marks compose with small letters only.
    """

    SPECIAL = "<|endoftext|>"
    _LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
    _END = f"([{_LETTERS}])([.,])([ \\n])"
    _WHOLE = r"<\||[A-Z]\p{M}"

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.special = self.tokenizer.token_to_id(self.SPECIAL)
        self.known: dict[str, bytes] = {}
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}

    def _learn(self, words: list[str]) -> None:
        plain = re.compile(f"[{self._LETTERS}]+").fullmatch
        tokenize, other = self.tokenizer.model.tokenize, []
        for w in words:
            if plain(w):
                self.known[w] = b"".join(t.id.to_bytes(4, "little") for t in tokenize(w.lower().translate(self.byte_letters)))
            else:
                other.append(w)
        for a in range(0, len(other), 1000):
            part = other[a : a + 1000]
            ids = np.array(self.tokenizer.encode(self.SPECIAL.join(part), add_special_tokens=False).ids, "<u4")
            each = np.split(ids, np.flatnonzero(ids == self.special))
            self.known.update(zip(part, (x[i > 0 :].tobytes() for i, x in enumerate(each))))

    def encode(self, texts: pa.Array) -> list[memoryview]:
        """The ids of each text as little-endian unsigned 32-bit numbers; null is empty."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, self._WHOLE).to_numpy(zero_copy_only=False)
        other = pc.if_else(pa.array(whole), "", texts)
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.ascii_lower(other), self._END, r"\1 \2\3"))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        self._learn([w for w in words if w not in self.known])
        ids = pa.array([self.known[w] for w in words], pa.binary()).take(coded.indices)
        _, ends, data = ids.buffers()
        at = np.frombuffer(ends, np.int32)[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])] if len(ids) else np.zeros(len(texts) + 1, int)
        data = memoryview(data or b"")
        found = [data[a:b] for a, b in zip(at[:-1], at[1:])]
        for i in np.flatnonzero(whole):
            found[i] = memoryview(np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, "<u4").tobytes())
        return found


_ENCODERS: dict[str, WordEncoder] = {}


def cut_into_pieces(df: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Tokenise every text, add ``end_id``, and cut what is longer than ``capacity``.

    Returns a row per piece: ``key``, ``piece`` (from 0), ``start`` (ids before
    it), ``length`` and ``ids_crc32``. A null or empty text is one piece that holds
    just ``end_id``.
    """
    docs = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = docs.schema["key"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _ENCODERS:
            _ENCODERS[tokenizer] = WordEncoder(tokenizer)
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()
            parts = np.flatnonzero(np.diff(np.cumsum(size) // TEXT_BYTES)) + 1
            for a, b in zip([0, *parts], [*parts, batch.num_rows]):
                yield measured(batch.slice(a, b - a))

    def measured(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, piece, start, length, crc = [], [], [], [], []
        for i, ids in enumerate(_ENCODERS[tokenizer].encode(batch.column(1))):
            n = len(ids) // 4 + 1
            for p, a in enumerate(range(0, n, capacity)):
                own = zlib.crc32(ids[4 * a : 4 * (a + capacity)])
                last = a + capacity >= n
                row.append(i), piece.append(p), start.append(a), length.append(n - a if last else capacity), crc.append(zlib.crc32(end, own) if last else own)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
            names=["key", "piece", "start", "length", "ids_crc32"],
        )

    return map_batches(docs, pieces, f"key {key_type}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("key", key)


def _best_filling(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The filling of one sequence with the highest total worth (knapsack, one layer per piece)."""
    best, layers = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        longer, last = best.copy(), np.full(capacity + 1, -1)
        for k, (s, w) in enumerate(zip(sizes, worth)):
            better = best[: capacity + 1 - s] + w > longer[s:] + 1e-12
            longer[s:][better] = best[: capacity + 1 - s][better] + w
            last[s:][better] = k
        layers.append(last)
        best = longer
    filling, room = np.zeros(len(sizes)), capacity
    for last in reversed(layers):
        if last[room] >= 0:
            filling[last[room]] += 1
            room -= sizes[last[room]]
    return filling, float(best[capacity])


def _fillings(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> Iterator[tuple[np.ndarray, int]]:
    """How often to use which filling (pieces of each size): the linear program's solution, rounded down."""
    use = np.diag(capacity // sizes).astype(float)
    for _ in range(40 * len(sizes)):
        column, value = _best_filling(sizes, np.linalg.solve(use.T, np.ones(len(sizes))), capacity)
        if value <= 1 + 1e-6:
            break
        amount, step = np.linalg.solve(use, counts), np.linalg.solve(use, column)
        ratio = np.full(len(sizes), np.inf)
        np.divide(amount, step, out=ratio, where=step > 1e-9)
        use[:, int(ratio.argmin())] = column
    for column, times in zip(use.T, np.floor(np.linalg.solve(use, counts) + 1e-9)):
        if times > 0:
            yield column.astype(int), int(times)


class _Plan:
    """Places handed out so far, and the sequences that still have room."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left, self.capacity = dict(counts), capacity
        self.given: dict[int, int] = defaultdict(int)
        self.rows: list[tuple[int, int, int, int, int, int]] = []
        self.rooms: list[int] = []
        self.open: dict[int, list[tuple[int, int]]] = {}
        self.sequences = 0

    def place(self, length: int, n: int, per: int, sequence: int, offset: int) -> None:
        self.rows.append((length, self.given[length], n, per, sequence, offset))
        self.given[length] += n
        self.left[length] -= n

    def keep(self, room: int, sequence: int, n: int) -> None:
        if room and n:
            if room not in self.open:
                insort(self.rooms, room)
                self.open[room] = []
            self.open[room].append((sequence, n))

    def best_fit(self, length: int) -> None:
        """Place all that is left of one length where it leaves the least room."""
        while n := self.left[length]:
            i = bisect_left(self.rooms, length)
            if i < len(self.rooms):
                room = self.rooms[i]
                sequence, width = self.open[room].pop()
                if not self.open[room]:
                    del self.open[room], self.rooms[i]
            else:
                room, sequence, width = self.capacity, self.sequences, -(-n // (self.capacity // length))
                self.sequences += width
            per = room // length
            full = min(width, n // per)
            if full:
                self.place(length, full * per, per, sequence, self.capacity - room)
                self.keep(room - per * length, sequence, full)
            if full < width and (rest := min(self.left[length], per)):
                self.place(length, rest, rest, sequence + full, self.capacity - room)
                self.keep(room - rest * length, sequence + full, 1)
                full += 1
            self.keep(room, sequence + full, width - full)


def _take(queue: deque[list[int]], n: int) -> deque[list[int]]:
    """The first ``n`` pieces of a queue of [length, pieces]."""
    taken: deque[list[int]] = deque()
    while n and queue:
        length, there = queue[0]
        taken.append([length, min(n, there)])
        n -= taken[-1][1]
        queue[0][1] -= taken[-1][1]
        if not queue[0][1]:
            queue.popleft()
    return taken


def plan_places(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length, none longer than ``capacity``.

    Of each length, pieces number ``first`` to ``first + n - 1`` fill sequences
    from ``sequence`` on, ``per`` of them in each, beginning at ``offset``.
    """
    plan = _Plan(counts, capacity)
    large = deque([x, counts[x]] for x in sorted(counts, reverse=True) if x > capacity * LARGE and counts[x])
    total = sum(n for _, n in large)
    groups: dict[int, deque[list[int]]] = defaultdict(deque)
    for g in range(GROUPS):
        members = _take(large, (g + 1) * total // GROUPS - g * total // GROUPS)
        if members:
            groups[members[0][0]].extend(members)
    sizes = np.array(sorted(groups, reverse=True), dtype=int)
    held = np.array([sum(n for _, n in groups[s]) for s in sizes])
    for filling, times in _fillings(sizes, held, capacity) if groups else ():
        slots = [_take(groups[s], times) for s, k in zip(sizes, filling) for _ in range(k)]
        while times:
            same = min(slot[0][1] for slot in slots)  # so many sequences get the same lengths
            offset = 0
            for slot in slots:
                [[length, _]] = _take(slot, same)
                plan.place(length, same, 1, plan.sequences, offset)
                offset += length
            plan.keep(capacity - offset, plan.sequences, same)
            plan.sequences += same
            times -= same
    for length in sorted(plan.left, reverse=True):
        plan.best_fit(length)
    return pd.DataFrame(plan.rows, columns=["length", "first", "n", "per", "sequence", "offset"])


def pack(pieces: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, by its ``length`` (1 to ``capacity``).

    The pieces of a sequence lie one after the other from offset 0. Which piece of
    a length gets which place follows a hash of ``order`` and then ``order``.
    """
    pieces = saved(pieces)
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    shared = pieces.sparkSession.sparkContext.broadcast(plan_places(counts, capacity).sort_values(["length", "first"]))
    rows = numbered(pieces, ["length"], list(order), "_number")
    kept = [c for c in rows.columns if c != "_number"]
    schema = T.StructType([*[rows.schema[c] for c in kept], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        lengths, first = plan.length.to_numpy(), plan["first"].to_numpy()
        from_row = np.searchsorted(lengths, np.arange(capacity + 2))
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("_number").to_numpy()
            at = np.empty(len(length), np.int64)
            for x in np.unique(length):
                own = length == x
                at[own] = from_row[x] + np.searchsorted(first[from_row[x] : from_row[x + 1]], number[own], side="right") - 1
            row = plan.iloc[at]
            into, place = np.divmod(number - row["first"].to_numpy(), row.per.to_numpy())
            known = pa.RecordBatch.from_arrays([batch.column(c) for c in kept], names=kept)
            yield with_arrays(known, [("sequence_id", pa.array(row.sequence.to_numpy() + into)), ("offset", pa.array(row.offset.to_numpy() + place * length))])

    return map_batches(rows, place, schema)


def pack_documents(df: DataFrame, tokenizer: str | None = None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Pieces of all documents with their places, by the tokenizer file ``word_bpe_49k.json`` in TOKENIZER_DIR unless named."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(cut_into_pieces(df, tokenizer, text=text, key=key), order=(key, "piece"))


def run_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, folder, "doc_id", "text"))
