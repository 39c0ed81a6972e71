"""Benchmark decontamination: find test questions and answers inside documents.

Every benchmark item is cut into windows of consecutive words. All windows go
into one Aho-Corasick automaton, which reads each document once and reports
every occurrence, whatever the number of windows. Texts are normalised word by
word, so an occurrence leads back to word numbers and from there to offsets in
the original text.

The benchmark is copied to every executor. Its size is measured first: items
are dealt into blocks of at most ``BLOCK_BYTES``, each with its own automaton,
and the blocks read the documents one after the other in the same task.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosswalk.llm.common import add_columns, map_batches, read_documents, with_arrays

#: Consecutive words of an item that count as a leak; a shorter item counts as a whole.
WINDOW_WORDS = 10
#: Most bytes of benchmark text in one automaton.
BLOCK_BYTES = 8_000_000

#: A-Z to a-z; other ASCII characters that are neither letter nor digit to a space; all else unchanged.
_WORD_BYTES = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class WindowScanner:
    """The automaton over all windows of some items, and what it finds in a text."""

    def __init__(self, items: list[tuple[int, str]], window_words: int = WINDOW_WORDS):
        owners: dict[tuple[bytes, ...], set[int]] = defaultdict(set)
        for item, text in items:
            words = words_of(text)
            for i in range(max(1, len(words) - window_words + 1) if words else 0):
                owners[tuple(words[i : i + window_words])].add(item)
        self.automaton = ahocorasick.Automaton()
        for window, found_in in owners.items():
            self.automaton.add_word(self._line(list(window)), (len(window), sorted(found_in)))
        if owners:
            self.automaton.make_automaton()

    @staticmethod
    def _line(words: list[bytes]) -> str:
        """Words with a space on either side of each, one character per byte."""
        return f" {b' '.join(words).decode('latin-1')} "

    def scan(self, words: list[bytes]) -> tuple[set[int], np.ndarray]:
        """Items with a window in the text, and for every word whether a window covers it."""
        items: set[int] = set()
        edges = np.zeros(len(words) + 1, np.int64)
        if words and len(self.automaton):
            line = self._line(words)
            spaces = None
            for end, (n, found) in self.automaton.iter(line):
                if spaces is None:
                    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
                last = int(np.searchsorted(spaces, end))
                edges[last - n] += 1
                edges[last] -= 1
                items.update(found)
        return items, np.cumsum(edges)[:-1] > 0


def _spans(text: str, hit: np.ndarray) -> list[tuple[int, int]]:
    """Runs of hit words as offsets in the original text, in characters, end exclusive."""
    change = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
    at = [m.span() for m in _WORD.finditer(text)]
    return [(at[a][0], at[b - 1][1]) for a, b in zip(change[::2], change[1::2])]


def find_leaks(df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", window_words: int = WINDOW_WORDS) -> DataFrame:
    """Add to every row what its text shares with the benchmark.

    ``n_words`` and ``n_hit`` count words and words inside an occurring window,
    ``item_ids`` lists the items with an occurring window in ascending order,
    ``leaks`` has the runs of hit words as character offsets (``start``, ``end``)
    in the original text. A null or empty text has no words. Items with a null
    id or no word are left out; an item that appears twice counts once. Columns
    that already have one of the names are replaced.
    """
    known = benchmark.select(F.col(item).cast("long").alias("item"), F.col(f"{text}").alias("text")).where("item is not null and text is not null")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    shared = []
    for b in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).collect()
        shared.append(df.sparkSession.sparkContext.broadcast([(r["item"], r["text"]) for r in rows]))
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    df, schema = add_columns(
        df,
        [
            T.StructField("n_words", T.LongType()),
            T.StructField("n_hit", T.LongType()),
            T.StructField("item_ids", T.ArrayType(T.LongType())),
            T.StructField("leaks", T.ArrayType(span)),
        ],
    )
    at = df.columns.index(text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanners = [WindowScanner(s.value, window_words) for s in shared]
        for batch in batches:
            n_words, n_hit, item_ids, leaks = [], [], [], []
            for value in batch.column(at):
                text = value.as_py()
                words = words_of(text)
                items: set[int] = set()
                hit = np.zeros(len(words), bool)
                for scanner in scanners:
                    found, covered = scanner.scan(words)
                    if found:
                        items |= found
                        hit |= covered
                n_words.append(len(words))
                n_hit.append(int(hit.sum()) if items else 0)
                item_ids.append(sorted(items))
                leaks.append([{"start": a, "end": b} for a, b in _spans(text, hit)] if items else [])
            yield with_arrays(
                batch,
                [
                    ("n_words", pa.array(n_words, pa.int64())),
                    ("n_hit", pa.array(n_hit, pa.int64())),
                    ("item_ids", pa.array(item_ids, pa.list_(pa.int64()))),
                    ("leaks", pa.array(leaks, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))),
                ],
            )

    return map_batches(df, scan, schema)


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document appears in the benchmark, and a digest of the items it contains."""
    found = find_leaks(read_documents(spark, folder, "doc_id", "text"), read_benchmark(spark, folder))
    ids = F.array_sort(F.col("item_ids").cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
