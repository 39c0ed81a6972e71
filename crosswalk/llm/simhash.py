"""Near-duplicate documents by SimHash, found through a hierarchical index in Gray order.

A document's 64-bit fingerprint has a bit for the majority of its shingles'
hashes. Documents whose fingerprints differ in few bits are near copies.

The index is a tree whose nodes hold bit patterns that all fingerprints below
them share, under a mask of the shared bits:

* Upper nodes. The 64 bits are cut into ``distance + 2`` blocks. Two fingerprints
  within the distance agree in at least two whole blocks, so each pair of blocks
  makes a mask, and the fingerprints with one masked pattern form an upper node.
  Spark deals upper nodes to tasks.
* Lower nodes. Inside an upper node, fingerprints are sorted by Gray rank, which
  puts those that share many bits next to each other. Every eight neighbours are
  factored into a node with the bits they share, up to a single root.

A search walks down pairs of nodes and adds up the differences of the bits that
become known at each level. As soon as a sum exceeds the distance, all pairs below
are skipped. What is left is exact. A node gives links that connect its matches,
not all matching pairs, so the output never grows with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosswalk.llm.common import add_columns, map_batches, read_documents, saved, with_arrays
from crosswalk.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
#: Fingerprints that one task compares at a time; an upper node with more is split into tiles of two parts each.
NODE_ROWS = 20_000
#: Children of a lower node, and pairs of nodes that are opened at a time.
FAN, PAIRS = 8, 1 << 14
#: Shingles whose bits are counted at a time.
CHUNK = 1 << 16

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without any word."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    shingles = zip(*[words[i:] for i in range(shingle_words)]) if len(words) >= shingle_words else [tuple(words)]
    hashes = np.array([digest(join(s), SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for a in range(0, len(hashes), CHUNK):
        ones += np.unpackbits(hashes[a : a + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(df: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fp``, the fingerprint as a signed 64-bit number; an existing column of that name is replaced."""
    df, schema = add_columns(df, [T.StructField("fp", T.LongType())])
    at = df.columns.index(text)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(at)], dtype=np.uint64)
            yield with_arrays(batch, [("fp", pa.array(found.view(np.int64)))])

    return map_batches(df, hashed, schema)


def gray_rank(bits: Column) -> Column:
    """Place of a 64-bit pattern in the Gray code sequence, as an unsigned number in a long."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def block_masks(distance: int) -> list[int]:
    """Masks over two of ``distance + 2`` blocks; fingerprints within the distance agree under at least one."""
    cuts = [round(i * 64 / (distance + 2)) for i in range(distance + 3)]
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


class Forest:
    """Which rows are known to be connected, as trees with the smallest row at the root."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def unite(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def link_within(fp: np.ndarray, group: np.ndarray, distance: int) -> np.ndarray:
    """For fingerprints sorted by group and Gray rank: the smallest row each is connected to inside its group."""
    every = np.uint64(0xFFFFFFFFFFFFFFFF)
    forest = Forest(len(fp))
    levels = [(fp, np.full(len(fp), every), None, None)]
    low, high, g = fp, fp, group
    while len(g) and (g[1:] == g[:-1]).any():
        new = np.concatenate([[True], g[1:] != g[:-1]])
        first = np.flatnonzero(new)
        place = np.arange(len(g)) - np.repeat(first, np.diff(np.append(first, len(g))))
        start = np.flatnonzero(place % FAN == 0)
        low, high, g = np.bitwise_and.reduceat(low, start), np.bitwise_or.reduceat(high, start), g[start]
        levels.append((low, ~(low ^ high), start, np.diff(np.append(start, len(place)))))
    roots = np.arange(len(g))
    todo = [(len(levels) - 1, roots, roots, np.zeros(len(roots), np.uint8), np.zeros(len(roots), np.uint64))]
    step = np.arange(FAN)
    while todo:
        at, a, b, apart, known = todo.pop()
        if at == 0:
            forest.unite(a, b)
            continue
        if len(a) > PAIRS:
            todo += [(at, a[i : i + PAIRS], b[i : i + PAIRS], apart[i : i + PAIRS], known[i : i + PAIRS]) for i in range(0, len(a), PAIRS)]
            continue
        _, _, start, size = levels[at]
        pattern, mask = levels[at - 1][:2]
        pair, i, j = np.nonzero((step[None, :, None] < size[a][:, None, None]) & (step[None, None, :] < size[b][:, None, None]))
        x, y = start[a][pair] + i, start[b][pair] + j
        once = x < y if at == 1 else x <= y
        pair, x, y = pair[once], x[once], y[once]
        both = mask[x] & mask[y]
        total = apart[pair] + np.bitwise_count((pattern[x] ^ pattern[y]) & both & ~known[pair])
        near = total <= distance
        todo.append((at - 1, x[near], y[near], total[near].astype(np.uint8), both[near]))
    return forest.root


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links among the rows of each node; nodes arrive sorted, and one may go on in the next batch."""

    def found(rows: pa.Table) -> pa.RecordBatch:
        fp = rows.column("fp").to_numpy().view(np.uint64)
        node = rows.column("node").to_numpy()
        root = link_within(fp, node, distance)
        linked = np.flatnonzero(root != np.arange(len(root)))
        ids = rows.column("id").combine_chunks()
        return pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(root[linked]))], names=["src", "dst"])

    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.concat_tables([t for t in (rest, pa.Table.from_batches([batch])) if t is not None])
        node = rows.column("node").to_numpy()
        whole = int(np.argmax(node == node[-1]))  # the last node may have more rows to come
        if whole:
            yield found(rows.slice(0, whole))
        rest = rows.slice(whole)
    if rest is not None:
        yield found(rest)


def link_fingerprints(fps: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``src``, ``dst``) that connect all ids whose fingerprints are within the distance, directly or through others.

    ``fps`` has a row for each different fingerprint: ``fp`` and a non-null ``id``.
    """
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in block_masks(distance)])
    rows = fps.select("id", "fp", F.posexplode(masks).alias("mask", "bits")).withColumn("node", F.xxhash64("mask", F.col("fp").bitwiseAND(F.col("bits"))))
    rows = rows.select("id", "fp", "node")
    sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    large = saved(sizes.where(F.col("n") > NODE_ROWS))
    if not large.isEmpty():
        parts = F.ceil(F.col("n") / NODE_ROWS).cast("int")
        own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
        split = rows.join(large.select("node", parts.alias("parts")), "node").withColumn("own", own)
        tiles = split.select("id", "fp", "node", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).where("own <> other")
        tiles = tiles.select("id", "fp", F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"))
        rows = rows.join(large.select("node"), "node", "left_anti").select("id", "fp", "node").unionByName(tiles)
    rows = rows.repartition("node").sortWithinPartitions("node", gray_rank(F.col("fp")))
    id_type = fps.schema["id"].dataType
    return map_batches(rows, lambda batches: _links(batches, distance), T.StructType([T.StructField("src", id_type), T.StructField("dst", id_type)]))


def group_near_copies(df: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """For every row: ``key``, ``fp`` and ``component_id``, the smallest key it is connected to by near fingerprints.

    Rows with one fingerprint are connected, so texts without any word (null,
    empty or only white space) form one group. A row with a null key gets the
    group of its fingerprint, or a null one if no row with a key has that
    fingerprint. Other columns are ignored.
    """
    rows = saved(add_fingerprints(df.select(F.col(key).alias("id"), F.col(text).alias("text")), "text", shingle_words).select("id", "fp"))
    fps = saved(rows.groupBy("fp").agg(F.min("id").alias("id")))
    named = fps.where("id is not null")
    groups = connected_components(named.select("id"), link_fingerprints(named, distance), "id")
    of_fp = fps.join(groups, "id", "left").select("fp", "component")
    return rows.join(of_fp, "fp").select(F.col("id").alias(key), "fp", F.col("component").alias("component_id"))


def drop_near_copies(df: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows with the smallest key of each group, with all their columns; rows without a group stay."""
    groups = group_near_copies(df, text, key, shingle_words, distance)
    gone = groups.where(F.col("component_id") < F.col(key)).select(F.col(key).alias("_gone"))
    return df.join(gone, F.col(key) == F.col("_gone"), "left_anti")


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    groups = group_near_copies(read_documents(spark, folder, "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
