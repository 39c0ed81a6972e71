"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Scores are integer inner products, so that they are the same on every machine and ties
are real ties. Anchors go through the cluster in blocks of a bounded size. Each task
reads its part of the candidates once per block, multiplies tile by tile, and keeps two
kinds of heaps:

* the best candidates with the anchor's own label, its positives;
* then, for each positive, the best candidates of other labels whose score lies in a
  window relative to the positive's.

Heaps of two tasks merge into one by keeping the best of both, so tasks exchange a few
rows per anchor however many candidates they have seen. Tiles are multiplied by
Strassen's recursion: seven products of half the size instead of eight, with sums and
differences in exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crosswalk.llm.common import map_batches, saved
from crosswalk.session import parallelism

#: Components are multiplied by this and rounded down to integers.
SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: Percent of the positive's score that a negative's must have: at least and at most.
WINDOW = (30, 90)
#: Bytes of anchor vectors that are sent to all tasks at a time.
BLOCK_BYTES = 16_000_000
#: Anchors and candidates of one tile.
TILE = (1024, 2048)
#: A product with a side of at most this many is not split further.
LEAF = 32
#: Doubles hold all integers below this, so smaller leaf products can use floating-point hardware and stay exact.
EXACT = 1 << 53


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two int64 matrices. Odd sides are padded with zeros. Raises OverflowError where 64 bits may not do."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if most >> 62:
        raise OverflowError("scores of these vectors do not fit 64 bits")
    if min(*a.shape, b.shape[1]) <= LEAF or 16 * most >> 62:
        return (a.astype(float) @ b.astype(float)).astype(np.int64) if most < EXACT else a @ b
    rows, columns = a.shape[0], b.shape[1]
    a = np.pad(a, [(0, n % 2) for n in a.shape])
    b = np.pad(b, [(0, n % 2) for n in b.shape])
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


class Heaps:
    """The ``size`` best (score, id) of each group: highest score first, then smallest id; a repeated entry counts once."""

    def __init__(self, groups: int, size: int):
        self.size = size
        self.group, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        #: Score that an entry needs to get into a group.
        self.least = np.full(groups, np.iinfo(np.int64).min)

    def merge(self, group: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        group, score, id_ = (np.concatenate(x) for x in ((self.group, group), (self.score, score), (self.id, id_)))
        order = np.lexsort((id_, -score, group))
        group, score, id_ = group[order], score[order], id_[order]
        new = np.ones(len(group), bool)
        new[1:] = (np.diff(group) != 0) | (np.diff(score) != 0) | (np.diff(id_) != 0)
        group, score, id_ = group[new], score[new], id_[new]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        self.group, self.score, self.id = (x[place < self.size] for x in (group, score, id_))
        self.least[group[place == self.size - 1]] = score[place == self.size - 1]


def _matrix(vectors: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows that can take part, and their vectors as integers, cut or padded with zeros to ``width`` (the longest if None)."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])[starts]
    rows = np.flatnonzero((np.diff(bad) == 0) & vectors.is_valid().to_numpy(zero_copy_only=False))
    width = int(lengths[rows].max(initial=0)) if width is None else width
    out = np.zeros((len(rows), width), np.int64)
    if len(flat) and len(rows) and width:
        at = starts[rows][:, None] + np.arange(width)
        inside = np.arange(width) < lengths[rows][:, None]
        scaled = np.floor(SCALE * np.where(inside, flat[np.minimum(at, len(flat) - 1)], 0.0))
        if np.abs(scaled).max() >= 2.0**62:
            raise OverflowError("components are too large for integer scores")
        out = scaled.astype(np.int64)
    return rows, out


class Block:
    """Anchors that all tasks score at a time: ids, labels and vectors, and later the scores of their positives."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks()
        column = lambda name: table[name].chunk(0) if table.num_rows else pa.array([], table.schema.field(name).type)
        rows, self.vectors = _matrix(column("vector"))
        self.ids = column("id").to_numpy()[rows]
        self.names = column("label").unique()
        self.labels = pc.index_in(column("label"), self.names).to_numpy(zero_copy_only=False)[rows]

    def tiles(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(first anchor, ids of candidates, which of them have each anchor's label, scores) for all tiles of a batch."""
        rows, vectors = _matrix(batch.column("vector"), self.vectors.shape[1])
        ids = batch.column("id").to_numpy()[rows]
        labels = pc.index_in(batch.column("label"), self.names).fill_null(-1).to_numpy(zero_copy_only=False)[rows]
        for b in range(0, len(ids), TILE[1]):
            part = slice(b, b + TILE[1])
            for a in range(0, len(self.ids), TILE[0]):
                mine = slice(a, a + TILE[0])
                yield a, ids[part], self.labels[mine, None] == labels[part], strassen(self.vectors[mine], vectors[part].T)


def _positives(block: Block, size: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(len(block.ids), size)
        for batch in batches:
            for a, ids, same, scores in block.tiles(batch):
                end = a + len(scores)
                row, column = np.nonzero(same & (scores >= heaps.least[a:end, None]) & (ids != block.ids[a:end, None]))
                heaps.merge(a + row, scores[row, column], ids[column])
        yield pa.RecordBatch.from_pydict({"anchor_id": block.ids[heaps.group], "positive_id": heaps.id, "positive_score": heaps.score})

    return search


def _negatives(block: Block, positives: pa.Table, size: int, window: tuple[int, int]):
    place = pc.index_in(positives["anchor_id"], pa.array(block.ids)).to_numpy()
    order = np.argsort(place, kind="stable")
    owner = place[order].astype(np.int64)
    positive, score = (positives[c].to_numpy()[order] for c in ("positive_id", "positive_score"))
    first, last = np.searchsorted(owner, np.arange(len(block.ids))), np.searchsorted(owner, np.arange(len(block.ids)), side="right")
    # Integer bounds of each positive's window.
    low, high = -(-window[0] * score // 100), window[1] * score // 100

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(len(owner), size)
        for batch in batches:
            for a, ids, same, scores in block.tiles(batch):
                for k in range(int((last - first)[a : a + len(scores)].max(initial=0))):
                    has = np.flatnonzero(first[a : a + len(scores)] + k < last[a : a + len(scores)])
                    pair = first[a + has] + k
                    least = np.maximum(low[pair], heaps.least[pair])[:, None]
                    row, column = np.nonzero((scores[has] >= least) & (scores[has] <= high[pair][:, None]) & ~same[has])
                    heaps.merge(pair[row], scores[has[row], column], ids[column])
        g = heaps.group
        yield pa.RecordBatch.from_pydict(
            {"anchor_id": block.ids[owner[g]], "positive_id": positive[g], "positive_score": score[g], "negative_id": heaps.id, "negative_score": heaps.score}
        )

    return search


def _best(found: DataFrame, group: list[str], score: str, id_: str, size: int) -> DataFrame:
    """Merge the heaps of all tasks: the first ``size`` of each group with their ``rank`` from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), id_)
    return found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= size).dropDuplicates([*group, "rank"])


def mine_hard_negatives(
    rows: DataFrame, anchors: DataFrame, id_: str = "vec_id", label: str = "label", vector: str = "embedding",
    positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels within the window.

    ``anchors`` are some of ``rows``. Scores are inner products of the components times 256,
    rounded down; the shorter of two vectors counts as padded with zeros. Higher scores come
    first, ties go by smaller id. Positives are the best ``positives`` other rows of the anchor's
    label. A negative's score lies between ``window`` percent of the positive's. Rows with a null
    id, label or vector, or with a null or non-finite component, take no part. A repeated row counts once.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    spark = rows.sparkSession

    def plain(df: DataFrame) -> DataFrame:
        named = df.select(F.col(id_).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
        return named.where("id is not null and label is not null and vector is not null")

    candidates, asked = plain(rows), plain(anchors).dropDuplicates(["id"])
    size = asked.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    blocks = max(1, -(-8 * size["n"] * (size["width"] or 1) // BLOCK_BYTES))
    if blocks > 1:
        asked = saved(asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))))
    # Each task returns heaps for all anchors, so few tasks read many candidates each.
    candidates = candidates.coalesce(4 * parallelism(spark))
    pair, parts = "anchor_id long, positive_id long, positive_score long", []
    for k in range(blocks):
        block = Block((asked.where(F.col("block") == k).drop("block") if blocks > 1 else asked).toArrow())
        found = map_batches(candidates, _positives(block, positives), pair)
        best = _best(found, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank").toArrow()
        found = map_batches(candidates, _negatives(block, best, negatives, window), f"{pair}, negative_id long, negative_score long")
        part = _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
        parts.append(saved(part) if blocks > 1 else part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
