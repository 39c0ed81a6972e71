"""Exact cosine matching of many anchors against many records, tiled across the cluster.

The all-profiles match is quadratic by definition: every anchor is scored
against every record. A plain cross join would ship whole rows through one
huge nested loop. This module splits the work into tiles instead:

1. Anchors are hashed into ``a_blocks`` blocks and records into ``b_blocks``.
2. Each anchor row is copied once per record block, and each record once per
   anchor block, so tile ``(i, j)`` holds anchor block ``i`` and record block
   ``j``. Shuffle volume is ``anchors * b_blocks + records * a_blocks`` rows,
   never ``anchors * records``.
3. ``cogroup(...).applyInPandas`` runs one NumPy matrix product per tile, in
   chunks of anchors so memory stays bounded, and emits only what the caller
   asked for: the nearest record per platform, the k nearest overall, or
   every distance. Nearest records are searched in single precision first, and only
   those that could win are scored in double precision.
4. Per-tile winners are reduced with ordinary Spark aggregates, which combine
   map-side before the shuffle.

Tile sizes come from a count of the records and the bytes of a vector. A shuffle
partition holds many tiles, one of them in memory at a time, so the number of
partitions follows the cluster and not the number of tiles. Where the copied rows would
make partitions too large, the anchors go in several waves with a shuffle each. Blocks are
assigned by hashing row content, so a heavy key cannot pile into one tile.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosswalk.session import ship_package
from crosswalk.sources.tables import union_all

# Most bytes of one side of a tile, and what a row takes besides its vector.
SIDE_BYTES = 64_000_000
ROW_BYTES = 256
# Most pairs in a tile that returns every pair.
MOST_PAIRS = 1_000_000
# Partitions per core, so that uneven tiles even out, and most bytes of copied rows in one.
PARTITIONS_PER_CORE = 4
PARTITION_BYTES = 512_000_000
# Upper bound on the doubles of one distance chunk held by a Python worker (about 32 MB).
CHUNK_CELLS = 4_000_000
# Neighbouring records of which only the best score is kept at first.
SEGMENT = 64


@dataclass(frozen=True)
class TilePlan:
    a_blocks: int
    b_blocks: int
    partitions: int
    waves: int = 1

    @property
    def tiles(self) -> int:
        return self.a_blocks * self.b_blocks


def tile_rows(dim: int) -> int:
    """Rows that one side of a tile may have."""
    return max(1, SIDE_BYTES // (8 * dim + ROW_BYTES))


def plan_tiles(n_anchors: int, n_records: int, parallelism: int, dim: int = 64, every_pair: bool = False) -> TilePlan:
    """Block counts so that a tile fits in memory and every core has tiles, and partitions to hold them.

    With ``every_pair`` tiles are small enough to return all of their pairs.
    """
    rows = tile_rows(dim)
    if every_pair:
        rows = min(rows, math.isqrt(MOST_PAIRS))
    a = max(1, math.ceil(n_anchors / rows))
    b = max(1, math.ceil(n_records / rows))
    want = 2 * parallelism
    while a * b < want and max(n_anchors / a, n_records / b) > 64:
        if n_anchors / a >= n_records / b:
            a += 1
        else:
            b += 1
    copied = (n_anchors * b + n_records * a) * (8 * dim + ROW_BYTES)
    partitions = min(a * b, PARTITIONS_PER_CORE * parallelism)
    return TilePlan(a, b, partitions, min(a, max(1, math.ceil(copied / (partitions * PARTITION_BYTES)))))


def vector_stats(records: DataFrame, vector: str = "embedding") -> tuple[int, int | None]:
    """Count of records and their common vector length; raises when lengths differ."""
    row = records.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.size(vector)).alias("lo"),
        F.max(F.size(vector)).alias("hi"),
    ).first()
    if row["n"] and row["lo"] != row["hi"]:
        raise ValueError(f"valid vectors differ in length: {row['lo']} to {row['hi']} elements")
    return int(row["n"]), row["lo"]


def _block(cols: list[Column], blocks: int) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(blocks)).cast("int")


def _score_tiles(
    anchors: DataFrame, records: DataFrame, plan: TilePlan, anchor_hash: list[str], record_hash: list[str], kernel, out: T.StructType
) -> DataFrame:
    """Copy each side across the other's blocks, partition both by tile, and run ``kernel`` on every tile.

    Each side's vector gets its own column name (``q_vec`` and ``r_vec``):
    when both sides come from one scan they would otherwise share one
    attribute, and column pruning of the cogroup can drop it from one side.
    """
    ship_package(anchors.sparkSession)
    anchors = anchors.withColumnRenamed("embedding", "q_vec")
    records = records.withColumnRenamed("embedding", "r_vec")
    anchor_hash = ["q_vec" if c == "embedding" else c for c in anchor_hash]
    record_hash = ["r_vec" if c == "embedding" else c for c in record_hash]
    a = anchors.withColumn("a_blk", _block([F.col(c) for c in anchor_hash], plan.a_blocks)).withColumn(
        "b_blk", F.explode(F.sequence(F.lit(0), F.lit(plan.b_blocks - 1)))
    )
    r = records.withColumn("b_blk", _block([F.col(c) for c in record_hash], plan.b_blocks))
    tile, scored = ["a_blk", "b_blk"], []
    for wave in range(plan.waves):
        some = a.where(F.col("a_blk") % plan.waves == wave) if plan.waves > 1 else a
        copies = r.withColumn("a_blk", F.explode(F.sequence(F.lit(wave), F.lit(plan.a_blocks - 1), F.lit(plan.waves))))
        some, copies = some.repartition(plan.partitions, *tile), copies.repartition(plan.partitions, *tile)
        scored.append(some.groupBy(*tile).cogroup(copies.groupBy(*tile)).applyInPandas(kernel, out))
    return union_all(scored)


def _matrix(series: pd.Series) -> np.ndarray:
    """Vectors as rows of length 1; each is first divided by its largest value, so that no square overflows or vanishes."""
    vals = list(series.to_numpy())
    lengths = {len(v) for v in vals}
    if len(lengths) > 1:
        raise ValueError(f"valid vectors differ in length: {sorted(lengths)}")
    x = np.asarray(np.stack(vals), dtype=np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _distances(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    if q.shape[1] != x.shape[1]:
        raise ValueError(f"valid vectors differ in length: {q.shape[1]} and {x.shape[1]}")
    d = 1.0 - q @ x.T
    d[d < 0] = 0.0
    return d


def _sorted_records(rec: pd.DataFrame, order_cols: list[str]) -> pd.DataFrame:
    # Column position then encodes the tie order (platform, then the order columns, NULLs first).
    return rec.sort_values(["platform", *order_cols], na_position="first", kind="mergesort").reset_index(drop=True)


def _empty(schema: T.StructType) -> pd.DataFrame:
    return pd.DataFrame({f.name: pd.Series([], dtype=object) for f in schema.fields})


def _first_copies(x: np.ndarray, platform: np.ndarray) -> np.ndarray:
    """Rows whose vector no earlier row on the same platform has; of equally near records the first one wins."""
    both = np.ascontiguousarray(np.column_stack([platform, x]))
    return np.sort(np.unique(both.view(np.dtype((np.void, both.itemsize * both.shape[1]))).ravel(), return_index=True)[1])


def nearest_rows(
    q: np.ndarray, x: np.ndarray, platform: np.ndarray, cell: np.ndarray | None = None, probed: Callable[[np.ndarray], np.ndarray] | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For rows of ``q`` and each platform, the nearest row of ``x``: row, nearest row and distance, some anchors at a time.

    Rows have length 1, and ``platform`` numbers those of ``x``. Ties at 9 decimals go to the smallest row.
    With ``cell``, the number of the index cell of each row of ``x``, a row of ``q`` only meets the cells
    where ``probed`` has True (a row for each row of ``q``, a column for each cell).

    All pairs are scored in single precision, and only the best score of each few records is kept.
    Records whose score could be the best, given its rounding error, are scored again in double precision.
    """
    n, dim = x.shape
    slack = np.float32((dim + 8) * 2.0**-22)  # four times the error of a score
    size = SEGMENT if cell is None else SEGMENT // 4
    at = np.arange(n) if cell is None else np.lexsort((np.arange(n), platform, cell))
    group = np.zeros(n, int) if cell is None else cell[at]
    # Segments of ``size`` rows with one platform and cell; the last row is repeated to fill the last one.
    run = np.flatnonzero(np.r_[True, (np.diff(platform[at]) != 0) | (np.diff(group) != 0)])
    length = np.diff(np.r_[run, n])
    filled = -(-length // size) * size
    place = np.arange(filled.sum()) - np.repeat(np.cumsum(filled) - filled, filled)
    at = at[np.repeat(run, filled) + np.minimum(place, np.repeat(length, filled) - 1)]
    single, anchors = x[at].astype(np.float32), q.astype(np.float32)
    segments = len(at) // size
    of_platform = [np.flatnonzero(platform[at[::size]] == p) for p in np.unique(platform)]
    # Segments scored with one matrix product: those of a cell, or as many as stay in the processor's cache.
    group = np.zeros(segments, int) if cell is None else cell[at[::size]]
    cuts = np.arange(0, segments, 8) if cell is None else np.flatnonzero(np.r_[True, np.diff(group) != 0])
    step = max(1, min(512 if cell is None else 2048, 4 * CHUNK_CELLS // segments))
    for lo in range(0, len(q), step):
        some = anchors[lo : lo + step]
        turned = np.ascontiguousarray(some.T)
        asked = None if cell is None else probed(q[lo : lo + step])
        best = np.full((segments, len(some)), -2, np.float32)
        for i, j in zip(cuts, np.r_[cuts[1:], segments]):
            part = single[i * size : j * size]
            if asked is None:
                (part @ turned).reshape(j - i, size, -1).max(axis=1, out=best[i:j])
            elif len(who := np.flatnonzero(asked[:, group[i]])):
                best[i:j, who] = (part @ turned[:, who]).reshape(j - i, size, -1).max(axis=1)
        near = []
        for own in of_platform:
            scores = best[own]
            least = scores.max(axis=0) - slack
            k, row = np.nonzero((scores >= least) & (least > -1.5))
            near.append((own[k], row, least[row]))
        segment, row, least = (np.concatenate(c) for c in zip(*near))
        rows, found = [], []
        pairs = max(1, CHUNK_CELLS // (size * dim))
        for k in range(0, len(row), pairs):
            here = slice(k, k + pairs)
            cols = segment[here, None] * size + np.arange(size)
            score = np.einsum("ksd,kd->ks", single[cols], some[row[here]])
            i, j = np.nonzero(score >= least[here, None])
            rows.append(row[here][i])
            found.append(at[cols[i, j]])
        if not rows:
            continue
        row, col = np.concatenate(rows) + lo, np.concatenate(found)
        d = np.concatenate([
            1.0 - np.einsum("kd,kd->k", q[row[k : k + pairs]], x[col[k : k + pairs]]) for k in range(0, len(row), pairs)
        ])
        d[d < 0] = 0.0
        order = np.lexsort((col, np.round(d, 9), platform[col], row))
        row, col, d = row[order], col[order], d[order]
        first = np.r_[True, (np.diff(row) != 0) | (np.diff(platform[col]) != 0)]
        yield row[first], col[first], d[first]


def _nearest_kernel(anchors: DataFrame, records: DataFrame, anchor_cols: list[str], record_cols: list[str],
                    order_cols: list[str], probed: Callable[[np.ndarray], np.ndarray] | None = None):
    """The per-group function and output schema of :func:`nearest_per_platform`."""
    a_fields = [anchors.schema[c] for c in anchor_cols]
    r_fields = [records.schema[c] for c in record_cols]
    out = T.StructType(
        [*a_fields, T.StructField("platform", T.StringType()), T.StructField("tie", T.DoubleType()), *r_fields,
         T.StructField("distance", T.DoubleType())]
    )
    names = out.fieldNames()

    def kernel(anc: pd.DataFrame, rec: pd.DataFrame) -> pd.DataFrame:
        if anc.empty or rec.empty:
            return _empty(out)
        rec = _sorted_records(rec, order_cols)
        x, q = _matrix(rec["r_vec"]), _matrix(anc["q_vec"])
        if q.shape[1] != x.shape[1]:
            raise ValueError(f"valid vectors differ in length: {q.shape[1]} and {x.shape[1]}")
        platform = pd.factorize(rec["platform"], use_na_sentinel=False)[0]
        kept = _first_copies(x, platform)
        rec, cell = rec.iloc[kept], rec["cell"].to_numpy()[kept] if probed else None
        pieces = []
        for row, col, d in nearest_rows(q, x[kept], platform[kept], cell, probed):
            part = {c: anc[c].to_numpy()[row] for c in anchor_cols}
            part |= {c: rec[c].to_numpy()[col] for c in ["platform", *record_cols]}
            pieces.append(pd.DataFrame(part | {"tie": np.round(d, 9), "distance": d}))
        return pd.concat(pieces, ignore_index=True)[names] if pieces else _empty(out)

    return kernel, out


def nearest_per_platform(
    anchors: DataFrame,
    records: DataFrame,
    anchor_cols: list[str],
    record_cols: list[str],
    order_cols: list[str],
    plan: TilePlan,
    probed: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """For every anchor row and platform, the nearest record under (rounded distance, order_cols).

    ``anchors`` has ``anchor_cols`` and ``embedding``; ``records`` has
    ``platform``, ``record_cols`` (which include ``order_cols``) and
    ``embedding``. Returns one row per anchor row, tile and platform with
    ``anchor_cols``, ``platform``, ``tie`` (distance rounded to 9 decimals),
    ``record_cols`` and ``distance``; reduce with :func:`reduce_nearest`.

    ``probed`` limits the search to some cells of an index, see :func:`nearest_rows`; ``records`` then also has ``cell``.
    """
    record_cols = [c for c in record_cols if c != "platform"]
    anchors = anchors.select(*anchor_cols, "embedding")
    records = records.select("platform", *record_cols, "embedding", *(["cell"] if probed else []))
    kernel, out = _nearest_kernel(anchors, records, anchor_cols, record_cols, order_cols, probed)
    return _score_tiles(anchors, records, plan, anchor_cols + ["embedding"], record_cols + ["embedding"], kernel, out)


def reduce_nearest(pairs: DataFrame, group_cols: list[str], order_cols: list[str], carry: list[str]) -> DataFrame:
    """Keep, per ``group_cols`` and platform, the row first in (tie, order_cols).

    A min over a struct is an ordinary aggregate, so Spark combines it
    map-side before the shuffle.
    """
    fields = ["tie", *order_cols, *[c for c in carry if c not in order_cols], "distance"]
    best = pairs.groupBy(*group_cols, "platform").agg(F.min(F.struct(*[F.col(c) for c in fields])).alias("w"))
    return best.select(*group_cols, "platform", *[F.col(f"w.{c}").alias(c) for c in fields if c != "tie"])


def nearest_k(
    anchors: DataFrame,
    records: DataFrame,
    anchor_cols: list[str],
    record_cols: list[str],
    order_cols: list[str],
    k: int | str,
    plan: TilePlan,
) -> DataFrame:
    """The k nearest records of every anchor row, in (rounded distance, platform, order_cols) order.

    ``k`` is a number, or the one of ``anchor_cols`` that holds each anchor's own number.

    Each tile keeps its own k best per anchor; a window with a group limit then
    merges the tiles, so at most ``k * b_blocks`` rows per anchor reach the
    shuffle. Returns ``anchor_cols``, ``platform``, ``record_cols``,
    ``distance`` and ``rank`` (1 to k).
    """
    record_cols = [c for c in record_cols if c != "platform"]
    a_fields = [anchors.schema[c] for c in anchor_cols]
    r_fields = [records.schema[c] for c in record_cols]
    out = T.StructType(
        [*a_fields, T.StructField("platform", T.StringType()), T.StructField("tie", T.DoubleType()), *r_fields,
         T.StructField("distance", T.DoubleType())]
    )
    names = out.fieldNames()

    def kernel(anc: pd.DataFrame, rec: pd.DataFrame) -> pd.DataFrame:
        if anc.empty or rec.empty:
            return _empty(out)
        rec = _sorted_records(rec, order_cols)
        x = _matrix(rec["r_vec"])
        anc = anc.sort_values(k).reset_index(drop=True) if isinstance(k, str) else anc
        wanted = anc[k].to_numpy() if isinstance(k, str) else np.full(len(anc), k)
        q_all = _matrix(anc["q_vec"])
        step = max(1, CHUNK_CELLS // len(rec))
        # Anchors of one chunk have the same k.
        ends = np.flatnonzero(np.diff(wanted, append=wanted[-1] + 1)) + 1
        chunks = [(lo, min(lo + step, b)) for a, b in zip(np.r_[0, ends[:-1]], ends) for lo in range(a, b, step)]
        pieces = []
        for lo, hi in chunks:
            q = q_all[lo:hi]
            kk = min(int(wanted[lo]), len(rec))
            d = _distances(q, x)
            tie = np.round(d, 9)
            if kk < tie.shape[1]:
                kth = np.partition(tie, kk - 1, axis=1)[:, kk - 1: kk]
                rows, cols = np.nonzero(tie <= kth)
            else:
                rows, cols = np.nonzero(np.ones_like(tie, dtype=bool))
            vals = tie[rows, cols]
            order = np.lexsort((cols, vals, rows))
            rows, cols = rows[order], cols[order]
            first = np.searchsorted(rows, np.arange(len(q)))
            keep = (np.arange(len(rows)) - first[rows]) < kk
            rows, cols = rows[keep], cols[keep]
            part = {c: anc[c].to_numpy()[lo:hi][rows] for c in anchor_cols}
            part["platform"] = rec["platform"].to_numpy()[cols]
            part["tie"] = tie[rows, cols]
            for c in record_cols:
                part[c] = rec[c].to_numpy()[cols]
            part["distance"] = d[rows, cols]
            pieces.append(pd.DataFrame(part))
        return pd.concat(pieces, ignore_index=True)[names]

    anchors = anchors.select(*anchor_cols, "embedding")
    records = records.select("platform", *[c for c in record_cols if c != "platform"], "embedding")
    cands = _score_tiles(anchors, records, plan, anchor_cols + ["embedding"], record_cols + ["embedding"], kernel, out)
    w = Window.partitionBy(*anchor_cols).orderBy("tie", "platform", *order_cols)
    ranked = cands.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= (F.col(k) if isinstance(k, str) else k))
    return ranked.drop("tie")


def all_distances(
    anchors: DataFrame,
    records: DataFrame,
    anchor_cols: list[str],
    record_cols: list[str],
    plan: TilePlan,
) -> DataFrame:
    """Every (anchor row, record) distance: the full product, for callers that need all of it."""
    record_cols = [c for c in record_cols if c != "platform"]
    a_fields = [anchors.schema[c] for c in anchor_cols]
    r_fields = [records.schema[c] for c in record_cols]
    out = T.StructType([*a_fields, T.StructField("platform", T.StringType()), *r_fields,
                        T.StructField("distance", T.DoubleType())])
    names = out.fieldNames()

    def kernel(anc: pd.DataFrame, rec: pd.DataFrame) -> pd.DataFrame:
        if anc.empty or rec.empty:
            return _empty(out)
        x = _matrix(rec["r_vec"])
        q_all = _matrix(anc["q_vec"])
        step = max(1, CHUNK_CELLS // len(rec))
        pieces = []
        nb = len(rec)
        for lo in range(0, len(anc), step):
            q = q_all[lo: lo + step]
            d = _distances(q, x)
            part = {c: np.repeat(anc[c].to_numpy()[lo: lo + step], nb) for c in anchor_cols}
            part["platform"] = np.tile(rec["platform"].to_numpy(), len(q))
            for c in record_cols:
                part[c] = np.tile(rec[c].to_numpy(), len(q))
            part["distance"] = d.reshape(-1)
            pieces.append(pd.DataFrame(part))
        return pd.concat(pieces, ignore_index=True)[names]

    anchors = anchors.select(*anchor_cols, "embedding")
    records = records.select("platform", *[c for c in record_cols if c != "platform"], "embedding")
    return _score_tiles(anchors, records, plan, anchor_cols + ["embedding"], record_cols + ["embedding"], kernel, out)
