"""Helpers shared by the corpus operators: stored intermediates, byte views of text columns, distributed numbering."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from crosswalk.session import checkpoint_dir, ship_package

#: Rows that one task numbers at a time, on average.
ROWS_PER_RUN = 50_000
#: Setting that deletes the shuffle files of a query when it ends, not when the driver happens to collect garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The ``documents`` table of an input folder, or the named columns of it."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    return docs.select(*columns) if columns else docs


def new_folder(spark: SparkSession, name: str) -> str:
    """A path no earlier run has used, inside the checkpoint folder that all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder, so a lost executor repeats no earlier step.

    What was shuffled to compute them is deleted at once, so the disk holds the shuffled rows of one step at a time.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # the setting counts for frames made while it is on
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def add_columns(df: DataFrame, fields: list[T.StructField]) -> tuple[DataFrame, T.StructType]:
    """The frame without columns named like ``fields`` (in any case), and its schema with the fields at the end."""
    names = {f.name.lower() for f in fields}
    kept = df.drop(*[c for c in df.columns if c.lower() in names])
    return kept, T.StructType([*kept.schema.fields, *fields])


def map_batches(df: DataFrame, f: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType) -> DataFrame:
    """``mapInArrow`` with this package importable on every executor."""
    ship_package(df.sparkSession)
    return df.mapInArrow(f, schema)


def with_arrays(batch: pa.RecordBatch, arrays: list[tuple[str, pa.Array]]) -> pa.RecordBatch:
    """The batch with more columns at its end."""
    return pa.RecordBatch.from_arrays([*batch.columns, *[a for _, a in arrays]], names=[*batch.schema.names, *[n for n, _ in arrays]])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column back to back, and where each row starts (one entry more than rows); null is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return (raw[ends[0] : ends[-1]], ends - ends[0]) if len(ends) else (raw[:0], np.zeros(1, np.int64))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts in one array, and where each text's words start (one entry more than texts); null has none.

    Words are what ASCII white space separates.
    """
    raw, starts = text_bytes(texts)
    space = np.flatnonzero((raw == 32) | (raw - np.uint8(9) < 5))
    # A word ends before a space or with its text. Spaces are odd here, so that an end of text comes before a space at the same place.
    cuts = np.sort(np.concatenate([starts[1:] * 2, space * 2 + 1]), kind="stable")
    size = (cuts >> 1) - np.concatenate([[0], (cuts + 1) >> 1])[:-1]
    ends = np.concatenate([[0], np.cumsum(size[size > 0])])
    offsets = ends.astype(np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    letters = raw.tobytes().translate(None, b"\t\n\v\f\r ")
    words = pa.Array.from_buffers(texts.type, len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words, np.concatenate([[0], np.cumsum(size > 0)[cuts & 1 == 0]])


def text_slices(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``size`` bytes of text, or of one row where a text is longer."""
    starts = text_bytes(batch.column(column))[1]
    a = 0
    while a < len(batch):
        b = max(a + 1, int(np.searchsorted(starts, starts[a] + size, side="right")) - 1)
        yield batch.slice(a, b - a)
        a = b


def numbered(df: DataFrame, group: list[str], order: list[str], out: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, never sorting a whole group in one task.

    Rows fall into runs by a hash of ``order``. Runs are counted, each run's
    first number is the sum of the counts before it, and only the rows inside a
    run are sorted. The number of runs follows the number of rows. ``df`` is
    read twice and should be stored or cheap to compute.
    """
    runs = max(1, df.count() // ROWS_PER_RUN)
    rows = df.withColumn("_run", F.pmod(F.xxhash64(*order), F.lit(runs)))
    keys = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)]
    before = Window.partitionBy(*group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        rows.groupBy(*group, "_run")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], F.col("_run").alias("_r"), "_first")
    )
    inside = F.row_number().over(Window.partitionBy(*group, "_run").orderBy(*order))
    on = F.col("_run") == F.col("_r")
    for k in keys:
        on = on & k
    return (
        rows.withColumn("_inside", inside)
        .join(first, on)
        .withColumn(out, F.col("_first") + F.col("_inside") - 1)
        .drop("_run", "_r", "_first", "_inside", *[f"_g{i}" for i in range(len(group))])
    )


def utf8_text(column: str | Column) -> Column:
    """A text column with null read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


class DigestStore:
    """Results kept by content in a shared folder: one row per digest of a text and version of what was computed from it.

    A store can serve many runs. Only texts without a row for the current
    version have to be worked on, each once however many copies there are.
    """

    def __init__(self, spark: SparkSession, path: str, version: str, fields: str):
        self.spark, self.path, self.version = spark, path, version
        self.schema = f"digest string, version string, {fields}"
        spark.createDataFrame([], self.schema).write.mode("append").parquet(path)

    def rows(self) -> DataFrame:
        """What is stored for the current version; a digest that two runs stored at once comes once."""
        found = self.spark.read.schema(self.schema).parquet(self.path).where(F.col("version") == self.version).drop("version")
        return found.dropDuplicates(["digest"])

    def missing(self, texts: DataFrame, keyed: DataFrame) -> DataFrame:
        """(``digest``, ``text``) for every digest without a row, from the first of its copies.

        ``texts`` has ``id``, ``digest`` and ``text``; ``keyed`` the same rows without the text.
        The first copy is found without moving texts, so many copies of one text never meet in a task.
        """
        first = keyed.groupBy("digest").agg(F.min("id").alias("_id")).join(self.rows().select("digest"), "digest", "left_anti")
        first = first.withColumnRenamed("digest", "_digest")
        same = (F.col("digest") == F.col("_digest")) & F.col("id").eqNullSafe(F.col("_id"))
        return texts.join(first, same, "left_semi").select("digest", "text")

    def add(self, found: DataFrame) -> None:
        """Append the results of missing texts."""
        found.dropDuplicates(["digest"]).withColumn("version", F.lit(self.version)).write.mode("append").parquet(self.path)
