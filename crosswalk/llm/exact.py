"""Exact de-duplication with an extendible-hash index kept in shared files.

The leading bits of a text's 64-bit hash lead through a directory to a bucket.
A bucket with more keys than it should hold is split by one more bit, and the
directory doubles, until all buckets fit. Keys are counted once however many
copies a text has, so copies never overfill a bucket.

The task that owns a range of keys compares texts byte by byte: rows are grouped
by bucket, key and the text itself, so unequal texts with one key become separate
links of a chain. Copies are merged before the shuffle, hence no task gets all
copies of a text. Entries and directory are stored in the checkpoint folder.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crosswalk.llm.common import read_documents, saved, utf8_text

#: Different keys that a bucket may hold.
BUCKET_KEYS = 10_000
#: The directory never has more than 2 to this power entries (about 1.5 MB), so that every task can hold a copy.
DIRECTORY_BITS = 16


def normalised(text: str | Column) -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(utf8_text(text), r"[\x20\x09-\x0D]+", " ")


def leading_bits(key: str, bits: int) -> Column:
    return F.shiftrightunsigned(F.col(key), 64 - bits) if bits else F.lit(0).cast("long")


def build_directory(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> tuple[DataFrame, int]:
    """Directory entries (``prefix``, ``depth``, ``bucket``) for the hashes in column ``key``, and the bits of a prefix.

    All entries of one bucket share its first ``depth`` bits. A bucket is as
    shallow as the number of its different keys allows; at the last level it
    keeps what it has.
    """
    keys = saved(keys.select("key").distinct())
    bits = min(DIRECTORY_BITS, max(0, math.ceil(math.log2(max(1, keys.count()) / bucket_keys)) + 2))
    entries = keys.groupBy(leading_bits("key", bits).alias("prefix")).agg(F.count(F.lit(1)).alias("keys"))
    levels = entries.select("*", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    levels = levels.withColumn("bucket", F.expr(f"shiftright(prefix, {bits} - depth)"))
    fitting = levels.groupBy("depth", "bucket").agg(F.sum("keys").alias("size")).where((F.col("size") <= bucket_keys) | (F.col("depth") == bits))
    found = levels.join(fitting, ["depth", "bucket"]).groupBy("prefix").agg(F.min(F.struct("depth", "bucket")).alias("b"))
    return saved(found.select("prefix", "b.*")), bits


def build_index(df: DataFrame, text: str = "text", key: str = "doc_id", bucket_keys: int = BUCKET_KEYS) -> tuple[DataFrame, DataFrame]:
    """The index entries, one per different text, and the hashed rows (``id``, ``key``, ``digest``) behind them.

    An entry has its bucket (``depth``, ``bucket``), ``key``, place in the key's
    ``chain`` (from 0), ``digest`` (SHA-256 of the text), ``keep_id`` and
    ``group_size``.
    """
    texts = df.select(F.col(key).alias("id"), normalised(text).alias("text")).withColumn("key", F.xxhash64("text"))
    rows = saved(texts.select("id", "key", F.sha2("text", 256).alias("digest")))
    directory, bits = build_directory(rows, bucket_keys)
    placed = texts.withColumn("prefix", leading_bits("key", bits)).join(F.broadcast(directory), "prefix")
    different = placed.groupBy("depth", "bucket", "key", "text").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    link = F.row_number().over(Window.partitionBy("depth", "bucket", "key").orderBy("digest")) - 1
    entries = different.withColumn("digest", F.sha2("text", 256)).drop("text").withColumn("chain", link)
    return saved(entries), rows


def find_copies(df: DataFrame, text: str = "text", key: str = "doc_id", bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """For every row: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the digest of the normalised text.

    Texts are equal if they are identical once every run of white space is one
    space; null counts as empty. The row with the smallest key stays. Rows that
    repeat both text and key are one document and share its fate. A row with a
    null key stays only if no row of its text has a key, and then ``keep_id`` is
    null. Other columns are ignored.
    """
    entries, rows = build_index(df, text, key, bucket_keys)
    return rows.join(entries.select("key", "digest", "keep_id", "group_size"), ["key", "digest"]).select(
        F.col("id").alias(key), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def drop_copies(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows that stay, with all their columns; rows with a null key can't be told apart and all stay."""
    gone = find_copies(df, text, key).where(~F.col("kept")).select(F.col(key).alias("_gone"))
    return df.join(gone, F.col(key) == F.col("_gone"), "left_anti")


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every group of documents with equal text."""
    return find_copies(read_documents(spark, folder, "doc_id", "text"))
