"""Deal documents into shards by jump consistent hashing.

The shard follows from a stable key and the number of shards alone; no table of
ring positions is kept. A key's hash seeds a chain of random numbers, and each
number tells at how many shards the key would move next. The last move at or
below the actual number is the key's shard (Lamping and Veach, "A Fast, Minimal
Memory, Consistent Hash Algorithm", 2014). When a shard is appended, only the rows
that move into it change place. Everything runs as Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.llm.common import numbered, read_documents, saved, utf8_text

SHARDS = 24
#: Bytes that a row takes in a shard besides its text.
ROW_BYTES = 8


def _jump(state: Column, shards: int) -> Column:
    """The next move: the shard reached, the number of shards at which the one after comes, and the chain's state."""
    seed = F.xxhash64(state["seed"])
    next_at = F.floor((state["next"] + 1) * (float(1 << 31) / (F.shiftrightunsigned(seed, 33) + 1)))
    moved = F.struct(state["next"].alias("shard"), next_at.cast("long").alias("next"), seed.alias("seed"))
    return F.when(state["next"] < shards, moved).otherwise(state)


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key, from 0. All null keys share one shard.

    A key rarely moves more often than the logarithm of the number of shards.
    The few that do go on for as many steps as there are shards, which always suffice.
    """
    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"), F.xxhash64(key).alias("seed"))
    usual = F.aggregate(F.sequence(F.lit(1), F.lit(8 + 4 * math.ceil(math.log(shards + 1)))), start, lambda s, _: _jump(s, shards))
    rest = F.aggregate(F.sequence(F.lit(1), F.lit(shards)), usual, lambda s, _: _jump(s, shards))
    return F.when(usual["next"] < shards, rest["shard"]).otherwise(usual["shard"]).cast("int")


def assign_shards(df: DataFrame, shards: int = SHARDS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The place of every row: ``key``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 8, ``slot`` numbers the rows of a shard
    from 0 without gaps, and ``grown_shard`` is the shard if there were one more.
    Null counts as an empty text. Rows with the same key share a shard and have
    slots of their own.
    """
    rows = df.select(
        F.col(key).alias("id"),
        (F.octet_length(utf8_text(text)) + F.lit(ROW_BYTES).cast("long")).alias("size"),
        F.crc32(utf8_text(text)).alias("text_crc32"),
    )
    rows = saved(rows.select("*", shard_of(F.col("id"), shards).alias("shard"), shard_of(F.col("id"), shards + 1).alias("grown_shard")))
    placed = numbered(rows, ["shard"], ["id", "text_crc32", "size"], "slot")
    return placed.select(F.col("id").alias(key), "size", "text_crc32", "shard", "slot", "grown_shard")


def write_shards(df: DataFrame, path: str, shards: int = SHARDS, key: str = "doc_id") -> None:
    """Write all rows to Parquet, one folder ``shard=N`` for each shard; fails if ``path`` exists."""
    df.withColumn("shard", shard_of(F.col(key), shards)).repartition("shard", F.pmod(F.hash(key), F.lit(16))).write.partitionBy("shard").parquet(path)


def run_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, its place there, and where it would be with one shard more."""
    placed = assign_shards(read_documents(spark, folder, "doc_id", "text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
