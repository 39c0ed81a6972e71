"""Find leaked credentials in every version of every document, scanning each different text once.

Texts are addressed by their digest, like blobs in a version store. A ledger
records which blobs were scanned under which version of the rules, and what was
found. A run scans only the pairs of blob and rules that the ledger lacks, and
joins the findings back to all rows that hold the blob. Everything runs as Spark
expressions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crosswalk.llm.common import DigestStore, new_folder, read_documents, saved, utf8_text

#: Kind, pattern, group whose length counts, and its least length; shorter matches are dropped.
RULES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def rules_version(rules: tuple = RULES) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()


def _could_match(pattern: str, group: int, least: int) -> str:
    """A cheaper test that every text with a long enough match passes."""
    return pattern if group else f"{pattern[:-1]}{{{least - len(pattern.partition('[')[0])},}}"


def _lengths(text: Column, place: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """For one rule: the lengths of each match, of its counted group, and of the text since the match before."""
    regex = F.lit(pattern)
    size = {"gap": F.split(text, pattern, -1), "length": F.regexp_extract_all(text, regex, F.lit(0)), "value": F.regexp_extract_all(text, regex, F.lit(group))}
    zipped = F.arrays_zip(*[F.transform(v, F.length).alias(k) for k, v in size.items()])
    marked = F.transform(zipped, lambda m, n: F.struct(F.lit(place).alias("place"), n.alias("n"), m["gap"].alias("gap"), m["length"].alias("length"), m["value"].alias("value")))
    return F.when(text.rlike(_could_match(pattern, group, least)), marked).otherwise(F.array().cast("array<struct<place:int,n:int,gap:int,length:int,value:int>>"))


def _spans(texts: DataFrame, rules: tuple) -> DataFrame:
    """``digest`` and ``found`` for every text; the sums of the lengths up to a match tell where it is."""
    matches = F.concat(*[_lengths(F.col("text"), i, *rule) for i, rule in enumerate(rules)])
    rows = texts.withColumn("row", F.monotonically_increasing_id()).select("digest", "row", F.explode_outer(matches).alias("m")).select("digest", "row", "m.*")
    upto = Window.partitionBy("digest", "row", "place").orderBy("n")
    rows = rows.withColumn("end", F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(upto).cast("int"))
    kind, least = (F.element_at(F.array(*[F.lit(rule[i]) for rule in rules]), F.col("place") + 1) for i in (0, 3))
    span = F.struct((F.col("end") - F.col("length")).alias("start"), "place", "end", kind.alias("kind"))
    return rows.groupBy("digest").agg(F.array_sort(F.collect_set(F.when(F.col("value") >= least, span))).alias("found"))


def scan_secrets(df: DataFrame, ledger: str, rules: tuple = RULES, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``digest`` of the text, and ``found``: all spans as an array of (start, place of the rule, end, kind), in that order.

    ``ledger`` is a folder on shared storage, made on first use. Offsets count
    characters, the end is exclusive, and matches of one rule never overlap. Null
    counts as an empty text. Rows are never merged, also where keys repeat or are
    null.
    """
    store = DigestStore(df.sparkSession, ledger, rules_version(rules), "found array<struct<start:int,place:int,end:int,kind:string>>")
    texts = df.select(F.col(key).alias("id"), utf8_text(text).alias("text")).withColumn("digest", F.sha2("text", 256))
    keyed = saved(texts.select("id", "digest"))
    store.add(_spans(store.missing(texts, keyed), rules))
    return keyed.join(store.rows(), "digest").select(F.col("id").alias(key), "digest", "found")


def _line(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def run_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of credentials in every document; starts with an empty ledger."""
    found = scan_secrets(read_documents(spark, folder, "doc_id", "text"), new_folder(spark, "secret-ledger"))
    counts = [_count(F.col("found"), kind).alias(f"n_{kind}") for kind, *_ in RULES]
    return found.select("doc_id", *counts, F.sha2(_line(F.col("found")), 256).alias("base_sha256"), _line(F.col("found")).alias("spans"))
