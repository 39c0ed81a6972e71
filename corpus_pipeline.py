"""From raw documents to packed training sequences, in five steps.

Each step gets what the one before kept, stored as Parquet. The first four return
documents with all their columns; the last returns the pieces of the documents that
are left, with their places in the sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.llm.common import new_folder, read_documents
from crosswalk.llm.decontaminate import find_leaks, read_benchmark
from crosswalk.llm.exact import drop_copies
from crosswalk.llm.language import UNDETERMINED, fit_languages, identify_languages, training_part
from crosswalk.llm.packing import pack_documents
from crosswalk.llm.simhash import drop_near_copies


def _filtered(docs: DataFrame, used: list[str], keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``keep`` leaves, with all their columns as they were.

    ``keep`` adds columns of its own. Meanwhile those it doesn't use have other names, so none is replaced.
    """
    names = {c: c if c in used else f"_column_{i}" for i, c in enumerate(docs.columns)}
    left = keep(docs.toDF(*names.values()))
    return left.select(*[F.col(other).alias(c) for c, other in names.items()])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no recognisable language: null texts and texts without letters."""
    filters = fit_languages(docs.where(training_part()))
    return _filtered(docs, ["doc_id", "text"], lambda d: identify_languages(d, filters).where(F.col("lang_pred") != UNDETERMINED))


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal text, keep the one with the smallest id."""
    return drop_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with near fingerprints, keep the one with the smallest id."""
    return drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain ten words in a row of a benchmark item, or a whole shorter item."""
    benchmark = read_benchmark(spark, folder)
    return _filtered(docs, ["doc_id", "text"], lambda d: find_leaks(d, benchmark).where("n_hit = 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", keep_first_copies),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents of an input folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        path = new_folder(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
