"""Token counts of documents, with a cache by content.

The count of a text depends on the text and the tokenizer alone, so it is stored
under the digests of both. A run joins its documents to the stored counts and
encodes only texts that are new, each of them once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.llm.common import DigestStore, map_batches, new_folder, read_documents, saved, utf8_text

LIMIT = 4096

_MODELS: dict[str, object] = {}


def _encoded(model: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from sentencepiece import SentencePieceProcessor

    if model not in _MODELS:
        _MODELS[model] = SentencePieceProcessor(model_file=model)
    encode = _MODELS[model].encode
    for batch in batches:
        counts = [len(encode(t.as_py())) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])


def count_tokens(df: DataFrame, model: str, cache: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    ``model`` is a SentencePiece file that every machine has at the same path,
    ``cache`` a folder on shared storage, made on first use. Null counts as an
    empty text. Rows are never merged, also where keys repeat or are null.
    """
    version = hashlib.sha256(Path(model).read_bytes()).hexdigest()
    store = DigestStore(df.sparkSession, cache, version, "n_tokens long")
    texts = df.select(F.col(key).alias("id"), utf8_text(text).alias("text")).withColumn("digest", F.sha2("text", 256))
    keyed = saved(texts.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes")))
    store.add(map_batches(store.missing(texts, keyed), lambda b: _encoded(model, b), "digest string, n_tokens long"))
    return keyed.join(store.rows(), "digest").select(F.col("id").alias(key), "n_bytes", "n_tokens")


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed 4096; starts with an empty cache."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(read_documents(spark, folder, "doc_id", "text"), model, new_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
