"""Language identification with n-gram filters that answer for all languages at once.

Each language has a Bloom filter over its typical letter n-grams. The filters
are bit-sliced: one table holds, for every filter position, a mask with one bit
per language, so a few lookups and a bitwise AND give all languages that
contain an n-gram. A text's count for a language is the number of its n-grams
whose mask has the language's bit. Since a filter also says yes by chance, with
a rate known from how full it is, the expected number of chance hits is taken
off each count. The language with the largest corrected count wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from crosswalk.llm.common import add_columns, map_batches, read_documents, text_bytes, with_arrays

UNDETERMINED = "und"
#: Letters per n-gram, in UTF-8 bytes of lower-cased text.
N = 4
#: Filter positions, as a power of two, and positions per n-gram.
TABLE_BITS, PROBES = 20, 3
#: Labelled documents read to learn each language, at most about so many.
SAMPLE_PER_LANGUAGE = 5_000
#: N-grams kept per language, the most frequent ones.
GRAMS_PER_LANGUAGE = 60_000
#: An n-gram is typical of a language if its share there is at least this part of its largest share in any language.
TYPICAL = 0.5
#: Bytes handled at a time, which bounds memory for texts of any length.
BLOCK = 1 << 20

_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


def _letters() -> np.ndarray:
    """Byte map: A-Z to a-z, other ASCII that is no letter to a space, the rest unchanged."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)]
    return table


_LETTERS = _letters()


def _blocks(raw: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first position, n-gram codes, which of them are whole n-grams of one text) for blocks of positions."""
    edges = starts[1:]
    for a in range(0, max(0, len(raw) - N + 1), BLOCK):
        b = _LETTERS[raw[a : a + BLOCK + N - 1]].astype(np.uint32)
        n = len(b) - N + 1
        codes = b[:n]
        for i in range(1, N):
            codes = (codes << np.uint32(8)) | b[i : n + i]
        whole = (b[:n] != 32) | (b[1 : n + 1] != 32)
        near = edges[np.searchsorted(edges, a) : np.searchsorted(edges, a + n + N)]
        for back in range(1, N):
            p = near - back - a
            whole[p[(p >= 0) & (p < n)]] = False
        yield a, codes, whole


def _positions(codes: np.ndarray) -> Iterator[np.ndarray]:
    mixed = codes ^ (codes >> np.uint32(15))
    for m in _MULTIPLIERS[:PROBES]:
        yield (mixed * np.uint32(m)) >> np.uint32(32 - TABLE_BITS)


@dataclass
class LanguageFilters:
    """The bit-sliced filters: ``table`` has one language mask per filter position."""

    languages: list[str]
    table: np.ndarray
    chance: np.ndarray

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """N-grams per text, and hits per text and language."""
        raw, starts = text_bytes(texts)
        total = np.zeros(len(texts), np.int64)
        hits = np.zeros((len(texts), len(self.languages)), np.int64)
        for a, codes, whole in _blocks(raw, starts):
            codes = codes[whole]
            place = np.concatenate([[0], np.cumsum(whole)])[np.clip(starts - a, 0, len(whole))]
            total += np.diff(place)
            mask = None
            for p in _positions(codes):
                mask = self.table[p] if mask is None else mask & self.table[p]
            for k in range(len(self.languages)):
                upto = np.concatenate([[0], np.cumsum((mask >> self.table.dtype.type(k)) & self.table.dtype.type(1), dtype=np.int64)])
                hits[:, k] += np.diff(upto[place])
        return total, hits

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language of each text, and its share of all corrected hits (0 without any)."""
        # A text too short for an n-gram gets the spaces that would be around it in a longer one.
        texts = pc.if_else(pc.less(pc.binary_length(texts), N), pc.binary_join_element_wise("", texts, "", " "), texts)
        total, hits = self.counts(texts)
        real = np.maximum(0, (hits - total[:, None] * self.chance) / (1 - self.chance))
        best, every = real.argmax(axis=1), real.sum(axis=1)
        return best, np.divide(real[np.arange(len(best)), best], every, out=np.zeros(len(best)), where=every > 0)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch.column("lang").unique().to_pylist():
            texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
            for _, codes, whole in _blocks(*text_bytes(texts)):
                gram, n = np.unique(codes[whole], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(gram), pa.string()), "gram": gram.astype(np.int64), "n": n})


def fit_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample_per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageFilters:
    """Learn the filters of up to 64 languages from labelled texts.

    Reads a sample of about ``sample_per_language`` texts of each language,
    chosen by a hash of ``key``, or all where there are fewer. Rows without text
    or label are left out. Without any labelled text every later prediction is
    undetermined. More than 64 languages raise ValueError.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).limit(65).collect()}
    if len(sizes) > 64:
        raise ValueError("a language mask has 64 bits, and there are more labelled languages")
    languages = sorted(sizes)
    table = np.zeros(1 << TABLE_BITS, np.min_scalar_type((1 << max(1, len(languages))) - 1))
    if not languages:
        return LanguageFilters([], table, np.zeros(0))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample_per_language / sizes[k]))])
    sample = rows.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counted = map_batches(sample.select("text", "lang"), _gram_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    of_language, of_gram = Window.partitionBy("lang"), Window.partitionBy("gram")
    typical = (
        counted.withColumn("share", F.col("n") / F.sum("n").over(of_language))
        .where(F.col("n") > 1)
        .withColumn("largest", F.max("share").over(of_gram))
        .where(F.col("share") >= TYPICAL * F.col("largest"))
        .withColumn("place", F.row_number().over(of_language.orderBy(F.desc("n"), "gram")))
        .where(F.col("place") <= GRAMS_PER_LANGUAGE)
        .select("lang", "gram")
        .toPandas()
    )
    full = np.zeros(len(languages))
    for k, name in enumerate(languages):
        for p in _positions(typical.gram[typical.lang == name].to_numpy(np.uint32)):
            table[p] |= table.dtype.type(1 << k)
        full[k] = np.count_nonzero(table & table.dtype.type(1 << k)) / len(table)
    return LanguageFilters(languages, table, full**PROBES)


def identify_languages(df: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, judged by its whole text alone.

    ``lang_pred`` is ``und`` with score 0 if the text is null or has no letter,
    or if no language was learned. A text with letters but without any known
    n-gram gets the first language with score 0. Columns that already have one
    of the two names are replaced.
    """
    df, schema = add_columns(df, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = df.sparkSession.sparkContext.broadcast(filters)
    at = df.columns.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            texts = batch.column(at)
            known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            if len(names) > 1:
                best, score = shared.value.predict(texts)
            else:
                best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            best, score = np.where(known, best, len(names) - 1), np.where(known, score, 0.0)
            yield with_arrays(batch, [("lang_pred", pa.array(names[best], pa.string())), ("score", pa.array(score))])

    return map_batches(df, predict, schema)


def training_part(doc_id: str = "doc_id") -> Column:
    """Whether a document may be learned from: a quarter of all, by a checksum of the id, is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 != 2, F.lit(False))


def run_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by filters learned from the labelled documents that are not held out."""
    docs = read_documents(spark, folder, "doc_id", "text", "lang")
    filters = fit_languages(docs.where(training_part()))
    found = identify_languages(docs.select("doc_id", "text"), filters)
    return found.select("doc_id", (~training_part()).alias("held_out"), "lang_pred", "score")
