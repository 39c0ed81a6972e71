"""How likely a text is under a language model: word pairs with Katz backoff.

The model counts words and pairs of neighbouring words. Good-Turing estimation takes a
little off every count, since part of what was seen was luck. What a pair's first word
has left over that way goes to the words that never followed it, in proportion to how
frequent they are by themselves. The weight of that share is worked out from all followers
of the word, so the probabilities of what may come next add up to one exactly:

    P(word | before) = adjusted(pairs) / count(before)        if the pair was seen
                     = weight(before) * P(word)                otherwise
    P(word)          = adjusted(count) / all tokens            if the word was seen
                     = what is left over                       otherwise

All words that were never seen share the last line as one outcome.

Words and pairs are kept as 64-bit hashes in tables, partitioned by the hash of the first
word. Both counting and scoring go through the parts one after another, so the disk holds
the shuffled rows of one part at a time, and no table is ever sent to all tasks.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.llm.common import map_batches, new_folder, read_documents, split_words, text_bytes, text_slices

#: Codes of the end of a text, and of what comes before its first word. Hashes of words have their second bit set.
END, BEGIN = 0, 1
#: Parts of the tables that are worked on one after another.
PARTS = 4
#: Counts up to this are adjusted by their own Good-Turing estimate; higher ones lose as much as this one.
LARGEST_ADJUSTED = 5
#: Bytes of text whose equal pairs are counted together before they are sent.
SLICE_BYTES = 24_000_000


def _hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word (none is empty): the sum of a random number for each byte and its place."""
    raw, starts = text_bytes(words)
    place = np.arange(len(raw)) - np.repeat(starts[:-1], np.diff(starts))
    value = ((place.astype(np.uint64) << np.uint64(8) | raw) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    value ^= value >> np.uint64(31)
    return np.add.reduceat(value, starts[:-1]) if len(words) else value


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, place of the previous token, place of the token, codes by place) for all tokens of all texts."""
    words, starts = split_words(pc.ascii_lower(texts))
    coded = words.dictionary_encode()
    codes = np.concatenate([np.array([END, BEGIN], np.uint64), _hashes(coded.dictionary) | np.uint64(2)]).view(np.int64)
    row = np.repeat(np.arange(len(texts)), np.diff(starts) + 1)
    place = np.zeros(len(row), np.int64)
    place[np.arange(len(words)) + np.repeat(np.arange(len(texts)), np.diff(starts))] = coded.indices.to_numpy() + 2
    before = np.roll(place, 1)
    before[starts[:-1] + np.arange(len(texts))] = 1
    return row, before, place, codes


def _counted(docs: DataFrame, what: str, part: int = 0, parts: int = 1) -> DataFrame:
    """``n`` occurrences per ``words`` (word), ``pairs`` (before, word), or ``texts`` (id, before, word), summed within slices.

    Of pairs only those whose first word falls into the part.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, 1, SLICE_BYTES):
                row, before, place, codes = _tokens(rows.column(1))
                size = len(codes)
                if what == "words":
                    n = np.bincount(place, minlength=size)
                    yield pa.RecordBatch.from_pydict({"word": codes[n > 0], "n": n[n > 0]})
                    continue
                mine = (codes.view(np.uint64) >> np.uint64(2)) % np.uint64(parts) == part
                mine = mine[before]
                pair = before[mine] * size + place[mine]
                if what == "texts":
                    pair = pair + row[mine] * size * size
                pair, n = np.unique(pair, return_counts=True)
                found = {"before": codes[pair // size % size], "word": codes[pair % size], "n": n}
                ids = {"id": pa.array(row[:0]) if not len(pair) else rows.column(0).take(pa.array(pair // (size * size)))} if what == "texts" else {}
                yield pa.RecordBatch.from_pydict(ids | found)

    fields = {"words": "word long, n long", "pairs": "before long, word long, n long", "texts": "id long, before long, word long, n long"}
    return map_batches(docs, count, fields[what])


def good_turing(of_count: dict[int, int]) -> list[float]:
    """Adjusted values of the counts 1 to 5, from how many entries have each count up to 6.

    Where the estimate makes no sense, as in very small tables, half an occurrence is taken off.
    """
    out = []
    for r in range(1, LARGEST_ADJUSTED + 1):
        estimate = (r + 1) * of_count.get(r + 1, 0) / max(1, of_count.get(r, 0))
        out.append(estimate if 0 < estimate < r else r - 0.5)
    return out


def _adjusted(n: Column, values: list[float]) -> Column:
    small = F.element_at(F.array(*[F.lit(v) for v in values]), F.least(n, F.lit(LARGEST_ADJUSTED)).cast("int"))
    return F.when(n <= LARGEST_ADJUSTED, small).otherwise(n - (LARGEST_ADJUSTED - values[-1]))


def _of_count(table: DataFrame) -> dict[int, int]:
    few = table.where(F.col("n") <= LARGEST_ADJUSTED + 1).groupBy("n").agg(F.count(F.lit(1)).alias("entries"))
    return {r["n"]: r["entries"] for r in few.collect()}


def _release(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps that are done, which it does once nothing refers to them."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


@dataclass
class BackoffModel:
    """Stored tables ``words``, ``pairs`` and ``contexts`` under ``path``, and what holds for all of them."""

    path: str
    tokens: int
    types: int
    word_values: list[float]
    pair_values: list[float]
    unknown: float

    def word_probability(self, n: Column) -> Column:
        return F.when(n > 0, _adjusted(n, self.word_values) / F.lit(max(1, self.tokens))).otherwise(F.lit(self.unknown))


def fit_backoff(docs: DataFrame, key: str = "doc_id", text: str = "text", parts: int = PARTS) -> BackoffModel:
    """Learn a model from all texts (null: empty) and store its tables in the shared folder."""
    spark, path = docs.sparkSession, new_folder(spark=docs.sparkSession, name="backoff")
    docs = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    _counted(docs, "words").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("types")).first()
    word_values = good_turing(_of_count(words))
    kept = words.agg(F.coalesce(F.sum(_adjusted(F.col("n"), word_values)), F.lit(0.0))).first()[0]
    unknown = 1 - kept / max(1, total["tokens"])
    own = words.select("word", F.col("n").alias("word_n"))
    for part in range(parts):
        _release(spark)
        pairs = _counted(docs, "pairs", part, parts).groupBy("before", "word").agg(F.sum("n").alias("n"))
        pairs.join(own, "word").select("before", "word", "n", "word_n").write.parquet(f"{path}/pairs/part={part}")
    _release(spark)
    pairs = spark.read.parquet(f"{path}/pairs")
    model = BackoffModel(path, total["tokens"], total["types"], word_values, good_turing(_of_count(pairs)), unknown)
    followed = pairs.groupBy("part", "before").agg(
        F.sum("n").alias("total"), F.sum(_adjusted(F.col("n"), model.pair_values)).alias("kept"), F.sum(model.word_probability(F.col("word_n"))).alias("covered")
    )
    weight = (1 - F.col("kept") / F.col("total")) / (1 - F.col("covered"))
    followed.select("part", "before", "total", weight.alias("weight")).write.partitionBy("part").parquet(f"{path}/contexts")
    return model


def score_texts(docs: DataFrame, model: BackoffModel, key: str = "doc_id", text: str = "text", parts: int = PARTS) -> DataFrame:
    """Per text its number of tokens, how many the model knows, and two log10 probabilities.

    ``score`` is the model's, ``base_score`` that of single words with one added to every count. The end of a
    text is a token, so a null or empty text has one. Rows that share a key count as one text each time,
    summed together. ``parts`` must be that of the model.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    words = spark.read.parquet(f"{model.path}/words").select("word", F.col("n").alias("own_n"))
    n, sums = F.col("n"), new_folder(spark, "scores")
    total = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]

    def base(word_n: Column) -> Column:
        return F.log10((word_n + 1) / F.lit(model.tokens + model.types + 1))

    for part in range(parts):
        _release(spark)
        pairs = spark.read.schema("before long, word long, n long, word_n long").parquet(f"{model.path}/pairs/part={part}")
        contexts = _part(spark, model, part)
        known = pairs.join(contexts, "before").select(
            "before", "word", "word_n", F.log10(_adjusted(n, model.pair_values) / F.col("total")).alias("seen")
        )
        rows = _counted(docs, "texts", part, parts).join(known, ["before", "word"], "left")
        # Known pairs are summed up per text at once; only new ones keep their words for the tables of single words.
        new = F.col("seen").isNull()
        met = rows.groupBy("id", F.when(new, F.col("before")).alias("before"), F.when(new, F.col("word")).alias("word")).agg(
            F.sum("n").alias("n_tokens"), F.sum(n * base(F.col("word_n"))).alias("base_score"), F.sum(n * F.col("seen")).alias("score")
        )
        met.write.parquet(f"{sums}/met/part={part}")
        met = spark.read.parquet(f"{sums}/met/part={part}")
        n_tokens, own = F.col("n_tokens"), F.coalesce("own_n", F.lit(0))
        fallen = met.where("before is not null").join(words, "word", "left").join(contexts, "before", "left").select(
            "id", "n_tokens", F.when(own > 0, n_tokens).otherwise(0).alias("n_known"), (n_tokens * base(own)).alias("base_score"),
            (n_tokens * F.log10(F.coalesce("weight", F.lit(1.0)) * model.word_probability(own))).alias("score"),
        )
        found = met.where("before is null").select("id", "n_tokens", n_tokens.alias("n_known"), "base_score", "score")
        found.unionByName(fallen).groupBy("id").agg(*total).write.parquet(f"{sums}/texts/part={part}")
    _release(spark)
    return spark.read.parquet(f"{sums}/texts").groupBy(F.col("id").alias(key)).agg(*total)


def _part(spark: SparkSession, model: BackoffModel, part: int) -> DataFrame:
    every = spark.read.schema("before long, total long, weight double, part int").parquet(f"{model.path}/contexts")
    return every.where(F.col("part") == part).drop("part")


def run_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, by a model learned from six sevenths of them, chosen by a checksum of the id."""
    docs = read_documents(spark, folder, "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = fit_backoff(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
